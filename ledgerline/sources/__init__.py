"""Readers and writers: raw tables with explicit schemas, idempotent appends, exports."""
