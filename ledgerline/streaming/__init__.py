"""Structured Streaming jobs over landed tick and quote files.

Each job reads a folder of Parquet files as a stream with an explicit schema
and writes through ``foreachBatch`` with idempotent sinks (keys already stored
are skipped), so a micro-batch replayed after a failure writes nothing twice,
and restarting from the checkpoint resumes where the last batch ended.
"""
