"""Small builders for hand-made test rows."""

from __future__ import annotations

import datetime as dt

from ledgerline.schemas import PRICE_TICKS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def raw_ticks(spark, rows):
    """rows: (tick_id, commodity, price, 'YYYY-MM-DD HH:MM', source) tuples."""
    data = [(i, c, p, ts(t) if t else None, s, ts(t) if t else ts("2024-01-01 00:00"))
            for i, c, p, t, s in rows]
    return spark.createDataFrame(data, PRICE_TICKS)
