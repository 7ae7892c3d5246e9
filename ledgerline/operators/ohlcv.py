"""Monthly OHLCV roll-up of daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import utc_date

OHLCV_KEYS = ["commodity", "country", "year", "month"]
OHLCV_VALUES = ["open", "close", "high", "low", "volume"]


def monthly_ohlcv(bars: DataFrame) -> DataFrame:
    """Mean open, close, high, low and volume per commodity, country, UTC year and month.

    Keys are kept exactly as stored (case matters, NULL is its own group); every
    row counts, repeats included; means are taken in double precision from the
    32-bit inputs and ignore NULL values.
    """
    day = utc_date("date")
    staged = bars.select("commodity", "country", F.year(day).alias("year"),
                         F.month(day).alias("month"),
                         *[F.col(v).cast("double").alias(v) for v in OHLCV_VALUES])
    out = staged.groupBy(*OHLCV_KEYS).agg(*[F.avg(v).alias(f"avg_{v}") for v in OHLCV_VALUES])
    return out.orderBy(*[F.col(k).asc_nulls_first() for k in OHLCV_KEYS])
