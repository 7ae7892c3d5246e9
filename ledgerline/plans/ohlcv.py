"""Monthly OHLCV ETL: bars -> monthly averages -> JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from ledgerline.operators.ohlcv import OHLCV_KEYS, monthly_ohlcv
from ledgerline.session import fresh_dir
from ledgerline.sources.tables import read_table

MONTHLY_OHLCV = StructType(
    [StructField("commodity", StringType()), StructField("country", StringType()),
     StructField("year", IntegerType()), StructField("month", IntegerType())]
    + [StructField(f"avg_{v}", DoubleType()) for v in ["open", "close", "high", "low", "volume"]])


def ohlcv_monthly_etl(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      single_file: bool = False) -> DataFrame:
    """Roll ``ohlcv_bars`` up by month, overwrite ``out_dir`` with JSON lines, return them read back.

    Errors propagate to the caller.  ``single_file`` coalesces the output to one
    file, which makes the final stage a single task and is therefore opt-in.
    """
    out_dir = out_dir or fresh_dir(spark, "ohlcv_monthly")
    result = monthly_ohlcv(read_table(spark, base_dir, "ohlcv_bars"))
    if single_file:
        result = result.coalesce(1)
    result.write.mode("overwrite").json(out_dir)
    back = spark.read.schema(MONTHLY_OHLCV).json(out_dir)
    return back.orderBy(*[F.col(k).asc_nulls_first() for k in OHLCV_KEYS])


def monthly_ohlcv_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly roll-up without writing it."""
    return monthly_ohlcv(read_table(spark, base_dir, "ohlcv_bars"))


# DuckDB statement stating the monthly roll-up, for the tests.
MONTHLY_OHLCV_SQL = """
SELECT commodity, country,
       CAST(year(timezone('UTC', date)) AS INT) AS year,
       CAST(month(timezone('UTC', date)) AS INT) AS month,
       avg(CAST(open AS DOUBLE)), avg(CAST(close AS DOUBLE)), avg(CAST(high AS DOUBLE)),
       avg(CAST(low AS DOUBLE)), avg(CAST(volume AS DOUBLE))
FROM ohlcv_bars
GROUP BY 1, 2, 3, 4
"""
