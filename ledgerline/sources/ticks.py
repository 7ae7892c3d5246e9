"""Tick validation, the stored tick table and its quarantine.

A raw tick is valid when its commodity, upper-cased and stripped, is non-empty
and its price and timestamp are present.  Re-delivered copies share a
``tick_id`` and are identical, so de-duplication is a plain ``distinct`` of
the projected row: a hash aggregate whose shuffle spreads evenly over ids,
whatever the skew between commodities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import iso_instant, iso_minute_text, norm_code
from ledgerline.schemas import PRICE_TICKS, TICKS
from ledgerline.sources.logs import append_new_rows

TICK_COLUMNS = ["tick_id", "commodity", "price", "timestamp", "source", "received_at"]
RAW_TICK_COLUMNS = [f.name for f in PRICE_TICKS.fields]

REJECT_REASONS = ["missing_commodity", "missing_price", "missing_timestamp"]


def reject_reason(commodity: str = "commodity", price: str = "price",
                  timestamp: str = "timestamp"):
    """First failed check of a raw tick, or NULL when it is valid."""
    code = norm_code(commodity)
    return (F.when(code.isNull() | (code == ""), F.lit("missing_commodity"))
            .when(F.col(price).isNull(), F.lit("missing_price"))
            .when(F.col(timestamp).isNull(), F.lit("missing_timestamp")))


def normalize_tick_columns(raw: DataFrame) -> DataFrame:
    """Normalised projection of raw ticks, before any filtering."""
    return raw.select(
        "tick_id",
        norm_code("commodity").alias("commodity"),
        "price", "timestamp",
        F.coalesce(F.col("source"), F.lit("API")).alias("source"),
        "received_at",
    )


def passing_ticks(raw: DataFrame) -> DataFrame:
    """Normalised ticks that pass validation, re-delivered copies still included.

    Enough for results a copy cannot change (latest or extreme values), and
    cheaper: no de-duplicating shuffle.
    """
    return (normalize_tick_columns(raw)
            .where((F.col("commodity") != "") & F.col("price").isNotNull()
                   & F.col("timestamp").isNotNull()))


def valid_ticks(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per valid ``tick_id``, normalised.

    ``columns`` narrows the projection before the de-duplicating shuffle, so
    callers that need only a few columns move only those.
    """
    cols = columns or TICK_COLUMNS
    ticks = passing_ticks(raw)
    if "tick_id" not in cols:
        cols = ["tick_id", *cols]
    return ticks.select(*cols).distinct()


def ticks_by_time(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Valid ticks, each once, in tasks by time: one shuffle serves the order and the removal of copies.

    ``columns`` include the timestamp.
    """
    return passing_ticks(raw).select(*columns).repartitionByRange("timestamp").distinct()


def tick_issues(ticks: DataFrame, factor: float = 10.0) -> DataFrame:
    """Valid ticks with ``issue``: ``not_positive``, ``outlier`` or null for a plausible price.

    An outlier lies more than ``factor`` times above or below its commodity's
    median positive price.
    """
    level = ticks.where("price > 0").groupBy("commodity").agg(F.percentile("price", F.lit(0.5)).alias("_level"))
    far = (F.col("price") > F.col("_level") * factor) | (F.col("price") < F.col("_level") / factor)
    issue = F.when(F.col("price") <= 0, "not_positive").when(far, "outlier")
    # One row per commodity: broadcast, it leaves the ticks where they are instead of gathering each commodity's.
    return ticks.join(F.broadcast(level), "commodity", "left").select(*ticks.columns, issue.alias("issue"))


def rejected_ticks(raw: DataFrame) -> DataFrame:
    """One row per rejected ``tick_id`` with its raw columns and the reason."""
    return (raw.select(*RAW_TICK_COLUMNS).distinct()
            .withColumn("reason", reject_reason())
            .where(F.col("reason").isNotNull()))


def archived_ticks(lines: DataFrame) -> DataFrame:
    """Lines of a price archive as ticks, with ``reason`` for those that can't be used.

    ``time`` is ISO text.  ``timestamp`` is the instant it names, ``time_text``
    the date and minute as written.  Repeated lines count once.
    """
    ticks = lines.select("tick_id", norm_code("commodity").alias("commodity"), "price", iso_instant("time").alias("timestamp"),
                         iso_minute_text("time").alias("time_text"), F.coalesce("source", F.lit("API")).alias("source")).distinct()
    code = F.col("commodity")
    return ticks.withColumn("reason", F.when(code.isNull() | (code == ""), "missing_commodity").when(F.col("price").isNull(), "missing_price")
                            .when(F.col("timestamp").isNull(), "bad_timestamp"))


def append_ticks(spark: SparkSession, ticks: DataFrame, path: str, source: DataFrame | None = None) -> None:
    """Append valid ticks to the tick table, partitioned by commodity; ids already stored are skipped.

    ``source`` are the raw ticks that ``ticks`` come from, if they are cheap to read again.
    """
    append_new_rows(spark, ticks.select(*TICK_COLUMNS), path, ["tick_id"], "tick_id", ["commodity"], TICKS, source)


def append_rejects(spark: SparkSession, rejects: DataFrame, path: str) -> None:
    """Append rejected rows to the quarantine, skipping ids already there."""
    append_new_rows(spark, rejects, path, ["tick_id"], "tick_id")


def read_tick_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored tick table in its canonical column order."""
    return spark.read.schema(TICKS).parquet(path).select(*TICK_COLUMNS)
