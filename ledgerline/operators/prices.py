"""Price views over valid ticks: latest prices, newest-N histories, price cards, board rows,
and data-quality reports on the raw tick feed.

Per-commodity "newest N" selections rank ticks and filter on the rank, first
within shares of a commodity and then over what is left of it.  Spark turns
each step into a ``WindowGroupLimit`` that keeps at most N rows per group in
every task before the shuffle, so no task meets a large part of a frequent commodity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import minute_text, money_text, norm_code, utc_date
from ledgerline.operators.alerts import latest_ticks
from ledgerline.sources.ticks import RAW_TICK_COLUMNS, reject_reason

#: Group limits up to this rank run before the shuffle (Spark's own setting is 1,000).
GROUP_LIMIT = 10_000
#: Shares that each commodity's ticks are dealt to before the final ranking.
SHARES = 64


def newest_per_commodity(ticks: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest ticks of each commodity with ``rank`` 1 for the newest.

    ``ticks`` may hold re-delivered copies.  They tie in the dense rank, so the
    few that are left at the end are removed there, not from the whole table.
    """
    ticks.sparkSession.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", str(GROUP_LIMIT))
    order = [F.col("timestamp").desc(), F.col("tick_id").desc()]
    share = F.pmod("tick_id", F.lit(SHARES))
    few = (ticks.withColumn("_share", share)
           .withColumn("rank", F.dense_rank().over(Window.partitionBy("commodity", "_share").orderBy(*order)))
           .where(F.col("rank") <= n).drop("_share", "rank"))
    return (few.withColumn("rank", F.dense_rank().over(Window.partitionBy("commodity").orderBy(*order)).cast("int"))
            .where(F.col("rank") <= n).distinct())


def recent_ticks(ticks: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest ticks over all commodities, newest first."""
    order = [F.col("timestamp").desc(), F.col("tick_id").desc()]
    top = ticks.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "tick_id", "commodity", "price", "timestamp", "source")


def latest_prices(ticks: DataFrame) -> DataFrame:
    """Per commodity, the valid tick with the greatest (timestamp, tick_id)."""
    return latest_ticks(ticks, ["source"]).select("commodity", "tick_id", "price", "timestamp",
                                                  "source")


def price_history(ticks: DataFrame, n: int = 100, commodity: str | None = None) -> DataFrame:
    """Newest ``n`` ticks per commodity, newest first; optionally one commodity, any case."""
    if commodity is not None:
        ticks = ticks.where(F.col("commodity") == norm_code(F.lit(commodity)))
    return newest_per_commodity(ticks, n).select("commodity", "rank", "tick_id", "price",
                                                 "timestamp", "source")


def recent_price_stats(ticks: DataFrame, days: int = 7, rows_per_day: int = 24) -> DataFrame:
    """Price-card figures over each commodity's newest ``days * rows_per_day`` ticks."""
    if not 1 <= days <= 30:
        raise ValueError("days must be between 1 and 30")
    top = newest_per_commodity(ticks, days * rows_per_day)
    return top.groupBy("commodity").agg(
        F.max_by("price", F.when(F.col("rank") == 1, F.lit(1))).alias("current_price"),
        F.avg("price").alias("mean_price"),
        F.max("price").alias("highest"),
        F.min("price").alias("lowest"),
        F.count(F.lit(1)).alias("n"),
    )


def price_board(instruments: DataFrame, ticks: DataFrame) -> DataFrame:
    """Board rows: each listed instrument's latest price, formatted, in board order."""
    listed = instruments.where(F.col("display_name").isNotNull() & F.col("ordinal").isNotNull())
    ticks = ticks.join(F.broadcast(listed.select("commodity")), "commodity", "left_semi")
    latest = latest_prices(ticks)
    return (F.broadcast(listed).join(latest, "commodity")
            .select("commodity", "ordinal", F.upper("display_name").alias("name"), "price",
                    money_text("price").alias("price_text"), "source",
                    minute_text("timestamp").alias("time_text")))


def late_ticks(ticks: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Per commodity and UTC day with a late tick: late and all ticks, greatest delay in seconds."""
    delay = F.unix_micros("received_at") - F.unix_micros("timestamp")
    staged = ticks.select("commodity", utc_date("timestamp").alias("date"), delay.alias("_delay"))
    out = staged.groupBy("commodity", "date").agg(
        F.count_if(F.col("_delay") > lateness_seconds * 1_000_000).alias("late_ticks"),
        F.count(F.lit(1)).alias("all_ticks"),
        F.floor(F.max("_delay") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )
    return out.where(F.col("late_ticks") > 0)


def tick_outcomes(raw: DataFrame) -> DataFrame:
    """Raw rows counted by validation outcome, re-deliveries counted separately."""
    copies = raw.select(*RAW_TICK_COLUMNS).groupBy(*RAW_TICK_COLUMNS).agg(
        F.count(F.lit(1)).alias("_copies"))
    code = norm_code("commodity")
    staged = copies.select(
        F.coalesce(reject_reason(), F.lit("valid")).alias("outcome"),
        F.when(code != "", code).alias("_code"), "_copies")
    firsts = staged.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("ticks"), F.count_distinct("_code").alias("commodities"))
    repeats = (staged.where(F.col("_copies") > 1)
               .groupBy().agg(F.sum(F.col("_copies") - 1).alias("ticks"),
                              F.count_distinct("_code").alias("commodities"))
               .where(F.col("ticks").isNotNull())
               .select(F.lit("repeated_delivery").alias("outcome"), "ticks", "commodities"))
    return firsts.unionByName(repeats)
