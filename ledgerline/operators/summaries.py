"""Price statistics per commodity and hour that merge into those of any longer time.

Ticks are read and sorted once, within the hours of a commodity.  KPI tables of all
periods and tick-to-tick momentum follow from the summaries: means and
squared deviations combine by their sizes, and between two neighbouring hours lies
exactly one more price change, from the last price of one to the first of the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import pct_change, time_order_key
from ledgerline.operators import kpis as K

_HOUR = 3_600_000_000


def tick_hour(ts: str = "timestamp") -> Column:
    """The start of the UTC hour of an instant."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR)))


def _within(value: Column, low: str, high: str) -> Column:
    """A mean may leave the range of its values by a rounding error."""
    return F.greatest(F.least(value, F.col(high)), F.col(low))


def hour_summaries(ticks: DataFrame) -> DataFrame:
    """One row per commodity and hour with a tick.  ``ticks`` may hold re-delivered copies.

    ``squares`` are squared deviations from ``mean``; ``pct_mean`` and
    ``pct_squares`` describe the percent changes inside the hour, ``ups`` and ``downs`` count them by sign.
    """
    rows = (ticks.select("commodity", tick_hour().alias("hour"), "tick_id", "timestamp", "price")
            .repartition("commodity", "hour").distinct())
    before = F.lag("price").over(Window.partitionBy("commodity", "hour").orderBy("timestamp", "tick_id"))
    moves = rows.withColumn("before", before).withColumn("pct", pct_change("price", "before"))
    order = time_order_key("timestamp", "tick_id")
    hours = moves.groupBy("commodity", "hour").agg(
        F.count("*").alias("n"), F.avg("price").alias("mean"), (F.var_pop("price") * F.count("*")).alias("squares"),
        F.min("price").alias("low"), F.max("price").alias("high"), F.min_by("price", order).alias("first"), F.max_by("price", order).alias("last"),
        F.count_if(F.col("price") > F.col("before")).alias("ups"), F.count_if(F.col("price") < F.col("before")).alias("downs"),
        F.avg("pct").alias("pct_mean"), (F.var_pop("pct") * F.count("pct")).alias("pct_squares"))
    return hours.withColumn("mean", _within(F.col("mean"), "low", "high"))


def merged(summaries: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Price statistics per group of hours: ``n, mean, deviation, low, high, first, last``."""
    rows = summaries.select(*keys, "hour", "n", "mean", "squares", "low", "high", "first", "last")
    names = rows.columns[:len(keys)]
    group = Window.partitionBy(*names)
    centre = F.sum(F.col("n") * F.col("mean")).over(group) / F.sum("n").over(group)
    rows = (rows.withColumn("bottom", F.min("low").over(group)).withColumn("top", F.max("high").over(group))
            .withColumn("centre", _within(centre, "bottom", "top")))
    off = F.col("mean") - F.col("centre")
    return rows.groupBy(*names).agg(
        F.sum("n").alias("n"), F.first("centre").alias("mean"),
        F.sqrt(F.try_divide(F.sum(F.col("squares") + F.col("n") * off * off), F.sum("n") - 1)).alias("deviation"),
        F.min("low").alias("low"), F.max("high").alias("high"), F.min_by("first", "hour").alias("first"), F.max_by("last", "hour").alias("last"))


def period_kpis(summaries: DataFrame, kind: str) -> DataFrame:
    """The daily, weekly or monthly KPI table."""
    columns = [F.col("mean"), F.col("low"), F.col("high"), F.col("n"), F.col("deviation"), F.col("high") - F.col("low"), pct_change("last", "first")]
    return merged(summaries, ["commodity", *K.period_key_columns(kind, "hour")]).select(
        "commodity", *K.PERIOD_KEYS[kind], *[c.alias(name) for c, name in zip(columns, K.period_columns(kind))])


def overall_kpis(summaries: DataFrame) -> DataFrame:
    """The KPI table of whole histories."""
    mean, deviation = F.col("mean"), F.col("deviation")
    columns = [F.col("commodity"), mean, F.col("high"), F.col("low"), F.col("n"), deviation, F.col("high") - F.col("low"),
               F.when(mean != 0, deviation / mean * 100.0)]
    return merged(summaries, ["commodity"]).select(*[c.alias(name) for c, name in zip(columns, K.OVERALL_COLUMNS)])


def momentum_kpis(summaries: DataFrame) -> DataFrame:
    """The momentum table: changes inside the hours, and the one between each hour and the next that has ticks."""
    before = F.lag("last").over(Window.partitionBy("commodity").orderBy("hour"))
    hours = summaries.withColumn("before", before)
    inside = hours.select("commodity", "hour", "first", "last", (F.col("n") - 1).alias("moves"), "ups", "downs", "pct_mean", "pct_squares")
    between = hours.where("before is not null").select(
        "commodity", "hour", F.lit(None).cast("double"), F.lit(None).cast("double"), F.lit(1).cast("long"),
        (F.col("first") > F.col("before")).cast("long"), (F.col("first") < F.col("before")).cast("long"), pct_change("first", "before"), F.lit(0.0))
    group = Window.partitionBy("commodity")
    centre = F.sum(F.col("moves") * F.col("pct_mean")).over(group) / F.nullif(F.sum("moves").over(group), F.lit(0))
    rows = inside.union(between).withColumn("centre", centre)
    off = F.coalesce(F.col("pct_mean") - F.col("centre"), F.lit(0.0))
    moves = F.sum("moves")
    # The changes of a whole history add up to its last price minus its first.
    change = F.max_by("last", F.when(F.col("last").isNotNull(), F.col("hour"))) - F.min_by("first", F.when(F.col("first").isNotNull(), F.col("hour")))
    total = rows.groupBy("commodity").agg(
        F.try_divide(change, moves).alias("avg_price_change"), F.first("centre").alias("avg_price_change_pct"),
        F.sqrt(F.when(moves > 1, F.sum(F.coalesce("pct_squares", F.lit(0.0)) + F.col("moves") * off * off) / (moves - 1))).alias("momentum_volatility"),
        F.sum("ups").alias("positive_moves"), F.sum("downs").alias("negative_moves"))
    ups, all_ = F.col("positive_moves"), F.col("positive_moves") + F.col("negative_moves")
    return total.select(*K.MOMENTUM_COLUMNS[:-1], F.when(all_ > 0, ups / all_ * 100.0).alias("win_rate"))


def kpi_table(summaries: DataFrame, kind: str) -> DataFrame:
    """One of the five KPI tables by name."""
    if kind not in K.KPI_KINDS:
        raise ValueError(f"unknown KPI kind {kind!r}; expected one of {K.KPI_KINDS}")
    return {"overall": overall_kpis, "momentum": momentum_kpis}.get(kind, lambda s: period_kpis(s, kind))(summaries)
