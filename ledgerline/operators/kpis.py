"""Price KPI tables: overall, per day, ISO week and month, and tick-to-tick momentum.

Inputs are valid ticks (``tick_id, commodity, price, timestamp``), one row per
tick.  Period tables are a single hash aggregate each: partial aggregation runs
before the shuffle, so a commodity holding a large share of the ticks sends
only one partial row per map task and period.  The first and last price of a
period come from ``min_by``/``max_by`` on a numeric (timestamp, tick_id) key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import pct_change, time_order_key, utc_date

KPI_KINDS = ["overall", "daily", "weekly", "monthly", "momentum"]

OVERALL_COLUMNS = ["commodity", "overall_avg_price", "all_time_high", "all_time_low",
                   "total_observations", "overall_volatility", "price_range",
                   "volatility_percent"]
MOMENTUM_COLUMNS = ["commodity", "avg_price_change", "avg_price_change_pct",
                    "momentum_volatility", "positive_moves", "negative_moves", "win_rate"]


def period_columns(prefix: str) -> list[str]:
    return [f"avg_{prefix}_price", f"{prefix}_low", f"{prefix}_high",
            f"{prefix}_observations", f"{prefix}_volatility", f"{prefix}_range",
            f"{prefix}_return"]


PERIOD_KEYS = {
    "daily": ["date"],
    "weekly": ["year", "week"],
    "monthly": ["year", "month"],
}


def mean_price() -> Column:
    """The mean, which a rounding error would else put outside the range of equal prices."""
    return F.greatest(F.least(F.avg("price"), F.max("price")), F.min("price"))


def period_key_columns(kind: str, ts: str = "timestamp") -> list[Column]:
    """Grouping columns of a period table: UTC date, ISO week-year and week, or year and month."""
    day = utc_date(ts)
    if kind == "daily":
        return [day.alias("date")]
    if kind == "weekly":
        return [F.extract(F.lit("YEAROFWEEK"), day).cast("int").alias("year"),
                F.weekofyear(day).alias("week")]
    if kind == "monthly":
        return [F.year(day).alias("year"), F.month(day).alias("month")]
    raise ValueError(f"unknown period kind {kind!r}")


def period_kpis(ticks: DataFrame, kind: str) -> DataFrame:
    """Average, low, high, count, sample deviation, range and first-to-last return per period."""
    prefix = kind
    keys = PERIOD_KEYS[kind]
    order = time_order_key("timestamp", "tick_id")
    staged = ticks.select("commodity", *period_key_columns(kind), "price",
                          order.alias("_order"))
    out = (staged.groupBy("commodity", *keys).agg(
        mean_price().alias(f"avg_{prefix}_price"),
        F.min("price").alias(f"{prefix}_low"),
        F.max("price").alias(f"{prefix}_high"),
        F.count(F.lit(1)).alias(f"{prefix}_observations"),
        F.stddev_samp("price").alias(f"{prefix}_volatility"),
        F.min_by("price", "_order").alias("_first"),
        F.max_by("price", "_order").alias("_last"),
    ))
    return out.select(
        "commodity", *keys,
        f"avg_{prefix}_price", f"{prefix}_low", f"{prefix}_high",
        f"{prefix}_observations", f"{prefix}_volatility",
        (F.col(f"{prefix}_high") - F.col(f"{prefix}_low")).alias(f"{prefix}_range"),
        pct_change("_last", "_first").alias(f"{prefix}_return"),
    )


def intraday_bars(ticks: DataFrame, grain: str = "hour") -> DataFrame:
    """Price bars per commodity and UTC hour or minute."""
    if grain not in ("hour", "minute"):
        raise ValueError("grain must be 'hour' or 'minute'")
    step = 3_600_000_000 if grain == "hour" else 60_000_000
    micros = F.unix_micros("timestamp")
    rows = ticks.select("commodity", F.timestamp_micros(micros - F.pmod(micros, F.lit(step))).alias("bar_start"),
                        "price", time_order_key("timestamp", "tick_id").alias("_order"))
    return rows.groupBy("commodity", "bar_start").agg(
        F.min_by("price", "_order").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", "_order").alias("close"), mean_price().alias("avg_price"),
        F.stddev_samp("price").alias("volatility"), F.count("*").alias("ticks"))


def daily_from_bars(bars: DataFrame) -> DataFrame:
    """The daily KPI table from stored bars of either grain.

    A day's squared deviations are those inside its bars and those of the bars' means around the day's.
    """
    n, mean = F.col("ticks"), F.col("avg_price")
    rows = bars.withColumn("date", utc_date("bar_start"))
    centre = rows.groupBy("commodity", "date").agg((F.sum(n * mean) / F.sum(n)).alias("_mean"))
    off = F.coalesce(F.col("volatility"), F.lit(0.0))
    days = rows.join(centre, ["commodity", "date"]).groupBy("commodity", "date").agg(
        F.first("_mean").alias("avg_daily_price"), F.min("low").alias("daily_low"), F.max("high").alias("daily_high"),
        F.sum(n).alias("daily_observations"),
        F.sum((n - 1) * off * off + n * (mean - F.col("_mean")) * (mean - F.col("_mean"))).alias("_squares"),
        F.min_by("open", "bar_start").alias("_first"), F.max_by("close", "bar_start").alias("_last"))
    return days.select(
        "commodity", "date", "avg_daily_price", "daily_low", "daily_high", "daily_observations",
        F.sqrt(F.try_divide(F.col("_squares"), F.col("daily_observations") - 1)).alias("daily_volatility"),
        (F.col("daily_high") - F.col("daily_low")).alias("daily_range"), pct_change("_last", "_first").alias("daily_return"))


def daily_kpis(ticks: DataFrame) -> DataFrame:
    return period_kpis(ticks, "daily")


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Days of a daily KPI table that a later one added, or revised by more observations."""
    figures = {"observations": "daily_observations", "avg_price": "avg_daily_price", "return": "daily_return"}
    named = lambda table, age: table.select("commodity", "date", *[F.col(c).alias(f"{age}_{name}") for name, c in figures.items()])
    both = named(new, "new").join(named(old, "old"), ["commodity", "date"], "left")
    added = F.col("old_observations").isNull()
    return both.where(added | (F.col("old_observations") != F.col("new_observations"))).select(
        "commodity", "date", F.when(added, "added").otherwise("revised").alias("change"),
        *[f"{age}_{name}" for name in figures for age in ("old", "new")])


def weekly_kpis(ticks: DataFrame) -> DataFrame:
    return period_kpis(ticks, "weekly")


def monthly_kpis(ticks: DataFrame) -> DataFrame:
    return period_kpis(ticks, "monthly")


def overall_kpis(ticks: DataFrame) -> DataFrame:
    """Whole-history statistics per commodity."""
    agg = ticks.groupBy("commodity").agg(
        mean_price().alias("overall_avg_price"),
        F.max("price").alias("all_time_high"),
        F.min("price").alias("all_time_low"),
        F.count(F.lit(1)).alias("total_observations"),
        F.stddev_samp("price").alias("overall_volatility"),
    )
    avg, vol = F.col("overall_avg_price"), F.col("overall_volatility")
    return agg.select(
        "commodity", "overall_avg_price", "all_time_high", "all_time_low",
        "total_observations", "overall_volatility",
        (F.col("all_time_high") - F.col("all_time_low")).alias("price_range"),
        F.when(avg != 0, vol / avg * 100.0).alias("volatility_percent"),
    )


def _in_buckets(ticks: DataFrame, bucket_seconds: int) -> DataFrame:
    bucket = F.floor(F.unix_micros("timestamp") / F.lit(bucket_seconds * 1_000_000)).cast("long")
    return ticks.select("tick_id", "commodity", "timestamp", "price", bucket.alias("_bucket"))


def _without_copies(staged: DataFrame) -> DataFrame:
    """Ticks in buckets without re-delivered copies, which stand next to each other in time order.

    The sort also serves a window over the buckets.  ``distinct`` would hold
    hash tables of all of a task's ticks beside it.
    """
    columns = ["timestamp", "tick_id", "price"]
    order = Window.partitionBy("commodity", "_bucket").orderBy(*columns)
    before = staged.withColumns({f"_{c}": F.lag(c).over(order) for c in columns})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    return before.where(~(same[0] & same[1] & same[2])).select(*staged.columns)


def distinct_ticks(ticks: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """``tick_id, commodity, price, timestamp`` of ticks that may hold re-delivered copies, each tick once."""
    return _without_copies(_in_buckets(ticks, bucket_seconds)).select("tick_id", "commodity", "price", "timestamp")


def tick_changes(ticks: DataFrame, bucket_seconds: int = 3600,
                 deduplicate: bool = False) -> DataFrame:
    """Each tick with the previous price of its commodity, the change and percent change.

    A window over a whole commodity would put that commodity's entire history
    in one task.  Instead the series is cut into time buckets: ``lag`` runs
    within (commodity, bucket), and a bucket's first tick takes the last price
    of the commodity's previous non-empty bucket from a small bucket-level
    table, whose size grows with commodities x buckets, not with ticks.

    With ``deduplicate``, ``ticks`` may still hold re-delivered copies.  A copy
    has the same commodity and bucket, so one shuffle by (commodity, bucket)
    serves the de-duplication, the window and the bucket table alike.
    """
    staged = _in_buckets(ticks, bucket_seconds)
    if deduplicate:
        staged = staged.repartition("commodity", "_bucket")
    in_bucket = Window.partitionBy("commodity", "_bucket").orderBy("timestamp", "tick_id")
    within = (_without_copies(staged) if deduplicate else staged).withColumn("_prev", F.lag("price").over(in_bucket))
    # A copy of a bucket's last tick has the same price.
    bucket_last = (staged.groupBy("commodity", "_bucket")
                   .agg(F.max_by("price", time_order_key("timestamp", "tick_id")).alias("_last")))
    carried = bucket_last.select(
        "commodity", "_bucket",
        F.lag("_last").over(Window.partitionBy("commodity").orderBy("_bucket")).alias("_carry"))
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    joined = within.join(carried, ["commodity", "_bucket"], "left")
    return joined.select(
        "tick_id", "commodity", "timestamp", "price",
        prev.alias("prev_price"),
        (F.col("price") - prev).alias("change"),
        pct_change(F.col("price"), prev).alias("change_pct"),
    )


def momentum_kpis(changes: DataFrame) -> DataFrame:
    """Aggregate tick changes per commodity: means, deviation of percent change, moves, win rate."""
    agg = changes.groupBy("commodity").agg(
        F.avg("change").alias("avg_price_change"),
        F.avg("change_pct").alias("avg_price_change_pct"),
        F.stddev_samp("change_pct").alias("momentum_volatility"),
        F.count_if(F.col("change") > 0).alias("positive_moves"),
        F.count_if(F.col("change") < 0).alias("negative_moves"),
    )
    pos, neg = F.col("positive_moves"), F.col("negative_moves")
    return agg.select(
        *MOMENTUM_COLUMNS[:-1],
        F.when(pos + neg > 0, pos / (pos + neg) * 100.0).alias("win_rate"),
    )


def price_summary(ticks: DataFrame) -> DataFrame:
    """Count, mean, min, max and sample deviation per commodity, rounded to cents."""
    # The mean is taken over exact decimals so that a true half cent rounds away
    # from zero whatever order the partial sums were added in.
    agg = ticks.groupBy("commodity").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("price").cast("decimal(28,8)")).alias("mean"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.stddev_samp("price").alias("std"),
    )
    return agg.select("commodity", "n", *[F.round(c, 2).cast("double").alias(c)
                                         for c in ["mean", "min_price", "max_price", "std"]])


def kpi_table(ticks: DataFrame, kind: str, bucket_seconds: int = 3600) -> DataFrame:
    """One of the five KPI tables by name."""
    if kind == "overall":
        return overall_kpis(ticks)
    if kind == "momentum":
        return momentum_kpis(tick_changes(ticks, bucket_seconds))
    if kind in PERIOD_KEYS:
        return period_kpis(ticks, kind)
    raise ValueError(f"unknown KPI kind {kind!r}; expected one of {KPI_KINDS}")


def latest_kpi_rows(overall: DataFrame, daily: DataFrame, weekly: DataFrame,
                    monthly: DataFrame, momentum: DataFrame) -> DataFrame:
    """Per commodity: overall figures with the latest day, week and month rows and the win rate.

    Each period table is reduced to one row per commodity before the joins, so
    the full outer joins run over one row per commodity.
    """
    def latest(df: DataFrame, keys: list[str], value: str, names: list[str]) -> DataFrame:
        key = F.struct(*keys)
        picked = df.groupBy("commodity").agg(F.max_by(F.struct(*keys, value), key).alias("_r"))
        return picked.select("commodity", *[F.col(f"_r.{k}").alias(n)
                                            for k, n in zip([*keys, value], names)])

    days = latest(daily, ["date"], "avg_daily_price", ["last_date", "last_daily_avg"])
    weeks = latest(weekly, ["year", "week"], "avg_weekly_price",
                   ["last_week_year", "last_week", "last_weekly_avg"])
    months = latest(monthly, ["year", "month"], "avg_monthly_price",
                    ["last_month_year", "last_month", "last_monthly_avg"])
    out = (overall.select("commodity", "overall_avg_price", "total_observations")
           .join(days, "commodity", "full")
           .join(weeks, "commodity", "full")
           .join(months, "commodity", "full")
           .join(momentum.select("commodity", "win_rate"), "commodity", "full"))
    return out.select("commodity", "overall_avg_price", "total_observations", "last_date",
                      "last_daily_avg", "last_week_year", "last_week", "last_weekly_avg",
                      "last_month_year", "last_month", "last_monthly_avg", "win_rate")
