"""Price forecasts from aggregates: the last price carried forward, a linear trend with error bands, and a backtest."""

from __future__ import annotations

from bisect import insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerline.functions.columns import time_order_key, utc_date
from ledgerline.session import ship_package

#: Ticks a commodity must have before its forecasts are tested.
MIN_TICKS = 70
#: Days that a trend looks back on.
LOOKBACK_DAYS = 60
#: Days that a forecast can reach ahead.
MAX_HORIZON = 30


def _steps(horizon: int) -> Column:
    if not 1 <= horizon <= MAX_HORIZON:
        raise ValueError(f"horizon must be between 1 and {MAX_HORIZON}")
    return F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")


def carried_forward(ticks: DataFrame, as_of: Column, horizon: int = 7) -> DataFrame:
    """The price of each commodity's latest tick for each of the ``horizon`` days after ``as_of``."""
    last = ticks.groupBy("commodity").agg(F.max_by("price", time_order_key("timestamp", "tick_id")).alias("price"))
    return last.select("commodity", _steps(horizon), "price").select(
        "commodity", "step", F.date_add(as_of, F.col("step")).alias("date"), F.round("price", 2).alias("predicted_price"))


def trend(ticks: DataFrame, as_of: Column, horizon: int = 7, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """The least-squares line through each commodity's daily mean prices, continued for ``horizon`` days.

    Uses the ``lookback`` dates that end with ``as_of``; commodities with
    prices on fewer than two of them have no forecast.  Days count from ``as_of``.
    """
    return trend_of_days(daily_prices(ticks, as_of).where(F.col("day") > -lookback), as_of, horizon, lookback)


def daily_prices(ticks: DataFrame, as_of: Column) -> DataFrame:
    """Each commodity's mean price of every date up to ``as_of``; ``day`` counts from it."""
    return (ticks.select("commodity", "price", F.date_diff(utc_date("timestamp"), as_of).alias("day")).where("day <= 0")
            .groupBy("commodity", "day").agg(F.avg("price").alias("price")))


def trend_of_days(daily: DataFrame, as_of: Column, horizon: int = 7, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """``trend`` from daily prices."""
    line = daily.where(F.col("day") > -lookback).groupBy("commodity").agg(
        F.regr_slope("price", "day").alias("slope"), F.avg("day").alias("mean_day"), F.avg("price").alias("mean_price"),
        F.min("price").alias("low"), F.max("price").alias("high"), F.count("*").alias("days")).where("days >= 2")
    value = F.col("mean_price") + F.col("slope") * (F.col("step") - F.col("mean_day"))
    return line.select("*", _steps(horizon)).select(
        "commodity", "step", F.date_add(as_of, F.col("step")).alias("date"),
        F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(value).alias("predicted_price"))


def backtest(ticks: DataFrame, horizon: int = 7, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """Mean absolute and root mean square error of both forecasts of later closes, by commodity and step.

    Every date with a close, by whose end a commodity has ``MIN_TICKS`` ticks,
    forecasts the closes of the next ``horizon`` days.  The trend is fitted
    anew at each, to the closes of the ``lookback`` dates that end with it.
    Windows run over one row per commodity and day, not over ticks.
    """
    closes = (ticks.groupBy("commodity", utc_date("timestamp").alias("date"))
              .agg(F.max_by("price", time_order_key("timestamp", "tick_id")).alias("close"), F.count("*").alias("n"))
              .withColumn("day", F.date_diff("date", F.lit("2000-01-01").cast("date"))))
    by_day = Window.partitionBy("commodity").orderBy("day")
    recent = by_day.rangeBetween(1 - lookback, 0)
    origins = (closes.withColumn("seen", F.sum("n").over(by_day))
               .withColumn("slope", F.coalesce(F.regr_slope("close", "day").over(recent), F.lit(0.0)))
               .withColumn("mean_day", F.avg("day").over(recent)).withColumn("mean_close", F.avg("close").over(recent))
               .where(F.col("seen") >= MIN_TICKS)
               .select("commodity", "close", "slope", "mean_day", "mean_close", F.col("day").alias("origin"), _steps(horizon))
               .withColumn("day", F.col("origin") + F.col("step")))
    later = closes.select("commodity", "day", F.col("close").alias("actual"))
    errors = origins.join(later, ["commodity", "day"]).select(
        "commodity", "step", (F.col("close") - F.col("actual")).alias("carried"),
        (F.col("mean_close") + F.col("slope") * (F.col("day") - F.col("mean_day")) - F.col("actual")).alias("model"))
    return errors.groupBy("commodity", "step").agg(
        F.count("*").alias("forecasts"),
        *[f for m in ("carried", "model") for f in (F.avg(F.abs(m)).alias(f"{m}_mae"), F.sqrt(F.avg(F.col(m) * F.col(m))).alias(f"{m}_rmse"))])


def trend_errors(daily: DataFrame, horizon: int = 7, lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """What ``trend`` would have forecast on every earlier date, where the price is known by now.

    One row per commodity, step and forecast date with a price: ``day``, the
    mean ``price`` and ``error``, that price minus the forecast.
    Dates without a price have forecasts too.  Windows run over days, not over ticks.
    """
    dates = daily.groupBy("commodity").agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first < 0").select(
        "commodity", F.explode(F.sequence("first", F.least(F.col("last") + lookback, F.lit(-1)))).alias("day"))
    recent = Window.partitionBy("commodity").orderBy("day").rangeBetween(1 - lookback, 0)
    over = lambda value: value.over(recent)
    lines = dates.join(daily, ["commodity", "day"], "left").select(
        "commodity", F.col("day").alias("origin"), over(F.regr_slope("price", "day")).alias("slope"),
        over(F.avg(F.when(F.col("price").isNotNull(), F.col("day")))).alias("mean_day"), over(F.avg("price")).alias("mean_price"),
        over(F.min("price")).alias("low"), over(F.max("price")).alias("high"), over(F.count("price")).alias("days")).where("days >= 2")
    value = F.col("mean_price") + F.col("slope") * (F.col("day") - F.col("mean_day"))
    return (lines.select("*", _steps(horizon)).withColumn("day", F.col("origin") + F.col("step"))
            .withColumn("forecast", F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(value))
            .join(daily, ["commodity", "day"]).select("commodity", "step", "day", "price", (F.col("price") - F.col("forecast")).alias("error")))


def _between(ordered: list[float], place: float) -> float:
    """The value at a place that may lie between two of an ordered list."""
    low = int(place)
    return ordered[low] + (place - low) * (ordered[min(low + 1, len(ordered) - 1)] - ordered[low])


def bands(forecasts: DataFrame, errors: DataFrame, level: float = 0.8) -> DataFrame:
    """``forecasts`` with a range that held a share ``level`` of earlier errors, and how often such ranges held.

    The range of a forecast comes from the errors of its commodity and step
    that were known when it was made.  ``coverage`` judges past forecasts by
    the ranges that they would have had; it is null where none had one.
    """
    if not 0 < level < 1:
        raise ValueError("level must lie between 0 and 1")
    shares = (1 - level) / 2, (1 + level) / 2

    def with_ranges(group: pd.DataFrame) -> pd.DataFrame:
        """One commodity and step in order of time; a window would sort all earlier errors anew for every row."""
        group = group.sort_values("day")
        days, errors, step = group["day"].to_numpy(), group["error"].to_numpy(), int(group["step"].iloc[0])
        known, ranges = [], np.full((len(group), 2), np.nan)
        for k, upto in enumerate(np.searchsorted(days, days - step, side="right")):
            for error in errors[len(known):upto]:
                insort(known, error)
            if known:
                ranges[k] = [_between(known, share * (len(known) - 1)) for share in shares]
        return group.assign(low=ranges[:, 0], high=ranges[:, 1])

    ship_package(errors.sparkSession)
    # Errors are few bytes but much work: a fixed number of partitions keeps them from being merged into one task.
    tasks = int(errors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    judged = errors.repartition(tasks, "commodity", "step").groupBy("commodity", "step").applyInPandas(
        with_ranges, StructType([*errors.schema, StructField("low", DoubleType()), StructField("high", DoubleType())]))
    slack = F.abs("price") * 1e-6
    held = (F.col("error") >= F.col("low") - slack) & (F.col("error") <= F.col("high") + slack)
    tested = judged.groupBy("commodity", "step").agg(
        F.percentile("error", F.array(*map(F.lit, shares))).alias("range"), F.count("*").alias("tested"),
        F.avg(F.when(~F.isnan("low"), held.cast("double"))).alias("coverage"))
    return forecasts.join(tested, ["commodity", "step"], "left").select(
        *forecasts.columns, (F.col("predicted_price") + F.col("range")[0]).alias("lower_price"),
        (F.col("predicted_price") + F.col("range")[1]).alias("upper_price"), F.coalesce("tested", F.lit(0)).alias("tested"), "coverage")


def price_chart(recent: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Recent ticks and forecasts on one time axis; a forecast stands at the start of its day (UTC).

    ``ref`` is a tick's id or a forecast's step.  Forecasts keep their range, which actual prices lack.
    """
    no_price = F.lit(None).cast("double")
    actual = recent.select("commodity", F.lit("actual").alias("kind"), F.col("tick_id").alias("ref"), F.col("timestamp").alias("time"),
                           "price", no_price.alias("lower_price"), no_price.alias("upper_price"))
    midnight = F.timestamp_micros(F.unix_date("date").cast("long") * 86_400_000_000)
    return actual.union(forecasts.select(
        "commodity", F.lit("forecast"), F.col("step").cast("long"), midnight, F.round("predicted_price", 2), "lower_price", "upper_price"))
