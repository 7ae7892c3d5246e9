"""Return-based risk views: pairwise correlation of daily returns and historical value at risk."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ledgerline.session import ship_package

PAIR_MOMENTS = StructType([
    StructField("commodity_a", StringType()), StructField("commodity_b", StringType()),
    StructField("n", LongType()), StructField("sx", DoubleType()), StructField("sy", DoubleType()),
    StructField("sxx", DoubleType()), StructField("syy", DoubleType()),
    StructField("sxy", DoubleType()), StructField("min_x", DoubleType()),
    StructField("max_x", DoubleType()), StructField("min_y", DoubleType()),
    StructField("max_y", DoubleType()),
])


def _partition_moments(batches):
    """Sum pairwise moments over all dates of one partition; emit one row per pair seen."""
    index: dict[str, int] = {}
    dates = []
    for pdf in batches:
        for names, values in zip(pdf["names"], pdf["values"]):
            ids = np.array([index.setdefault(n, len(index)) for n in names], dtype=np.int64)
            dates.append((ids, np.asarray(values, dtype=np.float64)))
    c = len(index)
    if c < 2:
        return
    n = np.zeros((c, c), np.int64)
    sx, sxx, sxy = (np.zeros((c, c)) for _ in range(3))
    mn, mx = np.full((c, c), np.inf), np.full((c, c), -np.inf)
    for ids, x in dates:
        grid = np.ix_(ids, ids)
        n[grid] += 1
        sx[grid] += x[:, None]
        sxx[grid] += (x * x)[:, None]
        sxy[grid] += np.outer(x, x)
        mn[grid] = np.minimum(mn[grid], x[:, None])
        mx[grid] = np.maximum(mx[grid], x[:, None])
    names = np.array(sorted(index, key=index.get), dtype=object)
    a, b = np.nonzero(n)
    keep = names[a] < names[b]
    a, b = a[keep], b[keep]
    yield pd.DataFrame({
        "commodity_a": names[a], "commodity_b": names[b], "n": n[a, b],
        "sx": sx[a, b], "sy": sx[b, a], "sxx": sxx[a, b], "syy": sxx[b, a], "sxy": sxy[a, b],
        "min_x": mn[a, b], "max_x": mx[a, b], "min_y": mn[b, a], "max_y": mx[b, a],
    })


def return_correlation(daily: DataFrame, min_days: int = 30) -> DataFrame:
    """Pearson correlation of daily returns for every pair of commodities over their common days.

    Returns are grouped into one vector per date (its size is the number of
    commodities trading that day).  Each partition adds up pairwise moments
    (count, sums, sums of squares and products, ranges) over its dates with
    NumPy, so the shuffle carries one row per pair and partition, never one
    per pair and date; a final aggregation merges them.  Pairs are ordered
    by code point, which is the binary order of their UTF-8 bytes.
    """
    # Around each commodity's mean, sums of squares keep their digits for nearly constant series.
    means = daily.groupBy("commodity").agg(F.avg("daily_return").alias("_mean"))
    daily = daily.join(means, "commodity").withColumn("daily_return", F.col("daily_return") - F.col("_mean"))
    per_date = daily.groupBy("date").agg(
        F.collect_list("commodity").alias("names"), F.collect_list("daily_return").alias("values"))
    ship_package(daily.sparkSession)
    partial = per_date.mapInPandas(_partition_moments, PAIR_MOMENTS)
    pairs = partial.groupBy("commodity_a", "commodity_b").agg(
        F.sum("n").alias("days"), *[F.sum(c).alias(c) for c in ["sx", "sy", "sxx", "syy", "sxy"]],
        F.min("min_x").alias("min_x"), F.max("max_x").alias("max_x"),
        F.min("min_y").alias("min_y"), F.max("max_y").alias("max_y"))
    n = F.col("days").cast("double")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    constant = (F.col("min_x") == F.col("max_x")) | (F.col("min_y") == F.col("max_y"))
    ratio = F.try_divide(F.try_divide(cov, F.sqrt(F.greatest(vx, F.lit(0.0)))), F.sqrt(F.greatest(vy, F.lit(0.0))))
    # greatest/least skip NULLs, so the clamp against rounding sits inside the branch.
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))
    return pairs.where(F.col("days") >= min_days).select(
        "commodity_a", "commodity_b", "days", F.when(~constant & ratio.isNotNull(), clamped).alias("correlation"))


def value_at_risk(daily: DataFrame, include_portfolio: bool = True) -> DataFrame:
    """Historical one-day value at risk from daily percent returns.

    Per commodity (and, optionally, for an equal-weight portfolio of all
    commodities trading each day): ``var_95`` and ``var_99`` are the losses at
    the 5th and 1st percentile of daily returns (positive numbers are losses),
    ``expected_shortfall_95`` the mean loss on days at or below the 5th
    percentile.  Each group holds one value per day, so the exact percentile
    is bounded by the calendar, not by the number of ticks.
    """
    series = daily.select(F.lit("commodity").alias("scope"), F.col("commodity").alias("name"),
                          "date", F.col("daily_return").alias("r"))
    if include_portfolio:
        portfolio = daily.groupBy("date").agg(F.avg("daily_return").alias("r")).select(
            F.lit("portfolio").alias("scope"), F.lit("EQUAL_WEIGHT").alias("name"), "date", "r")
        series = series.unionByName(portfolio)
    q = series.groupBy("scope", "name").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile("r", 0.05).alias("_q05"), F.percentile("r", 0.01).alias("_q01"))
    tail = (series.join(q.select("scope", "name", "_q05"), ["scope", "name"])
            .where(F.col("r") <= F.col("_q05")).groupBy("scope", "name")
            .agg(F.avg("r").alias("_tail")))
    return q.join(tail, ["scope", "name"], "left").select(
        "scope", "name", "days", (-F.col("_q05")).alias("var_95"), (-F.col("_q01")).alias("var_99"),
        (-F.col("_tail")).alias("expected_shortfall_95"))
