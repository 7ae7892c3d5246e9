"""Trading charts and timing: daily technical indicators, and the hours of the week in which prices rose."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import time_order_key, utc_date
from ledgerline.session import ship_package

#: Closes in the moving average and its bands, and changes in the relative strength.
AVERAGE_DAYS = 20
STRENGTH_DAYS = 14
INDICATORS = ("commodity string, date date, close double, sma_20 double, upper_band double, lower_band double, "
              "rsi_14 double, macd double, macd_signal double")


def _relative_strength(close: np.ndarray) -> np.ndarray:
    """Share of rises in smoothed price moves, 0 to 100; NaN before enough closes or without any move."""
    out = np.full(len(close), np.nan)
    moves = np.diff(close)
    if len(moves) < STRENGTH_DAYS:
        return out

    def smoothed(sizes: np.ndarray) -> np.ndarray:
        start = [sizes[:STRENGTH_DAYS].mean(), *sizes[STRENGTH_DAYS:]]
        return pd.Series(start).ewm(alpha=1 / STRENGTH_DAYS, adjust=False).mean().to_numpy()

    rises, falls = smoothed(np.maximum(moves, 0.0)), smoothed(np.maximum(-moves, 0.0))
    total = rises + falls
    np.divide(100 * rises, total, out=out[STRENGTH_DAYS:], where=total > 0)
    return out


def _indicators(days: pd.DataFrame) -> pd.DataFrame:
    """Indicators of one commodity from its daily closes."""
    days = days.sort_values("date", ignore_index=True)
    close = days["close"].to_numpy(np.float64)
    mean, spread = np.full(len(close), np.nan), np.full(len(close), np.nan)
    if len(close) >= AVERAGE_DAYS:
        latest = np.lib.stride_tricks.sliding_window_view(close, AVERAGE_DAYS)
        mean[AVERAGE_DAYS - 1:], spread[AVERAGE_DAYS - 1:] = latest.mean(axis=1), latest.std(axis=1)
    average = lambda values, n: pd.Series(values).ewm(span=n, adjust=False).mean()
    macd = average(close, 12) - average(close, 26)
    return days[["commodity", "date", "close"]].assign(
        sma_20=mean, upper_band=mean + 2 * spread, lower_band=mean - 2 * spread,
        rsi_14=_relative_strength(close), macd=macd, macd_signal=average(macd, 9))


def technical_indicators(ticks: DataFrame) -> DataFrame:
    """Moving average with bands, relative strength and MACD for each commodity and UTC date with a tick.

    Ticks are first reduced to one close a day, so what meets in one task is a
    commodity's days, however many ticks it has.
    """
    ship_package(ticks.sparkSession)
    closes = ticks.groupBy("commodity", utc_date("timestamp").alias("date")).agg(
        F.max_by("price", time_order_key("timestamp", "tick_id")).alias("close"))
    return closes.groupBy("commodity").applyInPandas(_indicators, INDICATORS)


def trading_windows(changes: DataFrame) -> DataFrame:
    """Average percent move and win rate per commodity, weekday (1 is Monday) and UTC hour, ranked within the commodity.

    Takes tick changes; a move belongs to the hour of the later of its two ticks.
    """
    hour = F.floor(F.pmod(F.unix_micros("timestamp"), F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")
    moves = changes.where("prev_price is not null").select(
        "commodity", (F.weekday(utc_date("timestamp")) + 1).alias("weekday"), hour.alias("hour"), "change_pct")
    windows = moves.groupBy("commodity", "weekday", "hour").agg(
        F.count("*").alias("moves"), F.avg("change_pct").alias("avg_move_pct"),
        F.try_divide(F.count_if(F.col("change_pct") > 0) * 100.0, F.count_if(F.col("change_pct") != 0)).alias("win_rate"))
    best_first = Window.partitionBy("commodity").orderBy(F.col("avg_move_pct").desc(), "weekday", "hour")
    return windows.withColumn("rank", F.row_number().over(best_first).cast("int"))
