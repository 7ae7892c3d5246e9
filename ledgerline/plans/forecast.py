"""Forecasting jobs: training features, carried-forward and trend forecasts with error bands, and their backtest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import utc_date
from ledgerline.operators import features as FE
from ledgerline.operators import forecast as FC
from ledgerline.operators.prices import newest_per_commodity
from ledgerline.sources.tables import read_table, stored
from ledgerline.sources.ticks import passing_ticks, tick_issues, valid_ticks

_TICK_COLUMNS = ["tick_id", "commodity", "price", "timestamp"]


def ticks_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_ticks(read_table(spark, base_dir, "price_ticks"), _TICK_COLUMNS)


def training_history(spark: SparkSession, base_dir: str, days: int = 30,
                     rows_per_day: int = 24) -> DataFrame:
    return FE.training_history(passing_ticks(read_table(spark, base_dir, "price_ticks")).select(*_TICK_COLUMNS), days, rows_per_day)


def training_eligibility(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.training_eligibility(ticks_of(spark, base_dir))


def scaled_training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.minmax_scale(FE.training_rows(passing_ticks(read_table(spark, base_dir, "price_ticks")).select(*_TICK_COLUMNS)))


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    return scaled_training_rows(spark, base_dir).select(
        "tick_id", "commodity", "price", "scaled", "price_min", "price_max")


def lookback_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.lookback_sequences(scaled_training_rows(spark, base_dir)).drop("_s")


def split_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.chronological_split(FE.lookback_sequences(scaled_training_rows(spark, base_dir)))


def chronological_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_sequences(spark, base_dir).select("commodity", "seq_index", "label_tick_id",
                                                   "split")


def forecast_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out errors of the last-value stand-in on the scaled sequences."""
    return FE.stand_in_metrics(split_sequences(spark, base_dir))


def default_as_of(spark: SparkSession, base_dir: str) -> dt.date | None:
    """UTC date of the latest valid tick of all commodities."""
    ticks = passing_ticks(read_table(spark, base_dir, "price_ticks"))
    return ticks.agg(F.max(utc_date("timestamp"))).first()[0]


def carried_forward_forecast(spark: SparkSession, base_dir: str, as_of: dt.date | None = None,
                             horizon: int = 7) -> DataFrame:
    """Each commodity's last price up to ``as_of``, repeated for the next ``horizon`` days."""
    day = F.lit(as_of or default_as_of(spark, base_dir)).cast("date")
    ticks = passing_ticks(read_table(spark, base_dir, "price_ticks"))
    return FC.carried_forward(ticks.where(utc_date("timestamp") <= day), day, horizon)


def trend_forecast(spark: SparkSession, base_dir: str, as_of: dt.date | None = None,
                   horizon: int = 7, lookback: int = 60) -> DataFrame:
    """Each commodity's next ``horizon`` days on the straight line through its recent daily prices."""
    day = F.lit(as_of or default_as_of(spark, base_dir)).cast("date")
    return FC.trend(tick_issues(ticks_of(spark, base_dir)).where("issue is null"), day, horizon, lookback)


def forecast_bands(spark: SparkSession, base_dir: str, as_of: dt.date | None = None, horizon: int = 7,
                   lookback: int = FC.LOOKBACK_DAYS, level: float = 0.8) -> DataFrame:
    """The trend forecast with a range for every price, and how often such ranges held earlier prices."""
    day = F.lit(as_of or default_as_of(spark, base_dir)).cast("date")
    clean = tick_issues(ticks_of(spark, base_dir)).where("issue is null")
    daily = stored(FC.daily_prices(clean, day), "daily_prices")
    return FC.bands(FC.trend_of_days(daily, day, horizon, lookback), FC.trend_errors(daily, horizon, lookback), level)


def price_chart(spark: SparkSession, base_dir: str, days: int = 7, rows_per_day: int = 24, as_of: dt.date | None = None,
                horizon: int = 7, level: float = 0.8) -> DataFrame:
    """Each commodity's recent ticks and its forecast with a range, on one time axis.

    Commodities with too short a history for a trend carry their last price forward, without a range.
    """
    as_of = as_of or default_as_of(spark, base_dir)
    raw = passing_ticks(read_table(spark, base_dir, "price_ticks")).select(*_TICK_COLUMNS)
    trend = forecast_bands(spark, base_dir, as_of, horizon, level=level)
    none = F.lit(None).cast("double")
    carried = (carried_forward_forecast(spark, base_dir, as_of, horizon).join(trend, ["commodity", "step"], "left_anti")
               .select("commodity", "step", "date", "predicted_price", none.alias("lower_price"), none.alias("upper_price")))
    return FC.price_chart(newest_per_commodity(raw, days * rows_per_day), trend.select(*carried.columns).union(carried))


def history_with_forecast(spark: SparkSession, base_dir: str, days: int = 7, rows_per_day: int = 24,
                          as_of: dt.date | None = None, horizon: int = 7) -> DataFrame:
    """Recent and forecast prices on one time axis, for charts without ranges."""
    return price_chart(spark, base_dir, days, rows_per_day, as_of, horizon).drop("lower_price", "upper_price")


def forecast_backtest(spark: SparkSession, base_dir: str, horizon: int = 7) -> DataFrame:
    """Errors of the carried-forward and the trend forecast against later closes, per commodity and step."""
    return FC.backtest(ticks_of(spark, base_dir), horizon)


# DuckDB statements stating the feature jobs; the tests compare with them.
VALID_TICKS_SQL = r"""
valid AS (
  SELECT DISTINCT tick_id,
         upper(regexp_replace(commodity, '^\s+|\s+$', '', 'g')) AS commodity, price, "timestamp"
  FROM price_ticks
  WHERE price IS NOT NULL AND "timestamp" IS NOT NULL
    AND upper(regexp_replace(commodity, '^\s+|\s+$', '', 'g')) <> ''
)"""

TRAINING_ELIGIBILITY_SQL = f"""
WITH {VALID_TICKS_SQL},
c AS (SELECT commodity, count(*) AS n FROM valid GROUP BY commodity)
SELECT commodity, n, least(n, 4800), least(n, 4800) >= 70, greatest(least(n, 4800) - 60, 0)
FROM c
"""

_TRAINING_ROWS_SQL = f"""
WITH {VALID_TICKS_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY commodity
                                   ORDER BY "timestamp" DESC, tick_id DESC) AS rk FROM valid),
t AS (SELECT *, count(*) OVER (PARTITION BY commodity) AS m FROM r WHERE rk <= 4800),
s AS (SELECT *, m - rk AS pos, min(price) OVER (PARTITION BY commodity) AS lo,
             max(price) OVER (PARTITION BY commodity) AS hi FROM t),
sc AS (SELECT *, (price - lo) / CASE WHEN hi - lo = 0 THEN 1 ELSE hi - lo END AS scaled FROM s)"""

MINMAX_SCALE_SQL = _TRAINING_ROWS_SQL + """
SELECT tick_id, commodity, price, scaled, lo, hi FROM sc
"""

CHRONOLOGICAL_SPLIT_SQL = _TRAINING_ROWS_SQL + """
SELECT commodity, CAST(pos - 60 AS INT), tick_id,
       CASE WHEN pos - 60 < floor((m - 60) * 0.8) THEN 'train' ELSE 'test' END
FROM sc WHERE m >= 70 AND pos >= 60
"""

FORECAST_METRICS_SQL = _TRAINING_ROWS_SQL + """,
q AS (SELECT commodity, pos, m, scaled AS label,
             lag(scaled) OVER (PARTITION BY commodity ORDER BY pos) AS pred FROM sc WHERE m >= 70),
e AS (SELECT *, CASE WHEN pos - 60 < floor((m - 60) * 0.8) THEN 'train' ELSE 'test' END AS split
      FROM q WHERE pos >= 60),
g AS (SELECT commodity,
             sqrt(avg(CASE WHEN split = 'train' THEN (pred - label) ^ 2 END)) AS tr,
             sqrt(avg(CASE WHEN split = 'test' THEN (pred - label) ^ 2 END)) AS te,
             avg(CASE WHEN split = 'test' THEN abs(pred - label) END) AS mae
      FROM e GROUP BY commodity)
SELECT commodity, tr, te, mae, CASE WHEN te IS NOT NULL THEN greatest(0, 1 - te) END FROM g
"""
