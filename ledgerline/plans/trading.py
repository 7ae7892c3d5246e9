"""Trading jobs over plausible ticks: zero, negative and mistyped prices are left out first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import trading as T
from ledgerline.operators.kpis import distinct_ticks, tick_changes
from ledgerline.plans.kpis import VALID_TICKS_SQL, passing_ticks
from ledgerline.sources.ticks import tick_issues


def clean_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid ticks with a plausible price."""
    return tick_issues(distinct_ticks(passing_ticks(spark, base_dir))).where("issue is null").drop("issue")


def technical_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily moving average, volatility bands, relative strength and MACD per commodity."""
    return T.technical_indicators(clean_ticks(spark, base_dir))


def trading_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekdays and hours of each commodity by their average price move, best first."""
    return T.trading_windows(tick_changes(clean_ticks(spark, base_dir)))


# DuckDB statement over the raw ticks that states what trading_windows returns.
TRADING_WINDOWS_SQL = f"""
WITH {VALID_TICKS_SQL},
level AS (SELECT commodity, quantile_cont(price, 0.5) AS mid FROM valid WHERE price > 0 GROUP BY commodity),
clean AS (SELECT v.* FROM valid v JOIN level USING (commodity)
          WHERE price > 0 AND price <= mid * 10 AND price >= mid / 10),
c AS (SELECT commodity, timezone('UTC', "timestamp") AS t, price,
             lag(price) OVER (PARTITION BY commodity ORDER BY "timestamp", tick_id) AS prev FROM clean),
m AS (SELECT commodity, CAST(isodow(t) AS INT) AS weekday, CAST(hour(t) AS INT) AS hour,
             (price - prev) / prev * 100 AS move FROM c WHERE prev IS NOT NULL),
g AS (SELECT commodity, weekday, hour, count(*) AS moves, avg(move) AS mean,
             count(*) FILTER (WHERE move > 0) * 100.0 / nullif(count(*) FILTER (WHERE move <> 0), 0) AS wins
      FROM m GROUP BY commodity, weekday, hour)
SELECT *, CAST(row_number() OVER (PARTITION BY commodity ORDER BY mean DESC, weekday, hour) AS INT) FROM g
"""
