"""KPI jobs over stored price ticks: the five KPI tables, their refresh, serving and summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import norm_code, utc_date
from ledgerline.operators import kpis as K
from ledgerline.operators import summaries as S
from ledgerline.schemas import TICKS
from ledgerline.session import fresh_dir
from ledgerline.sources import versions
from ledgerline.sources.tables import read_if_exists, read_table, stored
from ledgerline.sources.ticks import passing_ticks as passing
from ledgerline.sources.ticks import valid_ticks

_KPI_TICK_COLUMNS = ["tick_id", "commodity", "price", "timestamp"]


def load_valid_ticks(spark: SparkSession, base_dir: str,
                     columns: list[str] | None = None) -> DataFrame:
    """Valid, de-duplicated ticks of the ``price_ticks`` table."""
    return valid_ticks(read_table(spark, base_dir, "price_ticks"), columns or _KPI_TICK_COLUMNS)


def overall_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.overall_kpis(load_valid_ticks(spark, base_dir))


def daily_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.daily_kpis(load_valid_ticks(spark, base_dir))


def weekly_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.weekly_kpis(load_valid_ticks(spark, base_dir))


def monthly_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.monthly_kpis(load_valid_ticks(spark, base_dir))


def passing_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised ticks that pass validation, re-delivered copies still included."""
    return passing(read_table(spark, base_dir, "price_ticks"))


def momentum_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.momentum_kpis(K.tick_changes(passing_ticks(spark, base_dir), deduplicate=True))


def tick_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.tick_changes(passing_ticks(spark, base_dir), deduplicate=True)


def price_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.price_summary(load_valid_ticks(spark, base_dir))


def intraday_rollup(spark: SparkSession, base_dir: str, grain: str = "hour", out_dir: str | None = None) -> DataFrame:
    """Hourly or minute price bars, stored with the daily KPI table that is built from them."""
    out_dir = out_dir or fresh_dir(spark, "intraday")
    bars = K.intraday_bars(load_valid_ticks(spark, base_dir), grain)
    bars.write.mode("overwrite").parquet(f"{out_dir}/bars")
    written = spark.read.schema(bars.schema).parquet(f"{out_dir}/bars")
    K.daily_from_bars(written).write.mode("overwrite").parquet(f"{out_dir}/daily_kpis")
    return written


def kpi_commodities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct commodities with valid ticks, their 1-based position and the total."""
    from ledgerline.operators.ranking import global_positions
    names = load_valid_ticks(spark, base_dir, ["commodity"]).select("commodity").distinct()
    ranked = global_positions(names, [F.col("commodity").cast("binary")], "position")
    total = names.agg(F.count(F.lit(1))).scalar()
    return ranked.select("commodity", "position", total.alias("total"))


def write_kpi_tables(spark: SparkSession, summaries: DataFrame, out_dir: str,
                     kinds: list[str] | None = None) -> dict[str, str]:
    """Write the KPI tables, which follow from hour summaries, as Parquet by commodity and as CSV with a header.

    Returns kind -> Parquet path.
    """
    from concurrent.futures import ThreadPoolExecutor

    writers = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(kind: str) -> str:
        table = S.kpi_table(summaries, kind)
        path = f"{out_dir}/{kind}_kpis"
        # KPI rows per commodity are few (one per period), so clustering by
        # commodity first writes one file per commodity instead of one per task;
        # a fixed partition count keeps those writes spread over many tasks.
        (table.repartition(writers, "commodity").write.mode("overwrite")
         .partitionBy("commodity").parquet(path))
        written = spark.read.schema(table.schema).parquet(path)
        (written.select(*table.columns).write.mode("overwrite").option("header", True)
         .csv(f"{out_dir}/{kind}_kpis_csv"))
        return path

    # The five tables are independent jobs; submitting them together lets the
    # scheduler overlap them instead of running one table at a time.
    chosen = list(kinds or K.KPI_KINDS)
    with ThreadPoolExecutor(max_workers=len(chosen)) as pool:
        return dict(zip(chosen, pool.map(write, chosen)))


def read_kpi_table(spark: SparkSession, kpi_dir: str, kind: str, as_of: dt.datetime | None = None) -> DataFrame:
    """A KPI table of the last complete refresh, or of the last up to ``as_of``, in its canonical column order."""
    if kind not in K.KPI_KINDS:
        raise ValueError(f"unknown KPI kind {kind!r}; expected one of {K.KPI_KINDS}")
    # With the schema given, an empty table reads as no rows and a code like 0700 stays text.
    empty = spark.createDataFrame([], TICKS)
    df = spark.read.schema(K.kpi_table(empty, kind).schema).parquet(
        f"{versions.current(spark, kpi_dir, as_of)}/{kind}_kpis")
    if kind == "overall":
        cols = K.OVERALL_COLUMNS
    elif kind == "momentum":
        cols = K.MOMENTUM_COLUMNS
    else:
        cols = ["commodity", *K.PERIOD_KEYS[kind], *K.period_columns(kind)]
    return df.select(*cols)


def kpi_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute and store the five KPI tables; one row per kind with the rows written.

    Ticks are read once, for the hour summaries; all five tables are made from those.
    They become readable together, when all are complete; refreshes before stay as they are.
    """
    out_dir = out_dir or fresh_dir(spark, "kpis")
    summaries = stored(S.hour_summaries(passing_ticks(spark, base_dir)), "hour_summaries")
    versions.publish(spark, out_dir, lambda folder: write_kpi_tables(spark, summaries, folder))
    counts = [read_kpi_table(spark, out_dir, kind).groupBy()
              .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(kind).alias("kind"), "rows")
              for kind in K.KPI_KINDS]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def read_kpis(spark: SparkSession, base_dir: str, kind: str = "overall",
              commodity: str = "gold", kpi_dir: str | None = None) -> DataFrame:
    """One commodity's rows of a stored KPI table; the commodity's case and padding are ignored.

    Only the partition of that commodity is read.  Without ``kpi_dir`` the
    tables are first refreshed from ``price_ticks`` into a fresh folder.
    """
    if kind not in K.KPI_KINDS:
        raise ValueError(f"unknown KPI kind {kind!r}; expected one of {K.KPI_KINDS}")
    if kpi_dir is None:
        kpi_dir = fresh_dir(spark, "kpis")
        kpi_refresh(spark, base_dir, kpi_dir).collect()
    wanted = spark.range(1).select(norm_code(F.lit(commodity)).alias("c")).first()["c"]
    return read_kpi_table(spark, kpi_dir, kind).where(F.col("commodity") == F.lit(wanted))


def kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per commodity: overall average and count, latest day/week/month averages, win rate."""
    summaries = stored(S.hour_summaries(passing_ticks(spark, base_dir)), "hour_summaries")
    return K.latest_kpi_rows(*[S.kpi_table(summaries, kind) for kind in K.KPI_KINDS])


# DuckDB statements over the raw tables that state what the KPI jobs return; the
# tests compare the jobs with them.  VALID_TICKS_SQL is the shared validation step.
VALID_TICKS_SQL = r"""
valid AS (
  SELECT DISTINCT tick_id,
         upper(regexp_replace(commodity, '^\s+|\s+$', '', 'g')) AS commodity,
         price, "timestamp", coalesce(source, 'API') AS source, received_at
  FROM price_ticks
  WHERE price IS NOT NULL AND "timestamp" IS NOT NULL
    AND upper(regexp_replace(commodity, '^\s+|\s+$', '', 'g')) <> ''
)"""

OVERALL_KPIS_SQL = f"""
WITH {VALID_TICKS_SQL}
SELECT commodity, avg(price), max(price), min(price), count(*), stddev_samp(price),
       max(price) - min(price),
       CASE WHEN avg(price) <> 0 THEN stddev_samp(price) / avg(price) * 100 END
FROM valid GROUP BY commodity
"""


def _period_sql(keys: str, group: str) -> str:
    return f"""
WITH {VALID_TICKS_SQL},
p AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM valid),
g AS (
  SELECT commodity, {keys}, avg(price) a, min(price) lo, max(price) hi, count(*) n,
         stddev_samp(price) sd,
         arg_min(price, {{'t': "timestamp", 'i': tick_id}}) f,
         arg_max(price, {{'t': "timestamp", 'i': tick_id}}) l
  FROM p GROUP BY commodity, {group})
SELECT commodity, {group}, a, lo, hi, n, sd, hi - lo,
       CASE WHEN f = 0 THEN 0 ELSE (l - f) / f * 100 END
FROM g
"""


DAILY_KPIS_SQL = _period_sql("d AS date", "date")
WEEKLY_KPIS_SQL = _period_sql("CAST(isoyear(d) AS INT) AS year, CAST(week(d) AS INT) AS week",
                              "year, week")
MONTHLY_KPIS_SQL = _period_sql("CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month",
                               "year, month")

TICK_CHANGES_SQL = f"""
WITH {VALID_TICKS_SQL},
c AS (SELECT tick_id, commodity, "timestamp", price,
             lag(price) OVER (PARTITION BY commodity ORDER BY "timestamp", tick_id) AS prev
      FROM valid)
SELECT tick_id, commodity, "timestamp", price, prev, price - prev,
       CASE WHEN prev = 0 THEN 0 ELSE (price - prev) / prev * 100 END
FROM c
"""

MOMENTUM_KPIS_SQL = f"""
WITH {VALID_TICKS_SQL},
c AS (SELECT commodity, price,
             lag(price) OVER (PARTITION BY commodity ORDER BY "timestamp", tick_id) AS prev
      FROM valid),
d AS (SELECT commodity, price - prev AS ch,
             CASE WHEN prev = 0 THEN 0 ELSE (price - prev) / prev * 100 END AS pct FROM c),
g AS (SELECT commodity, avg(ch) a, avg(pct) ap, stddev_samp(pct) sd,
             count(*) FILTER (WHERE ch > 0) pos, count(*) FILTER (WHERE ch < 0) neg
      FROM d GROUP BY commodity)
SELECT commodity, a, ap, sd, pos, neg,
       CASE WHEN pos + neg > 0 THEN pos / (pos + neg) * 100 END
FROM g
"""

PRICE_SUMMARY_SQL = f"""
WITH {VALID_TICKS_SQL}
SELECT commodity, count(*), CAST(round(avg(CAST(price AS DECIMAL(28,8))), 2) AS DOUBLE), round(min(price), 2), round(max(price), 2),
       round(stddev_samp(price), 2)
FROM valid GROUP BY commodity
"""

KPI_COMMODITIES_SQL = f"""
WITH {VALID_TICKS_SQL},
c AS (SELECT DISTINCT commodity FROM valid)
SELECT commodity, CAST(row_number() OVER (ORDER BY CAST(commodity AS BLOB)) AS INT),
       count(*) OVER ()
FROM c
"""


KPI_REVISIONS_SQL = f"""
WITH {VALID_TICKS_SQL},
p AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS d,
             received_at <= (SELECT max(received_at) FROM valid) - INTERVAL 30 DAY AS early FROM valid),
k AS (SELECT commodity, d, count(*) FILTER (early) AS old_n, count(*) AS n, avg(price) FILTER (early) AS old_a, avg(price) AS a,
             arg_min(price, {{'t': "timestamp", 'i': tick_id}}) FILTER (early) AS old_f, arg_max(price, {{'t': "timestamp", 'i': tick_id}}) FILTER (early) AS old_l,
             arg_min(price, {{'t': "timestamp", 'i': tick_id}}) AS f, arg_max(price, {{'t': "timestamp", 'i': tick_id}}) AS l
      FROM p GROUP BY commodity, d)
SELECT commodity, d, CASE WHEN old_n = 0 THEN 'added' ELSE 'revised' END, nullif(old_n, 0), n, old_a, a,
       CASE WHEN old_f = 0 THEN 0 ELSE (old_l - old_f) / old_f * 100 END, CASE WHEN f = 0 THEN 0 ELSE (l - f) / f * 100 END
FROM k WHERE n <> old_n
"""


def _valid_with_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_valid_ticks(spark, base_dir, ["tick_id", "commodity", "price", "timestamp",
                                              "received_at"])


def default_cutoff(spark: SparkSession, base_dir: str):
    """Seven days before the latest arrival: the window a late batch is merged from by default."""
    latest = read_table(spark, base_dir, "price_ticks").agg(F.max("received_at")).first()[0]
    return None if latest is None else latest - dt.timedelta(days=7)


def merge_daily_kpis(spark: SparkSession, ticks: DataFrame, batch: DataFrame, table_dir: str,
                     staging_dir: str) -> None:
    """Merge a batch of valid ticks into the daily KPI table partitioned by date.

    Every (commodity, date) with a tick in the batch is recomputed over all
    valid ticks of that day (``ticks`` already includes the batch); new days
    are inserted; partitions (dates) the batch does not touch are not read
    or rewritten.  Replacing whole days makes a repeated merge a no-op.
    """
    keys = batch.select("commodity", utc_date("timestamp").alias("date")).distinct()
    dates = keys.select("date").distinct()
    span = dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if span["lo"] is None:
        return
    # Only ticks of the affected days are needed: a timestamp range the scan can prune by.
    lo = dt.datetime.combine(span["lo"], dt.time(), dt.timezone.utc)
    hi = dt.datetime.combine(span["hi"] + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    in_range = ticks.where((F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi)))
    day_ticks = (in_range.withColumn("date", utc_date("timestamp"))
                 .join(keys, ["commodity", "date"], "left_semi").drop("date"))
    recomputed = K.daily_kpis(day_ticks)
    table = spark.read.schema(recomputed.schema).parquet(table_dir)
    kept = (table.join(dates, "date", "left_semi")
            .join(keys, ["commodity", "date"], "left_anti"))
    columns = ["commodity", "date", *K.period_columns("daily")]
    merged = kept.select(*columns).unionByName(recomputed.select(*columns))
    merged.write.mode("overwrite").parquet(staging_dir)
    (spark.read.parquet(staging_dir).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(table_dir))


def daily_kpi_upsert(spark: SparkSession, base_dir: str, cutoff=None,
                     out_dir: str | None = None) -> DataFrame:
    """Build the daily table from ticks received before ``cutoff``, merge the later ones, return it.

    The returned table equals the daily KPIs over all valid ticks; merging
    the same late batch again changes nothing.
    """
    out_dir = out_dir or fresh_dir(spark, "daily_upsert")
    cutoff = cutoff or default_cutoff(spark, base_dir)
    ticks = _valid_with_arrival(spark, base_dir)
    table_dir = f"{out_dir}/daily_kpis"
    early = ticks.where(F.col("received_at") < F.lit(cutoff))
    (K.daily_kpis(early).write.mode("overwrite").partitionBy("date").parquet(table_dir))
    batch = ticks.where(F.col("received_at") >= F.lit(cutoff))
    merge_daily_kpis(spark, ticks, batch, table_dir, fresh_dir(spark, "kpi_merge"))
    return spark.read.schema(K.daily_kpis(early).schema).parquet(table_dir).select("commodity", "date", *K.period_columns("daily"))


def kpi_revisions(spark: SparkSession, base_dir: str, earlier: dt.datetime | None = None, later: dt.datetime | None = None,
                  table_dir: str | None = None) -> DataFrame:
    """Refresh the daily KPI table as of two times and show which days the later refresh added or revised.

    A refresh holds the ticks received by its time.  By default the later one
    takes all ticks and the earlier one those up to 30 days before.
    """
    table_dir = table_dir or fresh_dir(spark, "daily_versions")
    later = later or passing_ticks(spark, base_dir).agg(F.max("received_at")).first()[0]
    earlier = earlier or later and later - dt.timedelta(days=30)
    ticks = _valid_with_arrival(spark, base_dir)
    tables = []
    for at in (earlier, later):
        daily = K.daily_kpis(ticks.where(F.col("received_at") <= F.lit(at)))
        versions.publish(spark, table_dir, lambda folder: daily.write.parquet(folder), at)
        tables.append(spark.read.schema(daily.schema).parquet(versions.current(spark, table_dir, at)))
    return K.revisions(*tables)


def merge_summaries(spark: SparkSession, ticks: DataFrame, batch: DataFrame, table_dir: str) -> None:
    """Add a batch of ticks to the table of hour summaries, which is partitioned by date.

    Hours that the table lacks are summed up from the batch alone.  ``ticks``,
    which hold the batch too, are read only where late ticks fall into hours that
    it has, and only for the time of those.  Merging a batch again changes nothing.
    """
    named = batch.select("*", S.tick_hour().alias("hour"))
    hours = stored(named.select("commodity", "hour").distinct(), "batch_hours")
    table = read_if_exists(spark, table_dir)
    late = None if table is None else table.join(hours.select(utc_date("hour").alias("date")).distinct(), "date", "left_semi").join(
        hours, ["commodity", "hour"], "left_semi").select("commodity", "hour")
    if late is None:
        added = S.hour_summaries(named)
    else:
        late = stored(late, "late_hours")
        added = S.hour_summaries(named.join(late, ["commodity", "hour"], "left_anti"))
        ends = late.agg(F.min("hour"), F.max("hour") + F.expr("interval 1 hour")).first()
        if ends[0] is not None:
            again = ticks.where((F.col("timestamp") >= F.lit(ends[0])) & (F.col("timestamp") < F.lit(ends[1])))
            again = again.select("*", S.tick_hour().alias("hour")).join(late, ["commodity", "hour"], "left_semi")
            added = added.union(S.hour_summaries(again))
    added = stored(added.withColumn("date", utc_date("hour")), "added_summaries")
    if table is not None:
        kept = (table.join(added.select("date").distinct(), "date", "left_semi").join(late, ["commodity", "hour"], "left_anti"))
        added = stored(added.unionByName(kept), "merged_summaries")
    # Only the dates that gained ticks are replaced.
    (added.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(table_dir))


def momentum_upsert(spark: SparkSession, base_dir: str, cutoff=None, table_dir: str | None = None) -> DataFrame:
    """Momentum KPIs from a summary table that is built from earlier ticks and then takes in those received from ``cutoff`` on."""
    table_dir = table_dir or fresh_dir(spark, "momentum_summaries")
    cutoff = F.lit(cutoff or default_cutoff(spark, base_dir))
    ticks = passing_ticks(spark, base_dir)
    for batch in ticks.where(F.col("received_at") < cutoff), ticks.where(F.col("received_at") >= cutoff):
        merge_summaries(spark, ticks, batch, table_dir)
    return S.momentum_kpis(spark.read.parquet(table_dir))


def daily_return_correlation(spark: SparkSession, base_dir: str, min_days: int = 30) -> DataFrame:
    from ledgerline.operators.risk import return_correlation
    return return_correlation(K.daily_kpis(load_valid_ticks(spark, base_dir)), min_days)


def value_at_risk(spark: SparkSession, base_dir: str, include_portfolio: bool = True) -> DataFrame:
    from ledgerline.operators.risk import value_at_risk as var
    return var(K.daily_kpis(load_valid_ticks(spark, base_dir)), include_portfolio)


DAILY_RETURN_CORRELATION_SQL = _period_sql("d AS date", "date").replace(
    "SELECT commodity, date, a, lo, hi, n, sd, hi - lo,", "SELECT commodity, date,").replace(
    "CASE WHEN f = 0 THEN 0 ELSE (l - f) / f * 100 END\nFROM g",
    "CASE WHEN f = 0 THEN 0 ELSE (l - f) / f * 100 END AS r\nFROM g")
DAILY_RETURN_CORRELATION_SQL = f"""
WITH d AS ({DAILY_RETURN_CORRELATION_SQL}),
p AS (SELECT a.commodity AS ca, b.commodity AS cb, a.r AS x, b.r AS y
      FROM d a JOIN d b ON a.date = b.date
      WHERE CAST(a.commodity AS BLOB) < CAST(b.commodity AS BLOB))
SELECT ca, cb, count(*),
       CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN NULL ELSE corr(x, y) END
FROM p GROUP BY ca, cb HAVING count(*) >= 30
"""
