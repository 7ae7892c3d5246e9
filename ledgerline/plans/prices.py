"""Price jobs: tick ingestion and quarantine, price views, exports and quote-feed ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import prices as PR
from ledgerline.operators import quotes as Q
from ledgerline.operators.alerts import latest_ticks
from ledgerline.plans.alerts import AsOf, _as_of
from ledgerline.schemas import QUOTE_TICKS, TICKS
from ledgerline.session import fresh_dir
from ledgerline.sources.logs import append_new_rows
from ledgerline.sources.tables import read_table, stored
from ledgerline.sources.ticks import (
    TICK_COLUMNS, append_rejects, append_ticks, archived_ticks, passing_ticks, read_tick_table,
    rejected_ticks, tick_issues, valid_ticks,
)

EXPORT_COLUMNS = ["tick_id", "commodity", "price", "timestamp", "source"]
# CSV options for exports: RFC 4180 quoting (a quote inside a value is doubled),
# records may span lines, timestamps keep microseconds and an explicit offset.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "nullValue": "\\N", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def ticks_of(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return valid_ticks(read_table(spark, base_dir, "price_ticks"), columns or TICK_COLUMNS)


def tick_ingest(spark: SparkSession, base_dir: str, table_dir: str | None = None,
                quarantine_dir: str | None = None) -> DataFrame:
    """Append valid ticks to the tick table (partitioned by commodity) and rejects to the quarantine.

    Both appends skip ids already stored, so re-running on the same input adds
    nothing.  Returns the tick table.
    """
    root = fresh_dir(spark, "ticks") if table_dir is None or quarantine_dir is None else None
    table_dir = table_dir or f"{root}/ticks"
    quarantine_dir = quarantine_dir or f"{root}/quarantine"
    raw = read_table(spark, base_dir, "price_ticks")
    append_ticks(spark, valid_ticks(raw), table_dir)
    append_rejects(spark, rejected_ticks(raw), quarantine_dir)
    return read_tick_table(spark, table_dir)


def tick_rejects_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.tick_outcomes(read_table(spark, base_dir, "price_ticks"))


def late_tick_report(spark: SparkSession, base_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    ticks = ticks_of(spark, base_dir, ["commodity", "timestamp", "received_at"])
    return PR.late_ticks(ticks, lateness_seconds)


def passing_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid ticks with re-delivered copies kept: enough for latest-value results."""
    return passing_ticks(read_table(spark, base_dir, "price_ticks"))


def latest_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.latest_prices(passing_of(spark, base_dir))


def price_history(spark: SparkSession, base_dir: str, n: int = 100,
                  commodity: str | None = None) -> DataFrame:
    return PR.price_history(passing_of(spark, base_dir), n, commodity)


def recent_ticks(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The newest ticks over all commodities together, for a live feed."""
    return PR.recent_ticks(ticks_of(spark, base_dir, ["tick_id", "commodity", "price", "timestamp", "source"]), n)


def tick_cleansing(spark: SparkSession, base_dir: str, factor: float = 10.0, out_dir: str | None = None) -> DataFrame:
    """Valid ticks with what is wrong with their price; clean ones and others are stored apart."""
    out_dir = out_dir or fresh_dir(spark, "cleansed")
    judged = tick_issues(ticks_of(spark, base_dir, ["tick_id", "commodity", "price", "timestamp"]), factor)
    judged.where("issue is null").write.mode("overwrite").parquet(f"{out_dir}/clean")
    judged.where("issue is not null").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.schema(judged.schema).parquet(f"{out_dir}/clean", f"{out_dir}/quarantine")


def recent_price_stats(spark: SparkSession, base_dir: str, days: int = 7,
                       rows_per_day: int = 24) -> DataFrame:
    return PR.recent_price_stats(passing_of(spark, base_dir), days, rows_per_day)


def price_board(spark: SparkSession, base_dir: str) -> DataFrame:
    return PR.price_board(read_table(spark, base_dir, "instruments"), passing_of(spark, base_dir))


def log_prices(spark: SparkSession, base_dir: str, as_of: AsOf = None,
               log_dir: str | None = None) -> DataFrame:
    """Append each commodity's latest price at or before ``as_of`` to the price log.

    Keyed by (commodity, logged_at): a re-run with the same ``as_of`` appends nothing.
    """
    log_dir = log_dir or fresh_dir(spark, "price_log")
    when = _as_of(spark, base_dir, as_of)
    ticks = passing_of(spark, base_dir)
    latest = latest_ticks(ticks.where(F.col("timestamp") <= when))
    rows = latest.select("commodity", "price", when.alias("logged_at"))
    append_new_rows(spark, rows, log_dir, ["commodity", "logged_at"], "logged_at")
    return spark.read.parquet(log_dir).select("commodity", "price", "logged_at")


def export_ticks_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid ticks as CSV: one folder per commodity and one combined export.

    Ticks are de-duplicated once, for the combined export; the folders are made from that.
    Returns the combined export read back with the same options and schema.
    """
    out_dir = out_dir or fresh_dir(spark, "tick_csv")
    ticks_of(spark, base_dir, EXPORT_COLUMNS).select(*EXPORT_COLUMNS).write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{out_dir}/all")
    ticks = read_tick_csv(spark, f"{out_dir}/all")
    # Rebalancing lets adaptive execution group small commodities into one task
    # and split a dominant one over several before the per-commodity write.
    (ticks.hint("rebalance", "commodity").write.mode("overwrite").options(**CSV_OPTIONS)
     .partitionBy("commodity").csv(
        f"{out_dir}/by_commodity"))
    return ticks


def read_tick_csv(spark: SparkSession, path: str, with_commodity: bool = True) -> DataFrame:
    """Read a tick CSV export with its schema (a per-commodity folder has no commodity column)."""
    fields = [f for f in TICKS.fields if f.name in EXPORT_COLUMNS
              and (with_commodity or f.name != "commodity")]
    from pyspark.sql.types import StructType
    return spark.read.options(**CSV_OPTIONS).schema(StructType(fields)).csv(path)


def read_price_archive(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a CSV price archive, whose times are text."""
    return spark.read.options(**CSV_OPTIONS).schema(
        "tick_id long, commodity string, price double, time string, source string").csv(path)


def import_price_archive(spark: SparkSession, lines: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Append an archive's usable lines to the tick table and the others to a quarantine of their own.

    Importing an archive again adds nothing.  Lines are read and judged once, and kept
    in the work folder for the three uses.  Returns every line with its outcome.  The time of arrival of archived ticks is not known and stays null.
    """
    judged = stored(archived_ticks(lines), "judged_lines")
    usable = judged.where("reason is null").withColumn("received_at", F.lit(None).cast("timestamp"))
    append_ticks(spark, usable, table_dir)
    append_rejects(spark, judged.where("reason is not null"), quarantine_dir)
    return judged


def quote_payload_ingest(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Parse usable quote payloads into ticks and append them to a quote-tick table by payload_id."""
    table_dir = table_dir or fresh_dir(spark, "quote_ticks")
    rows = Q.quote_ticks(read_table(spark, base_dir, "quote_payloads"))
    append_new_rows(spark, rows, table_dir, ["payload_id"], "payload_id")
    return spark.read.schema(QUOTE_TICKS).parquet(table_dir).select(*Q.QUOTE_TICK_COLUMNS)


def parsed_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.quote_ticks(read_table(spark, base_dir, "quote_payloads"))


def best_source_quotes(spark: SparkSession, base_dir: str, use_base: bool = False) -> DataFrame:
    return Q.best_source_quotes(read_table(spark, base_dir, "quote_payloads"),
                                read_table(spark, base_dir, "instruments"), use_base)


def resolve_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.resolve_symbols(read_table(spark, base_dir, "quote_payloads"),
                             read_table(spark, base_dir, "instruments"))


def quote_feed_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.feed_health(read_table(spark, base_dir, "quote_payloads"))


def combine_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored ticks and parsed feed quotes as one series, every row of both kept."""
    ticks = ticks_of(spark, base_dir).select(
        F.lit("ticks").alias("origin"), F.col("tick_id").alias("id"), "commodity", "price",
        "timestamp", "source")
    quotes = parsed_quotes(spark, base_dir).select(
        F.lit("quotes").alias("origin"), F.col("payload_id").alias("id"), "commodity", "price",
        "timestamp", "source")
    return ticks.unionByName(quotes)


# DuckDB statements stating what the price jobs return; the tests compare with them.
VALID_TICKS_SQL = r"""
valid AS (
  SELECT DISTINCT tick_id,
         upper(regexp_replace(commodity, '^\s+|\s+$', '', 'g')) AS commodity,
         price, "timestamp", coalesce(source, 'API') AS source, received_at
  FROM price_ticks
  WHERE price IS NOT NULL AND "timestamp" IS NOT NULL
    AND upper(regexp_replace(commodity, '^\s+|\s+$', '', 'g')) <> ''
)"""

TICK_INGEST_SQL = f"WITH {VALID_TICKS_SQL} SELECT * FROM valid"

LATEST_PRICES_SQL = f"""
WITH {VALID_TICKS_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY commodity
                                   ORDER BY "timestamp" DESC, tick_id DESC) AS rk FROM valid)
SELECT commodity, tick_id, price, "timestamp", source FROM r WHERE rk = 1
"""

PRICE_HISTORY_SQL = f"""
WITH {VALID_TICKS_SQL},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY commodity
                                        ORDER BY "timestamp" DESC, tick_id DESC) AS INT) AS rk
      FROM valid)
SELECT commodity, rk, tick_id, price, "timestamp", source FROM r WHERE rk <= 100
"""

RECENT_PRICE_STATS_SQL = f"""
WITH {VALID_TICKS_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY commodity
                                   ORDER BY "timestamp" DESC, tick_id DESC) AS rk FROM valid)
SELECT commodity, max(price) FILTER (WHERE rk = 1), avg(price), max(price), min(price), count(*)
FROM r WHERE rk <= 168 GROUP BY commodity
"""

LATE_TICK_REPORT_SQL = f"""
WITH {VALID_TICKS_SQL},
d AS (SELECT commodity, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
             epoch_us(received_at) - epoch_us("timestamp") AS delay FROM valid)
SELECT commodity, date, count(*) FILTER (WHERE delay > 3600000000), count(*),
       CAST(floor(max(delay) / 1000000) AS BIGINT)
FROM d GROUP BY commodity, date
HAVING count(*) FILTER (WHERE delay > 3600000000) > 0
"""

TICK_REJECTS_REPORT_SQL = r"""
WITH c AS (
  SELECT tick_id, upper(regexp_replace(commodity, '^\s+|\s+$', '', 'g')) AS code,
         price, "timestamp", count(*) AS copies
  FROM price_ticks GROUP BY ALL),
o AS (
  SELECT CASE WHEN code IS NULL OR code = '' THEN 'missing_commodity'
              WHEN price IS NULL THEN 'missing_price'
              WHEN "timestamp" IS NULL THEN 'missing_timestamp'
              ELSE 'valid' END AS outcome,
         CASE WHEN code <> '' THEN code END AS code, copies
  FROM c)
SELECT outcome, count(*), count(DISTINCT code) FROM o GROUP BY outcome
UNION ALL
SELECT 'repeated_delivery', sum(copies - 1), count(DISTINCT code) FROM o WHERE copies > 1
"""

QUOTE_TICKS_SQL = r"""
WITH p AS (SELECT DISTINCT * FROM quote_payloads),
v AS (
  SELECT *, json_extract(body, '$.price') AS j
  FROM p WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
w AS (
  SELECT payload_id, poll_id, upper(commodity) AS commodity,
         CAST(trim(CAST(j AS VARCHAR), '"') AS DOUBLE) AS price, fetched_at, feed
  FROM v
  WHERE json_type(j) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
     OR (json_type(j) = 'VARCHAR'
         AND regexp_matches(trim(CAST(j AS VARCHAR), '"'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')))
SELECT * FROM w WHERE price > 0
"""

RESOLVE_SYMBOLS_SQL = """
WITH k AS (SELECT DISTINCT commodity AS request_key FROM quote_payloads)
SELECT k.request_key, i.commodity, i.ticker, i.ticker IS NOT NULL
FROM k LEFT JOIN instruments i ON lower(i.commodity) = lower(k.request_key)
"""
