import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import prices as PR
from ledgerline.operators import quotes as Q
from ledgerline.plans import prices as P
from ledgerline.schemas import INSTRUMENTS, QUOTE_PAYLOADS
from ledgerline.sources.ticks import valid_ticks
from tests.helpers import raw_ticks, ts
from tests.oracle import check_against_sql

ORACLE_CASES = [
    (P.latest_prices, P.LATEST_PRICES_SQL),
    (P.price_history, P.PRICE_HISTORY_SQL),
    (P.recent_price_stats, P.RECENT_PRICE_STATS_SQL),
    (P.late_tick_report, P.LATE_TICK_REPORT_SQL),
    (P.tick_rejects_report, P.TICK_REJECTS_REPORT_SQL),
    (P.parsed_quotes, P.QUOTE_TICKS_SQL),
    (P.resolve_symbols, P.RESOLVE_SYMBOLS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, sf001, job, sql):
    check_against_sql(job(spark, sf001), sf001, sql)


def test_rejects_sum_to_rows(spark, sf001):
    report = P.tick_rejects_report(spark, sf001)
    total = report.agg(F.sum("ticks")).first()[0]
    assert total == spark.read.parquet(f"{sf001}/price_ticks.parquet").count()


def test_ties_break_by_tick_id(spark):
    ticks = valid_ticks(raw_ticks(spark, [
        (1, "GOLD", 1.0, "2024-01-01 10:00", None),
        (3, "GOLD", 3.0, "2024-01-01 10:00", "Metals Feed"),
        (2, "GOLD", 2.0, "2024-01-01 10:00", None),
        (9, "GOLD", 9.0, "2024-01-01 09:00", None),
    ]))
    latest = PR.latest_prices(ticks).first()
    assert (latest.tick_id, latest.price, latest.source) == (3, 3.0, "Metals Feed")
    hist = PR.price_history(ticks, n=3, commodity=" gold").collect()
    assert [(r.rank, r.tick_id) for r in hist] == [(1, 3), (2, 2), (3, 1)]
    stats = PR.recent_price_stats(ticks, days=1, rows_per_day=2).first()
    assert (stats.current_price, stats.n, stats.lowest) == (3.0, 2, 2.0)


def test_tick_ingest_rerun(spark, sf0001, scratch):
    first = P.tick_ingest(spark, sf0001, scratch + "/t", scratch + "/q").count()
    again = P.tick_ingest(spark, sf0001, scratch + "/t", scratch + "/q").count()
    assert first == again == P.ticks_of(spark, sf0001).count()
    reasons = {r.reason for r in spark.read.parquet(scratch + "/q").collect()}
    assert reasons <= {"missing_commodity", "missing_price", "missing_timestamp"}


def test_csv_round_trip(spark, scratch):
    ticks = raw_ticks(spark, [
        (1, "GOLD", 1.5, "2024-01-01 10:00:00.123456", 'a "quoted", source'),
        (2, "OIL", -2.25, "2024-01-01 11:00", "two\nlines"),
        (3, "OIL", 0.0, "2024-01-01 12:00", None),
    ])
    ticks.write.parquet(scratch + "/price_ticks.parquet")
    back = P.export_ticks_csv(spark, scratch, scratch + "/csv")
    expected = P.ticks_of(spark, scratch, P.EXPORT_COLUMNS).select(*P.EXPORT_COLUMNS)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    oil = P.read_tick_csv(spark, scratch + "/csv/by_commodity/commodity=OIL", with_commodity=False)
    assert sorted(r.tick_id for r in oil.collect()) == [2, 3]


def payloads(spark, rows):
    data = [(i, poll, feed, key, ts("2024-01-01 10:00") + dt.timedelta(seconds=i), status, body)
            for i, poll, feed, key, status, body in rows]
    return spark.createDataFrame(data, QUOTE_PAYLOADS)


def test_payload_parsing(spark):
    df = payloads(spark, [
        (1, 1, "primary", "gold", 200, '{"price": 2000.5}'),
        (2, 1, "primary", "silver", 200, '{"price": "24.10"}'),
        (3, 1, "primary", "oil", 200, '{"price": 0}'),
        (4, 1, "primary", "gas", 200, '{}'),
        (5, 1, "primary", "gas", 200, '{"price": 3.5'),
        (6, 1, "primary", "gas", 200, '<html>oops</html>'),
        (7, 1, "primary", "gas", 200, None),
        (8, 1, "primary", "gas", 500, '{"price": 3.5}'),
        (9, 1, "primary", "gas", 200, '{"price": null}'),
        (10, 1, "primary", "gas", 200, '{"price": "abc"}'),
        (11, 1, "primary", "gas", 200, '[{"price": 3.5}]'),
        (12, 1, "primary", "gas", 200, '{"price": true}'),
        (1, 1, "primary", "gold", 200, '{"price": 2000.5}'),  # landed twice
    ])
    got = sorted((r.payload_id, r.commodity, r.price) for r in Q.quote_ticks(df).collect())
    assert got == [(1, "GOLD", 2000.5), (2, "SILVER", 24.10)]
    health = Q.feed_health(df).first()
    assert (health.payloads, health.ok, health.usable) == (12, 11, 2)
    assert health.usable + health.unparsable + health.zero_or_missing == health.ok


def test_source_preference(spark):
    inst = spark.createDataFrame([("OIL", "Crude Oil", "C", 2, 75.0)], INSTRUMENTS)
    df = payloads(spark, [
        (1, 1, "primary", "gold", 200, '{"price": 2000}'),
        (2, 1, "backup", "gold", 200, '{"price": 1990}'),
        (3, 1, "backup", "silver", 200, '{"price": 24}'),
        (4, 1, "backup", "oil", 200, '{"price": 70}'),
        (5, 1, "primary", "copper", 503, None),
        (6, 1, "primary", "silver", 200, '{"price": 0}'),
    ])
    rows = {r.request_key: (r.price, r.source) for r in Q.best_source_quotes(df, inst).collect()}
    assert rows == {"gold": (2000.0, "primary"), "silver": (24.0, "backup")}
    based = {r.request_key: (r.price, r.source)
             for r in Q.best_source_quotes(df, inst, use_base=True).collect()}
    assert based["oil"] == (75.0, "base") and based["copper"] == (100.0, "base")


def test_board_rows(spark):
    inst = spark.createDataFrame([("GOLD", "Gold", "G", 1, 2000.0),
                                  ("BRENT", None, "B", None, 80.0)], INSTRUMENTS)
    ticks = valid_ticks(raw_ticks(spark, [(1, "gold", 1234.5, "2024-01-15 10:30", None),
                                          (2, "BRENT", 80.0, "2024-01-15 10:30", None)]))
    rows = PR.price_board(inst, ticks).collect()
    assert [(r.name, r.price_text, r.source, r.time_text) for r in rows] == [
        ("GOLD", "$1,234.50", "API", "2024-01-15 10:30")]


def test_read_ticks_formats(spark, sf0001, scratch):
    from ledgerline.sources.tables import read_table, read_ticks
    raw = read_table(spark, sf0001, "price_ticks")
    raw.write.option("header", True).csv(scratch + "/csv")
    raw.write.json(scratch + "/json")
    for fmt, path in [("csv", scratch + "/csv"), ("json", scratch + "/json"),
                      ("parquet", f"{sf0001}/price_ticks.parquet")]:
        back = read_ticks(spark, path, fmt)
        assert back.schema == raw.schema
        assert back.count() == raw.count()
    with pytest.raises(ValueError):
        read_ticks(spark, scratch, "xml")


def test_iso_minute_text(spark):
    from ledgerline.functions.columns import iso_minute_text
    cases = ["2024-01-15T10:30:00+05:30", "junk", "2024", "2024-02-30T10:00", "2024-01-15",
             "2024-01-15 23:59:59.123Z"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r[0] for r in df.select(iso_minute_text("t")).collect()]
    assert got == ["2024-01-15 10:30", "junk", "2024", "2024-02-30T10:00", "2024-01-15 00:00",
                   "2024-01-15 23:59"]


def test_export_reads_the_ticks_once(spark, scratch, monkeypatch):
    ticks = raw_ticks(spark, [(1, "GOLD", 1.5, "2024-01-01 00:00", ""), (2, "OIL", 2.0, "2024-01-01 00:01", 'a "b",\nc'), (3, "OIL", 3.0, "2024-01-01 00:02", None)])
    passed = spark.sparkContext.accumulator(0)

    def seen(tick_id):
        passed.add(1)
        return tick_id

    monkeypatch.setattr(P, "ticks_of", lambda *_: ticks.withColumn("tick_id", F.udf(seen, "long").asNondeterministic()("tick_id")))
    combined = P.export_ticks_csv(spark, "", scratch + "/csv")
    assert passed.value == 3
    rows = {tuple(r) for r in combined.collect()}
    assert {(r[0], r[1], r[4]) for r in rows} == {(1, "GOLD", ""), (2, "OIL", 'a "b",\nc'), (3, "OIL", None)}
    for code in "GOLD", "OIL":
        folder = P.read_tick_csv(spark, f"{scratch}/csv/by_commodity/commodity={code}", with_commodity=False)
        assert {(r.tick_id, code, r.price, r.timestamp, r.source) for r in folder.collect()} == {r for r in rows if r[1] == code}


def test_archive_lines_are_judged_once(spark, scratch):
    spark.createDataFrame([(1, "gold", 2.0, "2024-01-01T10:00:00", None), (2, "gold", 2.0, "01/02/2024", None)],
                          "tick_id long, commodity string, price double, time string, source string").write.options(**P.CSV_OPTIONS).csv(f"{scratch}/lines")
    judged = P.import_price_archive(spark, P.read_price_archive(spark, f"{scratch}/lines"), f"{scratch}/ticks", f"{scratch}/bad")
    assert {(r.tick_id, r.reason) for r in judged.collect()} == {(1, None), (2, "bad_timestamp")}
    assert not any(f"{scratch}/lines" in path for path in judged.inputFiles())
