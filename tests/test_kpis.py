import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import kpis as K
from ledgerline.operators import summaries as S
from ledgerline.plans import kpis as P
from ledgerline.plans import ohlcv as O
from ledgerline.sources import versions
from ledgerline.sources.ticks import passing_ticks, valid_ticks
from tests.helpers import raw_ticks
from tests.oracle import assert_same_rows, check_against_sql

ORACLE_CASES = [
    (P.overall_kpis, P.OVERALL_KPIS_SQL),
    (P.daily_kpis, P.DAILY_KPIS_SQL),
    (P.weekly_kpis, P.WEEKLY_KPIS_SQL),
    (P.monthly_kpis, P.MONTHLY_KPIS_SQL),
    (P.tick_changes, P.TICK_CHANGES_SQL),
    (P.momentum_kpis, P.MOMENTUM_KPIS_SQL),
    (P.momentum_upsert, P.MOMENTUM_KPIS_SQL),
    (P.kpi_revisions, P.KPI_REVISIONS_SQL),
    (P.price_summary, P.PRICE_SUMMARY_SQL),
    (P.kpi_commodities, P.KPI_COMMODITIES_SQL),
    (O.monthly_ohlcv_of, O.MONTHLY_OHLCV_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, sf001, job, sql):
    check_against_sql(job(spark, sf001), sf001, sql)


def one_day(spark):
    return valid_ticks(raw_ticks(spark, [
        (1, "gold", 100.0, "2024-03-01 10:00", None),
        (2, " GOLD", 110.0, "2024-03-01 11:00", "API"),
        (3, "Gold ", 110.0, "2024-03-01 12:00", None),
        (4, "GOLD", 99.0, "2024-03-01 13:00", None),
        (4, "GOLD", 99.0, "2024-03-01 13:00", None),  # re-delivered copy
    ]))


def test_daily_hand_case(spark):
    row = K.daily_kpis(one_day(spark)).first()
    assert row.commodity == "GOLD"
    assert row.avg_daily_price == pytest.approx(104.75)
    assert row.daily_range == pytest.approx(11)
    assert row.daily_volatility == pytest.approx(6.0759, abs=1e-4)
    assert row.daily_return == pytest.approx(-1.0)
    assert row.daily_observations == 4


def test_momentum_hand_case(spark):
    row = K.momentum_kpis(K.tick_changes(one_day(spark))).first()
    assert row.avg_price_change == pytest.approx(-1 / 3)
    assert row.avg_price_change_pct == pytest.approx(0.0)
    assert row.momentum_volatility == pytest.approx(10.0)
    assert (row.positive_moves, row.negative_moves) == (1, 1)
    assert row.win_rate == pytest.approx(50.0)


def test_changes_cross_buckets(spark):
    ticks = valid_ticks(raw_ticks(spark, [
        (1, "OIL", 10.0, "2024-03-01 10:59", None),
        (2, "OIL", 0.0, "2024-03-01 23:00", None),
        (3, "OIL", 5.0, "2024-03-03 01:00", None),
        (5, "OIL", 6.0, "2024-03-03 01:00", None),
    ]))
    rows = {r.tick_id: r for r in K.tick_changes(ticks, bucket_seconds=3600).collect()}
    assert rows[1].prev_price is None and rows[1].change_pct is None
    assert rows[2].prev_price == 10.0 and rows[2].change_pct == pytest.approx(-100.0)
    assert rows[3].prev_price == 0.0 and rows[3].change == 5.0 and rows[3].change_pct == 0.0
    assert rows[5].prev_price == 5.0


def test_single_tick_nulls(spark):
    ticks = valid_ticks(raw_ticks(spark, [(7, "SILVER", 25.0, "2024-01-01 00:00", None)]))
    o = K.overall_kpis(ticks).first()
    assert o.overall_volatility is None and o.volatility_percent is None
    m = K.momentum_kpis(K.tick_changes(ticks)).first()
    assert m.win_rate is None and m.avg_price_change is None and m.positive_moves == 0


def test_iso_week_year(spark):
    ticks = valid_ticks(raw_ticks(spark, [
        (1, "GAS", 3.0, "2024-12-30 05:00", None),
        (2, "GAS", 4.0, "2025-01-02 05:00", None),
    ]))
    rows = K.weekly_kpis(ticks).collect()
    assert [(r.year, r.week, r.weekly_observations) for r in rows] == [(2025, 1, 2)]


def test_zero_first_price_return(spark):
    ticks = valid_ticks(raw_ticks(spark, [
        (1, "GAS", 0.0, "2024-01-01 05:00", None),
        (2, "GAS", 5.0, "2024-01-01 06:00", None),
    ]))
    assert K.daily_kpis(ticks).first().daily_return == 0.0


def test_invalid_ticks_left_out(spark):
    ticks = valid_ticks(raw_ticks(spark, [
        (1, None, 3.0, "2024-12-30 05:00", None),
        (2, "  ", 3.0, "2024-12-30 05:00", None),
        (3, "GAS", None, "2024-12-30 05:00", None),
        (4, "GAS", 1.0, None, None),
        (5, "gas\t", -2.0, "2024-12-30 05:00", None),
    ]))
    assert [(r.tick_id, r.commodity) for r in ticks.collect()] == [(5, "GAS")]


def test_period_counts_sum_to_total(spark, sf001):
    ticks = P.load_valid_ticks(spark, sf001)
    total = ticks.count()
    for kind in ["daily", "weekly", "monthly"]:
        got = K.period_kpis(ticks, kind).agg(F.sum(f"{kind}_observations")).first()[0]
        assert got == total
    bad = K.daily_kpis(ticks).where(
        (F.col("daily_low") > F.col("avg_daily_price") + 1e-9)
        | (F.col("avg_daily_price") > F.col("daily_high") + 1e-9)).count()
    assert bad == 0


def test_kpi_refresh_round_trip(spark, sf0001, scratch):
    counts = {r.kind: r.rows for r in P.kpi_refresh(spark, sf0001, scratch).collect()}
    ticks = P.load_valid_ticks(spark, sf0001)
    assert counts["overall"] == ticks.select("commodity").distinct().count()
    daily = P.read_kpi_table(spark, scratch, "daily")
    assert counts["daily"] == daily.count()
    for kind in K.KPI_KINDS:  # made from hour summaries, so equal to the direct aggregates up to rounding
        table = P.read_kpi_table(spark, scratch, kind)
        expected = [tuple(r) for r in K.kpi_table(ticks, kind).select(*table.columns).collect()]
        assert_same_rows([tuple(r) for r in table.collect()], expected)
        lines = spark.read.schema(table.schema).option("header", True).csv(f"{versions.current(spark, scratch)}/{kind}_kpis_csv")
        assert_same_rows([tuple(r) for r in lines.collect()], expected)
    gold = P.read_kpis(spark, sf0001, "overall", " gold", kpi_dir=scratch).collect()
    assert len(gold) == 1 and gold[0].commodity == "GOLD"
    with pytest.raises(ValueError):
        P.read_kpis(spark, sf0001, "hourly", "gold", kpi_dir=scratch)


def test_kpi_summary_latest_rows(spark, sf0001):
    ticks = P.load_valid_ticks(spark, sf0001)
    summary = {r.commodity: r for r in P.kpi_summary(spark, sf0001).collect()}
    last_day = (K.daily_kpis(ticks).groupBy("commodity").agg(F.max("date").alias("d"))
                .collect())
    assert len(summary) == len(last_day)
    for r in last_day:
        assert summary[r.commodity].last_date == r.d


def test_ohlcv_etl_writes_json(spark, sf0001, scratch):
    out = O.ohlcv_monthly_etl(spark, sf0001, scratch + "/monthly")
    direct = O.monthly_ohlcv_of(spark, sf0001)
    assert out.count() == direct.count()
    assert out.exceptAll(direct).count() == 0


def test_return_correlation_sql(spark, sf001):
    check_against_sql(P.daily_return_correlation(spark, sf001), sf001,
                      P.DAILY_RETURN_CORRELATION_SQL, rel=1e-6)


def test_correlation_hand_case(spark):
    from ledgerline.operators.risk import return_correlation
    daily = spark.createDataFrame(
        [("A", d, float(d)) for d in range(1, 6)] + [("B", d, float(2 * d)) for d in range(1, 6)]
        + [("C", d, 0.0) for d in range(1, 6)] + [("D", d, float(-d)) for d in range(1, 4)],
        "commodity string, date int, daily_return double")
    rows = {(r.commodity_a, r.commodity_b): (r.days, r.correlation)
            for r in return_correlation(daily, min_days=3).collect()}
    assert rows[("A", "B")][0] == 5 and rows[("A", "B")][1] == pytest.approx(1.0)
    assert rows[("A", "C")] == (5, None)
    assert rows[("A", "D")][1] == pytest.approx(-1.0)
    assert ("B", "D") in rows and ("C", "D") in rows and len(rows) == 6


def test_upsert_equals_full_daily(spark, sf0001, scratch):
    from ledgerline.plans.kpis import merge_daily_kpis, _valid_with_arrival
    cutoff = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
    merged = P.daily_kpi_upsert(spark, sf0001, cutoff, scratch)
    full = K.daily_kpis(P.load_valid_ticks(spark, sf0001))
    assert merged.count() == full.count()
    assert_same_rows([tuple(r) for r in merged.collect()],
                     [tuple(r) for r in full.select(*merged.columns).collect()])
    ticks = _valid_with_arrival(spark, sf0001)
    batch = ticks.where(F.col("received_at") >= F.lit(cutoff))
    merge_daily_kpis(spark, ticks, batch, scratch + "/daily_kpis", scratch + "/again")
    again = spark.read.parquet(scratch + "/daily_kpis").select(*merged.columns)
    assert_same_rows([tuple(r) for r in again.collect()],
                     [tuple(r) for r in full.select(*merged.columns).collect()])


def test_value_at_risk_hand_case(spark):
    from ledgerline.operators.risk import value_at_risk
    daily = spark.createDataFrame([("A", d, float(d - 50)) for d in range(101)],
                                  "commodity string, date int, daily_return double")
    rows = {r.name: r for r in value_at_risk(daily).collect()}
    a = rows["A"]
    assert a.days == 101 and a.var_95 == pytest.approx(45.0) and a.var_99 == pytest.approx(49.0)
    assert a.expected_shortfall_95 == pytest.approx(47.5)
    assert rows["EQUAL_WEIGHT"].var_95 == pytest.approx(45.0)


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 86400])
def test_bucketed_changes_equal_plain_window(spark, bucket_seconds):
    import random

    from pyspark.sql import Window
    rng = random.Random(bucket_seconds)
    rows = []
    for i in range(400):
        minute = rng.randrange(0, 3 * 24 * 60, 7)  # coarse minutes: many tied timestamps
        stamp = f"2024-03-0{1 + minute // 1440} {minute % 1440 // 60:02d}:{minute % 60:02d}"
        rows.append((i, rng.choice(["GOLD", "oil", " Gas"]), float(rng.randrange(0, 5)), stamp, None))
    rows += rows[:25]  # re-delivered copies
    raw = raw_ticks(spark, rows)
    ticks = valid_ticks(raw)
    got = K.tick_changes(ticks, bucket_seconds).select("tick_id", "prev_price", "change",
                                                       "change_pct")
    w = Window.partitionBy("commodity").orderBy("timestamp", "tick_id")
    prev = F.lag("price").over(w)
    plain = ticks.select("tick_id", prev.alias("prev_price"), (F.col("price") - prev).alias("change"),
                         F.when(prev == 0, 0.0).otherwise((F.col("price") - prev) / prev * 100)
                         .alias("change_pct"))
    assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0
    deduped = K.tick_changes(passing_ticks(raw), bucket_seconds, deduplicate=True).select(
        *got.columns)
    assert deduped.exceptAll(plain).count() == 0 and deduped.count() == plain.count()


def test_equal_prices_keep_their_mean(spark):
    ticks = valid_ticks(raw_ticks(spark, [(k, "GAS", 0.1, f"2024-01-01 0{k}:00", None) for k in range(3)]))
    assert K.overall_kpis(ticks).first().overall_avg_price == 0.1 == K.intraday_bars(ticks, "hour").first().avg_price
    row = S.overall_kpis(S.hour_summaries(ticks)).first()
    assert row.overall_avg_price == 0.1 and row.overall_volatility == 0


def test_late_ticks_enter_the_summaries(spark, scratch):
    rows = [(k, "GOLD" if k % 3 else "OIL", float(k * 7 % 10), f"2024-01-0{1 + k % 4} {k % 5:02d}:{k:02d}", None) for k in range(60)]
    ticks = passing_ticks(raw_ticks(spark, rows))
    for part in ("tick_id < 30", "tick_id >= 30", "tick_id >= 30"):
        P.merge_summaries(spark, ticks, ticks.where(part), f"{scratch}/hours")
    # A batch of new hours needs no older ticks.
    new = passing_ticks(raw_ticks(spark, [(99, "GOLD", 4.0, "2024-01-04 23:00", None), (100, "ZINC", 4.0, "2024-01-02 01:00", None)]))
    P.merge_summaries(spark, ticks.limit(0), new, f"{scratch}/hours")
    everything = valid_ticks(raw_ticks(spark, [*rows, (99, "GOLD", 4.0, "2024-01-04 23:00", None), (100, "ZINC", 4.0, "2024-01-02 01:00", None)]))
    table = spark.read.parquet(f"{scratch}/hours")
    for kind in K.KPI_KINDS:
        assert_same_rows([tuple(r) for r in S.kpi_table(table, kind).collect()], [tuple(r) for r in K.kpi_table(everything, kind).collect()])


def test_a_broken_refresh_leaves_the_last_version(spark, scratch):
    day = lambda k: dt.datetime(2024, 1, k, tzinfo=dt.timezone.utc)
    with pytest.raises(FileNotFoundError):
        versions.current(spark, scratch)
    for k in (1, 2):
        versions.publish(spark, scratch, lambda folder: spark.range(k).write.parquet(folder), day(k))

    def fail(folder):
        spark.range(9).write.parquet(folder)
        raise OSError("lost")

    with pytest.raises(OSError):
        versions.publish(spark, scratch, fail, day(3))
    rows = lambda as_of=None: spark.read.parquet(versions.current(spark, scratch, as_of)).count()
    assert (rows(), rows(day(1)), rows(day(5))) == (2, 1, 2)


def test_changes_count_copies_once_without_a_table_of_all_ticks(spark):
    rows = [(1, "GOLD", 100.0, "2024-03-01 10:00", None), (2, "GOLD", 110.0, "2024-03-01 10:00", None),
            (3, "GOLD", 99.0, "2024-03-01 12:00", None)]
    changes = K.tick_changes(passing_ticks(raw_ticks(spark, rows + rows[:2] + rows[1:])), deduplicate=True)
    assert "keys=[tick_id" not in changes._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.tick_id, r.prev_price, r.change) for r in changes.collect()) == [(1, None, None), (2, 100.0, 10.0), (3, 110.0, -11.0)]


def test_momentum_counts_copies_once_without_a_table_of_all_ticks(spark, scratch):
    rows = [(k, "GOLD", price, f"2024-03-01 1{k}:00", None) for k, price in enumerate([100.0, 110.0, 110.0, 99.0])]
    raw_ticks(spark, rows + rows[1:]).write.parquet(f"{scratch}/price_ticks.parquet")
    momentum = P.momentum_kpis(spark, scratch)
    assert "keys=[tick_id" not in momentum._jdf.queryExecution().executedPlan().toString()
    row = momentum.first()
    assert (row.avg_price_change, row.positive_moves, row.negative_moves, row.win_rate) == (pytest.approx(-1 / 3), 1, 1, 50.0)
