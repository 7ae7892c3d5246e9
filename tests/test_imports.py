import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators import matching as M
from ledgerline.plans import matching, prices


def test_archive_import(spark, scratch):
    lines = spark.createDataFrame([
        (0, " gold ", 1.5, "2024-01-15T10:30:00.250000", None),
        (1, "OIL", 2.5, "2024-01-15T10:30:00Z", "backfill"),
        (2, "OIL", 3.5, "2024-01-15T10:30:00+05:30", "backfill"),
        (2, "OIL", 3.5, "2024-01-15T10:30:00+05:30", "backfill"),
        (3, "OIL", 3.5, "15/01/2024 10:30", "backfill"),
        (4, "", None, None, None),
        (5, "GAS", None, None, None),
        (6, "GAS", 1.0, None, None),
        (7, "GAS", 1.0, "2024-02-30T10:30:00", None),
        (8, "GAS", 1.0, "2024-02-28", None),
        (9, None, 1.0, "2024-02-28 07:05", None),
    ], "tick_id long, commodity string, price double, time string, source string")
    lines.write.options(**prices.CSV_OPTIONS).csv(scratch + "/lines")
    stored = prices.read_price_archive(spark, scratch + "/lines")
    for _ in range(2):
        outcome = prices.import_price_archive(spark, stored, scratch + "/ticks", scratch + "/rejects")
        rows = {r.tick_id: r for r in outcome.withColumn("at", F.unix_micros("timestamp")).collect()}
        assert outcome.count() == len(rows) == 10
        assert {k: r.reason for k, r in rows.items()} == {
            0: None, 1: None, 2: None, 3: "bad_timestamp", 4: "missing_commodity", 5: "missing_price",
            6: "bad_timestamp", 7: "bad_timestamp", 8: None, 9: "missing_commodity"}
        noon = int(dt.datetime(2024, 1, 15, 10, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
        assert [rows[k].at for k in range(4)] == [noon + 250_000, noon, noon - 19_800_000_000, None]
        assert rows[2].time_text == "2024-01-15 10:30" and rows[3].time_text == "15/01/2024 10:30"
        assert (rows[0].commodity, rows[0].source, rows[4].commodity, rows[9].commodity) == ("GOLD", "API", "", None)
        assert sorted(r.tick_id for r in prices.read_tick_table(spark, scratch + "/ticks").collect()) == [0, 1, 2, 8]
        assert spark.read.parquet(scratch + "/rejects").count() == 6


def test_unanswered_pairs(spark):
    pairs = spark.createDataFrame([(r, j, f"{r}.txt", f"job {j}") for r in (1, 2) for j in (1, 2)],
                                  "resume_file_id long, jd_id long, file_name string, title string")
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    replies = spark.createDataFrame([  # model replies made up for this test
        (1, 1, 1, at(1), None, "timeout"), (2, 1, 1, at(2), "", None),
        (3, 1, 2, at(2), None, "timeout"), (4, 1, 2, at(2), None, "rate_limited"), (4, 1, 2, at(2), None, "rate_limited"),
        (5, 9, 1, at(2), "text", None), (6, 2, 1, at(3), None, "timeout"),
    ], "reply_id long, resume_file_id long, jd_id long, requested_at timestamp, raw_output string, error string")
    rows = sorted(M.unanswered_pairs(pairs, replies).collect())
    assert [(r.resume_file_id, r.jd_id, r.attempts, r.last_tried_at, r.last_error) for r in rows] == [
        (1, 2, 2, at(2), "rate_limited"), (2, 1, 1, at(3), "timeout"), (2, 2, 0, None, None)]


def test_pairs_are_answered_or_waiting(spark, sf0001):
    key = ["resume_file_id", "jd_id"]
    pairs = matching.candidate_pairs(spark, sf0001).select(key)
    waiting = matching.match_backlog(spark, sf0001).select(key)
    answered = matching.match_results(spark, sf0001).select(key)
    assert waiting.join(answered, key).count() == 0
    assert pairs.exceptAll(waiting).join(answered, key, "left_anti").count() == 0
