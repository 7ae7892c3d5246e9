from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.ranking import global_positions


def test_positions_match_row_number(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        F.col("id"), (F.col("id") * 7919 % 13).alias("score"))
    order = [F.col("score").desc(), F.col("id").asc()]
    got = global_positions(df.repartition(11), order, "pos")
    want = df.select("id", "score", F.row_number().over(Window.orderBy(*order)).alias("pos"))
    assert got.count() == 5000
    assert got.exceptAll(want).count() == 0
    assert sorted(r.pos for r in got.select("pos").collect()) == list(range(1, 5001))


def test_positions_of_empty_input(spark):
    df = spark.range(0).select(F.col("id"))
    assert global_positions(df, [F.col("id")], "pos").count() == 0
