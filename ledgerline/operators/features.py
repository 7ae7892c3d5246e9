"""Training features for the per-commodity forecasting model.

Training rows are each commodity's newest ``max_rows`` valid ticks.  They are
picked with a per-commodity row limit applied before the shuffle, so every
later window over a commodity sees at most ``max_rows`` rows, however the
ticks are spread between commodities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.prices import newest_per_commodity

LOOKBACK = 60
MAX_TRAINING_ROWS = 4800
MIN_TRAINING_ROWS = 70
TRAIN_FRACTION = 0.8


def training_history(ticks: DataFrame, days: int = 30, rows_per_day: int = 24) -> DataFrame:
    """Each commodity's newest ``days * rows_per_day`` prices as one list, oldest first."""
    top = newest_per_commodity(ticks, days * rows_per_day)
    listed = top.groupBy("commodity").agg(
        F.array_sort(F.collect_list(F.struct("timestamp", "tick_id", "price"))).alias("_rows"))
    return listed.select(
        "commodity",
        F.transform("_rows", lambda r: r["price"]).alias("prices"),
        F.size("_rows").alias("n"),
        F.col("_rows")[0]["timestamp"].alias("first_at"),
        F.element_at("_rows", -1)["timestamp"].alias("last_at"),
    )


def training_eligibility(ticks: DataFrame, max_rows: int = MAX_TRAINING_ROWS,
                         min_rows: int = MIN_TRAINING_ROWS, lookback: int = LOOKBACK) -> DataFrame:
    """Per commodity: valid ticks, rows used for training, eligibility and sequence count."""
    counts = ticks.groupBy("commodity").agg(F.count(F.lit(1)).alias("n_rows"))
    training = F.least(F.col("n_rows"), F.lit(max_rows).cast("long"))
    return counts.select(
        "commodity", "n_rows", training.alias("training_rows"),
        (training >= min_rows).alias("eligible"),
        F.greatest(training - lookback, F.lit(0).cast("long")).alias("sequences"),
    )


def training_rows(ticks: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Newest ``max_rows`` ticks per commodity with ascending ``pos`` (0-based) and row count ``m``."""
    top = newest_per_commodity(ticks, max_rows)
    per = Window.partitionBy("commodity")
    with_m = top.withColumn("m", F.max("rank").over(per))
    return with_m.select("tick_id", "commodity", "price", "timestamp",
                         (F.col("m") - F.col("rank")).alias("pos"), "m")


def minmax_scale(rows: DataFrame) -> DataFrame:
    """Scale prices to [0, 1] by the commodity's own minimum and maximum (zero range counts as 1)."""
    per = Window.partitionBy("commodity")
    bounded = (rows.withColumn("price_min", F.min("price").over(per))
               .withColumn("price_max", F.max("price").over(per)))
    span = F.col("price_max") - F.col("price_min")
    span = F.when(span == 0, F.lit(1.0)).otherwise(span)
    return bounded.withColumn("scaled", (F.col("price") - F.col("price_min")) / span)


def inverse_scale(scaled, price_min, price_max):
    """Map a scaled value back to a price with the stored bounds."""
    span = price_max - price_min
    span = F.when(span == 0, F.lit(1.0)).otherwise(span)
    return scaled * span + price_min


def lookback_sequences(scaled: DataFrame, lookback: int = LOOKBACK,
                       min_rows: int = MIN_TRAINING_ROWS) -> DataFrame:
    """60 previous scaled prices (oldest first) and the current one as label, for eligible series."""
    eligible = scaled.where(F.col("m") >= min_rows)
    w = Window.partitionBy("commodity").orderBy("pos").rowsBetween(-lookback, -1)
    seq = eligible.withColumn("features", F.collect_list("scaled").over(w))
    return seq.where(F.col("pos") >= lookback).select(
        "commodity", (F.col("pos") - lookback).cast("int").alias("seq_index"), "features",
        F.col("scaled").alias("label"), F.col("tick_id").alias("label_tick_id"),
        (F.col("m") - lookback).alias("_s"))


def chronological_split(sequences: DataFrame, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """'train' for the first floor(fraction x s) sequences of a commodity, 'test' for the rest."""
    cut = F.floor(F.col("_s") * F.lit(train_fraction))
    return sequences.withColumn(
        "split", F.when(F.col("seq_index") < cut, F.lit("train")).otherwise(F.lit("test")))


def stand_in_metrics(split: DataFrame) -> DataFrame:
    """Errors of predicting each label by the sequence's last feature value."""
    err = F.element_at("features", -1) - F.col("label")
    is_train, is_test = F.col("split") == "train", F.col("split") == "test"
    out = split.groupBy("commodity").agg(
        F.sqrt(F.avg(F.when(is_train, err * err))).alias("train_rmse"),
        F.sqrt(F.avg(F.when(is_test, err * err))).alias("test_rmse"),
        F.avg(F.when(is_test, F.abs(err))).alias("test_mae"),
    )
    return out.withColumn("model_accuracy", accuracy(F.col("test_rmse")))


def accuracy(test_rmse):
    """max(0, 1 - test RMSE); NULL when there is no test error."""
    return F.when(test_rmse.isNotNull(), F.greatest(F.lit(0.0), 1 - test_rmse))
