"""From raw documents to training tokens, stage by stage.

Every stage takes the session, the documents that the stage before it left and the folder of
tables; ``run`` stores each result as Parquet before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_pair, mixing, near_duplicates, quality, secret_scan
from ledgerline.llm.staging import staged
from ledgerline.sources.tables import table_path


def _with_places(docs: DataFrame) -> DataFrame:
    """Adds ``row_file`` and ``row_at``, which tell rows apart whose ids are null or repeated.

    They are a row's place in its file, the same each time it is read; rows that come from no file are stored first.
    """
    place = [F.xxhash64("_metadata.file_path").alias("row_file"), F.col("_metadata.row_index").alias("row_at")]
    try:
        return docs.select("*", *place)
    except AnalysisException:
        return staged(docs, "corpus-rows").select("*", *place)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    rows = _with_places(docs)
    kept = quality.judged(rows.withColumn("doc_id", F.struct("row_file", "row_at"))).where("kept").select("doc_id.*")
    return rows.join(kept, ["row_file", "row_at"], "left_semi").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates, the one with the smallest id; null ids come last."""
    rows = _with_places(docs)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_file", "row_at")
    first = near_duplicates.near_duplicates(rows.select(key.alias("doc_id"), "text")).where("doc_id = component_id")
    return rows.join(first.select("doc_id.row_file", "doc_id.row_at"), ["row_file", "row_at"], "left_semi").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts a mark in the place of each secret."""
    return secret_scan.redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents so that small sources gain weight, and shuffles them."""
    return mixing.mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return byte_pair.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("quality rules", keep_good), ("near-duplicates", keep_one_of_each), ("secrets", hide_secrets),
          ("source mix", mix), ("tokens", tokenize)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the token ids."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
