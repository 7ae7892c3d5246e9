"""The corpus operators over whole tables, with production settings and compact results.

Each function takes a session and a folder of tables.  Texts, spans and ids are summed up as
counts and digests, which are cheap to keep and compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    byte_pair, filter_audit, language_id, licenses, mixing, near_duplicates, quality, resampling, secret_scan, top_matches, toxicity,
    vector_duplicates, warc,
)
from ledgerline.session import fresh_dir
from ledgerline.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _held_out() -> Column:
    """One document in five, by its id, on which models are judged and never trained."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model trained on those that aren't held out."""
    docs = _table(spark, folder, "documents")
    model = language_id.train(docs.where(~_held_out()))
    return language_id.predict(docs, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts by known form, a digest of those spans, and all spans."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(F.filter("secrets", lambda s: s["rank"] < 3)), 256).alias("base_sha256"), joined("secrets").alias("spans"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings of equal label with a cosine of 0.98 or more."""
    return vector_duplicates.vector_duplicates(_table(spark, folder, "embeddings"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, by a model trained on labelled ones that aren't held out."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs.where(~_held_out()), _table(spark, folder, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back, with their sizes, digests and revisits."""
    path = fresh_dir(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path, segment_bytes=16_384)
    page = lambda name: F.split_part(name, F.lit(":"), F.lit(3)).try_cast("long")
    return warc.read_archives(spark, path).select(
        page(F.col("record_id")).alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.split_part("payload_digest", F.lit(":"), F.lit(2))).alias("payload_digest"),
        "record_type", page(F.col("refers_to")).alias("refers_to"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated so that small sources gain weight, in random order."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judged(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families that each document states."""
    docs = _table(spark, folder, "documents")
    return licenses.find_licenses(docs, licenses.train(docs))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    tokens = byte_pair.encode(_table(spark, folder, "documents"), vocabulary, packed=True)
    return byte_pair.decode(tokens, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes, in every order of them, per language."""
    return filter_audit.filter_interactions(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def matching_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_matches.top_matches(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn towards the wording of the benchmark texts."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
