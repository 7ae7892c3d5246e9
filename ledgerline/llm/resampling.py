"""Documents drawn towards a target collection, by importance weights of hashed word runs."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.llm.staging import staged
from ledgerline.operators.ranking import global_positions
from ledgerline.session import ship_package

#: Reads A-Z as a-z and every ASCII character but letters and digits as a space.
_TABLE = bytes(b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)).lower()
#: Longer texts are hashed in parts of about this many bytes.
PART = 1 << 20


def run_hashes(text: bytes, longest: int) -> Iterator[tuple[int, list[int]]]:
    """Part by part, the number of words and the hashes of all runs of 1 to ``longest`` words that end there."""
    data, start, before = text.translate(_TABLE), 0, []
    while start < len(data):
        end = data.find(b" ", start + PART)
        end = len(data) if end < 0 else end
        words = before + data[start:end].split()
        hashes = list(map(zlib.crc32, words))
        found = hashes[len(before):]
        n_words = len(found)
        for n in range(1, longest):
            # The hash of a run goes on from that of the run without its last word.
            hashes = [zlib.crc32(b" " + word, head) for word, head in zip(words[n:], hashes)]
            found += hashes[max(len(before) - n, 0):]
        yield n_words, found
        before, start = words[len(words) - min(longest - 1, len(words)):], end


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> dict[int, int]:
    """How many word runs of all ``texts`` fall into each hash bucket; one row per bucket reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                for _, hashes in run_hashes(text.as_py() or b"", longest):
                    total.update([h % buckets for h in hashes])
        yield pa.record_batch([pa.array(total.keys(), pa.int64()), pa.array(total.values(), pa.int64())], ["bucket", "n"])

    found = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    return {r["bucket"]: r["n"] for r in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}


def bucket_gains(source: dict[int, int], target: dict[int, int], buckets: int) -> list[int]:
    """For each bucket, how much likelier it is in the target, as a whole number of thousandths of a natural logarithm."""
    all_source, all_target = sum(source.values()) + buckets, sum(target.values()) + buckets
    return [math.floor(1000 * math.log((target.get(b, 0) + 1) * all_source / ((source.get(b, 0) + 1) * all_target))) for b in range(buckets)]


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, longest: int = 2, buckets: int = 10_000,
             least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more words, those like the ``target`` texts more often.

    Takes ``doc_id, text`` and a target with ``text``; other columns are
    ignored.  Returns every document: ``n_features`` (its runs of 1 to
    ``longest`` words), ``weight`` (their mean gain), ``score`` (the weight and
    Gumbel noise that depends on ``seed`` and id alone) and ``rank`` (from 1 for
    the highest score, ties to the smaller id; null if not drawn).  Null and empty texts
    have no features and weight 0; a null id has the noise of an empty one.
    Repeated rows are drawn by themselves, next to each other.
    """
    ship_package(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets), buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                n_words = n_features = total = 0
                for words, hashes in run_hashes(text.as_py() or b"", longest):
                    n_words, n_features = n_words + words, n_features + len(hashes)
                    total += sum([gains[h % buckets] for h in hashes])
                rows.append((n_words, n_features, total // max(n_features, 1)))
            yield pa.record_batch([batch.column(0), *np.array(rows, np.int64).reshape(-1, 3).T], names)

    names = ["doc_id", "n_words", "n_features", "weight"]
    columns = StructType([docs.schema["doc_id"], *[StructField(c, LongType()) for c in names[1:]]])
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    weighed = staged(docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(weigh, columns)
                     .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "weighed")
    open_ = weighed.where(F.col("n_words") >= least_words)
    drawn = percent * open_.count() // 100
    ranked = global_positions(open_, [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], "rank", "long")
    return (ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .union(weighed.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))
            .select("doc_id", "n_features", "weight", "score", "rank"))
