"""Near-duplicate documents: an exact Jaccard join on word shingles.

The documents of each shingle are counted in hash ranges, which gives the
shingles one global order, from rare to frequent.  Texts that share one of their
rarest are candidates; groups of them are compared whole, block by block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from ledgerline.llm.hashing import window_hashes, word_hashes
from ledgerline.llm.staging import connected_components, least_linked, staged
from ledgerline.session import ship_package

#: Candidates compared in one task are two blocks of about this many texts.
BLOCK = 256
#: Shingles, in the order of their hashes, whose overlaps are counted at once.
RUN = 2048


def _sets(texts: pa.ChunkedArray, words: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    return [np.unique(window_hashes(word_hashes((t.as_py() or "").encode(), fold_case=True), words)) for t in texts]


def _planes(values: np.ndarray) -> bytes:
    """Sorted numbers byte by byte, high bytes together, which then compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _shingle_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Each document's set size, and for those that can have a link also its shared shingles.

    Columns ``doc_id, n_shingles, set_key, shared``: ``shared`` holds the
    shingles that other documents have too, in the global order.  A link needs
    at least ``percent`` of a document's shingles to be among them; where they
    are fewer, ``set_key`` and ``shared`` are null.
    """
    fragments = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    step = (1 << 64) // fragments + 1
    texts = (docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(4 * fragments)).alias("block"))
             .repartition("block"))

    def count_in_block(table: pa.Table) -> pa.Table:
        values, counts = np.unique(np.concatenate(_sets(table["text"], words)), return_counts=True)
        cuts = np.searchsorted(values, np.array([k * step for k in range(1, fragments)], np.uint64))
        rows = [(k, _planes(v), _planes(c)) for k, (v, c) in enumerate(
            zip(np.split(values, cuts), np.split(counts.astype(np.uint32), cuts))) if len(v)]
        columns = [list(x) for x in zip(*rows)] or [[], [], []]
        return pa.table([pa.array([table["block"][0].as_py()] * len(rows), pa.int64()),
                         pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.binary()),
                         pa.array(columns[2], pa.binary())], ["block", "fragment", "hashes", "counts"])

    def grade_fragment(table: pa.Table) -> pa.Table:
        parts = [_from_planes(x.as_py(), np.uint64) for x in table["hashes"]]
        counts = np.concatenate([_from_planes(x.as_py(), np.uint32) for x in table["counts"]])
        _, at = np.unique(np.concatenate(parts), return_inverse=True)
        # 0 for a shingle of one document, else the power of two below its number of documents
        grades = np.log2(np.bincount(at, counts)).astype(np.uint8)[at]
        cuts = np.cumsum([len(p) for p in parts])[:-1]
        return pa.table([table["block"], table["fragment"],
                         pa.array([g.tobytes() for g in np.split(grades, cuts)], pa.binary())],
                        ["block", "fragment", "grades"])

    def shared_in_block(docs_: pa.Table, graded: pa.Table) -> pa.Table:
        sets = _sets(docs_["text"], words)
        values = np.unique(np.concatenate(sets)) if sets else np.zeros(0, np.uint64)
        grades = np.frombuffer(b"".join(x.as_py() for x in graded.sort_by("fragment")["grades"]), np.uint8)
        keys, shared = [], []
        for own in sets:
            grade = grades[np.searchsorted(values, own)]
            common = np.flatnonzero(grade)
            if len(own) and 100 * len(common) >= percent * len(own):
                keys.append(xxhash.xxh3_128_digest(own.tobytes()))
                shared.append(own[common][np.argsort(grade[common], kind="stable")].view(np.int64))
            else:
                keys.append(None)
                shared.append(None)
        return pa.table([docs_["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                         pa.array(keys, pa.binary()), pa.array(shared, pa.list_(pa.int64()))],
                        ["doc_id", "n_shingles", "set_key", "shared"])

    graded = (texts.groupBy("block").applyInArrow(
                  count_in_block, "block long, fragment long, hashes binary, counts binary")
              .groupBy("fragment").applyInArrow(grade_fragment, "block long, fragment long, grades binary"))
    columns = StructType([docs.schema["doc_id"], StructField("n_shingles", LongType()), StructField("set_key", BinaryType()),
                          StructField("shared", ArrayType(LongType()))])
    return texts.groupBy("block").cogroup(graded.groupBy("block")).applyInArrow(
        shared_in_block, columns)


def _links(percent: int):
    """Links among the texts of one group, as edges that keep what they connect."""

    def link(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy()
        sizes = table["n_shingles"].to_numpy()
        lists = table["shared"].combine_chunks()
        own = np.repeat(np.arange(len(keys)), np.diff(lists.offsets.to_numpy()))
        _, at = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        order = np.argsort(at, kind="stable")
        at, own = at[order], own[order]
        overlap = np.zeros((len(keys), len(keys)), np.float32)
        for start in range(0, int(at[-1]) + 1, RUN):
            a, b = np.searchsorted(at, (start, start + RUN))
            has = np.zeros((len(keys), RUN), np.float32)
            has[own[a:b], at[a:b] - start] = 1
            overlap += has @ has.T
        overlap = overlap.astype(np.int64)
        linked = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
        least = least_linked(linked)
        tied = np.flatnonzero(least != np.arange(len(keys)))
        return pa.table([keys[tied], keys[least[tied]]], ["src", "dst"])

    return link


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Connected groups of documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id`` and ``text`` and ignores other columns.  Returns one row
    per input row: ``doc_id``, ``n_shingles`` (distinct runs of ``words``
    lower-cased words; a shorter text is one run) and ``component_id`` (the
    smallest ``doc_id`` reachable over links, its own included).  Null, empty
    and blank texts have no shingles and no links.  A null ``doc_id`` takes
    the smallest id of its group, or stays null alone.

    Every pair above the threshold counts.  Texts with equal sets are compared
    once.  Texts that share one of their rarest shingles form a candidate
    group, and a large group is compared block by block, so no task holds more
    than two blocks and no pair becomes a row.
    """
    ship_package(docs.sparkSession)
    sets = staged(_shingle_sets(docs, words, percent), "shingle-sets")
    texts = staged(sets.where("set_key is not null").select("set_key", "n_shingles", "shared")
                   .dropDuplicates(["set_key"]).withColumn("key", F.monotonically_increasing_id()), "distinct-sets")
    # Of linked texts' n shingles at most n - ceil(percent of n) are unshared, so one of the first
    # n - ceil(...) + 1 in the global order is shared; those of a single document come first.
    allowed = F.expr(f"n_shingles - ceil(n_shingles * {percent} / 100) + 1 - (n_shingles - size(shared))")
    rare = texts.select("key", F.explode(F.slice("shared", 1, allowed.cast("int"))).alias("shingle"))
    first = rare.groupBy("shingle").agg(F.min("key").alias("dst"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(rare.join(first, "shingle").select(F.col("key").alias("src"), "dst"))
    groups = groups.toDF("key", "group")
    blocks = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    compared = (
        texts.join(groups, "key").join(blocks, "group")
        .withColumn("own", F.pmod(F.xxhash64("key"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
        .select("group", "low", "high", "key", "n_shingles", "shared")
        .groupBy("group", "low", "high").applyInArrow(_links(percent), "src long, dst long"))
    linked = connected_components(compared).toDF("key", "root")
    roots = texts.select("set_key", "key").join(linked, "key", "left").select("set_key", F.coalesce("root", "key").alias("root"))
    keyed = sets.select("doc_id", "n_shingles", "set_key").join(roots, "set_key", "left")
    smallest = keyed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return keyed.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
