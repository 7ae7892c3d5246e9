"""Exact search for the vectors with the highest inner products, by sorted lists per dimension and a stopping bound."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged
from ledgerline.session import fresh_dir, ship_package

#: Numbers in the sorted lists that a task holds at once.
BLOCK = 1 << 20
#: Queries that one pass over the vectors answers.
QUERIES = 4096
_NONE = np.iinfo(np.int64).min


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices; floats are faster and exact below 2**53."""
    peak = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if peak < 1 << 53 else a @ b.T


class _Best:
    """The best matches so far of a block of queries of one length."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.up, self.down = np.maximum(queries, 0), np.minimum(queries, 0)
        self.found = np.zeros((3, 0), np.int64)  # query, score and id of each match
        self.last = np.full(len(ids), _NONE + 1)  # score of the k-th match, once there is one

    def read(self, ids: np.ndarray, rows: np.ndarray) -> None:
        """Search a block of vectors.

        Each dimension has a list of the rows by value, read from the end that
        suits the query's sign.  Rows not met in the first ``depth`` places of any
        list can't score more than the values at that depth do together.  The
        lists are read as far as it takes for this bound to fall below
        the query's k-th match.
        """
        lists = np.argsort(rows, axis=0, kind="stable")
        values = np.take_along_axis(rows, lists, axis=0)
        waiting, depth = np.arange(len(self.ids)), 0
        # Deeper lists hold about all rows between them.
        while len(waiting) and depth * max(rows.shape[1], 1) < len(rows):
            bound = (_products(self.up[waiting], values[-1 - depth][None]) + _products(self.down[waiting], values[depth][None]))[:, 0]
            for q in waiting[bound < self.last[waiting]] if depth else []:
                met = np.unique(np.where(self.queries[q] > 0, lists[len(rows) - depth:], lists[:depth]))
                self._score(np.array([q]), ids[met], rows[met])
            waiting, depth = waiting[bound >= self.last[waiting]], 4 * depth or 1
        for part in np.array_split(waiting, max(1, len(waiting) * len(rows) // BLOCK)):
            if len(part):
                self._score(part, ids, rows)

    def _score(self, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        scores = _products(self.queries[queries], rows)
        scores[self.ids[queries][:, None] == ids] = _NONE
        least = self.last[queries]
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        q, i = np.nonzero(scores >= np.maximum(least, _NONE + 1)[:, None])
        found = np.hstack([self.found, [queries[q], scores[q, i], ids[i]]])
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, place < self.k]
        full = found[:, place == self.k - 1]
        self.last[full[0]] = full[1]


def _search(wanted: pa.Table, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def blocks(table: pa.Table | pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and vectors, together for each length."""
        lengths = pc.list_value_length(table["codes"])
        for length in pc.unique(lengths).to_pylist():
            part = table.filter(pc.equal(lengths, length))
            codes = part["codes"].combine_chunks() if isinstance(part, pa.Table) else part["codes"]
            yield part["vec_id"].to_numpy(), codes.flatten().to_numpy().reshape(len(part["vec_id"]), length)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {rows.shape[1]: _Best(ids, rows, k) for ids, rows in blocks(wanted)}
        for batch in batches:
            for ids, rows in blocks(batch):
                size = max(1, BLOCK // max(rows.shape[1], 1))
                for at in range(0, len(ids), size) if rows.shape[1] in best else []:
                    best[rows.shape[1]].read(ids[at:at + size], rows[at:at + size])
        for b in best.values():
            yield pa.record_batch([b.ids[b.found[0]], b.found[2], b.found[1]], ["query_id", "vec_id", "score"])

    return search


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """For each query, the ``k`` other vectors with the highest inner products.

    Takes ``vec_id`` and ``embedding``; ``is_query`` chooses the queries among
    the rows.  Components count as whole numbers, ``floor(scale * x)``, so scores
    are exact as long as they fit in 64 bits.  Returns ``query_id, rank, vec_id, score``, ties to the smaller id;
    fewer rows where there are fewer vectors.  Rows take no part if their id or
    vector is null or a component is null or not finite, and vectors of
    different lengths aren't compared.  Of rows that repeat a query's id, the
    smallest vector is the query; none of them is its match.  Other
    repeated rows are matches of their own.

    A pass over all vectors answers up to ``QUERIES`` queries.  Every task keeps
    one list of matches per query, so what is merged grows with the queries and cores, not with the vectors.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    codes = vectors.where(F.col("vec_id").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("codes"))
    queries = staged(codes.where(is_query).groupBy("vec_id").agg(F.min("codes").alias("codes")), "queries")
    passes = -(-queries.count() // QUERIES)
    schema, path = "query_id long, rank int, vec_id long, score long", fresh_dir(spark, "matches")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for n in range(passes):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == n).toArrow()
        found = codes.coalesce(4 * spark.sparkContext.defaultParallelism).mapInArrow(_search(block, k), "query_id long, vec_id long, score long")
        (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
         .select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path))
    return spark.read.schema(schema).parquet(path) if passes else spark.createDataFrame([], schema)
