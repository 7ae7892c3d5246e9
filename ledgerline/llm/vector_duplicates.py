"""Near-duplicate embeddings by lattice hashing: random projections rounded to points of the E8 lattice."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import connected_components, least_linked, staged
from ledgerline.session import ship_package

#: Vectors of a crowded cell are compared in blocks of about this many.
BLOCK = 1024


def _neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8: two coordinates of +-1, or all +-1/2 with an even number of minus signs."""
    pairs = [[a if k == i else b if k == j else 0 for k in range(8)]
             for i, j in combinations(range(8), 2) for a in (-1, 1) for b in (-1, 1)]
    halves = [s for s in product((-0.5, 0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array(pairs + halves)


def nearest_point(y: np.ndarray) -> np.ndarray:
    """The closest E8 point to each row: the closer of the best integer and the best half-integer point."""
    found = []
    for shift in (0.0, 0.5):
        whole = np.rint(y - shift)
        left = y - shift - whole
        worst = np.abs(left).argmax(axis=1)
        rows = np.arange(len(y))
        step = np.where(left[rows, worst] >= 0, 1.0, -1.0)
        whole[rows, worst] += np.where(whole.sum(axis=1) % 2 != 0, step, 0.0)  # coordinates have an even sum
        found.append(whole + shift)
    closer = ((y - found[1]) ** 2).sum(axis=1) < ((y - found[0]) ** 2).sum(axis=1)
    return np.where(closer[:, None], found[1], found[0])


def lattice_cells(unit: np.ndarray, tables: int, probes: int, scale: float, seed: int = 11) -> np.ndarray:
    """Cell numbers of unit vectors (rows): in each table their own cell and the ``probes`` next closest ones."""
    size = unit.shape[1]
    rng = np.random.default_rng([seed, size])
    around, out = _neighbours(), []
    for table in range(tables):
        axes = rng.standard_normal((size, 8)) / np.sqrt(8)
        y = unit @ axes * scale
        point = nearest_point(y)
        closest = np.argpartition(-((y - point) @ around.T - (around ** 2).sum(axis=1) / 2), probes, axis=1)[:, :probes]
        for cell in [point, *(point + around[closest[:, k]] for k in range(probes))]:
            packed = np.ascontiguousarray((2 * cell).astype(np.int16)).view(np.uint64)
            mixed = (packed[:, 0] * np.uint64(0x9E3779B97F4A7C15) ^ packed[:, 1]) * np.uint64(0xC2B2AE3D27D4EB4F)
            out.append((((mixed ^ (mixed >> np.uint64(31))) << np.uint64(8)) | np.uint64(table)).view(np.int64))
    return np.stack(out, axis=1)


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = np.array(column.to_pylist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(threshold: float):
    """Links in a bin of cells, each counted in the lowest cell that both vectors are in."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("low", "ascending"), ("high", "ascending"), ("label", "ascending")])
        where = np.stack([table[c].to_numpy().astype(np.int64) for c in ("cell", "low", "high", "label")], axis=1)
        edges = np.concatenate([[0], np.flatnonzero((where[1:] != where[:-1]).any(axis=1)) + 1, [len(where)]])
        keys, copies, own = (table[c].to_numpy() for c in ("key", "copies", "own"))
        cells = np.array(table["cells"].to_pylist(), np.int64)
        vectors = table["embedding"].to_pylist()
        out: list[tuple] = []
        for a, b in zip(edges[:-1], edges[1:]):
            if b - a < 2:
                continue
            cell, low, high, _ = where[a]
            unit = _unit(pa.array(vectors[a:b]))
            linked = unit @ unit.T >= threshold
            np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            count = linked if low == high else linked & (own[a:b, None] != own[None, a:b])
            i, j = np.nonzero(count)
            first = np.ones(len(i), bool)
            for start in range(0, len(i), 20_000):
                x, y = cells[a + i[start:start + 20_000]], cells[a + j[start:start + 20_000]]
                shared = (x[:, :, None] == y[:, None, :]).any(axis=2)
                first[start:start + 20_000] = np.where(shared, x, np.iinfo(np.int64).max).min(axis=1) == cell
            found = np.bincount(i[first], copies[a + j[first]], b - a).astype(np.int64)
            least = least_linked(linked)
            some = np.flatnonzero((found > 0) | (least != np.arange(b - a)))
            out += zip(keys[a + some].tolist(), keys[a + least[some]].tolist(), found[some].tolist())
        columns = [list(c) for c in zip(*out)] or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["src", "dst", "links"])

    return compare


def vector_duplicates(vectors: DataFrame, threshold: float = 0.98, tables: int = 10, probes: int = 3,
                      scale: float = 2.5) -> DataFrame:
    """Vectors of equal label whose cosine is ``threshold`` or more, and the groups that they form.

    Takes ``vec_id, embedding, label`` and ignores other columns.  Returns one
    row per input row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest ``vec_id`` reachable) and ``kept`` (it is its own component's
    smallest).  Vectors that are null, empty, zero or hold a null or
    non-finite number, and those with a null label, have no links.

    Candidates share a lattice cell in one of ``tables`` random projections,
    counting the ``probes`` cells next to a vector's own; the cosine of each is then
    computed in double precision.  Equal vectors are compared once.  A larger
    ``scale`` makes smaller cells: fewer candidates, and more tables needed.
    """
    ship_package(vectors.sparkSession)
    bins = 4 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    usable = F.expr("label is not null and size(embedding) > 0 and exists(embedding, x -> x != 0) and "
                    "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = vectors.select("vec_id", "embedding", "label")
    distinct = staged(rows.where(usable).groupBy("label", "embedding").agg(F.count("*").alias("copies"))
                      .withColumn("key", F.monotonically_increasing_id()), "distinct-vectors")

    def cells_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("embedding")])
            cells: list = [None] * len(sizes)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                found = lattice_cells(_unit(batch.column("embedding").take(pa.array(at))), tables, probes, scale)
                for k, row in zip(at, found):
                    cells[k] = row
            yield pa.record_batch([batch.column("key"), batch.column("label"), pa.array(sizes, pa.int64()),
                                   pa.array(cells, pa.list_(pa.int64()))], ["key", "label", "size", "cells"])

    celled = staged(distinct.select("key", F.col("label").cast("long"), "embedding").mapInArrow(
        cells_of, "key long, label long, size long, cells array<long>"), "lattice-cells")
    placed = celled.select("key", "label", "size", F.explode("cells").alias("cell"))
    busy = (placed.groupBy("label", "size", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n"))
            .where("n > 1").drop("n"))
    members = (placed.join(busy, ["label", "size", "cell"]).withColumn("own", F.pmod(F.xxhash64("key"), F.col("blocks")))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .select("key", "cell", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    compared = staged(
        members.join(celled.select("key", "size", "cells"), "key").join(distinct.select("key", F.col("label").cast("long"), "embedding", "copies"), "key")
        .withColumn("bin", F.pmod(F.xxhash64("label", "size", "cell", "low", "high"), F.lit(bins)))
        .groupBy("bin", "size").applyInArrow(_compare(threshold), "src long, dst long, links long"), "vector-links")
    groups = connected_components(compared.select("src", "dst")).toDF("key", "root")
    links = compared.groupBy(F.col("src").alias("key")).agg(F.sum("links").alias("links"))
    classes = (distinct.join(links, "key", "left").join(groups, "key", "left").select(
        F.col("label").alias("of_label"), F.col("embedding").alias("of_embedding"), F.coalesce("root", "key").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    joined = rows.join(classes, (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of_embedding")), "left").select("vec_id", "root", "links")
    least = joined.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("least"))
    component = F.coalesce("least", "vec_id")
    return joined.join(least, "root", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
