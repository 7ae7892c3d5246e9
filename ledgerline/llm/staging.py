"""Intermediate tables in the shared folder, and connected components built on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import fresh_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and read it back.

    Lineage ends at files that every executor can read, so a lost executor
    costs no recomputation of what came before.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def chosen_by_hash(df: DataFrame, group: str, n: int) -> DataFrame:
    """The ``n`` rows of each ``group`` whose ``doc_id`` has the smallest hashes.

    Each of 32 shares of a group is cut down to ``n`` rows before the whole
    group is ranked, so a group that holds most rows never meets in one task.
    """
    order = F.xxhash64("doc_id"), "doc_id"
    for part in ([group, F.pmod(F.hash("doc_id"), F.lit(32))], [group]):
        df = df.withColumn("_place", F.row_number().over(Window.partitionBy(*part).orderBy(*order))).where(F.col("_place") <= n).drop("_place")
    return df


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest vertex reachable from each vertex that has an edge.

    Takes ``(src, dst)``, best as longs, in either direction, repeated
    or looped; returns ``(vertex, component)``.  Each pass links every
    neighbour of a vertex to the smallest of them, first the larger
    neighbours, then the smaller ones, until only stars around the smallest
    vertices remain.  Passes grow with the logarithm of the longest path, and
    a vertex with very many neighbours is only aggregated and joined on.
    """
    links = staged(edges.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
                   .where("high != low").distinct(), "links")
    # Stars: nothing lies below a lower end, and every upper end has one link.
    while (links.join(links.select(F.col("low").alias("high")), "high", "left_semi").limit(1).count()
           or links.groupBy("high").count().where("count > 1").limit(1).count()):
        near = links.select(F.col("high").alias("vertex"), F.col("low").alias("peer")).union(
            links.select("low", "high"))
        least = near.groupBy("vertex").agg(F.least("vertex", F.min("peer")).alias("least"))
        upper = (near.where("peer > vertex").join(least, "vertex")
                 .select(F.col("peer").alias("high"), F.col("least").alias("low")))
        least = upper.groupBy("high").agg(F.min("low").alias("least"))
        lower = upper.join(least, "high")
        links = staged(lower.select("high", "least").union(lower.where("low != least").select("low", "least"))
                       .toDF("high", "low").distinct(), "links")
    return (links.select(F.col("high").alias("vertex"), F.col("low").alias("component"))
            .union(links.select("low", "low").distinct()))


def least_linked(linked: np.ndarray) -> np.ndarray:
    """The lowest row reachable from each row of a symmetric matrix of links, itself included."""
    np.fill_diagonal(linked, True)
    least = np.arange(len(linked))
    while True:
        now = np.where(linked, least[None, :], len(linked)).min(axis=1, initial=len(linked))
        if (now == least).all():
            return least
        least = now
