"""Consecutive 1-based positions in a total order, computed without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned by the order instead; each row's position
is its offset inside its partition plus the number of rows in all earlier
partitions, taken from a table with one row per partition.  The sorted rows
are checkpointed first, so the per-partition counts and the rows they are
applied to come from the same materialised partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_positions(df: DataFrame, order: list[Column], name: str = "position", kind: str = "int") -> DataFrame:
    """``df`` with a column ``name`` of type ``kind`` numbering rows 1, 2, ... in ``order`` (which must be total)."""
    spark = df.sparkSession
    from ledgerline.session import work_root
    work_root(spark)
    sorted_rows = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"))
    staged = sorted_rows.checkpoint(eager=True)
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_mono").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    # One row per partition: small by construction.
    positioned = staged.join(F.broadcast(offsets), "_part")
    pos = F.col("_mono") - F.col("_first") + F.col("_before") + 1
    return positioned.select(*df.columns, pos.cast(kind).alias(name))
