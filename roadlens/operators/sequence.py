"""Consecutive numbering without a single-task window.

A plain ``row_number().over(Window.partitionBy(camera).orderBy(...))`` sends
all rows of a camera to one task; a camera holding a third of the data then
becomes the whole job. Here rows are numbered inside coarse blocks (for example
hours of the order column) and shifted by the row counts of all earlier blocks,
which come from a small per-block count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: Sequence[Column], block: Column,
                partition_by: Sequence[str] = (), name: str = "seq",
                block_nulls_last: bool = False) -> DataFrame:
    """Add ``name``: 1, 2, ... per ``partition_by`` group in ``order``.

    ``block`` must be non-decreasing along ``order`` (its nulls placed the same
    way as the first order column's, last when ``block_nulls_last``).
    """
    keys = list(partition_by)
    blk = F.col("_blk").asc_nulls_last() if block_nulls_last else F.col("_blk").asc_nulls_first()
    d = df.withColumn("_blk", block)
    local = d.withColumn("_local", F.row_number().over(
        Window.partitionBy(*keys, "_blk").orderBy(*order)))
    earlier = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (d.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
               .drop("_n"))
    o = offsets.alias("_o")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_o.{k}")) for k in [*keys, "_blk"]]
    out = (local.alias("_l").join(o, cond, "left")
           .select("_l.*", (F.col("_l._local") + F.col("_o._off")).cast("bigint").alias(name)))
    return out.drop("_blk", "_local")
