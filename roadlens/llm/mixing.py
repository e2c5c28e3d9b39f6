"""Mix sources to target weights with DataFrame operations only.

Documents get a hash-random key. Ranges of that key cut every source into
blocks; a running sum inside each block plus the totals of the blocks before it
gives each document's place among its source's words. The mix is every word up
to the source's budget, in whole passes over the source and a part of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.tables import written

#: One match per word: a run of characters other than space and tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Each source's ``source_size`` and ``target`` in words.

    Sources take the ``weights`` in turn, by code point with null last, and
    split ``share`` times all words by weight. No target exceeds ``most`` times
    its source; the excess goes to the others by weight. That ends where every
    source has the smaller of its cap and one level times its weight. With the
    sources ordered by cap over weight, the level is the largest of the levels
    that result when the first k sources are at their caps. One row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    level = ((share * F.sum("source_size").over(everyone)
              - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
             / F.sum("_weight").over(onward))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
            .withColumn("_cap", most * F.col("source_size"))
            .withColumn("_level", level)
            .select("source", "source_size",
                    F.least("_cap", F.max("_level").over(everyone) * F.col("_weight"))
                    .alias("target")))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
        most: float = 2.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", block_bits: int = 10,
        carried: Sequence[str] = ()) -> DataFrame:
    """How many words of every row the mix takes.

    Returns ``id_col``, ``source``, ``size`` (its words; null text: 0),
    ``source_size``, ``target``, ``taken`` and the ``carried`` columns. ``taken`` counts repeats; in each
    source one document at most is cut, so that the source's sum is its target
    rounded to a word. The same rows and ``seed`` give the same mix. Null
    sources form one source, empty documents take 0, and an empty table gives
    an empty result. The top ``block_bits`` of a key are its block, so a task sorts
    a 1024th of a source by default.
    """
    block, key = _place(id_col, seed, block_bits)
    sizes = written(docs.select(F.col(id_col), *carried, F.col(source_col).alias("source"),
                                word_count(F.col(text_col)).alias("size"), block, key), "mixing")
    return _take(sizes, source_targets(sizes, weights, share, most), id_col, carried)


def _place(id_col: str, seed: int, block_bits: int) -> tuple[Column, Column]:
    """A row's block and its key, by which it enters its source's mix."""
    key = F.xxhash64(F.col(id_col), F.lit(seed))
    return F.shiftrightunsigned(key, 64 - block_bits).alias("_block"), key.alias("_key")


def _take(sizes: DataFrame, targets: DataFrame, id_col: str, carried: Sequence[str] = ()) -> DataFrame:
    earlier = Window.partitionBy("source").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    inside = Window.partitionBy("source", "_block").orderBy("_key", id_col, *carried, "size").rowsBetween(
        Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("bigint")
    starts = (sizes.groupBy("source", "_block").agg(F.sum("size").alias("_words"))
              .withColumn("_start", F.coalesce(F.sum("_words").over(earlier), zero)))
    starts = (starts.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
              .select("b.source", "b._block", "b._start", "t.source_size", "t.target"))
    placed = sizes.withColumn("_inside", F.coalesce(F.sum("size").over(inside), zero))
    joined = (placed.alias("d").join(
        starts.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source"))
        & (F.col("d._block") == F.col("b._block")))
        .select("d.*", "b._start", "b.source_size", "b.target"))
    budget = F.round("target").cast("bigint")
    passes = F.coalesce(F.try_divide(budget, "source_size").cast("bigint"), zero)
    left = budget - passes * F.col("source_size") - F.col("_start") - F.col("_inside")
    taken = passes * F.col("size") + F.greatest(zero, F.least(F.col("size"), left))
    return joined.select(id_col, "source", "size", "source_size", "target", taken.alias("taken"), *carried)


def mixed_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               seed: int = 0, block_bits: int = 10) -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` takes them, with all their columns.

    A document that the budget cuts counts as whole if most of it is taken. Rows
    without words are left out. A source is cut at one place in its order, so that place and
    the number of copies on either side decide every row where it lies.
    """
    rows = written(docs.select(F.struct("*").alias("_doc"), F.monotonically_increasing_id().alias("_row")), "mixing")
    block, key = _place("_id", seed, block_bits)
    place = F.struct(block, key, "_id", "_row").alias("_place")
    own = [F.col("_doc")[c].alias(name) for c, name in ((id_col, "_id"), (text_col, "_text"), (source_col, "source"))]
    taken = mix(rows.select("_row", *own), seed=seed, block_bits=block_bits, id_col="_id", text_col="_text",
                source_col="source", carried=["_row"])
    times = F.round(F.col("taken") / F.col("size")).cast("int").alias("_times")
    cuts = written(taken.filter("size > 0").select("source", times, place)
                   .groupBy("source", "_times").agg(F.max("_place").alias("_last"))
                   .groupBy("source").agg(F.min("_times").alias("_few"), F.max(F.struct("_times", "_last")).alias("_most")),
                   "mixing")
    copies = F.when(F.col("_place") <= F.col("_most._last"), F.col("_most._times")).otherwise(F.col("_few"))
    return (rows.select("_doc", "_row", *own).filter(F.col("_text").rlike(WORD)).select("_doc", "source", place).alias("d")
            .join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
            .withColumn("_copies", copies).filter("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select("_doc.*"))
