"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosines.

Vectors are scaled to length one. A hash table projects them on a few random
directions and cuts each projection into steps of equal width; vectors with the
same steps share a bucket. At length one a cosine of ``least`` is a distance, which
fixes how often such a pair shares a bucket. The number of directions follows the
number of vectors, so that chance meetings stay rare at every size, and the number
of tables follows from the share of links that may be missed.

Equal vectors are one from the start. A pair that shares several buckets counts in
the first of its tables only, so links are counted where they are found and no pair
leaves its task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.components import stars
from roadlens.llm.tables import written

JOB = "vector_duplicates"
#: Width of a step, for vectors of length one.
STEP = 2.0
#: Distance of two unrelated vectors of length one.
UNRELATED = math.sqrt(2)


def same_step(distance: float, step: float = STEP) -> float:
    """The chance that two points at ``distance`` fall into the same step of a random projection."""
    ratio = step / distance
    density = 2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-ratio * ratio / 2))
    return math.erf(ratio / math.sqrt(2)) - density


def table_plan(vectors: int, least: float, missed: float, chance: float) -> tuple[int, int]:
    """Directions per table and number of tables.

    Among ``vectors`` unrelated ones, one meets ``chance`` others per table on average;
    a pair at cosine ``least`` meets in no table with probability ``missed``.
    """
    directions = max(1, math.ceil(math.log(max(vectors, 2) / chance) / -math.log(same_step(UNRELATED))))
    together = same_step(math.sqrt(2 - 2 * least)) ** directions
    return directions, math.ceil(math.log(missed) / math.log1p(-together))


def bucket_codes(units: np.ndarray, directions: int, tables: int, seed: int = 0) -> np.ndarray:
    """One 32-bit bucket number per vector and table; only vectors of equal width compare."""
    rng = np.random.default_rng((seed, units.shape[1]))
    steps = units @ rng.normal(size=(units.shape[1], directions * tables)) / STEP
    steps = np.floor(steps + rng.random(directions * tables)).astype(np.int64).view(np.uint64)
    code = np.full((len(units), tables), units.shape[1], np.uint64)
    for k in range(directions):
        code = (code ^ steps[:, k * tables:(k + 1) * tables]) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
    return code.astype(np.uint32).view(np.int32)


def _coded(rows: DataFrame, directions: int, tables: int) -> DataFrame:
    def code(batches):
        for batch in batches:
            lists = batch["vector"]
            sizes = lists.value_lengths().to_numpy()
            values = lists.flatten().to_numpy()
            ends = np.cumsum(sizes)
            codes = np.empty((len(batch), tables), np.int32)
            bodies = [b""] * len(batch)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                found = values[(ends[at] - size)[:, None] + np.arange(size)]
                found = found / np.abs(found).max(1, keepdims=True)
                found /= np.linalg.norm(found, axis=1, keepdims=True)
                codes[at] = bucket_codes(found, directions, tables)
                for k, vector in zip(at, found):
                    bodies[k] = vector.tobytes()
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * tables)
            yield pa.RecordBatch.from_arrays(
                [batch["node"], batch["label"], batch["copies"], pa.array(bodies, pa.binary()),
                 pa.ListArray.from_arrays(offsets, pa.array(codes.ravel()))],
                ["node", "label", "copies", "unit", "codes"])

    label = rows.schema["label"].dataType.simpleString()
    return (rows.select("node", "label", "copies", "vector")
            .mapInArrow(code, f"node bigint, label {label}, copies bigint, unit binary, codes array<int>"))


def _first_roots(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every node the smallest one that the links ``a``-``b`` lead to."""
    root = np.arange(nodes)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, root[a], low)
        np.minimum.at(after, root[b], low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def _counted(least: float):
    """Links of whole blocks: how many each vector has, and one that leads towards its group's first."""
    def count(table: pa.Table) -> pa.Table:
        order = pa.compute.sort_indices(table, [(c, "ascending") for c in ("key", "low", "high", "slot", "node")])
        table = table.take(order)
        nodes, keys, place, low, high, slot, copies = (
            table[c].to_numpy() for c in ("node", "key", "place", "low", "high", "slot", "copies"))
        codes = table["codes"].combine_chunks().flatten().to_numpy().reshape(len(keys), -1)
        bodies = table["unit"].to_pylist()
        links = np.zeros(len(keys), np.int64)
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])))
        ends = np.append(starts[1:], len(keys))
        lefts, rights = [], []
        for start, end in zip(starts, ends):
            if end - start < 2 or len({len(b) for b in bodies[start:end]}) > 1:
                continue
            units = np.frombuffer(b"".join(bodies[start:end]), np.float64).reshape(end - start, -1)
            # A block of two slots compares across them; its rows are sorted by slot.
            across = low[start] != high[start]
            cut = int(np.searchsorted(slot[start:end], high[start])) if across else 0
            found = units[:cut or None] @ units[cut:].T >= least
            if not across:
                found = np.triu(found, 1)
            a, b = np.nonzero(found)
            if not len(a):
                continue
            a, b = a + start, b + start + cut
            # Only the first table in which two vectors meet counts their link.
            for part in range(0, len(a), 1 << 16):
                x, y = a[part:part + (1 << 16)], b[part:part + (1 << 16)]
                first = (codes[x] == codes[y]).argmax(1) == place[start]
                x, y = x[first], y[first]
                np.add.at(links, x, copies[y])
                np.add.at(links, y, copies[x])
            roots = _first_roots(end - start, a - start, b - start)
            moved = np.flatnonzero(roots != np.arange(end - start))
            lefts.append(moved + start)
            rights.append(roots[moved] + start)
        left, right = (nodes[np.concatenate(x)] if x else np.empty(0, np.int64) for x in (lefts, rights))
        left, right = np.unique([left, right], axis=1)
        linked = np.flatnonzero(links)
        return pa.table({"node": np.append(nodes[linked], left),
                         "links": np.append(links[linked], np.zeros(len(left), np.int64)),
                         "root": pa.array(np.append(nodes[linked], right))})
    return count


def comparable(vector: str, label: str) -> Column:
    """Rows that can have a link: labelled, with a finite vector that is not zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(F.col(label).isNotNull() & sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_classes(vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", missed: float = 0.01, chance: float = 0.2,
                   part: int = 1024) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Rows with equal labels and a cosine of ``least`` or more are linked. ``n_links``
    counts a row's links, ``component_id`` is the smallest id that links reach from
    it, and ``kept`` marks the row that has this id. A pair exactly at ``least`` is
    missed with probability ``missed``, a closer one less often; nothing below is linked.

    Rows with a null label or id, or whose vector is null, zero, or holds null or
    non-finite components, have no links and are kept. Vectors of different width
    are not alike. Equal vectors under one label are linked, also if their ids are
    equal. ``chance`` weighs the number of tables against chance meetings; buckets of
    more than ``part`` vectors are compared in blocks.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          # Adding 0 turns a negative zero into a positive one.
                          F.transform(F.col(vector_col).cast("array<double>"), lambda x: x + F.lit(0.0)).alias("vector"))
    # 128 bits stand for a vector where only equality counts.
    same = ["label", "half", "other"]
    halves = [F.xxhash64(F.lit(k), "vector").alias(name) for k, name in enumerate(same[1:])]
    usable = comparable("vector", "label") & F.col("id").isNotNull()
    distinct = written(rows.filter(usable).groupBy("label", "vector")
                       .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                       .withColumn("node", F.monotonically_increasing_id()), JOB)
    most = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    coded = written(_coded(distinct, *table_plan(most, least, missed, chance)), JOB)
    places = (coded.select("node", "label", F.posexplode("codes").alias("place", "code"))
              .select("node", "place", F.xxhash64("label", "place", "code").alias("key")))
    shared = (places.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
              .select("key", F.ceil(F.col("n") / part).cast("int").alias("parts")))
    blocks = written(places.join(shared, "key").withColumn("slot", F.pmod(F.xxhash64("node"), "parts").cast("int"))
                     .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                     .select("node", "key", "place", "slot", F.least("slot", "with").alias("low"),
                             F.greatest("slot", "with").alias("high")), JOB)
    groups = blocks.count() // (16 * part) + 1
    found = written(blocks.join(coded.drop("label"), "node")
                    .groupBy(F.pmod(F.xxhash64("key", "low", "high"), F.lit(groups)).alias("group"))
                    .applyInArrow(_counted(least), "node bigint, links bigint, root bigint"), JOB)
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = stars(found.select("node", "root"), JOB)
    linked = (distinct.join(links, "node", "left").join(roots, "node", "left")
              .select("label", *halves, "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("root", "node").alias("root")))
    names = linked.groupBy("root").agg(F.min("id").alias("component_id"))
    classes = linked.drop("id").join(names, "root")
    alone = rows.filter(~usable).select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return (rows.filter(usable).select("id", "label", *halves).join(classes, same)
            .select("id", "n_links", "component_id").union(alone)
            .select(F.col("id").alias(id_col), "n_links", "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))
