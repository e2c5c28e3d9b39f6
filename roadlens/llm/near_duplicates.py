"""Near-duplicate texts by Order MinHash and banded alignment.

Texts are sets of five-word k-mers, each labelled with its occurrence number.
One sketch takes the few k-mers with the smallest hashes and keeps them in text
order, so two texts share it only if they share these k-mers in the same order,
which follows edit similarity rather than the overlap of sets. Texts that share a
sketch are candidates, and a banded alignment of their words decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.alignment import may_be_similar, similar, word_pairs
from roadlens.llm.components import stars
from roadlens.llm.tables import settled, written
from roadlens.llm.text import windows

JOB = "near_duplicates"
#: K-mers of a text that are hashed for all sketches together.
STRETCH = 1 << 13
#: Pairs of texts aligned at once.
PAIRS = 4096


def _mixed(labelled: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Each sketch's own order of the labelled k-mers, in 32 bits; one row per sketch."""
    out = (labelled ^ seeds[0]) * seeds[1]
    return out ^ out >> np.uint32(16)


def order_sketches(words: list[bytes], sketches: int, sampled: int) -> np.ndarray:
    """``sketches`` hashes, each of the ``sampled`` smallest labelled k-mers in text order."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    grams = windows(hashes) if len(hashes) >= 5 else windows(hashes, len(hashes))
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    first = np.append(True, ranked[1:] != ranked[:-1])
    place = np.arange(len(grams))
    occurrence = np.empty(len(grams), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    labelled = (grams ^ occurrence * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0x9FB21C651E98DF25)
    labelled = (labelled >> np.uint64(32)).astype(np.uint32)
    seeds = np.random.default_rng(5).integers(1, 2 ** 32, (2, sketches, 1), np.uint32) | np.uint32(1)
    every, found = np.arange(sketches), []
    for start in range(0, len(grams), STRETCH):
        mixed = _mixed(labelled[None, start:start + STRETCH], seeds)
        for _ in range(min(sampled, mixed.shape[1])):
            at = mixed.argmin(1)
            mixed[every, at] = np.iinfo(np.uint32).max
            found.append(at + start)
    places = np.stack(found, 1)
    if len(grams) > STRETCH:
        least = np.argsort(_mixed(labelled[places], seeds), axis=1)[:, :sampled]
        places = np.take_along_axis(places, least, axis=1)
    out = seeds[0, :, 0].astype(np.uint64)
    for at in np.sort(places, axis=1).T:
        out = (out ^ grams[at]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def sketch_table(docs: DataFrame, id_col: str, text_col: str, sketches: int, sampled: int) -> DataFrame:
    """``id``, a ``digest`` of the words and the ``sketches`` of every row with an id."""
    def sketch(batches):
        for batch in batches:
            digests, found = [], []
            for body in batch["body"]:
                words = (body.as_py() or b"").split()
                digests.append(xxhash.xxh3_128_digest(b" ".join(words)))
                found.append(order_sketches(words, sketches, sampled).view(np.int64) if words else [])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(digests, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
                ["id", "digest", "sketches"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.filter(F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("body"))
            .mapInArrow(sketch, f"id {kind}, digest binary, sketches array<bigint>"))


def _like_leader(table: pa.Table) -> pa.Table:
    """Links of the texts of a block that are similar to their leader, whose own row has its id twice."""
    ids, leaders, bodies = (table[c].to_pylist() for c in ("id", "leader", "body"))
    body_of = {i: body for i, leader, body in zip(ids, leaders, bodies) if i == leader}
    others = [k for k, (i, leader) in enumerate(zip(ids, leaders)) if i != leader]
    alike = similar([(bodies[k], body_of[leaders[k]]) for k in others])
    found = table.take(pa.array([k for k, yes in zip(others, alike) if yes], pa.int64()))
    return pa.table({"node": found["id"], "root": found["leader"]})


def leader_links(pairs: DataFrame, texts: DataFrame, part: int = 256) -> DataFrame:
    """``node`` and ``root`` of those ``pairs`` (``id``, ``leader``) whose texts are similar.

    Blocks have about ``part`` pairs, however many follow one leader, so that few texts
    are in memory at a time. A leader's text goes once to every block that needs it.
    """
    blocks = pairs.count() // part + 1
    parts = pairs.groupBy("leader").agg(F.ceil(F.count("*") / part).cast("int").alias("parts"))
    block = F.pmod(F.xxhash64("leader", "slot"), F.lit(blocks)).cast("int").alias("block")
    followers = pairs.join(parts, "leader").withColumn("slot", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    leaders = parts.withColumn("slot", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = followers.select("id", "leader", block).union(leaders.select(F.col("leader").alias("id"), "leader", block))
    kind = texts.schema["id"].dataType.simpleString()
    return rows.join(texts, "id").groupBy("block").applyInArrow(_like_leader, f"node {kind}, root {kind}")


def _signs(texts: DataFrame) -> DataFrame:
    """``length`` in words and ``pairs``, the word-pair counts in a byte each, in place of every ``body``."""
    def measure(batches):
        for batch in batches:
            bodies = batch["body"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array([len(b.as_py().split()) for b in bodies], pa.int32()),
                 pa.array([word_pairs(b.as_py()).astype(np.uint8).tobytes() for b in bodies], pa.binary())],
                [*kept, "length", "pairs"])

    kept = [c for c in texts.columns if c != "body"]
    kinds = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in kept)
    return texts.mapInArrow(measure, f"{kinds}, length int, pairs binary")


def _untried(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Which texts of a block may be alike and are not yet linked, as a matrix, and their classes as numbers.

    A block holds one part of a bucket, or two parts whose texts are compared across.
    Two texts that share several buckets (``keys``) are compared in the one with the smallest key.
    """
    _, classes = np.unique(np.array(table["root"].to_pylist()), return_inverse=True)
    untried = np.zeros((len(classes), len(classes)), bool)
    if len(classes) < 2:
        return untried, classes
    slots, lengths = table["slot"].to_numpy(), table["length"].to_numpy()
    across = slots.min() != slots.max()
    pairs = np.frombuffer(b"".join(table["pairs"].to_pylist()), np.uint8).reshape(len(classes), -1).astype(np.int16)
    key, keys = table["key"][0].as_py(), [set(k) for k in table["keys"].to_pylist()]
    for k in range(len(classes) - 1):
        others = k + 1 + np.flatnonzero((classes[k + 1:] != classes[k]) & (not across or slots[k + 1:] != slots[k]))
        others = others[may_be_similar(pairs[k], lengths[k], pairs[others], lengths[others])]
        untried[k, [o for o in others if min(keys[k] & keys[o]) == key]] = True
    return untried, classes


def _hopeful(table: pa.Table) -> pa.Table:
    """The texts of a block that have another to be compared with."""
    untried, _ = _untried(table)
    return table.filter(pa.array(untried.any(0) | untried.any(1)))


def _met(table: pa.Table) -> pa.Table:
    """Links between the classes of one block, after comparing all texts that are not yet linked."""
    ids, bodies = table["id"], table["body"].to_pylist()
    untried, classes = _untried(table)
    nodes, roots, tries = [], [], 1
    # A few pairs of every text at a time: once two classes are linked, their other pairs need no alignment.
    while len((found := np.argwhere(untried & (classes[:, None] != classes)))):
        found = found[np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0]) < tries][:PAIRS]
        untried[found[:, 0], found[:, 1]] = False
        for (k, other), alike in zip(found, similar([(bodies[k], bodies[o]) for k, o in found])):
            if alike and classes[other] != classes[k]:
                nodes.append(other)
                roots.append(k)
                classes[classes == classes[other]] = classes[k]
        tries *= 2
    return pa.table({"node": ids.take(pa.array(nodes, pa.int64())), "root": ids.take(pa.array(roots, pa.int64()))})


def _links(waiting: DataFrame, texts: DataFrame, part: int = 1024) -> DataFrame | None:
    """Links that join all texts that share a sketch and align, as ``node`` and ``root``.

    In every bucket (``key``) all texts are first compared with the smallest id,
    which makes one class of a crowd of copies. Where a bucket still holds several
    classes, every text meets all texts of the other classes, linked or not. Such
    buckets are cut into parts of about ``part`` texts, and each two parts are a
    block of their own.
    """
    leaders = (waiting.groupBy("key").agg(F.min("id").alias("leader"), F.count("*").alias("n"))
               .filter("n > 1").drop("n"))
    buckets = written(waiting.join(leaders, "key").filter("id != leader"), JOB)
    if buckets.isEmpty():
        return None
    links = written(leader_links(written(buckets.select("id", "leader").distinct(), JOB), texts), JOB)
    roots = stars(links, JOB).withColumnRenamed("node", "id")
    members = written(buckets.select("key", "id").join(roots, "id", "left")
                      .select("key", "id", F.coalesce("root", "id").alias("root")), JOB)
    mixed = (members.groupBy("key").agg(F.count("*").alias("n"), F.min("root").alias("a"), F.max("root").alias("b"))
             .filter("a != b").select("key", F.ceil(F.col("n") / part).cast("int").alias("parts")))
    # A text is looked up once, however many buckets and blocks it goes to.
    crowded = written(members.join(mixed, "key").groupBy("id")
                      .agg(F.min("root").alias("root"), F.collect_list(F.struct("key", "parts")).alias("buckets")), JOB)
    # Lengths and word-pair counts go first; a text follows only to blocks where it has a possible partner.
    signs = written(_signs(crowded.join(texts, "id")), JOB)
    blocks = (signs.withColumn("at", F.explode("buckets"))
              .withColumn("slot", F.pmod(F.xxhash64("id"), "at.parts").cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("at.parts") - 1)))
              .select("at.key", F.least("slot", "with").alias("low"),
                      F.greatest("slot", "with").alias("high"), "slot", "id", "root",
                      F.col("buckets.key").alias("keys"), "length", "pairs"))
    kind = texts.schema["id"].dataType.simpleString()
    hopeful = written(blocks.groupBy("key", "low", "high").applyInArrow(_hopeful, blocks.schema), JOB)
    return links.union(written(hopeful.join(texts, "id").groupBy("key", "low", "high")
                               .applyInArrow(_met, f"node {kind}, root {kind}"), JOB))


def duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      sketches: int = 64, sampled: int = 3) -> DataFrame:
    """``id_col`` and ``class_id``, the smallest id among a row's near-duplicates, per row.

    Texts are linked if they share a sketch and their word-level edit similarity is
    0.8 or more; a class holds all texts that links join. Texts that share 0.8 of
    their five-word k-mers always meet in practice, as do those with up to a tenth of
    their words replaced at random places. Of pairs with 15 % replaced, which share a
    quarter of their k-mers, about 7 in 10 meet, with 19 % about 4 in 10. Texts
    with equal words are one class, and so are all texts without words, null
    included. A row without an id has a null class.
    """
    return settled(docs.sparkSession, JOB, lambda: _classes(docs, id_col, text_col, sketches, sampled))


def _classes(docs: DataFrame, id_col: str, text_col: str, sketches: int, sampled: int) -> DataFrame:
    table = written(sketch_table(docs, id_col, text_col, sketches, sampled), JOB)
    distinct = written(table.groupBy("digest").agg(F.min(F.struct("id", "sketches")).alias("_first"))
                       .select("digest", "_first.*"), JOB)
    keys = (distinct.select("id", F.posexplode("sketches").alias("place", "sketch"))
            .select("id", F.xxhash64("place", "sketch").alias("key")))
    # Sketches shared by the same texts are one bucket; two hashes stand for the set of its ids.
    members = [F.bit_xor(F.xxhash64(F.lit(k), "id")).alias(f"members_{k}") for k in range(2)]
    shared = (keys.groupBy("key").agg(F.count("*").alias("n"), *members).filter("n > 1")
              .groupBy("n", "members_0", "members_1").agg(F.min("key").alias("key")).select("key"))
    waiting = written(keys.join(shared, "key"), JOB)
    # As a table of its own, the ids have a known size, and texts stay in place while it is small.
    texts = written(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("body"))
                    .join(written(waiting.select("id").distinct(), JOB), "id"), JOB)
    links = _links(waiting, texts)
    classes = distinct.select("digest", F.col("id").alias("class_id"))
    if links is not None:
        roots = stars(links, JOB).withColumnRenamed("node", "class_id")
        classes = (classes.join(roots, "class_id", "left")
                   .select("digest", F.coalesce("root", "class_id").alias("class_id")))
    known = table.select("id", "digest").join(classes, "digest").select(F.col("id").alias(id_col), "class_id")
    missing = docs.filter(F.col(id_col).isNull()).select(
        id_col, F.lit(None).cast(docs.schema[id_col].dataType).alias("class_id"))
    return known.union(missing)
