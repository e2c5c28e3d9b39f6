"""Pack tokenised documents into fixed windows from their length histogram.

Lengths are counted in units of 16 tokens. All combinations of up to three
lengths that fill a window exactly are candidate patterns; non-negative least
squares finds how often to repeat each so that together they use up the
histogram. Rounded repeats are laid out first, and the lengths left over are
packed greedily. Planning sees the histogram only; documents then find their
window by their rank among pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadlens.llm.tables import written
from roadlens.operators.sequence import number_rows

UNIT = 16
#: Words whose ids a worker remembers from task to task; further ones are encoded for each stretch of text.
KNOWN_WORDS = 500_000
#: Words that are encoded in one call.
TOGETHER = 256
#: Bytes of text whose words are split and encoded at a time.
STRETCH = 1 << 20
#: Stands between words that are encoded together; words that hold it go alone.
_BETWEEN = "\x01"


@lru_cache(maxsize=1)
def _encoder(model: str) -> tuple[Tokenizer, dict[bytes, bytes]]:
    """A worker's tokenizer and the ids of the words that it has met."""
    return Tokenizer.from_str(model), {}


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """Token ids of each word, as little-endian 32-bit integers.

    Words are encoded together, which saves most of the cost of a call per word,
    and told apart by a separator's id.
    """
    def encode(text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    texts = [w.decode("utf-8", "replace") for w in words]
    out = [encode(t).tobytes() if _BETWEEN in t else b"" for t in texts]
    rest = [i for i, t in enumerate(texts) if _BETWEEN not in t]
    if not rest:
        return out
    ids = encode(f" {_BETWEEN} ".join(texts[i] for i in rest))
    cuts = np.flatnonzero(ids == encode(_BETWEEN)[0])
    starts, ends = np.append(0, cuts + 1), np.append(cuts, len(ids))
    for i, start, end in zip(rest, starts, ends, strict=True):
        out[i] = ids[start:end].tobytes()
    return out


def _stretches(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts, null ones empty, in runs of about ``STRETCH`` bytes, each with the place of its first."""
    first, size, bodies = 0, 0, []
    for k, text in enumerate(texts):
        bodies.append(text.as_py() or b"")
        size += len(bodies[-1])
        if size >= STRETCH:
            yield first, bodies
            first, size, bodies = k + 1, 0, []
    if bodies:
        yield first, bodies


def token_pieces(docs: DataFrame, model: str, end_id: int = 2, window: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Cut every row's token ids, ``end_id`` last, into pieces of at most ``window``.

    ``model`` is the JSON of a tokenizer that never joins text across white
    space, so the ids of a text are those of its words in order. Texts stay where
    they are read; each worker encodes a word when it first meets it. Returns
    ``id_col``, ``start``, ``length``, ``ids_crc32`` (of little-endian unsigned
    32-bit ids), ``doc_tokens`` and, if asked for, ``ids``. A null or empty text
    has the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    end, size = end_id.to_bytes(4, "little"), 4 * window

    def encode(batches):
        # A worker may hold free memory from larger batches of earlier work.
        pa.default_memory_pool().release_unused()
        tokenizer, ids_of = _encoder(shared.value)
        for batch in batches:
            source, rows = [], []
            for first, bodies in _stretches(batch["body"]):
                new = set()
                for body in bodies:
                    new.update(body.split())
                new = list(new - ids_of.keys())
                for k in range(0, len(new), TOGETHER):
                    group = new[k:k + TOGETHER]
                    ids_of.update(zip(group, _encode_words(tokenizer, group), strict=True))
                for k, body in enumerate(bodies, first):
                    ids = b"".join(map(ids_of.__getitem__, body.split())) + end
                    for start in range(0, len(ids), size):
                        piece = ids[start:start + size]
                        source.append(k)
                        rows.append((start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4,
                                     np.frombuffer(piece, "<u4") if with_ids else None))
                if len(ids_of) > KNOWN_WORDS:
                    for word in new:
                        del ids_of[word]
            columns = list(zip(*rows)) if rows else [()] * 5
            keep = 5 if with_ids else 4
            types = [*[pa.int64()] * 4, pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(source, pa.int64())),
                 *[pa.array(c, t) for c, t in zip(columns[:keep], types)]],
                [id_col, "start", "length", "ids_crc32", "doc_tokens", "ids"][:keep + 1])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("body"))
            .mapInArrow(encode, schema + ", ids array<bigint>" * with_ids))


def _patterns(full: int) -> list[tuple[int, ...]]:
    """Lengths, longest first, of up to three pieces that fill ``full`` units."""
    found = [(full,)] + [(a, full - a) for a in range(full - 1, (full - 1) // 2, -1)]
    for a in range(full - 2, 0, -1):
        found += [(a, b, full - a - b) for b in range(min(a, full - a - 1), 0, -1) if full - a - b <= b]
    return found


def _non_negative_least_squares(columns: np.ndarray, wanted: np.ndarray, steps: int = 600) -> np.ndarray:
    """x >= 0 that brings ``columns @ x`` close to ``wanted``, by accelerated projected gradient."""
    x = y = np.zeros(columns.shape[1])
    speed, pace = 1 / np.linalg.norm(columns @ columns.T, 2), 1.0
    for _ in range(steps):
        after = np.maximum(0, y - speed * (columns.T @ (columns @ y - wanted)))
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        y = after + (pace - 1) / next_pace * (after - x)
        x, pace = after, next_pace
    return x


def plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and repeats that use up ``histogram[u]``, the number of pieces of u units."""
    left, full = histogram.astype(np.int64).copy(), len(histogram) - 1
    chosen: list[tuple[tuple[int, ...], int]] = []

    def lay(pattern: tuple[int, ...], most: int | None = None) -> None:
        lengths, times = np.unique(pattern, return_counts=True)
        repeats = int((left[lengths] // times).min())
        repeats = repeats if most is None else min(repeats, most)
        if repeats > 0:
            left[lengths] -= repeats * times
            chosen.append((pattern, repeats))

    patterns = _patterns(full)
    columns = np.zeros((full + 1, len(patterns)))
    for k, pattern in enumerate(patterns):
        np.add.at(columns[:, k], list(pattern), 1)
    if left.sum():
        # Errors weigh by length, so that the lengths left over are short ones.
        weight = np.arange(full + 1) / full
        solved = _non_negative_least_squares(columns * weight[:, None], left * weight)
        repeats = np.floor(solved).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable"):
            if repeats[k] <= 0:
                break
            lay(patterns[k], int(repeats[k]))
    while left.any():
        pattern, room, spare = [], full, left.copy()
        while room and spare[1:room + 1].any():
            longest = int(np.flatnonzero(spare[:room + 1])[-1])
            times = min(int(spare[longest]), room // longest)
            pattern += [longest] * times
            spare[longest] -= times
            room -= longest * times
        lay(tuple(pattern))
    return chosen


def pack(pieces: DataFrame, id_col: str = "doc_id", window: int = 4096, blocks: int = 64) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``window`` tokens.

    Every piece gets a place, no sequence exceeds ``window`` and offsets in a
    sequence are gapless from 0. An empty table gives an empty result.
    """
    units = F.ceil(F.col("length") / UNIT).cast("int")
    sized = pieces.withColumn("_units", units)
    histogram = np.zeros(-(-window // UNIT) + 1, np.int64)
    for row in sized.groupBy("_units").count().collect():
        histogram[row["_units"]] = row["count"]
    keys, firsts, places, next_free, sequence = [], [], [], np.zeros(len(histogram), np.int64), 0
    for pattern, repeats in plan(histogram):
        for place, length in enumerate(pattern):
            keys.append((length << 44) + next_free[length])
            firsts.append(sequence)
            places.append(place)
            next_free[length] += repeats
        sequence += repeats
    order = np.argsort(keys)
    starts, firsts, places = (np.array(x, np.int64)[order] for x in (keys, firsts, places))

    @F.arrow_udf("sequence_id bigint, place int")
    def window_of(length: pa.Array, rank: pa.Array) -> pa.Array:
        key = (length.to_numpy(zero_copy_only=False).astype(np.int64) << 44) + rank.to_numpy(
            zero_copy_only=False)
        k = np.searchsorted(starts, key, "right") - 1
        return pa.StructArray.from_arrays([pa.array(firsts[k] + key - starts[k]),
                                           pa.array(places[k].astype(np.int32))], ["sequence_id", "place"])

    block = F.pmod(F.xxhash64(id_col, "start"), F.lit(blocks))
    ranked = number_rows(sized, [F.col(id_col), F.col("start")], block, ["_units"], "_rank")
    earlier = Window.partitionBy("sequence_id").orderBy("_place").rowsBetween(
        Window.unboundedPreceding, -1)
    return (ranked.withColumn("_window", window_of("_units", F.col("_rank") - 1))
            .select(*pieces.columns, F.col("_window.sequence_id").alias("sequence_id"),
                    F.col("_window.place").alias("_place"))
            .withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
            .drop("_place"))


def pack_documents(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 4096, end_id: int = 2) -> DataFrame:
    """Tokenise, cut and pack every row; see :func:`token_pieces` and :func:`pack`."""
    pieces = token_pieces(docs, model, end_id, window, id_col, text_col)
    return pack(written(pieces, "packing"), id_col, window)
