"""Token log-probabilities from a log-bilinear neural language model.

The model predicts the next word's *unit* from the two words before it. The most
frequent words are units of their own; the others share units by their ending,
and inside such a unit a word has its smoothed share of the unit's count. Context
words and next units have vectors; a position matrix turns each context word's
vector into a part of the prediction, and its product with a unit's vector plus
the unit's bias is the score. Noise-contrastive estimation trains it without
normalising; scores of all contexts are then normalised by batched matrix
products into one table, so that probabilities over all words sum to 1.

Counts of (word before last, last word, next unit) over all training texts are
all the training needs. Their number is bounded by the model's size.

Classes and units alone would tell most words apart by their ending only. So all
pairs of neighbouring words are counted too, however many the texts have, and the
neural model says how to share out what these counts leave open: after a word seen
n times, the next one has probability (pairs + r * model) / (n + r), with r rising
more slowly than n. These add up to 1 over all words as well.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.tables import written
from roadlens.llm.text import windows
from roadlens.llm.word_blocks import block_words, in_blocks

#: Frequent words with a unit of their own; units shared by word ending.
FREQUENT, ENDINGS = 448, 64
UNITS = FREQUENT + ENDINGS
#: Frequent words, and groups of endings, told apart in the context.
NEAR_FREQUENT, NEAR_ENDINGS = 16, 16
CONTEXTS = NEAR_FREQUENT + NEAR_ENDINGS
#: The token that ends every text. No word is empty.
END = b""
SMOOTH = 0.1
#: After a word seen n times, the model weighs as much as RESERVE * n ** RESERVE_POWER pairs.
RESERVE, RESERVE_POWER = 3.0, 0.75


def _ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


def _context(unit: int, word: bytes | None) -> int:
    """The context class of a unit; ``word`` is None for units shared by ending."""
    if unit < NEAR_FREQUENT:
        return unit
    ending = unit - FREQUENT if word is None else _ending(word)
    return NEAR_FREQUENT + ending % NEAR_ENDINGS


@dataclass(frozen=True)
class Units:
    """Which unit a word has."""

    frequent: tuple[bytes, ...]

    def tables(self) -> tuple[dict[bytes, int], np.ndarray]:
        """Frequent word -> unit, and unit -> context class."""
        near = [_context(u, w) for u, w in enumerate(self.frequent)]
        near += [NEAR_FREQUENT] * (FREQUENT - len(near))
        near += [_context(u, None) for u in range(FREQUENT, UNITS)]
        return {w: u for u, w in enumerate(self.frequent)}, np.array(near)


def _codes(units: np.ndarray, near: np.ndarray, start: int) -> np.ndarray:
    """A cell number (context before last, last context, unit) for every token of a text."""
    last = np.concatenate(([start, start], near[units[:-1]]))
    return (last[:-1] * CONTEXTS + last[1:]) * UNITS + units


def context_counts(texts: DataFrame, units: Units) -> DataFrame:
    """``cell`` and its count ``n`` over all rows' ``body``; at most one row per cell."""
    def count(batches):
        unit_of, near = units.tables()
        start = near[unit_of[END]]
        total = np.zeros(CONTEXTS * CONTEXTS * UNITS, np.int64)
        for batch in batches:
            waiting, size = [], 0
            for body in batch["body"].to_pylist():
                words = body.lower().split()
                words.append(END)
                found = [unit_of.get(w, -1) for w in words]
                found = [u if u >= 0 else FREQUENT + _ending(w) for u, w in zip(found, words)]
                waiting.append(_codes(np.array(found), near, start))
                size += len(words)
                if size > 500_000:
                    total += np.bincount(np.concatenate(waiting), minlength=len(total))
                    waiting, size = [], 0
            if waiting:
                total += np.bincount(np.concatenate(waiting), minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(total[cells])],
                                         ["cell", "n"])

    return texts.mapInArrow(count, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """A 64-bit hash for every token of a text and the one before it; ``hashes`` are its words'."""
    end = _hashes([END])
    return windows(np.concatenate((end, hashes, end)), 2)


def pair_counts(rows: DataFrame, parts: int) -> DataFrame:
    """How often the word pairs of every ``block`` occur in all counted rows.

    ``totals`` has one count for each distinct pair of the block, by rising hash. A
    range of hashes is a ``part``, with a row of its own.
    """
    def distinct(table: pa.Table) -> pa.Table:
        found = [_pairs(_hashes(body.as_py().lower().split())) for body in table["body"]]
        weight = np.repeat(table["counted"].to_numpy().astype(np.int64), [len(f) for f in found])
        pairs, at = np.unique(np.concatenate(found), return_inverse=True)
        n = np.bincount(at, weight, len(pairs)).astype(np.int64)
        part, first = np.unique((pairs >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), return_index=True)
        cuts = pa.array(np.append(first, len(pairs)).astype(np.int32))
        return pa.table({"block": pa.array([table["block"][0].as_py()] * len(part), pa.int32()),
                         "part": pa.array(part.astype(np.int32)),
                         "pairs": pa.ListArray.from_arrays(cuts, pa.array(pairs.view(np.int64))),
                         "n": pa.ListArray.from_arrays(cuts, pa.array(n))})

    def total(table: pa.Table) -> pa.Table:
        pairs, n = (np.concatenate([c.flatten().to_numpy() for c in table[k].chunks]) for k in ("pairs", "n"))
        _, at = np.unique(pairs, return_inverse=True)
        totals = np.bincount(at, n).astype(np.int64)[at]
        sizes = pa.compute.list_value_length(table["pairs"]).to_numpy()
        cuts = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
        return pa.table({"block": table["block"], "part": table["part"],
                         "totals": pa.ListArray.from_arrays(cuts, pa.array(totals))})

    return (rows.groupBy("block").applyInArrow(distinct, "block int, part int, pairs array<bigint>, n array<bigint>")
            .groupBy("part").applyInArrow(total, "block int, part int, totals array<bigint>"))


def train(cells: np.ndarray, counts: np.ndarray, width: int = 24, steps: int = 3000,
          batch: int = 1024, noise: int = 32, rate: float = 0.05, seed: int = 0) -> np.ndarray:
    """log10 P(unit | two contexts) as a (contexts squared, units) table.

    Minibatches draw cells in proportion to their counts. Each is set against
    ``noise`` units drawn from the unigram distribution.
    """
    rng = np.random.default_rng(seed)
    unigram = np.bincount(cells % UNITS, counts, UNITS) + 1.0
    unigram /= unigram.sum()
    log_noise = np.log(noise * unigram)
    order = np.cumsum(counts, dtype=np.float64)
    params = {"context": rng.normal(0, 0.1, (CONTEXTS, width)), "unit": rng.normal(0, 0.1, (UNITS, width)),
              "last": np.eye(width), "before": np.eye(width), "bias": np.log(unigram)}
    squares = {k: np.full_like(v, 1e-6) for k, v in params.items()}

    def added(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        flat = (index[:, None] * width + np.arange(width)).ravel()
        return np.bincount(flat, values.ravel(), size * width).reshape(size, width)

    for step in range(steps if len(cells) else 0):
        drawn = cells[np.minimum(np.searchsorted(order, rng.random(batch) * order[-1], "right"),
                                 len(cells) - 1)]
        target, pair = drawn % UNITS, drawn // UNITS
        last, before = pair % CONTEXTS, pair // CONTEXTS
        wrong = rng.choice(UNITS, noise, p=unigram)
        a, b = params["context"][last], params["context"][before]
        guess = a @ params["last"] + b @ params["before"]
        right = (guess * params["unit"][target]).sum(1) + params["bias"][target] - log_noise[target]
        other = guess @ params["unit"][wrong].T + params["bias"][wrong] - log_noise[wrong]
        up = 1 / (1 + np.exp(np.clip(right, -30, 30)))
        down = -1 / (1 + np.exp(np.clip(-other, -30, 30)))
        toward = up[:, None] * params["unit"][target] + down @ params["unit"][wrong]
        slopes = {
            "unit": added(target, up[:, None] * guess, UNITS) + added(wrong, down.T @ guess, UNITS),
            "bias": np.bincount(target, up, UNITS) + np.bincount(wrong, down.sum(0), UNITS),
            "last": a.T @ toward, "before": b.T @ toward,
            "context": added(last, toward @ params["last"].T, CONTEXTS)
            + added(before, toward @ params["before"].T, CONTEXTS)}
        for name, slope in slopes.items():
            slope /= batch
            squares[name] += slope * slope
            params[name] += rate * (1 - step / steps) * slope / np.sqrt(squares[name])
    part_last = params["context"] @ params["last"]
    part_before = params["context"] @ params["before"]
    table = np.empty((CONTEXTS, CONTEXTS, UNITS))
    for before in range(CONTEXTS):
        scores = (part_before[before] + part_last) @ params["unit"].T + params["bias"]
        top = scores.max(1, keepdims=True)
        table[before] = (scores - top - np.log(np.exp(scores - top).sum(1, keepdims=True))) / np.log(10)
    return table.reshape(-1)


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Log-probability of every row's whole text, from a model of the rows not held out.

    Returns ``id_col``, ``held_out``, ``n_tokens`` (words, A-Z lower-cased, and one
    end), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (smoothed unigram) and ``score`` (this model), both in log10. A null or empty
    text has the end token alone. A null flag counts as training. An empty table
    gives an empty result.
    """
    held = F.coalesce(held_out, F.lit(False))
    rows = in_blocks(docs, id_col, text_col, ~held)
    words = written(block_words(rows, lower=True), "language_model")
    texts = rows.filter("counted")
    ends = texts.select("id").count()
    seen = words.filter("n > 0")
    tokens, kinds = seen.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, kinds = tokens + ends, kinds + (ends > 0)
    top = seen.orderBy(F.desc("n"), "word").limit(FREQUENT - 1).select("word", "n").collect()
    units = Units((END, *(bytes(r.word) for r in top)))
    cells = context_counts(texts.select("body"), units).toPandas()
    table = train(cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(np.float64))

    in_unit = _ending_totals(seen, units)
    context = docs.sparkSession.sparkContext.broadcast((units, table.astype(np.float32), in_unit))
    shift = np.log10(tokens + SMOOTH * (kinds + 1))

    blocks = rows.agg(F.max("block")).first()[0] or 0
    pairs = written(pair_counts(rows, blocks // 2 + 1), "language_model")

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        units, table, (mass, members) = context.value
        unit_of, near = units.tables()
        start = near[unit_of[END]]
        counted = right.filter(right["part"].is_valid()).sort_by("part")["totals"]
        totals = np.concatenate([c.flatten().to_numpy() for c in counted.chunks])
        right = right.filter(right["word"].is_valid())
        vocabulary = right["word"].to_pylist()
        index = {w: i for i, w in enumerate(vocabulary)}
        n = np.append(right["n"].to_numpy().astype(np.float64), ends)
        unit = np.array([unit_of.get(w, -1) for w in vocabulary] + [unit_of[END]])
        shared = np.flatnonzero(unit < 0)
        ending = np.array([_ending(vocabulary[i]) for i in shared], np.int64)
        unit[shared] = FREQUENT + ending
        base = np.log10(n + SMOOTH) - shift
        inside = np.zeros(len(n))
        inside[shared] = np.log10((n[shared] + SMOOTH) / (mass[ending] + SMOOTH * (members[ending] + 1)))
        hashes, end = _hashes(vocabulary), [len(vocabulary)]
        reserve = RESERVE * n ** RESERVE_POWER
        texts = []
        for body in left["body"]:
            found = body.as_py().lower().split()
            texts.append(np.append(np.fromiter(map(index.__getitem__, found), np.int64, len(found)), end))
        _, pair = np.unique(np.concatenate([_pairs(hashes[ids[:-1]]) for ids in texts]), return_inverse=True)
        out, start_at = [], 0
        for ids in texts:
            before = np.append(end, ids[:-1])
            model = 10 ** (table[_codes(unit[ids], near, start)] + inside[ids])
            seen = totals[pair[start_at:start_at + len(ids)]]
            start_at += len(ids)
            # After a word that was never seen, the model is all there is.
            new = n[before] == 0
            chance = np.where(new, model, (seen + reserve[before] * model) / (n[before] + reserve[before] + new))
            out.append((len(ids), int((n[ids] > 0).sum()), base[ids].sum(), float(np.log10(chance).sum())))
        sizes, known, bases, scores = zip(*out) if out else ([], [], [], [])
        return pa.table({id_col: left["id"], "held_out": pa.compute.invert(left["counted"]),
                         "n_tokens": pa.array(sizes, pa.int64()), "n_known": pa.array(known, pa.int64()),
                         "train_tokens": pa.array([tokens] * len(out), pa.int64()),
                         "base_score": pa.array(bases, pa.float64()), "score": pa.array(scores, pa.float64())})

    by_block = (words.select("word", "n", F.explode("blocks").alias("block"))
                .unionByName(pairs, allowMissingColumns=True))
    kind = docs.schema[id_col].dataType.simpleString()
    return (rows.groupBy("block").cogroup(by_block.groupBy("block"))
            .applyInArrow(score, f"`{id_col}` {kind}, held_out boolean, n_tokens bigint, n_known bigint, "
                                 "train_tokens bigint, base_score double, score double"))


def _ending_totals(seen: DataFrame, units: Units) -> tuple[np.ndarray, np.ndarray]:
    """Count and number of the words that share each ending's unit."""
    @F.arrow_udf("int")
    def ending(word: pa.Array) -> pa.Array:
        own = set(units.frequent)
        return pa.array([None if w in own else _ending(w) for w in word.to_pylist()], pa.int32())

    mass, members = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for row in (seen.select(ending("word").alias("ending"), "n").filter("ending is not null")
                .groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()):
        mass[row.ending], members[row.ending] = row.n, row.kinds
    return mass, members
