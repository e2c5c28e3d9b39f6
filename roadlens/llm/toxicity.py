"""Toxicity from character n-grams scaled by naive Bayes log-count ratios.

The n-grams of several lengths in a text's lower-cased bytes fall into 2^21
hashed features. A feature's value is its share of the text's n-grams times its
naive Bayes log-count ratio between toxic and other training texts, and a logistic
regression over these values gives the score. So an insult that clean texts hold
now and then tells by how often it occurs. The product of ratio and weight is one
number per feature, and a text is scored by the mean of that number over its n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.tables import written

GRAMS = (3, 5, 7)
BITS = 21
#: Shares are counted per this many n-grams, which keeps the values near 1.
PER = 1000


def features(text: bytes | None) -> np.ndarray:
    """The hashed n-grams of a text between two spaces, repeats included."""
    body = np.frombuffer(b" " + b" ".join((text or b"").lower().split()) + b" ", np.uint8)
    packed, found = np.zeros(len(body), np.uint64), []
    for k in range(min(max(GRAMS), len(body))):
        packed = packed[:len(body) - k] << np.uint64(8) | body[k:]
        if k + 1 in GRAMS:
            mixed = (packed << np.uint64(3) | np.uint64(k + 1)) * np.uint64(0x9E3779B97F4A7C15)
            found.append((mixed >> np.uint64(64 - BITS)).astype(np.int32))
    return np.concatenate(found) if found else np.empty(0, np.int32)


def shares(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct features in order, and how many of ``PER`` n-grams each takes."""
    found, counts = np.unique(features(text), return_counts=True)
    return found, (counts * (PER / max(counts.sum(), 1))).astype(np.float32)


@dataclass(frozen=True)
class Classifier:
    """A feature table and a bias; ``score`` is the chance that a text is toxic."""

    weights: np.ndarray
    bias: float

    def score(self, text: bytes | None) -> float:
        found = features(text)
        total = self.bias + PER * float(self.weights[found].sum(dtype=np.float64)) / max(len(found), 1)
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit(column: np.ndarray, value: np.ndarray, row: np.ndarray, toxic: np.ndarray, toxic_share: float,
        steps: int = 150, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on ``value`` at (``row``, ``column``) and 0/1 marks.

    Classes weigh as much as they do in all labelled texts (``toxic_share``).
    With texts of one class only, every text scores that class's share.
    """
    share = min(max(toxic_share, 1e-3), 1 - 1e-3)
    size = int(column.max()) + 1 if len(column) else 0
    weights, bias = np.zeros(size), np.log(share / (1 - share))
    if not len(toxic) or toxic.min() == toxic.max():
        return weights, float(bias)
    mark = toxic.astype(np.float64)
    balance = np.where(mark == 1, share / mark.mean(), (1 - share) / (1 - mark.mean()))
    balance /= balance.sum()
    squares, bias_squares = np.full(size, 1e-12), 1e-12
    for _ in range(steps):
        total = np.bincount(row, value * weights[column], len(mark)) + bias
        error = balance * (mark - 1 / (1 + np.exp(-np.clip(total, -30, 30))))
        slope = np.bincount(column, value * error[row], size) - decay * weights
        squares += slope * slope
        weights += 0.1 * slope / np.sqrt(squares)
        bias_squares += error.sum() ** 2
        bias += 0.2 * error.sum() / np.sqrt(bias_squares)
    return weights, float(bias)


def log_count_ratios(rows: DataFrame, least_texts: int = 3, least_ratio: float = 0.5) -> tuple[np.ndarray, np.ndarray]:
    """Features that tell toxic from other texts, in order, and their naive Bayes log-count ratios.

    ``rows`` has ``toxic`` and ``body``. A feature must occur in ``least_texts`` texts, however
    many there are, and differ between the classes by ``least_ratio``. At most 2^21 rows come back.
    """
    def count(batches):
        total, texts = np.zeros((2, 1 << BITS), np.float32), np.zeros(1 << BITS, np.int32)
        for batch in batches:
            for kind, body in zip(batch["toxic"].to_pylist(), batch["body"].to_pylist()):
                found, value = shares(body)
                total[kind, found] += value
                texts[found] += 1
        used = np.flatnonzero(texts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(texts[used].astype(np.int64)), *map(pa.array, total[:, used].astype(np.float64))],
            ["feature", "texts", "clean", "toxic"])

    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return np.empty(0, np.int32), np.empty(0)
    # Both classes start with two texts' worth of the feature at one in PER, dealt by class size.
    start = 2 / (clean + toxic)
    found = (rows.mapInArrow(count, "feature int, texts bigint, clean double, toxic double").groupBy("feature")
             .agg(F.sum("texts").alias("texts"), F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .withColumn("ratio", F.log((F.col("toxic") / toxic + start) / (F.col("clean") / clean + start)))
             .filter((F.col("texts") >= least_texts) & (F.abs("ratio") >= least_ratio))
             .select("feature", "ratio").toPandas().sort_values("feature"))
    return found["feature"].to_numpy(np.int32), found["ratio"].to_numpy(np.float64)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 2000, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic") -> Classifier:
    """Fit on the texts of up to ``per_class`` labelled ids of each class.

    They are the first by a hash of the id, so the same rows give the same
    model. Null and other labels are left out. Only these ids are broadcast, and
    a text sends its telling features to the driver, at most 2^21.
    """
    marks = labels.filter(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    totals = {r.toxic: r["count"] for r in marks.groupBy("toxic").count().collect()}
    chosen = [marks.filter(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(per_class) for k in (0, 1)]
    rows = written(docs.select(F.col(id_col).alias("id"),
                               F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"))
                   .join(F.broadcast(chosen[0].union(chosen[1])), "id").select("toxic", "body"), "toxicity")
    telling, ratio = log_count_ratios(rows)
    shared = docs.sparkSession.sparkContext.broadcast(telling)

    def found(batches):
        place = np.full(1 << BITS, -1, np.int32)
        place[shared.value] = np.arange(len(shared.value))
        for batch in batches:
            columns, values = [], []
            for body in batch["body"].to_pylist():
                column, value = shares(body)
                column = place[column]
                columns.append(column[column >= 0].tobytes())
                values.append(value[column >= 0].tobytes())
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(columns, pa.binary()),
                                              pa.array(values, pa.binary())], ["toxic", "columns", "values"])

    sample = rows.mapInArrow(found, "toxic int, columns binary, values binary").toPandas()
    column = np.frombuffer(b"".join(sample["columns"]), np.int32)
    value = np.frombuffer(b"".join(sample["values"]), np.float32) * ratio[column].astype(np.float32)
    row = np.repeat(np.arange(len(sample), dtype=np.int32), sample["columns"].map(len).to_numpy(np.int64) // 4)
    share = totals.get(1, 0) / max(1, sum(totals.values()))
    weights, bias = fit(column, value, row, sample["toxic"].to_numpy(np.int64), share)
    table = np.zeros(1 << BITS, np.float32)
    table[telling[:len(weights)]] = ratio[:len(weights)] * weights
    return Classifier(table, bias)


def scorer(classifier: Classifier, df: DataFrame):
    """A column function from a text column to its score; null and empty texts have one too."""
    shared = df.sparkSession.sparkContext.broadcast(classifier)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array((shared.value.score(t.as_py()) for t in text), pa.float64())

    return lambda text: score(text.cast("binary"))
