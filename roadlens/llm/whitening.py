"""Whiten vectors: rotate them onto their principal components, each with variance one.

Two passes over the table add up the sums and then the covariance of whole steps
around the rounded mean. Each task adds up its own rows first, so what reaches the
driver depends on the width of the vectors only. All added numbers are whole, which
makes the covariance exact, whatever the order of the rows. Its eigenvectors come
from :mod:`roadlens.llm.eigen`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.eigen import refined_eigenvectors

#: Components with a smaller share of the variance are rounding noise.
LEAST_SHARE = 1e-12
#: Rows whose products are added in one go.
STRETCH = 2048


def steps_of(lists: pa.Array, width: int, scale: int) -> np.ndarray:
    """``floor(scale * entry)`` as whole doubles; a shorter vector ends in zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(float)
    if (sizes == width).all():
        return np.floor(values.reshape(len(lists), width) * scale)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = values
    return np.floor(out * scale)


def sound(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite."""
    infinite = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != infinite)), F.lit(False))


def _added(vectors: DataFrame, centre: np.ndarray, scale: int, products: bool) -> np.ndarray:
    """Sums over all rows of the steps less ``centre``, or of their products with each other."""
    width = len(centre)
    cells = np.triu_indices(width) if products else np.arange(width)

    def add(batches):
        total = np.zeros((width, width) if products else width)
        for batch in batches:
            for start in range(0, len(batch), STRETCH):
                steps = steps_of(batch["vector"].slice(start, STRETCH), width, scale) - centre
                total += steps.T @ steps if products else steps.sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total[cells]))), pa.array(total[cells])],
                                         ["cell", "total"])

    out = np.zeros((width, width) if products else width)
    sums = vectors.mapInArrow(add, "cell bigint, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    found = sums.orderBy("cell").toPandas()["total"].to_numpy()
    out[cells] = found if len(found) else 0
    return np.triu(out, 1).T + out if products else out


@dataclass(frozen=True)
class Whitening:
    """``rows`` vectors with the given ``sums`` of steps; components are columns, largest variance first."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float
    #: How far the covariance of the whitened vectors is from the identity, at most.
    identity_error: float
    scale: int

    def explained(self) -> list[float]:
        """Each component's share of the variance."""
        return (self.variances / self.trace).tolist() if len(self.variances) else []


def fit(vectors: DataFrame, vector_col: str = "embedding", scale: int = 64, most: int = 32) -> Whitening:
    """The whitening of all sound vectors, with up to ``most`` components.

    Components without variance are left out, so equal vectors have none.
    """
    rows = (vectors.select(F.col(vector_col).cast("array<double>").alias("vector")).filter(sound(F.col("vector"))))
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    sums = _added(rows, np.zeros(width), scale, products=False)
    # Around a whole number near the mean, products are small and still exact.
    centre = np.round(sums / max(n, 1))
    rest = sums - n * centre
    covariance = (_added(rows, centre, scale, products=True) - np.outer(rest, rest) / max(n, 1)) / max(n, 1)
    values, components = refined_eigenvectors(covariance)
    trace = float(np.trace(covariance))
    kept = np.flatnonzero(values[:most] > LEAST_SHARE * trace)
    values, components = values[kept], components[:, kept]
    turned = components / np.sqrt(values)
    # Whitening is linear, so the covariance of its results needs no other pass over them.
    error = np.abs(turned.T @ covariance @ turned - np.eye(len(kept))).max(initial=0)
    return Whitening(n, sums, components, values, trace, float(error), scale)


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col``, ``whitened`` (one number per component) and ``deviation`` of every sound vector.

    ``deviation`` is the exact squared distance from the mean in steps, times the
    squared number of rows, as a decimal; null beyond 38 digits. Rows whose vector is
    null or holds null or non-finite entries are left out.
    """
    rows, mean = model.rows, model.sums / max(model.rows, 1)
    centre = np.round(mean)
    turned = model.components / np.sqrt(model.variances)
    rest = (model.sums - rows * centre).astype(np.int64)

    @F.arrow_udf("whitened array<double>, deviation decimal(38,0)")
    def turn(lists: pa.Array) -> pa.Array:
        steps = steps_of(lists, len(mean), model.scale)
        found = (steps - mean) @ turned
        away = steps - centre
        large = rows * (np.abs(away).max(initial=0) + 1)
        # Python's whole numbers have no bound, but are slow.
        kind = np.int64 if large * large * max(len(mean), 1) < 2 ** 61 else object
        away = np.vectorize(int, otypes=[object])(away) if kind is object and away.size else away.astype(kind)
        exact = ((away * rows - rest.astype(kind)) ** 2).sum(1)
        offsets = pa.array(np.arange(len(lists) + 1, dtype=np.int32) * found.shape[1])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, pa.array(found.ravel())),
             pa.array([int(x) if x < 10 ** 38 else None for x in exact], pa.decimal128(38, 0))],
            ["whitened", "deviation"])

    vector = F.col(vector_col).cast("array<double>")
    return (vectors.filter(sound(vector)).select(id_col, turn(vector).alias("_turned"))
            .select(id_col, "_turned.whitened", "_turned.deviation"))
