"""Eigenvectors of a symmetric matrix in double precision from single-precision ones.

Ogita and Aishima's iteration corrects all approximate eigenvectors at once with a
few matrix products and doubles their correct digits each time. It cannot tell
apart eigenvectors whose eigenvalues are closer than the current error; the
subspace of such a cluster is first solved on its own.
"""

from __future__ import annotations

import numpy as np

#: Products run in the widest type the machine has, which is slow, or for wider matrices in double.
WIDE, WIDE_UP_TO = np.longdouble, 128


def _clusters(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Places of eigenvalues that lie within ``gap`` of a neighbour, by cluster."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > gap) + 1
    return [places for places in np.split(order, cuts) if len(places) > 1]


def _correction(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Eigenvalues, the relative change of every eigenvector, and the gap that can be resolved."""
    off = np.eye(len(matrix), dtype=vectors.dtype) - vectors.T @ vectors
    product = vectors.T @ matrix @ vectors
    # Rounding must not tell both halves apart, or small gaps would magnify it.
    product = (product + product.T) / 2
    values = np.diag(product) / (1 - np.diag(off))
    rest = product - np.diag(values)
    gap = 2 * (np.linalg.norm(rest.astype(float), 2) + abs(values).max() * np.linalg.norm(off.astype(float), 2))
    apart = values[None, :] - values[:, None]
    far = abs(apart) > gap
    change = np.where(far, (product + values[None, :] * off) / np.where(far, apart, 1), off / 2)
    return values, change, float(gap)


def refined_eigenvectors(matrix: np.ndarray, steps: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors as columns, correct to double precision.

    Equal eigenvalues have some orthonormal basis of their subspace.
    """
    size = np.abs(matrix).max(initial=0)
    if not size:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    kind = WIDE if len(matrix) <= WIDE_UP_TO else np.float64
    exact = (matrix / size).astype(kind)
    vectors = np.linalg.eigh((matrix / size).astype(np.float32))[1].astype(kind)
    best, least, since = vectors, np.inf, 0
    for _ in range(steps):
        values, change, gap = _correction(exact, vectors)
        since = 0 if gap < least / 2 else since + 1
        if gap < least:
            best, least = vectors, gap
        if since == 4:
            break
        vectors = vectors + vectors @ change
        for places in _clusters(values.astype(float), gap):
            own = vectors[:, places]
            middle = values[places].mean()
            # Without their common part, close eigenvalues keep all their digits.
            inner = own.T @ (exact @ own - middle * own)
            vectors[:, places] = own @ np.linalg.eigh(((inner + inner.T) / 2).astype(float))[1].astype(kind)
    vectors = best
    values = np.einsum("ij,ij->j", vectors, exact @ vectors)
    order = np.argsort(-values, kind="stable")
    return (values[order] * size).astype(float), (vectors / np.sqrt((vectors ** 2).sum(0)))[:, order].astype(float)
