"""Word-level edit similarity of text pairs by banded alignment."""

from __future__ import annotations

import numpy as np

_FAR = 1 << 29
_BINS = 512


def word_pairs(text: bytes) -> np.ndarray:
    """How many pairs of neighbouring words fall into each of 512 hashed bins, 255 at most."""
    words = text.split()
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[1:]) * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.minimum(np.bincount((mixed >> np.uint64(55)).astype(np.int64), minlength=_BINS), 255).astype(np.int16)


def may_be_similar(pairs: np.ndarray, length: int, others: np.ndarray, lengths: np.ndarray,
                   least: float = 0.8) -> np.ndarray:
    """Which ``others`` can be ``similar`` to a text, by their ``word_pairs`` and lengths in words.

    One edited word changes at most four counts by one, so no similar text is ruled out.
    """
    allowed = ((1 - least) * np.maximum(length, lengths) + 1e-9).astype(np.int64)
    found = np.abs(lengths - length) <= allowed
    found[found] = np.abs(others[found] - pairs).sum(1) <= 4 * allowed[found]
    return found


def _banded(pairs: list[tuple[np.ndarray, np.ndarray]], band: int) -> np.ndarray:
    """Edit distance of each pair over alignments that stray at most ``band`` words.

    An upper bound of the true distance, equal to it when it is at most ``band``.
    All pairs advance together, one word at a time.
    """
    rows = max(len(a) for a, _ in pairs)
    width = 2 * band + 1
    first = np.full((len(pairs), rows), -2, np.int32)
    second = np.full((len(pairs), max(rows, *(len(b) for _, b in pairs)) + width), -1, np.int32)
    for k, (a, b) in enumerate(pairs):
        first[k, :len(a)] = a
        second[k, band:band + len(b)] = b
    ramp = np.arange(width, dtype=np.int32)
    cost = np.tile(np.where(ramp >= band, ramp - band, np.int32(_FAR)), (len(pairs), 1))
    ends = np.array([len(a) for a, _ in pairs])
    at = np.array([len(b) - len(a) + band for a, b in pairs])
    result = np.full(len(pairs), _FAR)
    for i in range(rows + 1):
        over = (ends == i) & (at >= 0) & (at < width)
        result[over] = cost[over, at[over]]
        if i == rows:
            break
        after = cost + (second[:, i:i + width] != first[:, i, None])
        np.minimum(after[:, :-1], cost[:, 1:] + 1, out=after[:, :-1])
        cost = np.minimum.accumulate(after - ramp, axis=1) + ramp
    return result


def similar(pairs: list[tuple[bytes, bytes]], least: float = 0.8) -> list[bool]:
    """Whether 1 - (edit distance / longer length), in words, is ``least`` or more."""
    result, waiting = [False] * len(pairs), []
    for k, (a, b) in enumerate(pairs):
        left, right = a.split(), b.split()
        longest = max(len(left), len(right))
        allowed = int((1 - least) * longest + 1e-9)
        if left == right:
            result[k] = True
            continue
        if abs(len(left) - len(right)) > allowed:
            continue
        x = np.fromiter(map(hash, left), np.int64, len(left))
        y = np.fromiter(map(hash, right), np.int64, len(right))
        if len(x) == len(y) and (x != y).sum() <= allowed:
            result[k] = True
            continue
        # Words the texts don't share must be edited, in whatever order they stand.
        kinds, index = np.unique(np.concatenate((x, y)), return_inverse=True)
        own = np.bincount(index[:len(x)], minlength=len(kinds))
        other = np.bincount(index[len(x):], minlength=len(kinds))
        if longest - np.minimum(own, other).sum() <= allowed:
            waiting.append((k, index[:len(x)], index[len(x):], allowed))
    band = 16
    while waiting:
        waiting.sort(key=lambda w: len(w[1]))
        unsure, group = [], []
        for n, item in enumerate(waiting):
            group.append(item)
            if len(group) * max(len(item[1]), band) > 200_000 or len(group) == 256 or n == len(waiting) - 1:
                distances = _banded([(x, y) for _, x, y, _ in group], band)
                for (k, x, y, allowed), distance in zip(group, distances):
                    if distance <= allowed:
                        result[k] = True
                    # Straying further costs more edits than allowed, since the way back must be paid too.
                    elif 2 * band < allowed + abs(len(x) - len(y)):
                        unsure.append((k, x, y, allowed))
                group = []
        most = max(((allowed + abs(len(x) - len(y)) + 1) // 2 for _, x, y, allowed in unsure), default=0)
        waiting, band = unsure, min(band * 4, most)
    return result
