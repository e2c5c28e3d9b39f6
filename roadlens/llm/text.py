"""Words, measurements and word hashes of texts, computed per Arrow batch.

A word is a run of bytes other than space and the control characters tab to
carriage return, which is how ``bytes.split()`` cuts UTF-8 text.
"""

from __future__ import annotations

import numpy as np

WHITESPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], dtype=np.uint64)


def windows(hashes: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """One 64-bit hash for every run of ``width`` word hashes."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = (out ^ hashes[k:k + n]) * _MIX[k % len(_MIX)]
        out ^= out >> np.uint64(29)
    return out


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a five-word window found twice or more."""
    n = len(words)
    if n <= WINDOW:
        return 0
    found = windows(np.fromiter(map(hash, words), np.int64, n).view(np.uint64))
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(found), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(n + 1, np.int64)
    starts = np.flatnonzero(twice)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges[:n]) > 0).sum())


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that are equal to an earlier line."""
    if b"\n" not in text:
        return 0
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_distinct", "n_upper", "n_marks")


def measure(text: bytes | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text; a null text counts as empty."""
    text = text or b""
    words = text.split()
    continuation = len(text) - len(text.decode("utf-8", "replace")) if not text.isascii() else 0
    solid = len(text.translate(None, WHITESPACE))
    return (len(words), solid - continuation, len(text) - len(text.translate(None, SYMBOLS)),
            duplicate_lines(text), repeated_words(words), text.count(b"\n") + 1,
            len(set(words)), len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
            text.count(b"!"))
