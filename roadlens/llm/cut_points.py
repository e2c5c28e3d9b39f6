"""The places where a text may be cut, as a compressed set of byte offsets.

Offsets are kept in containers of 65,536 bytes, each in the smallest of three
forms: the offsets themselves, a bitmap, or runs of consecutive offsets. Plain
ASCII text is one run per container. The number of offsets before each container
is known, so the offset of a given rank takes one search over containers and one
look-up inside the container found.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np

SPAN = 1 << 16
CHARACTERS, WORDS = "characters", "words"
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class _Offsets:
    def __init__(self, flags: np.ndarray):
        self.at = np.flatnonzero(flags).astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.at[rank])


class _Bitmap:
    def __init__(self, flags: np.ndarray):
        self.bits = np.packbits(flags, bitorder="little")

    def select(self, rank: int) -> int:
        until = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)
        byte = int(np.searchsorted(until, rank, "right"))
        inside = np.flatnonzero(np.unpackbits(self.bits[byte:byte + 1], bitorder="little"))
        return 8 * byte + int(inside[rank - until[byte]])


class _Runs:
    def __init__(self, starts: np.ndarray, ends: np.ndarray):
        self.starts = starts
        self.before = np.cumsum(ends - starts) - (ends - starts)

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.starts[run] + rank - self.before[run])


def _container(flags: np.ndarray, count: int) -> _Offsets | _Bitmap | _Runs:
    """The form that takes the fewest bytes."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    sizes = {_Offsets: 2 * count, _Bitmap: SPAN // 8, _Runs: 2 * len(edges)}
    form = min(sizes, key=sizes.get)
    return _Runs(edges[::2], edges[1::2]) if form is _Runs else form(flags)


class CutPoints:
    """Where ``text`` (UTF-8) may be cut: at its start, between units and at its end.

    A unit is a code point, or with ``WORDS`` a word and the white space behind it;
    white space before the first word is a unit of its own.
    """

    def __init__(self, text: bytes, unit: str = CHARACTERS):
        self.containers, self.before, self.count = [], [], 0
        # One more byte stands for the end of the text.
        text += b"\x00"
        for start in range(0, len(text), SPAN):
            part = text[start:start + SPAN]
            self.before.append(self.count)
            if unit == CHARACTERS and part.isascii():
                self.containers.append(_Runs(np.zeros(1, np.int64), np.array([len(part)])))
                self.count += len(part)
                continue
            codes = np.frombuffer(part, np.uint8)
            if unit == CHARACTERS:
                flags = (codes & 0xC0) != 0x80
            else:
                blank = _SPACE[codes]
                flags = ~blank & np.append(start == 0 or _SPACE[text[start - 1]], blank[:-1])
                flags[0] |= start == 0
                flags[-1] |= start + len(part) == len(text)
            count = int(np.count_nonzero(flags))
            self.containers.append(_container(flags, count))
            self.count += count

    @property
    def units(self) -> int:
        return self.count - 1

    def select(self, rank: int) -> int:
        """The byte offset behind the first ``rank`` units."""
        k = bisect_right(self.before, rank) - 1
        return SPAN * k + self.containers[k].select(rank - self.before[k])
