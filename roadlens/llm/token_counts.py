"""Word-piece counts by a linear longest-match automaton.

The vocabulary is a trie. Where a match cannot go on, a node's failure link
names the node that stands for the rest of what was read, and its pop count says
how many greedy longest pieces end on the way. A word is thus read once, left to
right, without backtracking and without building pieces.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ends every word; no UTF-8 text contains this byte.
END = 0xFF
#: Words remembered by a task before it starts afresh.
REMEMBERED = 200_000


class Automaton:
    """Counts greedy longest-match pieces of byte strings.

    ``pieces`` are byte strings; a piece that may only end a word ends in
    ``END``. A word that no sequence of greedy pieces covers counts 1.
    """

    def __init__(self, pieces: Iterable[bytes]):
        self.step: dict[int, int] = {}
        depth_first, final = [(0, 0, 0)], [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                key = node << 8 | byte
                after = self.step.get(key)
                if after is None:
                    after = self.step[key] = len(final)
                    final.append(False)
                    depth_first.append((after, node, byte))
                node = after
            final[node] = bool(piece)
        self.fail = [-1] * len(final)
        self.pops = [0] * len(final)
        # Nodes of a new piece follow their parents, but a failure link needs all
        # shallower nodes first.
        depth = [0] * len(final)
        for node, parent, _ in depth_first[1:]:
            depth[node] = depth[parent] + 1
        for node, parent, byte in sorted(depth_first[1:], key=lambda row: depth[row[0]]):
            if final[node]:
                self.fail[node], self.pops[node] = 0, 1
                continue
            back, popped = self.fail[parent], self.pops[parent]
            while back >= 0 and (back << 8 | byte) not in self.step:
                popped += self.pops[back]
                back = self.fail[back]
            if back >= 0:
                self.fail[node] = self.step[back << 8 | byte]
                self.pops[node] = popped

    def count(self, word: bytes) -> int:
        step, fail, pops = self.step, self.fail, self.pops
        node = total = 0
        for byte in (*word, END):
            after = step.get(node << 8 | byte)
            while after is None:
                total += pops[node]
                node = fail[node]
                if node < 0:
                    return 1
                after = step.get(node << 8 | byte)
            node = after
        while node > 0:
            total += pops[node]
            node = fail[node]
        return total if node == 0 else 1


def vocabulary(path: str) -> list[bytes]:
    """Pieces of a byte-level BPE file whose word-final tokens end in ``</w>``."""
    with open(path, encoding="utf-8") as file:
        tokens = json.load(file)["model"]["vocab"]
    # Byte-level vocabularies write printable Latin-1 bytes as themselves and
    # the others as the characters from U+0100 on, in order.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    pieces = []
    for token in tokens:
        body = token.removesuffix("</w>")
        if all(c in byte_of for c in body):
            piece = bytes(byte_of[c] for c in body)
            pieces.append(piece + bytes([END]) if token.endswith("</w>") else piece)
    return pieces


@lru_cache(maxsize=1)
def _automaton(pieces: tuple[bytes, ...]) -> Automaton:
    return Automaton(pieces)


def count_tokens(docs: DataFrame, pieces: Iterable[bytes], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words`` and ``n_tokens`` of every row.

    Texts are lower-cased and cut at ASCII white space. Null and empty texts
    count 0. The broadcast holds the vocabulary alone, and a task keeps the
    counts of ``REMEMBERED`` words at most; which ones changes no result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(pieces))

    @F.arrow_udf("n_words bigint, n_tokens bigint")
    def counts(text: pa.Array) -> pa.Array:
        automaton, known, words, tokens = _automaton(shared.value), {}, [], []
        for body in text.to_pylist():
            found = (body or "").lower().encode().split()
            total = 0
            for word in found:
                n = known.get(word)
                if n is None:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    n = known[word] = automaton.count(word)
                total += n
            words.append(len(found))
            tokens.append(total)
        return pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                          ["n_words", "n_tokens"])

    return (docs.select(id_col, counts(F.col(text_col)).alias("_counts"))
            .select(id_col, "_counts.*"))
