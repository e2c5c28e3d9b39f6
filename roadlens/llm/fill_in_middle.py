"""Rearrange texts so that a model learns to fill in a missing middle.

Each text is cut twice, at places that its id decides. Sentinels mark the parts:
``<P>`` the prefix, ``<S>`` the suffix, ``<M>`` the middle, which comes last. Both
cuts are found in the text's :class:`~roadlens.llm.cut_points.CutPoints`.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.cut_points import CHARACTERS, CutPoints

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def draws(name: str, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on ``seed`` and ``name`` alone."""
    digest = hashlib.sha256(f"{seed}:{name}".encode()).digest()
    return [int.from_bytes(digest[k:k + 4], "big") for k in range(0, 16, 4)]


def rearrange(text: bytes, name: str, unit: str, seed: int, plain: int,
              suffix_first: int) -> tuple[int, str, int | None, int | None, bytes]:
    """Units, form, units before the first and between both cuts, and the new text."""
    cuts = CutPoints(text, unit)
    n = cuts.units
    one, two, keep, order = draws(name, seed)
    if not text or keep % 100 >= 100 - plain or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
        return n, PLAIN, None, None, text
    first, second = sorted((one % (n + 1), two % (n + 1)))
    a, b = cuts.select(first), cuts.select(second)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first:
        return n, SUFFIX_FIRST, first, second - first, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, PREFIX_FIRST, first, second - first, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = CHARACTERS,
                   seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Every row's text, rearranged: ``id_col``, ``n``, ``form``, ``prefix_units``, ``middle_units``, ``output``.

    ``plain`` percent of the texts stay as they are, as do empty ones and those that
    hold a sentinel; ``suffix_first`` percent of the others begin with the suffix.
    The same id and text always give the same row. A null text counts as empty, a
    null id as an id without digits. An empty table gives an empty result.
    """
    schema = "n bigint, form string, prefix_units bigint, middle_units bigint, output binary"

    @F.arrow_udf(schema)
    def rearranged(name: pa.Array, body: pa.Array) -> pa.Array:
        rows = [rearrange(text, key, unit, seed, plain, suffix_first)
                for key, text in zip(name.to_pylist(), body.to_pylist())]
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        columns = list(zip(*rows)) if rows else [()] * len(types)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          [field.split()[0] for field in schema.split(", ")])

    name = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return (docs.select(id_col, rearranged(name, body).alias("_cut"))
            .select(id_col, "_cut.n", "_cut.form", "_cut.prefix_units", "_cut.middle_units",
                    F.col("_cut.output").cast("string").alias("output")))


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "<[PSM]>", -1)
    return (F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1])).otherwise(output))
