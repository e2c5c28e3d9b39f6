"""Blocks of documents and the words they use.

Work that needs a fact about every word (its count in the corpus, its token ids)
would send each word of each text through a shuffle, or need a dictionary that
grows with the corpus. Here documents are dealt into blocks of bounded size, and
each block gets the facts for its own distinct words only.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20


def in_blocks(docs: DataFrame, id_col: str, text_col: str, counted: Column | None = None,
              block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``id``, ``body`` (UTF-8 bytes; null text: empty), ``counted`` and ``block`` of every row.

    The number of blocks follows the total size of the texts.
    """
    size = F.octet_length(F.coalesce(F.col(text_col), F.lit("")))
    total = docs.agg(F.sum(size.cast("bigint"))).first()[0] or 0
    block = F.pmod(F.xxhash64(F.col(id_col), size), F.lit(total // block_bytes + 1)).cast("int")
    return docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"),
                       (F.lit(True) if counted is None else counted).alias("counted"),
                       block.alias("block"))


def block_words(rows: DataFrame, lower: bool = False) -> DataFrame:
    """Every distinct ``word``, its count ``n`` in counted rows, and the ``blocks`` that use it.

    A word has at most one entry per block, however often it occurs.
    """
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64()), ("block", pa.int32())])

    def distinct(table: pa.Table) -> pa.Table:
        counts: Counter = Counter()
        others: set = set()
        for body, counted in zip(table["body"].to_pylist(), table["counted"].to_pylist()):
            words = (body.lower() if lower else body).split()
            if counted:
                counts.update(words)
            else:
                others.update(words)
        for word in others:
            counts.setdefault(word, 0)
        return pa.table([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64()),
                         pa.array([table["block"][0].as_py()] * len(counts), pa.int32())],
                        schema=schema)

    return (rows.groupBy("block").applyInArrow(distinct, "word binary, n bigint, block int")
            .groupBy("word").agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks")))
