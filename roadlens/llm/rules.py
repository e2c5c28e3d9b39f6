"""Quality rules kept as a ledger of failure bits and measurements.

Every rule is evaluated once per document. The ledger stores one bit per failed
rule beside the measurements, so a policy (a named set of rules) is applied, and
its ablations are counted, by integer operations without reading a text again.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.llm.text import MEASURES, measure

#: Rule name -> the condition, over the measurements, under which a text fails.
#: A rule's bit is its place here; add new rules at the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "n_symbols > 0.3 * n_words",
    "many_marks": "n_marks > 0.3 * n_words",
    "duplicate_lines": "n_dup_lines > 0.5 * n_lines",
    "few_distinct_words": "n_words >= 50 and n_distinct < 0.15 * n_words",
    "long_words": "word_chars > 25 * n_words",
    "capitals": "n_upper > 0.5 * word_chars",
}


@dataclass(frozen=True)
class Policy:
    """A version of the quality policy: the rules whose failure rejects a text."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_windows"))
STRICT = Policy("strict", tuple(RULES))

_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in MEASURES])


@F.arrow_udf(_TYPE)
def measures(text: pa.Array) -> pa.Array:
    """The measurements of each text (UTF-8 bytes) as a struct."""
    rows = [measure(t) for t in text.to_pylist()]
    columns = zip(*rows) if rows else [[]] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the measurements and ``failure_bits`` of every row.

    A null or empty text has measurements of 0 (one line) and fails
    ``few_words``. Repeated rows stay repeated.
    """
    rows = (docs.select(id_col, measures(F.col(text_col).cast("binary")).alias("_m"))
            .select(id_col, "_m.*"))
    bits: Column = F.lit(0).cast("bigint")
    for place, condition in enumerate(RULES.values()):
        bits = bits + F.when(F.expr(condition), F.lit(1 << place)).otherwise(F.lit(0))
    return rows.withColumn("failure_bits", bits)


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failure_bits").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(entries: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: ``rule``, ``failed``, ``only_failed``, ``kept_without``.

    ``only_failed`` counts the texts that no other rule of the policy rejects,
    ``kept_without`` those kept once the rule is left out. One pass over the
    ledger; an empty ledger counts 0.
    """
    failed = F.col("failure_bits").bitwiseAND(F.lit(policy.mask))
    counts = [F.count_if(failed == 0).alias("kept")]
    for rule in policy.rules:
        bit = 1 << list(RULES).index(rule)
        counts += [F.count_if(failed.bitwiseAND(F.lit(bit)) != 0).alias(f"{rule}_failed"),
                   F.count_if(failed == bit).alias(f"{rule}_only")]
    totals = entries.agg(*counts)
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(f"{rule}_failed").alias("failed"),
                 F.col(f"{rule}_only").alias("only_failed"),
                 (F.col("kept") + F.col(f"{rule}_only")).alias("kept_without"))
        for rule in policy.rules])))


def judge(docs: DataFrame, policy: Policy = STRICT, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """The ledger with ``base_failed`` (the base rules) and ``kept`` (the policy's verdict)."""
    return (ledger(docs, id_col, text_col)
            .withColumn("base_failed", ~passes(BASE))
            .withColumn("kept", passes(BASE) & passes(policy)))
