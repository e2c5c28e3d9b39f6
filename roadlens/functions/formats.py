"""Display formats for cards, tickets and notices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kb_tenths(size: Column | str) -> Column:
    """Bytes/1024 in tenths, halves rounded up, in exact integer arithmetic."""
    return F.floor((_col(size) * F.lit(10) + F.lit(512)) / F.lit(1024)).cast("bigint")


def size_label(size: Column | str, missing: str = "—") -> Column:
    """'12.4 KB' for 12688; ``missing`` when the size is null or 0."""
    s = _col(size)
    tenths = kb_tenths(s)
    text = F.format_string("%d.%d KB", F.floor(tenths / 10).cast("bigint"),
                           F.pmod(tenths, F.lit(10)))
    return F.when(s.isNull() | (s == 0), F.lit(missing)).otherwise(text)


def _plain_digits(text: Column) -> Column:
    """'1.25E-7' written out: '0.000000125'. One digit stands before the point."""
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(text, "E", 1), "[-.]", ""), "0+$", "")
    point = F.substring_index(text, "E", -1).cast("int") + 1
    size = F.length(digits)
    return F.concat(
        F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit("")),
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= size, F.concat(digits, F.repeat(F.lit("0"), point - size), F.lit(".0")))
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, size))))


def fine_text(fine: Column | str) -> Column:
    """A fine as the shortest decimal that reads back as it: '1000.0', '750.5';
    'None' when there is no fine."""
    f = _col(fine)
    # The cast to text finds the shortest digits but may write an exponent.
    shortest = f.cast("string")
    return (F.when(f.isNull(), F.lit("None"))
            .when(shortest.contains("E"), _plain_digits(shortest)).otherwise(shortest))
