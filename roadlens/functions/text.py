"""Text columns: plates, file names, asset paths and typed form input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Plates are 3 to 15 characters of A-Z and 0-9 once cleaned.
PLATE_MIN_LEN = 3
PLATE_MAX_LEN = 15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_plate(c: Column | str) -> Column:
    """Upper-case ASCII letters only, then drop everything outside A-Z and 0-9.

    ``upper`` is avoided on purpose: it maps some non-ASCII letters (such as
    the German sharp s or the dotless i) onto ASCII ones.
    """
    return F.regexp_replace(F.translate(_col(c), _LOWER, _UPPER), "[^A-Z0-9]", "")


def clean_plate(c: Column | str) -> Column:
    """A normalised plate of 3 to 15 characters, else null."""
    n = normalise_plate(c)
    return F.when(F.length(n).between(PLATE_MIN_LEN, PLATE_MAX_LEN), n)


def file_name(c: Column | str) -> Column:
    """The text after the last '/' (the whole text when there is none)."""
    return F.substring_index(_col(c), "/", -1)


def asset_path(folder: str, c: Column | str) -> Column:
    """``folder/name``, or null when the name is null or empty."""
    c = _col(c)
    return F.when(c.isNotNull() & (c != ""), F.concat(F.lit(folder.rstrip("/") + "/"), c))


def default_light(c: Column | str) -> Column:
    """A missing or empty signal light counts as 'Green'."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit("Green")).otherwise(c)


def trim_lower(c: Column | str) -> Column:
    return F.lower(F.trim(_col(c)))


def parse_int(c: Column | str) -> Column:
    """Trimmed text of digits (optionally signed) as bigint; anything else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def parse_decimal(c: Column | str) -> Column:
    """Trimmed plain decimal text ('12', '-3.5', '.5') as double, else null.

    Thousands separators, decimal commas, exponents and words give null.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"), t.cast("double"))


def right_align(c: Column | str, width: int) -> Column:
    """Right-align in ``width`` columns with spaces, never cutting longer text."""
    c = _col(c)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, " "))


def decode_base64_strict(c: Column | str) -> Column:
    """Bytes of non-empty, padded, standard-alphabet base64 text; else null.

    Spark's decoder rejects characters outside the alphabet and misplaced
    padding but tolerates missing padding and embedded whitespace; requiring
    a length that is a multiple of four and exactly (length / 4) * 3 - padding
    decoded bytes closes both gaps. One pass, no regular expression.
    """
    c = _col(c)
    raw = F.try_to_binary(c, F.lit("base64"))
    n = F.length(c)
    pad = F.when(c.endswith("=="), F.lit(2)).when(c.endswith("="), F.lit(1)).otherwise(F.lit(0))
    ok = (n > 0) & (n % 4 == 0) & (F.octet_length(raw) == (F.floor(n / 4) * 3 - pad))
    return F.when(ok, raw)
