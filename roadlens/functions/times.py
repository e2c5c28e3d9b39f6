"""Time columns. Every expression here is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_to_ts(c: Column | str) -> Column:
    """Epoch seconds (fractional) to a timestamp, rounded to the microsecond; null for
    values that are not finite."""
    return F.timestamp_micros(F.round(_col(c) * F.lit(1_000_000.0)).try_cast("bigint"))


def epoch_seconds(c: Column | str) -> Column:
    """A timestamp as fractional epoch seconds."""
    return F.unix_micros(_col(c)) / F.lit(1_000_000.0)


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(c)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def iso_utc(c: Column | str) -> Column:
    """ISO-8601 text without a zone ('2026-03-01T04:12:00[.ffffff]') read as UTC."""
    return F.try_to_timestamp(F.concat(F.trim(_col(c)), F.lit("Z")))


def parse_typed_time(c: Column | str) -> Column:
    """Form-typed times: 1-11 digits are epoch seconds, 12-14 digits epoch
    milliseconds, 'yyyy-MM-dd HH:mm:ss' is UTC wall time; anything else null."""
    t = F.trim(_col(c))
    wall = F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return (F.when(t.rlike(r"^[0-9]{1,11}$"), F.timestamp_seconds(t.cast("bigint")))
            .when(t.rlike(r"^[0-9]{12,14}$"), F.timestamp_millis(t.cast("bigint")))
            .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"), wall))


def asctime(c: Column | str) -> Column:
    """'Sun Mar  1 04:12:00 2026': the C library's asctime layout, UTC."""
    t = F.to_utc_timestamp(_col(c), F.current_timezone())
    return F.concat(F.date_format(t, "EEE MMM "), F.lpad(F.date_format(t, "d"), 2, " "),
                    F.date_format(t, " HH:mm:ss yyyy"))


def long_caption(c: Column | str) -> Column:
    """'Sunday 01 March 2026 04:12:00AM': the overlay's time caption, UTC."""
    t = F.to_utc_timestamp(_col(c), F.current_timezone())
    return F.date_format(t, "EEEE dd MMMM yyyy hh:mm:ssa")


def epoch_text(c: Column | str) -> Column:
    """Epoch seconds with three decimals, as on notices ('1773142167.650')."""
    return F.format_string("%.3f", F.bround(_col(c), 3))
