"""Column-expression helpers. All run inside Spark's generated code; none is a UDF."""

from roadlens.functions.text import (
    asset_path, clean_plate, decode_base64_strict, default_light, file_name, normalise_plate,
    parse_decimal, parse_int, right_align, trim_lower,
)
from roadlens.functions.times import (
    asctime, epoch_seconds, epoch_text, iso_utc, long_caption, parse_typed_time, seconds_to_ts,
    utc_date,
)
from roadlens.functions.formats import fine_text, size_label

__all__ = [
    "asset_path", "clean_plate", "decode_base64_strict", "default_light", "file_name", "normalise_plate",
    "parse_decimal", "parse_int", "right_align", "trim_lower", "asctime", "epoch_seconds", "epoch_text", "long_caption", "iso_utc",
    "parse_typed_time", "seconds_to_ts", "utc_date", "fine_text", "size_label",
]
