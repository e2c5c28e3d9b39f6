"""Reports and documents: frame overlays, event records, tickets and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions import (
    decode_base64_strict, default_light, epoch_seconds, epoch_text, fine_text, right_align, size_label,
)
from roadlens.operators.detections import in_stop_band
from roadlens.operators.events import RED_LIGHT_TYPE, tariff_description, tariff_fine, valid_base64
from roadlens.sources.tables import read_rows

# ----------------------------------------------------------------------------
# Frame overlays


def frame_annotations(detections: DataFrame, profiles: DataFrame,
                      wrong_way_hits: DataFrame) -> DataFrame:
    """One row per distinct frame of a profiled camera, describing its overlay.

    ``boxes`` are the frame's kept blobs in blob order (red-light cameras keep
    area >= min_area, wrong-way cameras min_area < area < max_area); a box is a
    violation when it runs the red light or is a downward tripwire crossing.
    """
    prof = profiles.select("camera_id", "detector", "min_area", "max_area",
                           "x_min", "x_max", "y_min", "y_max")
    d = detections.dropDuplicates().join(prof, "camera_id")
    has_blob = F.col("blob_no").isNotNull()
    kept = F.coalesce(
        F.when(F.col("detector") == "red_light", has_blob & (F.col("area") >= F.col("min_area")))
        .when(F.col("detector") == "wrong_way",
              has_blob & (F.col("area") > F.col("min_area")) & (F.col("area") < F.col("max_area"))),
        F.lit(False))
    red_hit = F.coalesce((F.col("detector") == "red_light") & (F.col("light") == "Red")
                         & in_stop_band(), F.lit(False))
    downs = (wrong_way_hits.select("camera_id", "frame_no", "blob_no")
             .distinct().withColumn("_down", F.lit(True)))
    d = (d.join(downs, ["camera_id", "frame_no", "blob_no"], "left")
         .withColumn("_kept", kept)
         .withColumn("_violation", red_hit | F.coalesce(F.col("_down"), F.lit(False))))
    box = F.struct("blob_no", "x", "y", "w", "h", "cx", "cy", F.col("_violation").alias("violation"))
    g = d.groupBy("camera_id", "frame_no").agg(
        F.min("ts").alias("ts"),
        F.min(default_light("light")).alias("signal"),
        F.sort_array(F.collect_set(F.when(F.col("_kept"), box))).alias("boxes"),
        F.bool_or(F.col("_kept") & F.col("_violation")).alias("_any"))
    return g.select("camera_id", "frame_no", "ts", "signal", "boxes",
                    F.when(F.col("_any"), F.lit("<Violation>")).alias("label"))


# ----------------------------------------------------------------------------
# Event records


def event_id(camera_id: Column, ts: Column, blob_no: Column) -> Column:
    """Replay-safe id: 24 hex characters of SHA-256 over (camera, time, blob)."""
    key = F.concat_ws("|", camera_id, F.unix_micros(ts).cast("string"), blob_no.cast("string"))
    return F.substring(F.sha2(key, 256), 1, 24)


def detection_events(red_light_hits: DataFrame, wrong_way_hits: DataFrame,
                     clock: Column | None = None) -> DataFrame:
    """Event records for red-light hits and wrong-way crossings."""
    cols = ["camera_id", "frame_no", "ts", "blob_no", "violation_type"]
    hits = red_light_hits.select(*cols).unionByName(wrong_way_hits.select(*cols))
    now = clock if clock is not None else F.current_timestamp()
    return hits.select(
        event_id(F.col("camera_id"), F.col("ts"), F.col("blob_no")).alias("event_id"),
        "camera_id", "frame_no", "blob_no", "violation_type",
        epoch_seconds("ts").alias("timestamp"), now.alias("detected_at"))


def append_new_events(events: DataFrame, store: str) -> None:
    """Append records whose event_id the store lacks, so reruns add nothing."""
    existing = read_rows(events.sparkSession, store, events.schema).select("event_id")
    events.join(existing, "event_id", "left_anti").write.mode("append").parquet(store)


# ----------------------------------------------------------------------------
# Text tickets


def text_tickets(details: DataFrame) -> DataFrame:
    """An eight-line, 40-column ticket per violation detail row.

    Licence, rule and fine are right-aligned in 35 columns and never cut, so
    longer values widen their line.
    """
    border = F.lit("#" * 40)

    def heading(text: str) -> Column:
        return F.lit(text.ljust(39) + "#")

    def value(c: Column) -> Column:
        return F.concat(F.lit("#"), right_align(c, 35), F.lit("   #"))

    lines = [border, heading("#  License Number"),
             value(F.coalesce(F.col("licensenumber"), F.lit(""))),
             heading("#  Rule Broken :"), value(F.coalesce(F.col("rulename"), F.lit(""))),
             heading("#  Fine :"), value(fine_text("rulefine")), border]
    ticket = F.concat(*[F.concat(line, F.lit("\n")) for line in lines])
    return details.select(F.col("carid").alias("car_id"), F.col("ruleid").alias("rule_id"),
                          "time", ticket.alias("ticket"))


# ----------------------------------------------------------------------------
# Penalty notices


def html_escape(c: Column) -> Column:
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, esc in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def notice_html() -> Column:
    """A printable HTML notice of an event: id, type, camera, plate, times, size,
    inline snapshot and the tariff's fine and description. Stored text is escaped."""
    plate = F.when(F.col("license_plate").isNull() | (F.col("license_plate") == ""),
                   F.lit("Could not be detected")).otherwise(F.col("license_plate"))
    fine = tariff_fine(F.col("violation_type"))
    snap = F.col("car_snapshot_base64")
    img = F.when(valid_base64("car_snapshot_base64"),
                 F.concat(F.lit('<img alt="snapshot" src="data:image/x-portable-graymap;base64,'),
                          snap, F.lit('"/>'))).otherwise(F.lit("<p>No snapshot</p>"))

    def field(label: str, c: Column) -> Column:
        return F.concat(F.lit(f"<tr><th>{label}</th><td>"),
                        html_escape(F.coalesce(c.cast("string"), F.lit("—"))), F.lit("</td></tr>"))

    kind = F.when(F.col("violation_type") == RED_LIGHT_TYPE, F.lit("red-light")) \
        .otherwise(F.lit("wrong-dir"))
    return F.concat(
        F.lit("<!DOCTYPE html><html><head><meta charset=\"utf-8\"><title>Penalty notice "),
        html_escape(F.col("_id")), F.lit("</title></head><body><h1>Penalty notice</h1>"),
        F.concat(F.lit('<table class="'), kind, F.lit('">')),
        field("Notice id", F.col("_id")),
        field("Violation", F.col("violation_type")),
        field("Camera", F.col("camera_id")),
        field("Licence plate", plate),
        field("Frame time", F.when(F.col("timestamp").isNotNull(), epoch_text("timestamp"))),
        field("Detected at", F.col("detected_at")),
        field("Snapshot size", F.when(F.col("snapshot_size") == 0, F.lit("0.0 KB"))
              .otherwise(size_label("snapshot_size"))),
        field("Offence", tariff_description(F.col("violation_type"))),
        field("Fine (INR)", F.format_number(fine, 2)),
        F.lit("</table>"), img, F.lit("</body></html>"))


def penalty_notices(events: DataFrame) -> DataFrame:
    """The notice of every event."""
    return events.select(F.col("_id").alias("event_id"), notice_html().alias("html"))


def event_notices(events: DataFrame) -> DataFrame:
    """Every event's notice, decoded snapshot (null when missing or invalid), fine
    and description."""
    kind = F.col("violation_type")
    return events.select("_id", notice_html().alias("notice"),
                         decode_base64_strict("car_snapshot_base64").alias("image"),
                         tariff_fine(kind).alias("fine"), tariff_description(kind).alias("description"))
