"""Operators over the violation event store (the dashboard's documents).

Events are append-only documents; a replay stores the same detection again
under a new ``_id``. A detection is identified by (camera_id, violation_type,
timestamp, car_snapshot_base64). Snapshots are large, so grouping uses a
SHA-256 digest of the snapshot (with its length) instead of the text itself;
this keeps the shuffle narrow and, at 256 bits, never merges different images
in practice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions import decode_base64_strict, iso_utc, normalise_plate, size_label, utc_date

RED_LIGHT_TYPE = "Red Light Crossing"
WRONG_WAY_TYPE = "Wrong Direction"

EVENT_COLUMNS = ["_id", "camera_id", "violation_type", "timestamp", "detected_at",
                 "snapshot_size", "car_snapshot_base64", "license_plate"]


def snapshot_digest(c: Column | str = "car_snapshot_base64") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), F.concat(F.sha2(c, 256), F.lit(":"), F.length(c).cast("string")))


DETECTION_KEY = ["camera_id", "violation_type", "timestamp", "_snap"]


def with_detection_key(events: DataFrame) -> DataFrame:
    return events.withColumn("_snap", snapshot_digest())


def keep_rank() -> Column:
    """Ordering of copies: earliest detected_at first (unknown last), then _id."""
    return F.struct(F.col("_dt").isNull(), F.col("_dt"), F.col("_id"))


def recent_events(events: DataFrame, limit: int = 50) -> DataFrame:
    """The newest events by detected_at (then _id), without the snapshot payload.

    A top-k: each task keeps its best ``limit`` rows and only those meet.
    """
    dt = iso_utc("detected_at")
    cols = [F.col("_id"), F.col("camera_id"), F.col("violation_type"), F.col("timestamp"),
            dt.alias("detected_at"), F.col("snapshot_size"), F.col("license_plate")]
    order = [F.col("detected_at").desc_nulls_last(), F.col("_id").asc()]
    top = events.select(*cols).orderBy(*order).limit(limit)
    rank = F.row_number().over(Window.orderBy(*order)).alias("rank")
    return top.select(rank, "_id", "camera_id", "violation_type", "timestamp", "detected_at",
                      "snapshot_size", "license_plate")


def event_stats(events: DataFrame) -> DataFrame:
    """Dashboard counters in one scan and one partial/final aggregate."""
    t = F.col("violation_type")
    return events.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(t == RED_LIGHT_TYPE).alias("red_light"),
        F.count_if(t == WRONG_WAY_TYPE).alias("wrong_direction"),
        F.count_distinct("camera_id").alias("cameras_active"))


def event_cards(events: DataFrame, dash: str = "—") -> DataFrame:
    """Card fields for every event (label text, flags, plate, size, short id)."""
    def label(c: str) -> Column:
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(dash)).otherwise(F.col(c))
    size = F.col("snapshot_size")
    return events.select(
        "_id",
        label("camera_id").alias("camera_label"),
        label("violation_type").alias("type_label"),
        F.when(F.col("violation_type") == RED_LIGHT_TYPE, F.lit("red-light"))
        .otherwise(F.lit("wrong-dir")).alias("type_class"),
        F.coalesce(size > 0, F.lit(False)).alias("has_image"),
        F.when(F.col("license_plate").isNull() | (F.col("license_plate") == ""),
               F.lit("Not detected")).otherwise(F.col("license_plate")).alias("plate_label"),
        size_label(size, dash).alias("size_label"),
        F.substring("_id", -8, 8).alias("short_id"))


# Notice tariff: red-light running and, for every other type, wrong-way driving.
TARIFF = {
    RED_LIGHT_TYPE: (1000.0, "Mandatory stop violation"),
}
DEFAULT_TARIFF = (2000.0, "Wrong-way driving violation")


def tariff_fine(violation_type: Column) -> Column:
    out = F.lit(DEFAULT_TARIFF[0])
    for name, (fine, _) in TARIFF.items():
        out = F.when(violation_type == F.lit(name), F.lit(fine)).otherwise(out)
    return out


def tariff_description(violation_type: Column) -> Column:
    out = F.lit(DEFAULT_TARIFF[1])
    for name, (_, text) in TARIFF.items():
        out = F.when(violation_type == F.lit(name), F.lit(text)).otherwise(out)
    return out


def assess_fines(events: DataFrame) -> DataFrame:
    t = F.col("violation_type")
    return events.select("_id", "violation_type", tariff_fine(t).alias("fine"),
                         tariff_description(t).alias("description"))


def event_lookup(events: DataFrame, ids: DataFrame) -> DataFrame:
    """Full events (snapshot included) whose _id is in ``ids`` (column ``_id``)."""
    return events.join(ids.select("_id").distinct(), "_id", "left_semi").select(*EVENT_COLUMNS)


def events_of_plate(events: DataFrame, plate: str | None = None) -> DataFrame:
    """Events whose stored plate is ``plate``, whatever its case, spaces and
    punctuation, without the snapshot.

    Without ``plate``, the one that most events show is taken (the smallest on a
    tie). A plate without letters and digits finds nothing.
    """
    known = normalise_plate("license_plate")
    if plate is None:
        top = (events.groupBy(known.alias("plate")).count().filter("plate != ''")
               .orderBy(F.desc("count"), "plate").first())
        plate = top["plate"] if top else ""
    wanted = normalise_plate(F.lit(plate))
    return (events.filter((known == wanted) & (wanted != ""))
            .select(*[c for c in EVENT_COLUMNS if c != "car_snapshot_base64"]))


def _copies(events: DataFrame) -> DataFrame:
    return with_detection_key(events).withColumn("_dt", iso_utc("detected_at"))


def replay_duplicates(events: DataFrame) -> DataFrame:
    """Detections stored more than once: copies, the copy to keep and all ids."""
    g = (_copies(events).groupBy(*DETECTION_KEY)
         .agg(F.count(F.lit(1)).alias("copies"),
              F.min(keep_rank()).alias("_keep"),
              F.sort_array(F.collect_list("_id")).alias("ids")))
    return g.filter(F.col("copies") >= 2).select(
        F.col("_keep._id").alias("kept_id"), "camera_id", "violation_type", "timestamp",
        "copies", "ids")


def kept_copies(events: DataFrame, columns: list[str] = EVENT_COLUMNS) -> DataFrame:
    """One event per detection: the earliest detected_at, then the smallest _id.

    ``columns``, with detected_at among them, are kept. Adds ``detected_ts`` (parsed) and ``event_date``. A partial/final
    aggregate on the detection key, so replays collapse before the shuffle.
    """
    c = _copies(events)
    row = F.struct(*columns)
    best = (c.groupBy(*DETECTION_KEY).agg(F.min_by(row, keep_rank()).alias("_row"))
            .select("_row.*"))
    dt = iso_utc("detected_at")
    return best.withColumn("detected_ts", dt).withColumn("event_date", utc_date(dt))


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Events per camera, UTC day and type, each replayed detection once."""
    first = _copies(events).groupBy(*DETECTION_KEY).agg(F.min("_dt").alias("_dt"))
    return (first.groupBy("camera_id", utc_date("_dt").alias("event_date"), "violation_type")
            .agg(F.count(F.lit(1)).alias("events")))


def approx_distinct_plates(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct plates per camera (sketches merge
    across tasks, so memory stays fixed however many events a camera has)."""
    p = F.col("license_plate")
    plate = F.when(p.isNotNull() & (p != ""), p)
    return (events.filter(F.col("camera_id").isNotNull()).groupBy("camera_id")
            .agg(F.approx_count_distinct(plate, rsd).cast("double").alias("distinct_plates")))


def valid_base64(c: Column | str) -> Column:
    """Non-empty, padded, standard-alphabet base64 text."""
    return decode_base64_strict(c).isNotNull()


def decoded_snapshots(events: DataFrame) -> DataFrame:
    """Decoded snapshot bytes per event with a valid payload."""
    image = decode_base64_strict("car_snapshot_base64")
    return (events.select(F.col("_id").alias("event_id"), image.alias("image"))
            .filter(F.col("image").isNotNull())
            .withColumn("byte_size", F.octet_length("image").cast("bigint")))


def daily_summaries(events: DataFrame) -> DataFrame:
    """One row per UTC day of ``detected_at``: counters, the cameras seen, and a sketch
    of the plates, about 8 KB large however many there are. Events without a readable
    time are left out."""
    kind, plate = F.col("violation_type"), F.col("license_plate")
    return (events.withColumn("day", utc_date(iso_utc("detected_at"))).filter("day is not null").groupBy("day")
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(kind == RED_LIGHT_TYPE).alias("red_light"),
                 F.count_if(kind == WRONG_WAY_TYPE).alias("wrong_direction"),
                 F.collect_set("camera_id").alias("cameras"),
                 F.hll_sketch_agg(F.when(plate != "", plate), 14).alias("plates")))


def range_stats(daily: DataFrame, days: int = 7) -> DataFrame:
    """Counters of the ``days`` calendar days up to each day that has a summary, from
    the summaries alone; ``plates`` is an estimate."""
    last = F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("last_day")
    covered = daily.select(last, "*").join(daily.select(F.col("day").alias("last_day")), "last_day", "left_semi")
    cameras = F.array_distinct(F.flatten(F.collect_list("cameras")))
    return (covered.groupBy("last_day")
            .agg(*[F.sum(c).alias(c) for c in ("total", "red_light", "wrong_direction")],
                 F.size(cameras).cast("bigint").alias("cameras_active"),
                 F.hll_sketch_estimate(F.hll_union_agg("plates")).cast("double").alias("plates")))
