"""Operator-set traffic signals: replay light changes and attach them to frames.

The operator's key presses ('Red', 'Green', 'Toggle') are replayed per camera
from an implicit Green. Changes are few (key presses), so each camera's
replay is a running window; frames are many, so they meet the resulting
intervals through an as-of join bucketed by hour: every interval is listed
under each hour it overlaps, and a frame equi-joins on (camera, hour) and
keeps the one interval that contains it. No task sees a whole camera.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order of changes that share a timestamp.
_PRIORITY = {"green": 0, "red": 1, "toggle": 2}
BUCKET_MICROS = 3_600_000_000  # one hour


def normalised_changes(changes: DataFrame) -> DataFrame:
    """Distinct change rows whose trimmed, lower-cased action counts."""
    a = F.lower(F.trim(F.col("action")))
    prio = F.when(a == "green", F.lit(_PRIORITY["green"])).when(
        a == "red", F.lit(_PRIORITY["red"])).when(a == "toggle", F.lit(_PRIORITY["toggle"]))
    return (changes.dropDuplicates()
            .select("camera_id", "ts", a.alias("act"), prio.alias("prio"))
            .filter(F.col("prio").isNotNull()))


def states_after_changes(changes: DataFrame) -> DataFrame:
    """Signal state after the last change at each distinct (camera, ts).

    The state is the latest set (red/green; Green before any) flipped once per
    toggle since that set.
    """
    c = normalised_changes(changes)
    w_run = (Window.partitionBy("camera_id").orderBy("ts", "prio")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    is_toggle = (F.col("act") == "toggle").cast("int")
    is_set = F.col("act") != "toggle"
    order = Window.partitionBy("camera_id").orderBy("ts", "prio")
    c = (c.withColumn("_rn", F.row_number().over(order))
         .withColumn("_toggles", F.sum(is_toggle).over(w_run))
         .withColumn("_set_red", F.last(F.when(is_set, F.col("act") == "red"), True).over(w_run))
         .withColumn("_toggles_at_set",
                     F.last(F.when(is_set, F.col("_toggles")), True).over(w_run)))
    flips = F.col("_toggles") - F.coalesce(F.col("_toggles_at_set"), F.lit(0))
    red = F.coalesce(F.col("_set_red"), F.lit(False)) != ((flips % 2) == 1)
    per_change = c.select("camera_id", "ts", "_rn",
                          F.when(red, F.lit("Red")).otherwise(F.lit("Green")).alias("signal"))
    # The state at a timestamp is the one after its last change.
    return (per_change.groupBy("camera_id", "ts")
            .agg(F.max_by("signal", "_rn").alias("signal")))


def signal_intervals(changes: DataFrame) -> DataFrame:
    """Per camera, intervals [start_ts, end_ts) of constant signal.

    The implicit Green before the first change is not an interval; the last
    interval is open (null end_ts).
    """
    s = states_after_changes(changes)
    w = Window.partitionBy("camera_id").orderBy("ts")
    s = s.withColumn("_new", F.coalesce(F.lag("signal").over(w) != F.col("signal"), F.lit(True)))
    starts = s.filter("_new").select("camera_id", F.col("ts").alias("start_ts"), "signal")
    return starts.withColumn("end_ts", F.lead("start_ts").over(
        Window.partitionBy("camera_id").orderBy("start_ts"))).select(
        "camera_id", "start_ts", "end_ts", "signal")


def _bucket(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(BUCKET_MICROS)).cast("bigint")


def attach_intervals(frames: DataFrame, intervals: DataFrame, default: str = "Green",
                     ts_col: str = "ts") -> DataFrame:
    """As-of join: give each frame the signal of the interval containing its ts.

    Closed intervals are listed under every hour they overlap and met by an
    equi-join on (camera, hour) plus the range test; each camera's open last
    interval (one row per camera) is met on the camera alone. Frames before a
    camera's first change, or of cameras without changes, get ``default``.
    """
    closed = (intervals.filter(F.col("end_ts").isNotNull())
              .select(F.col("camera_id").alias("_cam"), F.col("start_ts").alias("_start"),
                      F.col("end_ts").alias("_end"), F.col("signal").alias("_signal"),
                      F.explode(F.sequence(_bucket(F.col("start_ts")),
                                           _bucket(F.col("end_ts")))).alias("_bucket")))
    open_ = intervals.filter(F.col("end_ts").isNull()).select(
        F.col("camera_id").alias("_ocam"), F.col("start_ts").alias("_ostart"),
        F.col("signal").alias("_osignal"))
    f = frames.withColumn("_bucket", _bucket(F.col(ts_col)))
    ts = f[ts_col]
    cond = ((f["camera_id"] == closed["_cam"]) & (f["_bucket"] == closed["_bucket"])
            & (closed["_start"] <= ts) & (ts < closed["_end"]))
    joined = f.join(closed, cond, "left").join(
        open_, (F.col("camera_id") == F.col("_ocam")) & (F.col("_ostart") <= F.col(ts_col)), "left")
    signal = F.coalesce(F.col("_signal"), F.col("_osignal"), F.lit(default))
    return joined.select(*[F.col(c) for c in frames.columns], signal.alias("signal"))


def attach_signal(detections: DataFrame, changes: DataFrame) -> DataFrame:
    """Every distinct detected frame with the operator-set signal at its ts."""
    frames = detections.groupBy("camera_id", "frame_no").agg(F.min("ts").alias("ts"))
    return attach_intervals(frames, signal_intervals(changes)).select(
        "camera_id", "frame_no", "ts", "signal")
