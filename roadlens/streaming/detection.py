"""Red-light running and wrong-way driving in the detection feed, as it arrives.

Red-light hits need one row each, so a plain stream with de-duplication finds
them. Wrong-way driving depends on all earlier frames of the camera. Each
micro-batch therefore stores its rows, goes back to the camera's last saved
tracks before the first new frame, and runs the tracker from there. Rows in
time order only continue it; a late row repeats the frames after it, and the
new crossings take the place of those reported before.

The store holds, by micro-batch: ``feed`` (wrong-way cameras' rows), ``reruns``
(where each camera started), ``tracked`` (crossings and saved tracks) and
``red_light``. A micro-batch that runs again overwrites its own rows only.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.operators import tracking as trk
from roadlens.operators.detections import red_light_hits
from roadlens.operators.profiles import WRONG_WAY, of_kind
from roadlens.sources import SCHEMAS
from roadlens.sources.tables import read_rows
from roadlens.streaming.common import overwrite_batch

VIOLATION_SCHEMA = ("camera_id string, frame_no bigint, ts timestamp, blob_no int, x int, y int, "
                    "w int, h int, violation_type string, rule_id bigint")
VIOLATION_COLUMNS = [field.split()[0] for field in VIOLATION_SCHEMA.split(", ")]
STORED_COLUMNS = [*VIOLATION_COLUMNS, "received_at"]
TRACKED_SCHEMA = trk.TRACKER_SCHEMA + ", saved string"
RERUN_SCHEMA = "camera_id string, since bigint, saved string, batch_id bigint"
# Tracks are saved once for every day with frames, and at the end of a run.
DAY = 25 * 86_400
BEFORE_ALL = -(1 << 62)


def _continue_tracks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run each camera's sorted frames, the first row holding its saved tracks if any."""
    schema = trk.ARROW_SCHEMA.append(pa.field("saved", pa.string()))
    tracker, last = None, None

    def state() -> dict:
        return {"kind": "state", "camera_id": tracker.camera_id, "frame_no": last, "saved": tracker.save()}

    for batch in batches:
        out: list[dict] = []
        for row in batch.to_pylist():
            if tracker is None or tracker.camera_id != row["camera_id"]:
                if tracker is not None:
                    out.append(state())
                tracker, last = trk.CameraTracker(row["camera_id"], row["max_age"]), None
            if row["saved"] is not None:
                tracker.restore(row["saved"])
                continue
            if last is not None and last // DAY != row["frame_no"] // DAY:
                out.append(state())
            tracker.frame(row["frame_no"], row["blobs"] or [], out)
            last = row["frame_no"]
        yield pa.RecordBatch.from_pylist(out, schema=schema)
    if tracker is not None:
        yield pa.RecordBatch.from_pylist([state()], schema=schema)


def _tracked(spark: SparkSession, store: str, before: int | None = None) -> DataFrame:
    """Crossings and saved tracks that no later run has replaced."""
    rows = read_rows(spark, f"{store}/tracked", TRACKED_SCHEMA + ", batch_id bigint")
    reruns = read_rows(spark, f"{store}/reruns", RERUN_SCHEMA)
    if before is not None:
        rows, reruns = rows.filter(F.col("batch_id") < before), reruns.filter(F.col("batch_id") < before)
    later = Window.partitionBy("camera_id").orderBy("batch_id").rowsBetween(1, Window.unboundedFollowing)
    until = reruns.select("camera_id", "batch_id", F.min("since").over(later).alias("_until"))
    return (rows.join(until, ["camera_id", "batch_id"])
            .filter("_until is null or frame_no < _until").drop("_until", "batch_id"))


def _wrong_way_batch(profiles: DataFrame, store: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, F.lit(batch_id).cast("bigint").alias("batch_id")
        overwrite_batch(batch.join(of_kind(profiles, WRONG_WAY, ["camera_id"]), "camera_id")
                        .select("*", F.floor(F.col("frame_no") / DAY).alias("day"), number),
                        f"{store}/feed", ["day", "batch_id"])
        feed = read_rows(spark, f"{store}/feed", SCHEMAS["detections"] + ", day bigint, batch_id bigint")
        new = (feed.filter(F.col("batch_id") == batch_id).groupBy("camera_id")
               .agg(F.min("frame_no").alias("first")))
        states = (_tracked(spark, store, batch_id).filter("kind = 'state'")
                  .select("camera_id", F.struct("frame_no", "saved").alias("state")))
        starts = (new.join(states, "camera_id", "left").groupBy("camera_id")
                  .agg(F.max(F.when(F.col("state.frame_no") < F.col("first"), F.col("state"))).alias("state"))
                  .select("camera_id", F.coalesce(F.col("state.frame_no") + 1, F.lit(BEFORE_ALL)).alias("since"),
                          "state.saved", number))
        overwrite_batch(starts, f"{store}/reruns", ["batch_id"])

        starts = read_rows(spark, f"{store}/reruns", RERUN_SCHEMA).filter(F.col("batch_id") == batch_id).drop("batch_id")
        earliest = starts.agg(F.min("since")).first()[0]
        if earliest is None:
            return
        rows = (feed.filter((F.col("day") >= earliest // DAY) & (F.col("batch_id") <= batch_id))
                .join(starts.drop("saved"), "camera_id").filter("frame_no >= since"))
        ages = of_kind(profiles, WRONG_WAY, ["camera_id", "max_age"])
        saved = (starts.filter("saved is not null").join(ages, "camera_id")
                 .select("camera_id", (F.col("since") - 1).alias("frame_no"), "max_age", "saved"))
        frames = (trk.tracker_frames(rows, profiles).select("camera_id", "frame_no", "max_age", "blobs")
                  .unionByName(saved, allowMissingColumns=True)
                  .repartition("camera_id").sortWithinPartitions("camera_id", "frame_no"))
        tracked = trk.with_direction(frames.mapInArrow(_continue_tracks, TRACKED_SCHEMA), profiles)
        found = tracked.filter("kind = 'state' or (kind = 'point' and point_no >= 3 and direction = 'down')")
        overwrite_batch(found.drop("direction", "line_up", "line_down").withColumn("batch_id", number),
                        f"{store}/tracked", ["batch_id"])
    return write


def start_live_detection(detections: DataFrame, profiles: DataFrame, store: str, checkpoint: str,
                         available_now: bool = True) -> list[StreamingQuery]:
    """Keep the violations in ``store`` current with a stream of detections.

    :func:`violations` reads them after any micro-batch. They do not depend on
    the order of the rows, on how they are split into micro-batches or on restarts.
    """
    hits = (red_light_hits(detections, profiles).select(*STORED_COLUMNS)
            .writeStream.format("parquet").option("path", f"{store}/red_light")
            .option("checkpointLocation", f"{checkpoint}/red_light"))
    crossings = (detections.writeStream.foreachBatch(_wrong_way_batch(profiles, store))
                 .option("checkpointLocation", f"{checkpoint}/wrong_way"))
    queries = [hits, crossings]
    return [(q.trigger(availableNow=True) if available_now else q).start() for q in queries]


def delivered_violations(spark: SparkSession, profiles: DataFrame, store: str) -> DataFrame:
    """All violations found so far and when their detection was received."""
    types = of_kind(profiles, WRONG_WAY, ["camera_id", "violation_type", "rule_id"])
    wrong_way = _tracked(spark, store).filter("kind = 'point'").join(types, "camera_id")
    return (read_rows(spark, f"{store}/red_light", VIOLATION_SCHEMA + ", received_at timestamp")
            .union(wrong_way.select(*STORED_COLUMNS)))


def violations(spark: SparkSession, profiles: DataFrame, store: str) -> DataFrame:
    """All violations found so far."""
    return delivered_violations(spark, profiles, store).select(*VIOLATION_COLUMNS)
