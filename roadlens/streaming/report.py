"""What each camera delivered in each hour, kept current while the detection feed arrives.

Each micro-batch stores which frames came in which hour. Violations come from the
live detection, which corrects them where late rows change a camera's tracks, so
the report of earlier hours follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.operators.detections import hour_of
from roadlens.sources.tables import read_rows
from roadlens.streaming.common import overwrite_batch
from roadlens.streaming.detection import delivered_violations, start_live_detection

DELIVERED_SCHEMA = "hour timestamp, camera_id string, frame_no bigint, batch_id bigint"


def _delivered_batch(store: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        frames = batch.select(hour_of("received_at").alias("hour"), "camera_id", "frame_no").distinct()
        overwrite_batch(frames.withColumn("batch_id", F.lit(batch_id)), f"{store}/delivered", ["batch_id"])
    return write


def start_feed_report(detections: DataFrame, profiles: DataFrame, store: str, checkpoint: str,
                      available_now: bool = True) -> list[StreamingQuery]:
    """Start the live detection and the record of delivered frames. :func:`feed_report`
    gives the report after any micro-batch."""
    frames = (detections.writeStream.foreachBatch(_delivered_batch(store))
              .option("checkpointLocation", f"{checkpoint}/delivered"))
    frames = frames.trigger(availableNow=True) if available_now else frames
    return [*start_live_detection(detections, profiles, store, checkpoint, available_now), frames.start()]


def feed_report(spark: SparkSession, profiles: DataFrame, store: str) -> DataFrame:
    """Per hour of receipt and camera: distinct frames, violations, and one item for each violation."""
    frames = read_rows(spark, f"{store}/delivered", DELIVERED_SCHEMA).select("hour", "camera_id", "frame_no").distinct()
    found = delivered_violations(spark, profiles, store).select(
        hour_of("received_at").alias("hour"), "camera_id", F.struct("frame_no", "blob_no", "violation_type").alias("item"))
    return (frames.unionByName(found, allowMissingColumns=True).groupBy("hour", "camera_id")
            .agg(F.count("frame_no").alias("frames"), F.count("item").alias("violations"),
                 F.sort_array(F.collect_list("item")).alias("items")))
