"""Red-light running by the operator's signal, while detections and light changes stream in apart.

Both streams are read by one query. A micro-batch judges its own detections by all
light changes known so far. Where it brings light changes, it also judges the
camera's earlier detections again from the first of them on, and these results
take the place of those reported before.

The store holds, by micro-batch: ``candidates`` (blobs that a red light makes a
violation), ``changes``, ``reruns`` (from when each camera was judged again) and ``hits``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions import utc_date
from roadlens.operators.detections import in_stop_band, large_enough, red_light_candidates
from roadlens.operators.signals import attach_intervals, signal_intervals
from roadlens.sources.tables import read_rows
from roadlens.streaming.common import overwrite_batch
from roadlens.streaming.detection import VIOLATION_COLUMNS, VIOLATION_SCHEMA

HIT_SCHEMA = VIOLATION_SCHEMA + ", row_key string"
CHANGE_SCHEMA = "camera_id string, ts timestamp, action string, source string, batch_id bigint"


def _judge_batch(store: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, F.lit(batch_id).alias("batch_id")
        overwrite_batch(batch.filter("hit is not null").select("hit.*", utc_date("hit.ts").alias("day"), number),
                        f"{store}/candidates", ["day", "batch_id"])
        overwrite_batch(batch.filter("change is not null").select("change.*", number), f"{store}/changes", ["batch_id"])
        candidates = (read_rows(spark, f"{store}/candidates", HIT_SCHEMA + ", day date, batch_id bigint")
                      .filter(F.col("batch_id") <= batch_id))
        changes = read_rows(spark, f"{store}/changes", CHANGE_SCHEMA).filter(F.col("batch_id") <= batch_id)
        since = changes.filter(F.col("batch_id") == batch_id).groupBy("camera_id").agg(F.min("ts").alias("since"))
        overwrite_batch(since.withColumn("batch_id", F.lit(batch_id)), f"{store}/reruns", ["batch_id"])
        earliest = since.agg(utc_date(F.min("since"))).first()[0]
        rows = candidates.filter(F.col("batch_id") == batch_id)
        if earliest is not None:
            again = candidates.filter((F.col("batch_id") < batch_id) & (F.col("day") >= F.lit(earliest)))
            rows = rows.union(again.join(since, "camera_id").filter("ts >= since").select(*rows.columns))
        known = changes.drop("batch_id").join(rows.select("camera_id").distinct(), "camera_id", "left_semi")
        hits = attach_intervals(rows.drop("day", "batch_id"), signal_intervals(known)).filter("signal = 'Red'")
        overwrite_batch(hits.drop("signal").withColumn("batch_id", F.lit(batch_id)), f"{store}/hits", ["batch_id"])
    return write


def start_operator_red_light(detections: DataFrame, changes: DataFrame, profiles: DataFrame, store: str,
                             checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the violations in ``store`` current with both streams.

    :func:`operator_violations` reads them after any micro-batch. They do not depend on
    the order of the rows in either stream, on the batches or on restarts.
    """
    # Rows are repeats of each other only if all their columns are equal.
    row_key = F.sha2(F.to_json(F.struct(*detections.columns)), 256).alias("row_key")
    hits = (red_light_candidates(detections, profiles).filter(large_enough() & in_stop_band())
            .select(F.struct(*VIOLATION_COLUMNS, row_key).alias("hit")))
    both = hits.unionByName(changes.select(F.struct("camera_id", "ts", "action", "source").alias("change")),
                            allowMissingColumns=True)
    query = both.writeStream.foreachBatch(_judge_batch(store)).option("checkpointLocation", checkpoint)
    return (query.trigger(availableNow=True) if available_now else query).start()


def operator_violations(spark: SparkSession, store: str) -> DataFrame:
    """All violations found so far, less those that later light changes withdrew."""
    hits = read_rows(spark, f"{store}/hits", HIT_SCHEMA + ", batch_id bigint").alias("hit")
    again = read_rows(spark, f"{store}/reruns", "camera_id string, since timestamp, batch_id bigint").alias("again")
    replaced = ((F.col("hit.camera_id") == F.col("again.camera_id")) & (F.col("hit.batch_id") < F.col("again.batch_id"))
                & (F.col("hit.ts") >= F.col("again.since")))
    return hits.join(again, replaced, "left_anti").dropDuplicates(["row_key"]).select(*VIOLATION_COLUMNS)
