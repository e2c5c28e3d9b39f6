"""Event store sink and live dashboard counters as Structured Streaming queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions import iso_utc, utc_date
from roadlens.operators.events import (
    EVENT_COLUMNS, RED_LIGHT_TYPE, WRONG_WAY_TYPE, keep_rank, snapshot_digest,
)
from roadlens.sources.tables import read_rows
from roadlens.streaming.common import overwrite_batch

STORE_COLUMNS = ["_id", "camera_id", "violation_type", "timestamp", "detected_at", "event_date",
                 "snapshot_size", "car_snapshot_base64", "license_plate"]
STORE_SCHEMA = ("_id string, camera_id string, violation_type string, timestamp double, "
                "detected_at timestamp, event_date date, snapshot_size bigint, "
                "car_snapshot_base64 string, license_plate string, detection_key string, frame_day bigint, "
                "replaces string, batch_id bigint")
KEY_SCHEMA = "detection_key string, _id string, detected_at timestamp, frame_day bigint, batch_id bigint"
NEWEST_SCHEMA = ("_id string, camera_id string, violation_type string, timestamp double, "
                 "detected_at timestamp, snapshot_size bigint, license_plate string, batch_id bigint")


def detection_key() -> Column:
    """One text per detection (camera, type, frame time, snapshot), nulls equal."""
    return F.sha2(F.to_json(F.struct("camera_id", "violation_type", "timestamp",
                                     snapshot_digest().alias("snap"))), 256)


def _best_per_detection(df: DataFrame) -> DataFrame:
    c = df.withColumn("_dt", iso_utc("detected_at")).withColumn("_key", detection_key())
    row = F.struct(*[F.col(x) for x in [*EVENT_COLUMNS, "_dt", "_key"]])
    return (c.groupBy("_key").agg(F.min_by(row, keep_rank()).alias("_r")).select("_r.*"))


def _frame_day() -> Column:
    """Days since 1970 of the frame's time, which all copies of a detection share; -1 without one."""
    return F.coalesce(F.floor(F.col("timestamp") / F.lit(86_400)).try_cast("bigint"), F.lit(-1))


def _rank(id_col: str, *extra: str) -> Column:
    """Orders copies: the earliest detected_at first, unknown ones last, then the smallest id."""
    return F.struct(F.col("detected_at").isNull().alias("unknown"), F.col("detected_at").alias("at"),
                    F.col(id_col).alias("id"), *extra)


def read_event_store(spark: SparkSession, store: str) -> DataFrame:
    """The store's live rows: one per detection, replaced copies left out."""
    rows = read_rows(spark, f"{store}/events", STORE_SCHEMA)
    dead = rows.filter("replaces is not null").select(F.col("replaces").alias("_id"))
    return rows.join(dead, "_id", "left_anti")


def stored_copies(spark: SparkSession, store: str, days: list[int]) -> DataFrame:
    """Keys of the copies stored for frames of the given days. No other day is read."""
    keys = f"{store}/keys"
    if not days:
        return spark.createDataFrame([], KEY_SCHEMA)
    return read_rows(spark, f"{keys}/frame_day={{{','.join(map(str, days))}}}", KEY_SCHEMA, keys)


def _sink_batch(store: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days = [r.day for r in batch.select(_frame_day().alias("day")).distinct().collect()]
        best = (stored_copies(spark, store, days).filter(F.col("batch_id") < batch_id)
                .groupBy("detection_key").agg(F.min(_rank("_id")).alias("_stored")))
        fresh = _best_per_detection(batch).select(
            "_id", "camera_id", "violation_type", "timestamp", F.col("_dt").alias("detected_at"),
            utc_date("_dt").alias("event_date"), "snapshot_size", "car_snapshot_base64", "license_plate",
            F.col("_key").alias("detection_key"), _frame_day().alias("frame_day"))
        winners = (fresh.join(best, "detection_key", "left")
                   .filter(F.col("_stored").isNull() | (_rank("_id") < F.col("_stored")))
                   .withColumn("replaces", F.col("_stored.id")).withColumn("batch_id", F.lit(batch_id)))
        overwrite_batch(winners.drop("_stored"), f"{store}/events", ["event_date", "batch_id"])
        new = read_rows(spark, f"{store}/events/event_date=*/batch_id={batch_id}", STORE_SCHEMA, f"{store}/events")
        overwrite_batch(new.select("detection_key", "_id", "detected_at", "frame_day", "batch_id"),
                        f"{store}/keys", ["frame_day", "batch_id"])
    return write


def start_event_store_sink(events: DataFrame, store: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Append a stream of violation events to a date-partitioned store, one row
    per detection, idempotently.

    Each micro-batch keeps the earliest copy of every detection (earliest
    detected_at, then smallest _id), compares it with the copies stored earlier,
    and appends winners under ``event_date=/batch_id=`` with the id that they
    replace. Copies share their frame's day, and an index of keys by that day is all
    that a batch reads of the store. Re-running a batch id after a failure
    overwrites only that batch's partitions, so a restart from the checkpoint
    neither loses nor repeats rows; a failed write fails the batch.
    """
    w = (events.writeStream.foreachBatch(_sink_batch(store))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


# ----------------------------------------------------------------------------
# Live dashboard


def _counter_batch(out: str):
    def write(per_camera: DataFrame, batch_id: int) -> None:
        # Complete mode hands over every camera's running counts; roll them up.
        row = per_camera.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"),
            F.coalesce(F.sum("red_light"), F.lit(0)).cast("bigint").alias("red_light"),
            F.coalesce(F.sum("wrong_direction"), F.lit(0)).cast("bigint").alias("wrong_direction"),
            F.count_if(F.col("camera_id").isNotNull()).cast("bigint").alias("cameras_active"),
        ).withColumn("batch_id", F.lit(batch_id))
        overwrite_batch(row, f"{out}/counters", ["batch_id"])
    return write


def _newest_batch(out: str, limit: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cols = ["_id", "camera_id", "violation_type", "timestamp", "detected_at",
                "snapshot_size", "license_plate"]
        fresh = batch.select(*cols[:4], iso_utc("detected_at").alias("detected_at"), *cols[5:])
        earlier = read_rows(spark, f"{out}/newest", NEWEST_SCHEMA).filter(F.col("batch_id") < batch_id)
        last = earlier.agg(F.max("batch_id").alias("batch_id"))
        fresh = fresh.unionByName(earlier.join(last, "batch_id").select(*cols))
        order = [F.col("detected_at").desc_nulls_last(), F.col("_id").asc()]
        top = fresh.dropDuplicates(["_id"]).orderBy(*order).limit(limit)
        top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order))) \
            .withColumn("batch_id", F.lit(batch_id))
        overwrite_batch(top, f"{out}/newest", ["batch_id"])
    return write


def start_live_dashboard(events: DataFrame, out: str, checkpoint: str, limit: int = 50,
                         available_now: bool = True) -> list[StreamingQuery]:
    """Two queries: running counters (state per camera, rolled up each batch)
    and the ``limit`` newest events (each batch merged with the previous list)."""
    t = F.col("violation_type")
    per_camera = events.groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((t == RED_LIGHT_TYPE).cast("long")).alias("red_light"),
        F.sum((t == WRONG_WAY_TYPE).cast("long")).alias("wrong_direction"))
    q1 = (per_camera.writeStream.outputMode("complete").foreachBatch(_counter_batch(out))
          .option("checkpointLocation", f"{checkpoint}/counters"))
    q2 = (events.writeStream.foreachBatch(_newest_batch(out, limit))
          .option("checkpointLocation", f"{checkpoint}/newest"))
    if available_now:
        q1, q2 = q1.trigger(availableNow=True), q2.trigger(availableNow=True)
    return [q1.start(), q2.start()]


def latest(spark: SparkSession, path: str) -> DataFrame:
    """The rows written by the latest micro-batch at ``path``."""
    df = spark.read.parquet(path)
    last = df.agg(F.max("batch_id").alias("batch_id"))
    return df.join(last, "batch_id").drop("batch_id")
