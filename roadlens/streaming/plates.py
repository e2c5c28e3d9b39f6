"""Licence plates for stored events, while events and plate readings arrive apart.

Events and readings meet in one running aggregate per event id: its best reading so
far, whichever comes first and however late. Each micro-batch writes only the
events that changed. Snapshots stay in the event store and are not part of the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions import clean_plate
from roadlens.operators.plates import MIN_CONFIDENCE
from roadlens.sources.tables import read_rows
from roadlens.streaming.common import overwrite_batch
from roadlens.streaming.events import read_event_store, start_event_store_sink

PLATE_SCHEMA = "event_id string, plate string, batch_id bigint"
REPORT_SCHEMA = "event_id string, camera_id string, violation_type string, plate string, batch_id bigint"
COLUMNS = ["_id", "camera_id", "violation_type", "timestamp", "detected_at", "snapshot_size",
           "car_snapshot_base64", "license_plate", "plate_source"]


def best_readings(events: DataFrame, readings: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Running best plate per event id of two streams.

    ``arrived`` is when the event came, ``changed`` when anything about it last did.
    """
    now = F.current_timestamp()
    stored = F.when(F.col("license_plate") != "", F.col("license_plate"))
    seen = events.select(F.col("_id").alias("event_id"), "camera_id", "violation_type", stored.alias("stored"),
                         now.alias("arrived"), now.alias("changed"))
    plate = clean_plate("text")
    read = (readings.filter((F.col("confidence") >= min_confidence) & plate.isNotNull())
            .select("event_id", F.struct((-F.col("confidence")).alias("doubt"), "seq", plate.alias("plate")).alias("reading"),
                    now.alias("changed")))
    return (seen.unionByName(read, allowMissingColumns=True).groupBy("event_id")
            .agg(F.max("camera_id").alias("camera_id"), F.max("violation_type").alias("violation_type"),
                 F.max("stored").alias("stored"), F.min("reading").alias("reading"),
                 F.min("arrived").alias("arrived"), F.max("changed").alias("changed")))


def _plate_batch(store: str):
    def write(changed: DataFrame, batch_id: int) -> None:
        rows = changed.withColumn("batch_id", F.lit(batch_id)).persist()
        overwrite_batch(rows.filter("reading is not null").select("event_id", "reading.plate", "batch_id"),
                        f"{store}/plates", ["batch_id"])
        # A row that changed in this batch and whose event came with the latest change is new.
        plate = F.coalesce("stored", "reading.plate", F.lit("N/A")).alias("plate")
        overwrite_batch(rows.filter("arrived = changed").select("event_id", "camera_id", "violation_type", plate, "batch_id"),
                        f"{store}/report", ["batch_id"])
        rows.unpersist()
    return write


def start_live_plates(events: DataFrame, readings: DataFrame, store: str, checkpoint: str,
                      available_now: bool = True) -> list[StreamingQuery]:
    """Keep events and their plates in ``store`` current with two streams.

    :func:`events_with_plates` reads them after any micro-batch and :func:`new_events`
    reads each batch's report. The result does not depend on the order in which rows
    arrive, on the batches or on restarts.
    """
    plates = (best_readings(events, readings).writeStream.outputMode("update").foreachBatch(_plate_batch(store))
              .option("checkpointLocation", f"{checkpoint}/plates"))
    plates = plates.trigger(availableNow=True) if available_now else plates
    return [start_event_store_sink(events, store, f"{checkpoint}/events", available_now), plates.start()]


def events_with_plates(spark: SparkSession, store: str) -> DataFrame:
    """Every stored event with its plate: the stored one, else the best reading so far."""
    best = (read_rows(spark, f"{store}/plates", PLATE_SCHEMA).groupBy("event_id")
            .agg(F.max_by("plate", "batch_id").alias("plate")).withColumnRenamed("event_id", "_id"))
    stored = F.col("license_plate") != ""
    return (read_event_store(spark, store).join(best, "_id", "left")
            .withColumn("plate_source", F.when(stored, F.lit("stored")).when(F.col("plate").isNotNull(), F.lit("ocr")))
            .withColumn("license_plate", F.when(stored, F.col("license_plate")).otherwise(F.col("plate")))
            .select(*COLUMNS))


def new_events(spark: SparkSession, store: str) -> DataFrame:
    """By batch, the events that came in it with the plate known by then, or 'N/A'. Replays are listed too."""
    return read_rows(spark, f"{store}/report", REPORT_SCHEMA)
