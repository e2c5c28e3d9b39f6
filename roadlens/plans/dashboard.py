"""Jobs over the violation event store: dashboard feeds, cards, notices, plates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import events as ev
from roadlens.operators import plates as pl
from roadlens.operators.reports import event_notices, penalty_notices
from roadlens.plans.common import Tables, output_dir, write_files
from roadlens.sources import SCHEMAS
from roadlens.sources.tables import read_rows


def recent_events(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    """The newest events for the dashboard, without snapshot payloads."""
    return ev.recent_events(Tables(spark, root).violation_events, limit)


def event_stats(spark: SparkSession, root: str) -> DataFrame:
    return ev.event_stats(Tables(spark, root).violation_events)


def event_stats_by_range(spark: SparkSession, root: str, days: int = 7, out: str | None = None) -> DataFrame:
    """The dashboard counters of every range of ``days`` days, from stored daily
    summaries. Summaries that ``out`` already holds are used as they are."""
    out = out or output_dir(spark, "event_summaries")
    daily = ev.daily_summaries(Tables(spark, root).violation_events)
    if read_rows(spark, f"{out}/daily", daily.schema).isEmpty():
        daily.write.mode("overwrite").parquet(f"{out}/daily")
    return ev.range_stats(read_rows(spark, f"{out}/daily", daily.schema), days)


def event_cards(spark: SparkSession, root: str) -> DataFrame:
    return ev.event_cards(Tables(spark, root).violation_events)


def assess_fines(spark: SparkSession, root: str) -> DataFrame:
    return ev.assess_fines(Tables(spark, root).violation_events)


def event_lookup(spark: SparkSession, root: str, ids: DataFrame | list[str]) -> DataFrame:
    """Full events for a set of ids (a list, or a DataFrame with column ``_id``)."""
    if isinstance(ids, list):
        ids = spark.createDataFrame([(i,) for i in ids], "_id string")
    return ev.event_lookup(Tables(spark, root).violation_events, ids)


def event_lookup_by_plate(spark: SparkSession, root: str, plate: str | None = None) -> DataFrame:
    """The events of one plate as typed, by default the one most often seen."""
    return ev.events_of_plate(Tables(spark, root).violation_events, plate)


def event_notice_lookup(spark: SparkSession, root: str,
                        ids: DataFrame | list[str] | None = None) -> DataFrame:
    """Penalty notice, snapshot and fine of the events with these ids, or of all."""
    events = Tables(spark, root).violation_events if ids is None else event_lookup(spark, root, ids)
    return event_notices(events)


def load_event_documents(spark: SparkSession, documents: str, out: str | None = None) -> DataFrame:
    """Load JSON event documents, one per line, into a new event table.

    Fields that a document lacks are null and fields the table lacks are left
    out. A line that is no such document fails the load, so none is lost.
    """
    events = (spark.read.schema(SCHEMAS["violation_events"]).option("mode", "FAILFAST")
              .option("lineSep", "\n").json(documents))
    out = out or output_dir(spark, "event_documents")
    events.write.parquet(f"{out}/violation_events.parquet")
    return Tables(spark, out).violation_events


def replay_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return ev.replay_duplicates(Tables(spark, root).violation_events)


def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return ev.daily_event_counts(Tables(spark, root).violation_events)


def approx_distinct_plates(spark: SparkSession, root: str) -> DataFrame:
    return ev.approx_distinct_plates(Tables(spark, root).violation_events)


def snapshot_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode each event's snapshot and write one image file per event.

    Files are written by the executors, partition by partition, as
    ``<out>/<event_id>.pgm``; the job returns the decoded rows.
    """
    snaps = ev.decoded_snapshots(Tables(spark, root).violation_events)
    out = out or output_dir(spark, "snapshots")
    write_image_files(snaps, out)
    return snaps


def write_image_files(snaps: DataFrame, folder: str, suffix: str = ".pgm") -> None:
    """Write ``image`` bytes of each row to ``folder/<event_id><suffix>``."""
    write_files(snaps.select(F.concat("event_id", F.lit(suffix)).alias("path"), F.col("image").alias("body")), folder)


def penalty_notice_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Render an HTML penalty notice per event and write them as text."""
    notices = penalty_notices(Tables(spark, root).violation_events)
    out = out or output_dir(spark, "penalty_notices")
    notices.write.mode("overwrite").parquet(f"{out}/notices")
    return notices


def plate_resolution(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pl.plate_resolution(t.violation_events, t.plate_readings)


def event_plate_enrichment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pl.event_plate_enrichment(t.violation_events, t.plate_readings)


def plate_owner_match(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pl.plate_owner_match(t.violation_events, t.cars)


def registry_plate_cleanup(spark: SparkSession, root: str) -> DataFrame:
    return pl.registry_plate_cleanup(Tables(spark, root).cars)
