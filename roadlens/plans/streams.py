"""Streaming jobs run to completion over a folder of tables (trigger once-all)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.plans.common import Tables, output_dir
from roadlens.sources import SCHEMAS, table_path
from roadlens.streaming import detection, plates, report, signals
from roadlens.streaming import events as se
from roadlens.streaming.common import file_stream

# Every micro-batch has a fixed cost and compares its rows with those stored before, so a
# backlog of many small files is read in few batches. Streams that keep up have smaller ones.
BATCH_BYTES = 1 << 30


def _arriving(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The files of one table as a stream, by volume instead of one by one."""
    return file_stream(spark, table_path(root, name), SCHEMAS[name], bytes_per_trigger=BATCH_BYTES)


def event_store_sink(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Stream the event documents into an idempotent, date-partitioned store;
    return the store's final rows."""
    run = run or output_dir(spark, "event_store")
    events = _arriving(spark, root, "violation_events")
    se.start_event_store_sink(events, f"{run}/store", f"{run}/checkpoint").awaitTermination()
    return se.read_event_store(spark, f"{run}/store").select(*se.STORE_COLUMNS)


def live_dashboard_stream(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Keep the dashboard counters (and the 50 newest events) current as events
    stream in; return the counters after the last batch."""
    run = run or output_dir(spark, "live_dashboard")
    events = _arriving(spark, root, "violation_events")
    for q in se.start_live_dashboard(events, f"{run}/out", f"{run}/checkpoint"):
        q.awaitTermination()
    return se.latest(spark, f"{run}/out/counters")


def live_feed_detection(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Find red-light running and wrong-way driving while the detection feed streams
    in; return the violations after the last batch."""
    run = run or output_dir(spark, "live_detection")
    profiles = Tables(spark, root).camera_profiles
    feed = _arriving(spark, root, "detections")
    for q in detection.start_live_detection(feed, profiles, f"{run}/store", f"{run}/checkpoint"):
        q.awaitTermination()
    return detection.violations(spark, profiles, f"{run}/store")


def live_event_plates(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Store event documents with their plates while plate readings stream in
    separately; return the stored events after the last batch."""
    run = run or output_dir(spark, "live_plates")
    events, readings = (_arriving(spark, root, name) for name in ("violation_events", "plate_readings"))
    for q in plates.start_live_plates(events, readings, f"{run}/store", f"{run}/checkpoint"):
        q.awaitTermination()
    return plates.events_with_plates(spark, f"{run}/store")


def live_feed_report(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Report frames and violations per hour and camera while the detection feed
    streams in; return the report after the last batch."""
    run = run or output_dir(spark, "live_report")
    profiles = Tables(spark, root).camera_profiles
    feed = _arriving(spark, root, "detections")
    for q in report.start_feed_report(feed, profiles, f"{run}/store", f"{run}/checkpoint"):
        q.awaitTermination()
    return report.feed_report(spark, profiles, f"{run}/store")


def live_operator_red_light(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Find red-light running by the operator's light changes while these and the
    detection feed stream in; return the violations after the last batch."""
    run = run or output_dir(spark, "live_operator_signal")
    feed, changes = (_arriving(spark, root, name) for name in ("detections", "signal_changes"))
    signals.start_operator_red_light(feed, changes, Tables(spark, root).camera_profiles, f"{run}/store",
                                     f"{run}/checkpoint").awaitTermination()
    return signals.operator_violations(spark, f"{run}/store")
