"""Jobs over wrong-way cameras' detections: tracks, crossings and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import passages
from roadlens.operators import tracking as trk
from roadlens.plans.common import Tables


def _tracked(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, root)
    return trk.run_tracker(t.detections, t.camera_profiles), t.camera_profiles


def track_vehicles(spark: SparkSession, root: str) -> DataFrame:
    tracked, _ = _tracked(spark, root)
    return trk.track_vehicles(tracked)


def tripwire_crossings(spark: SparkSession, root: str) -> DataFrame:
    tracked, prof = _tracked(spark, root)
    return trk.tripwire_crossings(tracked, prof).select(
        "camera_id", "track_id", "frame_no", "blob_no", "direction")


def direction_counts(spark: SparkSession, root: str) -> DataFrame:
    tracked, prof = _tracked(spark, root)
    return trk.direction_counts(trk.tripwire_crossings(tracked, prof), prof)


def wrong_way_violations(spark: SparkSession, root: str) -> DataFrame:
    tracked, prof = _tracked(spark, root)
    return trk.wrong_way_violations(trk.tripwire_crossings(tracked, prof), prof)


def vehicle_trajectories(spark: SparkSession, root: str) -> DataFrame:
    tracked, prof = _tracked(spark, root)
    return trk.vehicle_trajectories(tracked, prof)


def track_speed(spark: SparkSession, root: str) -> DataFrame:
    """How fast each vehicle moves, to tune the tracker's matching reach."""
    tracked, _ = _tracked(spark, root)
    return trk.track_speed(tracked)


def vehicle_passages(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle that crosses a tripwire, once."""
    t = Tables(spark, root)
    return passages.vehicle_passages(t.detections, t.camera_profiles)


def track_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    tracked, _ = _tracked(spark, root)
    return trk.track_lifecycle(tracked)
