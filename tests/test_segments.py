"""Tracking a camera in parallel segments equals tracking its whole history."""

import numpy as np
import pytest

from roadlens.operators import segments, tracking
from roadlens.sources import SCHEMAS, read_table
from tests import brute
from tests.helpers import data_dir
from tests.test_tracking import PROFILE


def compare(spark, detections, profiles, **split):
    rows = [r.asDict() for r in detections.collect()]
    points, life = brute.track(rows, [r.asDict() for r in profiles.collect()])
    tracked = tracking.run_tracker(detections, profiles, **split)
    got = [tuple(r) for r in tracking.track_vehicles(tracked).select(
        "camera_id", "frame_no", "blob_no", "track_id", "cx", "cy").collect()]
    assert sorted(got, key=repr) == sorted(points, key=repr)
    ends = {(r.camera_id, r.track_id): (r.last_seen_frame, r.done_frame)
            for r in tracking.track_lifecycle(tracked).collect()}
    assert ends == life


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_segments_of_recorded_cameras(spark, scale):
    folder = data_dir(scale)
    detections, profiles = read_table(spark, folder, "detections"), read_table(spark, folder, "camera_profiles")
    assert segments.planned(detections, 100, 60).filter("opens").count() > 5
    compare(spark, detections, profiles, block_frames=100, split_rows=60)


def traffic(spark, frames, vehicles, parked=False, seed=0):
    """Vehicles that drive down one camera's view at random times, with gaps and noise."""
    r = np.random.default_rng(seed)
    rows = {f: [] for f in range(frames) if r.random() > 0.1}
    for _ in range(vehicles):
        start, x, speed = r.integers(0, frames), int(r.integers(0, 500)), int(r.integers(5, 40))
        for k in range(480 // speed):
            if start + k in rows and r.random() > 0.15:
                rows[start + k].append((x + int(r.integers(-3, 4)), k * speed))
    if parked:
        for f in rows:
            rows[f].append((600, 400))
    found = []
    for f, blobs in rows.items():
        for b, (x, y) in enumerate(blobs):
            found.append(("cam_t", f, None, None, b, x, y, 41, 41, 1600.0, x + 20, y + 20, None))
        if not blobs:
            found.append(("cam_t", f, *[None] * 11))
    return (spark.createDataFrame(found, SCHEMAS["detections"]),
            spark.createDataFrame([tuple(PROFILE)], SCHEMAS["camera_profiles"]))


def test_most_cuts_hold(spark):
    detections, profiles = traffic(spark, 1_200, 30)
    plan = segments.planned(detections, 100, 150)
    parts = tracking._tracked_in_segments(segments.in_segments(detections, plan, 100), profiles)
    joined = segments.joints(parts)
    assert joined.count() > 4 and joined.filter("since is null").count() <= 1


@pytest.mark.parametrize("vehicles,parked", [(30, False), (150, False), (60, True)])
def test_segments_of_busy_and_blocked_cameras(spark, vehicles, parked):
    """Old tracks are matched across cuts; a parked vehicle leaves no place to cut."""
    detections, profiles = traffic(spark, 1_200, vehicles, parked)
    compare(spark, detections, profiles, block_frames=100, split_rows=150)
