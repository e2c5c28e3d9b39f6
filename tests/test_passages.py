"""Vehicle speeds and passages against the plain-Python rules and hand-worked scenes."""

from collections import defaultdict

import pytest
from pyspark.sql import Row

from roadlens.operators.passages import vehicle_passages
from roadlens.plans import tracking as jobs
from roadlens.sources import SCHEMAS
from tests import brute
from tests.helpers import data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_speed(spark, scale):
    con = duck(data_dir(scale))
    tables = [con.sql(f"SELECT * FROM {t}").to_arrow_table().to_pylist()
              for t in ("detections", "camera_profiles")]
    tracks = defaultdict(list)
    for camera, frame, blob, track, cx, cy in brute.track(*tables)[0]:
        tracks[camera, track].append((frame, blob, cx, cy))
    got = {(r.camera_id, r.track_id): r for r in jobs.track_speed(spark, data_dir(scale)).collect()}
    assert got.keys() == tracks.keys()
    for key, points in tracks.items():
        points.sort(key=lambda p: p[:2])
        (f0, _, x0, y0), (f1, _, x1, y1) = points[0], points[-1]
        row = got[key]
        assert row.frames == f1 - f0
        if None in (x0, y0, x1, y1) or f1 == f0:
            assert row.speed is None
        else:
            assert (row.dx, row.dy) == (x1 - x0, y1 - y0)
            assert row.speed == pytest.approx(((x1 - x0) ** 2 + (y1 - y0) ** 2) ** 0.5 / (f1 - f0))


def scene(spark, heights, **settings):
    """Passages of one vehicle seen at these heights, one frame each; None: an empty frame."""
    profile = dict(camera_id="c", detector="wrong_way", min_area=1.0, max_area=1e6, max_age=2,
                   line_up=100, line_down=200, up_limit=None, down_limit=None) | settings
    names = [f.split(" ")[0] for f in SCHEMAS["camera_profiles"].split(", ")]
    profiles = spark.createDataFrame([Row(*[profile.get(n) for n in names])], SCHEMAS["camera_profiles"])
    rows = [("c", frame, None, "Green", *((0, 10, y, 40, 40, 500.0, 10, y) if y is not None else (None,) * 8), None)
            for frame, y in enumerate(heights, 1)]
    detections = spark.createDataFrame(rows, SCHEMAS["detections"])
    return [(r.track_id, r.frame_no, r.direction) for r in vehicle_passages(detections, profiles).collect()]


def test_first_crossing_counts_once(spark):
    # Down over 200 at frame 2, reported at frame 3; the way back up is not reported.
    assert scene(spark, [190, 210, 190, 160, 130, 105, 95, 90]) == [(1, 3, "down")]


def test_track_out_of_view_is_dropped(spark):
    # Beyond 220 the track is gone, so that the blob starts track 2, which crosses upwards itself.
    heights = [190, 210, 225, 195, 160, 130, 105, 95, 90]
    assert scene(spark, heights, down_limit=220) == [(1, 3, "down"), (2, 9, "up")]


def test_timed_out_track_is_never_matched_again(spark):
    # Two frames without a match are allowed; the third drops the track.
    assert scene(spark, [190, None, 210, 215]) == [(1, 4, "down")]
    assert scene(spark, [190, None, None, 210, 215]) == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_passage_per_track(spark, scale):
    rows = jobs.vehicle_passages(spark, data_dir(scale)).collect()
    assert rows and len({(r.camera_id, r.track_id) for r in rows}) == len(rows)
