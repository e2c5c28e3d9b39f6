"""Tracker, tripwires and track summaries against the plain-Python rules."""

import pytest
from pyspark.sql import Row

from roadlens.operators import tracking as trk
from roadlens.plans import tracking as jobs
from roadlens.sources import SCHEMAS
from tests import brute
from tests.helpers import data_dir, duck


def _dicts(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def expected(request):
    folder = data_dir(request.param)
    con = duck(folder)
    dets = _dicts(con, "SELECT * FROM detections")
    profs = _dicts(con, "SELECT * FROM camera_profiles")
    points, life = brute.track(dets, profs)
    return folder, points, life, brute.crossings(points, profs), profs


def test_track_points(spark, expected):
    folder, points, _, _, _ = expected
    got = [(r.camera_id, r.frame_no, r.blob_no, r.track_id, r.cx, r.cy)
           for r in jobs.track_vehicles(spark, folder).collect()]
    assert len(points) > 0
    assert sorted(got, key=repr) == sorted(points, key=repr)


def test_crossings(spark, expected):
    folder, _, _, cross, _ = expected
    got = [(r.camera_id, r.frame_no, r.blob_no, r.track_id, r.direction)
           for r in jobs.tripwire_crossings(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(cross, key=repr)


def test_wrong_way_violations_are_down_crossings(spark, expected):
    folder, _, _, cross, _ = expected
    got = [(r.camera_id, r.frame_no, r.blob_no, r.track_id) for r in
           jobs.wrong_way_violations(spark, folder).collect()]
    want = [c[:4] for c in cross if c[4] == "down"]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_direction_counts(spark, expected):
    folder, _, _, cross, profs = expected
    want = {p["camera_id"]: [0, 0] for p in profs if p["detector"] == "wrong_way"}
    for cam, _, _, _, d in cross:
        want[cam][0 if d == "up" else 1] += 1
    got = {r.camera_id: [r.up_count, r.down_count]
           for r in jobs.direction_counts(spark, folder).collect()}
    assert got == want


def test_lifecycle(spark, expected):
    folder, _, life, _, _ = expected
    got = {(r.camera_id, r.track_id): (r.last_seen_frame, r.done_frame)
           for r in jobs.track_lifecycle(spark, folder).collect()}
    assert got == life


def test_trajectories(spark, expected):
    folder, points, _, cross, _ = expected
    got = {(r.camera_id, r.track_id): r for r in jobs.vehicle_trajectories(spark, folder).collect()}
    n = {}
    for cam, _, _, tid, _, _ in points:
        n[(cam, tid)] = n.get((cam, tid), 0) + 1
    assert {k: v.n_points for k, v in got.items()} == n
    for key, row in got.items():
        frames = [p.frame_no for p in row.points]
        assert frames == sorted(frames)
        assert (row.first_frame, row.last_frame) == (frames[0], frames[-1])
        mine = sorted((f, b, d) for c, f, b, t, d in cross if (c, t) == key)
        assert row.last_direction == (mine[-1][2] if mine else None)


# -- Hand-made scenes ---------------------------------------------------------

PROFILE = Row(camera_id="cam_t", detector="wrong_way", violation_type="Wrong Direction",
              rule_id=3, frame_width=640, frame_height=480, x_min=None, x_max=None,
              y_min=None, y_max=None, approach_margin=None, threshold=200, dynamic=False,
              min_area=1536.0, max_area=20000.0, max_age=5, line_up=192, line_down=288,
              up_limit=96, down_limit=384)


def _scene(spark, blobs):
    """blobs: (frame_no, blob_no, x, y, w, h) with cx, cy the box centre; a
    blob_no of None marks a frame without blobs."""
    rows = []
    for f, b, x, y, w, h in blobs:
        if b is None:
            rows.append(("cam_t", f, None, None, None, None, None, None, None, None, None))
        else:
            rows.append(("cam_t", f, "Green", b, x, y, w, h, 1600.0, x + w // 2, y + h // 2))
    det = spark.createDataFrame(
        [(*r[:2], None, *r[2:], None) for r in rows],
        "camera_id string, frame_no bigint, ts timestamp, light string, blob_no int, x int, "
        "y int, w int, h int, area double, cx int, cy int, received_at timestamp")
    det = det.select(*[c.split()[0] for c in SCHEMAS["detections"].split(", ")])
    prof = spark.createDataFrame([tuple(PROFILE)], SCHEMAS["camera_profiles"])
    return trk.run_tracker(det, prof), prof


def _path(ys):
    return [(i + 1, 0, 300, y - 20, 41, 41) for i, y in enumerate(ys)]


@pytest.mark.parametrize("ys,want", [
    ([270, 285, 300, 315], {4: "down"}),
    ([270, 285, 300], {}),
    ([288, 289, 290], {3: "down"}),
    ([287, 288, 288], {}),
    ([200, 190, 180], {3: "up"}),
    ([280, 295, 280, 295, 300], {3: "down", 5: "down"}),
])
def test_tripwire_goldens(spark, ys, want):
    tracked, prof = _scene(spark, _path(ys))
    got = {r.frame_no: r.direction for r in trk.tripwire_crossings(tracked, prof).collect()}
    assert got == want


@pytest.mark.parametrize("x,same", [(179, True), (261, True), (178, False), (262, False)])
def test_match_reach(spark, x, same):
    # One track at centre (220, 220); a 41x41 blob with top-left y = 200.
    tracked, _ = _scene(spark, [(1, 0, 200, 200, 41, 41), (2, 0, x, 200, 41, 41)])
    ids = [r.track_id for r in trk.track_vehicles(tracked).orderBy("frame_no").collect()]
    assert (ids[0] == ids[1]) is same


def test_oldest_track_wins(spark):
    # Two tracks within reach of the third blob: the older one (id 1) takes it.
    # Track 1 at centre x 120, track 2 at 190; x = 150 is within 41 of both.
    tracked, _ = _scene(spark, [(1, 0, 100, 200, 41, 41), (1, 1, 170, 200, 41, 41),
                                (2, 0, 150, 200, 41, 41)])
    got = {(r.frame_no, r.blob_no): r.track_id for r in trk.track_vehicles(tracked).collect()}
    assert got == {(1, 0): 1, (1, 1): 2, (2, 0): 1}


@pytest.mark.parametrize("gap,same", [(5, True), (6, True)])
def test_lazy_timeout(spark, gap, same):
    # Empty frames in between still age the track; a timed-out track can
    # still match until a scan passes it.
    blobs = [(1, 0, 200, 200, 41, 41)]
    blobs += [(f, None, 0, 0, 0, 0) for f in range(2, 1 + gap)]
    blobs += [(1 + gap, 0, 200, 200, 41, 41)]
    tracked, _ = _scene(spark, blobs)
    ids = [r.track_id for r in trk.track_vehicles(tracked).orderBy("frame_no").collect()]
    assert (ids[0] == ids[1]) is same
    life = trk.track_lifecycle(tracked).collect()
    assert [(r.track_id, r.last_seen_frame, r.done_frame) for r in life] == [(1, 1 + gap, None)]


def test_timed_out_track_removed_when_passed(spark):
    # Track 1 times out; at frame 8 a far blob scans past it (removed, new
    # track 2); at frame 9 a blob where track 1 was starts track 3.
    blobs = [(1, 0, 200, 200, 41, 41)] + [(f, None, 0, 0, 0, 0) for f in range(2, 8)]
    blobs += [(8, 0, 500, 400, 41, 41), (9, 0, 200, 200, 41, 41)]
    tracked, _ = _scene(spark, blobs)
    got = [r.track_id for r in trk.track_vehicles(tracked).orderBy("frame_no").collect()]
    assert got == [1, 2, 3]
    life = {r.track_id: (r.last_seen_frame, r.done_frame)
            for r in trk.track_lifecycle(tracked).collect()}
    assert life[1] == (1, 7)
