"""Vehicle tracking on wrong-way cameras, tripwire crossings and track summaries.

The tracker is sequential per camera: each frame ages every live track, then
each kept blob (in blob order) takes the oldest track within reach of its
top-left corner, or starts a new one. That feedback cannot be expressed as a
relational operator, so the plan is:

1. one shuffle, ``repartition(camera_id)``;
2. a grouping into one row per (camera, frame) with the frame's distinct kept
   blobs -- it reuses that partitioning, so no second exchange;
3. ``sortWithinPartitions(camera_id, frame_no)`` (spills when large);
4. ``mapInArrow`` streaming through the sorted frames, holding only the live
   tracks of the current camera.

Memory per task is bounded by the live tracks, never by a camera's history. A
camera with a long history is cut into segments that are tracked in parallel and
stitched together (:mod:`roadlens.operators.segments`).
Each point carries the track's two previous positions, so tripwire crossings
need no second pass. The tracker also emits one row per track when the track
leaves the list (or the camera's frames end), with its last matched frame and
the frame at which it timed out.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators import segments
from roadlens.operators.profiles import WRONG_WAY, of_kind
from roadlens.session import written

TRACKER_SCHEMA = (
    "kind string, camera_id string, frame_no bigint, ts timestamp, blob_no int, "
    "x int, y int, w int, h int, track_id bigint, cx int, cy int, point_no bigint, "
    "prev_cy1 int, prev_cy2 int, last_seen_frame bigint, done_frame bigint, received_at timestamp")

ARROW_SCHEMA = pa.schema([
    ("kind", pa.string()), ("camera_id", pa.string()), ("frame_no", pa.int64()),
    ("ts", pa.timestamp("us", tz="UTC")), ("blob_no", pa.int32()), ("x", pa.int32()),
    ("y", pa.int32()), ("w", pa.int32()), ("h", pa.int32()), ("track_id", pa.int64()),
    ("cx", pa.int32()), ("cy", pa.int32()), ("point_no", pa.int64()),
    ("prev_cy1", pa.int32()), ("prev_cy2", pa.int32()),
    ("last_seen_frame", pa.int64()), ("done_frame", pa.int64()),
    ("received_at", pa.timestamp("us", tz="UTC")),
])
# How a segment hands over to the next one: its tracks up to there, the next segment's, and
# the numbers of the tracks alive in both.
SEGMENT_SCHEMA = TRACKER_SCHEMA + ", segment bigint, made bigint, made_next bigint, alive map<bigint,bigint>"
SEGMENT_ARROW_SCHEMA = pa.schema([*ARROW_SCHEMA, ("segment", pa.int64()), ("made", pa.int64()),
                                  ("made_next", pa.int64()), ("alive", pa.map_(pa.int64(), pa.int64()))])
# Segments are cut at multiples of 44 minutes of frames and hold about two million rows.
BLOCK_FRAMES, SPLIT_ROWS = 1 << 16, 2_000_000


def kept_blob() -> "F.Column":
    """Wrong-way blobs are kept strictly inside the profile's area band."""
    return (F.col("blob_no").isNotNull() & (F.col("area") > F.col("min_area"))
            & (F.col("area") < F.col("max_area")))


def tracker_frames(detections: DataFrame, profiles: DataFrame,
                   settings: tuple[str, ...] = ("max_age",), keys: tuple[str, ...] = ("camera_id",),
                   carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct frame of wrong-way cameras, partitioned by ``keys`` and
    sorted by frame, with the frame's distinct kept blobs, the profile's
    ``settings`` and the ``carried`` columns of its rows."""
    prof = of_kind(profiles, WRONG_WAY, ["camera_id", "min_area", "max_area", *settings])
    d = detections.join(prof, "camera_id")
    blob = F.struct("blob_no", "x", "y", "w", "h", "cx", "cy", "ts", "area", "light",
                    "received_at")
    n = int(d.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (d.repartition(n, *keys)
            .groupBy(*keys, "frame_no")
            .agg(F.min("ts").alias("frame_ts"), *[F.first(s).alias(s) for s in (*settings, *carried)],
                 F.sort_array(F.collect_set(F.when(kept_blob(), blob))).alias("blobs"))
            .sortWithinPartitions(*keys, "frame_no"))


def _within(x: int, y: int, w: int, h: int, t: "_Track") -> bool:
    """Blob's top-left corner within (w, h) of the track's centre; unknown
    positions never match, as in SQL comparisons with null."""
    return t.cx is not None and t.cy is not None and abs(x - t.cx) <= w and abs(y - t.cy) <= h


class _Track:
    __slots__ = ("id", "cx", "cy", "age", "done", "last_seen", "done_frame",
                 "points", "prev1")

    def __init__(self, tid: int, cx: int, cy: int, frame_no: int):
        self.id, self.cx, self.cy = tid, cx, cy
        self.age, self.done = 0, False
        self.last_seen, self.done_frame = frame_no, None
        self.points, self.prev1 = 1, None


class CameraTracker:
    """Live tracks of one camera; lazy eviction of timed-out tracks."""

    def __init__(self, camera_id: str, max_age: int):
        self.camera_id, self.max_age = camera_id, max_age
        self.tracks: list[_Track] = []
        # Evicted tracks whose timeout frame is still to come.
        self.pending: list[_Track] = []
        self.next_id = 1

    def _end_row(self, t: _Track) -> dict:
        return {"kind": "end", "camera_id": self.camera_id, "track_id": t.id,
                "last_seen_frame": t.last_seen, "done_frame": t.done_frame}

    def frame(self, frame_no: int, blobs: list[dict], out: list[dict]) -> None:
        # A camera without max_age never times tracks out (null compares false).
        limit = self.max_age if self.max_age is not None else float("inf")
        for t in self.tracks:
            t.age += 1
            if t.age > limit:
                t.done = True
            if t.age == limit + 1:
                t.done_frame = frame_no
        if self.pending:
            waiting = []
            for t in self.pending:
                t.age += 1
                if t.age == limit + 1:
                    t.done_frame = frame_no
                    out.append(self._end_row(t))
                else:
                    waiting.append(t)
            self.pending = waiting
        for b in blobs:
            x, y, w, h = b["x"], b["y"], b["w"], b["h"]
            match = None
            kept: list[_Track] = []
            usable = None not in (x, y, w, h)
            for i, t in enumerate(self.tracks):
                if usable and _within(x, y, w, h, t):
                    match = t
                    kept.extend(self.tracks[i:])
                    break
                if t.done:
                    self._evict(t, out)
                else:
                    kept.append(t)
            self.tracks = kept
            if match is None:
                match = _Track(self.next_id, b["cx"], b["cy"], frame_no)
                self.next_id += 1
                self.tracks.append(match)
                prev1, prev2 = None, None
            else:
                prev2, prev1 = match.prev1, match.cy
                match.prev1 = match.cy
                match.cx, match.cy = b["cx"], b["cy"]
                match.age, match.last_seen, match.done_frame = 0, frame_no, None
                match.points += 1
            out.append({"kind": "point", "camera_id": self.camera_id, "frame_no": frame_no,
                        "ts": b["ts"], "blob_no": b["blob_no"], "x": x, "y": y, "w": w, "h": h,
                        "track_id": match.id, "cx": b["cx"], "cy": b["cy"],
                        "point_no": match.points, "prev_cy1": prev1, "prev_cy2": prev2,
                        "received_at": b["received_at"]})

    def _evict(self, t: _Track, out: list[dict]) -> None:
        if t.done_frame is not None:
            out.append(self._end_row(t))
        else:
            self.pending.append(t)

    def save(self) -> str:
        """The live tracks as text, for ``restore``; timeouts still to come of evicted ones are left out."""
        tracks = [[getattr(t, name) for name in _Track.__slots__] for t in self.tracks]
        return json.dumps({"next_id": self.next_id, "tracks": tracks})

    def restore(self, saved: str) -> None:
        state = json.loads(saved)
        self.next_id = state["next_id"]
        for values in state["tracks"]:
            track = _Track(0, 0, 0, 0)
            for name, value in zip(_Track.__slots__, values, strict=True):
                setattr(track, name, value)
            self.tracks.append(track)

    def agrees_with(self, other: "CameraTracker") -> bool:
        """Whether both will treat all later frames alike, whatever their tracks are called."""
        def facts(tracks: list[_Track]) -> list[list]:
            return [[getattr(t, name) for name in _Track.__slots__ if name != "id"] for t in tracks]
        return (len(self.tracks) == len(other.tracks) and facts(self.tracks) == facts(other.tracks)
                and facts(self.pending) == facts(other.pending))

    def close(self, out: list[dict]) -> None:
        out.extend(self._end_row(t) for t in self.tracks)
        out.extend(self._end_row(t) for t in self.pending)
        self.tracks, self.pending = [], []


def _track_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current: CameraTracker | None = None
    for batch in batches:
        out: list[dict] = []
        for row in batch.to_pylist():
            cam = row["camera_id"]
            if current is None or current.camera_id != cam:
                if current is not None:
                    current.close(out)
                current = CameraTracker(cam, row["max_age"])
            current.frame(row["frame_no"], row["blobs"] or [], out)
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=ARROW_SCHEMA)
    if current is not None:
        out = []
        current.close(out)
        yield pa.RecordBatch.from_pylist(out, schema=ARROW_SCHEMA)


def _track_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Track each segment, and read on into the next one until a tracker that starts there agrees."""
    at, own, later, last = None, None, None, None

    def finish(out: list[dict]) -> None:
        if own is not None and later is None:
            own.close(out)
        elif own is not None:
            out.append({"kind": "joint", "alive": []})

    def placed(out: list[dict]) -> list[dict]:
        for row in out:
            row["camera_id"], row["segment"] = at
            if row["kind"] == "end":
                row["frame_no"] = last
        return out

    for batch in batches:
        found: list[dict] = []
        for row in batch.to_pylist():
            out: list[dict] = []
            key = row["camera_id"], row["segment"]
            if key != at:
                finish(out)
                found += placed(out)
                at, own, later, out = key, CameraTracker(row["camera_id"], row["max_age"]), None, []
            if own is None:
                continue
            last, blobs = row["frame_no"], row["blobs"] or []
            own.frame(last, blobs, out)
            if row["ahead"]:
                later = later or CameraTracker(row["camera_id"], row["max_age"])
                later.frame(last, blobs, [])
                if own.agrees_with(later):
                    pairs = zip(later.tracks + later.pending, own.tracks + own.pending)
                    out.append({"kind": "joint", "frame_no": last, "made": own.next_id - 1,
                                "made_next": later.next_id - 1, "alive": [(a.id, b.id) for a, b in pairs]})
                    own = None
            found += placed(out)
        yield pa.RecordBatch.from_pylist(found, schema=SEGMENT_ARROW_SCHEMA)
    out = []
    finish(out)
    yield pa.RecordBatch.from_pylist(placed(out), schema=SEGMENT_ARROW_SCHEMA)


def _tracked_whole(detections: DataFrame, profiles: DataFrame) -> DataFrame:
    frames = tracker_frames(detections, profiles).select("camera_id", "frame_no", "max_age", "blobs")
    return frames.mapInArrow(_track_partition, TRACKER_SCHEMA)


def _tracked_in_segments(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    frames = tracker_frames(rows, profiles, keys=("camera_id", "segment"), carried=("ahead",))
    return (frames.select("camera_id", "segment", "frame_no", "ahead", "max_age", "blobs")
            .mapInArrow(_track_segments, SEGMENT_SCHEMA))


def run_tracker(detections: DataFrame, profiles: DataFrame, block_frames: int = BLOCK_FRAMES,
                split_rows: int = SPLIT_ROWS) -> DataFrame:
    """Tracker output: 'point' rows (one per kept blob) and 'end' rows (one per track).

    Cameras with more than about ``split_rows`` rows are tracked in segments, which
    runs at once; the rest of the plan runs when the result is used.
    """
    watched = detections.join(of_kind(profiles, WRONG_WAY, ["camera_id"]), "camera_id").select("camera_id", "frame_no")
    most = watched.groupBy("camera_id").count().agg(F.max("count")).first()[0] or 0
    if most <= split_rows:
        return _tracked_whole(detections, profiles)
    plan = written(segments.planned(watched, block_frames, split_rows), "tracker")
    tracked = _tracked_whole(detections.join(plan.select("camera_id").distinct(), "camera_id", "left_anti"), profiles)
    while not plan.isEmpty():
        parts = written(_tracked_in_segments(segments.in_segments(detections, plan, block_frames), profiles), "tracker")
        joined = segments.joints(parts)
        again = joined.filter("since is null").select("camera_id").distinct()
        done = segments.stitched(parts.join(again, "camera_id", "left_anti"), joined)
        tracked = tracked.union(done.select(tracked.columns))
        plan = written(segments.without_failed(plan, joined), "tracker")
    return tracked


def track_vehicles(tracked: DataFrame) -> DataFrame:
    """Track points: one row per kept blob with its track id."""
    return tracked.filter(F.col("kind") == "point").select(
        "camera_id", "frame_no", "ts", "blob_no", "track_id", "cx", "cy")


def with_direction(points: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the ``direction`` of the crossing reported at each point, if any."""
    lines = of_kind(profiles, WRONG_WAY, ["camera_id", "line_up", "line_down"])
    y1, y2 = F.col("prev_cy1"), F.col("prev_cy2")
    direction = (F.when((y1 < F.col("line_up")) & (F.col("line_up") <= y2), F.lit("up"))
                 .when((y1 > F.col("line_down")) & (F.col("line_down") >= y2), F.lit("down")))
    return points.join(lines, "camera_id").withColumn("direction", direction)


def tripwire_crossings(tracked: DataFrame, profiles: DataFrame) -> DataFrame:
    """Crossings reported one observation late: at point n >= 3, with y1 and
    y2 the positions one and two points back, 'up' when y1 < line_up <= y2,
    else 'down' when y1 > line_down >= y2."""
    points = tracked.filter((F.col("kind") == "point") & (F.col("point_no") >= 3))
    return (with_direction(points, profiles).filter(F.col("direction").isNotNull())
            .select("camera_id", "track_id", "frame_no", "blob_no", "direction",
                    "ts", "x", "y", "w", "h"))


def direction_counts(crossings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Up and down crossings for every wrong-way camera (0 when none)."""
    counts = crossings.groupBy("camera_id").agg(
        F.count_if(F.col("direction") == "up").alias("up_count"),
        F.count_if(F.col("direction") == "down").alias("down_count"))
    cams = of_kind(profiles, WRONG_WAY, ["camera_id"])
    return cams.join(counts, "camera_id", "left").select(
        "camera_id", F.coalesce("up_count", F.lit(0)).cast("bigint").alias("up_count"),
        F.coalesce("down_count", F.lit(0)).cast("bigint").alias("down_count"))


def wrong_way_violations(crossings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every downward crossing, with the detection's box and the profile's type."""
    prof = of_kind(profiles, WRONG_WAY, ["camera_id", "violation_type", "rule_id"])
    return (crossings.filter(F.col("direction") == "down").join(prof, "camera_id")
            .select("camera_id", "frame_no", "ts", "blob_no", "track_id", "x", "y", "w", "h",
                    "violation_type", "rule_id"))


def vehicle_trajectories(tracked: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per track: ordered points, first and last frame, count, latest crossing."""
    pts = with_direction(tracked.filter(F.col("kind") == "point"), profiles)
    crossed = F.when(F.col("direction").isNotNull(), F.struct("frame_no", "blob_no"))
    points = F.transform("_p", lambda p: F.struct(p["frame_no"].alias("frame_no"),
                                                  p["cx"].alias("cx"), p["cy"].alias("cy")))
    return (pts.groupBy("camera_id", "track_id").agg(
        F.min("frame_no").alias("first_frame"), F.max("frame_no").alias("last_frame"),
        F.count(F.lit(1)).alias("n_points"),
        F.sort_array(F.collect_list(F.struct("frame_no", "blob_no", "cx", "cy"))).alias("_p"),
        F.max_by("direction", crossed).alias("last_direction"))
            .select("camera_id", "track_id", "first_frame", "last_frame", "n_points",
                    points.alias("points"), "last_direction"))


def track_speed(tracked: DataFrame) -> DataFrame:
    """Per track: frames and pixels between its first and last point, and pixels
    per frame (null for a track within one frame or with an unknown end)."""
    point = F.struct("frame_no", "blob_no", "cx", "cy")
    ends = (tracked.filter(F.col("kind") == "point").groupBy("camera_id", "track_id")
            .agg(F.min(point).alias("a"), F.max(point).alias("b")))
    distance = F.hypot(F.col("dx").cast("double"), F.col("dy").cast("double"))
    return (ends.select("camera_id", "track_id", F.expr("b.frame_no - a.frame_no").alias("frames"),
                        F.expr("b.cx - a.cx").alias("dx"), F.expr("b.cy - a.cy").alias("dy"))
            .withColumn("speed", F.try_divide(distance, F.col("frames"))))


def track_lifecycle(tracked: DataFrame) -> DataFrame:
    """Per track: the last matched frame and the frame at which it timed out."""
    return tracked.filter(F.col("kind") == "end").select(
        "camera_id", "track_id", "last_seen_frame", "done_frame")
