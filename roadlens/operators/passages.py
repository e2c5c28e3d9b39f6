"""Vehicles that cross a wrong-way camera's tripwire, each reported once.

Tracks are matched like those of :mod:`roadlens.operators.tracking`, but a
track's first crossing settles its direction, and a track is dropped as soon as
it times out or leaves the view on the side it is heading for. A task holds the
live tracks of one camera only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from roadlens.operators.tracking import tracker_frames

SETTINGS = ("max_age", "line_up", "line_down", "up_limit", "down_limit")
_SCHEMA = pa.schema([("camera_id", pa.string()), ("track_id", pa.int64()), ("frame_no", pa.int64()),
                     ("ts", pa.timestamp("us", tz="UTC")), ("blob_no", pa.int32()),
                     ("direction", pa.string())])


@dataclass(slots=True)
class _Vehicle:
    id: int
    cx: int | None
    cy: int | None
    before: int | None = None
    age: int = 0
    direction: str | None = None

    def gone(self, view: dict) -> bool:
        """Timed out, or beyond the limit on the side it is heading for."""
        if view["max_age"] is not None and self.age > view["max_age"]:
            return True
        limit = view[f"{self.direction}_limit"] if self.direction else None
        if limit is None or self.cy is None:
            return False
        return self.cy > limit if self.direction == "down" else self.cy < limit

    def near(self, blob: dict) -> bool:
        """Whether the blob's corner lies within its own size of the last position."""
        if None in (self.cx, self.cy, blob["x"], blob["y"], blob["w"], blob["h"]):
            return False
        return abs(blob["x"] - self.cx) <= blob["w"] and abs(blob["y"] - self.cy) <= blob["h"]

    def crossing(self, view: dict) -> str | None:
        """The tripwire passed between the last two positions."""
        if self.cy is None or self.before is None:
            return None
        if view["line_up"] is not None and self.cy < view["line_up"] <= self.before:
            return "up"
        if view["line_down"] is not None and self.cy > view["line_down"] >= self.before:
            return "down"
        return None


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    camera, live, seen = None, [], 0
    for batch in batches:
        found = []
        for frame in batch.to_pylist():
            if frame["camera_id"] != camera:
                camera, live, seen = frame["camera_id"], [], 0
            for vehicle in live:
                vehicle.age += 1
            live = [v for v in live if not v.gone(frame)]
            for blob in frame["blobs"] or []:
                vehicle = next((v for v in live if v.near(blob)), None)
                if vehicle is None:
                    seen += 1
                    live.append(_Vehicle(seen, blob["cx"], blob["cy"]))
                    continue
                if vehicle.direction is None and (way := vehicle.crossing(frame)):
                    vehicle.direction = way
                    found.append({"camera_id": camera, "track_id": vehicle.id, "direction": way,
                                  "frame_no": frame["frame_no"], "ts": blob["ts"], "blob_no": blob["blob_no"]})
                vehicle.before, vehicle.age = vehicle.cy, 0
                vehicle.cx, vehicle.cy = blob["cx"], blob["cy"]
        yield pa.RecordBatch.from_pylist(found, schema=_SCHEMA)


def vehicle_passages(detections: DataFrame, profiles: DataFrame) -> DataFrame:
    """The first tripwire crossing of every vehicle that makes one."""
    frames = tracker_frames(detections, profiles, SETTINGS).select("camera_id", "frame_no", *SETTINGS, "blobs")
    return frames.mapInArrow(_passages, "camera_id string, track_id bigint, frame_no bigint, "
                                        "ts timestamp, blob_no int, direction string")
