"""Plain-Python versions of the sequential rules, written for clarity, used as
a second opinion on the distributed jobs."""

from __future__ import annotations

from collections import defaultdict


def track(detections: list[dict], profiles: list[dict]):
    """Returns (points, lifecycle): points as (camera, frame, blob, track, cx, cy)
    tuples; lifecycle keyed (camera, track) -> (last_seen_frame, done_frame).

    Blobs sharing a blob number are visited in the order of their other
    fields, unknown values first."""
    prof = {p["camera_id"]: p for p in profiles if p["detector"] == "wrong_way"}
    rows = {tuple(sorted(r.items())): r for r in detections}.values()
    by_cam = defaultdict(list)
    for r in rows:
        if r["camera_id"] in prof:
            by_cam[r["camera_id"]].append(r)
    points, lifecycle = [], {}
    for cam, rs in by_cam.items():
        p = prof[cam]
        frames = sorted({r["frame_no"] for r in rs})
        kept = defaultdict(list)
        for r in rs:
            if r["blob_no"] is not None and r["area"] is not None \
                    and p["min_area"] < r["area"] < p["max_area"]:
                kept[r["frame_no"]].append(r)
        live, next_id, history = [], 1, defaultdict(list)
        for f in frames:
            for t in live:
                t["age"] += 1
                if p["max_age"] is not None and t["age"] > p["max_age"]:
                    t["done"] = True
            for b in sorted(kept[f], key=_visit_order):
                match, i = None, 0
                while i < len(live):
                    t = live[i]
                    known = None not in (b["x"], b["y"], b["w"], b["h"], t["cx"], t["cy"])
                    if known and abs(b["x"] - t["cx"]) <= b["w"] and abs(b["y"] - t["cy"]) <= b["h"]:
                        match = t
                        break
                    if t["done"]:
                        live.pop(i)
                    else:
                        i += 1
                if match is None:
                    match = {"id": next_id, "age": 0, "done": False}
                    next_id += 1
                    live.append(match)
                match.update(cx=b["cx"], cy=b["cy"], age=0)
                points.append((cam, f, b["blob_no"], match["id"], b["cx"], b["cy"]))
                history[match["id"]].append((f, b["blob_no"], b["cy"]))
        index = {f: i for i, f in enumerate(frames)}
        for tid, pts in history.items():
            last = max(f for f, _, _ in pts)
            if p["max_age"] is None:
                lifecycle[(cam, tid)] = (last, None)
                continue
            j = index[last] + p["max_age"] + 1
            lifecycle[(cam, tid)] = (last, frames[j] if j < len(frames) else None)
    return points, lifecycle


def _visit_order(r: dict):
    fields = ["blob_no", "x", "y", "w", "h", "cx", "cy", "ts", "area", "light", "received_at"]
    return tuple((r[k] is not None, r[k]) for k in fields)


def crossings(points: list, profiles: list[dict]) -> list:
    """(camera, frame, blob, track, direction) for every tripwire crossing."""
    prof = {p["camera_id"]: p for p in profiles}
    per_track = defaultdict(list)
    for cam, f, b, tid, _, cy in points:
        per_track[(cam, tid)].append((f, b, cy))
    out = []
    for (cam, tid), pts in per_track.items():
        pts.sort(key=lambda p: (p[0], p[1]))
        up, down = prof[cam]["line_up"], prof[cam]["line_down"]
        for n in range(3, len(pts) + 1):
            y1, y2 = pts[n - 2][2], pts[n - 3][2]
            if y1 is None or y2 is None:
                continue
            d = "up" if y1 < up <= y2 else ("down" if y1 > down >= y2 else None)
            if d:
                out.append((cam, pts[n - 1][0], pts[n - 1][1], tid, d))
    return out
