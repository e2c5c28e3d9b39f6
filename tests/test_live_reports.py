"""Live reports and operator signals equal the batch jobs, however the rows arrive."""

import datetime as dt
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from roadlens.operators.events import daily_summaries, range_stats
from roadlens.plans import dashboard
from roadlens.sources import SCHEMAS, read_table
from roadlens.streaming import signals
from roadlens.streaming.detection import VIOLATION_COLUMNS
from tests.helpers import data_dir, norm


def rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_range_counters_from_daily_summaries(spark, tmp_path):
    folder = data_dir("sf0.01")
    by_day = {}
    for r in pq.read_table(os.path.join(folder, "violation_events.parquet")).to_pylist():
        if r["detected_at"]:
            by_day.setdefault(dt.datetime.fromisoformat(r["detected_at"]).date(), []).append(r)
    found = {r.last_day: r for r in dashboard.event_stats_by_range(spark, folder, 7, str(tmp_path)).collect()}
    assert set(found) == set(by_day)
    for last, r in found.items():
        events = [e for k in range(7) for e in by_day.get(last - dt.timedelta(k), [])]
        kinds = [e["violation_type"] for e in events]
        assert (r.total, r.red_light, r.wrong_direction, r.cameras_active) == (
            len(events), kinds.count("Red Light Crossing"), kinds.count("Wrong Direction"),
            len({e["camera_id"] for e in events} - {None}))
        plates = len({e["license_plate"] for e in events} - {None, ""})
        assert abs(r.plates - plates) <= 0.05 * plates
    # Another range needs the summaries only.
    single = dashboard.event_stats_by_range(spark, folder, 1, str(tmp_path))
    assert {r.last_day: r.total for r in single.collect()} == {d: len(e) for d, e in by_day.items()}
    nobody = spark.createDataFrame([("1", None, None, None, "2026-03-01T00:00:00", None, None, "")], SCHEMAS["violation_events"])
    assert tuple(range_stats(daily_summaries(nobody)).first())[1:] == (1, 0, 0, 0, 0.0)
