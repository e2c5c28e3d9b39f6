"""Physical-plan properties that matter at scale."""

import contextlib
import io

import pytest

from roadlens.operators import registry as reg
from roadlens.operators import tracking as trk
from roadlens.plans import dashboard, registry, tracking
from roadlens.plans.common import Tables
from tests.helpers import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_change_operators_join_no_pairs(spark, folder):
    t = Tables(spark, folder)
    frames = [reg.add_rules(t.rules, t.registry_requests)[0],
              reg.register_detections(t.violation_events, t.cars),
              reg.apply_requests(reg.Registry(t.camera, t.camera_group, t.cars, t.rules,
                                              t.violations), t.registry_requests)[0].violations]
    for df in frames:
        p = plan(df)
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_dashboard_feed_never_reads_snapshots(spark, folder):
    p = plan(dashboard.recent_events(spark, folder))
    scans = [line for line in p.splitlines() if "ReadSchema" in line]
    assert scans and all("car_snapshot_base64" not in line for line in scans)
    assert "TakeOrderedAndProject" in p


def test_tracker_shuffles_once(spark, folder):
    t = Tables(spark, folder)
    p = plan(trk.run_tracker(t.detections, t.camera_profiles))
    tree = p.split("\n\n")[0]
    shuffles = [line for line in tree.splitlines()
                if "Exchange (" in line and "BroadcastExchange" not in line]
    assert len(shuffles) == 1
    assert "REPARTITION_BY_NUM" in p


def test_counts_aggregate_before_the_shuffle(spark, folder):
    p = plan(registry.camera_summary(spark, folder))
    assert "partial_count" in p
    p = plan(tracking.direction_counts(spark, folder))
    assert "partial_count" in p
