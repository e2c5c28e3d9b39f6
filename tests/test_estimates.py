"""Approximate queries stay within their stated error."""

import pytest

from roadlens.plans import dashboard
from tests.helpers import data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_distinct_plates_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = dict(duck(folder).execute(
        "SELECT camera_id, count(DISTINCT CASE WHEN license_plate <> '' THEN license_plate END) "
        "FROM violation_events WHERE camera_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.camera_id: r.distinct_plates for r in
           dashboard.approx_distinct_plates(spark, folder).collect()}
    assert set(got) == set(exact)
    for cam, n in exact.items():
        assert (got[cam] == 0) if n == 0 else abs(got[cam] - n) <= 0.05 * n
