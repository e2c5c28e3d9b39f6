"""Event store sink and live dashboard streams against their batch meaning."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from roadlens.operators import events as ev
from roadlens.plans import streams
from roadlens.plans.dashboard import write_image_files
from roadlens.sources import read_table
from tests.helpers import data_dir, rows_of_spark, same_rows


def _split_events(folder, parts, order=None):
    """A folder of violation_events split into ``parts`` files, in ``order``."""
    t = pq.read_table(os.path.join(folder, "violation_events.parquet"))
    if order:
        t = t.sort_by(order)
    out = tempfile.mkdtemp(prefix="run-")
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(out, f"part-{i:03d}.parquet"))
    return out


def _kept(spark, folder):
    return sorted((r._id, r.event_date) for r in
                  ev.kept_copies(read_table(spark, folder, "violation_events")).collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sink_keeps_one_copy_per_detection(spark, scale):
    folder = data_dir(scale)
    got = streams.event_store_sink(spark, folder)
    assert sorted((r._id, r.event_date) for r in got.collect()) == _kept(spark, folder)


@pytest.mark.parametrize("job", [
    "live_feed_detection",
    "live_feed_report",
    "live_event_plates",
    "live_operator_red_light",
    "event_store_sink",
    "live_dashboard_stream",
])
def test_a_backlog_of_small_files_is_one_batch(spark, tmp_path, job):
    whole = data_dir("sf0.001")
    for name in ("detections", "violation_events", "plate_readings", "signal_changes", "camera_profiles"):
        (tmp_path / f"in/{name}.parquet").mkdir(parents=True)
        table = pq.read_table(f"{whole}/{name}.parquet")
        step = -(-table.num_rows // 3)
        for k in range(3):
            pq.write_table(table.slice(k * step, step), f"{tmp_path}/in/{name}.parquet/part-{k}.parquet")
    run = getattr(streams, job)
    got = rows_of_spark(run(spark, f"{tmp_path}/in", f"{tmp_path}/run"))[1]
    assert same_rows(got, rows_of_spark(run(spark, whole))[1])
    assert {path.name for path in tmp_path.glob("run/checkpoint/**/commits/[0-9]*")} == {"0"}


def test_sink_of_an_empty_stream_is_empty(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "violation_events.parquet"))
    pq.write_table(table.slice(0, 0), os.path.join(folder, "violation_events.parquet"))
    assert streams.event_store_sink(spark, folder).count() == 0


def test_image_files_by_path_and_uri(spark):
    rows = spark.createDataFrame([("a", bytearray(b"P5 1")), ("b", bytearray(b"P5 2"))], "event_id string, image binary")
    folder = tempfile.mkdtemp(prefix="run-")
    for k, target in enumerate([f"{folder}/0", f"file:{folder}/1", f"file://{folder}/2"]):
        write_image_files(rows, target)
        with open(f"{folder}/{k}/b.pgm", "rb") as file:
            assert file.read() == b"P5 2"
    with pytest.raises(Exception, match="nowhere"):
        write_image_files(rows, "nowhere://bucket/images")
