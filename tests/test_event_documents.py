"""Loading event documents, notices by id and events by typed plate."""

import json

import pytest

from roadlens.operators import events as ev
from roadlens.operators.registry import charge_events
from roadlens.plans import dashboard, registry
from roadlens.plans.common import Tables
from roadlens.sources import SCHEMAS
from tests.helpers import data_dir


def test_documents_that_lack_fields(spark, tmp_path):
    # Made-up documents.
    rows = [{"_id": "a", "license_plate": "", "camera_id": 'c "1"\n ', "extra": {"k": 1}},
            {"timestamp": 1772338320.123456, "_id": "b", "snapshot_size": None}]
    (tmp_path / "events.json").write_text("\n".join(map(json.dumps, rows)) + "\n")
    got = {r["_id"]: r for r in dashboard.load_event_documents(
        spark, str(tmp_path / "events.json"), str(tmp_path / "out")).collect()}
    assert got["a"].license_plate == "" and got["a"].camera_id == rows[0]["camera_id"]
    assert got["a"].timestamp is None and got["b"].timestamp == rows[1]["timestamp"]
    assert got["b"].snapshot_size is None


def test_unreadable_document_fails_the_load(spark, tmp_path):
    (tmp_path / "events.json").write_text('{"_id": "a"}\n{"_id": \n')  # deliberately cut off
    with pytest.raises(Exception, match="(?i)malformed"):
        dashboard.load_event_documents(spark, str(tmp_path / "events.json"), str(tmp_path / "out"))


def events(spark, *rows):
    names = [f.split(" ")[0] for f in SCHEMAS["violation_events"].split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS["violation_events"])


def test_plate_as_typed(spark):
    table = events(spark, {"_id": "1", "license_plate": "ka-01 x"}, {"_id": "2", "license_plate": "KA01XY"},
                   {"_id": "3"}, {"_id": "4", "license_plate": "--"})
    found = {plate: [r["_id"] for r in ev.events_of_plate(table, plate).collect()]
             for plate in ("KA 01.x", "ka01", "", "-", None)}
    assert found == {"KA 01.x": ["1"], "ka01": [], "": [], "-": [], None: ["1"]}


def test_notices_by_id(spark):
    folder = data_dir("odd")
    some = [r["_id"] for r in Tables(spark, folder).violation_events.select("_id").limit(3).collect()]
    got = dashboard.event_notice_lookup(spark, folder, [*some, some[0], "no such event"]).collect()
    assert sorted(r["_id"] for r in got) == sorted(some)
    assert all(r.notice and r.fine in (1000.0, 2000.0) for r in got)
    assert dashboard.event_notice_lookup(spark, folder, ["no such event"]).count() == 0


def test_charging_again_charges_nothing(spark, tmp_path):
    folder = data_dir("sf0.01")
    first = registry.charge_events_to_cars(spark, folder, str(tmp_path)).collect()
    charged = {r["_id"] for r in first if r.outcome == "charged"}
    t = Tables(spark, folder)
    log = spark.read.parquet(f"{tmp_path}/violations")
    assert charged and log.count() == t.violations.count() + len(charged)
    shown = {r["_id"]: r.plate for r in first}
    plates = spark.createDataFrame(list(shown.items()), "_id string, plate string")
    again = charge_events(t.violation_events.join(plates, "_id"), t.cars, log)
    assert again.filter("outcome = 'charged'").isEmpty()
