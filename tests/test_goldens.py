"""Hand-worked cases for the boundaries and quirks of each rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens.functions import clean_plate, fine_text, parse_int, parse_typed_time, size_label
from roadlens.operators import events as ev
from roadlens.operators import plates as pl
from roadlens.operators import registry as reg
from roadlens.operators.reports import penalty_notices, text_tickets
from roadlens.plans import registry as registry_jobs
from roadlens.sources import SCHEMAS, read_table
from tests.helpers import data_dir

PROFILE = ("cam_t", "red_light", "Red Light Crossing", 1, 500, 375, 100, 450, 145, 150, 100, 30,
           False, 500.0, None, None, None, None, None, None)


@pytest.mark.parametrize("readings,plate", [
    ([("ka 01-ab 1234", 0.9)], "KA01AB1234"),
    ([("A1", 0.99), ("AB1", 0.3)], "AB1"),
    ([("MH12AB1234", 0.29)], None),
    ([("ABCDEFGHIJKLMNOP", 0.9)], None),
    ([("AAA", 0.8), ("BBB", 0.8)], "AAA"),
    ([("straße 12", 0.9)], "STRAE12"),   # non-ASCII letters are dropped, not upper-cased
])
def test_plates(spark, readings, plate):
    e = spark.createDataFrame([("e1",)], "_id string")
    r = spark.createDataFrame([("e1", i, t, c, [0, 0, 1, 1]) for i, (t, c) in enumerate(readings)],
                              SCHEMAS["plate_readings"])
    assert pl.plate_resolution(e, r).collect()[0].plate == plate


def test_size_and_fine_text(spark):
    df = spark.createDataFrame([(12688, 1000.0), (256, 750.5), (0, None), (None, 1e7)],
                               "s bigint, f double")
    got = [(r[0], r[1]) for r in df.select(size_label("s"), fine_text("f")).collect()]
    assert got == [("12.4 KB", "1000.0"), ("0.3 KB", "750.5"), ("—", "None"),
                   ("—", "10000000.0")]


def test_typed_times(spark):
    df = spark.createDataFrame([(" 1772322434 ",), ("1772319700625",), ("2026-03-01 01:25:43",),
                                ("2026-02-30 01:25:43",), ("PyQt5.QtCore.QDateTime(2026, 3, 4)",),
                                ("",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_typed_time("t")).collect()]
    utc = dt.timezone.utc
    assert got[0] == dt.datetime.fromtimestamp(1772322434, utc).replace(tzinfo=None)
    assert got[1] == dt.datetime.fromtimestamp(1772319700.625, utc).replace(tzinfo=None)
    assert got[2] == dt.datetime(2026, 3, 1, 1, 25, 43)
    assert got[3:] == [None, None, None, None]


def test_ticket_layout(spark):
    d = spark.createDataFrame(
        [(2, 1, None, "KA01AB1234", "Red Light Crossing", 1000.0),
         (3, 1, None, "X" * 40, "Red Light Crossing", None)],
        "carid bigint, ruleid bigint, time timestamp, licensenumber string, rulename string, "
        "rulefine double")
    t = {r.car_id: r.ticket for r in text_tickets(d).collect()}
    lines = t[2].split("\n")
    assert len(lines) == 9 and lines[-1] == ""
    assert all(len(line) == 40 for line in lines[:8])
    assert lines[2] == "#" + "KA01AB1234".rjust(35) + "   #"
    assert lines[6] == "#" + "1000.0".rjust(35) + "   #"
    wide = t[3].split("\n")
    assert wide[2] == "#" + "X" * 40 + "   #" and wide[6].strip("# ") == "None"


def test_registry_cases(spark):
    folder = data_dir("sf0.01")
    cars = read_table(spark, folder, "cars")
    empty = cars.limit(0)
    assert reg.max_car_id(empty).collect()[0].max_id == 1
    events = spark.createDataFrame(
        [("a", "cam_001", "Red Light Crossing", 1.0, "2026-03-01T00:00:00", 1, "x", None)],
        SCHEMAS["violation_events"])
    r = reg.register_detections(events, empty).collect()[0]
    assert (r.car_id, r.car_image, r.license_number, r.rule) == (2, "car_2.png", "", 1)


def test_unknown_type_costs_default_fine(spark):
    e = spark.createDataFrame([("a", None), ("b", "Speeding"), ("c", "Red Light Crossing")],
                              "_id string, violation_type string")
    got = {r._id: r.fine for r in ev.assess_fines(e).collect()}
    assert got == {"a": 2000.0, "b": 2000.0, "c": 1000.0}


def test_clean_plate_lengths(spark):
    df = spark.createDataFrame([("ab",), ("a-b-c",), ("1" * 15,), ("1" * 16,), (None,)], "t string")
    assert [r[0] for r in df.select(clean_plate("t")).collect()] == [None, "ABC", "1" * 15, None, None]


def test_signal_replay_ties(spark):
    from roadlens.operators import signals as sig
    def t(second):
        return f"2026-03-01 00:00:{second:02d}"

    # Made-up operator key presses for one camera.
    rows = [("c", t(1), "Toggle", "k"), ("c", t(1), "Toggle", "p"),    # two flips: Green
            ("c", t(2), "Red", "k"), ("c", t(2), "green", "p"),         # green then red: Red
            ("c", t(3), " TOGGLE ", "k"), ("c", t(3), "Toggle", "k"),   # repeat row counts once
            ("c", t(4), "blink", "k"), ("c", t(5), None, "k")]          # ignored
    df = spark.createDataFrame(rows, "camera_id string, ts string, action string, source string") \
        .selectExpr("camera_id", "to_timestamp(ts) AS ts", "action", "source")
    got = [(r.start_ts.second, r.end_ts.second if r.end_ts else None, r.signal)
           for r in sig.signal_intervals(df).orderBy("start_ts").collect()]
    # 00:01 Green; 00:02 Red; 00:03 two distinct rows (' TOGGLE ' and 'Toggle') flip twice: Red.
    assert got == [(1, 2, "Green"), (2, None, "Red")]


def test_rekey_cascade(spark):
    v = spark.createDataFrame([("cam_1", 2, 1, None, False), ("cam_2", 3, 1, None, None),
                               (None, 4, 1, None, True)], SCHEMAS["violations"])
    m = spark.createDataFrame([("cam_1", "cam_9"), ("cam_1", "cam_9")], "old string, new string")
    got = sorted((r.camera, r.car) for r in reg.rekey_violations(v, "camera", m).collect()
                 if r.camera)
    assert got == [("cam_2", 3), ("cam_9", 2)]


def test_time_formats(spark):
    from roadlens.functions import asctime, epoch_text, long_caption
    df = spark.createDataFrame([(1772338320.0,)], "s double").select(
        F.timestamp_seconds("s").alias("t"), "s")
    r = df.select(asctime("t"), long_caption("t"), epoch_text(F.lit(1773142167.65))).first()
    assert r[0] == "Sun Mar  1 04:12:00 2026"
    assert r[1] == "Sunday 01 March 2026 04:12:00AM"
    assert r[2] == "1773142167.650"


def test_registration_order_with_unknown_times(spark):
    rows = [("b2", "2026-03-01T00:00:01"), ("a1", "2026-03-01T00:00:01"), ("zz", None),
            ("ab", None), ("c3", "2026-02-28T23:59:59"), ("a", None)]
    e = spark.createDataFrame([(i, "cam", "Red Light Crossing", 1.0, d, 1, "x", None)
                               for i, d in rows], SCHEMAS["violation_events"])
    cars = spark.createDataFrame([(7, None, None, None, None, None, 0, None)], SCHEMAS["cars"])
    got = [r.event_id for r in reg.register_detections(e, cars).orderBy("car_id").collect()]
    assert got == ["c3", "a1", "b2", "a", "ab", "zz"]
    ids = [r.car_id for r in reg.register_detections(e, cars).orderBy("car_id").collect()]
    assert ids == [8, 9, 10, 11, 12, 13]


def test_fines_are_plain_decimals(spark):
    cases = {12345678.5: "12345678.5", 0.0005: "0.0005", 1000.0: "1000.0", 750.5: "750.5", None: "None",
             0.00012345678901234567: "0.00012345678901234567", 1e-20: "0.00000000000000000001", -2.5e-5: "-0.000025",
             1e22: "10000000000000000000000.0", 1.25e8: "125000000.0", 123456789.125: "123456789.125", 0.0: "0.0"}
    rows = spark.createDataFrame([(f,) for f in cases], "fine double").select("fine", fine_text("fine").alias("t"))
    assert {r.fine: r.t for r in rows.collect()} == cases


def test_long_and_padded_ids_are_numbers(spark):
    cases = {" 9223372036854775807 ": 9223372036854775807, "0000000000000000000077777": 77777,
             "9223372036854775808": None, "1x": None}
    rows = spark.createDataFrame([(c,) for c in cases], "c string").select("c", parse_int("c").alias("n"))
    assert {r.c: r.n for r in rows.collect()} == cases


def test_notice_without_time_or_with_markup_as_snapshot(spark):
    # The snapshot is made up to look like injected markup.
    row = ("e1", "cam", "Wrong Direction", None, None, 3, '"/><script>x</script>', None)
    html = penalty_notices(spark.createDataFrame([row], SCHEMAS["violation_events"])).first().html
    assert "nul" not in html and "<script>" not in html and "No snapshot" in html


def test_request_report_counts_rejected_rows(spark):
    report = {r.table: r.rejected for r in registry_jobs.registry_request_apply(spark, data_dir("sf0.01")).collect()}
    assert (report["cars"], report["violations"]) == (2, 6)


def test_notice_sizes(spark):
    rows = [(str(size), "cam", "Wrong Direction", 1.0, None, size, None, None) for size in (0, 1536, None)]
    html = {r.event_id: r.html for r in penalty_notices(spark.createDataFrame(rows, SCHEMAS["violation_events"])).collect()}
    assert "<td>0.0 KB</td>" in html["0"] and "<td>1.5 KB</td>" in html["1536"] and "KB" not in html["None"]


def test_every_ticket_has_a_file(spark, tmp_path):
    tickets = registry_jobs.text_ticket_export(spark, data_dir("sf0.001"), str(tmp_path)).collect()
    files = [(int(p.parent.name), p.read_text()) for p in tmp_path.glob("tickets/*/*.txt")]
    assert files and sorted(files) == sorted((r.car_id, r.ticket) for r in tickets)


def test_all_registry_tables_are_loaded(spark, tmp_path):
    registry_jobs.registry_load_validate(spark, data_dir("sf0.001"), str(tmp_path))
    rows = {r.table: r.rows for r in spark.read.parquet(f"{tmp_path}/loaded").collect()}
    assert set(rows) == {"camera", "camera_group", "cars", "rules", "violations"} and rows["camera_group"] == 8
