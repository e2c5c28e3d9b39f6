"""Jobs over the offence registry: searches, logs, summaries and changes.

Change jobs write the next snapshot of the tables they touch to a fresh folder
(never over a snapshot that may be being read) and return it, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions import normalise_plate
from roadlens.operators import registry as reg
from roadlens.operators import plates
from roadlens.operators.events import EVENT_COLUMNS, kept_copies
from roadlens.operators.reports import text_tickets
from roadlens.plans.common import Tables, output_dir, write_files
from roadlens.sources.tables import REGISTRY_TABLES, SCHEMAS


def _write(df: DataFrame, path: str, schema: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def violation_search(spark: SparkSession, root: str, camera: str | None = None,
                     color: str | None = None, plate: str | None = None,
                     time_from=None, time_to=None) -> DataFrame:
    """Search the violation details; every filter optional, cleared rows included."""
    t = Tables(spark, root)
    return reg.search_violations(t.violations, t.cars, t.rules, t.camera, camera, color,
                                 plate, time_from, time_to)


def open_violation_log(spark: SparkSession, root: str, camera: str | None = None) -> DataFrame:
    """Open violations with car, rule and camera details."""
    t = Tables(spark, root)
    return reg.open_violations(t.violations, t.cars, t.rules, t.camera, camera)


def archived_violation_log(spark: SparkSession, root: str) -> DataFrame:
    """Cleared violations of all cameras with details."""
    t = Tables(spark, root)
    return reg.archived_violations(t.violations, t.cars, t.rules, t.camera)


def camera_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reg.camera_summary(t.camera, t.violations)


def list_cameras(spark: SparkSession, root: str, group: str | None = None) -> DataFrame:
    return reg.list_cameras(Tables(spark, root).camera, group)


def list_camera_groups(spark: SparkSession, root: str) -> DataFrame:
    return reg.list_camera_groups(Tables(spark, root).camera_group)


def car_colors(spark: SparkSession, root: str) -> DataFrame:
    return reg.car_colors(Tables(spark, root).cars)


def max_car_id(spark: SparkSession, root: str) -> DataFrame:
    return reg.max_car_id(Tables(spark, root).cars)


def plate_prefix_lookup(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    return reg.plate_prefix_lookup(Tables(spark, root).cars, prefix)


def repeat_offenders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    t = Tables(spark, root)
    return reg.repeat_offenders(t.violations, t.cars, k)


def fines_by_camera_group(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reg.fines_by_camera_group(t.violations, t.camera, t.rules)


def car_fine_statement(spark: SparkSession, root: str) -> DataFrame:
    """What each car's owner owes for its open violations, item by item."""
    t = Tables(spark, root)
    return reg.car_fine_statements(t.violations, t.cars, t.rules, t.camera)


def refresh_car_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fill in the cars' violation counts and first sightings; write the next cars snapshot."""
    t = Tables(spark, root)
    out = out or output_dir(spark, "refresh_car_history")
    return _write(reg.refresh_car_history(t.cars, t.violations), f"{out}/cars", SCHEMAS["cars"])


def daily_violation_counts(spark: SparkSession, root: str) -> DataFrame:
    return reg.daily_violation_counts(Tables(spark, root).violations)


def orphan_violation_cascade(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Remove violations whose camera, car or rule no longer exists; write the
    next violations snapshot."""
    t = Tables(spark, root)
    nxt = reg.drop_orphans(t.violations, t.camera, t.cars, t.rules)
    out = out or output_dir(spark, "orphan_violation_cascade")
    return _write(nxt, f"{out}/violations", SCHEMAS["violations"])


def registry_load_validate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the five registry tables, split distinct violations into accepted and
    rejected rows (with the failed check) and store both in one pass, partitioned
    by status. ``loaded`` beside them says how many rows each table has."""
    t = Tables(spark, root)
    checked = reg.validate_violations(t.violations, t.camera, t.cars, t.rules)
    out = out or output_dir(spark, "registry_load_validate")
    counts = [getattr(t, name).agg(F.lit(name).alias("table"), F.count("*").alias("rows")) for name in REGISTRY_TABLES]
    reduce(DataFrame.union, counts).write.mode("overwrite").parquet(f"{out}/loaded")
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    checked.withColumn("status", status).write.mode("overwrite") \
        .partitionBy("status").parquet(f"{out}/violations")
    schema = SCHEMAS["violations"] + ", reason string, status string"
    return spark.read.schema(schema).parquet(f"{out}/violations").select(*checked.columns)


def reset_registry(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write empty cars and violations snapshots; return the violations one."""
    t = Tables(spark, root)
    out = out or output_dir(spark, "reset_registry")
    _write(reg.reset_cars(t.cars), f"{out}/cars", SCHEMAS["cars"])
    return _write(reg.reset_violations(t.violations), f"{out}/violations", SCHEMAS["violations"])


def clear_all_violations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    out = out or output_dir(spark, "clear_all_violations")
    return _write(reg.clear_all(t.violations), f"{out}/violations", SCHEMAS["violations"])


def clear_violations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Soft-delete requested violations; write the snapshot and the match count."""
    t = Tables(spark, root)
    snapshot, report = reg.clear_violations(t.violations, t.registry_requests)
    out = out or output_dir(spark, "clear_violations")
    result = _write(snapshot, f"{out}/violations", SCHEMAS["violations"])
    report.write.mode("overwrite").parquet(f"{out}/matched")
    return result


def _apply_add(spark, root, job, op, table, requests, schema, out):
    snapshot, rejected = op(table, requests)
    out = out or output_dir(spark, job)
    result = _write(snapshot, f"{out}/next", schema)
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return result


def add_cars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return _apply_add(spark, root, "add_cars", reg.add_cars, t.cars, t.registry_requests,
                      SCHEMAS["cars"], out)


def add_violations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return _apply_add(spark, root, "add_violations", reg.add_violations, t.violations,
                      t.registry_requests, SCHEMAS["violations"], out)


def add_rules(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return _apply_add(spark, root, "add_rules", reg.add_rules, t.rules, t.registry_requests,
                      SCHEMAS["rules"], out)


def add_cameras(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return _apply_add(spark, root, "add_cameras", reg.add_cameras, t.camera,
                      t.registry_requests, SCHEMAS["camera"], out)


def text_ticket_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A text ticket for every violation detail row, each written to a file of its
    own, ``<car id>/<rule id>-<time>-<number>.txt``, numbered where all else is equal."""
    t = Tables(spark, root)
    tickets = text_tickets(reg.violation_details(t.violations, t.cars, t.rules, t.camera))
    same = Window.partitionBy("car_id", "rule_id", "time").orderBy("ticket")
    time = F.coalesce(F.unix_micros("time").cast("string"), F.lit("unknown"))
    path = F.format_string("%d/%d-%s-%d.txt", "car_id", "rule_id", time, F.row_number().over(same))
    write_files(tickets.select(path.alias("path"), F.encode("ticket", "UTF-8").alias("body")),
                f"{out or output_dir(spark, 'text_tickets')}/tickets")
    return tickets


def register_detections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append one new car and one open violation per stored event; write both
    next snapshots and return the registrations."""
    t = Tables(spark, root)
    reg_rows = reg.register_detections(t.violation_events, t.cars)
    out = out or output_dir(spark, "register_detections")
    reg_rows.write.mode("overwrite").parquet(f"{out}/registered")
    registered = spark.read.parquet(f"{out}/registered")
    _write(t.cars.select(*reg.CAR_COLUMNS).unionByName(reg.registered_cars(registered)),
           f"{out}/cars", SCHEMAS["cars"])
    _write(t.violations.select(*reg.VIOLATION_COLUMNS)
           .unionByName(reg.registered_violations(registered)),
           f"{out}/violations", SCHEMAS["violations"])
    return registered


def charge_events_to_cars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Log stored events against the registered cars whose plates they show.

    Writes every detection's outcome, split into charged and other events, and
    the next violations snapshot. A second run on that snapshot charges nothing.
    """
    t = Tables(spark, root)
    out = out or output_dir(spark, "charge_events_to_cars")
    columns = [c for c in EVENT_COLUMNS if c != "car_snapshot_base64"]
    shown = plates.event_plate_enrichment(t.violation_events, t.plate_readings).select(
        "_id", F.nullif(normalise_plate("plate"), F.lit("")).alias("plate"))
    events = kept_copies(t.violation_events, columns).join(shown, "_id")
    outcomes = reg.charge_events(events, t.cars, t.violations)
    (outcomes.withColumn("charged", F.col("outcome") == "charged")
     .write.mode("overwrite").partitionBy("charged").parquet(f"{out}/outcomes"))
    stored = spark.read.schema(outcomes.schema.add("charged", "boolean")).parquet(f"{out}/outcomes")
    new = stored.filter("charged").select(F.col("camera_id").alias("camera"), F.col("car_id").alias("car"),
                                          "rule", "time", F.lit(False).alias("cleared"))
    _write(t.violations.select(*reg.VIOLATION_COLUMNS).unionByName(new), f"{out}/violations",
           SCHEMAS["violations"])
    return stored.select("_id", "plate", "car_id", "rule", "time", "outcome")


def registry_request_apply(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply all form submissions in order and write the next camera, cars,
    rules and violations snapshots; returns rows per table and rejected requests."""
    t = Tables(spark, root)
    current = reg.Registry(t.camera, t.camera_group, t.cars, t.rules, t.violations)
    nxt, rejected = reg.apply_requests(current, t.registry_requests)
    out = out or output_dir(spark, "registry_request_apply")
    summary = []
    for name in ("camera", "cars", "rules", "violations"):
        written = _write(getattr(nxt, name), f"{out}/{name}", SCHEMAS[name])
        summary.append(written.agg(F.lit(name).alias("table"),
                                   F.count(F.lit(1)).alias("rows")))
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    counts = summary[0]
    for s in summary[1:]:
        counts = counts.unionByName(s)
    rej = spark.read.parquet(f"{out}/rejected").groupBy(
        F.when(F.col("kind").endswith("_car"), "cars").when(F.col("kind").endswith("_rule"), "rules")
        .when(F.col("kind").endswith("_camera"), "camera").otherwise("violations").alias("table")) \
        .agg(F.count(F.lit(1)).alias("rejected"))
    return (counts.join(rej, "table", "left")
            .withColumn("rejected", F.coalesce("rejected", F.lit(0)).cast("bigint")))
