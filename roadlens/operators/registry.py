"""The offence registry: cameras, camera groups, cars, rules and violations.

Parquet snapshots cannot be updated in place, so every change is an operator
from the current table (plus a DataFrame of changes) to the next snapshot.
Fixed-size dimensions (camera, rules) are left to the planner's size-checked
broadcast; cars and violations grow with the data and join by shuffle, with
adaptive execution splitting the few cars that carry many violations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions import (
    asset_path, file_name, normalise_plate, parse_decimal, parse_int, parse_typed_time, seconds_to_ts,
    trim_lower, utc_date,
)
from roadlens.operators.sequence import number_rows

DETAIL_COLUMNS = ["location", "carid", "carcolor", "firstsighted", "carimage",
                  "licensenumber", "licenseimage", "numrulesbroken", "carowner",
                  "rulename", "rulefine", "time", "ruleid"]
VIOLATION_COLUMNS = ["camera", "car", "rule", "time", "cleared"]
CAR_COLUMNS = ["id", "color", "first_sighted", "license_image", "license_number",
               "car_image", "num_rules_broken", "owner"]
CAMERA_COLUMNS = ["id", "location", "coordinate_x", "coordinate_y", "feed", "cam_group"]
RULE_COLUMNS = ["id", "name", "fine"]


@dataclass(frozen=True)
class Registry:
    """The five registry tables."""
    camera: DataFrame
    camera_group: DataFrame
    cars: DataFrame
    rules: DataFrame
    violations: DataFrame


# ----------------------------------------------------------------------------
# Reads


def violation_details(violations: DataFrame, cars: DataFrame, rules: DataFrame,
                      camera: DataFrame) -> DataFrame:
    """Violations inner-joined to camera, car and rule; rows lacking any drop out."""
    cam = camera.select(F.col("id").alias("camera"), "location")
    car = cars.select(F.col("id").alias("car"), F.col("color").alias("carcolor"),
                      F.col("first_sighted").alias("firstsighted"),
                      asset_path("car_images", "car_image").alias("carimage"),
                      F.col("license_number").alias("licensenumber"),
                      asset_path("license_images", "license_image").alias("licenseimage"),
                      F.col("num_rules_broken").alias("numrulesbroken"),
                      F.col("owner").alias("carowner"))
    rule = rules.select(F.col("id").alias("rule"), F.col("name").alias("rulename"),
                        F.col("fine").alias("rulefine"))
    return (violations.select("camera", "car", "rule", "time")
            .join(cam, "camera").join(rule, "rule").join(car, "car")
            .select("location", F.col("car").alias("carid"), "carcolor", "firstsighted",
                    "carimage", "licensenumber", "licenseimage", "numrulesbroken",
                    "carowner", "rulename", "rulefine", "time", F.col("rule").alias("ruleid")))


def search_violations(violations: DataFrame, cars: DataFrame, rules: DataFrame,
                      camera: DataFrame, camera_id: str | None = None,
                      color: str | None = None, plate: str | None = None,
                      time_from=None, time_to=None) -> DataFrame:
    """The detail view with optional exact filters; cleared rows included.

    Filters are Column expressions on the inputs (never SQL text), so Catalyst
    pushes the camera and time bounds into the violations scan and the colour
    and plate tests into the cars scan.
    """
    v = violations
    if camera_id is not None:
        v = v.filter(F.col("camera") == F.lit(camera_id))
    if time_from is not None:
        v = v.filter(F.col("time") >= F.lit(time_from).cast("timestamp"))
    if time_to is not None:
        v = v.filter(F.col("time") <= F.lit(time_to).cast("timestamp"))
    c = cars
    if color is not None:
        c = c.filter(F.col("color") == F.lit(color))
    if plate is not None:
        c = c.filter(F.col("license_number").contains(F.lit(plate)))
    return violation_details(v, c, rules, camera)


def is_cleared() -> Column:
    return F.coalesce(F.col("cleared"), F.lit(False))


def open_violations(violations: DataFrame, cars: DataFrame, rules: DataFrame,
                    camera: DataFrame, camera_id: str | None = None) -> DataFrame:
    """Details of violations not cleared (null counts as open)."""
    v = violations.filter(~is_cleared())
    if camera_id is not None:
        v = v.filter(F.col("camera") == F.lit(camera_id))
    return violation_details(v, cars, rules, camera)


def archived_violations(violations: DataFrame, cars: DataFrame, rules: DataFrame,
                        camera: DataFrame) -> DataFrame:
    """Details of cleared violations of all cameras."""
    return violation_details(violations.filter(F.col("cleared")), cars, rules, camera)


def camera_summary(camera: DataFrame, violations: DataFrame) -> DataFrame:
    """Every camera with its location, feed and violation count (cleared too)."""
    counts = violations.groupBy(F.col("camera").alias("id")).agg(
        F.count(F.lit(1)).alias("violation_count"))
    return (camera.select("id", "location", "feed").join(counts, "id", "left")
            .withColumn("violation_count", F.coalesce("violation_count", F.lit(0)).cast("bigint")))


def list_cameras(camera: DataFrame, group: str | None = None) -> DataFrame:
    c = camera if group is None else camera.filter(F.col("cam_group") == F.lit(group))
    return c.select("id", "location", "feed")


def list_camera_groups(camera_group: DataFrame) -> DataFrame:
    return camera_group.select("name")


def car_colors(cars: DataFrame) -> DataFrame:
    return cars.select("color").distinct()


def max_car_id(cars: DataFrame) -> DataFrame:
    """The largest car id, or 1 for an empty table."""
    return cars.agg(F.coalesce(F.max("id"), F.lit(1)).cast("bigint").alias("max_id"))


def plate_prefix_lookup(cars: DataFrame, prefix: str = "") -> DataFrame:
    """Licence numbers starting with ``prefix`` (exact), one row per car."""
    return (cars.filter(F.col("license_number").startswith(F.lit(prefix)))
            .select("license_number"))


def repeat_offenders(violations: DataFrame, cars: DataFrame, k: int = 10) -> DataFrame:
    """The k registered cars with the most violations, ties by id.

    Counting is a partial-then-final aggregate; the ranking is a top-k
    (TakeOrderedAndProject), so only k rows ever meet in one task.
    """
    counts = violations.groupBy(F.col("car").alias("car_id")).agg(
        F.count(F.lit(1)).alias("violation_count"))
    ranked = (counts.join(cars.select(F.col("id").alias("car_id"), "license_number", "owner"),
                          "car_id")
              .orderBy(F.desc("violation_count"), F.asc("car_id")).limit(k))
    rank = F.row_number().over(Window.orderBy(F.desc("violation_count"), F.asc("car_id")))
    return ranked.select(rank.alias("rank"), "car_id", "license_number", "owner",
                         "violation_count")


def fines_by_camera_group(violations: DataFrame, camera: DataFrame,
                          rules: DataFrame) -> DataFrame:
    """Open violations and their total fine per camera group."""
    open_v = violations.filter(~is_cleared()).select("camera", "rule")
    return (open_v.join(camera.select(F.col("id").alias("camera"), "cam_group"), "camera")
            .join(rules.select(F.col("id").alias("rule"), "fine"), "rule")
            .groupBy("cam_group")
            .agg(F.count(F.lit(1)).alias("open_count"),
                 F.coalesce(F.sum("fine"), F.lit(0.0)).alias("fine_total")))


def car_fine_statements(violations: DataFrame, cars: DataFrame, rules: DataFrame,
                        camera: DataFrame) -> DataFrame:
    """One statement per registered car of its open violations and their fines.

    ``items`` lists the violations by time, then rule, location and fine, nulls
    last. Violations are grouped by car before the cars are joined, so a car
    with very many of them meets its details once.
    """
    order = ["time", "rule", "location", "fine"]
    cam = camera.select(F.col("id").alias("camera"), "location")
    rule = rules.select(F.col("id").alias("_rule"), F.col("name").alias("rule"), "fine")
    item = F.struct(*[c for name in order for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])
    bills = (violations.filter(~is_cleared()).select("camera", "car", F.col("rule").alias("_rule"), "time")
             .join(cam, "camera").join(rule, "_rule").groupBy(F.col("car").alias("id"))
             .agg(F.count(F.lit(1)).alias("open_count"),
                  F.coalesce(F.sum("fine"), F.lit(0.0)).alias("fine_total"),
                  F.sort_array(F.collect_list(item)).alias("_items")))
    items = F.transform("_items", lambda i: F.struct(
        *[i[name].alias(name) for name in ("time", "location", "rule", "fine")]))
    return (cars.select("id", "license_number", "owner").join(bills, "id")
            .select(F.col("id").alias("car_id"), "license_number", "owner", "open_count", "fine_total",
                    items.alias("items")))


def refresh_car_history(cars: DataFrame, violations: DataFrame) -> DataFrame:
    """Cars with their number of logged violations and, where none is stored,
    the camera that first sighted them (smallest on a tie)."""
    seen = F.when(F.col("time").isNotNull() & F.col("camera").isNotNull(), F.struct("time", "camera"))
    history = violations.groupBy(F.col("car").alias("id")).agg(
        F.count(F.lit(1)).alias("_broken"), F.min(seen).alias("_first"))
    stored = F.when(F.col("first_sighted") != "", F.col("first_sighted"))
    return (cars.join(history, "id", "left")
            .withColumn("first_sighted", F.coalesce(stored, F.col("_first.camera")))
            .withColumn("num_rules_broken", F.coalesce("_broken", F.lit(0)).cast("bigint"))
            .select(*CAR_COLUMNS))


def daily_violation_counts(violations: DataFrame) -> DataFrame:
    """Violations per camera, UTC day and rule; rows without a time left out."""
    return (violations.filter(F.col("time").isNotNull())
            .groupBy("camera", utc_date("time").alias("day"), "rule")
            .agg(F.count(F.lit(1)).alias("violation_count")))


# ----------------------------------------------------------------------------
# Integrity


def drop_orphans(violations: DataFrame, camera: DataFrame, cars: DataFrame,
                 rules: DataFrame) -> DataFrame:
    """Cascade deletions: keep violations whose camera, car and rule all exist."""
    return (violations
            .join(camera.select(F.col("id").alias("camera")), "camera", "left_semi")
            .join(cars.select(F.col("id").alias("car")), "car", "left_semi")
            .join(rules.select(F.col("id").alias("rule")), "rule", "left_semi")
            .select(*VIOLATION_COLUMNS))


def rekey_violations(violations: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Cascade a re-keyed camera, car or rule into the violation log.

    ``mapping`` has columns ``old`` and ``new``; violations whose ``column``
    equals an ``old`` value take the ``new`` one, others keep theirs. The
    mapping is de-duplicated on ``old`` (one new key per old key).
    """
    m = (mapping.select(F.col("old").alias(column), F.col("new").alias("_new"))
         .dropDuplicates([column]))
    return (violations.join(m, column, "left")
            .withColumn(column, F.coalesce(F.col("_new"), F.col(column)))
            .select(*VIOLATION_COLUMNS))


def validate_violations(violations: DataFrame, camera: DataFrame, cars: DataFrame,
                        rules: DataFrame) -> DataFrame:
    """Distinct violation rows with the first failed check as ``reason``.

    Checks, in order: 'null_key' (car, rule or time null), 'conflict' (another
    distinct row has the same car, rule and time), 'unknown_camera',
    'unknown_car', 'unknown_rule'. Accepted rows have a null reason.
    """
    d = violations.dropDuplicates()
    null_key = F.col("car").isNull() | F.col("rule").isNull() | F.col("time").isNull()
    # Rows with a missing key part fail first anyway; spreading them by a hash
    # of the row keeps many of them from sharing one window group.
    spread = F.when(null_key, F.xxhash64(*VIOLATION_COLUMNS))
    same_key = Window.partitionBy("car", "rule", "time", spread)
    d = d.withColumn("_dupes", F.count(F.lit(1)).over(same_key))
    d = (d.join(camera.select(F.col("id").alias("camera"), F.lit(True).alias("_cam")),
                "camera", "left")
         .join(cars.select(F.col("id").alias("car"), F.lit(True).alias("_car")), "car", "left")
         .join(rules.select(F.col("id").alias("rule"), F.lit(True).alias("_rule")),
               "rule", "left"))
    reason = (F.when(F.col("car").isNull() | F.col("rule").isNull() | F.col("time").isNull(),
                     F.lit("null_key"))
              .when(F.col("_dupes") > 1, F.lit("conflict"))
              .when(F.col("_cam").isNull(), F.lit("unknown_camera"))
              .when(F.col("_car").isNull(), F.lit("unknown_car"))
              .when(F.col("_rule").isNull(), F.lit("unknown_rule")))
    return d.select(*VIOLATION_COLUMNS, reason.alias("reason"))


# ----------------------------------------------------------------------------
# Changes


def reset_violations(violations: DataFrame) -> DataFrame:
    """The next violations snapshot after an explicit reset: no rows."""
    return violations.select(*VIOLATION_COLUMNS).limit(0)


def reset_cars(cars: DataFrame) -> DataFrame:
    return cars.select(*CAR_COLUMNS).limit(0)


def clear_all(violations: DataFrame) -> DataFrame:
    """Every violation of every camera marked cleared."""
    return violations.select("camera", "car", "rule", "time", F.lit(True).alias("cleared"))


def requests_of(requests: DataFrame, kind: str) -> DataFrame:
    """Form submissions of one kind (trimmed, case-insensitive)."""
    return requests.filter(trim_lower("kind") == F.lit(kind))


def clear_violations(violations: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Soft-delete the violations named by clear requests.

    Returns the next snapshot (a row matching a key by car, rule and time
    becomes cleared, others keep their flag) and a one-row report of how many
    rows matched.
    """
    keys = (requests_of(requests, "clear_violation")
            .select(parse_int("violation.car").alias("car"),
                    parse_int("violation.rule").alias("rule"),
                    parse_typed_time("violation.time").alias("time"))
            .dropna().distinct().withColumn("_hit", F.lit(True)))
    marked = violations.join(keys, ["car", "rule", "time"], "left").withColumn(
        "_hit", F.coalesce("_hit", F.lit(False)))
    snapshot = marked.select("camera", "car", "rule", "time",
                             F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("cleared"))
                             .alias("cleared"))
    report = marked.agg(F.count_if(F.col("_hit")).alias("matched"))
    return snapshot, report


def _request_order() -> list[Column]:
    return [F.col("submitted_at"), F.col("request_id")]


def _first_claim(df: DataFrame, key: list[str], ok: Column, exists_col: str) -> DataFrame:
    """Reason per request: 'invalid' when not ``ok``, 'exists' when the key is
    already in the table, 'duplicate' when an earlier valid request took it."""
    valid = df.filter(ok)
    first = Window.partitionBy(*key).orderBy(*_request_order())
    ranked = valid.withColumn("_rn", F.row_number().over(first))
    reason = (F.when(F.col(exists_col), F.lit("exists"))
              .when(F.col("_rn") > 1, F.lit("duplicate")))
    checked = ranked.withColumn("reason", reason).drop("_rn")
    invalid = df.filter(~F.coalesce(ok, F.lit(False))).withColumn("reason", F.lit("invalid"))
    return checked.unionByName(invalid)


def add_cars(cars: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply add-car submissions; returns (next cars snapshot, rejected requests)."""
    r = requests_of(requests, "add_car").select(
        "request_id", "submitted_at", "car",
        F.when(F.trim("car.id").rlike("^[0-9]+$"), F.trim("car.id").try_cast("bigint"))
        .alias("_id"))
    existing = cars.select(F.col("id").alias("_id"), F.lit(True).alias("_exists"))
    r = r.join(existing, "_id", "left").withColumn("_exists", F.coalesce("_exists", F.lit(False)))
    checked = _first_claim(r, ["_id"], F.col("_id").isNotNull(), "_exists")
    blank = F.lit("")
    accepted = checked.filter(F.col("reason").isNull()).select(
        F.col("_id").alias("id"),
        F.coalesce("car.color", blank).alias("color"),
        F.lit(None).cast("string").alias("first_sighted"),
        F.coalesce(file_name("car.license_image"), blank).alias("license_image"),
        F.coalesce("car.license_number", blank).alias("license_number"),
        F.coalesce(file_name("car.car_image"), blank).alias("car_image"),
        F.lit(0).cast("bigint").alias("num_rules_broken"),
        F.coalesce("car.owner", blank).alias("owner"))
    rejected = checked.filter(F.col("reason").isNotNull()).select(
        "request_id", "submitted_at", F.lit("add_car").alias("kind"), "reason")
    return cars.select(*CAR_COLUMNS).unionByName(accepted), rejected


def add_violations(violations: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply add-violation submissions; typed times are parsed, references unchecked."""
    r = requests_of(requests, "add_violation").select(
        "request_id", "submitted_at", F.col("violation.camera").alias("camera"),
        parse_int("violation.car").alias("car"), parse_int("violation.rule").alias("rule"),
        parse_typed_time("violation.time").alias("time"))
    key = ["car", "rule", "time"]
    existing = (violations.select(*key).join(r.select(*key), key, "left_semi").distinct()
                .withColumn("_exists", F.lit(True)))
    r = (r.join(existing, key, "left")
         .withColumn("_exists", F.coalesce("_exists", F.lit(False))))
    ok = F.col("car").isNotNull() & F.col("rule").isNotNull() & F.col("time").isNotNull()
    checked = _first_claim(r, ["car", "rule", "time"], ok, "_exists")
    accepted = checked.filter(F.col("reason").isNull()).select(
        "camera", "car", "rule", "time", F.lit(False).alias("cleared"))
    rejected = checked.filter(F.col("reason").isNotNull()).select(
        "request_id", "submitted_at", F.lit("add_violation").alias("kind"), "reason")
    return violations.select(*VIOLATION_COLUMNS).unionByName(accepted), rejected


def add_rules(rules: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply add-rule submissions: unique exact names, auto-increment ids in
    submission order, fines parsed as plain decimals."""
    r = requests_of(requests, "add_rule").select(
        "request_id", "submitted_at", F.col("rule.name").alias("name"),
        parse_decimal("rule.fine").alias("fine"))
    existing = rules.select("name", F.lit(True).alias("_exists"))
    r = r.join(existing, "name", "left").withColumn("_exists", F.coalesce("_exists", F.lit(False)))
    checked = _first_claim(r, ["name"], F.col("name").isNotNull(), "_exists")
    accepted = number_rows(
        checked.filter(F.col("reason").isNull()), order=_request_order(),
        block=utc_date("submitted_at"), name="_seq")
    # The largest existing id, as a scalar subquery: computed once, no join.
    base = rules.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    new_rules = accepted.select((base + F.col("_seq")).cast("bigint").alias("id"), "name", "fine")
    rejected = checked.filter(F.col("reason").isNotNull()).select(
        "request_id", "submitted_at", F.lit("add_rule").alias("kind"), "reason")
    return rules.select(*RULE_COLUMNS).unionByName(new_rules), rejected


def add_cameras(camera: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply add-camera submissions; coordinates parsed, feed cut to its file name."""
    r = requests_of(requests, "add_camera").select(
        "request_id", "submitted_at", "camera", F.col("camera.id").alias("_id"))
    existing = camera.select(F.col("id").alias("_id"), F.lit(True).alias("_exists"))
    r = r.join(existing, "_id", "left").withColumn("_exists", F.coalesce("_exists", F.lit(False)))
    checked = _first_claim(r, ["_id"], F.col("_id").isNotNull(), "_exists")
    accepted = checked.filter(F.col("reason").isNull()).select(
        F.col("_id").alias("id"), F.col("camera.location").alias("location"),
        parse_decimal("camera.x").alias("coordinate_x"),
        parse_decimal("camera.y").alias("coordinate_y"),
        file_name("camera.feed").alias("feed"), F.col("camera.group").alias("cam_group"))
    rejected = checked.filter(F.col("reason").isNotNull()).select(
        "request_id", "submitted_at", F.lit("add_camera").alias("kind"), "reason")
    return camera.select(*CAMERA_COLUMNS).unionByName(accepted), rejected


# ----------------------------------------------------------------------------
# Detections into the registry


def register_detections(events: DataFrame, cars: DataFrame) -> DataFrame:
    """Each stored event becomes a new car and one open violation.

    Events (replays included) take consecutive car ids in order of detected_at
    (read as UTC; unknown times last) then _id, starting after the largest
    car id (the first id is 2 for an empty registry). The numbering runs per
    minute and adds the counts of earlier minutes, never in a single task.
    """
    from roadlens.functions import iso_utc
    dt = iso_utc("detected_at")
    e = events.select("_id", "camera_id", "violation_type", "timestamp", "license_plate",
                      dt.alias("_dt"))
    minute = F.floor(F.unix_micros("_dt") / F.lit(60_000_000)).cast("bigint")
    # Events without a time come last, in _id order; they are blocked by the
    # first two characters of _id so that they too spread over many tasks.
    by_id = (F.lit(1 << 60) + F.ascii(F.substring("_id", 1, 1)) * F.lit(1 << 21)
             + F.ascii(F.substring("_id", 2, 1)))
    block = F.when(F.col("_dt").isNotNull(), minute).otherwise(by_id)
    numbered = number_rows(e, order=[F.col("_dt").asc_nulls_last(), F.col("_id")],
                           block=block, name="_seq")
    base = cars.agg(F.coalesce(F.max("id"), F.lit(1))).scalar()
    car_id = (base + F.col("_seq")).cast("bigint")
    return (numbered
            .select(F.col("_id").alias("event_id"), car_id.alias("car_id"),
                    F.concat(F.lit("car_"), car_id.cast("string"), F.lit(".png")).alias("car_image"),
                    F.coalesce("license_plate", F.lit("")).alias("license_number"),
                    F.col("camera_id").alias("camera"),
                    F.when(F.col("violation_type") == "Wrong Direction", F.lit(3))
                    .otherwise(F.lit(1)).cast("bigint").alias("rule"),
                    seconds_to_ts("timestamp").alias("time"),
                    F.lit(False).alias("cleared")))


def charge_events(events: DataFrame, cars: DataFrame, violations: DataFrame) -> DataFrame:
    """What becomes of each event when it is logged against the car it shows.

    ``events`` has one row per detection, with its ``plate`` normalised and null
    when unknown. ``outcome`` is 'charged', or the first reason why not:
    'no_plate', 'unknown_car', 'ambiguous' (several cars carry the plate),
    'no_time' or 'logged' (the log, or an event with a smaller id, has the same
    car, rule and time).
    """
    owners = (cars.select("id", normalise_plate("license_number").alias("plate")).filter("plate != ''")
              .groupBy("plate").agg(F.count(F.lit(1)).alias("_cars"), F.min("id").alias("_car")))
    rule = F.when(F.col("violation_type") == "Wrong Direction", F.lit(3)).otherwise(F.lit(1))
    shown = events.join(owners, "plate", "left").select(
        "_id", "camera_id", "plate", F.when(F.col("_cars") == 1, F.col("_car")).alias("car_id"),
        rule.cast("bigint").alias("rule"), seconds_to_ts("timestamp").alias("time"), "_cars")
    log = violations.select(F.col("car").alias("car_id"), "rule", "time").dropna().distinct()
    claim = ["car_id", "rule", "time"]
    # Events that claim nothing are spread by their own id.
    alone = F.when(F.col("car_id").isNull() | F.col("time").isNull(), F.col("_id"))
    turn = F.row_number().over(Window.partitionBy(*claim, alone).orderBy("_id"))
    outcome = (F.when(F.col("plate").isNull(), "no_plate").when(F.col("_cars").isNull(), "unknown_car")
               .when(F.col("_cars") > 1, "ambiguous").when(F.col("time").isNull(), "no_time")
               .when(F.col("_logged").isNotNull() | (F.col("_turn") > 1), "logged").otherwise("charged"))
    return (shown.join(log.withColumn("_logged", F.lit(True)), claim, "left").withColumn("_turn", turn)
            .select("_id", "camera_id", "plate", "car_id", "rule", "time", outcome.alias("outcome")))


def registered_cars(registered: DataFrame) -> DataFrame:
    """The new cars rows of registered detections."""
    blank = F.lit("")
    return registered.select(F.col("car_id").alias("id"), blank.alias("color"),
                             F.lit(None).cast("string").alias("first_sighted"),
                             blank.alias("license_image"), "license_number", "car_image",
                             F.lit(0).cast("bigint").alias("num_rules_broken"),
                             blank.alias("owner"))


def registered_violations(registered: DataFrame) -> DataFrame:
    return registered.select(F.col("camera"), F.col("car_id").alias("car"), "rule", "time",
                             "cleared")


# ----------------------------------------------------------------------------
# All form submissions in order


def apply_requests(registry: Registry, requests: DataFrame) -> tuple[Registry, DataFrame]:
    """Apply every add and clear submission in (submitted_at, request_id) order.

    Adds of cars, rules and cameras do not interact. Violations interact with
    clears: a clear affects only rows that exist when it is submitted. So each
    violation carries the position of the request that added it (existing rows
    come first) and is cleared when a clear-all, or a clear naming its key,
    comes after that position. Returns the next registry and the rejected
    requests.
    """
    cars, rej_cars = add_cars(registry.cars, requests)
    rules, rej_rules = add_rules(registry.rules, requests)
    camera, rej_cams = add_cameras(registry.camera, requests)

    pos = F.struct(F.col("submitted_at"), F.col("request_id"))
    adds = requests_of(requests, "add_violation").select(
        "request_id", "submitted_at", F.col("violation.camera").alias("camera"),
        parse_int("violation.car").alias("car"), parse_int("violation.rule").alias("rule"),
        parse_typed_time("violation.time").alias("time"))
    existing = (registry.violations.select("car", "rule", "time").dropna().distinct()
                .withColumn("_exists", F.lit(True)))
    adds = (adds.join(existing, ["car", "rule", "time"], "left")
            .withColumn("_exists", F.coalesce("_exists", F.lit(False))))
    ok = F.col("car").isNotNull() & F.col("rule").isNotNull() & F.col("time").isNotNull()
    checked = _first_claim(adds, ["car", "rule", "time"], ok, "_exists")
    rej_viol = checked.filter(F.col("reason").isNotNull()).select(
        "request_id", "submitted_at", F.lit("add_violation").alias("kind"), "reason")
    new_rows = checked.filter(F.col("reason").isNull()).select(
        "camera", "car", "rule", "time", F.lit(False).alias("cleared"), pos.alias("_added"))
    old_rows = registry.violations.select(*VIOLATION_COLUMNS, F.lit(None).cast(
        "struct<submitted_at:timestamp,request_id:bigint>").alias("_added"))
    rows = old_rows.unionByName(new_rows)

    # The position of the last clear-all request, as a scalar subquery.
    last_all = requests_of(requests, "clear_all").agg(F.max(pos)).scalar()
    clears = (requests_of(requests, "clear_violation")
              .select(parse_int("violation.car").alias("car"),
                      parse_int("violation.rule").alias("rule"),
                      parse_typed_time("violation.time").alias("time"), pos.alias("_p"))
              .dropna(subset=["car", "rule", "time"])
              .groupBy("car", "rule", "time").agg(F.max("_p").alias("_last_clear")))
    after = (lambda c: F.col(c).isNotNull()
             & (F.col("_added").isNull() | (F.col(c) > F.col("_added"))))
    rows = (rows.withColumn("_all", last_all)
            .join(clears, ["car", "rule", "time"], "left"))
    cleared = F.when(after("_all") | after("_last_clear"), F.lit(True)).otherwise(F.col("cleared"))
    violations = rows.select("camera", "car", "rule", "time", cleared.alias("cleared"))
    rejected = rej_cars.unionByName(rej_rules).unionByName(rej_cams).unionByName(rej_viol)
    return Registry(camera, registry.camera_group, cars, rules, violations), rejected
