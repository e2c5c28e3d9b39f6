"""Table readers with declared schemas.

Every relation is read with an explicit schema so that nothing is inferred
from the files, missing fields come back as nulls, and Parquet can push
filters and prune columns before a byte is decoded.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    # Registry (desktop database export).
    "camera": "id string, location string, coordinate_x double, coordinate_y double, "
              "feed string, cam_group string",
    "camera_group": "name string",
    "rules": "id bigint, name string, fine double",
    "cars": "id bigint, color string, first_sighted string, license_image string, "
            "license_number string, car_image string, num_rules_broken bigint, owner string",
    "violations": "camera string, car bigint, rule bigint, time timestamp, cleared boolean",
    "registry_requests": (
        "request_id bigint, submitted_at timestamp, kind string, "
        "car struct<id:string,color:string,license_number:string,license_image:string,"
        "car_image:string,owner:string>, "
        "violation struct<camera:string,car:string,rule:string,time:string>, "
        "rule struct<name:string,fine:string>, "
        "camera struct<id:string,location:string,x:string,y:string,group:string,feed:string>"),
    # Detector settings, one row per camera.
    "camera_profiles": (
        "camera_id string, detector string, violation_type string, rule_id bigint, "
        "frame_width int, frame_height int, x_min int, x_max int, y_min int, y_max int, "
        "approach_margin int, threshold int, dynamic boolean, min_area double, "
        "max_area double, max_age int, line_up int, line_down int, up_limit int, "
        "down_limit int"),
    # Streams and detector output.
    "frame_messages": "key binary, value binary, topic string, partition int, offset bigint, "
                      "timestamp timestamp",
    "detections": "camera_id string, frame_no bigint, ts timestamp, light string, blob_no int, "
                  "x int, y int, w int, h int, area double, cx int, cy int, "
                  "received_at timestamp",
    "signal_changes": "camera_id string, ts timestamp, action string, source string",
    "violation_events": "_id string, camera_id string, violation_type string, "
                        "timestamp double, detected_at string, snapshot_size bigint, "
                        "car_snapshot_base64 string, license_plate string",
    "plate_readings": "event_id string, seq int, text string, confidence double, "
                      "bbox array<int>",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in the folder ``root`` (local path or URI)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_rows(spark: SparkSession, path: str, schema: str | StructType, base: str | None = None) -> DataFrame:
    """The Parquet rows at ``path``; none while nothing is there.

    With ``base``, the folder of a partitioned table, ``path`` may name some of its
    partitions, also by a pattern.
    """
    reader = spark.read.schema(schema)
    try:
        return (reader.option("basePath", base) if base else reader).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


REGISTRY_TABLES = ["camera", "camera_group", "cars", "rules", "violations"]


def read_registry_jdbc(spark: SparkSession, url: str, properties: dict | None = None,
                       partitions: int = 1) -> dict[str, DataFrame]:
    """The registry tables from a relational database, cast to the declared
    schemas. ``partitions`` > 1 splits the violations read on ``car``."""
    from pyspark.sql import functions as F
    props = properties or {}
    out = {}
    for name in REGISTRY_TABLES:
        if name == "violations" and partitions > 1:
            bounds = (spark.read.jdbc(url, f"(SELECT MIN(car) lo, MAX(car) hi FROM {name}) b",
                                      properties=props).first())
            df = spark.read.jdbc(url, name, column="car", lowerBound=bounds["lo"] or 0,
                                 upperBound=(bounds["hi"] or 0) + 1, numPartitions=partitions,
                                 properties=props)
        else:
            df = spark.read.jdbc(url, name, properties=props)
        fields = [f.split(" ", 1) for f in SCHEMAS[name].split(", ")]
        out[name] = df.select(*[F.col(c).cast(t).alias(c) for c, t in fields])
    return out
