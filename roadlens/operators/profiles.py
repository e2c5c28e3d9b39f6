"""Camera profiles: per-camera detector kind and thresholds.

Profiles are a dimension table with one row per camera. Joins to it are left
to Spark's planner, which broadcasts it while its size estimate is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join
beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RED_LIGHT = "red_light"
WRONG_WAY = "wrong_way"

RED_LIGHT_COLUMNS = ["camera_id", "violation_type", "rule_id", "min_area",
                     "x_min", "x_max", "y_min", "y_max", "approach_margin"]


def of_kind(profiles: DataFrame, detector: str, columns: list[str]) -> DataFrame:
    """The profile rows of one detector kind, with the given columns."""
    return profiles.filter(F.col("detector") == detector).select(*columns)
