"""Intermediate tables written to the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from roadlens.session import new_run_dir

_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a Parquet table in a new folder under the shared work root.

    Later steps then read one result, also after an executor is lost, and Spark
    knows its size when it picks a join.
    """
    path = new_run_dir(df.sparkSession, job)
    if (made := _made.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, job: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The result of ``build``, written; the tables that it wrote on the way are deleted."""
    made: list[str] = []
    token = _made.set(made)
    try:
        result = build()
        _made.reset(token)
        token = None
        return written(result, job)
    finally:
        if token is not None:
            _made.reset(token)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
