"""Shared plumbing for jobs: table access and output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.session import new_run_dir
from roadlens.sources import read_table


class Tables:
    """Lazy access to the tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def write_files(files: DataFrame, folder: str) -> None:
    """Write ``body`` of each row to the file ``path`` under ``folder``.

    Executors write the files. ``folder`` is an absolute path that all of them
    share, or the URI of a store that Arrow can write to; any other raises an error.
    """
    def write_partition(rows):
        from pyarrow.fs import FileSystem
        store, base = FileSystem.from_uri(folder)
        made = set()
        for row in rows:
            path = f"{base}/{row.path}"
            parent = path.rsplit("/", 1)[0]
            if parent not in made:
                store.create_dir(parent, recursive=True)
                made.add(parent)
            with store.open_output_stream(path) as file:
                file.write(bytes(row.body))
    files.select("path", "body").foreachPartition(write_partition)


def output_dir(spark: SparkSession, job: str) -> str:
    return new_run_dir(spark, job)
