"""End-to-end jobs: each takes a session and a folder of tables and returns a DataFrame.

Jobs whose purpose includes writing (snapshots, exports, event stores) write to
a fresh folder under the cluster's shared work folder and return what they
wrote, read back.

Where a job's result can be stated in plain SQL, the statement sits beside
the job as ``<name>.sql`` (DuckDB dialect, tables as views named after the
files) and serves as an independent check of the Spark plan.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement that states what job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
