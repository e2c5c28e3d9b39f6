import os
import tempfile
import time

import pytest

os.environ.setdefault("TZ", "UTC")
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from roadlens.session import build_session
    scratch = tempfile.mkdtemp(prefix="roadlens-test-")
    s = build_session(master="local[*]", app_name="roadlens-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                             "spark.sql.warehouse.dir": f"{scratch}/warehouse",
                             "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
