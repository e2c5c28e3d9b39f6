"""Events and plate readings that arrive apart end up as the batch job pairs them."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from roadlens.operators.events import kept_copies
from roadlens.operators.plates import event_plate_enrichment
from roadlens.plans import streams
from roadlens.sources import read_table
from roadlens.streaming import plates
from tests.helpers import data_dir


def expected(spark, folder):
    events, readings = (read_table(spark, folder, n) for n in ("violation_events", "plate_readings"))
    found = event_plate_enrichment(events, readings).join(kept_copies(events).select("_id"), "_id")
    return {r._id: (r.plate, r.plate_source) for r in found.collect()}


def pairs(df):
    rows = df.collect()
    assert len({r._id for r in rows}) == len(rows)
    return {r._id: (r.license_plate, r.plate_source) for r in rows}


def test_whole_tables(spark):
    found = streams.live_event_plates(spark, data_dir("odd"))
    assert found.columns == plates.COLUMNS and pairs(found) == expected(spark, data_dir("odd"))
