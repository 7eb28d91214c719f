"""Hand-made cases with known answers for the fare rules, the serving table and the edges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridfare.functions.cells import event_time, grid_cell, minute_start
from gridfare.operators import cadence, serving

BASE = 1704067200.0  # 2024-01-01 00:00:00 UTC
EPOCH = dt.datetime(2024, 1, 1)
ARRIVED = dt.datetime(2024, 1, 1, 1, 0, tzinfo=dt.timezone.utc)

# Made-up telemetry: (seconds after BASE, taxi id, x, y, state).
PINGS = [(1, 1, 100, 100, "idle"), (2, 1, 110, 100, "idle"), (3, 3, 100, 100, "busy"), (4, 4, 2000, 0, "idle"),
         (5, 5, 4500, 4500, "idle"), (6, 6, -1, 100, "idle"), (7, 6, -1, 100, "idle"),
         (59.75, 2, 1999.5, 0, "idle"), (60, 1, 100, 100, "idle"), (61, 2, 100, 100, "idle")]
# Made-up requests: (seconds, order id, pickup x, pickup y).
REQUESTS = [(10, 1, 50, 50), (11, 2, 60, 60), (12, 3, 2500, 10), (13, 4, 7000, 7000), (14, 5, -5, 5),
            (62, 6, 50, 50), (63, 7, 50, 50), (64, 8, 50, 50)]
# Made-up finished rides: (seconds, order id, pickup x, pickup y, status).
DONE = [(40, 1, 50, 50, "completed"), (41, 3, 2500, 10, "cancelled"), (100, 2, 60, 60, "completed"),
        (101, 6, 50, 50, "completed"), (102, 4, 7000, 7000, "completed")]


def _w(seconds: int) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def test_cell_and_minute_edges(spark):
    df = spark.createDataFrame([(-0.5, 59.9996), (0.0, 60.0), (1999.5, 119.999), (2000.0, -0.25), (8000.0, None)],
                               "x double, t double")
    rows = df.select(grid_cell("x").alias("g"), event_time(F.col("t")).alias("e"),
                     minute_start(F.col("t")).alias("m")).collect()
    assert [r.g for r in rows] == [-1.0, 0.0, 0.0, 1.0, 4.0]
    assert rows[0].m == dt.datetime(1970, 1, 1, 0, 0) and rows[1].m == dt.datetime(1970, 1, 1, 0, 1)
    assert rows[3].m == dt.datetime(1969, 12, 31, 23, 59)
    assert rows[4].e is None and rows[4].m is None
    millis = df.select((F.unix_micros(event_time(F.col("t"))) / 1000).alias("ms")).collect()
    assert millis[0].ms == 59999


def test_tick_gaps_small_log(spark):
    stamps = spark.createDataFrame([("a-1.jsonl", float(t)) for t in (1, 1, 3, 3, 3, 7)],
                                   "file_name string, timestamp double")
    got = sorted(tuple(r) for r in cadence.tick_gaps(stamps).collect())
    assert got == [("a-1.jsonl", 1.0, 2, None), ("a-1.jsonl", 3.0, 3, 2.0), ("a-1.jsonl", 7.0, 1, 4.0)]
