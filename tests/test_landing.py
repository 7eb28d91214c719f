"""Writers: landed tables, quarantine, reruns without duplicates, and the end-to-end run."""

import tempfile

import pytest

from gridfare.plans import landing
from gridfare.plans.streams import correct_late_fares
from gridfare.sources import tables


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="gridfare-land-", dir="/tmp")


def test_first_arrivals_written(spark, sf001):
    root = _scratch()
    src = {"ride_done": tables.ride_done(spark, sf001)}
    landing.write_first_arrivals(src, root)
    written = spark.read.parquet(f"{root}/ride_done")
    groups = src["ride_done"].groupBy("details", "timestamp", "event_type").count().count()
    assert written.count() == groups


def test_fare_history_ignores_a_repeated_block(spark, sf001):
    fares, root = tables.fare_updates(spark, sf001), _scratch()
    landing.write_fare_history(fares, f"{root}/once")
    landing.write_fare_history(fares.unionByName(fares.where("batch_id % 3 = 0")), f"{root}/again")
    once, again = (spark.read.parquet(f"{root}/{name}") for name in ("once", "again"))
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty() and once.count() > 16
