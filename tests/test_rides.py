"""Quotes, ride flows, revenue, tried price rules and corrected fares."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridfare.operators import dispatch
from gridfare.operators import pricing as price_operators
from gridfare.plans import check_sql, pricing, rides, serving, streams
from gridfare.sources.tables import register_topics
from tests.compare import assert_same_rows

JOBS = [(rides, "quote_ride_requests"), (rides, "ride_flows"), (rides, "ride_revenue"),
        (rides, "nearest_idle_taxi"), (rides, "fare_response"), (serving, "fares_in_force"), (pricing, "backtest_price_rules")]
MORNING = dt.datetime(2024, 1, 1, 8)


@pytest.mark.parametrize("module,name", JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, module, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(module, name)(spark, data_dir), check_sql(name), data_dir)


def test_nearest_taxi_by_hand(spark):
    """Made-up reports: taxis that are near but busy, off duty since, silent for too long or off the map do not count."""
    pings = spark.createDataFrame([
        (1, 1, "idle", 100.0, 100.0, 1000.0), (2, 1, "busy", 100.0, 100.0, 1030.0),  # free for 30 s only
        (3, 2, "idle", 3000.0, 100.0, 1000.0), (4, 3, "idle", 7900.0, 7900.0, 1040.0),
        (5, 4, "idle", 90.0, 100.0, 1040.0), (6, 4, "Idle", 90.0, 100.0, 1040.0),  # the later message counts
        (7, 5, "idle", -1.0, 100.0, 1040.0), (8, None, "idle", 100.0, 100.0, 1040.0), (9, 6, "idle", 3000.0, 100.0, 1000.0),
    ], "msg_id long, id long, state string, x double, y double, timestamp double").select(
        "msg_id", "timestamp", F.struct("id", "state", F.struct("x", "y").alias("location")).alias("details"))
    asked = spark.createDataFrame([
        (1, 0.0, 1000.0), (2, 0.0, 1030.0), (3, 0.0, 1060.0), (4, 0.0, 1061.0), (5, 0.0, 1101.0), (6, 0.0, None),
        (7, 8000.0, 1000.0), (8, 0.0, 999.0), (9, 0.0, float("nan"))], "msg_id long, x double, timestamp double").select(
        "msg_id", "timestamp", F.struct(F.col("msg_id").alias("order_id"), F.struct("x", F.lit(100.0).alias("y")).alias("pickup_location")).alias("details"))
    got = {r.msg_id: (r.taxi_id, r.distance) for r in dispatch.nearest_idle_taxi(asked, pings).collect()}
    far = (7900.0 ** 2 + 7800.0 ** 2) ** 0.5
    assert got == {1: (1, 100.0), 2: (2, 3000.0), 3: (2, 3000.0), 4: (3, far), 5: (None, None), 8: (None, None), 9: (None, None)}


def test_search_widens_where_taxis_stand_together(spark, monkeypatch):
    """Made-up taxis at one rank, so riders are much farther from them than taxis are apart on average."""
    pings = spark.range(400).select("id", F.lit("idle").alias("state"), F.struct(F.lit(10.0).alias("x"), F.lit(10.0).alias("y")).alias("location")).select(
        F.col("id").alias("msg_id"), F.lit(1000.0).alias("timestamp"), F.struct("id", "state", "location").alias("details"))
    asked = spark.range(300).select(F.col("id").alias("msg_id"), F.lit(1010.0).alias("timestamp"), F.struct(
        F.col("id").alias("order_id"), F.struct((F.col("id") * 20.0).alias("x"), F.lit(10.0).alias("y")).alias("pickup_location")).alias("details"))
    search, everywhere = dispatch._nearest, []

    def watched(left, free, reach, max_age):
        if reach is None:
            everywhere.append(left.count() * free.count())
        return search(left, free, reach, max_age)

    monkeypatch.setattr(dispatch, "_nearest", watched)
    got = {r.msg_id: (r.taxi_id, r.distance) for r in dispatch.nearest_idle_taxi(asked, pings).collect()}
    assert got == {i: (0, abs(20.0 * i - 10)) for i in range(300)}
    assert everywhere[0] <= 20 * 300


def test_corrections_complete_the_published_fares(spark, sf001):
    keys = ["grid_x", "grid_y", "window_start"]
    changed = streams.correct_late_fares(spark, sf001).select(*price_operators.FARE_COLUMNS)
    published = streams.surge_fares_stream(spark, sf001)
    merged = published.join(changed, keys, "left_anti").unionByName(changed)
    last = published.agg(F.max("window_start")).first()[0]
    until = F.col("window_start") <= F.lit(last)
    want = pricing.surge_fares(spark, sf001).where(until)
    assert changed.count() > 0
    assert {tuple(r) for r in merged.where(until).collect()} == {tuple(r) for r in want.collect()}
    assert price_operators.fare_corrections(want, want).isEmpty()


def test_own_price_and_sql_views(spark, sf0001):
    register_topics(spark, sf0001)
    fares = price_operators.surge_fares(spark.sql("SELECT * FROM telem"), spark.sql("SELECT * FROM ride_req"),
                                        lambda orders, taxis: orders + taxis)
    assert fares.where("fare != orders + taxis").isEmpty() and not fares.isEmpty()


def test_search_looks_into_two_squares_along_an_axis(spark):
    """A request is copied into each of them, so more would be shuffled for nothing."""
    places = spark.range(2001).selectExpr("id * 0.1D AS x")
    found = places.select("x", dispatch.squares_around(F.col("x"), 7.3).alias("squares"), *[
        dispatch.square(F.col("x") + F.lit(d), 7.3).alias(f"s{i}") for i, d in enumerate((-7.3, -3.0, 0.0, 3.0, 7.3))]).collect()
    assert all(len(r.squares) <= 2 and {r.s0, r.s1, r.s2, r.s3, r.s4} <= set(r.squares) for r in found)
