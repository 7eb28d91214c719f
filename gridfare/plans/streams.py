"""Continuous jobs evaluated over the landed topics in arrival order.

Each function returns exactly what its streaming job emits once every landed message has
been consumed: counts from rows that were on time, for minutes the watermark has closed.
The streaming jobs themselves live in ``gridfare.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridfare.operators import counts, lateness, pricing
from gridfare.sources import tables


def _counted(*topics: DataFrame) -> list[DataFrame]:
    """The rows of each topic that were on time, for minutes closed on all of them."""
    closings = lateness.minute_closings(topics)
    until = lateness.closed_until(closings)
    return [lateness.closed(lateness.on_time(events, closings, i), until) for i, events in enumerate(topics)]


def stream_idle_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle pings per cell and closed minute, late pings dropped."""
    return counts.idle_supply(*_counted(tables.taxi_pings(spark, data_dir)))


def stream_ride_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per pickup cell and closed minute, late requests dropped."""
    return counts.ride_demand(*_counted(tables.ride_requests(spark, data_dir)))


def stream_completed_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed rides per pickup cell and closed minute, late rides dropped."""
    return counts.completed_ride_counts(*_counted(tables.ride_done(spark, data_dir)))


def surge_fares_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surge fares for minutes closed on both inputs, from on-time rows only."""
    return pricing.surge_fares(*_counted(tables.taxi_pings(spark, data_dir), tables.ride_requests(spark, data_dir)))


def correct_late_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published surge fares that late rows change, with their corrected and published values."""
    topics = tables.taxi_pings(spark, data_dir), tables.ride_requests(spark, data_dir)
    closings = lateness.minute_closings(topics)
    until = lateness.closed_until(closings)
    complete = [lateness.closed(events, until) for events in topics]
    published = pricing.surge_fares(*[lateness.on_time(events, closings, i) for i, events in enumerate(complete)])
    return pricing.fare_corrections(published, pricing.surge_fares(*complete))


def completion_fares_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion fares for minutes closed on both inputs, from on-time rows only."""
    return pricing.completion_fares(*_counted(tables.ride_done(spark, data_dir), tables.ride_requests(spark, data_dir)))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each topic's watermark drops."""
    return lateness.late_events({name: tables.read_table(spark, data_dir, name)
                                 for name in ("taxi_pings", "ride_requests", "ride_done")})
