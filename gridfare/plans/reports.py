"""Fleet, demand and feed-quality reports over the landed topic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridfare.operators import fleet, quality
from gridfare.sources import tables


def _sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: tables.read_table(spark, data_dir, name)
            for name in ("taxi_pings", "ride_requests", "ride_done")}


def chatty_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten taxis sending the most pings."""
    return fleet.chatty_taxis(tables.taxi_pings(spark, data_dir))


def taxi_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per taxi, how its reports split between idle and busy."""
    return fleet.taxi_efficiency(tables.taxi_pings(spark, data_dir))


def fleet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct taxis and distinct idle taxis per minute."""
    return fleet.fleet_activity(tables.taxi_pings(spark, data_dir))


def approx_distinct_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct idle taxis per cell and minute."""
    return fleet.approx_distinct_taxis(tables.taxi_pings(spark, data_dir))


def order_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests by hour of day."""
    return fleet.order_time_distribution(tables.ride_requests(spark, data_dir))


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested order with how and when it finished."""
    return fleet.request_outcomes(tables.ride_requests(spark, data_dir), tables.ride_done(spark, data_dir))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate arrival-delay percentiles per topic table."""
    return quality.approx_arrival_delay(_sources(spark, data_dir))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay per topic table and event minute."""
    return quality.arrival_lag_profile(_sources(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile fare per map cell."""
    return quality.approx_fare_quantiles(tables.fare_updates(spark, data_dir))


def dedupe_replayed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of re-sent copies per topic table, with their first arrival."""
    return quality.dedupe_replayed_events(_sources(spark, data_dir))


def peek_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten earliest messages of each landed topic."""
    topics = {topic: tables.read_table(spark, data_dir, name) for topic, name in tables.TOPIC_TABLES.items()}
    return quality.peek_topic(topics)


def completion_rate_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of requested orders completed, per map cell and hour of request."""
    return fleet.completion_rate_by_cell(tables.ride_requests(spark, data_dir), tables.ride_done(spark, data_dir))


def taxi_idle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per taxi, stretches of consecutive idle pings with their length and cells."""
    return fleet.taxi_idle_sessions(tables.taxi_pings(spark, data_dir))


def idle_wait_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per map cell and hour, the idle stretches that end there and their length."""
    return fleet.idle_wait_by_cell(fleet.taxi_idle_sessions(tables.taxi_pings(spark, data_dir)))
