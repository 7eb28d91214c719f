"""Pricing jobs over the landed topic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridfare.functions.prices import plain_surge_price, stepped_price, surge_price
from gridfare.operators import counts, events, pricing
from gridfare.sources import tables

#: Price rules to compare with the current one.
TRIED_RULES = {"current": surge_price, "price_single": plain_surge_price, "stepped": stepped_price}


def idle_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle pings per cell and minute, the supply series."""
    return counts.idle_supply(tables.taxi_pings(spark, data_dir))


def ride_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride requests per pickup cell and minute, the demand series."""
    return counts.ride_demand(tables.ride_requests(spark, data_dir))


def completed_ride_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed rides per pickup cell and minute of completion."""
    return counts.completed_ride_counts(tables.ride_done(spark, data_dir))


def cell_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle and busy pings, requests and completions per cell and minute."""
    return counts.cell_activity(tables.taxi_pings(spark, data_dir), tables.ride_requests(spark, data_dir),
                                tables.ride_done(spark, data_dir))


def surge_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship job: demand-over-supply fare per cell and minute."""
    return pricing.surge_fares(tables.taxi_pings(spark, data_dir), tables.ride_requests(spark, data_dir))


def completion_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second job: requests-over-completions fare per cell and minute."""
    return pricing.completion_fares(tables.ride_done(spark, data_dir), tables.ride_requests(spark, data_dir))


def unpriced_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-minutes with requests but no idle supply."""
    return pricing.unpriced_demand(tables.taxi_pings(spark, data_dir), tables.ride_requests(spark, data_dir))


def surge_vs_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two fare rules side by side."""
    return pricing.surge_vs_completion(surge_fares(spark, data_dir), completion_fares(spark, data_dir))


def fare_history_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's surge fare with its previous priced minute."""
    return pricing.fare_history_by_cell(surge_fares(spark, data_dir))


def hourly_fare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per map cell and hour, how often and how high the surge rule priced."""
    return pricing.hourly_fare_summary(surge_fares(spark, data_dir))


def flatten_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat pings with cell, event time and minute."""
    return events.flatten_pings(tables.taxi_pings(spark, data_dir))


def flatten_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and finished rides in one flat shape."""
    return events.flatten_rides(tables.ride_requests(spark, data_dir), tables.ride_done(spark, data_dir))


def idle_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings that report a taxi as idle."""
    return events.idle_pings(tables.taxi_pings(spark, data_dir))


def completed_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished rides with status exactly 'completed'."""
    return events.completed_ride_events(tables.ride_done(spark, data_dir))


def off_map_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per table placed on the map, off it, or not at all."""
    return events.off_map_events(tables.taxi_pings(spark, data_dir), tables.ride_requests(spark, data_dir),
                                 tables.ride_done(spark, data_dir))


def filter_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """State and status values that miss the exact filters only by case or spaces."""
    return events.filter_near_misses(tables.taxi_pings(spark, data_dir), tables.ride_done(spark, data_dir))


def fare_volatility_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per map cell and hour, how often and how much the surge fare moved."""
    return pricing.fare_volatility_by_cell(fare_history_by_cell(spark, data_dir))


def supply_demand_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle pings minus requests per placed cell and minute, with either side zero included."""
    return pricing.supply_demand_gap(tables.taxi_pings(spark, data_dir), tables.ride_requests(spark, data_dir))


def backtest_price_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """What other price rules would have charged per map cell, beside the current one."""
    return pricing.backtest_price_rules(surge_fares(spark, data_dir), TRIED_RULES)
