"""Jobs that follow each ride from its quoted fare to what it earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridfare.operators import dispatch, rides
from gridfare.sources import tables


def quote_ride_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride request with the fare shown for its pickup cell when the rider asked."""
    return rides.quote_ride_requests(tables.ride_requests(spark, data_dir), tables.fare_updates(spark, data_dir))


def ride_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, completed rides and time to finish between pickup and dropoff cells, by hour."""
    return rides.ride_flows(tables.ride_requests(spark, data_dir), tables.ride_done(spark, data_dir))


def ride_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """What completed rides earned per pickup cell and hour at their quoted fares."""
    return rides.ride_revenue(tables.ride_requests(spark, data_dir), tables.ride_done(spark, data_dir),
                              tables.fare_updates(spark, data_dir))


def nearest_idle_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride request on the map with the closest taxi that was free at that moment."""
    return dispatch.nearest_idle_taxi(tables.ride_requests(spark, data_dir), tables.taxi_pings(spark, data_dir))


def fare_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """How orders end, by the fare their riders were quoted."""
    return rides.fare_response(tables.ride_requests(spark, data_dir), tables.ride_done(spark, data_dir), tables.fare_updates(spark, data_dir))
