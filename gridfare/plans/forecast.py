"""Demand forecasting per map cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridfare.operators import forecast, outlook
from gridfare.sources import tables


def request_forecast_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests forecast for the next minutes per map cell, with the held-out minutes marked."""
    return forecast.request_forecast(tables.taxi_pings(spark, data_dir), tables.ride_requests(spark, data_dir))


def forecast_next_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests foretold on each full hour for the next 15 minutes per map cell, beside those that came."""
    return outlook.hourly_outlooks(tables.taxi_pings(spark, data_dir), tables.ride_requests(spark, data_dir))
