"""Serving jobs over the landed fares topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridfare.operators import serving
from gridfare.sources import tables


def latest_fare_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fully merged serving table, one row per cell."""
    return serving.serving_state(tables.fare_updates(spark, data_dir))


def recent_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 newest rows of the serving table."""
    return serving.recent_fares(serving.serving_state(tables.fare_updates(spark, data_dir)))


def fare_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current fare map: 16 map cells with fare and hover label."""
    return serving.fare_heatmap(serving.serving_state(tables.fare_updates(spark, data_dir)))


def fare_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare map in wide form."""
    return serving.fare_matrix(fare_heatmap(spark, data_dir))


def label_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hover labels in wide form."""
    return serving.label_matrix(fare_heatmap(spark, data_dir))


def number_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row numbers within each consumed block."""
    return serving.number_batch_rows(tables.fare_updates(spark, data_dir))


def cap_fare_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 17 rows per consumed block, the newest windows."""
    return serving.cap_fare_batches(tables.fare_updates(spark, data_dir))


def materialize_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table after every block went through the capped view."""
    return serving.materialized_state(tables.fare_updates(spark, data_dir))


def resolve_cell_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's picture of the 16 newest raw rows before merging."""
    return serving.resolve_cell_overwrite(tables.fare_updates(spark, data_dir))


def fares_table_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and readiness of the fares table."""
    return serving.fares_table_status(tables.fare_updates(spark, data_dir))


def fare_display_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare arrival times on the UTC+3 dashboard clock."""
    return serving.fare_display_times(tables.fare_updates(spark, data_dir))


def on_map_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare rows of map cells only."""
    return serving.on_map_fares(tables.fare_updates(spark, data_dir))


def heatmap_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare map after each consumed block of the fares topic."""
    return serving.heatmap_after_each_block(tables.fare_updates(spark, data_dir))


def fares_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare map's history: every served fare with the time span it was in force."""
    return serving.fares_in_force(tables.fare_updates(spark, data_dir))
