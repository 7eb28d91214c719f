"""Landed topic tables.

Each topic lands as one Parquet table: an arrival envelope (``msg_id``, ``ingest_ts``)
around the typed payload. Readers return lazy DataFrames; Catalyst prunes the nested
payload to the fields a job touches and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landed table of each topic.
TOPIC_TABLES = {
    "telem": "taxi_pings",
    "ride_req": "ride_requests",
    "ride_done": "ride_done",
    "fares": "fare_updates",
}

# The tables the pricing jobs read and write.
TABLES = ("taxi_pings", "ride_requests", "ride_done", "fare_updates", "log_lines", "topic_routes")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table of the folder ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def taxi_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_pings")


def ride_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_requests")


def ride_done(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_done")


def fare_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fare_updates")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def topic_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_routes")


def register_topics(spark: SparkSession, data_dir: str) -> None:
    """Offers the typed events of every topic to ``spark.sql`` as a temporary view named after the topic."""
    for topic, name in TOPIC_TABLES.items():
        read_table(spark, data_dir, name).createOrReplaceTempView(topic)
