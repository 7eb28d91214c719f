"""Jobs that turn landed rows back into topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridfare.operators import cadence
from gridfare.sources import tables, topics


def _sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: tables.read_table(spark, data_dir, name) for name in topics.TABLE_TOPICS}


def fares_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare rows as JSON messages for the fares topic."""
    return topics.fares_to_json(tables.fare_updates(spark, data_dir))


def publish_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed events as one keyless JSON message each, for replay into their topics."""
    return topics.publish_topic_messages(_sources(spark, data_dir))


def rebuild_replay_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every distinct landed event in a time-ordered log of its topic, and the pause before it."""
    return cadence.replay_lines(_sources(spark, data_dir)).drop("value")


def write_replay_logs(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Writes those logs as JSON lines, one folder for each topic; files follow each other in name order."""
    topics.write_messages(cadence.replay_lines(_sources(spark, data_dir)), folder, "overwrite", "line_no")
