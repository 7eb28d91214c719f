"""Jobs that write their results: landed events, quarantine, fare rows and the serving table.

Every writer replaces its own output folders (``overwrite``), so a rerun after a stop leaves
exactly one copy of each row. Checks that can fail run before anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfare.operators import quality, serving
from gridfare.plans.logs import fare_map_from_fares
from gridfare.plans.streams import correct_late_fares
from gridfare.operators.pricing import surge_fares
from gridfare.schemas import SOURCE_PAYLOADS
from gridfare.sources import logs
from gridfare.sources.topics import encode_fare


@dataclass(frozen=True)
class LandedPaths:
    """Folders written under one output root."""

    root: str

    def events(self, topic: str) -> str:
        return f"{self.root.rstrip('/')}/events/{topic}"

    @property
    def quarantine(self) -> str:
        return f"{self.root.rstrip('/')}/quarantine"

    @property
    def fares(self) -> str:
        return f"{self.root.rstrip('/')}/fares"

    @property
    def serving(self) -> str:
        return f"{self.root.rstrip('/')}/serving"


def land_topic_logs(lines: DataFrame, routes: DataFrame, out_root: str) -> LandedPaths:
    """Validate routed logs; write one typed table per source topic and the quarantined lines.

    Fails before writing when two routes share a topic or stem, or a source route matches
    no file. Each topic's lines are filtered by topic before parsing, so every line is parsed
    once for its own table (and once more for the quarantine).
    """
    paths = LandedPaths(out_root)
    logs.validate_routes(lines, routes)
    for topic in SOURCE_PAYLOADS:
        logs.valid_events(lines, routes, topic, check=False).write.mode("overwrite").parquet(paths.events(topic))
    logs.quarantined_text(lines, routes).write.mode("overwrite").parquet(paths.quarantine)
    return paths


def read_landed_events(spark: SparkSession, paths: LandedPaths, topic: str) -> DataFrame:
    return spark.read.parquet(paths.events(topic))


def write_fare_messages(fares: DataFrame, folder: str, job: str) -> None:
    """Adds fare rows as JSON messages (one per line) to a fares topic folder.

    Each ``job`` has a folder of its own there, which a rerun replaces, so that it repeats no message.
    """
    fares.select(encode_fare(fares).alias("value")).write.mode("overwrite").text(f"{folder.rstrip('/')}/job={job}")


def publish_late_corrections(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Adds the fares that late events have changed to a fares topic folder, with their corrected values."""
    write_fare_messages(correct_late_fares(spark, data_dir), folder, "late_corrections")


def write_fare_history(fares: DataFrame, folder: str) -> None:
    """Every fare that was in force, with its time span, as one table."""
    serving.fares_in_force(fares).write.mode("overwrite").parquet(folder)


def write_serving_table(fares: DataFrame, folder: str) -> None:
    """The merged serving table (latest fare per cell) as one Parquet snapshot."""
    serving.serving_state(fares).write.mode("overwrite").parquet(folder)


def run_fare_map(spark: SparkSession, lines: DataFrame, routes: DataFrame, out_root: str) -> DataFrame:
    """From raw logs to the fare map, writing every intermediate table on the way.

    Decoded events are landed first and read back, which cuts the lineage: pricing reads
    typed Parquet rather than parsing the logs again.
    """
    paths = land_topic_logs(lines, routes, out_root)
    fares = surge_fares(read_landed_events(spark, paths, "telem"), read_landed_events(spark, paths, "ride_req"))
    fares.write.mode("overwrite").parquet(f"{paths.fares}_table")
    priced = spark.read.parquet(f"{paths.fares}_table")
    write_fare_messages(priced, paths.fares, "fare_map")
    write_serving_table(priced.withColumn("msg_id", F.lit(0).cast("bigint")), paths.serving)
    return fare_map_from_fares(priced)


def write_first_arrivals(sources: dict[str, DataFrame], out_root: str) -> None:
    """Each topic table without re-sent copies, one Parquet table per topic."""
    for name, df in sources.items():
        quality.first_arrivals(df).write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/{name}")
