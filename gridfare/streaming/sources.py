"""Streaming sources: topic messages from a folder or from Kafka, typed and watermarked.

Transport is kept apart from decoding: every source yields a ``value`` column of JSON text,
and the same decoding, event time and watermark follow for files and Kafka alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridfare.functions.cells import event_time
from gridfare.operators.events import CELL_MINUTE_KEYS
from gridfare.schemas import FARE, SOURCE_PAYLOADS

WATERMARK_DELAY = "10 seconds"


def folder_messages(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages of one topic folder (one JSON object per line), oldest files first."""
    reader = spark.readStream.format("text").option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Messages of one Kafka topic from the earliest retained offset (needs the Kafka connector).

    See ``message_columns`` for what is known about each.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", "earliest")
           .load())
    return message_columns(raw)


def message_columns(records: DataFrame) -> DataFrame:
    """``(value, partition, offset, ingest_ts)`` of Kafka records: the text, its position and when it arrived."""
    return records.select(F.col("value").cast("string").alias("value"), "partition", "offset",
                          F.col("timestamp").alias("ingest_ts"))


def decode_messages(messages: DataFrame, schema: StructType, mode: str = "FAILFAST") -> DataFrame:
    """Parse the ``value`` column with ``schema``; malformed messages fail the query by default.

    The other columns, such as a message's position and arrival time, stay beside the payload.
    """
    others = [c for c in messages.columns if c != "value"]
    parsed = F.from_json(F.col("value"), schema, {"mode": mode, "allowNonNumericNumbers": "true"})
    # A single parse, expanded once (a generator keeps it from being repeated per field).
    return messages.select(*others, F.inline(F.array(parsed)))


def typed_events(messages: DataFrame, topic: str, delay: str = WATERMARK_DELAY, mode: str = "FAILFAST") -> DataFrame:
    """Payload columns of a source topic, plus ``event_time`` with a watermark of ``delay``."""
    events = decode_messages(messages, SOURCE_PAYLOADS[topic], mode)
    return events.withColumn("event_time", event_time("timestamp")).withWatermark("event_time", delay)


def typed_fares(messages: DataFrame) -> DataFrame:
    """Fare messages as the six typed serving columns, after what else is known of each message.

    Messages with an offset get it as ``msg_id``, which settles ties between fares of one minute.
    """
    others = [c for c in messages.columns if c not in ("value", "offset", "partition")]
    place = [F.struct("offset", "partition").alias("msg_id")] if "offset" in messages.columns else []
    parsed = F.from_json(F.col("value"), FARE, {"mode": "FAILFAST", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"})
    return messages.select(*others, *place, F.inline(F.array(parsed)))


def unique_fares(fares: DataFrame, within: str = "1 hour") -> DataFrame:
    """A stream of fares without repeats: a topic may hold a batch twice after its writer was stopped.

    Each cell and minute is priced once. What comes ``within`` that time behind the newest minute is
    compared; older fares are dropped, as all fares of a minute are published together.
    """
    minute = F.timestamp_micros(F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', window_start)"))
    return (fares.withColumn("_minute", minute).withWatermark("_minute", within)
            .dropDuplicatesWithinWatermark(CELL_MINUTE_KEYS).drop("_minute"))
