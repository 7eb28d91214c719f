"""Topic messages: JSON encoding of fares and events, and writing or reading message folders.

A message is one keyless JSON object. Encoding uses Spark's own ``to_json`` with explicit
nulls, so it stays in the JVM and reads back exactly with the declared schema. Folders
stand in for topics where no broker is at hand; the Kafka writer is the same DataFrame with
a ``value`` column handed to the ``kafka`` sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfare.functions.text import wall_clock_text
from gridfare.schemas import FARE, SOURCE_PAYLOADS

# Landed table -> topic it replays into.
TABLE_TOPICS = {"taxi_pings": "telem", "ride_requests": "ride_req", "ride_done": "ride_done"}

JSON_OPTIONS = {"ignoreNullFields": "false"}


def encode_fare(fares: DataFrame) -> F.Column:
    """One fare row as JSON: six keys, explicit nulls, ``window_start`` as 'yyyy-MM-dd HH:mm:ss'."""
    body = F.struct(
        F.col("grid_x"), F.col("grid_y"), wall_clock_text(F.col("window_start")).alias("window_start"),
        F.col("taxis"), F.col("orders"), F.col("fare"))
    return F.to_json(body, JSON_OPTIONS)


def fares_to_json(fares: DataFrame) -> DataFrame:
    """(msg_id, value) for every fare row."""
    return fares.select("msg_id", encode_fare(fares).alias("value"))


def decode_fare_json(messages: DataFrame) -> DataFrame:
    """Read fare messages back into the six typed columns (the round trip of ``encode_fare``)."""
    parsed = F.from_json(F.col("value"), FARE.simpleString(), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"})
    return messages.select("*", parsed.alias("_f")).select(*[c for c in messages.columns], "_f.*")


def encode_event(df: DataFrame) -> F.Column:
    """An event payload as JSON: details, timestamp and event_type, nulls written out."""
    return F.to_json(F.struct("details", "timestamp", "event_type"), JSON_OPTIONS)


def publish_topic_messages(sources: dict[str, DataFrame]) -> DataFrame:
    """(topic, msg_id, value) for every row of the landed event tables, copies included."""
    parts = [df.select(F.lit(TABLE_TOPICS[name]).alias("topic"), "msg_id", encode_event(df).alias("value"))
             for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def decode_event_json(messages: DataFrame, topic: str) -> DataFrame:
    """Parse event messages of ``topic`` with its payload schema."""
    parsed = F.from_json(F.col("value"), SOURCE_PAYLOADS[topic].simpleString())
    return messages.select("*", parsed.alias("_p")).select(*messages.columns, "_p.*")


def write_messages(messages: DataFrame, folder: str, mode: str = "append", order: str = "msg_id") -> None:
    """Write (topic, value) messages as text files, one folder per topic, in the ``order`` of a column.

    Rows are range-partitioned on the topic and that column and sorted inside each file, so reading
    the files of a topic in name order yields its messages in that order.
    """
    n = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (messages.repartitionByRange(n, "topic", order)
               .sortWithinPartitions("topic", order)
               .select("topic", "value"))
    ordered.write.mode(mode).partitionBy("topic").text(folder)


def kafka_writer(messages: DataFrame, bootstrap_servers: str):
    """A batch writer publishing (topic, value) rows to Kafka; needs the Kafka connector on the classpath."""
    return (messages.select("topic", "value").write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers))
