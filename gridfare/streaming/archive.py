"""Landing the messages of each topic as a typed table, before the broker drops them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridfare.schemas import FARE, SOURCE_PAYLOADS

UNREADABLE = "unreadable"


def typed_messages(messages: DataFrame, topic: str) -> DataFrame:
    """The payload columns of ``messages(value, ...)`` of one topic, after its other columns.

    ``unreadable`` holds the text of a message that does not parse, so that nothing is lost; it is
    NULL for all others.
    """
    payload = FARE if topic == "fares" else SOURCE_PAYLOADS[topic]
    schema = StructType([*payload.fields, StructField(UNREADABLE, StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": UNREADABLE, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
    others = [c for c in messages.columns if c != "value"]
    return messages.select(*others, F.inline(F.array(F.from_json("value", schema, options))))


def start_archive(messages: DataFrame, topic: str, table: str, checkpoint: str, trigger: dict | None = None):
    """Starts landing a stream of messages in the Parquet folder ``table``.

    ``messages`` holds ``value`` and whatever tells a message's position and arrival, such as the
    columns of ``sources.kafka_messages``. The folder's log and the checkpoint name the files of each
    batch, so a restart neither repeats nor loses messages.
    """
    writer = typed_messages(messages, topic).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start(table)
