"""Landing topic messages: restarts, unreadable text and Kafka's columns."""

import datetime as dt

from gridfare.streaming.archive import start_archive
from gridfare.streaming.sources import message_columns


def test_restart_neither_repeats_nor_loses(spark, tmp_path):
    """Made-up messages; the second is cut short and must be kept as text."""
    folder, table, checkpoint = (str(tmp_path / name) for name in ("messages", "table", "checkpoint"))
    texts = ['{"details":{"id":1,"state":"über \\n idle"},"timestamp":1.5,"event_type":null}', '{"details":', '{"timestamp":"NaN"}']
    for i, text in enumerate(texts):
        spark.createDataFrame([(i, text)], "offset long, value string").coalesce(1).write.mode("append").parquet(folder)
        for _ in range(2):  # the second start finds nothing new
            messages = spark.readStream.schema("offset long, value string").parquet(folder)
            start_archive(messages, "telem", table, checkpoint, {"availableNow": True}).awaitTermination()
    rows = spark.read.parquet(table).orderBy("offset").collect()
    assert [r.offset for r in rows] == [0, 1, 2]
    assert rows[0].details.state == "über \n idle" and rows[0].timestamp == 1.5
    assert [r.unreadable for r in rows] == [None, texts[1], None]
    assert rows[2].timestamp != rows[2].timestamp


def test_kafka_columns(spark):
    """A made-up frame with the columns that the Kafka source gives."""
    at = dt.datetime(2024, 1, 1)
    records = spark.createDataFrame([(None, bytearray(b"{}"), "telem", 3, 17, at, 0)],
                                    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    assert [tuple(r) for r in message_columns(records).collect()] == [("{}", 3, 17, at)]
