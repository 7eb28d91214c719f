"""Exact streams equal the replay over landed tables, however the rows are cut and wherever a run stops."""

from __future__ import annotations

import os
import tempfile

import pytest

from gridfare.plans import streams as replay
from gridfare.streaming import sources

TABLES = {"pings": ("taxi_pings", "telem"), "requests": ("ride_requests", "ride_req"), "rides": ("ride_done", "ride_done")}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_repeated_batch_in_a_topic(spark):
    """A topic that holds a batch twice gives each fare once."""
    folder = tempfile.mkdtemp(dir="/tmp")
    fares = [f'{{"grid_x":{x}.0,"grid_y":0.0,"window_start":"2026-03-02 06:0{m}:00","taxis":2,"orders":1,"fare":4000}}' for x in range(3) for m in range(4)]
    for _ in range(2):
        spark.createDataFrame([(f,) for f in fares], "value string").write.mode("append").text(f"{folder}/fares")
    stream = sources.unique_fares(sources.typed_fares(sources.folder_messages(spark, f"{folder}/fares", 1)))
    query = (stream.writeStream.format("parquet").option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    out = spark.read.parquet(f"{folder}/out")
    assert out.count() == out.distinct().count() == len(fares)
