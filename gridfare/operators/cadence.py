"""Cadence of a log: how many events share each timestamp, the gap to the previous one, and logs in time order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridfare.functions.cells import finite
from gridfare.operators.ordering import with_prior_max, with_prior_sum
from gridfare.operators.quality import replay_groups
from gridfare.scratch import saved
from gridfare.sources.topics import TABLE_TOPICS, encode_event

TICK_BUCKET_SECONDS = 60.0  # running maxima are carried between one-minute buckets of a log


def tick_gaps(stamps: DataFrame) -> DataFrame:
    """Per file and distinct timestamp: events with it and seconds since the previous one.

    ``stamps`` holds (file_name, timestamp). Counting is a partial aggregate; the previous
    distinct timestamp comes from a running maximum over one-minute buckets of each file, so
    one very large file is still spread over many tasks. Line order does not matter.
    """
    ticks = (stamps.where(F.col("timestamp").isNotNull())
             .groupBy("file_name", "timestamp").agg(F.count(F.lit(1)).alias("n_events")))
    with_prev = with_prior_max(ticks, "timestamp", ["timestamp"], "_prev", group=["file_name"],
                               bucket_width=TICK_BUCKET_SECONDS)
    return with_prev.select("file_name", "timestamp", "n_events",
                            (F.col("timestamp") - F.col("_prev")).alias("gap_seconds"))


def replay_lines(sources: dict[str, DataFrame]) -> DataFrame:
    """``(topic, line_no, msg_id, wait_seconds, value)``: every distinct event as a line of its topic's log.

    Of re-sent copies the first arrival counts. Lines are numbered from 1 by time, ties by ``msg_id``;
    ``wait_seconds`` is the time since the line before, 0 for the first. Events without a finite time
    are left out. First, equal times are counted and numbered; then only events that share one are put in order.
    """
    events = [replay_groups(df.where(finite("timestamp"))).select(F.lit(TABLE_TOPICS[name]).alias("topic"), "msg_id", "timestamp", encode_event(df).alias("value"))
              for name, df in sources.items()]
    every = saved(reduce(DataFrame.unionByName, events))
    ticks = saved(every.groupBy("topic", "timestamp").agg(F.count(F.lit(1)).alias("events")))
    numbered = with_prior_sum(ticks, "events", ["timestamp"], "before", group=["topic"], bucket_width=TICK_BUCKET_SECONDS)
    numbered = with_prior_max(numbered, "timestamp", ["timestamp"], "previous", group=["topic"], bucket_width=TICK_BUCKET_SECONDS)
    same_time = F.row_number().over(Window.partitionBy("topic", "timestamp").orderBy("msg_id"))
    placed = every.withColumn("place", same_time).join(numbered, ["topic", "timestamp"])
    wait = F.when(F.col("place") == 1, F.coalesce(F.col("timestamp") - F.col("previous"), F.lit(0.0))).otherwise(0.0)
    return placed.select("topic", (F.col("before") + F.col("place")).alias("line_no"), "msg_id", wait.alias("wait_seconds"), "value")
