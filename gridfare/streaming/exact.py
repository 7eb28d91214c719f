"""Counts and fares under the exact watermark rule, in one continuous stage.

Spark advances a watermark once per micro-batch, so rows inside a batch never see each other's event
times. Here every row is compared with the greatest event time of all rows of its topic that arrived
before it, in this batch or an earlier one. On-time rows are counted, and a minute is priced and
forgotten once all topics have passed it. From batch to batch only the counts of open minutes travel,
with each topic's newest event time and the arrivals that close minutes.

Each try of a batch writes to folders of its own, and an empty file that names the try commits it.
Nothing is renamed, overwritten or removed, so it works in object stores too: what a stopped try has
left is never read, and the next one starts from the last commit.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridfare.functions.cells import finite, minute_end_seconds, minute_start
from gridfare.operators import pricing
from gridfare.operators.events import CELL_KEYS, CELL_MINUTE_KEYS, is_completed, is_idle, pickup_cell_columns, ping_cell_columns
from gridfare.operators.lateness import WATERMARK_DELAY_SECONDS, with_lateness
from gridfare.sources.topics import encode_fare
from gridfare.streaming.serving import _jvm_path

MINUTE = 60.0


@dataclass(frozen=True)
class Rule:
    """What a job counts in each input, and what it makes of the counts of closed minutes."""

    inputs: dict[str, Callable[[], tuple[Column, list[Column], str]]]
    combine: Callable[..., DataFrame]


def _pings() -> tuple[Column, list[Column], str]:
    return is_idle(), ping_cell_columns(), "taxi_count"


def _requests() -> tuple[Column, list[Column], str]:
    return F.lit(True), pickup_cell_columns(), "order_count"


def _rides() -> tuple[Column, list[Column], str]:
    return is_completed(), pickup_cell_columns(), "completed_rides_count"


RULES = {
    "surge": Rule({"pings": _pings, "requests": _requests}, pricing.price_surge),
    "completion": Rule({"rides": _rides, "requests": _requests}, pricing.price_completion),
    "idle_supply": Rule({"pings": _pings}, lambda counts: counts),
    "ride_demand": Rule({"requests": _requests}, lambda counts: counts),
    "completed_rides": Rule({"rides": _rides}, lambda counts: counts),
}


def arrivals(events: dict[str, DataFrame], rule: str, position: list[str]) -> DataFrame:
    """One stream of what the inputs of ``rule`` have to count: cells and times, with each row's place in its topic.

    ``position`` names the columns that order rows of equal ``ingest_ts``, such as partition and offset.
    """

    def rows(source: str) -> DataFrame:
        kept, cells, _ = RULES[rule].inputs[source]()
        return events[source].select(F.lit(source).alias("source"), "ingest_ts", F.struct(*position).alias("position"), "timestamp",
                                     *cells, F.coalesce(kept, F.lit(False)).alias("kept"))

    return reduce(DataFrame.unionByName, [rows(source) for source in RULES[rule].inputs])


class ExactWriter:
    """The ``foreachBatch`` body: counts a batch of ``arrivals`` and writes what it closes."""

    def __init__(self, rule: str, root: str, topic: str | None = None, delay: float = WATERMARK_DELAY_SECONDS):
        self.rule, self.root, self.topic, self.delay = rule, root.rstrip("/"), topic and topic.rstrip("/"), delay
        self.last: tuple[int, str] | None = None
        self.seen: dict[str, float] = {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.last is None:
            self.last = (committed_tries(spark, self.root) or [(-1, "")])[-1]
            if self.last[1]:
                self.seen = {r.source: r.seen for r in self._before(spark, "seen").collect()}
        if batch_id <= self.last[0]:
            return
        attempt = f"{batch_id}-{uuid.uuid4().hex}"
        batch = batch.persist()
        try:
            seen = self._add(batch, attempt)
        finally:
            batch.unpersist()
        if self.topic:
            self._publish(spark, attempt, batch_id)
        path, fs = _jvm_path(spark, f"{self.root}/commits/{attempt}")
        fs.create(path, False).close()
        self.last, self.seen = (batch_id, attempt), seen

    def _add(self, batch: DataFrame, attempt: str) -> dict[str, float]:
        """Writes the state after a batch and what it closed; returns each topic's newest event time."""
        spark, inputs = batch.sparkSession, RULES[self.rule].inputs
        carried = F.coalesce(F.lit(None).cast("double"), *[F.when(F.col("source") == s, F.lit(t)) for s, t in self.seen.items()])
        marked = with_lateness(batch, self.delay, carried, ["ingest_ts", "position"], ["source"])
        self._write(marked.where("late").select("source", "ingest_ts", "position", "timestamp", "seen_max"), "late", attempt)

        counts = (marked.where("kept AND NOT late").withColumn("minute_end", minute_end_seconds("timestamp")).where("minute_end IS NOT NULL")
                  .groupBy("source", *CELL_KEYS, "minute_end").agg(F.count(F.lit(1)).alias("n")))
        # The latest minute that each row closes, and when the first such row arrived.
        event_time = F.when(finite("timestamp"), F.col("timestamp"))
        closes = F.floor((event_time - self.delay) / MINUTE).cast("double") * MINUTE
        closers = batch.where(event_time.isNotNull()).groupBy("source", closes.alias("closes")).agg(F.min("ingest_ts").alias("ingest_ts"))
        if self.last[1]:
            counts = counts.unionByName(self._before(spark, "open")).groupBy("source", *CELL_KEYS, "minute_end").agg(F.sum("n").alias("n"))
            closers = closers.unionByName(self._before(spark, "closers")).groupBy("source", "closes").agg(F.min("ingest_ts").alias("ingest_ts"))
        counts = self._write(counts, "counts", attempt)

        newest = {r.source: r.newest for r in batch.groupBy("source").agg(F.max(event_time).alias("newest")).collect() if r.newest is not None}
        seen = {s: max(t for t in (self.seen.get(s), newest.get(s)) if t is not None) for s in {**self.seen, **newest}}
        final = min(seen.values()) - self.delay if len(seen) == len(inputs) else float("-inf")
        is_open = F.col("minute_end") > F.lit(final)
        self._write(counts.where(is_open), "open", attempt)
        self._write(self._closed(counts.where(~is_open), closers), "results", attempt)
        self._write(closers.where(F.col("closes") > F.lit(final)), "closers", attempt)
        self._write(spark.createDataFrame(list(seen.items()), "source string, seen double").coalesce(1), "seen", attempt)
        return seen

    def _closed(self, counts: DataFrame, closers: DataFrame) -> DataFrame:
        """The rule's rows for closed minutes, with ``closed_at``, when the last topic passed the minute."""
        inputs = RULES[self.rule].inputs
        named = [counts.where(F.col("source") == s).select(*CELL_KEYS, minute_start(F.col("minute_end") - MINUTE).alias("window_start"),
                                                           F.col("n").alias(kind()[2])) for s, kind in inputs.items()]
        asked = counts.select("minute_end").distinct().select(
            F.explode(F.array(*map(F.lit, inputs))).alias("source"), F.col("minute_end").alias("closes"), F.lit(None).cast("timestamp").alias("ingest_ts"), F.lit(True).alias("asked"))
        # A minute is closed by the first arrival among rows that close it or a later one.
        later = Window.partitionBy("source").orderBy(F.desc("closes")).rangeBetween(Window.unboundedPreceding, 0)
        minutes = (closers.withColumn("asked", F.lit(False)).unionByName(asked).withColumn("closed_at", F.min("ingest_ts").over(later))
                   .where("asked").groupBy(minute_start(F.col("closes") - MINUTE).alias("window_start")).agg(F.max("closed_at").alias("closed_at")))
        return RULES[self.rule].combine(*named).join(minutes, "window_start")

    def _publish(self, spark: SparkSession, attempt: str, batch_id: int) -> None:
        """Appends the batch's fares to the topic folder, unless an earlier try has."""
        folder = f"{self.topic}/batch={batch_id}"
        path, fs = _jvm_path(spark, f"{folder}/_SUCCESS")
        if not fs.exists(path):
            fares = spark.read.parquet(f"{self.root}/results/{attempt}")
            fares.select(encode_fare(fares).alias("value")).write.mode("append").text(folder)

    def _before(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.root}/{name}/{self.last[1]}")

    def _write(self, rows: DataFrame, name: str, attempt: str) -> DataFrame:
        rows.write.parquet(folder := f"{self.root}/{name}/{attempt}")
        return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def committed_tries(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Batch and name of every committed try, oldest first."""
    folder, fs = _jvm_path(spark, f"{root.rstrip('/')}/commits")
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted((int(name.split("-")[0]), name) for name in names)


def read_committed(spark: SparkSession, root: str, name: str = "results") -> DataFrame:
    """The committed rows of a job: its ``results`` or the ``late`` rows that it did not count."""
    paths = [f"{root.rstrip('/')}/{name}/{attempt}" for _, attempt in committed_tries(spark, root)]
    if not paths:
        raise ValueError(f"no batch is committed in {root}")
    return spark.read.parquet(*paths)


def start_exact(events: dict[str, DataFrame], rule: str, root: str, topic: str | None = None, position: list[str] | None = None,
                trigger: dict | None = None):
    """Starts a job of ``RULES`` on streams of typed events that carry ``ingest_ts`` and their ``position``.

    Rows must come in arrival order, over any number of batches. With ``topic``, fares are also appended
    to that folder as JSON messages; if a stop cuts their writing short they may be there twice, which
    ``sources.unique_fares`` removes.
    """
    rows = arrivals(events, rule, position or ["msg_id"])
    writer = rows.writeStream.foreachBatch(ExactWriter(rule, root, topic)).option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
    return (writer.trigger(**trigger) if trigger else writer).start()


def surge_fares_with_delay(spark: SparkSession, root: str) -> DataFrame:
    """Committed surge fares with the moment each could first be published and its seconds after the minute's end."""
    fares = read_committed(spark, root)
    ended = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', window_start) / 1e6D") + MINUTE
    return fares.select(*CELL_MINUTE_KEYS, "taxis", "orders", "fare", "closed_at",
                        (F.unix_micros("closed_at") / 1e6 - ended).alias("delay_seconds"))
