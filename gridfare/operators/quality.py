"""Feed-quality reports: arrival delay, replayed copies and quick peeks at each topic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfare.functions.cells import is_on_map, minute_start
from gridfare.operators.ordering import with_prior_sum
from gridfare.scratch import saved

# Arrivals that trail their event by more than this are counted apart.
WATERMARK_SECONDS = 10.0


def arrival_delay(df: DataFrame) -> F.Column:
    """Seconds from event time to broker arrival (negative when the clock runs ahead)."""
    return (F.unix_micros(F.col("ingest_ts")) / F.lit(1_000_000.0)) - F.col("timestamp")


def _delays(sources: dict[str, DataFrame]) -> DataFrame:
    parts = [df.where(F.col("timestamp").isNotNull())
             .select(F.lit(name).alias("source"), F.col("timestamp"), arrival_delay(df).alias("delay"))
             for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _nearest_ranks(counts: DataFrame, keys: list[str], value: str, wanted: DataFrame) -> DataFrame:
    """The rows of ``wanted(*keys, q, rank)`` with the ``value`` that holds the rank and ``_before``, the rows before it.

    ``counts(*keys, value, _c)`` has one row for each value.
    """
    ranked = with_prior_sum(counts, "_c", [value], "_before", group=keys)
    held = (F.col("_before") < F.col("rank")) & (F.col("rank") <= F.col("_before") + F.col("_c"))
    return ranked.join(wanted, keys).where(held).select(*keys, "q", "rank", value, "_before")


def rank_quantiles(df: DataFrame, keys: list[str], value: str, qs: list[float], step: float | None = None) -> DataFrame:
    """Per group: ``n`` and, for each quantile in ``qs``, the value at the nearest rank (``q0``, ``q1``, ...).

    Rows are counted per distinct value, and a running sum over buckets of the value gives the
    ranks that each value holds, so groups of every size are treated alike and none is sorted in
    one task. There is one total for each group, which callers keep few (tables, map cells).

    Where values hardly repeat, name a ``step``: rows are first counted per step of the value, and
    only the steps that hold a wanted rank are counted value by value.
    """
    coarse = F.when(F.isnan(value), F.col(value)).otherwise(F.floor(F.col(value) / F.lit(step))) if step else F.col(value)
    stepped = df.withColumn("_step", coarse)
    counts = stepped.groupBy(*keys, "_step").agg(F.count(F.lit(1)).alias("_c"))
    if step:
        counts = saved(counts, 1)
    totals = counts.groupBy(*keys).agg(F.sum("_c").alias("n"))
    ranks = [F.struct(F.lit(i).alias("q"), F.greatest(F.lit(1), F.round(F.col("n") * F.lit(q))).alias("rank")) for i, q in enumerate(qs)]
    found = _nearest_ranks(counts, keys, "_step", totals.select(*keys, F.inline(F.array(*ranks))))
    if step:
        steps = saved(found, 1)
        values = stepped.join(steps.select(*keys, "_step").distinct(), [*keys, "_step"]).groupBy(*keys, "_step", value).agg(
            F.count(F.lit(1)).alias("_c"))
        within = steps.select(*keys, "_step", "q", (F.col("rank") - F.col("_before")).alias("rank"))
        found = _nearest_ranks(values, [*keys, "_step"], value, within)
    else:
        found = found.withColumnRenamed("_step", value)
    picks = [F.max(F.when(F.col("q") == i, F.col(value))).alias(f"q{i}") for i in range(len(qs))]
    return totals.join(found.groupBy(*keys).agg(*picks), keys)


def approx_arrival_delay(sources: dict[str, DataFrame]) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of arrival delay per source table."""
    per_source = rank_quantiles(_delays(sources), ["source"], "delay", [0.5, 0.9, 0.99], step=1 / 64)
    return per_source.select("source", F.col("q0").alias("p50"), F.col("q1").alias("p90"),
                             F.col("q2").alias("p99"))


def arrival_lag_profile(sources: dict[str, DataFrame], threshold: float = WATERMARK_SECONDS) -> DataFrame:
    """Per source and event minute: rows, the largest delay and rows later than ``threshold``."""
    rows = _delays(sources).withColumn("window_start", minute_start("timestamp")).where(
        F.col("window_start").isNotNull())
    return rows.groupBy("source", "window_start").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("delay").alias("max_delay"),
        F.count_if(F.col("delay") > threshold).alias("n_over_10s"))


def approx_fare_quantiles(fares: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of published fares per map cell."""
    priced = fares.where(F.col("fare").isNotNull() & is_on_map("grid_x", "grid_y"))
    per_cell = rank_quantiles(priced, ["grid_x", "grid_y"], "fare", [0.5, 0.95])
    return per_cell.select("grid_x", "grid_y", F.col("n").alias("n_fares"), F.col("q0").cast("bigint").alias("p50"),
                           F.col("q1").cast("bigint").alias("p95"))


def replay_groups(events: DataFrame) -> DataFrame:
    """Groups of re-sent copies: equal payloads (NULL equals NULL, NaN equals NaN).

    Each group keeps its first arrival (smallest ``ingest_ts``, then ``msg_id``) and its size;
    ``min_by`` and ``count`` are partial aggregates, so a payload sent many times is reduced
    map-side before the shuffle. Time and id are compared as one number: Spark hashes groups
    whose aggregates have a fixed width, but sorts the rows for a struct.
    """
    arrival = F.unix_micros("ingest_ts").cast("decimal(18,0)") * F.lit(Decimal(10 ** 19)) + F.col("msg_id")
    first = F.min_by(F.col("msg_id"), arrival)
    return events.groupBy("details", "timestamp", "event_type").agg(
        first.alias("msg_id"), F.count(F.lit(1)).alias("copies"))


def dedupe_replayed_events(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per group of copies in each table: its first arrival and number of copies."""
    parts = [replay_groups(df).select(F.lit(name).alias("source"), "msg_id", "copies")
             for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def first_arrivals(events: DataFrame) -> DataFrame:
    """The table without re-sent copies: the first arrival of every event, all columns kept."""
    keep = replay_groups(events).select("msg_id")
    return events.join(keep, "msg_id", "left_semi")


def peek_topic(topics: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """The ``n`` earliest messages of each landed topic (a per-topic top-k on ``msg_id``)."""
    parts = [df.select("msg_id", "ingest_ts").orderBy("msg_id").limit(n)
             .select(F.lit(topic).alias("topic"), "msg_id", "ingest_ts")
             for topic, df in topics.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
