"""Event-time lateness: which rows a watermark drops, and which minutes it has closed.

A topic is read in arrival order (``ingest_ts``, then ``msg_id``). The watermark trails the
greatest event time seen so far by a fixed delay; a row whose minute ended at or before
that point is late and not counted, and a minute is final once the watermark passes its end.
These operators compute exactly that over a landed table, so a stream can be replayed and
audited in batch with the same result as a record-at-a-time engine.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfare.functions.cells import finite, is_datable, minute_end_seconds, minute_start
from gridfare.operators.ordering import with_prior_max
from gridfare.scratch import saved

WATERMARK_DELAY_SECONDS = 10.0
ARRIVAL_ORDER = ["ingest_ts", "msg_id"]


# Seconds beyond every minute that a time can name.
_FAR = 1e15
_FIRST = (1 << 63) - 1


def _event_seconds() -> Column:
    return F.when(finite("timestamp"), F.col("timestamp"))


def _last_end(watermark: Column) -> Column:
    """The last minute end that a watermark has passed, in whole seconds."""
    seconds = F.floor(F.greatest(F.least(watermark, F.lit(_FAR)), F.lit(-_FAR)))
    return seconds - F.pmod(seconds, F.lit(60))


def arrived_back() -> Column:
    """A row's place in ``ARRIVAL_ORDER``, counted backwards: the greatest is the first. NULLs arrive first."""
    return F.struct(F.coalesce(-F.unix_micros("ingest_ts"), F.lit(_FIRST)).alias("time"),
                    F.coalesce(-F.col("msg_id").cast("long"), F.lit(_FIRST)).alias("id"))


def with_lateness(events: DataFrame, delay: float = WATERMARK_DELAY_SECONDS, seen_before: Column | None = None,
                  order: list[str] | None = None, group: list[str] | None = None) -> DataFrame:
    """Adds ``seen_max`` (greatest earlier event time) and ``late`` to every row.

    ``seen_before`` is the greatest event time of rows that arrived before all of ``events``
    (a stream's earlier micro-batches), if any. ``order`` is the order of arrival, and each ``group``
    of rows, such as a topic, has a watermark of its own.
    """
    with_ts = events.withColumn("_event_s", _event_seconds())
    seen = with_prior_max(with_ts, "_event_s", order or ARRIVAL_ORDER, "seen_max", group=group)
    if seen_before is not None:
        seen = seen.withColumn("seen_max", F.greatest(F.col("seen_max"), seen_before))
    late = minute_end_seconds("_event_s") <= F.col("seen_max") - F.lit(delay)
    return seen.withColumn("late", F.coalesce(late, F.lit(False))).drop("_event_s")


def minute_closings(topics: Sequence[DataFrame], delay: float = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """``(topic, minute_end, closed_at, newest)``: which arrival closed each minute of each topic.

    A minute is closed by the first row whose event time is ``delay`` seconds past the minute's end or
    more, so one small aggregate replaces putting all rows in order. Every minute that holds rows has an
    entry; ``closed_at`` is its ``arrived_back``, NULL while the minute is open, and ``topic`` the place in
    ``topics``. The greatest ``newest`` of a topic is its greatest event time. The table is written to the
    shared checkpoint folder, and its size grows with the span of time, not with the rows.
    """
    rows = reduce(DataFrame.unionByName, [
        events.where(finite("timestamp")).select(F.lit(i).alias("topic"), "timestamp", arrived_back().alias("back"))
        for i, events in enumerate(topics)])
    firsts = saved(rows.groupBy("topic", _last_end(F.col("timestamp") - F.lit(delay)).alias("passed")).agg(
        F.max("back").alias("first"), F.max("timestamp").alias("newest")), 1)
    # A row that closes one minute lies itself in one of the next few, which must have an entry too.
    ahead = F.explode(F.sequence(F.lit(0), F.lit(int(delay // 60) + 2))).alias("ahead")
    own = F.col("ahead") == 0
    ends = (firsts.select("*", ahead).groupBy("topic", (F.col("passed") + 60 * F.col("ahead")).alias("minute_end"))
            .agg(F.max(F.when(own, F.col("first"))).alias("first"), F.max(F.when(own, F.col("newest"))).alias("newest"))
            .withColumn("back", -F.col("minute_end")))
    # What closes a later minute closes this one as well.
    later = with_prior_max(ends, "first", ["back"], "later", group=["topic"], bucket_width=60 * 4096)
    return saved(later.select("topic", "minute_end", F.greatest("first", "later").alias("closed_at"), "newest"), 1)


def on_time(events: DataFrame, closings: DataFrame, topic: int = 0) -> DataFrame:
    """The rows of a topic that arrived before their minute was closed, by its ``minute_closings``.

    Rows without a usable event time are never late.
    """
    ends = closings.where((F.col("topic") == topic) & F.col("closed_at").isNotNull()).select(
        F.col("minute_end").alias("_end"), F.col("closed_at").alias("_closed_at"))
    in_time = F.col("_closed_at").isNull() | (arrived_back() >= F.col("_closed_at"))
    return (events.withColumn("_end", minute_end_seconds("timestamp").cast("long")).join(ends, "_end", "left")
            .where(in_time).select(*events.columns))


def closed_until(closings: DataFrame, delay: float = WATERMARK_DELAY_SECONDS) -> Column:
    """Scalar: the last minute end, in epoch seconds, that the final watermarks of all topics have passed."""
    newest = closings.groupBy("topic").agg(F.max("newest").alias("newest"))
    return newest.agg(_last_end(F.min("newest") - F.lit(delay)).alias("until")).scalar()


def closed(events: DataFrame, until: Column) -> DataFrame:
    """Rows whose minute ends by ``until``, itself a minute's end; their counts are final."""
    return events.where(is_datable("timestamp") & (F.col("timestamp") * F.lit(1000.0) < until * F.lit(1000)))


def late_events(sources: dict[str, DataFrame], delay: float = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Every row a watermark would drop, with how far behind the newest event it was."""
    parts = []
    for name, df in sources.items():
        marked = with_lateness(df.select("msg_id", "ingest_ts", "timestamp"), delay)
        parts.append(marked.where(F.col("late")).select(
            F.lit(name).alias("source"), "msg_id", minute_start("timestamp").alias("window_start"),
            (F.col("seen_max") - F.col("timestamp")).alias("behind_seconds")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
