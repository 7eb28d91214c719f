"""Fleet and demand reports: chatty devices, per-taxi efficiency, distinct taxis, order times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridfare.functions.cells import (
    event_millis,
    grid_cell,
    hour_start,
    is_on_map,
    minute_start,
    wall_clock_from_millis,
)
from gridfare.operators.events import CELL_MINUTE_KEYS, is_idle, ping_cell_columns
from gridfare.operators.ordering import with_prior_max
from gridfare.operators.pricing import wall_clock_hour

# Two idle pings of one taxi belong to the same idle stretch when no other ping of the taxi
# lies between them and they are at most this many seconds apart (pings arrive every few
# tens of seconds).
IDLE_SESSION_GAP_SECONDS = 120.0
# Width of the time buckets that split each taxi's pings for the ordered scans, so that one
# very busy taxi is spread over many tasks instead of one.
SESSION_BUCKET_SECONDS = 300.0


def chatty_taxis(pings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` taxis with the most pings, with their share of all pings.

    The total is a scalar subquery evaluated once; the ranking is a top-k over per-taxi
    counts, never a sort of raw pings.
    """
    total = pings.agg(F.count(F.lit(1)).alias("total"))
    per_taxi = (pings.where(F.col("details.id").isNotNull())
                .groupBy(F.col("details.id").alias("taxi_id"))
                .agg(F.count(F.lit(1)).alias("n_pings")))
    top = per_taxi.orderBy(F.col("n_pings").desc(), F.col("taxi_id").asc()).limit(n)
    order = Window.orderBy(F.col("n_pings").desc(), F.col("taxi_id").asc())
    ranked = top.withColumn("rank", F.row_number().over(order))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "taxi_id", "n_pings",
                         (F.col("n_pings") / total.scalar()).cast("double").alias("share"))


def taxi_efficiency(pings: DataFrame) -> DataFrame:
    """Per taxi: pings, idle and busy reports, and the busy share of idle-or-busy reports."""
    state = F.col("details.state")
    per_taxi = (pings.where(F.col("details.id").isNotNull())
                .groupBy(F.col("details.id").alias("taxi_id"))
                .agg(F.count(F.lit(1)).alias("n_pings"),
                     F.count_if(state == "idle").alias("n_idle"),
                     F.count_if(state == "busy").alias("n_busy")))
    both = F.col("n_idle") + F.col("n_busy")
    return per_taxi.withColumn("busy_share", F.when(both > 0, F.col("n_busy") / both))


def fleet_activity(pings: DataFrame) -> DataFrame:
    """Distinct taxis, distinct idle taxis and pings per minute.

    Exact distinct counts in two steps: first one row per (minute, taxi) with its ping count
    and an idle flag, then a count per minute. Both steps pre-aggregate map-side, so a chatty
    device is collapsed before any shuffle.
    """
    rows = (pings.where(F.col("timestamp").isNotNull() & F.col("details.id").isNotNull())
            .select(minute_start("timestamp").alias("window_start"), F.col("details.id").alias("taxi_id"),
                    F.coalesce(is_idle(), F.lit(False)).cast("int").alias("idle"))
            .where(F.col("window_start").isNotNull()))
    per_taxi = rows.groupBy("window_start", "taxi_id").agg(
        F.count(F.lit(1)).alias("pings"), F.max("idle").alias("idle"))
    return per_taxi.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("taxis"),
        F.sum("idle").cast("bigint").alias("idle_taxis"),
        F.sum("pings").cast("bigint").alias("pings"))


def approx_distinct_taxis(pings: DataFrame) -> DataFrame:
    """Distinct idle taxis per placed cell and minute, as a double.

    The groups are those of the idle supply series; pings without a taxi id keep their group
    but add no taxi. A cell and minute holds few taxis, so counting one row for each is cheaper
    than a sketch for each, and exact.
    """
    idle = (pings.where(is_idle() & F.col("timestamp").isNotNull())
            .select(*ping_cell_columns(), minute_start("timestamp").alias("window_start"),
                    F.col("details.id").alias("taxi_id"))
            .where(F.col("grid_x").isNotNull() & F.col("grid_y").isNotNull()
                   & F.col("window_start").isNotNull()))
    return idle.groupBy(*CELL_MINUTE_KEYS, "taxi_id").agg(F.lit(1)).groupBy(*CELL_MINUTE_KEYS).agg(
        F.count("taxi_id").cast("double").alias("taxis_est"))


def order_time_distribution(requests: DataFrame) -> DataFrame:
    """Requests per UTC hour of day, distinct orders, and each hour's share of all requests."""
    hour = (F.floor(F.pmod(event_millis("timestamp"), F.lit(86_400_000)) / F.lit(3_600_000))).cast("int")
    per_hour = (requests.where(F.col("timestamp").isNotNull())
                .select(hour.alias("hour"), F.col("details.order_id").alias("order_id"))
                .where(F.col("hour").isNotNull())
                .groupBy("hour")
                .agg(F.count(F.lit(1)).alias("n_requests"), F.count_distinct("order_id").alias("n_orders")))
    total = per_hour.agg(F.sum("n_requests").alias("t"))
    return per_hour.withColumn("share", (F.col("n_requests") / total.scalar()).cast("double"))


def request_outcomes(requests: DataFrame, rides: DataFrame) -> DataFrame:
    """Each requested order with its first finishing report, if any.

    Both sides are reduced to one row per order before the join (``min``/``min_by`` are
    partial aggregates), so a re-sent or hot order never fans out the join.
    """
    requested = (requests.where(F.col("details.order_id").isNotNull())
                 .groupBy(F.col("details.order_id").alias("order_id"))
                 .agg(F.min("timestamp").alias("requested_at")))
    first_done = F.min_by(F.struct(F.col("details.status").alias("status"), F.col("timestamp").alias("done_at")),
                          F.struct(F.col("timestamp").isNull(), F.col("timestamp"), F.col("msg_id")))
    finished = (rides.where(F.col("details.order_id").isNotNull())
                .groupBy(F.col("details.order_id").alias("order_id"))
                .agg(first_done.alias("d")))
    joined = requested.join(finished, "order_id", "left")
    return joined.select("order_id", "requested_at", F.col("d.status").alias("status"),
                         F.col("d.done_at").alias("done_at"),
                         ((F.col("d.done_at") - F.col("requested_at")) / 60).alias("minutes_to_done"))


def completion_rate_by_cell(requests: DataFrame, rides: DataFrame) -> DataFrame:
    """Per map cell and hour of the first request: orders, completed orders and their share.

    An order is placed by its first request (smallest timestamp, then msg_id) and counts as
    completed when its first finishing report has status exactly 'completed'. Both sides are
    reduced to one row per order before they are joined.
    """
    first_request = F.min_by(F.struct(F.col("details.pickup_location.x").alias("x"),
                                      F.col("details.pickup_location.y").alias("y"), F.col("timestamp").alias("t")),
                             F.struct(F.col("timestamp").isNull(), F.col("timestamp"), F.col("msg_id")))
    orders = (requests.where(F.col("details.order_id").isNotNull())
              .groupBy(F.col("details.order_id").alias("order_id")).agg(first_request.alias("r"))
              .select("order_id", grid_cell("r.x").alias("grid_x"), grid_cell("r.y").alias("grid_y"),
                      hour_start("r.t").alias("hour_start"))
              .where(is_on_map("grid_x", "grid_y") & F.col("hour_start").isNotNull()))
    first_done = F.min_by(F.col("details.status"),
                          F.struct(F.col("timestamp").isNull(), F.col("timestamp"), F.col("msg_id")))
    outcomes = (rides.where(F.col("details.order_id").isNotNull())
                .groupBy(F.col("details.order_id").alias("order_id")).agg(first_done.alias("status")))
    joined = orders.join(outcomes, "order_id", "left")
    done = F.coalesce(F.col("status") == F.lit("completed"), F.lit(False))
    per_cell = joined.groupBy("grid_x", "grid_y", "hour_start").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(done).alias("completed"))
    return per_cell.withColumn("completion_rate", (F.col("completed") / F.col("orders")).cast("double"))


def taxi_idle_sessions(pings: DataFrame, max_gap: float = IDLE_SESSION_GAP_SECONDS,
                       bucket_seconds: float = SESSION_BUCKET_SECONDS) -> DataFrame:
    """Per taxi, the stretches of consecutive idle pings: start, end, length and cells crossed.

    A stretch is a run of idle pings of one taxi, in event-time order (then ``msg_id``), with no
    other ping of the taxi between neighbours and at most ``max_gap`` seconds between them. Pings
    without a taxi id or a usable event time are left out; a ping whose state is NULL or not
    exactly 'idle' ends a stretch. This counts one waiting taxi once per stretch instead of once
    per ping.

    Both ordered steps (the previous ping of each ping, then the stretch start of each idle ping)
    are running maxima over fixed time buckets per taxi, so a taxi holding a large share of all
    pings is split over many tasks; the final aggregation is partial before its shuffle.
    """
    order = ["ts", "msg_id"]
    usable = (pings.where(F.col("details.id").isNotNull() & event_millis("timestamp").isNotNull())
              .select("msg_id", F.col("details.id").alias("taxi_id"), F.col("timestamp").alias("ts"),
                      F.coalesce(is_idle(), F.lit(False)).alias("idle"), *ping_cell_columns()))
    # The greatest (ts, msg_id, idle) before a row is exactly the taxi's previous ping.
    keyed = usable.withColumn("_key", F.struct("ts", "msg_id", "idle"))
    with_prev = with_prior_max(keyed, "_key", order, "_prev", position=F.col("ts"), group=["taxi_id"],
                               bucket_width=bucket_seconds)
    prev = F.col("_prev")
    starts = prev.isNull() | ~prev.getField("idle") | (F.col("ts") - prev.getField("ts") > F.lit(float(max_gap)))
    idle = (with_prev.where(F.col("idle"))
            .withColumn("_start", F.when(starts, F.struct("ts", "msg_id")))
            .drop("_key", "_prev"))
    # Each idle ping's stretch is named by the latest stretch start at or before it.
    with_start = with_prior_max(idle, "_start", order, "_prior_start", position=F.col("ts"), group=["taxi_id"],
                                bucket_width=bucket_seconds)
    session = F.coalesce(F.col("_start"), F.col("_prior_start"))
    place = F.struct(F.col("ts"), F.col("msg_id"))
    cell = F.struct("grid_x", "grid_y")
    sessions = (with_start.withColumn("_session", session)
                .groupBy("taxi_id", "_session")
                .agg(F.min("ts").alias("_first_ts"), F.max("ts").alias("_last_ts"),
                     F.count(F.lit(1)).alias("pings"),
                     F.count_distinct("grid_x", "grid_y").alias("distinct_cells"),
                     F.min_by(cell, place).alias("_first_cell"), F.max_by(cell, place).alias("_last_cell")))
    return sessions.select(
        "taxi_id",
        wall_clock_from_millis(event_millis("_first_ts")).alias("session_start"),
        wall_clock_from_millis(event_millis("_last_ts")).alias("session_end"),
        (F.col("_last_ts") - F.col("_first_ts")).alias("duration_seconds"),
        "pings", "distinct_cells",
        F.col("_first_cell.grid_x").alias("first_grid_x"), F.col("_first_cell.grid_y").alias("first_grid_y"),
        F.col("_last_cell.grid_x").alias("last_grid_x"), F.col("_last_cell.grid_y").alias("last_grid_y"),
    )


def idle_wait_by_cell(sessions: DataFrame) -> DataFrame:
    """Per map cell and hour where idle stretches end: how many ended, and how long they lasted.

    ``sessions`` is ``taxi_idle_sessions``; a stretch belongs to the cell of its last idle ping
    and the hour of its end, where the taxi took a ride, went off duty or fell silent. One
    aggregation over stretches, partial before its shuffle.
    """
    on_map = sessions.where(is_on_map("last_grid_x", "last_grid_y"))
    return (on_map.withColumn("hour_start", wall_clock_hour(F.col("session_end")))
            .groupBy(F.col("last_grid_x").alias("grid_x"), F.col("last_grid_y").alias("grid_y"), "hour_start")
            .agg(F.count(F.lit(1)).alias("stretches"),
                 F.count_distinct("taxi_id").alias("taxis"),
                 F.avg("duration_seconds").alias("avg_duration_seconds"),
                 F.max("duration_seconds").alias("max_duration_seconds"),
                 F.avg("pings").alias("avg_pings")))
