"""What riders were quoted, where their rides went and what the rides earned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfare.functions.cells import finite, grid_cell, hour_start
from gridfare.operators.events import CELL_KEYS, is_completed, pickup_cell_columns
from gridfare.operators.ordering import with_prior_max

# Requests and fares of one cell are put in order within stretches of this length.
QUOTE_BUCKET_SECONDS = 60.0


def quoted(requests: DataFrame, fares: DataFrame) -> DataFrame:
    """Adds ``fare`` and ``fare_window`` to ``requests(msg_id, grid_x, grid_y, asked_at, ...)``.

    The quote is the cell's fare with the newest window, then the greatest ``msg_id``, among those
    that had arrived by ``asked_at`` (epoch seconds); a NULL fare reads as 0. Both are NULL before a
    cell's first fare, and for requests without a cell or a finite time.

    Requests and fares are lined up by time and each request takes the greatest
    ``(window, msg_id, fare)`` before it, so no request is paired with all fares of its cell.
    """
    offer = F.struct(F.col("window_start").alias("fare_window"), F.col("msg_id").alias("fare_msg"),
                     F.coalesce("fare", F.lit(0).cast("bigint")).alias("fare"))
    arrived = fares.where(F.col("grid_x").isNotNull() & F.col("grid_y").isNotNull()).select(
        *CELL_KEYS, (F.unix_micros("ingest_ts") / F.lit(1e6)).alias("at"), F.lit(0).alias("asks"), "msg_id",
        offer.alias("offer"))
    usable = F.col("grid_x").isNotNull() & F.col("grid_y").isNotNull() & finite("asked_at")
    asked = requests.where(usable).select(
        *CELL_KEYS, F.col("asked_at").alias("at"), F.lit(1).alias("asks"), "msg_id", F.struct("*").alias("request"))
    lined_up = with_prior_max(arrived.unionByName(asked, allowMissingColumns=True), "offer", ["at", "asks", "msg_id"],
                              "shown", group=CELL_KEYS, bucket_width=QUOTE_BUCKET_SECONDS)
    found = lined_up.where("asks = 1").select("request.*", "shown.fare", "shown.fare_window")
    return found.unionByName(requests.where(~usable), allowMissingColumns=True)


def quote_ride_requests(requests: DataFrame, fares: DataFrame) -> DataFrame:
    """Each request with the fare the map showed for its pickup cell when the rider asked."""
    asked = requests.select("msg_id", F.col("details.order_id").alias("order_id"), *pickup_cell_columns(),
                            F.col("timestamp").alias("asked_at"))
    return quoted(asked, fares).select("msg_id", "order_id", *CELL_KEYS, "fare", "fare_window")


def _first_per_order(events: DataFrame, **columns: Column) -> DataFrame:
    """One row per order: ``columns`` of its earliest row, ties to the smaller ``msg_id``.

    The minimum is a partial aggregate, so re-sent copies are dropped before the shuffle.
    """
    first = F.min(F.struct("timestamp", "msg_id", *[c.alias(name) for name, c in columns.items()]))
    return (events.where(F.col("timestamp").isNotNull() & F.col("details.order_id").isNotNull())
            .groupBy(F.col("details.order_id").alias("order_id")).agg(first.alias("first"))
            .select("order_id", "first.*"))


def first_requests(requests: DataFrame) -> DataFrame:
    """``(order_id, msg_id, asked_at, from_x, from_y, to_x, to_y)``: each order's first request and its cells."""
    first = _first_per_order(requests, **{
        f"{end}_{axis}": grid_cell(f"details.{point}.{axis}")
        for end, point in (("from", "pickup_location"), ("to", "dropoff_location")) for axis in ("x", "y")})
    return first.withColumnRenamed("timestamp", "asked_at")


def first_reports(rides: DataFrame) -> DataFrame:
    """``(order_id, done_at, completed, cancelled)``: each order's first finishing report."""
    first = _first_per_order(rides, completed=F.coalesce(is_completed(), F.lit(False)),
                             cancelled=F.coalesce(F.col("details.status") == "cancelled", F.lit(False)))
    return first.select("order_id", F.col("timestamp").alias("done_at"), "completed", "cancelled")


def ride_flows(requests: DataFrame, rides: DataFrame) -> DataFrame:
    """Orders, completed rides and mean minutes to finish per pickup cell, dropoff cell and hour of request."""
    ends = ["from_x", "from_y", "to_x", "to_y"]
    placed = first_requests(requests).dropna(subset=ends)
    minutes = F.when(F.col("completed"), (F.col("done_at") - F.col("asked_at")) / F.lit(60.0))
    return (placed.join(first_reports(rides), "order_id", "left")
            .groupBy(*ends, hour_start("asked_at").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_orders"), F.count_if("completed").alias("n_completed"),
                 F.avg(minutes).alias("avg_minutes")))


def ride_revenue(requests: DataFrame, rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Completed rides and the fares quoted for them, per pickup cell and hour of finishing."""
    orders = first_requests(requests).select(
        "order_id", "msg_id", "asked_at", F.col("from_x").alias("grid_x"), F.col("from_y").alias("grid_y"))
    completed = first_reports(rides).where("completed").select("order_id", "done_at")
    sold = orders.dropna(subset=CELL_KEYS).join(completed, "order_id")
    price = F.coalesce("fare", F.lit(0).cast("bigint"))
    return (quoted(sold, fares).groupBy(*CELL_KEYS, hour_start("done_at").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_rides"), F.count_if(price == 0).alias("n_unpriced"),
                 F.sum(price).alias("revenue")))


def fare_response(requests: DataFrame, rides: DataFrame, fares: DataFrame, band: int = 1000) -> DataFrame:
    """How orders end, by the fare their riders were quoted, in bands of ``band``.

    ``fare_from`` is where a band starts, NULL for orders without a price. ``completed_share`` leaves out
    orders that have not ended.
    """
    orders = first_requests(requests).select("order_id", "msg_id", "asked_at", F.col("from_x").alias("grid_x"), F.col("from_y").alias("grid_y"))
    ended = quoted(orders, fares).join(first_reports(rides), "order_id", "left")
    fare = F.when(F.col("fare") != 0, F.col("fare"))
    counts = ended.groupBy((fare - F.pmod(fare, F.lit(band))).cast("bigint").alias("fare_from")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.count_if("completed").alias("n_completed"), F.count_if("cancelled").alias("n_cancelled"),
        F.count_if(F.col("done_at").isNull()).alias("n_open"))
    closed = F.col("n_orders") - F.col("n_open")
    return counts.withColumn("completed_share", F.when(closed > 0, F.col("n_completed") / closed))
