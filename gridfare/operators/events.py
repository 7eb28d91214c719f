"""Flat events, exact filters and data-quality counts over the landed topic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfare.functions.cells import cell_placement, event_time, grid_cell, minute_start

IDLE_STATE = "idle"            # the only telemetry state that counts as supply
COMPLETED_STATUS = "completed"  # the only finished-ride status that counts as served

CELL_KEYS = ["grid_x", "grid_y"]
CELL_MINUTE_KEYS = ["grid_x", "grid_y", "window_start"]


def is_idle(state: str = "details.state"):
    """Exact, case- and space-sensitive match (NULL for a NULL state, which filters as false).

    Kept a plain equality so Parquet can push it into the scan as a nested predicate.
    """
    return F.col(state) == F.lit(IDLE_STATE)


def is_completed(status: str = "details.status"):
    """Exact match of 'completed'; pushed into the scan like ``is_idle``."""
    return F.col(status) == F.lit(COMPLETED_STATUS)


def ping_cell_columns():
    return [grid_cell("details.location.x").alias("grid_x"), grid_cell("details.location.y").alias("grid_y")]


def pickup_cell_columns():
    return [grid_cell("details.pickup_location.x").alias("grid_x"),
            grid_cell("details.pickup_location.y").alias("grid_y")]


def flatten_pings(pings: DataFrame) -> DataFrame:
    """One flat row per ping: taxi, state, position, cell, event time and minute."""
    return pings.select(
        "msg_id",
        F.col("details.id").alias("taxi_id"),
        F.col("details.state").alias("state"),
        F.col("details.location.x").alias("x"),
        F.col("details.location.y").alias("y"),
        *ping_cell_columns(),
        event_time("timestamp").alias("event_time"),
        minute_start("timestamp").alias("window_start"),
    )


def flatten_rides(requests: DataFrame, rides: DataFrame) -> DataFrame:
    """Requests and finished rides in one shape, tagged by ``kind``, with pickup cell and minute."""

    def shape(df: DataFrame, kind: str, status) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"),
            "msg_id",
            F.col("details.order_id").alias("order_id"),
            F.col("details.client_id").alias("client_id"),
            status.alias("status"),
            F.col("details.pickup_location.x").alias("pickup_x"),
            F.col("details.pickup_location.y").alias("pickup_y"),
            *pickup_cell_columns(),
            minute_start("timestamp").alias("window_start"),
        )

    return shape(requests, "request", F.lit(None).cast("string")).unionByName(
        shape(rides, "done", F.col("details.status")))


def idle_pings(pings: DataFrame) -> DataFrame:
    """Pings whose state is exactly 'idle', the supply side of pricing."""
    return pings.where(is_idle()).select(
        "msg_id", F.col("details.id").alias("taxi_id"), *ping_cell_columns(),
        minute_start("timestamp").alias("window_start"))


def completed_ride_events(rides: DataFrame) -> DataFrame:
    """Finished rides whose status is exactly 'completed', by pickup cell and minute of completion."""
    return rides.where(is_completed()).select(
        "msg_id", F.col("details.order_id").alias("order_id"), *pickup_cell_columns(),
        minute_start("timestamp").alias("window_start"))


def off_map_events(pings: DataFrame, requests: DataFrame, rides: DataFrame) -> DataFrame:
    """Rows per table and placement: on the map, off it, or not placeable at all."""

    def placed(df: DataFrame, source: str, point: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"),
                         cell_placement(f"{point}.x", f"{point}.y").alias("placement"))

    union = (placed(pings, "taxi_pings", "details.location")
             .unionByName(placed(requests, "ride_requests", "details.pickup_location"))
             .unionByName(placed(rides, "ride_done", "details.pickup_location")))
    return union.groupBy("source", "placement").agg(F.count(F.lit(1)).alias("n_rows"))


def _near_miss(value, target: str):
    """Not exactly ``target`` but equal to it after trimming white space and lower-casing."""
    cleaned = F.lower(F.regexp_replace(value, r"(?U)^\s+|\s+$", ""))
    return (value != F.lit(target)) & (cleaned == F.lit(target))


def filter_near_misses(pings: DataFrame, rides: DataFrame) -> DataFrame:
    """State and status values the exact filters reject though they differ only in case or spaces."""
    states = (pings.select(F.lit("taxi_pings").alias("source"), F.col("details.state").alias("value"))
              .where(_near_miss(F.col("value"), IDLE_STATE)))
    statuses = (rides.select(F.lit("ride_done").alias("source"), F.col("details.status").alias("value"))
                .where(_near_miss(F.col("value"), COMPLETED_STATUS)))
    return states.unionByName(statuses).groupBy("source", "value").agg(F.count(F.lit(1)).alias("n_rows"))
