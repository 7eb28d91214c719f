"""Per cell and minute counts: supply, demand, completions and the combined activity series.

Every count is a single hash aggregation with a map-side partial count, so a hot cell or a
chatty device is pre-aggregated before the shuffle and only one row per key and task moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfare.functions.cells import minute_start
from gridfare.operators.events import (
    CELL_MINUTE_KEYS,
    is_completed,
    is_idle,
    pickup_cell_columns,
    ping_cell_columns,
)


def _count_per_cell_minute(events: DataFrame, count_name: str) -> DataFrame:
    return events.groupBy(*CELL_MINUTE_KEYS).agg(F.count(F.lit(1)).alias(count_name))


def supply_events(pings: DataFrame) -> DataFrame:
    """Idle pings as (cell, minute) rows; rows without an event time are dropped."""
    return (pings.where(is_idle() & F.col("timestamp").isNotNull())
            .select(*ping_cell_columns(), minute_start("timestamp").alias("window_start"))
            .where(F.col("window_start").isNotNull()))


def demand_events(requests: DataFrame) -> DataFrame:
    """Ride requests as (pickup cell, minute) rows."""
    return (requests.where(F.col("timestamp").isNotNull())
            .select(*pickup_cell_columns(), minute_start("timestamp").alias("window_start"))
            .where(F.col("window_start").isNotNull()))


def completion_events(rides: DataFrame) -> DataFrame:
    """Completed rides as (pickup cell, minute of completion) rows."""
    return (rides.where(is_completed() & F.col("timestamp").isNotNull())
            .select(*pickup_cell_columns(), minute_start("timestamp").alias("window_start"))
            .where(F.col("window_start").isNotNull()))


def idle_supply(pings: DataFrame) -> DataFrame:
    """Idle pings per cell and minute: pings, not distinct taxis; NULL cell parts group together."""
    return _count_per_cell_minute(supply_events(pings), "taxi_count")


def ride_demand(requests: DataFrame) -> DataFrame:
    """Ride requests per pickup cell and minute; re-sent copies count again."""
    return _count_per_cell_minute(demand_events(requests), "order_count")


def completed_ride_counts(rides: DataFrame) -> DataFrame:
    """Completed rides per pickup cell and minute of completion."""
    return _count_per_cell_minute(completion_events(rides), "completed_rides_count")


def cell_activity(pings: DataFrame, requests: DataFrame, rides: DataFrame) -> DataFrame:
    """Idle and busy pings, requests and completions side by side per cell and minute.

    The three inputs are unioned as flagged rows and counted in one aggregation, so the
    series costs one shuffle instead of three aggregations and two outer joins.
    """
    state = F.col("details.state")
    pings_flagged = (pings.where(F.col("timestamp").isNotNull() & state.isin("idle", "busy"))
                     .select(*ping_cell_columns(), minute_start("timestamp").alias("window_start"),
                             F.when(state == "idle", 1).otherwise(0).alias("idle"),
                             F.when(state == "busy", 1).otherwise(0).alias("busy"),
                             F.lit(0).alias("request"), F.lit(0).alias("done")))
    requests_flagged = demand_events(requests).select(
        *CELL_MINUTE_KEYS, F.lit(0).alias("idle"), F.lit(0).alias("busy"),
        F.lit(1).alias("request"), F.lit(0).alias("done"))
    done_flagged = completion_events(rides).select(
        *CELL_MINUTE_KEYS, F.lit(0).alias("idle"), F.lit(0).alias("busy"),
        F.lit(0).alias("request"), F.lit(1).alias("done"))
    flagged = (pings_flagged.unionByName(requests_flagged).unionByName(done_flagged)
               .where(F.col("grid_x").isNotNull() & F.col("grid_y").isNotNull()
                      & F.col("window_start").isNotNull()))
    return flagged.groupBy(*CELL_MINUTE_KEYS).agg(
        F.sum("idle").cast("bigint").alias("idle_pings"),
        F.sum("busy").cast("bigint").alias("busy_pings"),
        F.sum("request").cast("bigint").alias("requests"),
        F.sum("done").cast("bigint").alias("completed"),
    )
