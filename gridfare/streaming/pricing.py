"""Continuous counts and fares: windowed aggregates joined on the window itself.

Each input is counted per cell and one-minute event-time window with a watermark, in append
mode, so a window is emitted once, after the watermark passes its end, and its state is
dropped. The two counts are joined on (cell, window), which lets the join evict its state
by the same watermark. Fares are priced with the batch jobs' own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfare.functions.cells import wall_clock_from_micros
from gridfare.functions.prices import completion_price, surge_price
from gridfare.operators.events import is_completed, is_idle, pickup_cell_columns, ping_cell_columns

WINDOW = "1 minute"
_JOIN_KEYS = ["grid_x", "grid_y", "window"]


def windowed_counts(events: DataFrame, keep: Column, cells: list[Column], name: str) -> DataFrame:
    """Kept rows per cell and event-time minute; NULL cell parts form their own groups.

    Rows are counted with ``count_if`` and empty groups dropped after the aggregate, rather
    than filtered first: a filter would be pushed below the watermark, and then only kept rows
    would advance event time. This way every row of the topic moves the watermark.
    """
    counted = (events.groupBy(*cells, F.window("event_time", WINDOW).alias("window"))
               .agg(F.count_if(F.coalesce(keep, F.lit(False))).alias(name)))
    return counted.where(F.col(name) > 0)


def idle_supply_stream(pings: DataFrame) -> DataFrame:
    return windowed_counts(pings, is_idle(), ping_cell_columns(), "taxi_count")


def ride_demand_stream(requests: DataFrame) -> DataFrame:
    return windowed_counts(requests, F.lit(True), pickup_cell_columns(), "order_count")


def completed_rides_stream(rides: DataFrame) -> DataFrame:
    return windowed_counts(rides, is_completed(), pickup_cell_columns(), "completed_rides_count")


def window_start() -> Column:
    """The window's start as UTC wall clock, whatever the session zone."""
    return wall_clock_from_micros(F.unix_micros(F.col("window.start"))).alias("window_start")


def flat_counts(counts: DataFrame, name: str) -> DataFrame:
    return counts.select("grid_x", "grid_y", window_start(), name)


def surge_fares_stream(pings: DataFrame, requests: DataFrame) -> DataFrame:
    """Inner join of idle supply and demand per placed cell and closed minute, priced."""
    placed = F.col("grid_x").isNotNull() & F.col("grid_y").isNotNull()
    supply = idle_supply_stream(pings).where(placed)
    demand = ride_demand_stream(requests).where(placed)
    joined = supply.join(demand, _JOIN_KEYS, "inner")
    return joined.select("grid_x", "grid_y", window_start(), F.col("taxi_count").alias("taxis"),
                         F.col("order_count").alias("orders"),
                         surge_price(F.col("order_count"), F.col("taxi_count")).alias("fare"))


def completion_fares_stream(rides: DataFrame, requests: DataFrame) -> DataFrame:
    """Left join of demand onto completions per cell and closed minute, priced."""
    placed = F.col("grid_x").isNotNull() & F.col("grid_y").isNotNull()
    completed = completed_rides_stream(rides)
    demand = ride_demand_stream(requests).where(placed)
    joined = completed.join(demand, _JOIN_KEYS, "left")
    requests_seen = F.coalesce(F.col("order_count"), F.lit(0).cast("bigint"))
    return joined.select("grid_x", "grid_y", window_start(), "completed_rides_count",
                         requests_seen.alias("request_count"),
                         completion_price(requests_seen, F.col("completed_rides_count")).alias("fare"))


def late_rows_by_operator(query) -> list[int]:
    """Rows each stateful operator dropped as late so far, in the order progress reports them.

    For the fare jobs the first operators are the per-input window counts, so the list tells
    how many late rows each input lost.
    """
    totals: list[int] = []
    for progress in query.recentProgress:
        ops = progress.get("stateOperators", []) if isinstance(progress, dict) else progress.stateOperators
        for i, op in enumerate(ops):
            value = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else op.numRowsDroppedByWatermark
            if i >= len(totals):
                totals.append(0)
            totals[i] += int(value or 0)
    return totals


def late_rows_dropped(query) -> int:
    """Rows the query's stateful operators dropped as late so far (from recent progress)."""
    return sum(late_rows_by_operator(query))
