"""The two pricing jobs and the reports built on their fares.

Both jobs aggregate each input to one row per cell and minute before joining, so the join
moves aggregated rows only. The aggregates are hash-partitioned on the join keys, which the
join reuses without another exchange; AQE turns it into a broadcast join at run time when
one side turns out small.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridfare.functions.cells import is_on_map
from gridfare.functions.prices import completion_price, surge_price
from gridfare.operators.counts import completed_ride_counts, demand_events, idle_supply, ride_demand, supply_events
from gridfare.operators.events import CELL_KEYS, CELL_MINUTE_KEYS

FARE_COLUMNS = ["grid_x", "grid_y", "window_start", "taxis", "orders", "fare"]

#: A fare from the columns of orders and idle taxis of a cell-minute, in that order.
PriceRule = Callable[[Column, Column], Column]


def _placed(df: DataFrame) -> DataFrame:
    return df.where(F.col("grid_x").isNotNull() & F.col("grid_y").isNotNull())


def price_surge(supply: DataFrame, demand: DataFrame, price: PriceRule = surge_price) -> DataFrame:
    """Inner-join idle supply and demand counts and price each cell-minute."""
    joined = _placed(supply).join(_placed(demand), CELL_MINUTE_KEYS, "inner")
    return joined.select(
        *CELL_MINUTE_KEYS,
        F.col("taxi_count").alias("taxis"),
        F.col("order_count").alias("orders"),
        price(F.col("order_count"), F.col("taxi_count")).alias("fare"),
    )


def surge_fares(pings: DataFrame, requests: DataFrame, price: PriceRule = surge_price) -> DataFrame:
    """Demand-over-supply fare per cell and minute; cells with only one side get no fare."""
    return price_surge(idle_supply(pings), ride_demand(requests), price)


def backtest_price_rules(surge: DataFrame, rules: Mapping[str, PriceRule]) -> DataFrame:
    """Per rule and map cell, the fares each rule would have set beside those of ``surge``.

    ``surge`` is ``surge_fares``. ``n_changed`` counts the minutes whose fare differs from the one in
    ``surge``; two NULL fares are equal. All rules are tried in one pass over the counted minutes.
    """
    tried = F.array(*[F.struct(F.lit(name).alias("rule"), rule(F.col("orders"), F.col("taxis")).cast("bigint").alias("tried"))
                      for name, rule in rules.items()])
    return (surge.where(is_on_map("grid_x", "grid_y")).select(*CELL_KEYS, "fare", F.inline(tried))
            .groupBy("rule", *CELL_KEYS)
            .agg(F.count(F.lit(1)).alias("n_minutes"), F.count("tried").alias("n_priced"),
                 F.avg("tried").alias("avg_fare"), F.max("tried").alias("max_fare"),
                 F.count_if(~F.col("tried").eqNullSafe(F.col("fare"))).alias("n_changed")))


def fare_corrections(published: DataFrame, corrected: DataFrame) -> DataFrame:
    """The rows of ``corrected`` that were not published, or with other counts, beside the published values.

    Both are fares as ``surge_fares`` returns them.
    """
    values = ["taxis", "orders", "fare"]
    old = published.select(*CELL_MINUTE_KEYS, *[F.col(c).alias(f"old_{c}") for c in values])
    same = F.col("taxis").eqNullSafe(F.col("old_taxis")) & F.col("orders").eqNullSafe(F.col("old_orders"))
    return corrected.join(old, CELL_MINUTE_KEYS, "left").where(~same).select(
        *FARE_COLUMNS, *[f"old_{c}" for c in values])


def price_completion(completed: DataFrame, demand: DataFrame) -> DataFrame:
    """Left-join requests onto completions and price each cell-minute with a completion."""
    joined = completed.join(_placed(demand), CELL_MINUTE_KEYS, "left")
    requests = F.coalesce(F.col("order_count"), F.lit(0).cast("bigint"))
    return joined.select(
        *CELL_MINUTE_KEYS,
        "completed_rides_count",
        requests.alias("request_count"),
        completion_price(requests, F.col("completed_rides_count")).alias("fare"),
    )


def completion_fares(rides: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests-over-completions fare per pickup cell and minute of completed rides."""
    return price_completion(completed_ride_counts(rides), ride_demand(requests))


def unpriced_demand(pings: DataFrame, requests: DataFrame) -> DataFrame:
    """Cell-minutes with requests but no idle ping, which the surge job leaves unpriced."""
    demand = _placed(ride_demand(requests))
    supply = _placed(idle_supply(pings)).select(*CELL_MINUTE_KEYS)
    return demand.join(supply, CELL_MINUTE_KEYS, "left_anti").select(
        *CELL_MINUTE_KEYS, F.col("order_count").alias("orders"))


def supply_demand_gap(pings: DataFrame, requests: DataFrame) -> DataFrame:
    """Per placed cell-minute with idle pings or requests: both counts, supply minus demand,
    and whether the surge rule prices it (it needs both sides).

    Supply and demand rows are unioned as flagged rows and counted in one aggregation with a
    map-side partial sum, so a hot cell is pre-aggregated and the job costs one shuffle
    instead of two aggregations and a full outer join.
    """
    flagged = (supply_events(pings).select(*CELL_MINUTE_KEYS, F.lit(1).alias("s"), F.lit(0).alias("d"))
               .unionByName(demand_events(requests).select(*CELL_MINUTE_KEYS, F.lit(0).alias("s"),
                                                            F.lit(1).alias("d"))))
    counted = _placed(flagged).groupBy(*CELL_MINUTE_KEYS).agg(
        F.sum("s").cast("bigint").alias("idle_pings"), F.sum("d").cast("bigint").alias("requests"))
    return counted.select(
        *CELL_MINUTE_KEYS, "idle_pings", "requests",
        (F.col("idle_pings") - F.col("requests")).alias("gap"),
        ((F.col("idle_pings") > 0) & (F.col("requests") > 0)).alias("in_surge"),
    )


def surge_vs_completion(surge: DataFrame, completion: DataFrame) -> DataFrame:
    """Both fares side by side for every placed cell-minute that either rule prices."""
    left = _placed(surge).select(*CELL_MINUTE_KEYS, F.lit(True).alias("in_surge"),
                                 F.col("fare").alias("surge_fare"))
    right = _placed(completion).select(*CELL_MINUTE_KEYS, F.lit(True).alias("in_completion"),
                                       F.col("fare").alias("completion_fare"))
    joined = left.join(right, CELL_MINUTE_KEYS, "full_outer")
    return joined.select(
        *CELL_MINUTE_KEYS,
        F.coalesce("in_surge", F.lit(False)).alias("in_surge"),
        F.coalesce("in_completion", F.lit(False)).alias("in_completion"),
        "surge_fare", "completion_fare",
    )


def fare_history_by_cell(surge: DataFrame) -> DataFrame:
    """Each priced cell-minute with the cell's previous priced minute and its fare.

    The window runs over aggregated fare rows (cells times minutes), never over raw events.
    """
    w = Window.partitionBy(*CELL_KEYS).orderBy("window_start")
    return surge.select(
        *CELL_MINUTE_KEYS, "fare",
        F.lag("window_start").over(w).alias("prev_window_start"),
        F.lag("fare").over(w).alias("prev_fare"),
    )


def wall_clock_hour(ntz) -> F.Column:
    """Start of the hour of a wall-clock value, by interval arithmetic (no time zone involved)."""
    seconds = F.extract(F.lit("SECOND"), ntz).cast("decimal(18,6)")  # with its fraction
    return ntz - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ntz), seconds)


def hourly_fare_summary(surge: DataFrame) -> DataFrame:
    """Per map cell and hour: priced minutes, NULL fares, mean and top fare."""
    on_map = surge.where(is_on_map("grid_x", "grid_y"))
    return (on_map.withColumn("hour_start", wall_clock_hour(F.col("window_start")))
            .groupBy(*CELL_KEYS, "hour_start")
            .agg(F.count(F.lit(1)).alias("priced_minutes"),
                 F.count_if(F.col("fare").isNull()).alias("null_fares"),
                 F.avg("fare").alias("avg_fare"),
                 F.max("fare").alias("max_fare")))


def fare_volatility_by_cell(history: DataFrame) -> DataFrame:
    """Per map cell and hour: how often the surge fare moved between priced minutes, and by how much.

    ``history`` is ``fare_history_by_cell``; a change compares a fare with the cell's previous
    priced minute, both non-NULL.
    """
    on_map = history.where(is_on_map("grid_x", "grid_y"))
    both = F.col("fare").isNotNull() & F.col("prev_fare").isNotNull()
    step = F.when(both, F.abs(F.col("fare") - F.col("prev_fare")))
    return (on_map.withColumn("hour_start", wall_clock_hour(F.col("window_start")))
            .groupBy(*CELL_KEYS, "hour_start")
            .agg(F.count(F.lit(1)).alias("priced_minutes"),
                 F.count_if(both).alias("compared"),
                 F.count_if(both & (F.col("fare") != F.col("prev_fare"))).alias("changes"),
                 F.avg(step).alias("mean_abs_change"),
                 F.max(step).alias("max_abs_change")))
