"""Finding a taxi for each ride request."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfare.functions.cells import CELL_SIZE, GRID_CELLS, finite, grid_cell, is_on_map
from gridfare.operators.events import is_idle
from gridfare.operators.ordering import with_prior_max
from gridfare.scratch import saved

# A report older than this no longer tells where a taxi is.
REPORT_SECONDS = 60.0
# The first search reaches as far as taxis are apart on average, each further one so many times as far. Requests
# that found a taxi take no part in wider searches.
WIDER = 8 / 3
# Searches widen until the requests left can meet every free taxi of their minute in so many pairs for each request.
PAIRS_EACH = 20


def free_stretches(pings: DataFrame, max_age: float = REPORT_SECONDS) -> DataFrame:
    """``(taxi_id, taxi_x, taxi_y, since, until)``: each idle report on the map and when the taxi's next one came.

    Reports at the same time count in ``msg_id`` order, and only the last of them is kept. ``until``
    is NULL after a taxi's last report.
    """
    place = F.col("details.location")
    reports = pings.where(F.col("details.id").isNotNull() & finite("timestamp")).select(
        F.col("details.id").alias("taxi_id"), place["x"].alias("taxi_x"), place["y"].alias("taxi_y"),
        F.col("timestamp").alias("since"), F.coalesce(is_idle(), F.lit(False)).alias("idle"),
        (-F.col("timestamp")).alias("back"), (-F.col("msg_id")).alias("back_id"))
    # Backwards in time, the greatest earlier value belongs to the next report.
    followed = with_prior_max(reports, "back", ["back", "back_id"], "next", group=["taxi_id"], bucket_width=5 * max_age)
    until = -F.col("next")
    return (followed.where(F.col("idle") & is_on_map(grid_cell("taxi_x"), grid_cell("taxi_y")))
            .select("taxi_id", "taxi_x", "taxi_y", "since", until.alias("until"))
            .where(F.col("until").isNull() | (F.col("until") > F.col("since"))))


def square(place: Column, reach: float) -> Column:
    """Number of the search square along one axis. Squares are a little over twice as wide as the reach."""
    return F.floor(place / F.lit(2.002 * reach))


def squares_around(place: Column, reach: float) -> Column:
    """The squares that hold everything up to ``reach`` away along one axis: two at most."""
    around = F.lit(1.001 * reach)  # so that rounding leaves out nothing within reach
    return F.array_distinct(F.array(square(place - around, reach), square(place + around, reach)))


def _in_slots(asked: DataFrame, free: DataFrame, max_age: float) -> tuple[DataFrame, DataFrame]:
    """Both with the ``slot`` of time that they meet in."""

    def slot(seconds: Column) -> Column:
        return F.floor(seconds / F.lit(max_age))

    last = F.least(F.col("until"), F.col("since") + F.lit(max_age))
    return (asked.withColumn("slot", slot(F.col("asked_at"))),
            free.withColumn("slot", F.explode(F.sequence(slot(F.col("since")), slot(last)))))


def _all_pairs(asked: DataFrame, free: DataFrame, max_age: float) -> float:
    """How many pairs a search that reaches everywhere compares."""
    here, there = (rows.groupBy("slot").agg(F.count("*").cast("double").alias(name))
                   for rows, name in zip(_in_slots(asked, free, max_age), ("requests", "taxis")))
    return here.join(there, "slot").agg(F.sum(F.col("requests") * F.col("taxis"))).first()[0] or 0.0


def _nearest(asked: DataFrame, free: DataFrame, reach: float | None, max_age: float) -> DataFrame:
    """``(msg_id, best)``: the nearest free taxi up to ``reach`` away, or anywhere if that is None."""
    (here, there), keys = _in_slots(asked, free, max_age), ["slot"]
    if reach:
        for axis in ("x", "y"):
            here = here.withColumn(f"cell_{axis}", F.explode(squares_around(F.col(axis), reach)))
            there = there.withColumn(f"cell_{axis}", square(F.col(f"taxi_{axis}"), reach))
            keys.append(f"cell_{axis}")
    is_free = ((F.col("since") <= F.col("asked_at")) & (F.col("asked_at") - F.col("since") <= F.lit(max_age))
               & (F.col("until").isNull() | (F.col("asked_at") < F.col("until"))))
    dx, dy = F.col("x") - F.col("taxi_x"), F.col("y") - F.col("taxi_y")
    offers = here.join(there, keys).where(is_free).select(
        "msg_id", F.struct(F.sqrt(dx * dx + dy * dy).alias("distance"), "taxi_id").alias("offer"))
    best = offers.groupBy("msg_id").agg(F.min("offer").alias("best"))
    return best.where(F.col("best.distance") <= reach) if reach else best


def nearest_idle_taxi(requests: DataFrame, pings: DataFrame, max_age: float = REPORT_SECONDS) -> DataFrame:
    """Each request on the map with the closest taxi that was free when the rider asked, and how far away it was.

    A taxi is free if its last report by then is at most ``max_age`` seconds old, idle and on the map;
    ties go to the smaller id. Both are NULL if no taxi was free. Requests without a time or off the
    map are left out. One taxi may be the closest for several requests.

    The search looks in the squares around the request first and widens for those that found none, until
    so few are left that they can be compared with every free taxi of their minute. Each step's result is written to the
    shared checkpoint folder.
    """
    pickup = F.col("details.pickup_location")
    on_map = requests.where(F.col("timestamp").isNotNull() & is_on_map(grid_cell(pickup["x"]), grid_cell(pickup["y"]))).select(
        "msg_id", F.col("details.order_id").alias("order_id"), F.col("timestamp").alias("asked_at"),
        pickup["x"].alias("x"), pickup["y"].alias("y"))
    free = saved(free_stretches(pings, max_age))
    left = on_map.where(finite("asked_at")).drop("order_id")
    taxis = free.agg(F.approx_count_distinct("taxi_id")).first()[0]
    side = GRID_CELLS * CELL_SIZE
    reach, pairs, found = side / max(taxis, 1) ** 0.5, PAIRS_EACH * left.count(), []
    while reach < side and _all_pairs(left, free, max_age) > pairs:
        found.append(saved(_nearest(left, free, reach, max_age)))
        left = saved(left.join(found[-1], "msg_id", "left_anti"))
        reach *= WIDER
    found = reduce(DataFrame.unionByName, [*found, saved(_nearest(left, free, None, max_age))])
    return on_map.join(found, "msg_id", "left").select("msg_id", "order_id", "best.taxi_id", "best.distance")
