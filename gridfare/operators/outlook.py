"""Demand per map cell in the next quarter of an hour, as it could be foretold at a given time.

What is known at a time are the events that had arrived by then. The forecast starts from a cell's latest
demand and moves towards steadier rates: the cell's of the last hour, the whole map's, and the map's dealt
out as idle taxis are. How far, is learned from the earliest hours, saved, and used from then on.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfare.functions.cells import GRID_CELLS, grid_cell, is_datable, is_on_map, wall_clock_from_millis
from gridfare.operators.events import CELL_KEYS, is_idle
from gridfare.scratch import saved

HOUR, MINUTE = 3600, 60
#: Minutes that are forecast, and that count as the latest demand.
AHEAD = 15
#: Earliest hours that only serve to learn.
LEARN_HOURS = 3
#: How far steadier rates lie from the latest one.
FEATURES = ["hour_gap", "map_gap", "supply_gap"]


def _placed(events: DataFrame, point: str) -> DataFrame:
    """``(grid_x, grid_y, second, arrived)`` of the events on the map."""
    x, y = grid_cell(f"details.{point}.x"), grid_cell(f"details.{point}.y")
    return events.where(is_datable("timestamp") & is_on_map(x, y)).select(
        x.alias("grid_x"), y.alias("grid_y"), F.floor("timestamp").alias("second"), (F.unix_micros("ingest_ts") / 1e6).alias("arrived"))


def _hour(second: str = "second") -> Column:
    return F.col(second) - F.pmod(F.col(second), F.lit(HOUR))


def _every_cell(origins: DataFrame) -> DataFrame:
    cell = F.explode(F.sequence(F.lit(0), F.lit(GRID_CELLS ** 2 - 1)))
    return origins.withColumn("cell", cell).select("origin", (F.col("cell") % GRID_CELLS).cast("double").alias("grid_x"),
                                                  F.floor(F.col("cell") / GRID_CELLS).cast("double").alias("grid_y"))


def known_activity(pings: DataFrame, requests: DataFrame, origins: DataFrame, origin: Column) -> DataFrame:
    """The latest demand a minute in every cell and the ``FEATURES``, as known at each of ``origins(origin)``, in epoch seconds.

    ``origin`` tells from an event's ``second`` for which of them it counts. Events that arrived later or
    are over an hour old do not.
    """

    def before(events: DataFrame) -> DataFrame:
        at = events.withColumn("origin", origin)
        return at.where("second < origin AND arrived < origin").where(F.col("second") >= F.col("origin") - HOUR)

    latest = F.count_if(F.col("second") >= F.col("origin") - AHEAD * MINUTE) / AHEAD
    demand = before(_placed(requests, "pickup_location")).groupBy("origin", *CELL_KEYS).agg(
        latest.alias("latest"), (F.count(F.lit(1)) * MINUTE / HOUR).alias("hourly"))
    supply = before(_placed(pings.where(is_idle()), "location")).groupBy("origin", *CELL_KEYS).agg(latest.alias("idle"))
    rates = _every_cell(origins).join(demand, ["origin", *CELL_KEYS], "left").join(supply, ["origin", *CELL_KEYS], "left").na.fill(0.0)
    total = rates.groupBy("origin").agg(F.avg("latest").alias("mean"), F.avg("idle").alias("mean_idle"))
    as_supplied = F.coalesce(F.try_divide(F.col("mean") * F.col("idle"), F.col("mean_idle")), F.col("mean"))
    steadier = (F.col("hourly"), F.col("mean"), as_supplied)
    return rates.join(total, "origin").select("origin", *CELL_KEYS, "latest", *[(rate - F.col("latest")).alias(name) for name, rate in zip(FEATURES, steadier)])


def learn_outlook(activity: DataFrame, demand: DataFrame) -> LinearRegressionModel | None:
    """Learns from ``demand(origin, grid_x, grid_y, asked)``, the requests a minute that followed; None if there is nothing to learn."""
    followed = activity.join(demand, ["origin", *CELL_KEYS], "left").withColumn("change", F.coalesce("asked", F.lit(0.0)) - F.col("latest"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(followed)
    spread = rows.agg(F.stddev("change")).first()[0]
    # A penalty in units of the spread shrinks busy and quiet maps alike.
    return LinearRegression(labelCol="change", predictionCol="expected", regParam=spread, fitIntercept=False).fit(rows) if spread else None


def outlook(activity: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """``(origin, grid_x, grid_y, minute, forecast)``: the requests expected in each of the next minutes."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(activity)
    rows = model.transform(rows) if model else rows.withColumn("expected", F.lit(0.0))
    minute = F.explode(F.sequence(F.lit(0), F.lit(AHEAD - 1)))
    return rows.select("origin", *CELL_KEYS, minute.alias("step"), F.greatest(F.col("latest") + F.col("expected"), F.lit(0.0)).alias("forecast")).select(
        "origin", *CELL_KEYS, (F.col("origin") + F.col("step") * MINUTE).alias("minute"), "forecast")


def outlook_from(pings: DataFrame, requests: DataFrame, at: int, model: LinearRegressionModel | None) -> DataFrame:
    """The outlook at any time ``at``, in epoch seconds, with a model that was learned before."""
    origins = requests.sparkSession.createDataFrame([(at,)], "origin long")
    return outlook(known_activity(pings, requests, origins, F.lit(at).cast("long")), model)


def hourly_outlooks(pings: DataFrame, requests: DataFrame, model_folder: str | None = None) -> DataFrame:
    """``(origin, grid_x, grid_y, window_start, requests, forecast)``: what was foretold on each full hour, and what came.

    Hours count if riders asked in the hour before and in the quarter after. The earliest ``LEARN_HOURS`` only
    serve to learn, from requests that arrived within their hour; the model is written to ``model_folder`` if
    one is named. Requests that were sent again count again.
    """
    asked = _placed(requests, "pickup_location")
    follows = F.pmod("second", F.lit(HOUR)) < AHEAD * MINUTE
    hours = asked.select((_hour() + HOUR).alias("origin")).distinct().intersect(asked.where(follows).select(_hour().alias("origin")).distinct())
    origins = saved(hours, 1)
    learned = [row.origin for row in origins.orderBy("origin").limit(LEARN_HOURS).collect()]
    activity = saved(known_activity(pings, requests, origins, _hour() + HOUR), 1)
    in_time = asked.where(follows).withColumn("origin", _hour()).where((F.col("arrived") < F.col("origin") + HOUR) & F.col("origin").isin(learned))
    demand = in_time.groupBy("origin", *CELL_KEYS).agg((F.count(F.lit(1)) / AHEAD).alias("asked"))
    model = learn_outlook(activity.where(F.col("origin").isin(learned)), demand)
    if model and model_folder:
        model.write().overwrite().save(model_folder)
    came = asked.where(follows).groupBy(*CELL_KEYS, (F.col("second") - F.pmod("second", F.lit(MINUTE))).alias("minute")).agg(F.count(F.lit(1)).alias("requests"))
    told = outlook(activity.where(~F.col("origin").isin(learned)), model)
    return told.join(came, [*CELL_KEYS, "minute"], "left").select(
        wall_clock_from_millis(F.col("origin") * 1000).alias("origin"), *CELL_KEYS, wall_clock_from_millis(F.col("minute") * 1000).alias("window_start"),
        F.coalesce("requests", F.lit(0).cast("long")).alias("requests"), "forecast")
