"""Demand per map cell in the next minutes, learned from recent demand and supply.

The series is dense: every on-map cell gets a row for each minute with an event and for the hour
after it, zero where nothing happened, so lags mean "n minutes ago". Longer quiet stretches are left
out: no feature looks back further than an hour, so one stray time adds an hour and not the years
before it. No single task builds the grid. Features are lags and rolling means over a per-cell window
on the aggregated series (cells times minutes, never raw events). For each number of minutes ahead a
linear model from Spark ML is fit on the earlier minutes and scored on the later ones.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridfare.functions.cells import GRID_CELLS
from gridfare.operators.counts import demand_events, supply_events
from gridfare.operators.events import CELL_MINUTE_KEYS
from gridfare.scratch import saved

LAGS = (1, 2, 3, 5, 10)
TRAIN_SHARE = 0.8
#: Minutes that a feature looks back, and minutes ahead that are forecast.
MEMORY = 60
HORIZONS = (1, 2, 3, 5, 10)


def _counts(events: DataFrame, name: str) -> DataFrame:
    return events.groupBy(*CELL_MINUTE_KEYS).agg(F.count(F.lit(1)).alias(name))


def dense_series(pings: DataFrame, requests: DataFrame) -> DataFrame:
    """(grid_x, grid_y, window_start, minute_idx, requests, idle) for every map cell and minute.

    ``minute_idx`` counts minutes since 1970. No minute comes after the last event.
    """
    demand = _counts(demand_events(requests), "requests")
    supply = _counts(supply_events(pings), "idle")
    both = saved(demand.join(supply, CELL_MINUTE_KEYS, "full_outer"))
    minute = F.expr("timestampdiff(MINUTE, TIMESTAMP_NTZ'1970-01-01 00:00:00', window_start)")
    active = both.select(minute.alias("active")).distinct()
    last = active.agg(F.max("active")).first()[0]
    minutes = (active.select(F.explode(F.sequence(F.col("active"), F.col("active") + MEMORY)).alias("minute_idx")).distinct()
               .where(F.col("minute_idx") <= F.lit(last))
               .withColumn("window_start", F.expr("timestampadd(MINUTE, minute_idx, TIMESTAMP_NTZ'1970-01-01 00:00:00')")))
    cells = F.sequence(F.lit(0), F.lit(GRID_CELLS * GRID_CELLS - 1))
    grid = (minutes.withColumn("_c", F.explode(cells))
            .select((F.col("_c") % GRID_CELLS).cast("double").alias("grid_x"),
                    F.floor(F.col("_c") / GRID_CELLS).cast("double").alias("grid_y"),
                    "window_start", "minute_idx"))
    return (grid.join(both, CELL_MINUTE_KEYS, "left")
            .select(*CELL_MINUTE_KEYS, "minute_idx",
                    F.coalesce("requests", F.lit(0)).cast("double").alias("requests"),
                    F.coalesce("idle", F.lit(0)).cast("double").alias("idle")))


def features(series: DataFrame) -> DataFrame:
    """Lags and rolling means of demand and supply per cell, and the demand ``actual_<n>`` of ``n`` minutes later."""
    w = Window.partitionBy("grid_x", "grid_y").orderBy("minute_idx")
    cols = [F.coalesce(F.sum("requests").over(w.rangeBetween(n, n)), F.lit(0.0)).alias(f"actual_{n}") for n in HORIZONS]
    for k in LAGS:
        cols.append(F.coalesce(F.lag("requests", k).over(w), F.lit(0.0)).alias(f"req_lag{k}"))
    cols.append(F.coalesce(F.lag("idle", 1).over(w), F.lit(0.0)).alias("idle_lag1"))
    cols.append(F.avg("requests").over(w.rowsBetween(-9, 0)).alias("req_mean10"))
    cols.append(F.avg("requests").over(w.rowsBetween(1 - MEMORY, 0)).alias("req_mean60"))
    cols.append(F.avg("idle").over(w.rowsBetween(-9, 0)).alias("idle_mean10"))
    return series.select("*", *cols)


FEATURES = ["requests", "idle", *[f"req_lag{k}" for k in LAGS], "idle_lag1", "req_mean10", "req_mean60",
            "idle_mean10"]


def request_forecast(pings: DataFrame, requests: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Per map cell and minute: requests now, and the actual and forecast requests of the next minutes.

    ``next_requests`` and ``forecast_next`` are for the next minute, ``requests_in_<n>`` and ``forecast_in_<n>``
    for ``n`` minutes later. The first ``train_share`` of the minutes train the models; ``split`` tells which
    rows were held out. The last minute (``ahead``) has no next one yet: its forecasts are for the minutes
    after the last event. Actual numbers not known yet are NULL, forecasts are clipped at zero. Tables without
    events on the map give no rows.
    """
    data = saved(features(dense_series(pings, requests)))
    last, cut = data.agg(F.max("minute_idx"), F.percentile_approx("minute_idx", train_share, 10_000)).first()
    minute = F.col("minute_idx")
    # What the last training row is to foretell still lies before the held-out minutes.
    split = F.when(minute == F.lit(last), "ahead").when(minute < F.lit(cut) - 1, "train").otherwise("test")
    scored = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(data.withColumn("split", split))
    columns = []
    for n in HORIZONS:
        known, forecast = ("next_requests", "forecast_next") if n == 1 else (f"requests_in_{n}", f"forecast_in_{n}")
        train = scored.where(minute < F.lit(cut) - n)
        columns += [F.when(minute + n <= F.lit(last), F.col(f"actual_{n}")).alias(known)]
        if last is None or train.isEmpty():
            columns += [F.col("req_mean10").alias(forecast)]
            continue
        model = LinearRegression(featuresCol="features", labelCol=f"actual_{n}", predictionCol=f"guess_{n}", regParam=0.01).fit(train)
        scored = model.transform(scored)
        columns += [F.greatest(F.col(f"guess_{n}"), F.lit(0.0)).alias(forecast)]
    return scored.select(*CELL_MINUTE_KEYS, "requests", *columns[:2], "split", *columns[2:])
