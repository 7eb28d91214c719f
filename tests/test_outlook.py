"""Hourly demand forecasts: true counts, accuracy, and no look at what arrived later."""

import tempfile

import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from gridfare.operators.outlook import hourly_outlooks, outlook_from
from gridfare.plans.forecast import forecast_next_minutes
from tests.compare import duckdb_frame

KEYS = ["origin", "grid_x", "grid_y", "window_start"]
# The true requests, and the requests a minute that had arrived from the quarter of an hour before.
PLAIN = """
WITH asked AS (
  SELECT floor(details.pickup_location.x / 2000) AS grid_x, floor(details.pickup_location.y / 2000) AS grid_y,
         to_timestamp("timestamp") AT TIME ZONE 'UTC' AS moment, ingest_ts AT TIME ZONE 'UTC' AS arrived
  FROM ride_requests WHERE isfinite("timestamp") AND details.pickup_location.x >= 0 AND details.pickup_location.x < 8000
    AND details.pickup_location.y >= 0 AND details.pickup_location.y < 8000
), origins AS (
  SELECT date_trunc('hour', moment) + INTERVAL 1 HOUR AS origin FROM asked
  INTERSECT SELECT date_trunc('hour', moment) FROM asked WHERE extract(minute FROM moment) < 15
), spots AS (
  SELECT origin, x::DOUBLE AS grid_x, y::DOUBLE AS grid_y, origin + to_minutes(m) AS window_start
  FROM (SELECT origin FROM origins ORDER BY origin OFFSET 3), range(4) a(x), range(4) b(y), range(15) c(m)
)
SELECT r.*, (SELECT count(*) FROM asked a WHERE a.grid_x = r.grid_x AND a.grid_y = r.grid_y AND date_trunc('minute', moment) = window_start) AS requests,
  (SELECT count(*) FROM asked a WHERE a.grid_x = r.grid_x AND a.grid_y = r.grid_y AND moment >= origin - INTERVAL 15 MINUTE AND moment < origin
     AND arrived < origin) / 15 AS plain
FROM spots r"""


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_counts_and_accuracy(spark, data_root, folder):
    got = forecast_next_minutes(spark, str(data_root / folder)).toPandas()
    want = duckdb_frame(PLAIN, str(data_root / folder))
    both = got.merge(want, on=KEYS, suffixes=("", "_true"))
    assert len(got) == len(want) == len(both) and (both.requests == both.requests_true).all() and (both.forecast >= 0).all()
    if len(both):
        model, plain = ((both[c] - both.requests) ** 2 for c in ("forecast", "plain"))
        assert model.sum() <= 1.2 * plain.sum()


def test_later_arrivals_change_nothing(spark, sf001):
    pings, requests = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("taxi_pings", "ride_requests"))
    folder = tempfile.mkdtemp(prefix="gridfare-model-", dir="/tmp")
    told = hourly_outlooks(pings, requests, folder)
    first = told.agg(F.min("origin")).first()[0]
    at = F.lit(first.isoformat(" ")).cast("timestamp")
    moved = requests.withColumn("details", F.when(F.col("ingest_ts") < at, F.col("details")).otherwise(
        F.col("details").withField("pickup_location", F.struct(F.lit(1.0).alias("x"), F.lit(1.0).alias("y")))))
    of_first = [{tuple(r) for r in df.where(F.col("origin") == F.lit(first)).select(*KEYS, F.round("forecast", 9)).collect()}
                for df in (told, hourly_outlooks(pings, moved))]
    assert len(of_first[0]) == 240 and of_first[0] == of_first[1]
    second = spark.range(1).select(F.unix_timestamp(at)).first()[0]
    again = outlook_from(pings, requests, second, LinearRegressionModel.load(folder))
    assert {r[0] for r in again.select(F.round("forecast", 9)).collect()} == {r[4] for r in of_first[0]}
    assert hourly_outlooks(pings.limit(0), requests.limit(0)).count() == 0
