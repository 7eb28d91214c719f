"""Demand forecast: a dense series that keeps every request, and held-out accuracy."""

from pyspark.sql import functions as F

from gridfare.operators.forecast import HORIZONS, dense_series, request_forecast
from gridfare.plans.forecast import request_forecast_per_cell
from gridfare.plans import pricing


def test_dense_series_keeps_all_on_map_requests(spark, sf001):
    pings = spark.read.parquet(f"{sf001}/taxi_pings.parquet")
    requests = spark.read.parquet(f"{sf001}/ride_requests.parquet")
    series = dense_series(pings, requests)
    minutes = series.select("window_start").distinct().count()
    assert series.count() == 16 * minutes
    on_map = (pricing.ride_demand(spark, sf001)
              .where("grid_x >= 0 AND grid_x < 4 AND grid_y >= 0 AND grid_y < 4")
              .agg(F.sum("order_count")).first()[0])
    assert series.agg(F.sum("requests")).first()[0] == on_map


def test_forecast_beats_naive_on_held_out_minutes(spark, sf001):
    scored = request_forecast_per_cell(spark, sf001)
    train_mean = scored.where("split = 'train'").agg(F.avg("next_requests")).first()[0]
    held = scored.where("split = 'test'").agg(
        F.avg(F.abs(F.col("forecast_next") - F.col("next_requests"))).alias("model"),
        F.avg(F.abs(F.col("requests") - F.col("next_requests"))).alias("same_as_now"),
        F.avg(F.abs(F.lit(train_mean) - F.col("next_requests"))).alias("mean"),
        F.count(F.lit(1)).alias("n")).first()
    assert held.n > 0
    assert held.model < held.same_as_now
    assert held.model < held.mean


def test_every_horizon_beats_repeating_the_present(spark, sf001):
    scored = request_forecast_per_cell(spark, sf001).where("split = 'test'").cache()
    for n in HORIZONS[1:]:
        off = scored.where(f"requests_in_{n} IS NOT NULL").agg(
            F.avg(F.abs(F.col(f"forecast_in_{n}") - F.col(f"requests_in_{n}"))).alias("model"),
            F.avg(F.abs(F.col("requests") - F.col(f"requests_in_{n}"))).alias("same_as_now")).first()
        assert off.model < off.same_as_now
    later = scored.select("grid_x", "grid_y", F.expr("window_start - INTERVAL 5 MINUTES").alias("window_start"),
                          F.col("requests").alias("then"))
    both = scored.join(later, ["grid_x", "grid_y", "window_start"])
    assert both.count() > 0 and both.where("NOT requests_in_5 <=> then").count() == 0


def test_stray_time_adds_an_hour_at_most(spark, sf001):
    pings = spark.read.parquet(f"{sf001}/taxi_pings.parquet")
    requests = spark.read.parquet(f"{sf001}/ride_requests.parquet")
    before = dense_series(pings, requests).count()
    stray = requests.limit(1).withColumn("timestamp", F.lit(4e9))
    assert before < dense_series(pings, requests.unionByName(stray)).count() <= before + 16 * 61


def test_no_events_give_no_forecast(spark, sf001):
    pings = spark.read.parquet(f"{sf001}/taxi_pings.parquet").limit(0)
    requests = spark.read.parquet(f"{sf001}/ride_requests.parquet").limit(0)
    assert request_forecast(pings, requests).count() == 0
