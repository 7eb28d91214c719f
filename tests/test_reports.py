"""Fleet and feed-quality reports: exact ones against DuckDB, sketches against exact ranks."""

import math

import pytest

from gridfare.operators import quality
from gridfare.plans import check_sql, reports
from tests.compare import assert_same_rows, duckdb_frame

JOBS = ["chatty_taxis", "taxi_efficiency", "fleet_activity", "order_time_distribution",
        "request_outcomes", "arrival_lag_profile", "dedupe_replayed_events", "peek_topic"]


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_sf001(spark, sf001, name):
    assert_same_rows(getattr(reports, name)(spark, sf001), check_sql(name), sf001)


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_odd(spark, odd_dir, name):
    assert_same_rows(getattr(reports, name)(spark, odd_dir), check_sql(name), odd_dir)


def _rank_ok(values, v, q, tol=0.01):
    """True when ``v`` is one of ``values`` at some rank r with |r/n - q| <= tol.

    On small groups no integer rank may lie within ``tol``; then the value must sit at a
    rank as close to ``q`` as any rank can.
    """
    ordered = sorted(values)
    n = len(ordered)
    ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
    best = min(abs(r / n - q) for r in range(1, n + 1))
    return any(abs(r / n - q) <= max(tol, best) + 1e-12 for r in ranks)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_arrival_delay_quantiles_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.source: r for r in reports.approx_arrival_delay(spark, data_dir).collect()}
    for source in ("taxi_pings", "ride_requests", "ride_done"):
        delays = [d for (d,) in duckdb_frame(
            f'SELECT epoch_us(ingest_ts) / 1e6 - "timestamp" FROM {source} WHERE "timestamp" IS NOT NULL',
            data_dir).itertuples(index=False, name=None)]
        spark_delays = [r[0] for r in spark.read.parquet(f"{data_dir}/{source}.parquet")
                        .where("timestamp IS NOT NULL")
                        .selectExpr("unix_micros(ingest_ts) / 1000000.0 - timestamp").collect()]
        assert len(delays) == len(spark_delays)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(spark_delays, getattr(got[source], col), q), (source, col)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_fare_quantiles_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    fares = duckdb_frame("SELECT grid_x, grid_y, fare FROM fare_updates WHERE fare IS NOT NULL "
                         "AND grid_x >= 0 AND grid_x < 4 AND grid_y >= 0 AND grid_y < 4", data_dir)
    groups = fares.groupby(["grid_x", "grid_y"])["fare"].apply(list).to_dict()
    rows = reports.approx_fare_quantiles(spark, data_dir).collect()
    assert {(r.grid_x, r.grid_y) for r in rows} == set(groups)
    for r in rows:
        values = groups[(r.grid_x, r.grid_y)]
        assert r.n_fares == len(values)
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p95, 0.95)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_distinct_taxis_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = duckdb_frame("""
        SELECT floor(details.location.x / 2000) AS gx, floor(details.location.y / 2000) AS gy,
               epoch_ms((floor("timestamp" * 1000)::BIGINT // 60000) * 60000) AS ws,
               count(DISTINCT details.id) AS n
        FROM taxi_pings
        WHERE details.state = 'idle' AND isfinite("timestamp")
          AND isfinite(details.location.x) AND isfinite(details.location.y)
        GROUP BY ALL""", data_dir)
    want = {(r.gx, r.gy, r.ws.to_pydatetime()): r.n for r in exact.itertuples()}
    got = {(r.grid_x, r.grid_y, r.window_start): r.taxis_est
           for r in reports.approx_distinct_taxis(spark, data_dir).collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], rel_tol=0.05, abs_tol=1e-9) for k in want)


@pytest.mark.parametrize("step", [None, 0.5, 1000.0])
def test_rank_quantiles_match_sorting(spark, step):
    """Made-up values: negative and repeated ones, infinities, NaN (the greatest) and a group of one row."""
    values = {"a": [(i * 37 % 101) / 7 - 5 for i in range(200)] + [float("inf"), -float("inf"), float("nan")], "b": [2.5]}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v double")
    qs = [0.0, 0.25, 0.9, 1.0]
    for row in quality.rank_quantiles(df, ["g"], "v", qs, step).collect():
        ordered = sorted(values[row.g], key=lambda v: (v != v, v))
        want = [ordered[max(1, int(len(ordered) * q + 0.5)) - 1] for q in qs]
        assert row.n == len(ordered) and [str(row[f"q{i}"]) for i in range(len(qs))] == [str(v) for v in want]
    assert quality.rank_quantiles(df.limit(0), ["g"], "v", qs, step).isEmpty()
