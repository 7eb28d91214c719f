"""Watermark semantics replayed over the landed topics, against DuckDB window statements."""

import datetime as dt
import random

import pytest

from gridfare.operators import lateness
from gridfare.operators.ordering import with_prior_max, with_prior_sum

JOBS = ["late_events", "stream_idle_supply", "stream_ride_demand", "stream_completed_rides",
        "surge_fares_stream", "completion_fares_stream"]


@pytest.mark.parametrize("group", [[], ["g"]])
@pytest.mark.parametrize("width", [1.0, 6.0, 1000.0])
def test_running_values_match_brute_force(spark, group, width):
    # Made-up rows: a hot group, ties in the value, NULLs, a single-row group, NaN and stray places far off.
    rows = [("a", float(i), float((i * 37) % 11) if i % 5 else None) for i in range(0, 80, 2)]
    rows += [("b", 1.0, 3.0), ("b", 3.0, 1.0), ("b", -1e9, 4.0), ("c", 9.0, None), ("c", 1e12, 20.0), ("b", float("nan"), 5.0)]
    df = spark.createDataFrame(rows, "g string, o double, v double")
    both = with_prior_sum(with_prior_max(df, "v", ["o"], "m", group=group, bucket_width=width), "v", ["o"], "s",
                          group=group, bucket_width=width)
    got = {(r.g, str(r.o)): (r.m, r.s) for r in both.collect()}
    assert len(got) == len(rows)
    for g, o, _ in rows:
        earlier = [v for gg, oo, v in rows if (gg == g or not group) and v is not None and (oo < o or (o != o and oo == oo))]
        assert got[(g, str(o))] == (max(earlier, default=None), sum(earlier))


@pytest.mark.parametrize("width", [0.5, 3.0, 100.0])
def test_prior_max_fixed_width_matches_brute_force(spark, width):
    # Made-up rows: one hot group, one sparse group, NULL values.
    rows = [("a", float(i), float((i * 37) % 11) if i % 5 else None) for i in range(40)]
    rows += [("b", -2.5, 3.0), ("b", 1.0, 1.0), ("b", 9.0, 4.0)]
    df = spark.createDataFrame(rows, "g string, o double, v double")
    got = {(r.g, r.o): r.m for r in with_prior_max(df, "v", ["o"], "m", group=["g"], bucket_width=width).collect()}
    for g, o, _ in rows:
        earlier = [v for gg, oo, v in rows if gg == g and oo < o and v is not None]
        assert got[(g, o)] == (max(earlier) if earlier else None)


@pytest.mark.parametrize("delay", [0.0, 10.0, 150.0])
def test_on_time_matches_brute_force(spark, delay):
    """Made-up arrivals: ties in time, gaps of hours, missing and impossible times, and one far ahead near the end."""
    draw = random.Random(3)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    times = [60.0 * (i // 7) + 5000 * (i // 100) + draw.choice([0, 10, 59.9, 60, 70, -60, -200]) for i in range(300)]
    times += [None, float("nan"), float("inf"), -1e300, 1e300, 10.0, 1e9]
    rows = [(i, start + dt.timedelta(seconds=i // 4), t) for i, t in enumerate(times)]
    rows[5] = (5, None, rows[5][2])
    late, newest = set(), None
    for i, _, t in [rows[5], *rows[:5], *rows[6:]]:  # a row without arrival time comes first
        usable = t is not None and abs(t) < float("inf")
        if usable and abs(t) < 9e12 and newest is not None and (t // 60 + 1) * 60 <= newest - delay:
            late.add(i)
        if usable:
            newest = t if newest is None else max(newest, t)
    events = spark.createDataFrame(draw.sample(rows, len(rows)), "msg_id long, ingest_ts timestamp, timestamp double")
    closings = lateness.minute_closings([events.limit(0), events], delay)
    assert {r.msg_id for r in lateness.on_time(events, closings, 1).collect()} == {r[0] for r in rows} - late
    assert late and lateness.on_time(events, closings, 0).count() == len(rows)
    until = lateness.closed_until(closings, delay)
    assert lateness.closed(events, until).count() == sum(t is not None and abs(t) < 9e12 for t in times)
