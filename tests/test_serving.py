"""Serving jobs against their DuckDB statements, plus the small properties of the fare map."""

import pytest

from gridfare.plans import check_sql, serving
from tests.compare import assert_same_rows

JOBS = ["latest_fare_per_cell", "recent_fares", "fare_heatmap", "fare_matrix", "label_matrix",
        "number_batch_rows", "cap_fare_batches", "materialize_fares", "resolve_cell_overwrite",
        "fares_table_status", "fare_display_times", "on_map_fares"]


def test_heatmap_has_sixteen_cells(spark, sf001):
    heat = serving.fare_heatmap(spark, sf001).collect()
    assert sorted((r.grid_x, r.grid_y) for r in heat) == [(x, y) for x in range(4) for y in range(4)]


def test_display_time_ignores_session_zone(spark, sf001):
    before = serving.fare_display_times(spark, sf001).orderBy("msg_id").limit(50).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = serving.fare_display_times(spark, sf001).orderBy("msg_id").limit(50).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_heatmap_after_each_block(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(serving.heatmap_refresh_stream(spark, data_dir), check_sql("heatmap_refresh_stream"), data_dir)
