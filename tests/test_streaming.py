"""Structured Streaming jobs over folder topics: scripted late data, stream equals batch,
and the serving table's commits, replays and restarts."""

from __future__ import annotations

import json
import os
import tempfile
import uuid

import pytest
from gridfare.sources.topics import encode_event
from gridfare.streaming import serving, sources

BASE = 1704067200.0  # 2024-01-01 00:00:00 UTC


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="gridfare-stream-", dir="/tmp")


def _drop_file(folder: str, lines: list[str], mtime: float | None = None) -> None:
    """Place a file atomically: write it elsewhere, then rename it into the watched folder."""
    os.makedirs(folder, exist_ok=True)
    staging = os.path.join(os.path.dirname(folder.rstrip("/")), "_staging")
    os.makedirs(staging, exist_ok=True)
    name = f"{uuid.uuid4().hex}.json"
    tmp = os.path.join(staging, name)
    with open(tmp, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))
    if mtime is not None:
        os.utime(tmp, (mtime, mtime))
    os.rename(tmp, os.path.join(folder, name))


def _ping(t: float, cell: int) -> str:
    # Made-up telemetry: an idle taxi at the middle-left of cell (cell, 0).
    return json.dumps({"details": {"id": 1, "location": {"x": 2000.0 * cell + 100, "y": 100.0}, "state": "idle"},
                       "timestamp": BASE + t, "event_type": "telemetry"})


def _request(t: float, cell: int) -> str:
    # Made-up ride request picked up in cell (cell, 0).
    point = {"x": 2000.0 * cell + 50, "y": 50.0}
    return json.dumps({"details": {"client_id": 7, "pickup_location": point, "dropoff_location": point,
                                   "order_id": int(t * 100)}, "timestamp": BASE + t, "event_type": "ride_request"})


def _drop_blocks(spark, data_dir, folder, batch_ids=None):
    fares = spark.read.parquet(f"{data_dir}/fare_updates.parquet").drop("ingest_ts")
    rows = [r.asDict() for r in fares.orderBy("batch_id", "msg_id").collect()]
    blocks: dict[int, list[dict]] = {}
    for r in rows:
        blocks.setdefault(r["batch_id"], []).append(r)
    order = sorted(blocks)
    chosen = order if batch_ids is None else [b for b in order if b in batch_ids]
    for i, b in enumerate(chosen):
        lines = []
        for r in blocks[b]:
            r = dict(r)
            r["window_start"] = r["window_start"].strftime("%Y-%m-%d %H:%M:%S")
            lines.append(json.dumps(r))
        _drop_file(folder, lines, mtime=1_700_000_000 + order.index(b))
    return order


def _done(t: float, cell: int, status: str = "completed") -> str:
    # Made-up finished ride picked up in cell (cell, 0).
    point = {"x": 2000.0 * cell + 50, "y": 50.0}
    return json.dumps({"details": {"client_id": 7, "pickup_location": point, "status": status,
                                   "dropoff_location": point, "order_id": int(t * 100)},
                       "timestamp": BASE + t, "event_type": "ride_done"})


def _table_messages(table) -> list[str]:
    return [r.value for r in table.select(encode_event(table).alias("value")).collect()]


def _drop_parquet_chunks(spark, table, folder, chunks: int) -> None:
    """Land a table's rows as Parquet files in arrival order, one file per chunk."""
    rows = table.orderBy("ingest_ts", "msg_id").collect()
    size = -(-len(rows) // chunks)
    os.makedirs(folder, exist_ok=True)
    for i in range(chunks):
        part = rows[i * size:(i + 1) * size]
        if not part:
            continue
        tmp = tempfile.mkdtemp(prefix="gridfare-chunk-", dir="/tmp")
        spark.createDataFrame(part, table.schema).coalesce(1).write.mode("overwrite").parquet(f"{tmp}/p")
        name = [n for n in os.listdir(f"{tmp}/p") if n.endswith(".parquet")][0]
        os.utime(f"{tmp}/p/{name}", (1_700_000_000 + i, 1_700_000_000 + i))
        os.rename(f"{tmp}/p/{name}", f"{folder}/chunk-{i:04d}.parquet")


def _fares_block(spark, rows):
    return spark.createDataFrame(rows, "msg_id long, grid_x double, grid_y double, m int, taxis long, orders long, fare long").selectExpr(
        "msg_id", "grid_x", "grid_y", "TIMESTAMP_NTZ'2026-03-02 06:00:00' + make_dt_interval(0, 0, m) AS window_start", "taxis", "orders", "fare")


def test_block_rewrites_only_what_it_changes(spark):
    """A block that changes one cell writes one bucket, and an older fare changes nothing."""
    table = _scratch() + "/table"
    assert serving.apply_block(spark, _fares_block(spark, [(i, float(i), 0.0, 5, 2, 1, i) for i in range(300)]), 0, table, max_row_num=None)
    assert serving.apply_block(spark, _fares_block(spark, [(1000, 7.0, 0.0, 6, 2, 1, 77)]), 1, table, max_row_num=None)
    assert serving.apply_block(spark, _fares_block(spark, [(1001, 8.0, 0.0, 4, 2, 1, 88), (1002, 9.0, 0.0, 5, 2, 1, None)]), 2, table, max_row_num=None)
    assert len([n for n in os.listdir(f"{table}/batch=1/cells") if n.startswith("bucket=")]) == 1
    state = {r.grid_x: r.fare for r in serving.read_serving_table(spark, table).collect()}
    assert state == {float(i): {7: 77, 9: 0}.get(i, i) for i in range(300)}


def test_later_offset_settles_a_tie(spark):
    """Of two made-up messages for one cell and minute the one with the later offset is served."""
    fare = lambda n: f'{{"grid_x":1.0,"grid_y":1.0,"window_start":"2026-03-02 06:00:00","taxis":2,"orders":1,"fare":{n}}}'
    messages = spark.createDataFrame([(fare(1), 0, 8), (fare(2), 0, 11), (fare(3), 0, 9)], "value string, partition int, offset long")
    table = _scratch() + "/table"
    for batch_id, order in enumerate(("offset = 11", "offset <> 11")):
        serving.apply_block(spark, sources.typed_fares(messages.where(order)), batch_id, table)
    assert [r.fare for r in serving.read_serving_table(spark, table).collect()] == [2]
