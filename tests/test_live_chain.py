"""The live chain from topic folders to the fare map serves every fare it wrote."""

import json
import os
import random

import pytest

from gridfare.operators import serving
from gridfare.plans.topics import publish_topic_messages
from gridfare.sources.topics import write_messages
from gridfare.streaming import sources
from gridfare.streaming.serving import by_file, committed_batches, read_serving_table, start_materialize_fares


def _drained(spark, messages, root, max_row_num):
    query = start_materialize_fares(sources.typed_fares(messages), f"{root}/table", f"{root}/checkpoint", f"{root}/heat",
                                    {"availableNow": True}, max_row_num=max_row_num)
    query.awaitTermination()
    maps = {}
    for r in spark.read.parquet(f"{root}/heat").collect():
        maps.setdefault(r.batch_id, set()).add((r.served_cells, r.grid_x, r.grid_y, r.fare, r.label))
    table = {tuple(r) for r in read_serving_table(spark, f"{root}/table").select(*serving.STATE_COLUMNS).collect()}
    return [maps[b] for b in sorted(maps)], table, len(committed_batches(spark, f"{root}/table"))


@pytest.mark.parametrize("max_row_num", [None, 3])
def test_blocks_merged_together_have_a_heatmap_each(spark, tmp_path, max_row_num):
    """Seven files of made-up fares, three at a time, give the maps and the table that they give one by one."""
    rng = random.Random(5)
    (tmp_path / "fares").mkdir()
    for block in range(7):
        fares = [{"grid_x": float(rng.randrange(6)), "grid_y": float(rng.randrange(6)), "taxis": 2, "orders": rng.randrange(9), "fare": rng.choice([None, 4, 5]),
                  "window_start": f"2026-03-02 06:{rng.randrange(5) + 4 * block:02}:00"} for _ in range(8)]
        path = tmp_path / "fares" / f"{9 - block}.txt"
        path.write_text("\n".join(map(json.dumps, {(f["grid_x"], f["grid_y"], f["window_start"]): f for f in fares}.values())))
        os.utime(path, (1_700_000_000 + block, 1_700_000_000 + block))
    one_by_one = _drained(spark, sources.folder_messages(spark, f"{tmp_path}/fares", 1), tmp_path / "one", max_row_num)
    together = _drained(spark, by_file(sources.folder_messages(spark, f"{tmp_path}/fares", 3)), tmp_path / "three", max_row_num)
    assert together[:2] == one_by_one[:2] and len(together[0]) == 7
    assert (one_by_one[2], together[2]) == (7, 3)
