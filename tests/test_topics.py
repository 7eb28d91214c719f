"""Message encoding: exact read-back of every row, and ordered folder output."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridfare.plans import topics as jobs
from gridfare.sources import topics


@pytest.fixture(params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_fares_round_trip(spark, folder):
    fares = spark.read.parquet(f"{folder}/fare_updates.parquet")
    back = topics.decode_fare_json(jobs.fares_to_json(spark, folder))
    joined = fares.join(back.withColumnRenamed("msg_id", "m"), F.col("msg_id") == F.col("m"), "full_outer")
    cols = ["grid_x", "grid_y", "window_start", "taxis", "orders", "fare"]
    same = F.lit(True)
    for c in cols:
        same = same & fares[c].eqNullSafe(back[c])
    assert joined.count() == fares.count()
    assert joined.where(~same).count() == 0
    assert jobs.fares_to_json(spark, folder).where(~F.col("value").contains('"fare":')).count() == 0


def test_written_folder_keeps_msg_id_order(spark, sf0001):
    out = tempfile.mkdtemp(prefix="gridfare-topics-", dir="/tmp")
    msgs = jobs.publish_topic_messages(spark, sf0001)
    topics.write_messages(msgs, out, mode="overwrite")
    for topic in topics.TABLE_TOPICS.values():
        folder = os.path.join(out, f"topic={topic}")
        values = []
        for name in sorted(os.listdir(folder)):
            if name.startswith("part-"):
                with open(os.path.join(folder, name), encoding="utf-8") as fh:
                    values.extend(line.rstrip("\n") for line in fh)
        want = [r.value for r in msgs.where(F.col("topic") == topic).orderBy("msg_id").collect()]
        assert values == want
