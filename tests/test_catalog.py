"""The command-line catalog lists the jobs and runs one end to end."""

import tempfile

from gridfare.__main__ import main
from gridfare.plans.catalog import jobs


def test_cli_writes_parquet(spark, sf0001):
    out = tempfile.mkdtemp(prefix="gridfare-cli-", dir="/tmp") + "/surge"
    main(["surge_fares", sf0001, "--out", out])
    assert spark.read.parquet(out).count() == jobs()["surge_fares"](spark, sf0001).count()
