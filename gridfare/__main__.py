"""Run one job over a data folder: ``python -m gridfare JOB DATA_DIR [--out PATH] [--show N]``.

With ``--out`` the result is written as Parquet (replacing the folder); otherwise the first
rows are printed. Under ``spark-submit`` the cluster's session settings are used as given.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from gridfare.plans.catalog import jobs


def main(argv: list[str] | None = None) -> None:
    catalog = jobs()
    parser = argparse.ArgumentParser(prog="gridfare", description=__doc__)
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("data_dir", help="folder holding one Parquet table per topic")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"gridfare-{args.job}").getOrCreate()
    result = catalog[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
