"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from gridfare.session import checkpoint_root


#: Rows of a narrow table that one task writes.
ROWS_PER_FILE = 2_000_000


def saved(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Writes ``df`` as Parquet in the shared checkpoint folder and reads it back.

    This cuts the lineage, so that a lost executor costs only the tasks it ran, and lets steps
    that read the rows more than once compute them once. Hadoop deletes the table when the
    application ends. With ``rows``, an estimate of how many narrow rows there are, few rows are
    not spread over one file for each shuffle partition.
    """
    spark = df.sparkSession
    if rows is not None:
        df = df.coalesce(max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_FILE + 1))
    folder = f"{checkpoint_root(spark)}/gridfare-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)
