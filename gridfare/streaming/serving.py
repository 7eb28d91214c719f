"""The live serving table: consume fare blocks, cap each block, keep the latest fare per cell.

Each micro-batch of the fares stream is one consumed block. ``foreachBatch`` caps the block to its
newest rows and merges them into the table, which is cut into buckets by a hash of the cell: a block
reads and rewrites only the buckets whose cells it changes. It also carries the newest cells, all that
the dashboard shows, so a heatmap never needs the table. A block's folder holds what it wrote and, in
``buckets``, which block wrote each bucket last; an empty file commits it. Readers follow the newest
committed block, so they never see a half-written table; a replayed block that is already committed
is skipped, and after a restart the checkpoint resumes after the last committed block.

To catch up on many blocks, a micro-batch may hold several that ``by_file`` tells apart. They are capped
one by one and merged into the table together, and there is still a heatmap for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridfare.operators import serving
from gridfare.operators.events import CELL_KEYS

COMMIT_MARKER = "_COMMITTED"
SNAPSHOT_PREFIX = "batch="
#: Parts of the table. A table keeps the number it was begun with.
BUCKETS = 32
#: The most blocks in one micro-batch.
BLOCKS_TOGETHER = 1024


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_batches(spark: SparkSession, table: str) -> list[int]:
    """Batch ids of the committed snapshots of ``table``, oldest first."""
    root, fs = _jvm_path(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)
            if fs.exists(marker):
                out.append(int(name[len(SNAPSHOT_PREFIX):]))
    return sorted(out)


def read_serving_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The table as of the newest committed block, or None before the first."""
    done = committed_batches(spark, table)
    return _bucket_rows(spark, table, _buckets(spark, table, done[-1])) if done else None


def _buckets(spark: SparkSession, table: str, batch_id: int) -> dict[int, tuple[int, int]]:
    """For each bucket with cells, the block that wrote it last and its number of cells."""
    rows = spark.read.parquet(f"{_snapshot(table, batch_id)}/buckets").collect()
    return {r.bucket: (r.batch_id, r.cells) for r in rows}


def _bucket_rows(spark: SparkSession, table: str, buckets: dict[int, tuple[int, int]]) -> DataFrame:
    return spark.read.parquet(*[f"{_snapshot(table, batch)}/cells/bucket={bucket}" for bucket, (batch, _) in buckets.items()])


def cap_block(block: DataFrame, max_row_num: int | None = serving.BLOCK_ROW_LIMIT) -> DataFrame:
    """The block's rows numbered 0..``max_row_num``, newest windows first (ties by cell, arrival); None keeps all."""
    if max_row_num is None:
        return block
    if "block" in block.columns:
        return serving.cap_fare_batches(block.withColumnRenamed("block", "batch_id"), max_row_num).withColumnRenamed("batch_id", "block")
    order = [F.col("window_start").desc(), F.col("grid_x"), F.col("grid_y"), F.col("msg_id")]
    return block.orderBy(*order).limit(max_row_num + 1)


def merge_block(previous: DataFrame | None, block: DataFrame) -> DataFrame:
    """New serving state: per cell the newest row of the old state and the capped block."""
    rows = serving.fill_missing_fare(block).select("msg_id", *serving.STATE_COLUMNS)
    if previous is not None:
        rows = previous.select("msg_id", *serving.STATE_COLUMNS).unionByName(rows)
    best = F.max_by(F.struct("msg_id", *serving.STATE_COLUMNS[2:]), F.struct("window_start", "msg_id"))
    merged = rows.groupBy("grid_x", "grid_y").agg(best.alias("s"))
    return merged.select("s.msg_id", "grid_x", "grid_y", "s.window_start", "s.taxis", "s.orders", "s.fare")


def by_file(messages: DataFrame) -> DataFrame:
    """``(file, value)`` of a stream of folder messages: each file is a block, older ones first."""
    return messages.select(F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("file"), "value")


def number_blocks(fares: DataFrame, batch_id: int) -> DataFrame:
    """Fares of a micro-batch with the number of their ``block`` instead of its ``file``, and arrival ids.

    Numbers rise from block to block, also over micro-batches.
    """
    place = F.row_number().over(Window.orderBy("file")) - 1
    numbers = fares.select("file").distinct().select("file", (place + F.lit(batch_id * BLOCKS_TOGETHER).cast("bigint")).alias("block"))
    return (fares.withColumn("row", F.monotonically_increasing_id()).join(F.broadcast(numbers), "file")
            .select(F.struct("block", "row").alias("msg_id"), "block", *serving.STATE_COLUMNS))


def heatmap_by_block(fares: DataFrame, before: DataFrame | None, served: int) -> DataFrame:
    """The heatmap after each ``block`` of ``fares``, of which the last leaves ``served`` cells in the table.

    ``before`` holds rows of the table as it was: those shown and those of all cells that ``fares`` change.
    """
    rows = fares.select("block", "msg_id", *serving.STATE_COLUMNS)
    if before is not None:
        rows = before.select(F.lit(-1).cast("bigint").alias("block"), "msg_id", *serving.STATE_COLUMNS).unionByName(rows)
    newness = F.row_number().over(Window.partitionBy(*CELL_KEYS, "window_start").orderBy("msg_id"))
    maps = serving.heatmap_after_each_block(rows.select(F.col("block").alias("batch_id"), newness.alias("msg_id"), *serving.STATE_COLUMNS))
    elsewhere = F.lit(served).cast("bigint") - F.max("served_cells").over(Window.partitionBy())
    return maps.withColumn("served_cells", F.col("served_cells") + elsewhere).where("batch_id >= 0")


def _snapshot(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{SNAPSHOT_PREFIX}{batch_id}"


def apply_block(spark: SparkSession, block: DataFrame, batch_id: int, table: str, heatmaps: str | None = None,
                max_row_num: int | None = serving.BLOCK_ROW_LIMIT, committed: list[int] | None = None) -> bool:
    """Merge one block into the serving table; False when ``batch_id`` was already committed.

    With a column ``block`` these are several blocks, as ``number_blocks`` returns them.
    ``committed`` is the list of committed batch ids when the caller already knows it (a
    running consumer keeps it in memory); otherwise the table folder is listed once.
    """
    done = committed if committed is not None else committed_batches(spark, table)
    if batch_id in done:
        return False
    last = max((b for b in done if b < batch_id), default=None)
    buckets = {} if last is None else _buckets(spark, table, last)
    target, bucket = _snapshot(table, batch_id), F.pmod(F.hash("grid_x", "grid_y"), F.lit(BUCKETS)).alias("bucket")

    capped = cap_block(block, max_row_num)
    changed = merge_block(None, capped).persist()
    try:
        touched = {r.bucket for r in changed.select(bucket).distinct().collect()}
        old = {b: place for b, place in buckets.items() if b in touched}
        replaced = _bucket_rows(spark, table, old) if old else None
        merged = merge_block(replaced, changed).withColumn("bucket", bucket)
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{target}/cells")
        cells = spark.read.parquet(f"{target}/cells")
        buckets |= {r.bucket: (batch_id, r.n) for r in cells.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).collect()}

        # Whatever is shown now was shown before or has just changed.
        rows = cells.join(changed.select("grid_x", "grid_y"), ["grid_x", "grid_y"], "left_semi")
        before = None if last is None else spark.read.parquet(f"{_snapshot(table, last)}/shown")
        serving.newest_rows(merge_block(before, rows)).coalesce(1).write.mode("overwrite").parquet(f"{target}/shown")
    finally:
        changed.unpersist()
    if heatmaps is not None:
        served = sum(n for _, n in buckets.values())
        if "block" in block.columns:
            known = before.unionByName(replaced.select(before.columns)) if replaced is not None else before
            heat = heatmap_by_block(capped, known, served)
        else:
            heat = serving.heatmap(spark.read.parquet(f"{target}/shown")).select(
                F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(served).cast("bigint").alias("served_cells"), "grid_x", "grid_y", "fare", "label")
        heat.write.mode("overwrite").parquet(f"{heatmaps.rstrip('/')}/{SNAPSHOT_PREFIX}{batch_id}")
    places = [(bucket, *place) for bucket, place in buckets.items()]
    spark.createDataFrame(places, "bucket int, batch_id long, cells long").coalesce(1).write.mode("overwrite").parquet(f"{target}/buckets")
    path, fs = _jvm_path(spark, f"{target}/{COMMIT_MARKER}")
    fs.create(path, True).close()
    if committed is not None:
        committed.append(batch_id)
    return True


class ServingWriter:
    """The ``foreachBatch`` body of the serving consumer.

    It lists the table once, then keeps the committed batch ids in memory, so each block costs the
    buckets it changes whatever the table's history. With ``keep_snapshots`` only so many blocks that it
    committed during this run stay readable; it removes those of its own folders that no bucket needs.
    """

    def __init__(self, table: str, heatmaps: str | None = None, keep_snapshots: int | None = None,
                 max_row_num: int | None = serving.BLOCK_ROW_LIMIT):
        self.table, self.heatmaps, self.keep, self.max_row_num = table, heatmaps, keep_snapshots, max_row_num
        self.committed: list[int] | None = None
        self.written_here: list[int] = []
        self.retired: list[int] = []

    def __call__(self, block: DataFrame, batch_id: int) -> None:
        spark = block.sparkSession
        if self.committed is None:
            self.committed = committed_batches(spark, self.table)
        if block.isEmpty():
            return
        if "file" in block.columns:
            block = number_blocks(block, batch_id)
        elif "msg_id" not in block.columns:
            block = with_arrival_ids(block, batch_id)
        if apply_block(spark, block, batch_id, self.table, self.heatmaps, self.max_row_num, self.committed):
            self.written_here.append(batch_id)
            self._prune(spark)

    def _prune(self, spark: SparkSession) -> None:
        if not self.keep or len(self.written_here) <= self.keep:
            return
        for old in self.written_here[:-self.keep]:
            path, fs = _jvm_path(spark, f"{_snapshot(self.table, old)}/{COMMIT_MARKER}")
            fs.delete(path, False)
            self.committed.remove(old)
            self.retired.append(old)
        self.written_here = self.written_here[-self.keep:]
        needed = {batch for b in self.written_here for batch, _ in _buckets(spark, self.table, b).values()}
        for old in [b for b in self.retired if b not in needed]:
            path, fs = _jvm_path(spark, _snapshot(self.table, old))
            fs.delete(path, True)
            self.retired.remove(old)


def with_arrival_ids(block: DataFrame, batch_id: int) -> DataFrame:
    """Arrival ids for fare rows that carry none: the block, then the row's place in it.

    Rows are numbered within their partition, so no task sees the whole block.
    """
    return block.withColumn("msg_id", F.struct(F.lit(batch_id).cast("bigint").alias("block"), F.monotonically_increasing_id().alias("row")))


def start_materialize_fares(fares_messages: DataFrame, table: str, checkpoint: str, heatmaps: str | None = None,
                            trigger: dict | None = None, keep_snapshots: int | None = None,
                            max_row_num: int | None = serving.BLOCK_ROW_LIMIT):
    """Start the consumer that keeps ``table`` current from a stream of fare rows (with msg_id).

    Each block is capped at the rows numbered up to ``max_row_num``; with None every row is merged,
    so the table does not depend on how the rows were cut into blocks.
    """
    writer = (fares_messages.writeStream.foreachBatch(ServingWriter(table, heatmaps, keep_snapshots, max_row_num))
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
