"""The serving side: merged fare state per cell, the dashboard's fetch and the heatmap.

The serving table keeps, per cell, the fare row with the greatest window start (ties to the
later arrival), so an older window never replaces a newer one. Everything the dashboard
reads is bounded: at most ``n`` recent rows and one row per map cell.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridfare.functions.cells import GRID_CELLS, is_on_map
from gridfare.functions.text import cell_label, display_time
from gridfare.operators.events import CELL_KEYS
from gridfare.operators.ordering import with_prior_max, with_prior_sum

RECENT_ROWS = 16      # rows the dashboard fetches per poll
BLOCK_ROW_LIMIT = 16  # the serving view keeps rows numbered 0..BLOCK_ROW_LIMIT of each block

# Blocks that are merged one after the other, and how often their totals are grouped again.
MERGED_TOGETHER, CARRY_LEVELS = 64, 2

STATE_COLUMNS = ["grid_x", "grid_y", "window_start", "taxis", "orders", "fare"]



def _dashboard_order():
    """Dashboard order: newest window first, then by cell."""
    return [F.col("window_start").desc(), F.col("grid_x").asc(), F.col("grid_y").asc()]


def _block_order():
    """Order inside a consumed block: newest window first, then by cell and arrival."""
    return [*_dashboard_order(), F.col("msg_id").asc()]


def fill_missing_fare(fares: DataFrame) -> DataFrame:
    """The serving layer stores a missing fare as 0."""
    return fares.withColumn("fare", F.coalesce(F.col("fare"), F.lit(0).cast("bigint")))


def latest_per_cell(fares: DataFrame) -> DataFrame:
    """One row per cell: greatest ``window_start``, ties to the greatest ``msg_id``.

    ``max_by`` is a partial aggregate, so a hot cell is reduced map-side before the shuffle. The
    merge order is one number: Spark hashes groups whose aggregates have a fixed width, but sorts
    the rows for a struct.
    """
    minute = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', window_start)")
    newest = minute.cast("decimal(18,0)") * F.lit(Decimal(10 ** 19)) + F.col("msg_id")
    return fares.groupBy(*CELL_KEYS).agg(*[F.max_by(c, newest).alias(c) for c in STATE_COLUMNS[2:]])


def serving_state(fares: DataFrame) -> DataFrame:
    """The fully merged serving table: latest row per cell, NULL fare read as 0."""
    return fill_missing_fare(latest_per_cell(fares))


def newest_rows(state: DataFrame, n: int = RECENT_ROWS) -> DataFrame:
    """The ``n`` rows of the serving table that the dashboard shows (a top-k, not one per map cell)."""
    return state.orderBy(*_dashboard_order()).limit(n)


def recent_fares(state: DataFrame, n: int = RECENT_ROWS) -> DataFrame:
    """The ``n`` newest rows of the serving table with their position."""
    position = F.row_number().over(Window.orderBy(*_dashboard_order()))
    return newest_rows(state, n).select(position.cast("int").alias("position"), *STATE_COLUMNS)


def _map_cells(gate: DataFrame) -> DataFrame:
    """All ``GRID_CELLS`` x ``GRID_CELLS`` map cells, once per row of ``gate`` (with its columns)."""
    cells = F.sequence(F.lit(0), F.lit(GRID_CELLS * GRID_CELLS - 1))
    return (gate.withColumn("_cell", F.explode(cells))
            .withColumn("grid_x", (F.col("_cell") % GRID_CELLS).cast("int"))
            .withColumn("grid_y", (F.col("_cell") / GRID_CELLS).cast("int"))
            .drop("_cell"))


def heatmap(shown: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Place shown fare rows on the map: one row per map cell, fare 0 and '' where none is shown.

    ``shown`` holds at most one row per cell (and per ``keys`` group); off-map rows are dropped.
    The map is produced once per group that has any shown row, so no data gives no rows.
    """
    keys = keys or []
    placed = (shown.where(is_on_map("grid_x", "grid_y"))
              .select(*keys, F.col("grid_x").cast("int").alias("grid_x"),
                      F.col("grid_y").cast("int").alias("grid_y"),
                      F.col("fare").alias("_fare"), cell_label(F.col("fare"), F.col("taxis")).alias("_label")))
    gate = shown.select(*keys).distinct() if keys else shown.agg(F.count(F.lit(1)).alias("_n")).where("_n > 0")
    grid = _map_cells(gate).drop("_n")
    joined = grid.join(placed, [*keys, "grid_x", "grid_y"], "left")
    return joined.select(*keys, "grid_x", "grid_y",
                         F.coalesce("_fare", F.lit(0).cast("bigint")).alias("fare"),
                         F.coalesce("_label", F.lit("")).alias("label"))


def fare_heatmap(state: DataFrame, n: int = RECENT_ROWS) -> DataFrame:
    """The fare map from a serving table: its ``n`` newest rows placed on the grid."""
    return heatmap(recent_fares(state, n))


def _wide(heat: DataFrame, value: str) -> DataFrame:
    columns = list(range(GRID_CELLS))
    wide = heat.groupBy("grid_y").pivot("grid_x", columns).agg(F.first(value))
    return wide.select(F.col("grid_y").cast("int").alias("grid_y"),
                       *[F.col(str(i)).alias(f"x{i}") for i in columns])


def fare_matrix(heat: DataFrame) -> DataFrame:
    """The heatmap in wide form: one row per map row, one fare column per map column."""
    return _wide(heat, "fare")


def label_matrix(heat: DataFrame) -> DataFrame:
    """The hover labels in the same wide form."""
    return _wide(heat, "label")


def number_batch_rows(fares: DataFrame) -> DataFrame:
    """Row number of each fare message within its consumed block, newest window first, from 0.

    Rows are counted minute by minute, so a very large block, such as after an outage, is numbered by
    several tasks.
    """
    age = F.expr("-timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', window_start)")
    rows = fares.select("msg_id", "batch_id", *CELL_KEYS, age.alias("_age"), F.lit(1).cast("bigint").alias("_one"))
    numbered = with_prior_sum(rows, "_one", ["_age", *CELL_KEYS, "msg_id"], "row_num", group=["batch_id"], bucket_width=60.0)
    return numbered.select("msg_id", "batch_id", "row_num")


def cap_fare_batches(fares: DataFrame, max_row_num: int = BLOCK_ROW_LIMIT) -> DataFrame:
    """Rows numbered 0..``max_row_num`` of each block (the newest windows), with their number.

    The filter sits on the row number itself, so Spark plans a per-block top-k
    (``WindowGroupLimit``) that trims each block map-side before the shuffle.
    """
    w = Window.partitionBy("batch_id").orderBy(*_block_order())
    numbered = fares.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= max_row_num + 1)
    return numbered.select("msg_id", "batch_id", (F.col("_rn") - 1).cast("bigint").alias("row_num"),
                           "grid_x", "grid_y", "window_start", "taxis", "orders", "fare")


def materialized_state(fares: DataFrame, max_row_num: int = BLOCK_ROW_LIMIT) -> DataFrame:
    """The serving table after consuming every block through the capped view."""
    kept = cap_fare_batches(fares, max_row_num)
    return serving_state(kept)


def resolve_cell_overwrite(fares: DataFrame, n: int = RECENT_ROWS, keep: str = "oldest") -> DataFrame:
    """The dashboard's picture from raw rows: the ``n`` newest, painted newest first.

    Painting newest first lets the oldest row of a repeated cell overwrite the others
    (``keep="oldest"``); ``keep="newest"`` gives the picture a merged table would show.
    """
    newest = fares.orderBy(F.col("window_start").desc(), F.col("msg_id").desc()).limit(n)
    on_map = newest.where(is_on_map("grid_x", "grid_y"))
    pick = {"oldest": F.min_by, "newest": F.max_by}[keep]
    chosen = pick(F.struct("msg_id", "window_start", "taxis", "fare"), F.struct("window_start", "msg_id"))
    picked = on_map.groupBy(*CELL_KEYS).agg(chosen.alias("s"))
    return picked.select(*CELL_KEYS, "s.msg_id", "s.window_start", "s.taxis",
                         F.coalesce("s.fare", F.lit(0).cast("bigint")).alias("fare"))


def fares_table_status(fares: DataFrame) -> DataFrame:
    """One row: how many fare rows exist and whether a heatmap can be drawn."""
    return fares.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", (F.col("row_count") >= 1).alias("has_data"))


def fare_display_times(fares: DataFrame) -> DataFrame:
    """Arrival time of each fare row on the dashboard's fixed UTC+3 clock."""
    return fares.select("msg_id", display_time(F.col("ingest_ts")).alias("shown"))


def on_map_fares(fares: DataFrame) -> DataFrame:
    """Fare rows whose cell lies on the map."""
    return fares.where(is_on_map("grid_x", "grid_y")).select(
        "msg_id", "grid_x", "grid_y", "window_start", "taxis", "orders", "fare")


def newest_cells(rows: Column, n: int = RECENT_ROWS) -> Column:
    """The ``n`` newest cells of an array of ``shown_row``: each cell's newest row, in dashboard order.

    Cells only ever move up, as newer rows replace older ones. So what the dashboard shows after a
    block follows from what it showed before and from the block's own newest cells alone.
    """

    def add(found: Column, row: Column) -> Column:
        known = F.exists(found, lambda r: (r["grid_x"] == row["grid_x"]) & (r["grid_y"] == row["grid_y"]))
        return F.when(known | (F.size(found) >= n), found).otherwise(F.concat(found, F.array(row)))

    return F.aggregate(F.array_sort(rows), F.slice(rows, 1, 0), add)


def shown_row() -> Column:
    """A fare row as a struct that sorts in dashboard order, a cell's later message first."""
    # Wall clock as microseconds, so that newer windows come first.
    age = F.expr("-timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', window_start)")
    return F.struct(age.alias("age"), "grid_x", "grid_y", (-F.col("msg_id")).alias("newness"), "taxis",
                    F.coalesce("fare", F.lit(0).cast("bigint")).alias("fare"))


def drawn_cells(shown: Column) -> Column:
    """The fare map as an array of ``(grid_x, grid_y, fare, label)``, 0 and '' where ``shown`` has no row."""

    def cell(at: Column) -> Column:
        x, y = (at % GRID_CELLS).cast("int"), F.floor(at / GRID_CELLS).cast("int")
        row = F.get(F.filter(shown, lambda r: (r["grid_x"] == x) & (r["grid_y"] == y)), F.lit(0))
        return F.struct(x.alias("grid_x"), y.alias("grid_y"), F.coalesce(row["fare"], F.lit(0).cast("bigint")).alias("fare"),
                        F.when(row.isNull(), F.lit("")).otherwise(cell_label(row["fare"], row["taxis"])).alias("label"))

    return F.transform(F.sequence(F.lit(0), F.lit(GRID_CELLS * GRID_CELLS - 1)), cell)


def _so_far(blocks: DataFrame, n: int, depth: int = 0) -> DataFrame:
    """``(at, view)``: the views of each block ``(at, view)`` and all blocks before it, merged.

    A view holds the newest cells and how many cells there are that no earlier block had. Blocks are
    merged one after the other in groups of a fixed width. A table with one row per group, merged in
    the same way, tells each group what came before it; at these depths a row gives earlier groups only.
    """
    last = depth == CARRY_LEVELS
    group = (F.lit(0) if last else F.floor(F.col("at") / MERGED_TOGETHER)).cast("bigint").alias("group")
    merged = blocks.groupBy(group).agg(F.array_sort(F.collect_list(F.struct("at", "view"))).alias("blocks"))

    def merge(a: Column, b: Column) -> Column:
        return F.struct(newest_cells(F.concat(a["shown"], b["shown"]), n).alias("shown"), (a["cells"] + b["cells"]).alias("cells"))

    def placed(block: Column, before: Column, so_far: Column) -> Column:
        return F.array(F.struct(block["at"].alias("at"), before.alias("before"), so_far.alias("so_far")))

    def add(done: Column, block: Column) -> Column:
        before = F.element_at(done, -1)["so_far"]
        return F.concat(done, placed(block, before, merge(before, block["view"])))

    first = F.col("blocks")[0]
    nothing = F.struct(F.slice(first["view"]["shown"], 1, 0).alias("shown"), F.lit(0).cast("bigint").alias("cells"))
    merged = merged.select("group", F.aggregate(F.slice("blocks", 2, F.size("blocks")), placed(first, nothing, first["view"]), add).alias("blocks"))
    wanted = F.col("before" if depth else "so_far")
    if last:
        return merged.select(F.inline("blocks")).select("at", wanted.alias("view"))
    totals = merged.select(F.col("group").alias("at"), F.element_at("blocks", -1)["so_far"].alias("view"))
    earlier = _so_far(totals, n, depth + 1).select(F.col("at").alias("group"), F.col("view").alias("earlier"))
    return merged.join(earlier, "group").select("earlier", F.inline("blocks")).select("at", merge(F.col("earlier"), wanted).alias("view"))


def heatmap_after_each_block(fares: DataFrame, n: int = RECENT_ROWS) -> DataFrame:
    """The fare map as the dashboard would draw it after each consumed block.

    Only the ``n`` newest cells are carried from block to block. ``served_cells`` counts the cells of
    the whole serving table: those that turned up in this block or an earlier one.
    """
    changed = fares.groupBy("batch_id", *CELL_KEYS).agg(F.min(shown_row()).alias("row"))
    place = F.row_number().over(Window.partitionBy("batch_id").orderBy("row"))
    tops = (changed.withColumn("_place", place).where(F.col("_place") <= n)
            .groupBy("batch_id").agg(F.array_sort(F.collect_list("row")).alias("shown")))
    new = fares.groupBy(*CELL_KEYS).agg(F.min("batch_id").alias("batch_id")).groupBy("batch_id").agg(F.count(F.lit(1)).alias("cells"))
    views = tops.join(new, "batch_id", "left").select(
        F.col("batch_id").alias("at"), F.struct("shown", F.coalesce("cells", F.lit(0).cast("bigint")).alias("cells")).alias("view"))
    return _so_far(views, n).select(F.col("at").alias("batch_id"), F.col("view.cells").alias("served_cells"),
                                    F.inline(drawn_cells(F.col("view.shown"))))


def fares_in_force(fares: DataFrame) -> DataFrame:
    """Every fare row that the map ever served, with the time it was in force.

    A row takes over when it arrives, if its window is the cell's newest so far, or equals it and the
    message is later. Rows that another one of the same moment replaces are left out, and so are repeats
    of a message, so consuming a block again changes nothing. ``valid_to`` is NULL for the current fare.
    """
    rows = fares.select("msg_id", *STATE_COLUMNS[:-1], F.coalesce("fare", F.lit(0).cast("bigint")).alias("fare"), "ingest_ts",
                        F.struct("window_start", "msg_id").alias("_newness"))
    seen = with_prior_max(rows, "_newness", ["ingest_ts", "window_start", "msg_id"], "_before", group=CELL_KEYS, bucket_width=60.0)
    taking_over = seen.where("_before IS NULL OR _newness > _before").drop("_before")
    following = F.lead("ingest_ts").over(Window.partitionBy(*CELL_KEYS).orderBy("_newness"))
    return (taking_over.withColumn("valid_to", following).where("valid_to IS NULL OR valid_to > ingest_ts")
            .select("msg_id", *STATE_COLUMNS, F.col("ingest_ts").alias("valid_from"), "valid_to"))
