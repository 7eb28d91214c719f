"""Map cells and event-time minutes as plain Column expressions.

All of these stay inside whole-stage codegen, and none depends on the session time zone:
wall-clock values are built from epoch milliseconds by interval arithmetic on
``TIMESTAMP_NTZ``, so a session set to any zone computes the same minutes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL_SIZE = 2000.0      # side of one map cell, in map units
GRID_CELLS = 4          # the map is GRID_CELLS x GRID_CELLS cells
WINDOW_MILLIS = 60_000  # pricing window: one minute
HOUR_MILLIS = 3_600_000

# Largest epoch second that still fits a Spark timestamp (microseconds in a long).
_MAX_EPOCH_SECONDS = 9.0e12



def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: Column | str) -> Column:
    """True for a number that is neither NULL, NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def grid_cell(coord: Column | str, size: float = CELL_SIZE) -> Column:
    """Cell index ``floor(coord / size)`` as a double; NULL for NULL, NaN or infinite input.

    Computed in double arithmetic (``rint`` and a correction) so that coordinates far off
    the map never overflow a long. Negative zero is normalised to zero.
    """
    coord = _col(coord)
    scaled = coord / F.lit(float(size))
    nearest = F.rint(scaled)
    floored = F.when(nearest > scaled, nearest - F.lit(1.0)).otherwise(nearest) + F.lit(0.0)
    return F.when(finite(coord), floored)


def is_on_map(grid_x: Column | str, grid_y: Column | str, cells: int = GRID_CELLS) -> Column:
    """Both cell indexes in ``[0, cells)``; NULL indexes are not on the map."""
    gx, gy = _col(grid_x), _col(grid_y)
    inside = (gx >= 0) & (gx < cells) & (gy >= 0) & (gy < cells)
    return F.coalesce(inside, F.lit(False))


def cell_placement(x: Column | str, y: Column | str, size: float = CELL_SIZE,
                   cells: int = GRID_CELLS) -> Column:
    """'unplaced' when a coordinate is missing or not finite, else 'on_map' or 'off_map'."""
    x, y = _col(x), _col(y)
    return (F.when(~(finite(x) & finite(y)), F.lit("unplaced"))
            .when(is_on_map(grid_cell(x, size), grid_cell(y, size), cells), F.lit("on_map"))
            .otherwise(F.lit("off_map")))


def is_datable(ts: Column | str) -> Column:
    """Epoch seconds that name a time; NaN and infinities are beyond the limit."""
    return F.abs(_col(ts)) < F.lit(_MAX_EPOCH_SECONDS)


def event_millis(ts: Column | str) -> Column:
    """Epoch seconds (double) truncated toward minus infinity to whole milliseconds (long)."""
    return F.when(is_datable(ts), F.floor(_col(ts) * F.lit(1000.0)))


def event_time(ts: Column | str) -> Column:
    """Event time as an instant (``TIMESTAMP``), truncated to milliseconds."""
    return F.timestamp_millis(event_millis(ts))


def wall_clock_from_millis(millis: Column) -> Column:
    """UTC wall clock (``TIMESTAMP_NTZ``) of epoch milliseconds, whatever the session zone."""
    seconds = (millis.cast("decimal(20,0)") / F.lit(1000)).cast("decimal(18,6)")
    return _epoch_ntz() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def wall_clock_from_micros(micros: Column) -> Column:
    """UTC wall clock (``TIMESTAMP_NTZ``) of epoch microseconds, whatever the session zone."""
    seconds = (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return _epoch_ntz() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def _bucket_start_millis(ts: Column | str, bucket_millis: int) -> Column:
    # One condition around it all keeps the generated code small enough for the JVM to compile.
    ms = F.floor(_col(ts) * F.lit(1000.0))
    return F.when(is_datable(ts), ms - F.pmod(ms, F.lit(bucket_millis)))


def minute_start(ts: Column | str) -> Column:
    """Start of the UTC minute holding epoch seconds ``ts``, as wall clock; NULL if unknown."""
    return wall_clock_from_millis(_bucket_start_millis(ts, WINDOW_MILLIS))


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding epoch seconds ``ts``, as wall clock."""
    return wall_clock_from_millis(_bucket_start_millis(ts, HOUR_MILLIS))


def minute_end_seconds(ts: Column | str) -> Column:
    """End of the minute holding ``ts``, in epoch seconds (double)."""
    return ((_bucket_start_millis(ts, WINDOW_MILLIS) + F.lit(WINDOW_MILLIS)) / F.lit(1000)).cast("double")
