"""Column functions: cells, minutes, event time, prices, labels and JSON checks."""

from gridfare.functions.cells import (
    CELL_SIZE,
    GRID_CELLS,
    cell_placement,
    event_millis,
    event_time,
    finite,
    grid_cell,
    hour_start,
    is_on_map,
    minute_end_seconds,
    minute_start,
    wall_clock_from_micros,
    wall_clock_from_millis,
)
from gridfare.functions.prices import completion_price, surge_price
from gridfare.functions.text import cell_label, display_time, wall_clock_text

__all__ = [
    "CELL_SIZE", "GRID_CELLS", "cell_placement", "event_millis", "event_time", "finite", "grid_cell",
    "hour_start", "is_on_map", "minute_end_seconds", "minute_start", "wall_clock_from_micros",
    "wall_clock_from_millis", "completion_price", "surge_price", "cell_label", "display_time",
    "wall_clock_text",
]
