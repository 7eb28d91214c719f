"""Text columns: heatmap hover labels and wall-clock display strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridfare.functions.cells import wall_clock_from_micros

LABEL_FORMAT = "Fare: %d<br>Taxis: %d"  # hover text of one heatmap cell
DISPLAY_OFFSET_HOURS = 3                # the dashboard clock runs at UTC+3


def cell_label(fare: Column, taxis: Column) -> Column:
    """Hover text of a shown cell, with plain decimal integers."""
    return F.format_string(LABEL_FORMAT, fare, taxis)


def wall_clock_text(ntz: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a wall-clock value, fractions of a second dropped."""
    return F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d",
        F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.minute(ntz), F.second(ntz),
    )


def display_time(instant: Column, offset_hours: int = DISPLAY_OFFSET_HOURS) -> Column:
    """An instant shown on a clock fixed at UTC + ``offset_hours``."""
    micros = F.unix_micros(instant) + F.lit(offset_hours * 3_600_000_000)
    return wall_clock_text(wall_clock_from_micros(micros))
