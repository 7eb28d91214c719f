"""Order-dependent scans that stay distributed: running maxima and sums over a total order.

A running value over a whole table ("the greatest timestamp of every row that arrived
before this one") looks like a window with no partition, which Spark would run in one task.
Instead rows are cut into buckets of a fixed width along the order: each bucket scans its own
rows, and a table with one row per bucket carries the totals of all earlier buckets. That table
is scanned in buckets itself, so only one row for thousands of buckets meets in one task. Widths
do not depend on the data: a stray value adds a bucket and leaves the others as they are, and
every evaluation of the plan, a retry after a lost executor included, gives the same buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets that are scanned together when totals are carried over a whole table.
CARRIED_TOGETHER = 4096.0
_LAST_BUCKET = (1 << 63) - 1


def with_prior_max(df: DataFrame, value: str, order: list[str], out: str, position: Column | None = None,
                   group: list[str] | None = None, bucket_width: float = 1.0) -> DataFrame:
    """Adds ``out``: the greatest ``value`` over rows strictly earlier in ``order`` within ``group``.

    ``order`` must be a total order inside each group. ``position`` is a number or time that
    never decreases along ``order`` (by default the first order column); every ``bucket_width``
    of it, in seconds for a time, is one bucket. NULL values are ignored; the first row of a
    group gets NULL.
    """
    return _with_prior(df, F.max, F.greatest, value, order, out, position, group or [], bucket_width)


def with_prior_sum(df: DataFrame, value: str, order: list[str], out: str, position: Column | None = None,
                   group: list[str] | None = None, bucket_width: float = 1.0) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over rows strictly earlier in ``order`` (0 for the first)."""

    def plus(a: str, b: str) -> Column:
        return F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0))

    return _with_prior(df, F.sum, plus, value, order, out, position, group or [], bucket_width)


def _with_prior(df: DataFrame, agg, combine, value: str, order: list[str], out: str, position: Column | None,
                group: list[str], width: float, depth: int = 0) -> DataFrame:
    bucket, total, here, carried = (f"_{name}{depth}" for name in ("bucket", "total", "here", "carried"))
    at = (F.col(order[0]) if position is None else position).cast("double")
    # NaN sorts after every number; a NULL comes first, where nothing is carried.
    bucketed = df.withColumn(bucket, F.when(F.isnan(at), F.lit(_LAST_BUCKET)).otherwise(F.floor(at / F.lit(float(width)))))
    earlier = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn(here, agg(value).over(earlier))

    # One row per bucket: a partial aggregate, so only bucket totals cross the network.
    totals = bucketed.groupBy(*group, bucket).agg(agg(value).alias(total))
    if group or depth:
        before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
        totals = totals.withColumn(carried, agg(total).over(before))
    else:
        totals = _with_prior(totals, agg, combine, total, [bucket], carried, None, group, CARRIED_TOGETHER, depth + 1)
    joined = local.join(totals.drop(total), [*group, bucket], "left")
    return joined.withColumn(out, combine(here, carried)).drop(bucket, here, carried)
