"""The two fare rules, as integer Column arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surge rule: fare = SURGE_BASE * orders div taxis. A supply of exactly SURGE_NULL_SUPPLY pings
# prices as NULL, and a demand of SURGE_NULL_DEMAND never prices.
SURGE_BASE = 8000
SURGE_NULL_SUPPLY = 1
SURGE_NULL_DEMAND = 0

# Completion rule: fare = COMPLETION_BASE + (requests div completed) * COMPLETION_STEP,
# or COMPLETION_FALLBACK when nothing was completed.
COMPLETION_BASE = 10
COMPLETION_STEP = 50
COMPLETION_FALLBACK = 1000


def _div(a: Column, b: Column) -> Column:
    """Integral division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def surge_price(orders: Column, taxis: Column, base: int = SURGE_BASE,
                null_supply: int = SURGE_NULL_SUPPLY, null_demand: int = SURGE_NULL_DEMAND) -> Column:
    """Demand over supply: ``base * orders`` integer-divided by ``taxis``; multiply first."""
    demand = F.nullif(orders, F.lit(null_demand))
    supply = F.nullif(taxis, F.lit(null_supply))
    return _div(F.lit(base).cast("bigint") * demand, supply)


def completion_price(requests: Column, completed: Column, base: int = COMPLETION_BASE,
                     step: int = COMPLETION_STEP, fallback: int = COMPLETION_FALLBACK) -> Column:
    """Requests over completions, divided first, in steps of ``step`` above ``base``."""
    stepped = F.lit(base).cast("bigint") + _div(requests, F.nullif(completed, F.lit(0))) * F.lit(step)
    return F.when(completed == 0, F.lit(fallback).cast("bigint")).otherwise(stepped)


def plain_surge_price(orders: Column, taxis: Column) -> Column:
    """The surge rule without its exception: a single idle taxi is priced like any other number."""
    return surge_price(orders, taxis, null_supply=0)


def stepped_price(orders: Column, taxis: Column) -> Column:
    """The completion rule's steps, over idle taxis instead of completed rides."""
    return completion_price(orders, taxis)
