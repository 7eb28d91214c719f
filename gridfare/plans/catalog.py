"""Every job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridfare.plans import forecast, logs, pricing, reports, rides, serving, streams, topics

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    modules = (pricing, rides, serving, reports, logs, streams, topics, forecast)
    out: dict[str, Job] = {}
    for module in modules:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                params = getattr(fn, "__code__", None)
                if params is not None and params.co_varnames[:2] == ("spark", "data_dir"):
                    out[name] = fn
    return out
