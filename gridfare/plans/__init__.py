"""Jobs wired to the landed tables: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding one Parquet table per topic (see ``gridfare.sources.tables``).
Some jobs have a check query in DuckDB SQL in a ``.sql`` file of the same name beside this
module; ``check_sql(name)`` returns its text.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def check_sql(name: str) -> str:
    """DuckDB SQL that states what job ``name`` returns, over views named after the tables."""
    return (_HERE / f"{name}.sql").read_text()


def check_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
