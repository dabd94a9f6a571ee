"""Reference SQL for the reports, runnable on DuckDB over the same tables.

Each ``sql/<query>.sql`` states what a job returns with its default
parameters, written against views named after the tables. The tests run both
and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``sql/<name>.sql``."""
    return resources.files("shelfcast.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("shelfcast.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
