"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file is a single SELECT over views named after the stored
tables (``pr_list``, ``pr_details``, ...). The test suite runs it in DuckDB and
compares the result with the Spark job of the same name.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
