"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file in ``sql/`` is named after the job it describes and reads the
tables as views under their own names. The test suite runs them beside the
Spark jobs and compares the results.
"""

from __future__ import annotations

from importlib import resources


def expected_sql_names() -> list[str]:
    folder = resources.files("tidemark.plans").joinpath("sql")
    return sorted(p.name.removesuffix(".sql") for p in folder.iterdir() if p.name.endswith(".sql"))


def expected_sql(name: str) -> str:
    return resources.files("tidemark.plans").joinpath("sql", f"{name}.sql").read_text()
