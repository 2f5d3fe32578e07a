"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<name>.sql`` file computes the result of the job of that name
directly from the input tables, registered as views under their table names.
The test-suite runs both and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("tillwright.jobs").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def sql(name: str) -> str:
    return resources.files("tillwright.jobs").joinpath("sql", f"{name}.sql").read_text()
