"""Reference SQL of the exact queries, written for DuckDB over the raw tables.

Each file states what one query returns in plain SQL over views named after the
raw tables; tests run it in DuckDB and compare the rows with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
