"""DuckDB versions of the report queries, used to test the Spark plans against an independent reading.

Each file computes one query for report date 2024-03-15 (UTC) over tables registered as views
under their own names.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The SQL of one query, by query name."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
