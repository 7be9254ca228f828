"""Plain-SQL statements of what the crash queries return, for cross-checking.

Each ``<name>.sql`` file states one query's answer over views named after the
tables, written as straightforward joins and aggregates (the Spark plans
pre-aggregate instead), so comparing the two checks the plans independently.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text stating what query ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all queries with a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
