"""DuckDB reference queries that define each job's result, to verify the Spark code independently.

Each query lives in the ``sql`` directory next to its job. ``$name`` inlines another as a subquery.
"""

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("riskframe.plans", "riskframe.streaming")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for package in _PACKAGES
        for entry in (files(package) / "sql").iterdir()
        if entry.name.endswith(".sql")
    }


def names() -> list[str]:
    return sorted(_load_sql_files())


def get_statement(name: str) -> str:
    """Return a statement's SQL with all ``$name`` references expanded recursively."""
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: f"(\n{get_statement(match[1])})",
        _load_sql_files()[name],
    )
