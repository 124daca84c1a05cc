"""Registry of the built-in queries and their equivalent SQL statements, keyed by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from lotpulse.queries import (
    aggregates,
    alarms,
    end_to_end,
    ingest,
    learning,
    monitoring,
    sensors,
)

_SQL_DIR = Path(__file__).parent / "sql"
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries keyed by name, in module order."""
    return {
        name: function
        for module in (
            ingest,
            aggregates,
            monitoring,
            alarms,
            end_to_end,
            sensors,
            learning,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_statements() -> dict[str, str]:
    """Load each query's DuckDB statement, if any. The SQL expects views named after the tables."""
    return {path.stem: _read_sql_file(path) for path in sorted(_SQL_DIR.glob("*.sql"))}


def expand_sql_placeholders(sql: str) -> str:
    """Replace each `${name}` with the parenthesized contents of `shared/name.sql`."""

    def load_fragment(match: re.Match) -> str:
        path = _SQL_DIR / "shared" / f"{match[1]}.sql"
        return f"(\n{_read_sql_file(path)})"

    return _PLACEHOLDER_PATTERN.sub(load_fragment, sql)


def _read_sql_file(path: Path) -> str:
    return expand_sql_placeholders(path.read_text(encoding="utf-8"))
