"""Load the DuckDB reference queries that specify each job's expected output."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

VIEWS_DIR = Path(__file__).parent / "sources" / "views"


def load_spec_sql(job: Callable, name: str | None = None) -> str | None:
    """Load the job's SQL spec, or the named one in the same directory, with views inlined. Return None if missing."""
    path = Path(inspect.getfile(job)).with_name(f"{name or job.__name__}.sql")
    return with_views(path.read_text(encoding="utf-8")) if path.exists() else None


def with_views(statement: str) -> str:
    """Prepend the shared views that the statement references as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_view_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_view_dependencies(statement: str) -> dict[str, str]:
    """Return the shared views that a statement references, directly or transitively, in dependency order."""
    views = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        path = VIEWS_DIR / f"{name}.sql"
        if path.exists():
            view_sql = path.read_text(encoding="utf-8")
            views |= _resolve_view_dependencies(view_sql) | {name: view_sql}
    return views
