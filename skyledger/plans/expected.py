"""DuckDB reference queries that define each plan's expected output. Tests compare plan results against them.

A plan's query is stored as ``<plan>.sql`` next to its module. It references stored tables by name,
and the shared subqueries in ``views`` by file name.
"""

import inspect
import re
from pathlib import Path

from skyledger.plans import Plan

_VIEWS_DIR = Path(__file__).parent / "views"


def load_expected_sql(plan: Plan) -> str | None:
    """Return a self-contained reference query for ``plan``, or None if its result cannot be expressed in SQL."""
    path = Path(inspect.getfile(plan)).with_name(f"{plan.__name__}.sql")
    return _prepend_view_ctes(path.read_text()) if path.exists() else None


def _prepend_view_ctes(sql: str) -> str:
    referenced_views = [
        view
        for view in sorted(_VIEWS_DIR.glob("*.sql"))
        if re.search(rf"\b(FROM|JOIN) {view.stem}\b", sql)
    ]
    if not referenced_views:
        return sql
    ctes = ",\n".join(
        f"{view.stem} AS (\n{_prepend_view_ctes(view.read_text())})"
        for view in referenced_views
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
