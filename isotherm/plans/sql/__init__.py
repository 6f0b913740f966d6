"""Simple DuckDB SQL reference implementations of the queries with the same names.

The tests compare each query's output with that of its reference SQL. Statements refer to tables by
name and may use the views in the ``shared`` directory.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def has_expected_sql(name: str) -> bool:
    """Return whether a query has reference SQL. Approximations and most fitted models do not."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_expected_sql(name: str) -> str:
    """Load a query's reference SQL, including the shared views it depends on."""
    return with_shared_views((_SQL_DIR / f"{name}.sql").read_text())


def with_shared_views(statement: str) -> str:
    """Make a statement self-contained by prepending the shared views it uses as CTEs."""
    views = _resolve_view_dependencies(statement)
    if not views:
        return statement
    ctes = ",\n".join(
        f"{view_name} AS (\n{view_sql})" for view_name, view_sql in views.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _resolve_view_dependencies(statement: str) -> dict[str, str]:
    """Map the name of each required shared view to its SQL, with dependencies first."""
    views = {}
    for identifier in dict.fromkeys(re.findall(r"[a-z]+_[a-z_]+", statement)):
        view_file = _SQL_DIR / "shared" / f"{identifier}.sql"
        if view_file.is_file():
            views |= {
                **_resolve_view_dependencies(view_file.read_text()),
                identifier: view_file.read_text(),
            }
    return views
