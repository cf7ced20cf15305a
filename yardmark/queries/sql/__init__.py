"""Independent reference implementations of the queries, written in DuckDB SQL over the input tables.

Tests compare each query against the SQL file of the same name. Files in ``partial`` exclude
implementation-defined details, such as generated IDs or JSON whitespace. An ``-- include: name``
directive expands to the common table expressions in ``shared/name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_INCLUDE = re.compile(r"^-- include: (\w+)$", re.MULTILINE)


def load_statements() -> dict[str, str]:
    """Load the SQL statements that reproduce a query's full result, keyed by query name."""
    return _read_folder(files(__name__))


def load_partial_statements() -> dict[str, str]:
    """Load the SQL statements that reproduce all of a query's rows, excluding implementation-defined values."""
    return _read_folder(files(__name__) / "partial")


def expand_includes(statement: str) -> str:
    """Recursively expand the include directives in a SQL statement."""
    shared_dir = files(__name__) / "shared"
    return _INCLUDE.sub(
        lambda match: expand_includes(
            (shared_dir / f"{match[1]}.sql").read_text(encoding="utf-8")
        ),
        statement,
    )


def _read_folder(sql_dir: Traversable) -> dict[str, str]:
    paths = sorted(
        (path for path in sql_dir.iterdir() if path.name.endswith(".sql")), key=str
    )
    return {
        path.name.removesuffix(".sql"): expand_includes(
            path.read_text(encoding="utf-8")
        )
        for path in paths
    }
