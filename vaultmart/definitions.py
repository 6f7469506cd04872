"""Reference SQL definitions for the queries.

Each exact query has a ``sql/<name>.sql`` file next to its code that defines the expected result in
plain DuckDB SQL over the tables of a data folder. The SQL is not written to scale; the tests use it
to validate the Spark jobs. A ``{{other}}`` placeholder expands to that definition as a subquery.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definition(name: str, *extra_roots: Path) -> str:
    """Return the expanded SQL for ``name``, searching the package first, then ``extra_roots``."""
    paths = [
        path
        for root in (_PACKAGE_DIR, *extra_roots)
        for path in root.glob(f"*/sql/{name}.sql")
    ]
    if not paths:
        raise KeyError(f"no SQL definition is called {name}")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql_definition(match[1], *extra_roots)})",
        paths[0].read_text(encoding="utf-8"),
    )
