"""Reference SQL for cross-checking query results against a second engine.

Each package keeps its statements in `sql/`. They target DuckDB in the UTC time zone, read the
extracts as views, and favour clarity over scalability. A `{{name}}` placeholder expands to
another statement as a subquery.
"""

import re
from pathlib import Path

LIBRARY = Path(__file__).parent


def load_crosscheck_sql(name: str, *extra_roots: Path) -> str:
    """Load the named statement from the library or `extra_roots` and expand its placeholders."""
    paths = [
        path
        for root in (LIBRARY, *extra_roots)
        for path in root.glob(f"*/sql/{name}.sql")
    ]
    if len(paths) != 1:
        raise LookupError(f"expected one statement named {name}, found {len(paths)}")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_crosscheck_sql(match[1], *extra_roots)})",
        paths[0].read_text(encoding="utf-8"),
    )
