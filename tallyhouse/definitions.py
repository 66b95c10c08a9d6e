"""Reference SQL definitions of the analyses.

The Spark implementation of an analysis is optimized for scale. Its reference query, in the adjacent
`sql` directory, computes the same result in simple DuckDB SQL. Tests assert that the two match.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_sql_definition(analysis: Callable) -> str | None:
    """Return the reference SQL for `analysis`, or None if it has no SQL equivalent."""
    sql_path = (
        Path(inspect.getfile(analysis)).parent / "sql" / f"{analysis.__name__}.sql"
    )
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
