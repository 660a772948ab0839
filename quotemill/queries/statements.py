"""Reference DuckDB SQL statements for verifying query results.

Each `.sql` file is one SELECT over the input tables. A `{name}` placeholder expands to `name.sql`
as a subquery. Rounding uses integer arithmetic because DuckDB divides decimals as doubles.
"""

import re
from pathlib import Path


def get_statement_sql(name: str) -> str:
    """Return the SQL for statement `name`, with placeholders expanded recursively."""
    paths = list(Path(__file__).parent.rglob(f"{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"Expected one statement named {name!r}, found {len(paths)}")
    sql = paths[0].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{get_statement_sql(match[1])})", sql
    )
