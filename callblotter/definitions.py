"""Reference definitions of job results in plain DuckDB SQL. The tests validate the Spark jobs against them.

A job's definition is `sql/<job>.sql` in the job's package. It may use the views in the top-level `sql`
directory and the `iso_time(column)` macro, which expands to the expression in `iso_time.sql`.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent

# In dependency order: each view references only earlier ones.
_VIEWS = (
    "archive_calls",
    "message_texts",
    "topic_calls",
    "call_file_records",
    "file_calls",
    "code_editions",
    "code_file_records",
    "batch_reports",
)


def load_sql_definitions() -> dict[str, str]:
    """Return a self-contained SQL statement over the input tables for each job that has a definition."""
    return {
        path.stem: _complete(path.read_text())
        for path in sorted(_PACKAGE.glob("*/sql/*.sql"))
    }


def _read_shared_sql(name: str) -> str:
    return (_PACKAGE / "sql" / f"{name}.sql").read_text()


def _complete(query: str) -> str:
    ctes = ""
    for view in reversed(_VIEWS):
        if re.search(rf"\b{view}\b", ctes + query):
            ctes = f"{view} AS MATERIALIZED (\n{_read_shared_sql(view)}),\n{ctes}"
    statement = f"WITH {ctes}result AS (\n{query})\nSELECT * FROM result"
    return re.sub(
        r"iso_time\((\w+)\)",
        lambda match: f"(\n{_read_shared_sql('iso_time').replace('$text', match[1])})",
        statement,
    )
