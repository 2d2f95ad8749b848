"""Reference SQL definitions of the reports.

Most reports have a ``.sql`` file next to their code that computes the same result in plain DuckDB
SQL, without optimizing for scale. The files document the reports, and the tests check the Spark
output against them. A ``{name}`` placeholder expands to ``name.sql`` as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{([a-z_]+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a report has a SQL definition; estimates and trained models do not."""
    return name in _find_sql_files()


def load_definition(name: str) -> str:
    """Return a self-contained query over the input tables for a report's default parameters."""
    query = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_definition(match.group(1))})", query
    )
