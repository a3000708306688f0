"""DuckDB SQL reference implementations used to validate the results of many Spark jobs.

Each ``.sql`` file lives next to its job and references the input tables by name. The queries
prioritize obvious correctness over scalability. A ``-- uses: a, b`` line includes other files as
CTEs, and the ``{white_space}`` placeholder expands to a string of all whitespace characters.
"""

import re
from functools import cache
from pathlib import Path

from placemill.functions.text import WHITE_SPACE

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


@cache
def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_sql(name: str) -> str:
    """Load the named SQL file as a single statement, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{table} AS (\n{query})"
        for table, query in _load_with_dependencies(name).items()
    )
    whitespace_expr = " || ".join(f"chr({ord(char)})" for char in WHITE_SPACE)
    return f"WITH {ctes}\nSELECT * FROM {name}".replace(
        "{white_space}", f"({whitespace_expr})"
    )


def _load_with_dependencies(name: str) -> dict[str, str]:
    query = sql_files()[name].read_text(encoding="utf-8")
    queries = {}
    for line in _USES_PATTERN.findall(query):
        for dependency in line.split(", "):
            queries |= _load_with_dependencies(dependency)
    return queries | {name: query}
