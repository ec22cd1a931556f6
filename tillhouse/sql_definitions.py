"""Reference implementations of each job in plain DuckDB SQL.

Each query lives in the ``sql`` directory of its job's package. The queries are written for readability and result
verification rather than performance, and no job uses them. In a query, ``{{ name }}`` includes the contents of
``name.sql``, and ``{{ name(a; b) }}`` also substitutes the arguments for ``$1`` and ``$2``.
"""

from __future__ import annotations

import re
from pathlib import Path

INNERMOST_INCLUDE_PATTERN = re.compile(
    r"\{\{ (\w+)(?:\(((?:(?!\{\{ ).)*?)\))? \}\}", re.DOTALL
)
COMMENT_LINE_PATTERN = re.compile(r"^ *--.*\n", re.MULTILINE)


def sql_definitions(*more_folders: Path) -> dict[str, str]:
    """Return all SQL statements in the library and ``more_folders``, keyed by name, with includes expanded."""
    sql_files = [
        path
        for directory in (Path(__file__).parent, *more_folders)
        for path in directory.rglob("*.sql")
    ]
    templates = {
        path.stem: COMMENT_LINE_PATTERN.sub(
            "", path.read_text(encoding="utf-8")
        ).strip()
        for path in sql_files
    }

    def render_include(match: re.Match[str]) -> str:
        arguments = (match[2] or "").split("; ")
        return re.sub(
            r"\$(\d)",
            lambda placeholder: arguments[int(placeholder[1]) - 1],
            templates[match[1]],
        )

    def expand_includes(sql: str) -> str:
        sql, num_replacements = INNERMOST_INCLUDE_PATTERN.subn(render_include, sql)
        return expand_includes(sql) if num_replacements else sql

    return {name: expand_includes(sql) for name, sql in templates.items()}
