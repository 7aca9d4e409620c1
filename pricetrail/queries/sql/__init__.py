"""Independent reference implementations of the queries in DuckDB SQL, over views named after the tables.

Each ``<name>.sql`` file contains one SELECT. A ``${name}`` placeholder expands to another file's SELECT, and
``${name: argument}`` to the expression in ``expressions/<name>.sql`` with the argument substituted for ``$value``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def render_statement(name: str) -> str:
    """Return the named SELECT statement with its placeholders expanded recursively."""

    def expand_placeholder(match: re.Match) -> str:
        if match["argument"] is None:
            return f"({render_statement(match['name'])})"
        expression = (_SQL_DIR / "expressions" / f"{match['name']}.sql").read_text()
        return f"({expression.replace('$value', match['argument'])})"

    return re.sub(
        r"\$\{(?P<name>\w+)(?:: (?P<argument>[^}]+))?\}",
        expand_placeholder,
        (_SQL_DIR / f"{name}.sql").read_text(),
    )


def list_statement_names() -> set[str]:
    """Return the names accepted by :func:`render_statement`."""
    return {path.stem for path in _SQL_DIR.glob("*.sql")}
