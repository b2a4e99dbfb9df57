"""Equivalent DuckDB SQL statements used to validate the library's query results."""

import re
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"\{\{(?:([\w.]+):)?(\w+)\}\}")


def load_equivalent_sql(package: str, name: str) -> str:
    """Load the statement in a package's ``sql/<name>.sql``.

    Includes written as ``{{other}}`` or ``{{package:other}}`` expand recursively into subqueries.
    """
    sql = _get_sql_path(package, name).read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"({load_equivalent_sql(match[1] or package, match[2])})", sql
    )


def has_equivalent_sql(package: str, name: str) -> bool:
    """Return whether a query has an equivalent SQL file. Model and sampling queries have none."""
    return _get_sql_path(package, name).is_file()


def _get_sql_path(package: str, name: str):
    return resources.files(package).joinpath("sql", f"{name}.sql")
