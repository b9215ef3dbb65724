"""Quote and escape identifiers, string literals and regexes for Spark SQL expressions."""

from collections.abc import Iterable

OPTIONAL_WHITESPACE_PATTERN = r"[ \t\r\n]*+"


def identifier(name: str) -> str:
    """Quote a column name, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_literal_list(values: Iterable[str]) -> str:
    """Return a comma-separated list of SQL string literals."""
    return ", ".join(sql_literal(value) for value in values)


def full_match_regex(pattern: str) -> str:
    """Return a SQL regex literal that must match the entire value, ignoring leading and trailing whitespace."""
    return sql_literal(
        rf"\A{OPTIONAL_WHITESPACE_PATTERN}(?:{pattern}){OPTIONAL_WHITESPACE_PATTERN}\z"
    )
