"""Split CSV text into cells, and detect records and unclosed quotes.

A cell that starts with a quote extends to its closing quote and may contain separators, line breaks and doubled
quotes. Any other quote is literal. Most lines are either unquoted or fully quoted, so they take a fast path using
string functions, which is several times faster than a regex. The fallback regexes use only possessive quantifiers,
so matching runs in linear time and stack usage does not grow with cell length.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from milepost.functions.quoting import identifier, sql_literal, sql_literal_list

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


def decode_bytes(column: str, encoding: str) -> Column:
    """Decode a binary column, replacing invalid UTF-8 with U+FFFD."""
    raw = identifier(column)
    if encoding == "UTF-8":
        return expr(f"make_valid_utf8(CAST({raw} AS STRING))")
    return expr(f"decode({raw}, {sql_literal(encoding)})")


def strip_line_ending(column: str) -> Column:
    """Strip the trailing LF or CRLF from a binary column."""
    raw = identifier(column)
    eol_length = f"CASE WHEN substr({raw}, -2) = X'0D0A' THEN 2 WHEN substr({raw}, -1) = X'0A' THEN 1 ELSE 0 END"
    return expr(f"substr({raw}, 1, length({raw}) - {eol_length})")


def is_record(column: str) -> Column:
    """Check whether a line contains any character other than a space."""
    return expr(f"ltrim({identifier(column)}) != ''")


def count_cells(column: str, separator: str) -> Column:
    """Count the cells in a record. Return null if the line ends inside a quoted cell."""
    line = identifier(column)
    quoted_sep = sql_literal(f'"{separator}"')
    outside_quotes = (
        f"regexp_replace({line}, {sql_literal(_quoted_cell_pattern(separator))}, '')"
    )

    def count_occurrences(text: str, substring: str) -> str:
        return f"int((octet_length({text}) - octet_length(replace({text}, {substring}))) DIV length({substring}))"

    return expr(
        f"""CASE WHEN NOT contains({line}, '"') THEN {count_occurrences(line, sql_literal(separator))} + 1
                 WHEN {_is_all_quoted_sql(line, separator)} THEN {count_occurrences(_strip_outer_bytes_sql(line), quoted_sep)} + 1
                 WHEN {_quotes_closed_sql(line, separator)} THEN {count_occurrences(outside_quotes, sql_literal(separator))} + 1
            END"""
    )


def stays_inside_quotes(column: str, separator: str, cell_count_column: str) -> Column:
    """Check whether a line that starts inside a quoted cell also ends inside one, given its `count_cells` result."""
    line = identifier(column)
    escaped_sep = _escape_separator(separator)
    # If the first cell matches, the rest parses identically whether the line started inside or outside quotes.
    resync_pattern = sql_literal(rf'\A"[^"{escaped_sep}]++"{escaped_sep}')
    with_opening_quote = f"""concat('"', {line})"""
    return expr(f"""CASE WHEN NOT contains({line}, '"') THEN true
                 WHEN {line} RLIKE {resync_pattern} THEN {identifier(cell_count_column)} IS NULL
                 ELSE NOT {_quotes_closed_sql(with_opening_quote, separator)} END""")


def split_cells(column: str, separator: str) -> Column:
    """Split a record into cells and unquote them, leaving the values otherwise unchanged."""
    line = identifier(column)
    quoted_sep = sql_literal(f'"{separator}"')
    cell_pattern = sql_literal(rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*+)')
    unquoted = f"""replace(regexp_extract(cell, {cell_pattern}, 1), '""', '"') || regexp_extract(cell, {cell_pattern}, 2)"""
    # Java's split bypasses the regex engine for a single-character delimiter, escaped or not.
    sep_pattern = sql_literal("\\" + separator)
    line_feed = sql_literal("\n")
    return expr(
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, {sep_pattern})
                 WHEN {_is_all_quoted_sql(line, separator)} AND NOT contains({line}, {line_feed})
                     THEN split(replace({_strip_outer_bytes_sql(line)}, {quoted_sep}, {line_feed}), {line_feed})
                 ELSE transform({_raw_cells_sql(line, separator)},
                                cell -> IF(startswith(cell, '"'), {unquoted}, cell)) END"""
    )


def null_if_missing(cell: str, null_tokens: Sequence[str]) -> str:
    """Build SQL that converts empty strings and missing-value tokens in the expression `cell` to null."""
    return f"IF({cell} IN ({sql_literal_list(('', *null_tokens))}), NULL, {cell})"


def _escape_separator(separator: str) -> str:
    return rf"\x{ord(separator):02x}"


def _quoted_cell_pattern(separator: str) -> str:
    """Build a regex that matches from a quote at the start of a cell through its closing quote."""
    return rf'"(?<![^{_escape_separator(separator)}\n]"){_QUOTED_CONTENT_PATTERN}"'


def _raw_cells_sql(line: str, separator: str) -> str:
    escaped_sep = _escape_separator(separator)
    cell_pattern = sql_literal(
        rf'{escaped_sep}((?:"{_QUOTED_CONTENT_PATTERN}")?+[^{escaped_sep}]*+)'
    )
    return f"regexp_extract_all({sql_literal(separator)} || {line}, {cell_pattern}, 1)"


def _quotes_closed_sql(line: str, separator: str) -> str:
    literal_quote = rf'(?<=[^{_escape_separator(separator)}])"'
    closed_pattern = sql_literal(
        rf'\A(?:[^"]++|{_quoted_cell_pattern(separator)}|{literal_quote})*+\z'
    )
    return f"{line} RLIKE {closed_pattern}"


def _strip_outer_bytes_sql(line: str) -> str:
    """Build SQL that strips the first and last byte of a line."""
    return f"string(substr(binary({line}), 2, octet_length({line}) - 2))"


def _is_all_quoted_sql(line: str, separator: str) -> str:
    """Build a SQL predicate that checks that every cell is quoted and has no embedded quotes."""
    quoted_sep = sql_literal(f'"{separator}"')
    return f"""{line} LIKE '"%' AND {line} LIKE '%"' AND {line} != '"'
               AND NOT contains(replace({_strip_outer_bytes_sql(line)}, {quoted_sep}), '"')"""
