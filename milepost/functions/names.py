"""Normalize CSV headers into warehouse column names."""

import re
import unicodedata
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Matches the header that export tools generate for index or empty columns.
_PLACEHOLDER_PATTERN = re.compile("unnamed", re.IGNORECASE)


def repair_name_encoding(cell: str, encoding: str) -> str:
    """Reinterpret a cell decoded with `encoding` as UTF-8, dropping the byte-order mark and invalid bytes."""
    return cell.encode(encoding, "ignore").decode("utf-8-sig", "ignore")


def snake_case(name: str) -> str:
    """Convert a name to ASCII snake_case. Punctuation is not a word boundary: `Km-Final` becomes `kmfinal`."""
    ascii_name = re.sub(
        r"[^\w ]", "", unicodedata.normalize("NFKD", name), flags=re.ASCII
    )
    return "_".join(re.findall(r"[^ _]+", ascii_name)).lower()


def is_placeholder(cell: str) -> bool:
    """Check whether a header cell is a placeholder such as `Unnamed: 0`."""
    return _PLACEHOLDER_PATTERN.match(cell) is not None


def derive_column_names(header: Iterable[str], encoding: str) -> list[str | None]:
    """Return the normalized name of each header cell, or None for placeholders, empty names and duplicates."""
    names, seen = [], {""}
    for cell in header:
        name = (
            ""
            if is_placeholder(cell)
            else snake_case(repair_name_encoding(cell, encoding))
        )
        names.append(None if name in seen else name)
        seen.add(name)
    return names


def column_names(header_column: str, encoding: str) -> Column:
    """Apply `derive_column_names` to a column of headers. Uses a Python UDF as Spark has no Unicode decomposition."""

    @arrow_udf("array<string>")
    def normalize_headers(headers: pa.Array) -> pa.Array:
        names = [
            derive_column_names(cells or (), encoding) for cells in headers.to_pylist()
        ]
        return pa.array(names, pa.list_(pa.string()))

    return normalize_headers(header_column)
