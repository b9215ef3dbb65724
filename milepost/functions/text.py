"""Normalize labels, repair mojibake (text decoded with the wrong encoding) and hash rows."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import encode, expr, try_validate_utf8, when

from milepost.functions.quoting import (
    identifier,
    sql_literal,
    sql_literal_list,
    full_match_regex,
)

_COMBINING_ACCENTS = r"\p{Mn}*+"
# Every character that decomposes into a Latin letter and accents is below this code point.
_END_OF_LATIN = 0x2200
_NON_LATIN_1_PATTERN = r"[^\x00-\xFF]"


def parse_label(column: str, labels: Sequence[str]) -> Column:
    """Return the matching label, ignoring case, accents and surrounding whitespace, or null if none matches."""
    cell = identifier(column)
    variant_branches = " ".join(
        f"WHEN {cell} RLIKE {full_match_regex(_build_label_pattern(label))} THEN {sql_literal(label)}"
        for label in labels
    )
    return expr(
        f"CASE WHEN {cell} IN ({sql_literal_list(labels)}) THEN {cell} {variant_branches} END"
    )


def may_be_mojibake(text: Column) -> Column:
    """Check for possible mojibake. This is a cheap prefilter with no false negatives and few false positives."""
    # Mojibake always contains a character in U+0080 to U+00BF, the only range whose UTF-8 lead byte is C2.
    return text.contains(expr("string(X'C2')"))


def repaired_text(cell: Column) -> Column:
    """Repair UTF-8 text that was incorrectly decoded as Latin-1. Return null for any other value."""
    is_candidate = may_be_mojibake(cell) & ~cell.rlike(_NON_LATIN_1_PATTERN)
    return when(
        is_candidate, try_validate_utf8(encode(cell, "ISO-8859-1").cast("string"))
    )


def hash_row(columns: Sequence[str]) -> Column:
    """Compute the SHA-256 of the columns cast to strings, as a compact key for comparing wide rows."""
    # Bytes FE and FF never occur in UTF-8, so they are safe to use as the null sentinel and field delimiter.
    cells = ", ".join(
        f"coalesce(string({identifier(name)}), string(X'FE'))" for name in columns
    )
    return expr(f"unhex(sha2(concat_ws(string(X'FF'), {cells}), 256))")


def _build_label_pattern(label: str) -> str:
    char_classes = (
        f"[{re.escape(_get_letter_variants().get(letter, letter))}]"
        for letter in _fold_case_and_accents(label)
    )
    return _COMBINING_ACCENTS + "".join(
        char_class + _COMBINING_ACCENTS for char_class in char_classes
    )


@cache
def _get_letter_variants() -> dict[str, str]:
    """Map each unaccented lowercase letter to all of its case and accent variants."""
    variants = defaultdict(str)
    for char in map(chr, range(_END_OF_LATIN)):
        variants[_fold_case_and_accents(char)] += char
    return dict(variants)


def _fold_case_and_accents(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(
        char for char in decomposed if unicodedata.category(char) != "Mn"
    ).lower()
