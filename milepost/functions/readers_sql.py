"""DuckDB expressions that read a text cell, for the SQL that the queries are checked against."""

from collections.abc import Iterable


def texts(values: Iterable[str]) -> str:
    """String constants separated by commas."""
    return ", ".join(f"'{value}'" for value in values)


def trim_sql(cell: str) -> str:
    """The cell without outer blanks."""
    return f"trim({cell}, ' ' || chr(9) || chr(13) || chr(10))"


def parse_number_sql(cell: str) -> str:
    """A finite double with a decimal point or comma."""
    text = f"replace({trim_sql(cell)}, ',', '.')"
    value = f"try_cast({text} AS DOUBLE)"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def parse_coordinate_sql(cell: str) -> str:
    """A number at five decimals."""
    scaled = f"({parse_number_sql(cell)}) * 1e5"
    return f"CASE WHEN isfinite({scaled}) THEN round_even({scaled}, 0) / 1e5 + 0e0 END"


def date(cell: str) -> str:
    """A day written `d/m/yyyy` or `yyyy-m-d`."""
    text = trim_sql(cell)
    return f"""CASE
        WHEN contains({text}, '0000') THEN NULL
        WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
            THEN try_strptime({text}, '%d/%m/%Y')::DATE
        WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
            THEN try_strptime({text}, '%Y-%m-%d')::DATE
    END"""


def rounded_percent_sql(part: str, whole: str) -> str:
    """100 * part / whole, rounded half up to two decimals in integer arithmetic."""
    return f"((20000 * {part} + {whole}) // nullif(2 * {whole}, 0))::DOUBLE / 100"


def decode_latin_1_sql(blob: str) -> str:
    """Bytes read as Latin-1. DuckDB decodes only UTF-8, so each high byte is respelled as two."""
    escaped = rf"regexp_replace(hex({blob}), '(..)', '%\1', 'g')"
    for digit in range(8, 16):
        escaped = (
            f"replace({escaped}, '%{digit:X}', '%c{digit // 4}%{8 + digit % 4:x}')"
        )
    return f"url_decode({escaped})"


def encode_latin_1_sql(text: str) -> str:
    """Text of characters up to U+00FF as one byte each."""
    digits = f"list_transform(regexp_extract_all({text}, '(?s).'), lambda letter: printf('%02x', unicode(letter)))"
    return f"unhex(coalesce(array_to_string({digits}, ''), ''))"


# One well-formed UTF-8 sequence, with each byte standing as a Latin-1 character.
UTF_8_SEQUENCE = "|".join(
    [
        r"[\x00-\x7F]",
        r"[\xC2-\xDF][\x80-\xBF]",
        r"\xE0[\xA0-\xBF][\x80-\xBF]",
        r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
        r"\xED[\x80-\x9F][\x80-\xBF]",
        r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
        r"[\xF1-\xF3][\x80-\xBF]{3}",
        r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
    ]
)
