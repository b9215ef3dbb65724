"""CSV dialects of the input files."""

from dataclasses import dataclass

# Cell values treated as null. Matching is exact and case-sensitive.
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
LATIN_1 = "ISO-8859-1"
UTF_8 = "UTF-8"
SEPARATORS = (";", ",", "\t", "|", ":", "^", "~")


@dataclass(frozen=True)
class Dialect:
    """CSV parsing options, including the separator, encoding and missing-value tokens.

    `title_lines` is the number of non-empty lines before the header. `header` names the columns of headerless files.
    `date_formats` are fallback Spark datetime patterns for dates that match neither default format. With
    `keep_time`, dates retain their time of day and rows match only on identical timestamps.
    """

    separator: str
    encoding: str
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    title_lines: int = 0
    header: tuple[str, ...] = ()
    date_formats: tuple[str, ...] = ()
    keep_time: bool = False

    def __post_init__(self) -> None:
        if self.separator not in SEPARATORS:
            raise ValueError(
                f"the separator must be one of {SEPARATORS}, not {self.separator!r}"
            )
        if self.encoding not in (LATIN_1, UTF_8):
            raise ValueError(
                f"the encoding must be {LATIN_1} or {UTF_8}, not {self.encoding!r}"
            )


ROAD_DIALECT = Dialect(";", LATIN_1)
CUSTOMER_DIALECT = Dialect(",", UTF_8)
