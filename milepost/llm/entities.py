"""Detect personally identifiable information (PII) and credentials in text.

An entity is identified by its kind and normalized value, so differently formatted mentions resolve to the same entity.
"""

import ipaddress
import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import regex

from milepost.llm.personal_names import SCRIPTS, UNKNOWN

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_SECRET_NAMES = "password|passwd|secret|token|api[_-]?key"
# Colons also appear in ordinary prose, so a value after a colon must be quoted or contain a digit.
_ASSIGNMENT_PATTERN = (
    r"""["']?\s{0,3}(?:=\s{0,3}["']?|:\s{0,3}(?:["']|(?=\S{0,64}[0-9])))"""
)
_SECRET_PATTERNS = (
    rf"(?i:{_SECRET_NAMES}){_ASSIGNMENT_PATTERN}\K[\w+/=-][^\s\"',;]{{4,}}[\w+/=-]",
    r"://[^\s:/@]{1,128}:\K[^\s/@]{1,256}(?=@)",
    r"\bBearer (?=\S{0,64}[0-9])\K[\w.~+/-]{15,}[\w+/-]",
    r"PRIVATE KEY-----\s+\K[0-9A-Za-z+/]{16,}(?:\r?\n[0-9A-Za-z+/]+)*",
)
# Prefix pattern -> body pattern for the API keys of common services and for signed JWTs.
_ACCESS_KEY_PATTERNS = {
    "A[KS]IA": r"[0-9A-Z]{16}",
    "gh[pousr]_": r"[0-9A-Za-z]{36}",
    "glpat-": r"[\w-]{20,64}",
    "AIza": r"[\w-]{35}",
    "[rs]k_live_": r"[0-9A-Za-z]{16,128}",
    "xox[abprs]-": r"[0-9A-Za-z-]{16,128}",
    "eyJ": r"[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+",
}
_KEY_PREFIX = "|".join(_ACCESS_KEY_PATTERNS)
_HEX = "[0-9A-Fa-f]"

# Regex for each entity kind. If two match at the same position, the earlier entry takes precedence.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,256}+@(?:[\w-]{1,63}\.){1,8}\p{L}{2,24}",
    "secret": "|".join(_SECRET_PATTERNS),
    "access_key": rf"(?<![\w-])(?:{'|'.join(map(''.join, _ACCESS_KEY_PATTERNS.items()))})(?!\w)",
    "mac": rf"(?<!\w|\b{_HEX}{{2}}[:-]){_HEX}{{2}}(?:[:-]{_HEX}{{2}}){{5}}(?![:-]?\w)",
    "ipv6": rf"(?<![\w:])[23Ff]{_HEX}{{3}}(?:::?{_HEX}{{1,4}}){{2,7}}(?![:.]?\w)",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4})(?: ?[0-9]{4}){2,6}(?: ?[0-9]{1,3})?\b",
    "ipv4": rf"(?<!\w|[0-9]\.)(?:{_OCTET}\.){{3}}{_OCTET}(?![0-9]|\.[0-9])",
    "card": r"(?<![\w+]|[0-9][.,])(?!(?:(?:19|20)[0-9]{2}[ -]){3})"
    r"(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
    "national_id": r"(?<![\w-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2})(?![0-9])",
    "phone": r"(?<![\w+])(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?[0-9]{3,5}[ .-]|[0-9]{3}[.-][0-9]{3}[.-])[0-9]{4}"
    r"|\+[0-9](?:[ .-]?[0-9]){7,13})(?![0-9])",
}
# An `account` is a 16-digit number that matches the card pattern but fails card validation.
ENTITY_KINDS = frozenset({*PATTERNS, "account", "given_name", "family_name"})


def _build_gender_lookup(tables: Iterable[dict[str, str]]) -> dict[str, str]:
    return {
        word: gender
        for table in tables
        for gender, words in table.items()
        for word in words.split()
    }


def _build_capitalised_pattern(words: Iterable[str]) -> str:
    return "|".join(
        variant for word in words for variant in (word.capitalize(), word.upper())
    )


GENDER_BY_TITLE = _build_gender_lookup(script.titles for script in SCRIPTS.values())
GENDER_BY_NAME = _build_gender_lookup(script.given_names for script in SCRIPTS.values())

# Titles in non-Latin scripts are usually lowercase.
_TITLES = "|".join(
    [
        _build_capitalised_pattern(GENDER_BY_TITLE),
        *(title for title in GENDER_BY_TITLE if not title.isascii()),
    ]
)
_GIVEN_NAMES = _build_capitalised_pattern(GENDER_BY_NAME)

# A text that matches neither prefilter has no entities. Both are simple enough for Arrow's linear-time regex engine.
STRUCTURED_PREFILTER = rf"[0-9@]|{_KEY_PREFIX}|PRIVATE KEY|(?i:{_SECRET_NAMES})|(?:[:-]:?{_HEX}{{1,4}}){{2}}"
NAME_PREFILTER = rf"(?:^|[^A-Za-z])(?:(?:{_TITLES})\.?|{_GIVEN_NAMES}) [^ a-z]"

_STRUCTURED_PATTERN = regex.compile(
    "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items())
)
# Every word of a structured match contains an anchor or is adjacent to a word that does. Group 1 captures the next word.
_ANCHOR_PATTERN = regex.compile(r"(?:[0-9@:=_-]|A[KS]IA|AIza|J(?<=eyJ))\S*(?=(\s*\S*))")
_PRECEDING_WORD_PATTERN = regex.compile(r"\S*\s*\S*", regex.REVERSE)
_COUNTRY_CODE_PATTERN = regex.compile(r"\+(?:[0-9]{1,3}(?![0-9])|[17]|[0-9]{2})")
_NAME_PATTERN = r"\b\p{Lu}(?:\p{L}|['-](?=\p{L}{2})){1,40}\b"
_CAPITALISED_WORD_PATTERN = regex.compile(_NAME_PATTERN)
_PERSON_PATTERN = regex.compile(
    rf"\b(?![a-z ])(?:(?P<title>{_TITLES})\.? ){{0,2}}"
    rf"(?:(?P<given>{_GIVEN_NAMES}) ){{0,3}}(?(title)|(?(given)|(*FAIL)))(?P<family>{_NAME_PATTERN})"
)


class Mention(NamedTuple):
    """An entity mention spanning character offsets `start` to `stop`.

    `trait` is what a replacement must preserve besides the format: a name's gender, or a prefix such as a country code.
    """

    start: int
    stop: int
    kind: str
    value: str
    trait: str


def find_mentions(
    text: str, *, patterns: bool = True, names: bool = True
) -> list[Mention]:
    """Return non-overlapping mentions in text order. Either search can be disabled if its prefilter did not match."""
    candidates = [
        *(_find_structured_mentions(text) if patterns else ()),
        *(_find_name_mentions(text) if names else ()),
    ]
    mentions = []
    for mention in sorted(
        candidates, key=lambda mention: (mention.start, -mention.stop)
    ):
        if not mentions or mention.start >= mentions[-1].stop:
            mentions.append(mention)
    return mentions


def get_unicode_script(character: str) -> str:
    """Return the first word of a character's Unicode name, such as LATIN."""
    return unicodedata.name(character, "UNNAMED").split()[0]


def fold_case(text: str) -> str:
    """Lowercase the text without changing its length."""
    return text.replace("İ", "i").lower()


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit for a partial card number."""
    total = sum(
        sum(divmod(int(digit) * (2 - position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )
    return str(-total % 10)


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans covering anchor words and adjacent words. The full patterns are too slow to run on the whole text."""
    start = stop = 0
    for anchor in _ANCHOR_PATTERN.finditer(text):
        if anchor.start() > stop:
            next_start = _PRECEDING_WORD_PATTERN.match(
                text, stop, anchor.start()
            ).start()
            if text[stop:next_start].strip():
                yield start, stop
                start = next_start
        stop = anchor.end(1)
    yield start, stop


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    for match in (
        match
        for span in _find_candidate_spans(text)
        for match in _STRUCTURED_PATTERN.finditer(text, *span)
    ):
        start, stop = match.span()
        # Exclude the country code from the mention so a phone number is the same entity with or without it.
        if match.lastgroup == "phone" and (
            country_code := _COUNTRY_CODE_PATTERN.match(match[0])
        ):
            start += country_code.end()
        if entity := _parse_entity(match.lastgroup, text[start:stop]):
            yield Mention(start, stop, *entity)


def _parse_entity(kind: str, raw_value: str) -> tuple[str, str, str] | None:
    """Normalize a regex match into `(kind, value, trait)`, or return None if it fails validation."""
    alnum_value = "".join(filter(str.isalnum, raw_value))
    match kind:
        case "email":
            return kind, fold_case(raw_value), ""
        case "secret" | "ipv4":
            return (kind, raw_value, "") if alnum_value else None
        case "access_key":
            return kind, raw_value, regex.match(_KEY_PREFIX, raw_value)[0]
        case "mac":
            return (
                None
                if alnum_value.isdigit() and "-" in raw_value
                else (kind, alnum_value.lower(), "")
            )
        case "ipv6":
            try:
                value = ipaddress.IPv6Address(raw_value).exploded
            except ValueError:
                return None
            return kind, value, value[:4]
        case "card" if (
            alnum_value[0] in "23456"
            and luhn_check_digit(alnum_value[:-1]) == alnum_value[-1]
        ):
            return kind, alnum_value, alnum_value[0]
        case "card":
            return ("account", alnum_value, "") if len(alnum_value) == 16 else None
    return kind, alnum_value, alnum_value[:2] if kind == "iban" else ""


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Detect people by a title or known given name, then yield every capitalised occurrence of their names."""
    detected_names: dict[str, tuple[str, str]] = {}
    for person in _PERSON_PATTERN.finditer(text):
        titles, given_names = (
            [fold_case(word) for word in person.captures(group)]
            for group in ("title", "given")
        )
        genders = [
            *(GENDER_BY_NAME.get(name) for name in given_names),
            *(GENDER_BY_TITLE.get(title) for title in titles),
        ]
        gender = next(
            (candidate for candidate in genders if candidate not in (None, UNKNOWN)),
            UNKNOWN,
        )
        family_name = fold_case(person["family"])
        if (
            family_name not in detected_names
            or detected_names[family_name][1] == UNKNOWN
        ):
            detected_names[family_name] = ("family_name", gender)
        for name in GENDER_BY_NAME.keys() & {*given_names, family_name}:
            detected_names[name] = ("given_name", GENDER_BY_NAME[name])
    for word in _CAPITALISED_WORD_PATTERN.finditer(text) if detected_names else ():
        if (value := fold_case(word[0])) in detected_names:
            yield Mention(
                *word.span(), detected_names[value][0], value, detected_names[value][1]
            )
