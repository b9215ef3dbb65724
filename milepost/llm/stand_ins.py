"""Generate a keyed surrogate for an entity and format it to match the original mention."""

import hmac
import random
import string
import unicodedata

from milepost.llm.entities import luhn_check_digit, get_unicode_script
from milepost.llm.personal_names import SCRIPTS

# After this many collisions, assume the format is nearly exhausted and lengthen the surrogate on each retry.
FORMAT_PRESERVING_ATTEMPTS = 12

_HEX_DIGITS = "0123456789abcdef"


def generate_surrogate(
    secret: bytes, kind: str, value: str, trait: str, attempt: int
) -> str:
    """Return a surrogate in canonical form, indistinguishable from others of the same format without `secret`."""
    rng = random.Random(
        hmac.digest(secret, f"{kind}\0{value}\0{attempt}".encode(), "sha256")
    )
    n_extra = max(attempt + 1 - FORMAT_PRESERVING_ATTEMPTS, 0)
    if kind in ("given_name", "family_name"):
        return _generate_name(rng, kind, value, trait, attempt)
    if kind == "ipv4":
        return _generate_ip_address(rng, value, n_extra)
    if kind == "ipv6":
        return ":".join(
            [
                trait,
                *(
                    _generate_ipv6_group(rng, group, n_extra)
                    for group in value.split(":")[1:]
                ),
            ]
        )
    if kind == "email":
        body, _, tld = value.rpartition(".")
        return f"{_randomize_characters(rng, 'x' * n_extra + body)}.{tld}"
    if kind == "access_key":
        return trait.join(
            _randomize_characters(rng, part) for part in value.split(trait)
        )
    if kind == "mac" or (
        kind == "secret" and set(value) <= set(_HEX_DIGITS) and not value.isdigit()
    ):
        return "".join(rng.choices(_HEX_DIGITS, k=len(value) + n_extra))
    surrogate = trait + _randomize_characters(rng, value[len(trait) :] + "0" * n_extra)
    if kind == "card":
        return surrogate[:-1] + luhn_check_digit(surrogate[:-1])
    if kind == "account":
        return surrogate[:-1] + rng.choice(
            string.digits.replace(luhn_check_digit(surrogate[:-1]), "")
        )
    if kind == "iban":
        remainder = (
            int(
                "".join(
                    str(int(character, 36))
                    for character in f"{surrogate[4:]}{surrogate[:2]}00"
                )
            )
            % 97
        )
        return f"{surrogate[:2]}{98 - remainder:02}{surrogate[4:]}"
    return surrogate


def apply_mention_format(kind: str, surrogate: str, mention: str) -> str:
    """Apply the mention's letter case or digit separators to the surrogate."""
    if kind in ("secret", "access_key", "ipv4"):
        return surrogate
    if kind in ("given_name", "family_name"):
        return surrogate.upper() if mention.isupper() else surrogate.capitalize()
    if kind == "email":
        case_template = mention.rjust(len(surrogate))
        return "".join(
            new.upper() if old.isupper() else new
            for new, old in zip(surrogate, case_template)
        )
    if kind in ("ipv6", "mac") and mention.isupper():
        surrogate = surrogate.upper()
    if kind == "ipv6":
        return _abbreviate_ipv6(surrogate, mention)
    characters = iter(surrogate)
    return "".join(
        next(characters) if old.isalnum() else old for old in mention
    ) + "".join(characters)


def _generate_name(
    rng: random.Random, kind: str, value: str, gender: str, attempt: int
) -> str:
    """Generate a name of the same script and gender, trying real given names before random syllables plus a suffix."""
    script = SCRIPTS.get(get_unicode_script(value[0]))
    if script is None:
        return _randomize_characters(rng, value + value[0] * (attempt // 3))
    if kind == "given_name" and attempt < 3:
        return rng.choice(script.given_names[gender].split())
    endings = (script.given_endings if kind == "given_name" else script.family_endings)[
        gender
    ].split()
    syllables = (
        rng.choice(script.consonants) + rng.choice(script.vowels)
        for _ in range(2 + attempt // 4)
    )
    return "".join(syllables) + rng.choice(script.consonants) + rng.choice(endings)


def _generate_ip_address(rng: random.Random, value: str, n_extra: int) -> str:
    """Generate an IPv4 address with the same octet lengths. Later retries allow any octet, then append a port."""
    octet_ranges = {1: (0, 9), 2: (10, 99), 3: (100, 255)}
    address = ".".join(
        str(rng.randint(*((0, 255) if n_extra else octet_ranges[len(octet)])))
        for octet in value.split(".")
    )
    return (
        address
        if n_extra <= FORMAT_PRESERVING_ATTEMPTS
        else f"{address}:{rng.randint(1, 65535)}"
    )


def _generate_ipv6_group(rng: random.Random, group: str, n_extra: int) -> str:
    """Randomise a group, keeping its digit count until later retries. Keep zero groups, which a mention may omit."""
    n_digits = len(group.lstrip("0"))
    if not n_digits:
        return group
    return f"{rng.randrange(1, 16**4) if n_extra else rng.randrange(16 ** (n_digits - 1), 16**n_digits):04x}"


def _abbreviate_ipv6(address: str, mention: str) -> str:
    """Abbreviate an IPv6 address by omitting the same groups and leading zeros as the mention."""
    groups, segments = address.split(":"), []
    for segment in mention.split("::"):
        mention_groups = segment.split(":")
        aligned_groups = groups[-len(mention_groups) :] if segments else groups
        segments.append(
            ":".join(
                new.lstrip("0").zfill(len(old))
                for new, old in zip(aligned_groups, mention_groups)
            )
        )
    return "::".join(segments)


def _randomize_characters(rng: random.Random, text: str) -> str:
    """Randomise digits and letters, preserving character class, script and case. Leave other characters unchanged."""
    return "".join(
        rng.choice(_get_same_class_characters(character)) for character in text
    )


def _get_same_class_characters(character: str) -> str:
    if not character.isalnum():
        return character
    if character in string.digits:
        return string.digits
    script = get_unicode_script(character)
    category = unicodedata.category(character)
    if script in SCRIPTS:
        letters = SCRIPTS[script].consonants + SCRIPTS[script].vowels
        return letters.upper() if character.isupper() else letters
    block = map(chr, range(ord(character) & ~0xFF, (ord(character) | 0xFF) + 1))
    return "".join(
        c
        for c in block
        if unicodedata.category(c) == category and get_unicode_script(c) == script
    )
