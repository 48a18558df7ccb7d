"""Generate surrogate values for PII. They derive from a secret key, so they are deterministic but not guessable."""

import hmac
import itertools
import re
import string
import struct
import unicodedata
from collections.abc import Iterator, Mapping, Sequence

from fraudloom.llm.pii_entities import GIVEN_NAMES, PATRONYMIC_ENDINGS, iban_remainder

# Replacements come from the same character class, so words stay pronounceable and keep their script.
_ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)
_HEX = "0123456789abcdef"
# Gendered surname suffixes are preserved, and the stem gets the same replacement for both genders.
_GENDERED_ENDINGS = (
    *PATRONYMIC_ENDINGS,
    *"ская ский ова ов ева ев ина ин ska ski ova ov".split(),
)
# A format may have too few possible values. After this many collisions, lengthen the surrogate until it is unique.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 12


class SurrogateGenerator:
    """Generates surrogates that preserve an entity's kind, format, script and gender."""

    def __init__(
        self,
        key: bytes,
        given_names: Mapping[tuple[str, str], Sequence[str]] = GIVEN_NAMES,
    ):
        self.key, self.next_name = key, {}
        for names in given_names.values():
            shuffled = sorted(
                {name.lower() for name in names},
                key=lambda name: (next(self._dice("ring", name)), name),
            )
            if len(shuffled) < 2 or self.next_name.keys() & shuffled:
                raise ValueError(
                    "each list needs two given names or more, and a name belongs to one list"
                )
            self.next_name |= dict(zip(shuffled, [*shuffled[1:], shuffled[0]]))

    def propose(self, kind: str, value: str, attempt: int = 0) -> str:
        """Return a candidate surrogate for an entity. Each `attempt` uses a different seed.

        A given name maps to its successor in a keyed permutation of its list, so the mapping is one-to-one.
        """
        if kind == "given_name":
            return self.next_name[value]
        prefix, body, suffix = _split_affixes(kind, value)
        rng = self._dice(kind, body if kind == "surname" else value, attempt)
        extra_length = max(attempt - _MAX_FORMAT_PRESERVING_ATTEMPTS + 1, 0)
        if kind == "ipv4":
            return ".".join(
                _random_octet(octet, rng) for octet in value.split(".")
            ) + _randomize_characters("0" * extra_length, rng)
        body += ("a" if kind in ("email", "surname") else "0") * extra_length
        if (
            kind == "ipv6"
            or kind == "secret"
            and re.fullmatch("[0-9a-f-]+|[0-9A-F-]+", body)
        ):
            hex_digits = _HEX.upper() if body.isupper() else _HEX
            return "".join(
                _pick(hex_digits, rng) if char.isalnum() else char for char in body
            )
        if kind == "secret" and not any(map(str.isalnum, body)):
            body = "x" * len(body)
        surrogate = prefix + _randomize_characters(body, rng) + suffix
        if kind == "card":
            return surrogate[:-1] + str(
                (luhn_remainder(value) - luhn_remainder(f"{surrogate[:-1]}0")) % 10
            )
        if kind == "iban":
            return f"{surrogate[:2]}{98 - iban_remainder(f'{surrogate[:2]}00{surrogate[4:]}'):02}{surrogate[4:]}"
        if kind == "phone":
            return _pick("23456789", rng) + surrogate[1:]
        return surrogate

    def _dice(self, *context: object) -> Iterator[int]:
        seed = hmac.digest(self.key, "\0".join(map(str, context)).encode(), "sha256")
        for counter in itertools.count():
            yield from struct.unpack(
                "<8I", hmac.digest(seed, str(counter).encode(), "sha256")
            )


def apply_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Apply the original mention's separators and letter case to its surrogate."""
    if kind in ("card", "iban", "national_id", "phone"):
        replacements = iter(surrogate)
        return "".join(
            next(replacements) if char.isalnum() else char for char in mention
        ) + "".join(replacements)
    if kind == "secret":
        return surrogate
    if mention.isupper():
        return surrogate.upper()
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip(mention.ljust(len(surrogate)), surrogate)
    )


def luhn_remainder(card_number: str) -> int:
    """Return the Luhn remainder, which is 0 for a card number with a valid check digit."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(card_number))
        )
        % 10
    )


def _split_affixes(kind: str, value: str) -> tuple[str, str, str]:
    """Split a value into a preserved prefix, the body to replace, and a preserved suffix."""
    start = {"card": 1, "iban": 2}.get(kind, 0)
    end = len(value)
    if kind == "email":
        end = value.rindex(".")
    if kind == "surname":
        end -= next(
            (len(suffix) for suffix in _GENDERED_ENDINGS if value[2:].endswith(suffix)),
            0,
        )
    return value[:start], value[start:end], value[end:]


def _pick(choices: Sequence, rng: Iterator[int]):
    return choices[next(rng) % len(choices)]


def _random_octet(original: str, rng: Iterator[int]) -> str:
    return str(
        _pick(
            {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}[len(original)], rng
        )
    )


def _randomize_characters(text: str, rng: Iterator[int]) -> str:
    return "".join(_pick(_get_replacement_alphabet(char), rng) for char in text)


def _get_replacement_alphabet(char: str) -> str:
    """Return the characters that can replace `char`."""
    if not char.isalnum():
        return char
    base_char = unicodedata.normalize("NFD", char.lower())[0]
    for alphabet in _ALPHABETS:
        if base_char in alphabet:
            return alphabet.upper() if char.isupper() else alphabet
    if _script_and_case(char)[0] == "LATIN":
        return string.ascii_uppercase if char.isupper() else string.ascii_lowercase
    block_chars = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    return "".join(
        candidate
        for candidate in block_chars
        if _script_and_case(candidate) == _script_and_case(char)
    )


def _script_and_case(char: str) -> tuple[str, str]:
    return unicodedata.name(char, "").partition(" ")[0], unicodedata.category(char)
