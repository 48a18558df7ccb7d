"""Detect personally identifiable information (PII) and credentials in text."""

import ipaddress
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

# Common given names by script and gender, excluding names that are also ordinary words.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Ingrid Isabel Jane Jennifer "
        "Jessica Julia Laura Linda Lucía Margaret Maria Marie Mary Monika Nicole Olivia Patricia Sarah Sophie Susan"
    ).split(),
    ("latin", "male"): (
        "Andrew Antonio Carlos Charles Daniel David Diego Edward François George Hans Jacques James Javier John "
        "José Joseph Juan Jürgen Klaus Matthew Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Пётр Сергей".split(),
}
# Honorifics that mark the next capitalised word as a surname.
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Miss",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Mme",
    "Mlle",
    "Monsieur",
    "Madame",
    "Sr",
    "Sra",
)
# Suffixes of Russian patronymics, which appear between the given name and the surname.
PATRONYMIC_ENDINGS = ("ович", "евич", "овна", "евна")

_SECRET_NAME = r"(?i:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key)"
_SECRET_PREFIX = r"(?:AKIA|ghp_|sk_live_|sk-|xox[bp]-|Bearer )"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Each named group identifies an entity kind and captures the span to replace. Earlier alternatives take precedence.
_STRUCTURED_PII_PATTERN = re.compile(
    "|".join(
        [
            r"(?<![\w.%+-])(?P<email>[\w.%+-]++@(?:[\w-]++\.)+[^\W\d_]{2,})",
            rf"""{_SECRET_NAME}["']? ?[=:] ?["'](?P<secret>[^\s"']{{6,}}+)["']""",
            rf"{_SECRET_NAME} ?[=:] ?(?P<secret_bare>(?=[\w/+-]*?[0-9])[\w/+-]{{8,}}+)",
            rf"\b{_SECRET_PREFIX}(?P<secret_prefixed>[A-Za-z0-9_-]{{16,}}+)",
            r"\b(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)\b",
            rf"(?<![0-9])(?<![0-9]\.)(?P<ipv4>{_OCTET}(?:\.{_OCTET}){{3}})(?!\.?[0-9])",
            r"(?<![\w:])(?P<ipv6>[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7})(?![\w:])",
            r"(?<![\w+])(?P<card>[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?!\w)",
            r"(?<![\w-])(?P<national_id>[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{2} ?[0-9]{2} [0-9]{6})(?![\w-])",
            r"(?<![\w+])(?:\+[17][ .-]?)?\(?(?P<phone>[0-9]{3}(?:\) ?|[ .-])[0-9]{3}[ .-][0-9]{2}[ -]?[0-9]{2})(?!\w)",
            r"(?<![\w+])\+(?:[17]|[0-9]{2})[ .-]?\(?(?P<phone_abroad>[0-9](?:\)?[ .-]?\(?[0-9]){6,11})(?!\.?[0-9])",
        ]
    )
)
# Entities never span lines, and any line containing one matches this prefilter, which is much cheaper to run.
_LINE_PREFILTER = re.compile(f"(?:[0-9@:=]|{_SECRET_PREFIX}).*")
_KIND_BY_GROUP = {
    "secret_bare": "secret",
    "secret_prefixed": "secret",
    "phone_abroad": "phone",
}
_NAME_WORD = re.compile(r"[^\W\d_]++(?:-[^\W\d_]++|['’][^\W\d_]{3,}+)*+")


class Mention(NamedTuple):
    """An entity occurrence at the character span `[start, end)`. `value` is the entity's normalized form."""

    start: int
    end: int
    kind: str
    value: str


class PiiDetector:
    """Detects structured PII with regular expressions, and person names with lists of given names and titles.

    `hint` is a cheap RE2 prefilter that matches every text containing a mention.
    """

    def __init__(
        self, given_names: Mapping[tuple[str, str], Sequence[str]] = GIVEN_NAMES
    ):
        self.given = frozenset(name for names in given_names.values() for name in names)
        cues = "|".join(re.escape(word) for word in sorted([*self.given, *TITLES]))
        self.person_cue = re.compile(rf"(?:{cues})\.? ")
        self.hint = f"[0-9@]|::|[A-Fa-f]:[A-Fa-f]|{_SECRET_NAME}|{_SECRET_PREFIX}|{self.person_cue.pattern}"

    def mentions(self, text: str) -> list[Mention]:
        """Return mentions in text order, resolving overlaps by earliest start and then longest span."""
        candidates = [
            *_find_structured_mentions(text),
            *(self._people(text) if self.person_cue.search(text) else ()),
        ]
        non_overlapping = []
        for mention in sorted(
            candidates, key=lambda mention: (mention.start, -mention.end)
        ):
            if not non_overlapping or mention.start >= non_overlapping[-1].end:
                non_overlapping.append(mention)
        return non_overlapping

    def _people(self, text: str) -> Iterable[Mention]:
        """Find person names. Once a word is identified as part of a name, all its capitalised occurrences match."""
        words = [
            word
            for word in _NAME_WORD.finditer(text)
            if word[0][0].isupper() and len(word[0]) > 1
        ]
        kinds = {}
        for prev_word, word in zip(words, words[1:]):
            separator = text[prev_word.end() : word.start()]
            prev_lower = prev_word[0].lower()
            after_title = prev_word[0] in TITLES and separator in (" ", ". ")
            after_name = (
                prev_word[0] in self.given
                or prev_lower in kinds
                and prev_lower.endswith(PATRONYMIC_ENDINGS)
            )
            if (after_title or after_name and separator == " ") and word[
                0
            ] not in TITLES:
                for name in (word[0],) if after_title else (prev_word[0], word[0]):
                    kinds[name.lower()] = (
                        "given_name" if name.capitalize() in self.given else "surname"
                    )
        return (
            Mention(*word.span(), kinds[name], name)
            for word in words
            if (name := word[0].lower()) in kinds
        )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder, which is 1 for an IBAN with valid check digits."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    for line_match in _LINE_PREFILTER.finditer(text):
        yield from _find_structured_mentions_in_line(
            text, text.rfind("\n", 0, line_match.start()) + 1, line_match.end()
        )


def _find_structured_mentions_in_line(
    text: str, position: int, end: int
) -> Iterator[Mention]:
    while match := _STRUCTURED_PII_PATTERN.search(text, position, end):
        kind = _KIND_BY_GROUP.get(match.lastgroup, match.lastgroup)
        if value := _normalize_entity(kind, match[match.lastgroup]):
            yield Mention(*match.span(match.lastgroup), kind, value)
        position = match.end() if value else match.start() + 1


def _normalize_entity(kind: str, raw_value: str) -> str | None:
    """Return the normalized value of a match, or None if it fails validation for its kind."""
    if kind in ("card", "national_id", "phone"):
        return re.sub(r"[^0-9]", "", raw_value)
    if kind == "iban":
        return (
            raw_value.replace(" ", "")
            if iban_remainder(raw_value.replace(" ", "")) == 1
            else None
        )
    if kind == "ipv6":
        return raw_value.lower() if _is_ipv6(raw_value) else None
    if kind == "secret":
        return raw_value
    return raw_value.lower()


def _is_ipv6(candidate: str) -> bool:
    """Check for a valid IPv6 address, excluding short or digit-free matches that may be code, such as `a::b`."""
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return False
    return len(candidate) > 6 and any(char.isdigit() for char in candidate)
