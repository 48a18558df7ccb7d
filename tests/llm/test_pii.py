"""Test PII detection and surrogate generation. All names, addresses, numbers and credentials are synthetic."""

import ipaddress
import re
from itertools import product

import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudloom.llm.pii import replace_personal_data
from fraudloom.llm.pii_entities import GIVEN_NAMES, PiiDetector, iban_remainder
from fraudloom.llm.pii_surrogates import (
    SurrogateGenerator,
    luhn_remainder,
    apply_mention_format,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    are_colliding_columns_preserved,
    get_physical_plan,
    prose,
    with_colliding_columns,
)

KEY = b"a key for the tests"
DETECTOR = PiiDetector()
SURROGATES = SurrogateGenerator(KEY)
PII_SAMPLES = {
    "jörg.26@mail6.example.com": "email",
    "+1 (171) 555-2028": "phone",
    "212-555-0147": "phone",
    "+7 (900) 555-01-47": "phone",
    "+49 30 5550147": "phone",
    "+12125550147": "phone",
    "203.0.113.7": "ipv4",
    "2001:db8::8a2e:370:7334": "ipv6",
    "4111 1111 1111 1111": "card",
    "0810992847249404": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "000-12-3456": "national_id",
    "1000 000001": "national_id",
    'TOKEN = "9233A8ECF7C5B09FE5949719B6B82BC439E9329B"': "secret",
    "password: hunter2hunter2": "secret",
    "ghp_abcdefghijklmnopqrstuvwx": "secret",
}
NON_PII_TEXTS = [
    "Apache License, Version 2.0.",
    "On 2024-03-01 at 10:15:00 it cost 1 234,56 or 1,234,567.89.",
    "Release 1.2.3.4.5 and 999.1.1.1 of std::vector, a::b",
    "The token: whatever it is. Paul left. Meet @ noon.",
    "DE00 ABCD EFGH IJKL MNOP",
]


def run_pii_replacement(spark, texts, key=KEY) -> list[str]:
    return [
        row.text
        for row in sorted(
            replace_personal_data(documents(spark, enumerate(texts)), key).collect()
        )
    ]


def shape(text: str) -> str:
    return re.sub(r"[^\W_]", "x", text)


@pytest.mark.parametrize(("written", "kind"), PII_SAMPLES.items())
def test_detects_each_entity_type_next_to_words_and_punctuation(written, kind):
    for text in (
        written,
        f"see {written}.",
        f"SEE!! {written}!! NOW",
        f"a%%% {written}%%% b",
    ):
        assert [mention.kind for mention in DETECTOR.mentions(text)] == [kind], text
        assert pc.match_substring_regex(text, DETECTOR.hint).as_py()


def test_adjacent_entities_are_detected_separately():
    samples = [
        "+1 (171) 555-2028",
        "0810992847249404",
        "43.21.141.162",
        "of.92@mail6.example.com",
    ]
    for pair in product(samples, repeat=2):
        expected = [DETECTOR.mentions(sample)[0][2:] for sample in pair]
        assert [
            mention[2:] for mention in DETECTOR.mentions(" ".join(pair))
        ] == expected


def test_replacement_preserves_formats_and_non_pii_text(spark):
    rows = sorted(
        replace_personal_data(
            documents(spark, enumerate([*PII_SAMPLES, *NON_PII_TEXTS])), KEY
        ).collect()
    )
    assert [row.text for row in rows[len(PII_SAMPLES) :]] == NON_PII_TEXTS
    replacements = {original: row.text for original, row in zip(PII_SAMPLES, rows)}
    for (original, kind), row in zip(PII_SAMPLES.items(), rows):
        assert row.text != original and shape(row.text) == shape(original)
        assert row.surrogates == [
            (kind, mention.start, mention.end)
            for mention in DETECTOR.mentions(row.text)
        ]
    assert luhn_remainder(replacements["4111 1111 1111 1111"].replace(" ", "")) == 0
    assert (
        iban_remainder(replacements["DE89 3704 0044 0532 0130 00"].replace(" ", ""))
        == 1
    )
    assert ipaddress.ip_address(replacements["203.0.113.7"]) and replacements[
        "+1 (171) 555-2028"
    ].startswith("+1 (")


def test_entity_variants_share_a_key_dependent_surrogate(spark):
    texts = ["+1 (212) 555-0147", "212.555.0147", "Ann@Example.org", "ann@example.org"]
    international_phone, national_phone, mixed_case_email, lowercase_email = (
        run_pii_replacement(spark, texts)
    )
    assert re.sub(r"\D", "", international_phone) == "1" + national_phone.replace(
        ".", ""
    )
    assert mixed_case_email.lower() == lowercase_email != mixed_case_email
    assert (
        run_pii_replacement(spark, texts[3:])
        == [lowercase_email]
        != run_pii_replacement(spark, texts[3:], b"another key")
    )


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    text = (
        "Mary Quill met John Quill. Later Mary wrote to Mr. Quill and Dr. Penn. QUILL"
    )
    latin, cyrillic = run_pii_replacement(
        spark, [text, "Анна Петровна Зуева и Иван Зуев"]
    )
    latin_match = re.fullmatch(
        r"(\w+) (\w+) met (\w+) \2\. Later \1 wrote to Mr\. \2 and Dr\. (\w+)\. ([A-Z]+)",
        latin,
    )
    assert (
        latin_match[1] in GIVEN_NAMES["latin", "female"]
        and latin_match[3] in GIVEN_NAMES["latin", "male"]
    )
    assert latin_match[5] == latin_match[2].upper() and not {
        "Mary",
        "John",
        "Quill",
        "Penn",
    } & set(latin_match.groups())
    cyrillic_match = re.fullmatch(
        r"(\w+) [А-Я][а-я]{3}овна ([А-Я][а-я])ева и (\w+) \2ев", cyrillic
    )
    assert (
        cyrillic_match[1] in GIVEN_NAMES["cyrillic", "female"]
        and cyrillic_match[3] in GIVEN_NAMES["cyrillic", "male"]
    )


def test_surrogate_collisions_in_a_small_value_space_are_retried(spark):
    addresses = [
        f"1.{a}.{b}.{c}"
        for a in range(1, 5)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    assert len(
        {SURROGATES.propose("ipv4", address) for address in addresses} - set(addresses)
    ) < len(addresses)
    replacements = run_pii_replacement(spark, addresses * 2)
    assert replacements[: len(addresses)] == replacements[len(addresses) :]
    assert len(set(replacements) - set(addresses)) == len(addresses) and {
        shape(text) for text in replacements
    } == {"x.x.x.x"}


def test_surrogate_length_grows_so_retries_terminate():
    assert [
        len(SURROGATES.propose("surname", "wu", attempt)) for attempt in (0, 11, 12, 13)
    ] == [2, 2, 3, 4]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*PII_SAMPLES, "Mr. ", "Anna ", "@", ".co", " ", 'token="', '"']
        )
        | st.text(max_size=6)
    )
)
def test_every_mention_gets_a_surrogate(parts):
    text = "".join(parts)
    for start, end, kind, value in DETECTOR.mentions(text):
        assert pc.match_substring_regex(text, DETECTOR.hint).as_py()
        assert all(
            apply_mention_format(
                text[start:end], kind, SURROGATES.propose(kind, value, attempt)
            )
            for attempt in (0, 15)
        )


def test_texts_stay_aligned_with_rows_when_batch_is_chunked(spark, monkeypatch):
    monkeypatch.setattr("fraudloom.llm.pii._PORTION_BYTES", 1000)
    texts = [f"é {prose(n, n)}" + " 203.0.113.7" * (n % 3 == 0) for n in range(90)]
    (surrogate_ip,) = run_pii_replacement(spark, ["203.0.113.7"])
    assert run_pii_replacement(spark, texts) == [
        text.replace("203.0.113.7", surrogate_ip) for text in texts
    ]


def test_handles_edge_case_rows(spark, as_if_large):
    long_texts = ["1" * 50_000, "a." * 50_000 + "@", "1 " * 50_000, "token=" * 20_000]
    rows = [
        *((None, text) for text in EDGE_CASE_TEXTS + long_texts),
        *[(1, f"{prose(50_000, 1)} 203.0.113.7")] * 2,
    ]
    result = replace_personal_data(
        with_colliding_columns(documents(spark, rows)), KEY
    ).collect()
    assert {row.text for row in result if row.n_replaced == 0} == {
        *EDGE_CASE_TEXTS,
        *long_texts,
    }
    first, second = (row.text for row in result if row.n_replaced == 1)
    assert (
        first == second
        and "203.0.113.7" not in first
        and are_colliding_columns_preserved(result)
    )
    with pytest.raises(ValueError, match="key"):
        replace_personal_data(documents(spark, []), b"")


def test_eager_mode_matches_lazy_mode_and_leaves_no_python_udfs_in_plan(spark):
    addresses = [
        f"1.{a}.{b}.{c}"
        for a in range(1, 3)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    texts = [*PII_SAMPLES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS, *addresses]
    docs = with_colliding_columns(documents(spark, product((None, 1, 1), texts)))
    lazy_df, eager_df = (
        replace_personal_data(docs, KEY, eager=eager) for eager in (False, True)
    )
    assert (
        "EvalPython" not in get_physical_plan(eager_df)
        and eager_df.dtypes == lazy_df.dtypes
    )
    assert sorted(eager_df.collect(), key=repr) == sorted(lazy_df.collect(), key=repr)
