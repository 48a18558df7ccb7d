"""Line-level, then document-level quality filters, implemented as Spark expressions with no shuffle."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from fraudloom.llm.tables import (
    WORD,
    expand_struct,
    let,
    pack,
    unpack,
    sanitized_text,
    split_words,
)

SYMBOL = r"[#*$%&|<>]"
# Terminal punctuation, optional closing quotes or brackets, then whitespace or the end of the line.
_SENTENCE_END = r"""[.!?…:;]["'”’»)\]]*(?:\s|$)|[。！？।؟]"""
_REPEATED_MARKS = r"[!?]{2,}"
_MENU_SEPARATOR = r"[|>»›·•/](?<=\s.)(?!\S)"
# Pre-filter: skip counting symbols, repeated marks and separators in lines that contain none of these characters.
_ANY_PUNCTUATION = r"[#*$%&|<>»›·•/!?]"

# A line consisting only of one of these labels is treated as a link or button.
MENU_LABELS = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases typical of legal notices, cookie banners and placeholders.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
LINE_FAILURE_REASONS = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class LineRules:
    """Line and document quality thresholds. Line-level ratios are relative to the line's word count."""

    menu_labels: Sequence[str] = MENU_LABELS
    most_separators: float = 0.2
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES
    # Longer lines are treated as prose even if they contain a boilerplate phrase.
    longest_boilerplate_words: int = 30
    most_symbols: float = 0.5
    most_repeated_marks: float = 0.25
    least_words: int = 50
    most_repeat_percent: int = 50
    most_lost_share: float = 0.5


def clean_lines(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Remove lines that fail the quality rules and flag whether each document should be kept.

    A line fails as *navigation* if it is a menu label or has too many separators, as *boilerplate* if it is short and
    contains a boilerplate phrase, and as *punctuation* if it has no sentence ending or too many symbols or `!!`.
    Lines without words are always kept. Every input row is returned with:

    - `text` with failing lines removed, and their counts `n_navigation_lines`, `n_boilerplate_lines` and
      `n_punctuation_lines`;
    - input metrics: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an
      earlier line) and `n_repeat_words` (words in any trigram that occurs more than once);
    - `base_failed` if it is too short or too repetitive, `lost_chars` (word characters in removed lines), and
      `kept` if it passed the base checks and `lost_chars` is within the threshold.

    Null text stays null. Like empty text, it has all-zero metrics and is not kept. Rows are evaluated independently,
    so ids and duplicate rows do not affect the result.
    """
    df = pack(documents, text=sanitized_text())
    df = df.select(
        "row",
        "text",
        expand_struct(let(split_words(col("text")), _compute_word_metrics)),
    )
    lines = transform(
        split("text", "\n"),
        lambda line: struct(line.alias("line"), _first_failed_rule(line, rules)),
    )
    df = df.withColumn("n_symbols", regexp_count("text", lit(SYMBOL)).cast("long"))
    df = df.select("*", expand_struct(let(lines, _compute_line_metrics)))

    n_words = col("n_words")
    base_failed = (n_words < rules.least_words) | (
        100 * col("n_repeat_words") > rules.most_repeat_percent * n_words
    )
    should_keep = ~base_failed & (
        col("lost_chars") <= rules.most_lost_share * col("word_chars")
    )
    cleaned_text = when(col("row.text").isNotNull(), col("cleaned"))
    return unpack(
        df.withColumns(
            {"text": cleaned_text, "base_failed": base_failed, "kept": should_keep}
        ),
        *(
            "text",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(f"n_{reason}_lines" for reason in LINE_FAILURE_REASONS),
        "lost_chars",
    )


def _first_failed_rule(line: Column, rules: LineRules) -> Column:
    """Return the name of the first rule that the line fails, or null if it passes."""

    def classify_line(has_punctuation: Column) -> Column:
        def exceeds_ratio(pattern: str, max_ratio: float, min_count: int) -> Column:
            count = regexp_count(line, lit(pattern))
            return has_punctuation & let(
                count,
                lambda n: (n >= min_count) & (n > max_ratio * size(split_words(line))),
            )

        is_menu_label = line.rlike(
            rf"(?iu)^\W*+{_build_alternation_regex(rules.menu_labels)}\W*+$"
        )
        is_short = line.rlike(
            rf"^\s*+(?:\S++\s*+){{0,{rules.longest_boilerplate_words}}}+\z"
        )
        is_noisy = exceeds_ratio(SYMBOL, rules.most_symbols, 3) | exceeds_ratio(
            _REPEATED_MARKS, rules.most_repeated_marks, 2
        )
        return (
            when(~line.rlike(WORD), lit(None).cast("string"))
            .when(
                is_menu_label
                | exceeds_ratio(_MENU_SEPARATOR, rules.most_separators, 1),
                "navigation",
            )
            .when(
                is_short & _contains_any(line, rules.boilerplate_phrases), "boilerplate"
            )
            .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
        )

    return let(line.rlike(_ANY_PUNCTUATION), classify_line).alias("fault")


def _contains_any(line: Column, phrases: Sequence[str]) -> Column:
    def contains_phrase(lowercased: Column) -> Column:
        return reduce(
            or_, (lowercased.contains(phrase.lower()) for phrase in phrases), lit(False)
        )

    return let(lower(line), contains_phrase)


def _build_alternation_regex(phrases: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _compute_line_metrics(judged: Column) -> Column:
    def filter_lines(predicate) -> Column:
        return F.filter(judged, lambda item: predicate(item["fault"]))["line"]

    def count_failures(rule_name: str) -> Column:
        return (
            size(filter_lines(lambda reason: reason == rule_name))
            .cast("long")
            .alias(f"n_{rule_name}_lines")
        )

    non_blank_lines = F.filter(judged["line"], lambda line: line.rlike(WORD))
    n_duplicates = let(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )
    return struct(
        array_join(filter_lines(isnull), "\n").alias("cleaned"),
        n_duplicates.cast("long").alias("n_dup_lines"),
        _count_characters(split_words(array_join(filter_lines(isnotnull), "\n"))).alias(
            "lost_chars"
        ),
        *map(count_failures, LINE_FAILURE_REASONS),
    )


def _compute_word_metrics(words: Column) -> Column:
    return struct(
        size(words).cast("long").alias("n_words"),
        _count_characters(words).alias("word_chars"),
        when(size(words) > 3, _count_repeated_ngram_words(words))
        .otherwise(0)
        .cast("long")
        .alias("n_repeat_words"),
    )


def _count_characters(words: Column) -> Column:
    return length(array_join(words, "")).cast("long")


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words in repeated trigrams, sorting (trigram, position) entries to find duplicates in O(n log n).

    A cheap first pass compares the hashes of all trigrams, and a second verifies the matches against the exact words.
    """

    def trigram_at(i: Column) -> list[Column]:
        return [words[i], words[i + 1], words[i + 2]]

    positions = sequence(lit(0), size(words) - 3)
    hashed = transform(
        positions,
        lambda i: shiftleft(F.hash(*trigram_at(i)).cast("long"), 32).bitwiseOR(i),
    )
    hash_matches = _filter_duplicate_entries(
        hashed, lambda entry: shiftright(entry, 32)
    )
    candidates = transform(
        array_distinct(hash_matches),
        lambda entry: entry.bitwiseAND(0x7FFFFFFF).cast("int"),
    )
    trigrams = transform(candidates, lambda i: concat_ws(" ", *trigram_at(i), i))
    repeated = _filter_duplicate_entries(
        trigrams, lambda entry: substring_index(entry, " ", 3)
    )
    starts = transform(
        repeated, lambda entry: substring_index(entry, " ", -1).cast("int")
    )
    return size(
        array_distinct(flatten(transform(starts, lambda i: array(i, i + 1, i + 2))))
    )


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries with duplicate keys. An entry that matches both of its sorted neighbours appears twice."""

    def collect_duplicates(sorted_entries: Column) -> Column:
        indices = F.filter(
            sequence(lit(0), size(sorted_entries)),
            lambda i: matches_previous(sorted_entries, i),
        )
        return flatten(
            transform(
                indices, lambda i: array(sorted_entries[i - 1], sorted_entries[i])
            )
        )

    def matches_previous(sorted_entries: Column, i: Column) -> Column:
        return key(get(sorted_entries, i)) == key(get(sorted_entries, i - 1))

    return let(sort_array(entries), collect_duplicates)
