"""Coarse keyword-based topic classification for corpora without topic labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    element_at,
    lit,
    lower,
)

from fraudloom.llm.tables import let

# Lowercase keywords for each topic.
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright", "rights reserved", "liability"),
    "technical": ("token =", "http://", "https://", "software"),
    "contact": ("@", "+1 (", "phone", "e-mail"),
}


def classify_topic(
    text: Column,
    topic_keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS,
    default: str = "general",
) -> Column:
    """Return the topic with the most distinct keyword matches, or `default` if none. Ties go to the first listed."""

    def select_topic(lower_text: Column) -> Column:
        match_counts = (
            sum(
                (lower_text.contains(keyword).cast("int") for keyword in keywords),
                lit(0),
            )
            for keywords in topic_keywords.values()
        )
        best_position = let(
            array(lit(0), *match_counts),
            lambda counts: array_position(counts, array_max(counts)),
        )
        return element_at(lit([default, *topic_keywords]), best_position.cast("int"))

    return let(lower(text), select_topic)
