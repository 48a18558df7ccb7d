"""Document-level text quality features for any language with space-delimited words."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from fraudloom.llm import arrays
from fraudloom.llm.words import TokenizedTexts

# ASCII character classes used for ratio features. Non-ASCII letters are treated as lowercase.
CHARACTER_KINDS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&^~_=+@",
    "separators": "|<>\\/{}[]",
    "line_breaks": "\n",
}
_WORD_RATIO_FEATURES = (
    "short_words",
    "long_words",
    "stuttered_words",
    "repeated_words",
    "repeated_phrases",
)
# Include the square root of each ratio so that a linear model can distinguish small values from zero.
FEATURES = (
    *(
        f"{prefix}{name}"
        for prefix in ("", "root_")
        for name in (*CHARACTER_KINDS, *_WORD_RATIO_FEATURES)
    ),
    "log_words",
    "few_words",
)
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_PHRASE_WORDS = 3

_KIND_OF_BYTE = np.full(256, len(CHARACTER_KINDS), dtype=np.uint8)
for _kind, _characters in enumerate(CHARACTER_KINDS.values()):
    _KIND_OF_BYTE[list(_characters.encode())] = _kind


def extract_features(text: Column) -> Column:
    """Compute the `FEATURES` of non-null text as an array. Text without words yields an empty array."""

    @arrow_udf("array<double>")
    def text_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in arrays.chunk_texts(texts):
                words = TokenizedTexts(texts[chunk])
                has_words = words.counts > 0
                yield arrays.to_list_array(
                    _compute_feature_matrix(words)[has_words].ravel(),
                    arrays.sizes_to_offsets(has_words * len(FEATURES)),
                )

    return text_features(text)


def _compute_feature_matrix(words: TokenizedTexts) -> np.ndarray:
    n_texts = len(words.counts)
    text_indices = arrays.offsets_to_parent_indices(words.offsets)
    n_classes = len(CHARACTER_KINDS) + 1
    bin_indices = np.repeat(
        np.arange(n_texts) * n_classes, np.diff(words.byte_offsets)
    ) + _KIND_OF_BYTE.take(words.data)
    char_counts = np.bincount(bin_indices, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )[:, :-1]

    lengths = words.ends - words.starts
    bigram_starts = words.windows(2)[0]
    phrase_starts = words.windows(_PHRASE_WORDS)[0]
    text_indices_by_feature = [
        text_indices[lengths <= _SHORT_WORD_BYTES],
        text_indices[lengths >= _LONG_WORD_BYTES],
        text_indices[
            bigram_starts[
                words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]
            ]
        ],
        _find_repeats(words.hashes, text_indices, n_texts),
        _find_repeats(
            words.rabin_karp(phrase_starts, _PHRASE_WORDS),
            text_indices[phrase_starts],
            n_texts,
        ),
    ]
    word_feature_counts = np.column_stack(
        [np.bincount(indices, minlength=n_texts) for indices in text_indices_by_feature]
    )
    n_bytes = np.maximum(np.diff(words.byte_offsets), 1)
    n_words = np.maximum(words.counts, 1)
    ratios = np.hstack(
        [char_counts / n_bytes[:, None], word_feature_counts / n_words[:, None]]
    )
    return np.column_stack([ratios, np.sqrt(ratios), np.log(n_words), n_words**-0.5])


def _find_repeats(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the text index of every hash that duplicates an earlier hash in the same text."""
    hash_bits = 63 - max(n_texts.bit_length(), 20)
    keys = np.sort(
        text_indices << hash_bits | (hashes >> 64 - hash_bits).view(np.int64)
    )
    return keys[1:][keys[1:] == keys[:-1]] >> hash_bits
