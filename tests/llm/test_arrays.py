"""Property-based tests that compare the vectorized batch helpers with plain Python."""

from itertools import batched, groupby, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudloom.llm import arrays
from fraudloom.llm.words import TokenizedTexts

TEXTS = st.lists(st.text("ab\x00é \n\u00a0", max_size=60), max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_ngram_hashes_match_iff_tokens_match(texts):
    tokenized = TokenizedTexts(pa.array(["not in the slice", *texts])[1:])
    expected_tokens = [text.encode().split() for text in texts]
    assert [
        bytes(tokenized.data[start:end])
        for start, end in zip(tokenized.starts, tokenized.ends)
    ] == sum(expected_tokens, [])
    bigrams = [bigram for tokens in expected_tokens for bigram in pairwise(tokens)]
    hashes = tokenized.rabin_karp(tokenized.windows(2)[0], 2).tolist()
    assert len(hashes) == len(bigrams) and len(set(hashes)) == len(set(bigrams)) == len(
        set(zip(hashes, bigrams))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 5))
def test_rebatch_does_not_split_groups(keys, batch_size):
    batches = (
        pa.record_batch({"key": batch_keys}) for batch_keys in batched(keys, batch_size)
    )
    tables = arrays.rebatch_by_group(batches, ["key"])
    groups = [
        table["key"][start:stop].to_pylist()
        for table, offsets in tables
        for start, stop in pairwise(offsets)
    ]
    assert groups == [list(group) for _, group in groupby(keys)]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 100))
def test_chunks_cover_all_texts_in_order(texts, limit):
    assert (
        sum(
            (
                texts[chunk]
                for chunk in arrays.chunk_texts(pa.array(texts, pa.string()), limit)
            ),
            [],
        )
        == texts
    )
