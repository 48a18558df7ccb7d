"""Test the range coder and token file I/O. All data corruption is simulated."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from fraudloom.llm import range_coder, recipe, tokenizing
from fraudloom.llm.range_coder import CorruptFrameError
from fraudloom.llm.token_files import read_token_files, write_token_files
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, with_colliding_columns

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's ΟΔΟΣ e\u0301 \u0301x <|endoftext|>! 12.5",
    "a \x01 b\x01 !\x01",
    prose(200_000, 1),
]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**32 - 1), max_size=200),
    st.integers(1, 64),
)
def test_arbitrary_ids_round_trip(ids, block_size):
    assert (
        range_coder.decode(range_coder.encode(np.array(ids), block_size)).tolist()
        == ids
    )


def test_max_alphabet_round_trips_and_larger_alphabet_is_rejected():
    ids = np.random.default_rng(0).permutation(range_coder.MAX_ALPHABET)
    assert (range_coder.decode(range_coder.encode(ids, 512)) == ids).all()
    with pytest.raises(ValueError, match="different ids"):
        range_coder.encode(np.arange(range_coder.MAX_ALPHABET + 1))


def bits_per_id(ids) -> float:
    frame = range_coder.encode(ids)
    assert (range_coder.decode(frame) == ids).all()
    return 8 * len(frame) / len(ids)


def test_order_0_model_adapts_to_each_block():
    rng = np.random.default_rng(0)
    assert (
        bits_per_id(
            np.concatenate([rng.integers(0, 4, 4096) + 4 * block for block in range(6)])
        )
        < 2.8
    )


def test_order_1_model_predicts_when_order_2_context_is_unseen():
    context_ids = np.random.default_rng(0).integers(0, 128, 8192)
    assert bits_per_id(np.column_stack([context_ids, context_ids + 128]).ravel()) < 6


def test_order_2_model_predicts_when_order_1_context_is_ambiguous():
    cycle = [
        value
        for a in range(8)
        for b in range(8, 16)
        for value in (a, b, 16 + (a + b) % 8)
    ]
    assert bits_per_id(np.tile(cycle, 64)) < 1.5


def test_encodes_unseen_id_after_perfectly_predicted_run():
    assert bits_per_id(np.array([*[7] * 1500, 2**32 - 1, *[7, 8] * 1200, 9])) < 1


def test_corruption_is_detected_and_isolated_to_its_block():
    ids = np.random.default_rng(0).integers(0, 50, 250)
    frame = range_coder.encode(ids, 100)
    for offset in range(len(frame)):
        with pytest.raises(CorruptFrameError):
            range_coder.decode(
                frame[:offset] + bytes([frame[offset] ^ 1]) + frame[offset + 1 :]
            )
    for size in (0, 10, 40, len(frame) - 4):
        with pytest.raises(CorruptFrameError):
            range_coder.decode(frame[:size])
    assert (range_coder.decode(frame[:-4], slice(1, 2)) == ids[100:200]).all()
    assert (range_coder.decode(frame, slice(2, 3)) == ids[200:]).all()


@pytest.mark.parametrize(
    ("name", "by_word"), [(recipe.WORD_VOCABULARY, True), ("byte_bpe_50k.json", False)]
)
def test_token_files_preserve_document_order_and_match_reference_tokenizer(
    spark, tmp_path, name, by_word
):
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate([*TEXTS, *(prose(40, n) for n in range(50))]),
    ]
    tokenizer_path = recipe.get_tokenizer_path(name)
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        with_colliding_columns(documents(spark, rows)),
        output_dir,
        tokenizer_path,
        2,
        by_word=by_word,
        shards=3,
        frame_ids=1000,
    )
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_path))
    expected = []
    start = 0
    for doc_id, text in rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert read_token_files(spark, output_dir).orderBy("start").collect() == expected
    frames = pa.concat_tables(
        map(pq.read_table, sorted((tmp_path / "tokens" / "frames").glob("*.parquet")))
    )
    assert len(frames) > 3 and sum(frames["doc_ids"].to_pylist(), []) == [
        doc_id for doc_id, _ in rows
    ]


def test_word_cache_eviction_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 3000)
    tokenizer_json = recipe.get_tokenizer_path(recipe.WORD_VOCABULARY).read_text(
        encoding="utf-8"
    )
    word_encoder = tokenizing.WordEncoder(tokenizer_json)
    text_encoder = tokenizing.TextEncoder(tokenizer_json)
    for seed in range(12):
        texts = pa.array(["skipped", prose(40, seed), "", prose(10, seed + 1)])[1:]
        np.testing.assert_equal(
            list(word_encoder.encode(texts)), list(text_encoder.encode(texts))
        )


def test_existing_output_is_never_overwritten(spark, tmp_path):
    write_args = (
        documents(spark, []),
        str(tmp_path),
        recipe.get_tokenizer_path(recipe.WORD_VOCABULARY),
        2,
    )
    write_token_files(*write_args)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(PySparkException, match="already exists"):
        write_token_files(*write_args)
