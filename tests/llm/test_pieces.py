"""Test that lattice tokenization matches the SentencePiece library's ids and that decoding restores the text."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from fraudloom.llm import recipe
from fraudloom.llm.piece_encoding import decode, encode
from fraudloom.llm.piece_lattice import SORT_AGG_CONF, build_lattice, segment
from fraudloom.llm.piece_model import PieceModel
from fraudloom.session import overridden
from tests.builders import frame
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    are_colliding_columns_preserved,
    get_physical_plan,
    prose,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def model_file():
    return recipe.get_tokenizer_path(recipe.PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(model_file)


@pytest.fixture(scope="module")
def texts(model):
    """Return prose, repeated-character runs, and random concatenations of pieces with many competing merges."""
    rng = random.Random(0)
    vocabulary = [piece.piece for piece in model.pieces]
    concatenated = [
        "".join(rng.choices(vocabulary[:size], k=300)) for size in (200, 3000, None) * 8
    ]
    runs = ["".join(f"{char * size}x" for size in range(1, 50)) for char in " a-=\n"]
    special_cases = [
        "<s> </s> <unk> <0x0A>",
        "  lead and trail  ",
        "𐀀𐀁 unknown 𐀂",
        "Привет, мир! 你好，世界。",
    ]
    return [*EDGE_CASE_TEXTS, *special_cases, *runs, *concatenated, prose(30_000, 1)]


def altered(model_file, output_dir, mutate):
    proto = sentencepiece_model_pb2.ModelProto.FromString(model_file.read_bytes())
    mutate(proto)
    (output_dir / "altered.model").write_bytes(proto.SerializeToString())
    return output_dir / "altered.model"


@pytest.mark.parametrize(
    "broadcast_bytes",
    [1 << 24, 2000, 0],
    ids=["all broadcast", "some joined", "all joined"],
)
def test_ids_match_sentencepiece_and_round_trip(
    spark, model, model_file, texts, broadcast_bytes
):
    docs = with_colliding_columns(
        documents(
            spark, [*enumerate(texts), (1, "same id"), (1, "same id"), (None, "no id")]
        )
    )
    encoded = (
        encode(docs, model, broadcast_bytes)
        .withColumn("back", decode(col("ids"), model))
        .collect()
    )
    reference_tokenizer = SentencePieceProcessor(model_file=str(model_file))
    assert len(encoded) == len(texts) + 3 and are_colliding_columns_preserved(encoded)
    for row in encoded:
        assert (row.ids, row.n_tokens, row.back) == (
            reference_tokenizer.encode(row.text or ""),
            len(row.ids),
            row.text or "",
        )


def test_verify_flags_texts_that_do_not_round_trip(spark, model):
    rows = encode(
        documents(spark, enumerate(["a b", None, "a▁b"])), model, verify=True
    ).collect()
    assert {row.text: row.round_trip for row in rows} == {
        "a b": True,
        None: True,
        "a▁b": False,
    }


def test_unigram_model_selects_highest_scoring_path(spark, model_file, texts, tmp_path):
    def to_unigram(proto):
        proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
        for i, piece in enumerate(proto.pieces):
            piece.score = -1 - i % 61 / 8

    path = altered(model_file, tmp_path, to_unigram)
    reference_tokenizer = SentencePieceProcessor(model_file=str(path))
    for row in encode(
        documents(spark, enumerate(texts[1:])), PieceModel(path)
    ).collect():
        assert reference_tokenizer.decode(row.ids) == row.text
        assert sum(map(reference_tokenizer.get_score, row.ids)) == sum(
            map(reference_tokenizer.get_score, reference_tokenizer.encode(row.text))
        )


def test_supports_model_with_whitespace_collapsing_and_no_byte_fallback(
    spark, model_file, texts, tmp_path
):
    def configure_model(proto):
        (
            proto.trainer_spec.byte_fallback,
            proto.normalizer_spec.remove_extra_whitespaces,
        ) = (False, True)
        del proto.pieces[3:259]

    path = altered(model_file, tmp_path, configure_model)
    reference_tokenizer = SentencePieceProcessor(model_file=str(path))
    for row in encode(
        documents(spark, enumerate(texts[1:16])), PieceModel(path)
    ).collect():
        assert row.ids == reference_tokenizer.encode(row.text)


def test_rejects_unsupported_models(model_file, tmp_path):
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(
            altered(
                model_file,
                tmp_path,
                lambda proto: proto.pieces.add(piece="<tag>", type="USER_DEFINED"),
            )
        )


def test_decode_handles_edge_case_ids(spark, model, model_file):
    hello_ids = SentencePieceProcessor(model_file=str(model_file)).encode("Hello a▁b")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [1, 2],
        hello_ids,
        [0, None, -1, 10**6],
        [3 + 0xFF],
        [2],
    ]
    decoded = (
        frame(spark, "ids array<int>", zip(id_lists))
        .coalesce(1)
        .select(decode(col("ids"), model))
        .collect()
    )
    assert [row[0] for row in decoded] == [
        None,
        "",
        "Hello a b",
        "",
        "Hello a b",
        " ⁇ " * 4,
        "\ufffd",
        "",
    ]


def test_lattice_uses_broadcast_join_without_shuffling_edges(spark, model):
    words_df = frame(spark, "word string", [("th𐀀",)]).repartition(2, "word")
    spans_df = build_lattice(words_df, model).select("edge.start", "edge.end")
    assert sorted(spans_df.collect()) == [(0, 1), (0, 2), (1, 2), (2, 3)]
    plan = get_physical_plan(segment(words_df, model))
    assert (
        "BroadcastHashJoin" in plan
        and plan.count("hashpartitioning") == 1
        and "Python" not in plan
    )


def test_edges_are_grouped_by_a_single_aggregate(spark, model):
    words_df = frame(spark, "word string", [("the",)]).repartition(2, "word")
    with overridden(spark, SORT_AGG_CONF):
        assert get_physical_plan(segment(words_df, model)).count("Aggregate(") == 1


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 24, 0], ids=["all broadcast", "all joined"]
)
def test_encoder_uses_at_most_one_python_worker_per_task(spark, model, broadcast_bytes):
    plan = get_physical_plan(
        encode(documents(spark, enumerate(["a b", "b c"])), model, broadcast_bytes)
    )
    assert (
        max(
            stage.count("ArrowEvalPython")
            for stage in plan.split("Exchange hashpartitioning")
        )
        == 1
    )


def test_only_compressed_text_is_shuffled_when_keep_text_is_false(spark, model):
    docs = documents(spark, enumerate(["a b", None, "b c"])).withColumn(
        "lang", lit("en")
    )
    without_text_df, with_text_df = (
        encode(docs, model, broadcast_bytes=0, keep_text=keep_text)
        for keep_text in (False, True)
    )
    assert [
        bool(re.search(r"struct\([^)]*text#", get_physical_plan(df)))
        for df in (without_text_df, with_text_df)
    ] == [False, True]
    assert without_text_df.columns == ["doc_id", "lang", "ids", "n_tokens"]
    assert sorted(without_text_df.collect()) == sorted(
        with_text_df.drop("text").collect()
    )
