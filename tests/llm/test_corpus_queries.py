"""End-to-end tests for the built-in corpus queries and the pipeline. All PII in these tests is synthetic."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, lit, repeat
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from fraudloom.llm import queries, queries_sql, recipe
from fraudloom.llm.corpus import TABLES, Corpus
from fraudloom.llm.tables import materialize
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    corpus,
    are_colliding_columns_preserved,
    junk,
    get_physical_plan,
    prose,
    with_colliding_columns,
)

QUERIES = [
    name
    for name, member in vars(queries).items()
    if getattr(member, "__module__", None) == queries.__name__
]
EMAIL_ADDRESS = "someone.17@mail.example.com"


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    """Write a corpus of prose (ids 0-119), spam and texts without words. Ids 100-119 are (near) duplicates of 0-19."""
    prose_texts = [f"{prose(100 + i, i)} Write to {EMAIL_ADDRESS}" for i in range(100)]
    texts = [
        *prose_texts,
        *prose_texts[:10],
        *(f"{text} today." for text in prose_texts[10:20]),
        *(junk(120, n) for n in range(40)),
    ]
    rows = [
        (
            doc_id,
            text,
            ["en", "de", None][doc_id % 3],
            "web" if doc_id % 4 else "books",
            text and len(text) or None,
        )
        for doc_id, text in enumerate(texts + EDGE_CASE_TEXTS[:3])
    ]
    labels = [
        (doc_id, int(doc_id < 120), 0) for doc_id in range(len(texts)) if doc_id % 3
    ]
    return corpus(
        tmp_path_factory.mktemp("planted"), documents=rows + rows[50:52], labels=labels
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(queries_sql, name.upper())]
)
def test_query_matches_reference_sql(spark, folder, name):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(str(Path(folder, f"{table}.parquet"))).create_view(table)
        expected = pa.table(conn.sql(getattr(queries_sql, name.upper())))
    actual = getattr(queries, name)(spark, folder).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    sort_keys = [(column, "ascending") for column in actual.schema.names]
    assert (
        len(actual)
        and actual.sort_by(sort_keys).to_pylist()
        == expected.sort_by(sort_keys).to_pylist()
    )


@pytest.mark.parametrize(
    "query", [*(getattr(queries, name) for name in QUERIES), corpus_pipeline.run]
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", [queries.nearest_vectors, queries.repeated_passages])
def test_results_are_recomputed_identically_after_shuffle_output_loss(
    spark, data_root, as_if_large, query
):
    result_df = query(spark, str(data_root / "sf0.001"))
    expected = sorted(result_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert expected and sorted(result_df.collect()) == expected


def test_similar_documents_match_brute_force(spark, folder):
    texts = dict(Corpus(spark, folder).texts.collect())
    assert set(
        queries.similar_documents(spark, folder).collect()
    ) == brute_force_clusters(texts)


def test_held_out_labels_are_predicted_without_leakage(spark, folder, tmp_path):
    dataset = Corpus(spark, folder)
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, folder).collect()
    }
    labels = dataset.labels.collect()
    held_out_correct = [
        scores[label.doc_id].predicted == label.quality
        for label in labels
        if scores[label.doc_id].held_out
    ]
    assert len(held_out_correct) > 50 and np.mean(held_out_correct) >= 0.97
    flipped_labels = [
        (doc_id, quality ^ scores[doc_id].held_out) for doc_id, quality, _ in labels
    ]
    rescored_df = queries.quality_scores(
        spark,
        corpus(tmp_path, documents=dataset.texts.collect(), labels=flipped_labels),
    )
    assert {row.doc_id: row for row in rescored_df.collect()} == scores


def test_each_stage_transforms_documents_and_preserves_schema(spark, planted):
    input_df = with_colliding_columns(Corpus(spark, planted).documents)
    stage_outputs = []
    docs = input_df
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, planted))
        stage_outputs.append(sorted(docs.collect(), key=lambda row: row.doc_id))
        assert docs.dtypes == input_df.dtypes and are_colliding_columns_preserved(
            stage_outputs[-1]
        )
    filtered, deduplicated, pseudonymized, sampled = stage_outputs
    assert {row.doc_id for row in filtered} == set(range(120))
    assert (
        [row.doc_id for row in deduplicated]
        == [row.doc_id for row in pseudonymized]
        == list(range(100))
    )
    assert all(
        EMAIL_ADDRESS not in row.text
        and "@" in row.text
        and row.n_chars == len(row.text)
        for row in pseudonymized
    )
    assert set(sampled) < set(pseudonymized) and 35 < len(sampled) < 65

    reference_tokenizer = SentencePieceProcessor(
        model_file=str(recipe.get_tokenizer_path(recipe.PIECE_VOCABULARY))
    )
    token_ids = {
        row.doc_id: row.ids for row in corpus_pipeline.run(spark, planted).collect()
    }
    assert token_ids == {
        row.doc_id: reference_tokenizer.encode(row.text) for row in sampled
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_nulls_and_edge_case_texts_in_isolation(
    spark, planted, tmp_path, name, stage
):
    rows = [(None, None, None, None, None), *enumerate(EDGE_CASE_TEXTS)]
    result = stage(
        spark, Corpus(spark, corpus(tmp_path, documents=rows)).documents, planted
    ).collect()
    drops_rows = name in ("quality_classifier", "source_mixing")
    assert len(result) < len(rows) if drops_rows else len(result) == len(rows)


def test_pipeline_limits_arrow_batch_size_and_restores_session_config(
    spark, tmp_path, monkeypatch
):
    def measure_batch_sizes(*_):
        batch_bytes_udf = arrow_udf(
            lambda texts: pa.repeat(texts.nbytes, len(texts)), "long"
        )
        return spark.range(1200, numPartitions=1).select(
            batch_bytes_udf(repeat(lit("word "), 2000)).alias("size")
        )

    corpus_dir = corpus(tmp_path)
    original_conf = spark.conf.getAll
    monkeypatch.setattr(
        corpus_pipeline,
        "drop_near_duplicates",
        lambda docs: materialize(measure_batch_sizes()),
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", measure_batch_sizes)])
    for result_df in (
        corpus_pipeline.run(spark, corpus_dir),
        corpus_pipeline.deduplicate(spark, None, corpus_dir),
    ):
        sizes = [row.size for row in result_df.collect()]
        assert len(sizes) == 1200 and max(sizes) < 3 << 20
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_no_stage_defers_python_udfs_until_after_batch_limit_is_reset(
    spark, planted, name
):
    plan = get_physical_plan(
        dict(corpus_pipeline.STAGES)[name](
            spark, Corpus(spark, planted).documents, planted
        )
    )
    assert not [
        operator
        for operator in ("EvalPython", "InArrow", "InPandas")
        if operator in plan
    ]
