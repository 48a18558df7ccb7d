"""Five-stage pipeline that converts raw documents to training tokens.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Its result is written
as Parquet under `spark.checkpoint.dir` and read back, so losing an executor never recomputes an earlier stage.

When run as a script, it takes the corpus directory and a new output directory for the tokens.
"""

import argparse
from collections.abc import Callable
from functools import wraps
from inspect import unwrap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from fraudloom.llm import piece_encoding, recipe
from fraudloom.llm.corpus import Corpus
from fraudloom.llm.near_duplicates import drop_near_duplicates
from fraudloom.llm.pii import replace_personal_data
from fraudloom.llm.quality_ranker import filter_by_quality
from fraudloom.llm.tables import Workspace, materialize, pack, unpack
from fraudloom.session import build_session, overridden

# By default Spark sends Python Arrow batches of up to 64 MB. The executor and its workers hold several off-heap
# copies of each batch, and retain much of that memory through the later stages.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def _with_batch_size_limit(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Limit the Arrow batch size for the jobs that `step` runs, then restore the session config.

    The limit no longer applies when the result is read, so `step` must not return unevaluated Python UDFs.
    """

    @wraps(step)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with overridden(spark, _SMALL_BATCHES):
            return step(spark, *args, **kwargs)

    return wrapper


def _stored(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Materialize the result of `step` before returning it."""
    return wraps(step)(lambda *args, **kwargs: materialize(step(*args, **kwargs)))


@_with_batch_size_limit
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null or empty text, and those rejected by a ranker trained on the corpus labels."""
    return filter_by_quality(docs, Corpus(spark, sf_dir).labels)


@_with_batch_size_limit
def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


@_with_batch_size_limit
def replace_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII in materialized `docs` with surrogates, and update `n_chars` for the changed texts."""
    packed = _isolate_columns(docs, "doc_id", "text", "n_chars")
    replaced = replace_personal_data(
        packed, recipe.get_surrogate_key(spark), eager=True
    )
    n_chars = when(col("n_replaced") > 0, length("text")).otherwise(col("n_chars"))
    return unpack(replaced.withColumn("n_chars", n_chars), "text", "n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens so that sources, languages and topics meet their target shares."""
    return unpack(
        recipe.mix_sources(
            _isolate_columns(docs, "doc_id", "text", "source", "lang")
        ).filter("sampled")
    )


@_with_batch_size_limit
@_stored
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text as SentencePiece ids."""
    return piece_encoding.encode(
        docs.select("doc_id", "lang", "source", "text"),
        recipe.load_piece_model(),
        keep_text=False,
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("pii", replace_pii),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


@_with_batch_size_limit
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus and return `doc_id`, `lang`, `source`, `ids` and `n_tokens`."""
    docs = Corpus(spark, sf_dir).documents
    with Workspace(spark) as workspace:
        for _, stage in STAGES[:-1]:
            docs = workspace.pin(stage(spark, docs, sf_dir))
        # Unwrap the last stage to avoid materializing the tokens twice.
        return materialize(unwrap(STAGES[-1][1])(spark, docs, sf_dir))


def _isolate_columns(docs: DataFrame, *needed: str) -> DataFrame:
    """Expose only the `needed` columns to an operator, so that its output cannot overwrite the others."""
    return pack(docs, **{name: col(name) for name in needed})


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn a corpus into training tokens.")
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
