"""Queries that run the corpus operators with production settings on a `Corpus` directory.

Each public function takes `(spark, data_dir)` and processes its entire input table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from fraudloom.llm import piece_encoding, quality_ranker, recipe
from fraudloom.llm.corpus import Corpus
from fraudloom.llm.line_rules import clean_lines
from fraudloom.llm.near_duplicates import cluster_near_duplicates
from fraudloom.llm.pii import replace_personal_data
from fraudloom.llm.substring_dedup import remove_repeated_passages
from fraudloom.llm.tables import sanitized_text, split_words
from fraudloom.llm.token_files import read_token_files, write_token_files
from fraudloom.llm.top_k import quantize, top_k
from fraudloom.llm.url_filter import filter_urls, create_rules_df
from fraudloom.storage.scratch import new_scratch_path


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours by quantized inner product for every hundredth embedding."""
    vectors = Corpus(spark, data_dir).embeddings.select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of links with Jaccard similarity >= 0.8."""
    return cluster_near_duplicates(Corpus(spark, data_dir).texts)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed line counts per rule, and `kept` flag."""
    return clean_lines(Corpus(spark, data_dir).texts).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampling probabilities and flags for a 50% token sample rebalanced by source, language and topic."""
    mixture_df = recipe.mix_sources(Corpus(spark, data_dir).documents)
    return mixture_df.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled"
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return piece_encoding.encode(
        Corpus(spark, data_dir).texts, recipe.load_piece_model(), verify=True
    ).drop("text")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write range-coded token files, read them back, and return each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer_path = recipe.get_tokenizer_path(recipe.WORD_VOCABULARY)
    write_token_files(
        Corpus(spark, data_dir).texts,
        output_dir,
        tokenizer_path,
        recipe.END_OF_DOCUMENT,
        by_word=True,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates, along with their positions."""
    return replace_personal_data(
        Corpus(spark, data_dir).texts, recipe.get_surrogate_key(spark)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained on an 80% split of the labels."""
    corpus = Corpus(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    features_df = quality_ranker.featurize(corpus.documents)
    model = quality_ranker.fit_labels(features_df, corpus.labels.filter(~held_out))
    scored_df = quality_ranker.score_documents(
        features_df,
        model,
        quality_ranker.compute_grade_threshold(features_df, model),
        col("features"),
    )
    predicted = (col("score") >= 0.3).cast("int")
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "kept",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, by its matching rule or through a blocked alias."""
    verdicts_df = filter_urls(
        Corpus(spark, data_dir).pages, create_rules_df(spark, recipe.URL_RULES)
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents and return removal counts and a hash of the remaining words."""
    deduplicated_df = remove_repeated_passages(Corpus(spark, data_dir).texts, width=13)
    digest = sha2(array_join(split_words(sanitized_text()), " "), 256).alias(
        "kept_sha256"
    )
    n_intervals = size("removed").cast("long").alias("n_intervals")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest, n_intervals)
