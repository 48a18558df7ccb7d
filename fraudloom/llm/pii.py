"""Pseudonymise PII across a corpus, giving each entity one unique surrogate for all of its mentions.

The first pass collects the distinct entities. Spark then checks their keyed surrogates against each other and against
all real values, and retries colliding entities until no collisions remain. The second pass rewrites the texts.
It recomputes first-attempt surrogates locally, so only the few documents with a retried entity need data from a join.
"""

import itertools
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    concat_ws,
    every,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    size,
    struct,
)

from fraudloom.llm import arrays
from fraudloom.llm.pii_entities import GIVEN_NAMES, PiiDetector
from fraudloom.llm.pii_surrogates import SurrogateGenerator, apply_mention_format
from fraudloom.llm.tables import (
    Workspace,
    expand_struct,
    materialize,
    pack,
    row_key,
    unpack,
    sanitized_text,
)
from fraudloom.operators.narrowing import get_prefilter_rejects, narrowed
from fraudloom.operators.skew import join_dimension

_PORTION_BYTES = 4 << 20
_ENTITIES_TYPE = pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def replace_personal_data(
    documents: DataFrame,
    secret_key: bytes,
    given_names: Mapping[tuple[str, str], Sequence[str]] = GIVEN_NAMES,
    eager: bool = False,
) -> DataFrame:
    """Replace names, e-mail and IP addresses, phone, card, account and identity numbers, and credentials.

    Every spelling of an entity gets the same surrogate in every document, and different entities get different
    ones. No surrogate equals a real value of its kind in the corpus, except given names, which are permuted within
    the same script and gender. Anyone with `secret_key` can test guesses at the real values, so keep it private.

    Each row is returned with its rewritten `text`, its `surrogates` spans (`kind`, `start` and `end`, as zero-based,
    end-exclusive character offsets) and their count, `n_replaced`. Null texts and texts without PII are unchanged.
    Null and duplicate document ids are allowed.

    With `eager`, rows in which the first pass detected PII are rewritten and materialized immediately, so reading
    the result runs no Python UDF. Use it only on persisted input: a row that appears after that pass is not rewritten.
    """
    if not secret_key:
        raise ValueError("surrogates need a key")
    detector = PiiDetector(given_names)
    generator = SurrogateGenerator(secret_key, given_names)
    rows = pack(documents, key=row_key(), text=sanitized_text())
    with Workspace(documents.sparkSession) as workspace:
        entities = workspace.pin(_detect_entities(rows, detector))
        entity_key = concat_ws(":", "kind", "value").alias("entity")
        retried = workspace.pin(
            resolve_collisions(entities, generator, workspace).select(
                entity_key, "attempt"
            )
        )
        affected = join_dimension(
            entities.select("key", entity_key),
            retried,
            "entity",
            "inner",
            spread_by="key",
        )
        row_retries = materialize(
            affected.groupBy("key").agg(
                collect_set(struct("entity", "attempt")).alias("redraws")
            )
        )
        pii_row_keys = materialize(entities.select("key")) if eager else None

    @arrow_udf(
        "text string, surrogates array<struct<kind: string, start: long, end: long>>"
    )
    def rewrite(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch, retries in batches:
            attempts = {
                retry["entity"]: retry["attempt"]
                for retry in pc.list_flatten(retries).to_pylist()
            }
            for texts, candidates in _prefilter_texts(batch, detector):
                new_texts, spans = zip(
                    *(
                        _replace_mentions(text, detector, generator, attempts)
                        for text in candidates
                    )
                )
                text = pc.coalesce(pa.array(new_texts, texts.type), texts)
                yield arrays.to_struct_array(
                    text=text, surrogates=pa.array(spans, _SPANS_TYPE)
                )

    def build_output(df: DataFrame) -> DataFrame:
        with_counts = df.withColumn("n_replaced", size("surrogates").cast("long"))
        return unpack(with_counts, "text", "n_replaced", "surrogates")

    rows = rows.drop("text")
    text = make_valid_utf8("row.text")
    to_rewrite = narrowed(rows, pii_row_keys, "key") if eager else rows
    rewritten = build_output(
        to_rewrite.join(row_retries, "key", "left").select(
            "row", expand_struct(rewrite(text, "redraws"))
        )
    )
    if not eager:
        return rewritten
    unchanged = get_prefilter_rejects(rows, pii_row_keys, "key").withColumns(
        {"text": text, "surrogates": array()}
    )
    return materialize(rewritten).union(build_output(unchanged))


def resolve_collisions(
    entities: DataFrame, generator: SurrogateGenerator, workspace: Workspace
) -> DataFrame:
    """Return the entities (`kind`, `value`) whose first surrogate collides, each with the `attempt` that succeeded.

    If several entities generate the same unused surrogate, it is assigned to the smallest value.
    """

    @arrow_udf("string")
    def propose(kinds: pa.Array, values: pa.Array, attempts: pa.Array) -> pa.Array:
        columns = (column.to_pylist() for column in (kinds, values, attempts))
        return pa.array(map(generator.propose, *columns), pa.string())

    real_values = workspace.pin(
        entities.select("kind", "value").filter(col("kind") != "given_name").distinct()
    )
    pending, assignments = real_values, []
    for attempt in itertools.count():
        proposed = pending.select(
            "kind", "value", propose("kind", "value", lit(attempt)).alias("surrogate")
        )
        reserved = reduce(
            DataFrame.union,
            [real_values, *(df.select("kind", "surrogate") for df in assignments)],
        )
        combined = proposed.unionByName(
            reserved.toDF("kind", "surrogate"), allowMissingColumns=True
        )
        by_surrogate = combined.groupBy("kind", "surrogate").agg(
            F.min("value").alias("value"), every(~isnull("value"))
        )
        available = by_surrogate.toDF("kind", "surrogate", "value", "is_free").filter(
            "is_free"
        )
        assignments.append(workspace.pin(available.withColumn("attempt", lit(attempt))))
        if assignments[-1].count() == pending.count():
            return (
                reduce(DataFrame.union, assignments)
                .filter(col("attempt") > 0)
                .select("kind", "value", "attempt")
            )
        pending = workspace.pin(
            pending.join(assignments[-1], ["kind", "value"], "left_anti")
        )


def _detect_entities(rows: DataFrame, detector: PiiDetector) -> DataFrame:
    @arrow_udf("array<struct<kind: string, value: string>>")
    def detect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, candidates in _prefilter_texts(batch, detector):
                mention_lists = (
                    detector.mentions(text) if text else () for text in candidates
                )
                yield pa.array(
                    [
                        sorted({(m.kind, m.value) for m in mentions})
                        for mentions in mention_lists
                    ],
                    _ENTITIES_TYPE,
                )

    return rows.select("key", inline(detect("text")))


def _prefilter_texts(
    batch: pa.Array, detector: PiiDetector
) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Yield each chunk of texts with a list of Python strings for those that may contain PII, and None for the rest."""
    for chunk in arrays.chunk_texts(batch.fill_null(""), _PORTION_BYTES):
        texts = batch[chunk]
        candidate_mask = pc.match_substring_regex(texts, detector.hint).to_pylist()
        yield texts, [
            text.as_py() if is_candidate else None
            for text, is_candidate in zip(texts, candidate_mask)
        ]


def _replace_mentions(
    text: str | None,
    detector: PiiDetector,
    generator: SurrogateGenerator,
    attempts: Mapping[str, int],
) -> tuple[str | None, list[tuple[str, int, int]]]:
    if text is None:
        return None, []
    parts, spans, prev_end, shift = [], [], 0, 0
    for start, end, kind, value in detector.mentions(text):
        surrogate = apply_mention_format(
            text[start:end],
            kind,
            generator.propose(kind, value, attempts.get(f"{kind}:{value}", 0)),
        )
        parts += [text[prev_end:start], surrogate]
        spans.append((kind, start + shift, start + shift + len(surrogate)))
        prev_end = end
        shift = shift + len(surrogate) - (end - start)
    return "".join([*parts, text[prev_end:]]), spans
