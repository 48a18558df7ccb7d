"""Deduplicate passages across documents using Rabin-Karp hashes of sliding word windows.

1. Hash every window and shuffle the hashes into buckets. They are shuffled as arrays, at about nine bytes per
   window. Hashes are deduplicated per chunk, so even a passage in a third of all documents causes no bucket skew.
2. Within each bucket, group by hash and emit every document except the first.
3. In those documents, merge the duplicate windows into maximal intervals and remove them.

Two windows are considered equal if they share a 64-bit hash and a bucket, which is chosen by an independent hash.
The bucket count scales with the corpus, so fewer than one false positive is expected in 100 TB of text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, when

from fraudloom.llm import arrays
from fraudloom.llm.tables import (
    expand_struct,
    materialize,
    pack,
    count_text_bytes,
    unpack,
    sanitized_text,
)
from fraudloom.llm.words import HASH_BASES, TokenizedTexts, mix64

_BUCKET_TEXT_BYTES = 4 << 20
_PORTION_BYTES = 4 << 20
_BUCKET_BATCH_SCHEMA = (
    "bucket long, known_repeats boolean, doc_ids array<long>, hashes array<long>"
)
_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(documents: DataFrame, width: int = 13) -> DataFrame:
    """Remove every window of `width` words that also occurs in a document with a smaller `doc_id`.

    Windows are matched against the original text, before any removal. Each row is returned with its deduplicated
    `text`, its original `n_words`, `n_removed`, and `removed`, the maximal intervals as zero-based, end-exclusive
    word positions. Whitespace between the remaining words is preserved.

    Null text stays null and has zero words. Text shorter than a window is unchanged. Rows that share a `doc_id`
    are not deduplicated against each other. Rows with a null `doc_id` lose no words and do not affect other rows.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    packed_df = pack(
        documents, doc_id=col("doc_id").cast("long"), text=sanitized_text()
    )
    duplicates_df = find_repeated_windows(
        packed_df.select("doc_id", "text").dropna(), width
    )
    duplicate_hashes_df = materialize(
        duplicates_df.groupBy("doc_id").agg(collect_list("hash").alias("hashes"))
    )

    @arrow_udf(_DEDUP_RESULT_SCHEMA)
    def remove_windows(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, hashes in batches:
            for chunk in arrays.chunk_texts(texts):
                yield _cut(TokenizedTexts(texts[chunk]), hashes[chunk], width)

    deduped_df = packed_df.join(duplicate_hashes_df, "doc_id", "left").select(
        "row", expand_struct(remove_windows("text", "hashes"))
    )
    deduped_df = deduped_df.withColumn(
        "text", when(col("row.text").isNotNull(), col("text"))
    )
    return unpack(deduped_df, "text", "n_words", "n_removed", "removed")


def find_repeated_windows(texts_df: DataFrame, width: int) -> DataFrame:
    """Return the `doc_id` and `hash` of windows that also occur under a smaller ID. `texts_df` must have no nulls."""
    num_buckets = max(
        count_text_bytes(texts_df) // _BUCKET_TEXT_BYTES,
        4 * texts_df.sparkSession.sparkContext.defaultParallelism,
    )
    bucketed_df = texts_df.mapInArrow(
        partial(_partition_windows, width=width, buckets=num_buckets),
        _BUCKET_BATCH_SCHEMA,
    )
    return bucketed_df.groupBy("bucket").applyInArrow(
        _find_later_occurrences, "doc_id long, hash long"
    )


def _partition_windows(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Bucket each window's first occurrence in a chunk by hash, and flag later documents' as known duplicates."""
    for batch in batches:
        for chunk in arrays.chunk_texts(batch["text"], _PORTION_BYTES):
            words = TokenizedTexts(batch["text"][chunk])
            window_starts, offsets = words.windows(width)
            doc_ids = np.repeat(batch["doc_id"][chunk].to_numpy(), np.diff(offsets))
            hashes, bucket_hashes = (
                words.rabin_karp(window_starts, width, base) for base in HASH_BASES
            )
            first_mask, later_mask = _mask_first_and_later_occurrences(doc_ids, hashes)
            yield _build_bucket_batch(
                bucket_hashes[first_mask] % buckets,
                False,
                doc_ids[first_mask],
                hashes[first_mask],
            )
            yield _build_bucket_batch(
                mix64(doc_ids[later_mask].view(np.uint64)) % buckets,
                True,
                doc_ids[later_mask],
                hashes[later_mask],
            )


def _build_bucket_batch(
    buckets: np.ndarray, known_repeats: bool, doc_ids: np.ndarray, hashes: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = arrays.run_offsets(buckets[order])
    return pa.record_batch(
        {
            "bucket": buckets[order[offsets[:-1]]].astype(np.int64),
            "known_repeats": np.full(len(offsets) - 1, known_repeats),
            "doc_ids": arrays.to_list_array(doc_ids[order], offsets),
            "hashes": arrays.to_list_array(hashes[order].view(np.int64), offsets),
        }
    )


def _mask_first_and_later_occurrences(
    doc_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for one occurrence of each hash in its first document, and all occurrences in later documents."""
    order = np.argsort(hashes)
    offsets = arrays.run_offsets(hashes[order])
    counts = np.diff(offsets)
    duplicate_indices = order[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    duplicate_doc_ids = doc_ids[duplicate_indices]
    group_starts = arrays.sizes_to_offsets(counts)[:-1]
    is_later = duplicate_doc_ids > np.repeat(
        np.minimum.reduceat(duplicate_doc_ids, group_starts), counts
    )
    first_mask = np.ones(len(hashes), dtype=bool)
    later_mask = np.zeros(len(hashes), dtype=bool)
    first_mask[duplicate_indices], later_mask[duplicate_indices] = False, is_later
    first_mask[
        np.maximum.reduceat(np.where(is_later, -1, duplicate_indices), group_starts)
    ] = True
    return first_mask, later_mask


def _find_later_occurrences(bucket: pa.Table) -> pa.Table:
    (doc_ids, offsets), (hashes, _) = arrays.flatten_list_array(
        bucket["doc_ids"]
    ), arrays.flatten_list_array(bucket["hashes"])
    later_mask = _mask_first_and_later_occurrences(doc_ids, hashes)[1] | np.repeat(
        bucket["known_repeats"].to_numpy(), np.diff(offsets)
    )
    return pa.table({"doc_id": doc_ids[later_mask], "hash": hashes[later_mask]})


def _cut(words: TokenizedTexts, duplicate_hashes: pa.Array, width: int) -> pa.Array:
    text_indices, starts, ends = _merge_marked_windows(words, duplicate_hashes, width)
    interval_offsets = np.searchsorted(text_indices, np.arange(len(words.offsets)))
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    gap_starts = words.starts[starts]
    gap_sizes = (
        np.minimum(next_word_starts, words.byte_offsets[text_indices + 1]) - gap_starts
    )
    remaining_bytes = np.delete(words.data, arrays.concat_ranges(gap_starts, gap_sizes))
    intervals = arrays.to_struct_array(
        start=starts - words.offsets[text_indices],
        end=ends - words.offsets[text_indices],
    )
    return arrays.to_struct_array(
        text=arrays.buffers_to_texts(
            remaining_bytes,
            words.byte_offsets - arrays.sizes_to_offsets(gap_sizes)[interval_offsets],
        ),
        n_words=words.counts,
        n_removed=np.diff(arrays.sizes_to_offsets(ends - starts)[interval_offsets]),
        removed=arrays.to_list_array(intervals, interval_offsets),
    )


def _merge_marked_windows(
    words: TokenizedTexts, duplicate_hashes: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each text's duplicate windows into maximal word intervals. Return their text indices, starts and ends."""
    window_starts, offsets = words.windows(width)
    text_indices = arrays.offsets_to_parent_indices(offsets)
    hashes, hash_offsets = arrays.flatten_list_array(duplicate_hashes)
    # Add the text index to each hash so that a single lookup covers all texts.
    window_keys = words.rabin_karp(window_starts, width).view(np.int64) + text_indices
    is_duplicate = pc.is_in(
        window_keys, pa.array(hashes + arrays.offsets_to_parent_indices(hash_offsets))
    ).to_numpy(zero_copy_only=False)
    window_starts = window_starts[is_duplicate]
    text_indices = text_indices[is_duplicate]
    run_offsets = arrays.run_offsets(
        text_indices, np.cumsum(np.diff(window_starts, prepend=0) > width)
    )
    return (
        text_indices[run_offsets[:-1]],
        window_starts[run_offsets[:-1]],
        window_starts[run_offsets[1:] - 1] + width,
    )
