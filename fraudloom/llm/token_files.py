"""Write and read a tokenized corpus as range-coded frames.

`<folder>/frames` has one file per shard, with shards and rows sorted by `doc_id`. Each row holds a binary `frame` in
the `range_coder` format, plus the `doc_ids` and `lengths` of the complete documents in it. Uncompressed Parquet is
used only as a container, so that Spark's commit protocol and credentials apply on any file system. `<folder>/shards`
is written last and stores the number of token IDs preceding each shard.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, raise_error, xxhash64

from fraudloom.llm import arrays, range_coder
from fraudloom.llm.tables import count_text_bytes, sanitized_text
from fraudloom.llm.tokenizing import TextEncoder, WordEncoder
from fraudloom.session import overridden
from fraudloom.storage import folders

# The shard index is summed in a single task and broadcast. Beyond this limit, shards grow in size instead of number.
MAX_SHARDS = 1_000_000
_SHARD_TEXT_BYTES = (2 << 20, 256 << 20)
_BATCH_SIZE = "12m"
_FRAMES_SCHEMA = "shard long, offset long, n_ids long, doc_ids array<long>, lengths array<long>, frame binary"
_ONE_FRAME_PER_ROW_GROUP = {"compression": "none", "parquet.block.row.count.limit": "1"}


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: Path | str,
    eos_id: int,
    *,
    by_word: bool = False,
    shards: int | None = None,
    frame_ids: int = 1 << 22,
) -> None:
    """Tokenize each text in full, append `eos_id`, and write the token IDs to a new folder, sorted by `doc_id`.

    `by_word` is several times faster, and produces the same IDs if the tokenizer drops whitespace and never looks
    across it. A frame is flushed after the chunk of text that brings it to at least `frame_ids` tokens.

    Null text is treated as empty and encoded as just `eos_id`. Every row is written: null `doc_id` values sort
    first, and ties are broken by a hash of the text. Other columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = (WordEncoder if by_word else TextEncoder)(tokenizer_broadcast.value)
        yield from _encode_frames(
            _tokenize_batches(batches, encoder, eos_id),
            TaskContext.get().partitionId(),
            frame_ids,
        )

    texts_df = documents.select(
        col("doc_id").cast("long"), sanitized_text().alias("text")
    )
    sort_keys = ("doc_id", xxhash64("text"))
    sorted_df = texts_df.repartitionByRange(
        min(shards or _choose_shard_count(texts_df), MAX_SHARDS), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    with overridden(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": _BATCH_SIZE}):
        sorted_df.mapInArrow(encode_shard, _FRAMES_SCHEMA).write.options(
            **_ONE_FRAME_PER_ROW_GROUP
        ).parquet(f"{folder}/frames")
    shard_sizes_df = (
        _read_parquet(spark, folder, "frames", _FRAMES_SCHEMA)
        .groupBy("shard")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    shard_offset = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
    shard_sizes_df.select("shard", shard_offset.alias("before")).write.parquet(
        f"{folder}/shards"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    `ids` is a binary column of little-endian uint32 values. A checksum mismatch in any block fails the read.
    """
    shards_df = _read_parquet(spark, folder, "shards", "shard long, before long")
    frames_df = _read_parquet(spark, folder, "frames", _FRAMES_SCHEMA).join(
        broadcast(shards_df), "shard", "left"
    )
    incomplete_write_error = raise_error(
        lit("the token files were not written to the end")
    )
    frames_df = frames_df.withColumn(
        "offset", col("offset") + coalesce("before", incomplete_write_error)
    )
    return frames_df.mapInArrow(
        _decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_parquet(
    spark: SparkSession, folder: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(folders.literally(f"{folder}/{name}"))


def _choose_shard_count(texts_df: DataFrame) -> int:
    """Choose a multiple of the default parallelism, unless that would make the shards too small."""
    total_bytes = count_text_bytes(texts_df)
    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    min_bytes, max_bytes = _SHARD_TEXT_BYTES
    return max(
        min(
            parallelism * math.ceil(total_bytes / max_bytes / parallelism),
            total_bytes // min_bytes,
        ),
        1,
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, eos_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for ids, offsets in encoder.encode(batch["text"]):
            ids_with_eos = arrays.to_list_array(
                np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].slice(row_offset, len(ids_with_eos)),
                    "ids": ids_with_eos,
                }
            )
            row_offset += len(ids_with_eos)


def _encode_frames(
    chunks: Iterator[pa.RecordBatch], shard: int, frame_ids: int
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for documents in _rebatch_for_frames(chunks, frame_ids):
        ids, offsets = arrays.flatten_list_array(documents["ids"])
        pa.default_memory_pool().release_unused()
        single_row_offsets = np.array([0, len(documents)])
        yield pa.record_batch(
            {
                "shard": [shard],
                "offset": [offset],
                "n_ids": [len(ids)],
                "doc_ids": arrays.to_list_array(
                    documents["doc_id"].combine_chunks(), single_row_offsets
                ),
                "lengths": arrays.to_list_array(np.diff(offsets), single_row_offsets),
                "frame": [range_coder.encode(ids)],
            }
        )
        offset += len(ids)


def _rebatch_for_frames(
    chunks: Iterator[pa.RecordBatch], frame_ids: int
) -> Iterator[pa.Table]:
    buffer, token_count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        token_count += len(chunk["ids"].values)
        if token_count >= frame_ids:
            yield pa.Table.from_batches(buffer)
            buffer, token_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset, doc_ids, lengths, frame in zip(
            *batch.select(["offset", "doc_ids", "lengths", "frame"]).columns
        ):
            ids = range_coder.decode(frame.as_py())
            offsets = arrays.sizes_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(ids):
                raise range_coder.CorruptFrameError(
                    "the documents' lengths do not add up to the frame's"
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": offset.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": arrays.buffers_to_texts(
                        ids.view(np.uint8), 4 * offsets
                    ).view(pa.binary()),
                }
            )
