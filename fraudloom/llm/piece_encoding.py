"""SentencePiece encoding and decoding of whole corpora.

The lattice is built once per distinct word, producing a *lexicon* that maps words to token ids. The most frequent
words are broadcast, up to a size limit in bytes, so words that would be hot join keys are never shuffled. The remaining
rare words are joined to their documents. The broadcast and the shuffled texts are compressed with zstd, which
compresses text about a third better than Spark's default codec.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    explode,
    floor,
    length,
    lit,
    log2,
    octet_length,
    struct,
)
from sentencepiece import SentencePieceProcessor

from fraudloom.llm import arrays
from fraudloom.llm.piece_lattice import SORT_AGG_CONF, segment
from fraudloom.llm.piece_model import PieceModel, WordSplitter
from fraudloom.llm.tables import (
    Workspace,
    expand_struct,
    materialize,
    pack,
    row_key,
    unpack,
    sanitized_text,
)
from fraudloom.session import overridden

# A word's lattice is a single row, so it must stay small. The few longer words fall back to the SentencePiece library.
MAX_LATTICE_WORD_LENGTH = 128
_TASK_CHARACTERS = 200_000
_MAX_TASKS = 200_000
_PORTION_BYTES = 1 << 20
_LOOKUP_BYTES = 10 << 20


def encode(
    documents: DataFrame,
    model: PieceModel,
    broadcast_bytes: int = 32 << 20,
    verify: bool = False,
    keep_text: bool = True,
) -> DataFrame:
    """Tokenize each text, adding its token `ids` (without BOS or EOS) and their count, `n_tokens`.

    A null or empty text has no ids. Out-of-vocabulary characters fall back to byte pieces, or to the unknown id if the
    model has none. Rows are encoded independently, so null and duplicate document ids are allowed. The result does not
    depend on `broadcast_bytes`. With `verify`, the ids are decoded in the same task, and `round_trip` reports whether
    they reproduce the text. With `keep_text=False`, `text` is dropped and only its compressed copy is shuffled.
    """
    splitter = model.splitter
    decoder = model.joiner
    unknown_id = None if model.byte_ids else model.unknown_id
    rows = pack(documents, key=row_key(), text=sanitized_text())
    if not keep_text:
        rows = rows.withColumn("row", col("row").dropFields("text"))
    with Workspace(documents.sparkSession) as workspace:
        words = workspace.pin(_word_counts(rows, splitter))
        with overridden(documents.sparkSession, SORT_AGG_CONF):
            lexicon = workspace.pin(_build_lexicon(words, model))
        broadcast_lexicon, rare_lexicon = _split_lexicon(lexicon, broadcast_bytes)
        rare_entries = materialize(
            _get_rare_entries(rows, splitter, broadcast_lexicon, rare_lexicon)
        )

    @arrow_udf("ids array<int>, round_trip boolean")
    def encode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        frequent = pa.ipc.open_stream(broadcast_lexicon.value).read_all()
        for batch, entries in batches:
            for chunk, texts in _iter_text_chunks(batch):
                rare = pa.Table.from_struct_array(pc.list_flatten(entries[chunk])).cast(
                    frequent.schema
                )
                for originals, ids in _lookup_token_ids(
                    texts, splitter, pa.concat_tables([frequent, rare]), unknown_id
                ):
                    round_trip = (
                        pc.equal(decoder.join(ids), originals)
                        if verify
                        else pa.nulls(len(ids), pa.bool_())
                    )
                    yield arrays.to_struct_array(ids=ids, round_trip=round_trip)

    encoded = _with_rare_entries(rows, rare_entries).select(
        "row", expand_struct(encode_batches("text", "entries"))
    )
    encoded = encoded.withColumn("n_tokens", F.size("ids").cast("long"))
    return unpack(encoded, "ids", "n_tokens", *(["round_trip"] if verify else []))


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids back into the normalised text.

    Null input returns null and control ids are skipped. Null or out-of-vocabulary ids decode as unknown, and invalid
    UTF-8 bytes as U+FFFD. As in every SentencePiece decoder, a `▁` in the original text decodes as a space.
    """
    decoder = model.joiner

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            yield from (
                decoder.join(id_lists[chunk])
                for chunk in arrays.chunk_by_size(sizes, arrays.CACHE_CHUNK_BYTES)
            )

    return decode_batches(ids.cast("array<int>"))


def _word_counts(rows: DataFrame, splitter: WordSplitter) -> DataFrame:
    partial_counts = rows.select("text").mapInArrow(
        partial(_count_words, splitter=splitter), "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _count_words(
    batches: Iterator[pa.RecordBatch], splitter: WordSplitter
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.chunk_texts(batch["text"], _LOOKUP_BYTES):
            distinct_words, word_indices, _ = _split_words(
                batch["text"][chunk], splitter
            )
            yield pa.record_batch(
                {"word": distinct_words, "count": np.bincount(word_indices)}
            )


def _build_lexicon(words: DataFrame, model: PieceModel) -> DataFrame:
    model_proto = model.without_normalizer

    @arrow_udf("array<int>")
    def encode_with_sentencepiece(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids = SentencePieceProcessor(model_proto=model_proto).encode(
                batch.to_pylist(), num_threads=1
            )
            yield pa.array(ids, pa.list_(pa.int32()))

    is_short = length("word") <= MAX_LATTICE_WORD_LENGTH
    n_chars = words.filter(is_short).agg(F.sum(length("word"))).first()[0] or 0
    n_partitions = min(
        max(
            n_chars // _TASK_CHARACTERS,
            words.sparkSession.sparkContext.defaultParallelism,
        ),
        _MAX_TASKS,
    )
    segmented = segment(words.filter(is_short).repartition(n_partitions, "word"), model)
    return segmented.unionByName(
        words.filter(~is_short).withColumn("ids", encode_with_sentencepiece("word"))
    )


def _split_lexicon(lexicon: DataFrame, max_bytes: int) -> tuple[Broadcast, DataFrame]:
    """Broadcast the highest frequency buckets that fit in `max_bytes`. Return the broadcast and the remaining words."""
    bucket = floor(8 * log2("count"))
    size_bytes = F.sum(octet_length("word") + 4 * F.size("ids") + 8)
    bucket_sizes = sorted(
        lexicon.groupBy(bucket).agg(size_bytes).collect(), reverse=True
    )
    within_limit = np.cumsum([size for _, size in bucket_sizes]) <= max_bytes
    is_frequent = (
        bucket >= bucket_sizes[within_limit.sum() - 1][0]
        if within_limit.any()
        else lit(False)
    )
    frequent = (
        lexicon.filter(is_frequent).select("word", "ids").toArrow().sort_by("word")
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, frequent.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(frequent)
    return lexicon.sparkSession.sparkContext.broadcast(
        sink.getvalue().to_pybytes()
    ), lexicon.filter(~is_frequent)


def _get_rare_entries(
    rows: DataFrame,
    splitter: WordSplitter,
    broadcast_lexicon: Broadcast,
    rare_lexicon: DataFrame,
) -> DataFrame:
    """Return, per row `key`, the lexicon `entries` for words that are missing from the broadcast."""

    @arrow_udf("array<string>")
    def find_rare_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        frequent_words = pa.ipc.open_stream(broadcast_lexicon.value).read_all()["word"]
        for texts in batches:
            for chunk in arrays.chunk_texts(texts, _LOOKUP_BYTES):
                distinct_words, word_indices, offsets = _split_words(
                    texts[chunk], splitter
                )
                positions = np.flatnonzero(
                    (arrays.lookup_indices(distinct_words, frequent_words) < 0)[
                        word_indices
                    ]
                )
                yield arrays.to_list_array(
                    distinct_words.take(word_indices[positions]),
                    np.searchsorted(positions, offsets),
                )

    rare_words = rows.select(
        "key", explode(array_distinct(find_rare_words("text"))).alias("word")
    )
    rare_words = rare_words.filter(lit(not rare_lexicon.isEmpty()))
    return (
        rare_words.join(rare_lexicon, "word")
        .groupBy("key")
        .agg(collect_set(struct("word", "ids")).alias("entries"))
    )


def _with_rare_entries(rows: DataFrame, rare_entries: DataFrame) -> DataFrame:
    """Add each row's rare `entries`. If there are any, `text` is compressed before it is shuffled for the join."""
    if rare_entries.isEmpty():
        return rows.withColumn(
            "entries", lit(None).cast(rare_entries.schema["entries"].dataType)
        )
    # A broadcast join would compress and encode in one task, which needs two Python workers per core that stay alive.
    return rows.withColumn("text", arrow_udf(_compress_texts, "binary")("text")).join(
        rare_entries.hint("merge"), "key", "left"
    )


def _iter_text_chunks(batch: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Iterate over a batch of plain or compressed texts as (slice, uncompressed texts) chunks."""
    if batch.type in (pa.string(), pa.large_string()):
        return (
            (chunk, batch[chunk]) for chunk in arrays.chunk_texts(batch, _LOOKUP_BYTES)
        )
    sizes = np.array(
        [zstandard.frame_content_size(frame.as_buffer()) for frame in batch],
        dtype=np.int64,
    )
    return (
        (chunk, _decompress_texts(batch[chunk]))
        for chunk in arrays.chunk_by_size(sizes, _LOOKUP_BYTES)
    )


def _compress_texts(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array((compress(text.as_buffer()) for text in texts), pa.binary())


def _decompress_texts(compressed: pa.Array) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(
        (decompress(frame.as_buffer()) for frame in compressed), pa.large_binary()
    ).view(pa.large_string())


def _split_words(
    texts: pa.Array, splitter: WordSplitter
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into words. Return the distinct words, the dictionary indices and each text's offset into the indices."""
    # Arrow would otherwise retain the memory of the previous chunk's hash tables.
    pa.default_memory_pool().release_unused()
    words, offsets = zip(
        *(
            splitter.split(texts[chunk])
            for chunk in arrays.chunk_texts(texts, _PORTION_BYTES)
        )
    )
    encoded = pa.concat_arrays(words).dictionary_encode()
    counts = np.concatenate([np.diff(chunk) for chunk in offsets])
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        arrays.sizes_to_offsets(counts),
    )


def _lookup_token_ids(
    texts: pa.Array, splitter: WordSplitter, lexicon: pa.Table, unknown_id: int | None
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield each chunk of texts with its token ids from the lexicon."""
    distinct_words, word_indices, offsets = _split_words(texts, splitter)
    lexicon_indices = arrays.lookup_indices(distinct_words, lexicon["word"])
    if (lexicon_indices < 0).any():
        raise RuntimeError(
            "the documents changed between two reads; store them before encoding them"
        )
    ids_by_word = lexicon["ids"].combine_chunks().take(lexicon_indices)
    for chunk in arrays.chunk_texts(texts, _PORTION_BYTES):
        bounds = offsets[chunk.start : chunk.stop + 1]
        ids, word_offsets = arrays.flatten_list_array(
            ids_by_word.take(word_indices[bounds[0] : bounds[-1]])
        )
        text_offsets = word_offsets[bounds - bounds[0]]
        if unknown_id is not None:
            ids, text_offsets = _collapse_unknown_runs(ids, text_offsets, unknown_id)
        yield texts[chunk], arrays.to_list_array(ids, text_offsets)


def _collapse_unknown_runs(
    ids: np.ndarray, offsets: np.ndarray, unknown_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive unknown ids within a text into one."""
    keep_mask = ids != unknown_id
    keep_mask[
        arrays.run_offsets(ids, arrays.offsets_to_parent_indices(offsets))[:-1]
    ] = True
    return ids[keep_mask], arrays.sizes_to_offsets(keep_mask)[offsets]
