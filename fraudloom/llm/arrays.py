"""NumPy and Arrow helpers for executor-side processing."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that the arrays derived from one chunk of text fit in the CPU cache.
CACHE_CHUNK_BYTES = 1 << 19


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Group items into contiguous slices whose total size, excluding the last item, is below `limit`."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
        )
    ]


def chunk_texts(texts: pa.Array, target_bytes: int = CACHE_CHUNK_BYTES) -> list[slice]:
    """Group texts into slices of about `target_bytes` each, without splitting any text."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), target_bytes)


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of `texts` and each text's offset into it. `texts` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. Inverse of `texts_to_buffers`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and their offsets, treating null lists as empty. Inverse of `to_list_array`."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), sizes_to_offsets(
        sizes
    )


def lookup_indices(keys: pa.Array, values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the index in `values` of each of the distinct `keys`, or -1 if absent.

    The hash table is built only from `keys`, which is expected to be much smaller than `values`.
    """
    matches = pc.index_in(values, keys)
    indices = np.full(len(keys), -1, dtype=np.int32)
    indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
    return indices


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine named arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Realign batches sorted by numeric `keys` to group boundaries, yielding each table with its group offsets.

    Unlike `applyInArrow`, this yields thousands of small groups at a time.
    """
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        offsets = run_offsets(*(table[key].to_numpy() for key in keys))[:-1]
        if len(offsets) > 1:
            yield table[: offsets[-1]], offsets
            table = table[offsets[-1] :]
        pending = table.to_batches()
    if n_rows := sum(map(len, pending)):
        yield pa.Table.from_batches(pending), np.array([0, n_rows])
