"""Vectorized word tokenization and n-gram hashing on raw bytes, without allocating a Python string per word."""

import numpy as np
import pyarrow as pa
import xxhash

from fraudloom.llm.arrays import sizes_to_offsets, concat_ranges, texts_to_buffers

# Words up to this many bytes use vectorized hashing, eight bytes at a time. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
# Odd bases for two independent polynomial hashes.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class TokenizedTexts:
    """Word boundaries and hashes for a batch of non-null texts.

    Word `i` is `data[starts[i]:ends[i]]` and has the 64-bit hash `hashes[i]`. Text `t` spans the words from
    `offsets[t]` up to `offsets[t + 1]`, and the bytes from `byte_offsets[t]` up to `byte_offsets[t + 1]`.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = texts_to_buffers(texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, dtype=bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)
        self.hashes = self._hash_words()

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every `width`-word sliding window within a text, and per-text window offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), sizes_to_offsets(counts)

    def rabin_karp(
        self,
        window_starts: np.ndarray,
        widths: np.ndarray | int,
        base: int = HASH_BASES[0],
    ) -> np.ndarray:
        """Compute each word window's polynomial hash modulo 2^64, in constant time per window using prefix sums."""
        powers = np.cumprod(np.full(len(self.hashes), base, dtype=np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(self.hashes), pow(base, -1, 1 << 64), dtype=np.uint64)
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, dtype=np.uint64), np.cumsum(self.hashes * powers)]
        )
        return mix64(
            (prefix_sums[window_starts + widths] - prefix_sums[window_starts])
            * inverse_powers[window_starts]
        )

    def _hash_words(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, dtype=np.uint8)])
        uint64_view = np.ndarray(
            len(self.data) + 1, dtype="<u8", buffer=padded, strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * HASH_BASES[0]
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            active_words = np.flatnonzero(lengths > offset) if offset else slice(None)
            block = (
                uint64_view[self.starts[active_words] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[active_words] - offset, 8)]
            )
            hashes[active_words] = mix64(hashes[active_words] ^ block)
        for word_index in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes
