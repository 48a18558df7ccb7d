"""An adaptive, context-mixing range coder for token ids.

A *frame* of ids is split into blocks. The model is reset for every block, so blocks can be verified and decoded
independently. This also lets numpy vectorize across all blocks of a frame, one position at a time.

An id's probability is a weighted sum of three predictions: the block's frequencies so far (order 0), the id that
last followed the previous id (order 1), and the id that last followed the previous two (order 2). The weights adapt
to each prediction's hit rate. Integer-only arithmetic keeps decoding deterministic across machines.

A frame is laid out in little-endian order as:

    header     "TKRC", version u32, id count u64, ids per block u32, alphabet size u32
    alphabet   u32 for each distinct id, most frequent first; blocks encode ranks in this list
    prior      u32 for each rank class: its initial count in every block
    directory  for each block: u32 number of digits, u32 CRC-32 of the digits, u32 CRC-32 of the ids
    checksum   u32 CRC-32 of all the above
    digits     the concatenated u32 digits of all blocks
"""

import struct
import zlib
from itertools import pairwise

import numpy as np

from fraudloom.llm import arrays

BLOCK_IDS = 2048
MAX_ALPHABET = 1 << 19

_HEADER_FORMAT = "<4sIQII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAGIC, _VERSION = b"TKRC", 2
# Probabilities are fixed-point integers that sum to 2^28: 20-bit frequencies times 8-bit weights.
_FREQUENCY_BITS, _WEIGHT_BITS = 20, 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
# Order-0 frequencies are allocated to classes in 2^_SLOT_BITS equal slots, which the decoder uses for class lookup.
_SLOT_BITS = 11
_SLOT_SHIFT = _FREQUENCY_BITS - _SLOT_BITS
_PRIOR_WEIGHT = 256
_CONTEXT_BITS = 10
# Order-1 and order-2 hit rates are packed into an integer's low and high halves. A rate's high byte is its weight.
# Each step decays both by 1/64 and rewards a hit, which caps these orders at 15/16 of the total weight.
_FORGETTING_SHIFT = 6
_FORGETTING_MASK = 0x03FF03FF
_REWARD = np.uint32(960)
# The coder's range stays within (2^30, 2^62] and is renormalized one 32-bit digit at a time.
_LOW_BITS, _DIGIT_BITS = 30, 32
_STRIP_ROWS = 32


class CorruptFrameError(ValueError):
    """Raised when a frame is malformed, or its header or one of its blocks fails checksum validation."""


def encode(ids: np.ndarray, block_size: int = BLOCK_IDS) -> bytes:
    """Encode unsigned 32-bit token ids as a frame."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    alphabet, counts, ranks = _rank_by_frequency(ids)
    prior = (
        np.add.reduceat(counts, _class_bounds(len(alphabet))[:-1])
        * _PRIOR_WEIGHT
        // max(len(ids), 1)
        + 1
    )
    n_lanes = -(-len(ids) // block_size)
    padded = np.pad(ranks, (0, n_lanes * min(block_size, len(ids)) - len(ids)))
    blocks = (
        _encode_blocks(
            padded.reshape(n_lanes, -1), _MixtureModel(n_lanes, len(alphabet), prior)
        )
        if n_lanes
        else []
    )
    directory = [
        (
            len(digits),
            zlib.crc32(digits),
            zlib.crc32(ids[i * block_size : (i + 1) * block_size]),
        )
        for i, digits in enumerate(blocks)
    ]
    tables = (
        np.asarray(table, dtype="<u4").tobytes()
        for table in (alphabet, prior, directory)
    )
    metadata = b"".join(
        [
            struct.pack(
                _HEADER_FORMAT, _MAGIC, _VERSION, len(ids), block_size, len(alphabet)
            ),
            *tables,
        ]
    )
    return b"".join([metadata, struct.pack("<I", zlib.crc32(metadata)), *blocks])


def decode(frame: bytes | memoryview, blocks: slice = slice(None)) -> np.ndarray:
    """Decode token ids from the selected blocks (all by default). Corruption in other blocks has no effect."""
    n_ids, block_size, alphabet, prior, directory, digits = _parse_frame(frame)
    block_indices = range(len(directory))[blocks]
    offsets = arrays.sizes_to_offsets(directory[:, 0])
    encoded = [digits[offsets[i] : offsets[i + 1]] for i in block_indices]
    if not encoded:
        return np.empty(0, dtype="<u4")
    _verify_checksums(block_indices, encoded, directory[:, 1])
    ranks = _decode_blocks(
        encoded,
        min(block_size, n_ids),
        _MixtureModel(len(encoded), len(alphabet), prior),
    )
    decoded = [
        _gather(alphabet, lane[: n_ids - i * block_size])
        for i, lane in zip(block_indices, ranks)
    ]
    _verify_checksums(block_indices, decoded, directory[:, 2])
    return np.concatenate(decoded)


class _MixtureModel:
    """Vectorized model state with one *lane* per block. Tables have one column per lane and are stored flattened.

    Order 0 counts rank classes and is uniform within a class. Orders 1 and 2 each put all their weight on a single
    predicted rank (`guess1`, `guess2`). Values are unsigned 32-bit integers, so several fit in one SIMD instruction.
    """

    def __init__(self, n_lanes: int, alphabet_size: int, prior: np.ndarray):
        bounds = _class_bounds(alphabet_size)
        self.first_ranks = bounds[:-1, None].astype(np.uint32)
        self.class_sizes = np.diff(bounds)[:, None]
        self.lanes = np.uint32(n_lanes)
        self.lane = np.arange(n_lanes)
        self.class_rows = arrays.offsets_to_parent_indices(bounds) * n_lanes
        self.counts = np.repeat(prior.astype(np.int64), n_lanes)
        self.uncounted = []
        self.rank_type = np.min_scalar_type(alphabet_size)
        self.followers1, self.followers2 = np.zeros(
            (2, n_lanes << _CONTEXT_BITS), dtype=self.rank_type
        )
        self.hit_rates, self.state_base = (
            np.full(n_lanes * 4, 0x07000700, dtype=np.uint32),
            self.lane * 4,
        )
        self.last, self.before_last = np.zeros((2, n_lanes), dtype=np.uint32)
        self.position = 0

    def predict(self) -> None:
        """Compute the probability distribution of the next rank."""
        if self.position % 1024 == 0 or self.position in (128, 384):
            self._refresh_frequencies()
        mask = (1 << _CONTEXT_BITS) - 1
        self.context1 = self._cells(self.last & mask)
        self.context2 = self._cells(
            ((self.before_last * 40503 >> 6) + self.last) & mask
        )
        self.guess1 = _gather(self.followers1, self.context1).astype(np.uint32)
        self.guess2 = _gather(self.followers2, self.context2).astype(np.uint32)
        # Learn separate weights for predictions that agree and for order-2 contexts that appear unused.
        agree = (self.guess1 == self.guess2).view(np.uint8)
        unused = (self.guess2 == 0).view(np.uint8)
        self.state = self.state_base + (agree + unused + unused).astype(np.intp)
        self.rates = _gather(self.hit_rates, self.state)
        weight1 = self.rates >> 8 & 0xFF
        weight2 = self.rates >> 24
        self.weight0 = (1 << _WEIGHT_BITS) - weight1 - weight2
        self.mass1, self.mass2 = weight1 << _FREQUENCY_BITS, weight2 << _FREQUENCY_BITS

    def rank_at(self, points: np.ndarray) -> np.ndarray:
        """Return the rank whose cumulative probability interval contains each point.

        Subtracting the order-1 and order-2 probability mass reduces this to an order-0 lookup.
        """
        guess2_is_lower = self.guess2 < self.guess1
        start1 = self._order0(self.guess1)[0] * self.weight0 + _where_or_zero(
            guess2_is_lower, self.mass2
        )
        start2 = self._order0(self.guess2)[0] * self.weight0 + _where_or_zero(
            ~guess2_is_lower, self.mass1
        )
        mass1_below = np.minimum(np.maximum(points, start1) - start1, self.mass1)
        mass2_below = np.minimum(np.maximum(points, start2) - start2, self.mass2)
        points = (points - mass1_below - mass2_below) // self.weight0
        indices = self._cells(
            _gather(self._slot_classes(), self._cells(points >> _SLOT_SHIFT))
        )
        return (points - _gather(self.origins, indices)) // _gather(
            self.frequencies, indices
        )

    def advance(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the observed ranks and return their pre-update probability intervals (start, size)."""
        cum_freq, frequency, indices = self._order0(ranks)
        hit1 = (ranks == self.guess1).astype(np.uint32)
        hit2 = (ranks == self.guess2).astype(np.uint32)
        start = (
            cum_freq * self.weight0
            + _where_or_zero(self.guess1 < ranks, self.mass1)
            + _where_or_zero(self.guess2 < ranks, self.mass2)
        )
        size = frequency * self.weight0 + hit1 * self.mass1 + hit2 * self.mass2
        decay = self.rates >> _FORGETTING_SHIFT & _FORGETTING_MASK
        self.hit_rates[self.state] = (
            self.rates - decay + np.maximum(hit1, hit2 << 16) * _REWARD
        )
        self.followers1[self.context1] = self.followers2[self.context2] = ranks.astype(
            self.rank_type
        )
        self.uncounted.append(indices)
        self.before_last, self.last, self.position = self.last, ranks, self.position + 1
        return start.astype(np.uint64), size.astype(np.uint64)

    def _cells(self, rows: np.ndarray) -> np.ndarray:
        return (rows * self.lanes).astype(np.intp) + self.lane

    def _order0(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        indices = _gather(self.class_rows, ranks) + self.lane
        frequency = _gather(self.frequencies, indices)
        return _gather(self.origins, indices) + ranks * frequency, frequency, indices

    def _refresh_frequencies(self) -> None:
        while self.uncounted:
            np.add.at(self.counts, self.uncounted.pop(), 1)
        min_slots = -(-self.class_sizes >> _SLOT_SHIFT)
        cum_counts = np.cumsum(self.counts.reshape(-1, self.lanes), axis=0)
        self.ends = (
            np.cumsum(min_slots, axis=0)
            + cum_counts * ((1 << _SLOT_BITS) - min_slots.sum()) // cum_counts[-1]
        )
        bounds = np.pad(self.ends.astype(np.uint32) << _SLOT_SHIFT, ((1, 0), (0, 0)))
        frequencies = np.diff(bounds, axis=0) // self.class_sizes.astype(np.uint32)
        # An origin is a class's cumulative frequency extrapolated to rank 0. Negative values wrap around.
        self.origins, self.frequencies = (
            bounds[:-1] - self.first_ranks * frequencies
        ).ravel(), frequencies.ravel()
        self.slot_classes = None

    def _slot_classes(self) -> np.ndarray:
        """Return the slot-to-class lookup table, built lazily because only decoding needs it."""
        if self.slot_classes is None:
            classes = np.zeros((1 << _SLOT_BITS, self.lanes), dtype=np.uint8)
            classes[self.ends[:-1], self.lane] = 1
            for prev_row, next_row in pairwise(classes):
                next_row += prev_row
            self.slot_classes = classes.ravel()
        return self.slot_classes


def _gather(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return table.take(indices, mode="clip")


def _where_or_zero(condition: np.ndarray, values: np.ndarray) -> np.ndarray:
    return condition.astype(np.uint32) * values


def _class_bounds(alphabet_size: int) -> np.ndarray:
    """Return rank class boundaries. Top ranks get one class each; later classes have width `first_rank // 12`."""
    bounds = [0]
    while bounds[-1] < alphabet_size:
        bounds.append(min(bounds[-1] + max(bounds[-1] // 12, 1), alphabet_size))
    return np.array(bounds)


def _rank_by_frequency(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ids by descending frequency, their counts, and the rank of each input id."""
    max_id = int(ids.max(initial=0))
    symbols, codes = (
        (np.arange(max_id + 1), ids)
        if max_id < MAX_ALPHABET
        else np.unique(ids, return_inverse=True)
    )
    if len(symbols) > MAX_ALPHABET:
        raise ValueError(f"a frame holds at most {MAX_ALPHABET} different ids")
    chunks = np.array_split(codes, len(codes) // arrays.CACHE_CHUNK_BYTES + 1)
    counts = sum(np.bincount(chunk, minlength=len(symbols)) for chunk in chunks)
    order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    ranks = np.zeros(len(symbols), dtype=np.min_scalar_type(len(order)))
    ranks[order] = np.arange(len(order))
    return (
        symbols[order],
        counts[order],
        np.concatenate([_gather(ranks, chunk) for chunk in chunks]),
    )


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, processing rows in chunks that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], dtype=matrix.dtype)
    for start in range(0, len(matrix), _STRIP_ROWS):
        result[:, start : start + _STRIP_ROWS] = matrix[start : start + _STRIP_ROWS].T
    return result


def _encode_blocks(ranks: np.ndarray, model: _MixtureModel) -> list[np.ndarray]:
    """Encode each row of ranks as digits. Carries are stored with the digits and propagated in a final pass."""
    n_lanes, n_steps = ranks.shape
    low, width = np.zeros(n_lanes, dtype=np.uint64), np.full(
        n_lanes, 1 << _LOW_BITS + _DIGIT_BITS, dtype=np.uint64
    )
    digits = np.zeros((n_steps + 2) * n_lanes, dtype=np.uint64)
    write_offsets = np.arange(n_lanes)

    def emit_digits(lanes: np.ndarray) -> None:
        offsets, values = write_offsets[lanes], low[lanes]
        digits[offsets] = values >> _LOW_BITS
        low[lanes] = (values & (1 << _LOW_BITS) - 1) << _DIGIT_BITS
        write_offsets[lanes] = offsets + n_lanes

    for row in _blocked_transpose(ranks):
        model.predict()
        start, size = model.advance(row.astype(np.uint32))
        unit = width >> _TOTAL_BITS
        low += unit * start
        width = unit * size
        (renorm_lanes,) = (width <= 1 << _LOW_BITS).nonzero()
        emit_digits(renorm_lanes)
        width[renorm_lanes] <<= _DIGIT_BITS
    emit_digits(np.arange(n_lanes))
    emit_digits(np.arange(n_lanes))
    digit_counts = write_offsets // n_lanes
    rows = digits.reshape(-1, n_lanes)[: digit_counts.max()]
    for next_row, prev_row in pairwise(rows[::-1]):
        prev_row += next_row >> _DIGIT_BITS
    return [
        lane[:size]
        for lane, size in zip(_blocked_transpose(rows.astype("<u4")), digit_counts)
    ]


def _decode_blocks(
    blocks: list[np.ndarray], n_steps: int, model: _MixtureModel
) -> np.ndarray:
    digits = np.concatenate(blocks).astype(np.uint64)
    # The 62-bit window ends two bits short of a digit boundary, so shift the stream by two bits to align reads.
    spare_bits = _DIGIT_BITS - _LOW_BITS
    shifted = (digits[:-1] & (1 << spare_bits) - 1) << _LOW_BITS | digits[
        1:
    ] >> spare_bits
    read_offsets = arrays.sizes_to_offsets([len(block) for block in blocks])[:-1]
    value = digits[read_offsets] << _LOW_BITS | digits[read_offsets + 1] >> spare_bits
    width = np.full(len(blocks), 1 << _LOW_BITS + _DIGIT_BITS, dtype=np.uint64)
    ranks = np.empty((n_steps, len(blocks)), dtype=model.rank_type)
    for position in range(n_steps):
        unit = width >> _TOTAL_BITS
        model.predict()
        ranks[position] = row = model.rank_at((value // unit).astype(np.uint32))
        start, size = model.advance(row)
        value -= unit * start
        width = unit * size
        (renorm_lanes,) = (width <= 1 << _LOW_BITS).nonzero()
        read_offsets[renorm_lanes] = offsets = read_offsets[renorm_lanes] + 1
        value[renorm_lanes] = value[renorm_lanes] << _DIGIT_BITS | _gather(
            shifted, offsets
        )
        width[renorm_lanes] <<= _DIGIT_BITS
    return _blocked_transpose(ranks)


def _parse_frame(
    frame: bytes | memoryview,
) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    if len(frame) < _HEADER_BYTES or len(frame) % 4:
        raise CorruptFrameError("the frame is cut off")
    magic, version, n_ids, block_size, alphabet_size = struct.unpack_from(
        _HEADER_FORMAT, frame
    )
    if (
        (magic, version) != (_MAGIC, _VERSION)
        or not block_size
        or alphabet_size > MAX_ALPHABET
    ):
        raise CorruptFrameError("this is no frame of token ids")
    body = np.frombuffer(frame, dtype="<u4", offset=_HEADER_BYTES)
    sizes = [
        alphabet_size,
        len(_class_bounds(alphabet_size)) - 1,
        3 * -(-n_ids // block_size),
    ]
    if (
        sum(sizes) >= len(body)
        or zlib.crc32(frame[: _HEADER_BYTES + 4 * sum(sizes)]) != body[sum(sizes)]
    ):
        raise CorruptFrameError("the frame's header fails its checksum")
    alphabet, prior, directory, rest = np.split(body, np.cumsum(sizes))
    return n_ids, block_size, alphabet, prior, directory.reshape(-1, 3), rest[1:]


def _verify_checksums(
    block_indices: range, blocks: list[np.ndarray], checksums: np.ndarray
) -> None:
    for block_index, block in zip(block_indices, blocks):
        if zlib.crc32(block) != checksums[block_index]:
            raise CorruptFrameError(f"block {block_index} fails its checksum")
