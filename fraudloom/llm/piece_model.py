"""Parse a SentencePiece model file into its piece table, word splitter and decoder."""

import math
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from fraudloom.llm import arrays

# SentencePiece's whitespace marker. This package uses a plain space in its place throughout.
SPACE_MARK = "▁"
# The piece table is broadcast, so its size is capped.
MAX_PIECES = 1 << 20
# A unigram model scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


class Piece(NamedTuple):
    """A row of the piece table. Unigram models use `score`; BPE models use the fields after it.

    A BPE piece is produced by a merge of `priority` that joins its first `cut` characters with the rest. While the
    piece is built, `heads[n - 1]` is the priority of the merge that consumes its prefix of length `n`. The value is
    `inf` if that prefix is never a symbol, and `-inf` for the whole piece. `tails` holds the same for suffixes.
    """

    piece: str
    ids: list[int]
    score: float = 0.0
    priority: float = 0.0
    cut: int = 0
    heads: list[float] | None = None
    tails: list[float] | None = None


@dataclass(frozen=True)
class WordSplitter:
    """Normalises texts and splits them at boundaries that no piece can span, so words can be encoded independently.

    `joinable` is a mask of the byte pairs that occur inside a piece or a character. `normalizing_model` holds the
    serialised model if its normalisation does more than add a leading space.
    """

    joinable: np.ndarray
    leading_space: bool
    normalizing_model: bytes | None

    def normalize(self, texts: pa.Array) -> pa.Array:
        if self.normalizing_model:
            normalize = SentencePieceProcessor(
                model_proto=self.normalizing_model
            ).normalize
            texts = pa.array(
                [normalize(text) for text in texts.to_pylist()], pa.string()
            )
        elif self.leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split non-null texts, returning a flat array of words and each text's offset into it."""
        data, offsets = arrays.texts_to_buffers(self.normalize(texts))
        is_boundary = np.ones(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = ~self.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return arrays.buffers_to_texts(data, word_offsets), np.searchsorted(
            word_offsets, offsets
        )


@dataclass(frozen=True)
class PieceDecoder:
    """Decodes token ids into text. `surfaces` holds the bytes of each id, and `spaced` marks pieces that begin a word."""

    surfaces: pa.Array
    spaced: np.ndarray
    unknown_id: int

    def join(self, id_lists: pa.Array) -> pa.Array:
        ids = pc.list_flatten(id_lists).fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, id_offsets = arrays.texts_to_buffers(self.surfaces.take(ids))
        offsets = id_offsets[
            arrays.sizes_to_offsets(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
        ]
        first_visible_ids = np.append(ids, self.unknown_id)[
            np.searchsorted(id_offsets, offsets[:-1], side="right") - 1
        ]
        spans = zip(offsets[:-1] + self.spaced[first_visible_ids], offsets[1:])
        texts = [str(data[start:stop], "utf-8", "replace") for start, stop in spans]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


class PieceModel:
    """A unigram or BPE model, loaded from its `.model` file."""

    def __init__(self, path: Path | str):
        model_bytes = Path(path).read_bytes()
        proto = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        trainer = proto.trainer_spec
        normalizer = proto.normalizer_spec
        piece_types = proto.SentencePiece
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or trainer.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "only unigram and BPE models with spaces in front of words are supported"
            )
        if len(proto.pieces) > MAX_PIECES or any(
            p.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for p in proto.pieces
        ):
            raise ValueError(
                f"a model may have up to {MAX_PIECES} pieces, and no user-defined or unused ones"
            )

        vocab = [
            (piece_id, entry.piece.replace(SPACE_MARK, " "), entry)
            for piece_id, entry in enumerate(proto.pieces)
        ]
        normal_pieces = [
            Piece(text, [piece_id], entry.score)
            for piece_id, text, entry in vocab
            if entry.type == piece_types.NORMAL
        ]
        byte_values = {
            piece_id: int(text[1:-1], 16)
            for piece_id, text, entry in vocab
            if entry.type == piece_types.BYTE
        }
        self.by_merges = trainer.model_type == trainer.BPE
        self.pieces = _with_merges(normal_pieces) if self.by_merges else normal_pieces
        self.byte_ids = sorted(byte_values, key=byte_values.get)
        self.unknown_id = next(
            piece_id
            for piece_id, _, entry in vocab
            if entry.type == piece_types.UNKNOWN
        )
        self.unknown_score = (
            0.0
            if self.by_merges
            else min(piece.score for piece in normal_pieces) - _UNKNOWN_PENALTY
        )

        is_identity = not (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        )
        self.splitter = WordSplitter(
            _build_joinable_mask(normal_pieces),
            normalizer.add_dummy_prefix,
            None if is_identity else model_bytes,
        )
        surfaces = {piece.ids[0]: piece.piece.encode() for piece in normal_pieces}
        starts_word = [
            normalizer.add_dummy_prefix and surfaces.get(piece_id, b"").startswith(b" ")
            for piece_id, _, _ in vocab
        ]
        surfaces |= {
            piece_id: bytes([value]) for piece_id, value in byte_values.items()
        }
        surfaces[self.unknown_id] = trainer.unk_surface.encode()
        surfaces_by_id = pa.array(
            [surfaces.get(piece_id, b"") for piece_id, _, _ in vocab], pa.large_binary()
        )
        self.joiner = PieceDecoder(
            surfaces_by_id, np.array(starts_word), self.unknown_id
        )

        normalizer.Clear()
        normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = False
        self.without_normalizer = proto.SerializeToString()


def _build_joinable_mask(pieces: list[Piece]) -> np.ndarray:
    joinable = np.zeros((256, 256), dtype=bool)
    joinable[:, 0x80:0xC0] = True
    for first, second in {
        pair for piece in pieces for pair in pairwise(piece.piece.encode())
    }:
        joinable[first, second] = True
    return joinable.ravel()


def _with_merges(pieces: list[Piece]) -> list[Piece]:
    """Replay each piece's BPE merges to fill in its merge fields. Drop unreachable pieces, which no encoding can contain."""
    priorities = {piece.piece: piece.score for piece in pieces}
    reachable = []
    for text, ids, priority, *_ in pieces:
        symbols, split_pos = list(text), 0
        heads, tails = ([math.inf] * (len(text) - 1) + [-math.inf] for _ in range(2))
        while pair_priorities := [
            priorities.get(left + right, -math.inf) for left, right in pairwise(symbols)
        ]:
            max_priority = max(pair_priorities)
            if max_priority == -math.inf:
                break
            index = pair_priorities.index(max_priority)
            if index == 0:
                heads[len(symbols[0]) - 1] = max_priority
            if index == len(symbols) - 2:
                tails[len(symbols[-1]) - 1] = max_priority
            split_pos = len(symbols[index])
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        if len(symbols) == 1:
            reachable.append(Piece(text, ids, 0.0, priority, split_pos, heads, tails))
    return reachable
