"""Running a `tokenizers` vocabulary over batches of texts inside a task."""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fraudloom.llm import arrays

_LOOKUP_BYTES = 16 << 20
_PORTION_BYTES = 1 << 20
_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_CALL = 1024
_TRAILING_MARKS = ".,;:!?"
# Letters that stay letters under any Unicode normalisation to composed form, and in lower case.
_LAST_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]$"


class TextEncoder:
    """Encodes whole texts, with no special tokens, padding or truncation."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For one portion of the texts after the other: their ids, and each text's offset in them."""
        for part in arrays.chunk_texts(texts, _PORTION_BYTES):
            yield self._one_by_one(texts[part].to_pylist())

    def _one_by_one(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(
            chain.from_iterable(ids), np.uint32
        ), arrays.sizes_to_offsets(list(map(len, ids)))


class WordEncoder(TextEncoder):
    """The same for a BPE vocabulary with word-end marks, but each distinct word is encoded only once.

    The vocabulary must drop white space, and end a word there and where punctuation follows a letter.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        mark = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        if not mark:
            raise ValueError(
                "only a vocabulary with word-end marks can be encoded word by word"
            )
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[
            [number for token, number in vocabulary.items() if token.endswith(mark)]
        ] = True
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for large in arrays.chunk_texts(texts, _LOOKUP_BYTES):
            words = pc.ascii_split_whitespace(texts[large].cast(pa.string()))
            words, offsets = (
                words.flatten().dictionary_encode(),
                words.offsets.to_numpy(),
            )
            ids_of = self._ids_of(words.dictionary)
            for part in arrays.chunk_texts(texts[large], _PORTION_BYTES):
                bounds = offsets[part.start : part.stop + 1]
                ids, word_offsets = arrays.flatten_list_array(
                    ids_of.take(words.indices[bounds[0] : bounds[-1]])
                )
                yield ids, word_offsets[bounds - bounds[0]]

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Each word is looked up in two parts, the second being the punctuation after its last letter, if any."""
        stems, (data, offsets) = pc.ascii_rtrim(
            words, _TRAILING_MARKS
        ), arrays.texts_to_buffers(words)
        stem_ends = offsets[:-1] + pc.binary_length(stems).to_numpy()
        bounds = np.repeat(offsets, 2)[:-1]
        bounds[1::2] = np.where(
            pc.match_substring_regex(stems, _LAST_LETTER), stem_ends, offsets[1:]
        )
        parts = arrays.buffers_to_texts(data, bounds).dictionary_encode()
        places = self._remember(parts.dictionary)[parts.indices.to_numpy()]
        ids, part_offsets = arrays.flatten_list_array(self.ids.take(places))
        return arrays.to_list_array(ids, part_offsets[::2])

    def _remember(self, distinct: pa.Array) -> np.ndarray:
        """The place of each word among the remembered ones, which grow by those that are new."""
        if self.words.nbytes + self.ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        places = arrays.lookup_indices(distinct, self.words)
        words = [self.words]
        ids = [self.ids]
        letters_only = np.asarray(pc.utf8_is_alpha(distinct))
        for kind, encode in (
            (letters_only, self._together),
            (~letters_only, self._one_by_one),
        ):
            new = np.flatnonzero(kind & (places < 0))
            places[new] = sum(map(len, words)) + np.arange(len(new))
            words.append(distinct.take(new))
            for start in range(0, len(new), _WORDS_PER_CALL):
                some = (
                    words[-1]
                    .slice(start, _WORDS_PER_CALL)
                    .to_numpy(zero_copy_only=False)
                )
                ids.append(arrays.to_list_array(*encode(some)))
        self.words, self.ids = pa.concat_arrays(words), pa.concat_arrays(ids)
        return places

    def _together(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words of letters in one call. Each has at least one word-end mark, and nearly always just one."""
        ids = self._one_by_one([" ".join(words)])[0]
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        return (
            (ids, np.concatenate([[0], ends]))
            if len(ends) == len(words)
            else self._one_by_one(words)
        )
