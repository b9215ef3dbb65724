"""Vectorized tokenization of Arrow text batches, without creating a Python object per word."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sums,
    window_hashes,
    window_starts,
)

# Lookup tables of the byte values that can be part of a word. Non-ASCII bytes always can.
NON_WHITESPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Words:
    """A tokenized batch of texts.

    Word `i` is `data[starts[i]:stops[i]]`. Text `t` begins at `data[text_starts[t]]` and contains the words
    `offsets[t]:offsets[t + 1]`. `lower` lowercases A-Z only, so positions are also valid for the original text.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_bytes: bytes = NON_WHITESPACE,
        *,
        lower: bool = False
    ):
        texts = (
            (pc.ascii_lower(texts) if lower else texts).cast(pa.binary()).fill_null(b"")
        )
        self.data, self.text_starts = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts, b"", b" ")
        )
        in_word = np.frombuffer(b"\0" + self.data.tobytes().translate(word_bytes), bool)
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts, self.stops = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def array(self) -> pa.BinaryArray:
        """Return all words as a flat Arrow array."""
        words_and_separators = to_binary_array(
            np.append(self._edges, len(self.data)), self.data
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2))

    def joined(self) -> pa.BinaryArray:
        """Return each text's words joined by single spaces."""
        return pc.binary_join(to_list_array(self.offsets, self.array()), b" ")

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the words as integer ids, which are only comparable within this batch."""
        return self.array().dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, stable across batches. Words are read in 8-byte blocks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.stops - self.starts
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_blocks)
        byte_offsets = 8 * concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
        tail_hashes = mix64(
            blocks[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_words] += sums(
            mix64(tail_hashes + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(n_tail_blocks),
        )
        return mix64(hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64)


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all n-grams that do not cross a text boundary, and the n-gram count per text."""
    starts, counts = window_starts(offsets, ngram_size)
    return window_hashes(hashes, ngram_size)[starts], counts


def get_non_blank_lines(texts: pa.Array) -> list[list[bytes]]:
    """Return the non-blank lines of each text."""
    contents = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    return [[line for line in text.split(b"\n") if line.strip()] for text in contents]
