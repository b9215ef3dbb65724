"""Tests for the batched tokenization and sliding-window helpers against pure Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm.arrays import distinct_per_sequence, window_minima, window_ranks
from milepost.llm.frames import iter_chunks
from milepost.llm.words import ALPHANUMERIC, Words
from tests.llm.corpora import alphanumeric, blank_separated, get_ngrams

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)
TEXTS = st.lists(
    st.none() | st.text("aaaaaaaB9é😀\0. \t\n\x0b\x1c\xa0", max_size=60), max_size=6
)


def is_same_grouping(left: list, right: list) -> bool:
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_tokenization_matches_regex_reference(texts):
    column = pa.array(["skipped", *texts], pa.string()).slice(1)
    for words, tokenize in (
        (Words(column), blank_separated),
        (Words(column, ALPHANUMERIC, lower=True), alphanumeric),
    ):
        assert words.joined().to_pylist() == [
            " ".join(tokenize(text)).encode() for text in texts
        ]
        expected_words = [word for text in texts for word in tokenize(text)]
        assert is_same_grouping(
            expected_words, words.hashes().tolist()
        ) and is_same_grouping(expected_words, words.symbols().tolist())


@HYPOTHESIS_SETTINGS
@given(st.lists(st.sampled_from([0, 1, 2**30]), max_size=120), st.integers(1, 50))
def test_window_ranks_and_minima_match_reference(symbols, width):
    expected = get_ngrams(symbols, width)
    assert is_same_grouping(
        expected, window_ranks(np.array(symbols, np.int64), width).tolist()
    )
    assert window_minima(np.array(symbols), width).tolist() == list(map(min, expected))


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(st.integers(0, 3)), max_size=5))
def test_distinct_per_sequence_returns_sorted_unique_values(sequences):
    flat_values = np.array(
        [value for sequence in sequences for value in sequence], np.int64
    )
    values, offsets = distinct_per_sequence(
        flat_values, np.array(list(map(len, sequences)), np.int64)
    )
    assert [
        values[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == [sorted(set(sequence)) for sequence in sequences]


def test_chunks_are_bounded_and_preserve_all_rows():
    batch = pa.record_batch(
        {"text": ["x" * 100] * 50 + ["y" * 5000, None] + ["z"] * 50}
    )
    chunks = list(iter_chunks([batch, batch.slice(0, 0)], 1000))
    assert pa.Table.from_batches(chunks).to_pylist() == batch.to_pylist()
    assert all(
        sum(len(text or "") for text in chunk["text"].to_pylist()[:-1]) <= 1000
        for chunk in chunks
    )
