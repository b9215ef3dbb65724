"""Tests for segmentation sampling against exhaustive enumeration and the SentencePiece decoder."""

import math
import os
import struct
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql.functions import col, element_at

from milepost.llm.piece_sampling import (
    DEFAULT_MODEL_FILE,
    decode_pieces,
    sample_batch_segmentations,
    sample_segmentations,
)
from milepost.llm.pieces import Vocabulary
from tests.comparing import create_dataframe, collect_tuples
from tests.llm.corpora import collect_by_id, create_documents, read_table_rows

TEXT = "then is"


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)


@pytest.fixture(scope="module")
def vocabulary(model_path) -> Vocabulary:
    return Vocabulary(model_path, smoothing=0.15)


def compute_segmentation_probabilities(
    text: str, vocabulary: Vocabulary
) -> dict[tuple, float]:
    piece_to_id = {
        piece: id for id, piece in enumerate(vocabulary.spellings.to_pylist())
    }

    def enumerate_segmentations(suffix: bytes) -> list[tuple]:
        prefix_lengths = [
            length
            for length in range(1, len(suffix) + 1)
            if suffix[:length] in piece_to_id
        ]
        return (
            [
                (piece_to_id[suffix[:length]], *tail)
                for length in prefix_lengths
                for tail in enumerate_segmentations(suffix[length:])
            ]
            if suffix
            else [()]
        )

    weights = {
        path: math.exp(vocabulary.log_weights[list(path)].sum())
        for path in enumerate_segmentations(f" {text}".encode())
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def count_segmentations(text: str, pieces: set[str]) -> int:
    text, counts = text and f" {text}", [1]
    for stop in range(1, len(text) + 1):
        multi_char_starts = (
            start
            for start in range(max(stop - 16, 0), stop - 1)
            if text[start:stop] in pieces
        )
        counts.append(counts[-1] + sum(counts[start] for start in multi_char_starts))
    return counts[-1]


def draw(
    text: str, vocabulary: Vocabulary, n_samples: int, n_rows: int
) -> list[list[dict]]:
    return sample_batch_segmentations(
        pa.array([text] * n_rows), np.arange(n_rows), vocabulary, n_samples
    ).to_pylist()


def test_sequential_and_vectorized_sampling_match_on_long_spans(
    vocabulary, monkeypatch
):
    text = f"then {'-' * 300} is {'a' * 200}"
    results = []
    for short_span in (2, 1000):
        monkeypatch.setattr("milepost.llm.pieces._SHORT_SPAN", short_span)
        results.append(
            [sample for samples in draw(text, vocabulary, 3, 5) for sample in samples]
        )
    for sequential, vectorized in zip(*results, strict=True):
        assert sequential["ids"] == vectorized["ids"] and sequential[
            "log_probability"
        ] == pytest.approx(vectorized["log_probability"])


def test_long_single_character_run_round_trips(vocabulary):
    text = "a" * 200_000
    (samples,) = draw(text, vocabulary, 2, 1)
    assert vocabulary.decode(pa.array([sample["ids"] for sample in samples])) == [
        text,
        text,
    ]


def test_excess_sample_count_returns_each_segmentation_once_with_its_probability(
    vocabulary,
):
    expected = compute_segmentation_probabilities(TEXT, vocabulary)
    for samples in draw(TEXT, vocabulary, len(expected) + 5, 3):
        assert len(samples) == len(expected) and all(
            sample["log_inclusion"] == 0 for sample in samples
        )
        assert {
            tuple(sample["ids"]): math.exp(sample["log_probability"])
            for sample in samples
        } == pytest.approx(expected)


def test_samples_without_replacement_and_inclusion_weighting_is_unbiased(vocabulary):
    probabilities = compute_segmentation_probabilities(TEXT, vocabulary)
    rows = draw(TEXT, vocabulary, 3, 8000)
    for rank in range(3):
        expected = Counter()
        for order in permutations(probabilities, rank + 1):
            remaining_mass = 1 - np.cumsum([0, *map(probabilities.get, order[:-1])])
            expected[order[-1]] += (
                math.prod(map(probabilities.get, order)) / remaining_mass.prod()
            )
        observed = Counter(tuple(samples[rank]["ids"]) for samples in rows)
        assert all(
            abs(observed[path] - len(rows) * probability)
            < 4 * math.sqrt(len(rows) * probability) + 3
            for path, probability in expected.items()
        )
    weights = [
        sum(
            math.exp(sample["log_probability"] - sample["log_inclusion"])
            for sample in samples
        )
        for samples in rows
    ]
    assert np.mean(weights) == pytest.approx(1, abs=0.03)


def test_unigram_distribution_matches_sentencepiece(tmp_path):
    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    # Build a synthetic model file: unknown, byte and normal pieces, followed by the byte fallback option.
    scores = {
        "▁": -2.5,
        "a": -1.5,
        "b": -1.75,
        "ab": -2.25,
        "▁a": -3.5,
        "ba": -4.25,
        "b▁a": -3.25,
    }
    pieces = [
        ("<unk>", 0, 2),
        *((f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
        *((*item, 1) for item in scores.items()),
    ]
    path = tmp_path / "unigram.model"
    path.write_bytes(
        b"".join(encode_piece(*piece) for piece in pieces)
        + encode_field(2, b"\x98\x02\x01")
    )

    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    (samples,) = draw("abab ab", Vocabulary(str(path), smoothing=0.5), 500, 1)
    assert sorted(sample["ids"] for sample in samples) == sorted(
        processor.nbest_encode("abab ab", nbest_size=500)
    )
    weights = np.exp(
        [0.5 * sum(map(processor.get_score, sample["ids"])) for sample in samples]
    )
    assert np.exp([sample["log_probability"] for sample in samples]) == pytest.approx(
        weights / weights.sum()
    )


def test_samples_round_trip_regardless_of_partitioning(spark, given_data, model_path):
    texts = [row["text"] for row in read_table_rows(given_data, "documents")[:60]]
    texts += [
        "",
        " ",
        "  a  b\n\tc ",
        "ﬁ Ａ▁x",
        "<s></s><0x41>",
        "a\r\nb\0",
        "𒀀 😀 日本語",
        " " * 100,
        "a" * 3000,
    ]
    docs = create_documents(spark, texts)
    encoded_df = sample_segmentations(docs, n_samples=3)
    rows = collect_by_id(
        encoded_df.withColumn(
            "decoded", decode_pieces(element_at("segmentations", -1)["ids"])
        )
    )
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
    normal_ids = (
        id
        for id in range(len(processor))
        if not (processor.is_byte(id) or processor.is_control(id))
    )
    pieces = {processor.id_to_piece(id).replace("▁", " ") for id in normal_ids}
    for row in rows.values():
        paths = [tuple(sample["ids"]) for sample in row["segmentations"]]
        assert (
            len(set(paths))
            == len(paths)
            == min(count_segmentations(row["text"], pieces), 3)
        )
        assert row["restored"]
        assert {
            row.pop("decoded"),
            *(processor.decode(list(path)) for path in paths),
        } == {row["text"]}
    assert collect_by_id(sample_segmentations(docs.repartition(5), n_samples=3)) == rows
    assert collect_by_id(sample_segmentations(docs, n_samples=3, seed=1)) != rows


def test_decoding_skips_control_null_and_out_of_range_ids(spark, vocabulary):
    letter_id, invalid_byte_id = vocabulary.byte_ids[[ord("x"), 0xFF]].tolist()
    df = create_dataframe(
        spark,
        [(None,), ([],), ([1, letter_id, None, -5, 10**6, invalid_byte_id, 2],)],
        "ids array<int>",
    )
    assert collect_tuples(df.select(decode_pieces(col("ids")))) == [
        (None,),
        ("",),
        ("x�",),
    ]
