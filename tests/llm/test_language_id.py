"""Tests for the recurrent network's gradients and language identification on held-out documents."""

import random
import zlib

import numpy as np
import pytest

from milepost.llm.language_id import fit_language_identifier
from milepost.llm.queries import predicted_languages
from milepost.llm.recurrent import PAD, Network
from tests.comparing import create_dataframe, collect_tuples
from tests.llm.corpora import collect_by_id, create_documents, read_table_rows


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network.initial(3, 4, rng, np.float64)
    symbols = rng.integers(0, 5, (7, 6))
    classes = rng.integers(0, 4, 6)
    symbols[4:, :2] = PAD
    for weights, gradient in zip(network, network.gradient(symbols, classes)[1]):
        perturbation = 1e-6 * rng.normal(size=weights.shape)
        weights += perturbation
        loss_plus = network.gradient(symbols, classes)[0]
        weights -= 2 * perturbation
        loss_minus = network.gradient(symbols, classes)[0]
        weights += perturbation
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )


def test_network_uses_bidirectional_context_and_ignores_padding():
    network = Network.initial(4, 3, np.random.default_rng(0))

    def predict_middle(*symbols: int) -> np.ndarray:
        return network.label(np.array(symbols)[:, None])[:, 1, 0]

    assert np.allclose(
        predict_middle(1, 2, 3), predict_middle(1, 2, 3, PAD, PAD), atol=1e-6
    )
    assert not np.allclose(
        predict_middle(1, 2, 3), predict_middle(9, 2, 3)
    ) and not np.allclose(predict_middle(1, 2, 3), predict_middle(1, 2, 9))


def test_predicts_language_of_held_out_documents(spark, larger_data):
    predictions = collect_by_id(predicted_languages(spark, larger_data))
    rows = [
        row
        for row in read_table_rows(larger_data, "documents")
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    ]
    assert {doc_id for doc_id, row in predictions.items() if row["held_out"]} == {
        row["doc_id"] for row in rows
    }
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in rows]
        )
        >= 0.97
    )
    assert all(0.25 <= row["score"] <= 1 for row in predictions.values())


def test_learns_rare_language_and_labels_every_byte_of_mixed_text(spark):
    rng = random.Random(0)

    def generate_text(letters: str, length: int) -> str:
        return "".join(rng.choices(letters + " ", k=length))

    examples = [("latin", generate_text("abcde", 80)) for _ in range(900)] + [
        ("greek", generate_text("αβγδε", 80)) for _ in range(5)
    ]
    train_df = create_dataframe(
        spark,
        [*examples, (None, "xyz"), ("mute", "123"), ("mute", None)],
        "lang string, text string",
    )
    identifier = fit_language_identifier(train_df, max_examples=20, n_steps=40)
    assert identifier.languages == ("greek", "latin")

    mixed_text = generate_text("abcde", 3000) + generate_text("αβγδε", 4000)
    rows = collect_by_id(
        identifier.identify(
            create_documents(spark, [mixed_text, None, "", "12 ?"]), with_positions=True
        )
    )
    labels = np.frombuffer(rows[0]["position_labels"], np.uint8)
    assert (
        len(labels) == len(mixed_text.encode())
        and labels[:3000].mean() > 0.97
        and labels[3000:].mean() < 0.03
    )
    assert (rows[0]["lang_pred"], rows[0]["score"]) == (
        "greek",
        pytest.approx(1 - labels.mean(), abs=0.03),
    )
    assert [
        (rows[doc_id]["lang_pred"], rows[doc_id]["score"]) for doc_id in (1, 2, 3)
    ] == [("und", 0.0)] * 3


@pytest.mark.parametrize(
    ("examples", "language"), [([], "und"), ([("en", "word")], "en")]
)
def test_skips_training_with_fewer_than_two_languages(spark, examples, language):
    identifier = fit_language_identifier(
        create_dataframe(spark, examples, "lang string, text string")
    )
    assert collect_tuples(
        identifier.identify(create_documents(spark, ["text"])).select("lang_pred")
    ) == [(language,)]
