"""Draw a bounded, deterministic sample of labelled texts, and calibrate raw scores into probabilities."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from milepost.llm.frames import DOC_KEY, with_doc_key, settle, valid_utf8_text
from milepost.operators.joins import null_safe_join

N_FOLDS = 5


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled documents by hash, returning `doc_hash`, `text`, `label` and `fold`.

    Labels other than 0 and 1, null ids and ids with conflicting labels are ignored. Duplicate rows count once.
    Identical texts are assigned to the same fold. Only the keys of the corpus are shuffled.
    """
    consistent_labels = (
        labels.select(col("doc_id").cast("long"), col(label_column).try_cast("double"))
        .toDF("doc_order", "label")
        .filter("doc_order IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_order")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    keyed_docs = with_doc_key(docs)
    labelled = settle(
        null_safe_join(
            keyed_docs.select(DOC_KEY).distinct(),
            consistent_labels,
            ["doc_order"],
            "inner",
        )
    )
    rank = expected_rank(col("doc_hash"), lit(labelled.count()))
    sampled = settle(
        labelled.filter(may_rank_within(rank, max_examples))
        .orderBy("doc_hash")
        .limit(max_examples)
    )
    fold = pmod(xxhash64("text"), lit(N_FOLDS)).alias("fold")
    return (
        keyed_docs.join(broadcast(sampled), DOC_KEY)
        .dropDuplicates(DOC_KEY)
        .select("doc_hash", valid_utf8_text(), "label", fold)
    )


def expected_rank(row_hash: Column, n_rows: Column) -> Column:
    """Estimate the rank of `row_hash` among `n_rows` uniformly distributed 64-bit hashes."""
    return n_rows * (row_hash / 2.0**64 + 0.5)


def may_rank_within(rank: Column, limit: int) -> Column:
    """Build a loose prefilter for a top-N query. Without it, every task sends its top `limit` rows to a single task."""
    return rank <= 2 * limit + 100


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS. `objective` returns the function's value and gradient."""
    x, history = x0, deque(maxlen=8)
    value, gradient = objective(x)
    for _ in range(max_iter):
        direction = -_apply_inverse_curvature(gradient, history)
        slope, step_size = gradient @ direction, 1.0
        if slope > -1e-9:
            break
        while (trial := objective(x + step_size * direction))[
            0
        ] > value + 1e-4 * step_size * slope and step_size > 1e-9:
            step_size /= 2
        step = step_size * direction
        gradient_delta = trial[1] - gradient
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta, step @ gradient_delta))
        x, (value, gradient) = x + step, trial
    return x


def _apply_inverse_curvature(gradient: np.ndarray, history: deque) -> np.ndarray:
    result, alphas = gradient.copy(), []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(step @ result / curvature)
        result -= alphas[-1] * gradient_delta
    if history:
        _, gradient_delta, curvature = history[-1]
        result *= curvature / (gradient_delta @ gradient_delta)
    for step, gradient_delta, curvature in history:
        result += (alphas.pop() - gradient_delta @ result / curvature) * step
    return result


def fit_platt(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept for Platt scaling. Smoothed targets keep them finite for separable classes."""
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones_like(margins)])

    def loss(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design_matrix @ coefficients
        return (np.logaddexp(0, logits) - targets * logits).sum(), design_matrix.T @ (
            sigmoid(logits) - targets
        )

    return tuple(minimize(loss, np.array([1.0, 0.0]), 100).tolist())


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm and return its knots."""
    unique_scores, group_ids, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools = []
    for score, total, count in zip(
        unique_scores, np.bincount(group_ids, labels), counts
    ):
        low = score
        while pools and pools[-1][2] * count >= total * pools[-1][3]:
            low, _, previous_total, previous_count = pools.pop()
            total, count = total + previous_total, count + previous_count
        pools.append((low, score, total, count))
    knots = {
        bound: total / count
        for low, high, total, count in pools
        for bound in (low, high)
    }
    return np.array(list(knots)), np.array(list(knots.values()))
