"""K-means over standardised columns, with all restarts sharing one aggregation per pass over the data.

MLlib's `KMeans` would need separate passes for every restart. Here a pass either samples each restart's next initial
centre, as in k-means++, or runs one Lloyd iteration for each restart that could still become the best.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    expr,
    get,
    lit,
    stddev_pop,
    when,
    xxhash64,
)

from milepost.functions.quoting import identifier
from milepost.operators.cleaning import drop_incomplete_rows
from milepost.sources.storage import checkpoint_with_metrics

log = logging.getLogger(__name__)

# A run has converged once every centre is within this many standard deviations of its cluster's mean.
TOLERANCE = 1e-4
# Fraction of the previous update added to each step to speed up convergence. A step that raises the cost is reverted.
_MOMENTUM = 0.5
# A run is pruned if this many more iterations at its latest rate of improvement would not reach the best run's cost.
_EARLY_STOPPING_PATIENCE = 10


@dataclass(frozen=True)
class ClusteringModel:
    """A k-means model: scaling parameters for `columns`, centres in standardised units and a convergence flag."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    centres: Sequence[Sequence[float]] = ()
    converged: bool = True

    def standardised(self) -> list[str]:
        """Return SQL that scales each column to zero mean and unit variance. A constant column becomes 0."""
        column_stats = zip(self.columns, self.means, self.scales)
        return [
            f"(double({identifier(name)}) - ({mean}D)) * {scale}D"
            for name, mean, scale in column_stats
        ]

    def cluster(self) -> Column:
        """Return the index of the nearest centre, or null if any feature column is null."""
        if not self.centres:
            return lit(None).cast("int")
        candidates = []
        for cluster_id, centre in enumerate(self.centres):
            terms = (
                f"pow({value} - ({coord}D), 2)"
                for value, coord in zip(self.standardised(), centre)
            )
            candidates.append(
                f"struct({' + '.join(terms)} AS distance, {cluster_id} AS number)"
            )
        is_complete = " AND ".join(
            f"{identifier(name)} IS NOT NULL" for name in self.columns
        )
        return expr(
            f"IF({is_complete}, array_min(array({', '.join(candidates)})).number, NULL)"
        )

    def centre(self, cluster_id: Column) -> Column:
        """Return a cluster's centre in the original units, or null if `cluster_id` is null."""
        centres = [
            [
                mean + (coord / scale if scale else 0.0)
                for coord, mean, scale in zip(centre, self.means, self.scales)
            ]
            for centre in self.centres
        ]
        return get(array(*map(lit, centres)).cast("array<array<double>>"), cluster_id)


def fit_clusters(
    df: DataFrame,
    columns: Sequence[str],
    n_clusters: int,
    *,
    numbered_by: str,
    restarts: int = 24,
    max_passes: int = 300,
) -> ClusteringModel:
    """Fit k-means on the rows with no nulls in `columns`. Clusters are numbered by their mean of `numbered_by`.

    The model has fewer than `n_clusters` clusters only if there are fewer distinct rows. If the best run has not
    converged after `max_passes`, a warning is logged and `converged` is false.
    """
    points, stats = checkpoint_with_metrics(
        drop_incomplete_rows(
            df.selectExpr(
                *(
                    f"double({identifier(name)}) AS {identifier(name)}"
                    for name in columns
                )
            )
        ),
        count=count("*"),
        **{f"mean {name}": avg(name) for name in columns},
        **{
            f"deviation {name}": when(F.min(name) < F.max(name), stddev_pop(name))
            for name in columns
        },
    )
    if not stats["count"]:
        return ClusteringModel(tuple(columns), (), ())
    means = tuple(stats[f"mean {name}"] for name in columns)
    stddevs = (stats[f"deviation {name}"] for name in columns)
    model = ClusteringModel(
        tuple(columns),
        means,
        tuple(1 / stddev if stddev else 0.0 for stddev in stddevs),
    )

    hashed_points = points.select(
        "*", xxhash64(*map(identifier, columns)).alias("_hash")
    )
    aggregate = partial(
        _aggregate_batches,
        hashed_points.coalesce(df.sparkSession.sparkContext.defaultParallelism),
        model,
    )
    centres, converged = _run_kmeans(
        aggregate,
        _init_centres(aggregate, restarts, n_clusters, len(columns)),
        max_passes,
    )
    if not converged:
        log.warning("k-means has not converged after %d passes", max_passes)
    sort_index = list(columns).index(numbered_by)
    sorted_centres = sorted(
        centres.tolist(), key=lambda centre: (centre[sort_index], centre)
    )
    return replace(model, centres=sorted_centres, converged=converged)


def _aggregate_batches(
    points: DataFrame,
    model: ClusteringModel,
    measure: Callable,
    combine: Callable,
    shape: tuple,
) -> np.ndarray:
    """Apply `measure` to each batch of standardised points and their hashes, and reduce the results with `combine`.

    Each partition sends one small array to the driver.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = None
        for *features, hashes in (batch.columns for batch in batches):
            batch_result = measure(
                (np.column_stack(features) - model.means) * model.scales,
                hashes.to_numpy(),
            )
            total = batch_result if total is None else combine(total, batch_result)
        if total is not None:
            yield pa.record_batch({"total": [total.tobytes()]})

    partition_totals = points.mapInArrow(aggregate_partition, "total binary").collect()
    return reduce(
        combine, (np.frombuffer(row.total).reshape(shape) for row in partition_totals)
    )


def _init_centres(
    aggregate: Callable, restarts: int, n_clusters: int, n_columns: int
) -> np.ndarray:
    """Sample k-means++ centres, shaped (restart, cluster, column), weighted by squared distance to earlier centres."""

    def sample_candidates(
        centres: np.ndarray, points: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        # Weighted sampling: divide each point's weight by an exponential variate derived from its hash; take the max.
        multipliers = (
            np.random.default_rng(centres.shape[1]).integers(2**63, size=(restarts, 1))
            | 1
        )
        variates = -np.log((hashes * multipliers) / 2**64 + 0.5) + 1e-300
        squared_distances = [
            ((points.T - centre[:, :, None]) ** 2).sum(axis=1)
            for centre in centres.swapaxes(0, 1)
        ]
        priorities = (
            np.min(squared_distances, axis=0) if squared_distances else 1
        ) / variates
        return np.column_stack(
            [priorities.max(axis=1), points[priorities.argmax(axis=1)]]
        )

    def max_by_priority(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(left[:, :1] >= right[:, :1], left, right)

    centres = np.zeros((restarts, 0, n_columns))
    while centres.shape[1] < n_clusters:
        candidates = aggregate(
            partial(sample_candidates, centres),
            max_by_priority,
            (restarts, n_columns + 1),
        )
        if not candidates[:, 0].all():
            break
        centres = np.concatenate([centres, candidates[:, None, 1:]], axis=1)
    return centres


def _compute_cluster_sums(
    centres: np.ndarray, points: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the count and sum of the points assigned to each centre in each run."""
    assignments = (
        2 * centres @ points.T - (centres**2).sum(axis=2, keepdims=True)
    ).argmax(axis=1)
    membership_mask = assignments[:, None] == np.arange(centres.shape[1])[:, None]
    return membership_mask.astype(float) @ np.column_stack(
        [np.ones(len(points)), points]
    )


def _run_kmeans(
    aggregate: Callable, centres: np.ndarray, max_passes: int
) -> tuple[np.ndarray, bool]:
    """Run Lloyd iterations and return the best run's centres and whether it converged.

    The within-cluster sum of squares is a constant minus `explained`, the sum of each cluster's size times the squared
    norm of its mean, so the best run is the one with the highest `explained`.
    """
    means = centres
    explained = np.full(len(centres), -np.inf)
    for _ in range(max_passes):
        totals = aggregate(
            partial(_compute_cluster_sums, centres),
            np.add,
            (*centres.shape[:2], centres.shape[2] + 1),
        )
        sizes = totals[..., :1]
        new_means = np.where(sizes > 0, totals[..., 1:] / np.maximum(sizes, 1), centres)
        converged = np.linalg.norm(new_means - centres, axis=2).max(axis=1) <= TOLERANCE
        new_explained = (sizes * new_means**2).sum(axis=(1, 2))
        gain = new_explained - explained
        explained = np.maximum(new_explained, explained)

        accepted = ((gain >= 0) | (centres == means).all(axis=(1, 2)))[:, None, None]
        centres = np.where(accepted, new_means + _MOMENTUM * (new_means - means), means)
        means = np.where(accepted, new_means, means)
        best_run = explained.argmax()
        active_runs = ~converged & (
            explained + _EARLY_STOPPING_PATIENCE * np.abs(gain) > explained[best_run]
        )
        if converged[best_run] and accepted[best_run].all() and not active_runs.any():
            return means[best_run], True
        active_runs[best_run] = True
        centres = centres[active_runs]
        means = means[active_runs]
        explained = explained[active_runs]
    return means[explained.argmax()], False
