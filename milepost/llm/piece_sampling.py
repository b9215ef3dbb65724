"""Encode texts as several distinct, randomly sampled SentencePiece segmentations, and decode them.

Uses the Gumbel-top-k trick: adding Gumbel noise to each segmentation's log probability and taking the top k samples
without replacement. A* search avoids enumerating all segmentations: a set of paths is ranked by its maximum perturbed
score, which is itself a Gumbel variable located at the log of the set's total probability and can be sampled top-down.
"""

import heapq
import math
import os
import random
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

from milepost.llm.arrays import to_list_array, mix64, lengths_to_offsets
from milepost.llm.frames import Columns, annotate, apply_arrow_udf
from milepost.llm.pieces import Lattice, Vocabulary

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Use larger chunks than usual, since identical words within a chunk share lattice nodes.
_CHUNK_BYTES = 2 << 20
_SEGMENTATION_SCHEMA = "ids: array<int>, log_probability: double, log_inclusion: double"
_RESULT_SCHEMA = (
    f"segmentations array<struct<{_SEGMENTATION_SCHEMA}>>, restored boolean"
)


def sample_segmentations(
    docs: DataFrame,
    model_path: str | None = None,
    n_samples: int = 2,
    smoothing: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add `segmentations`: `n_samples` distinct encodings of each full text in sampling order, or all if fewer exist.

    Each has `ids`, `log_probability` and `log_inclusion`, its log inclusion probability given the highest unsampled
    score; probability divided by inclusion probability is its unbiased weight. A `smoothing` below 1 flattens the
    distribution. Sampling depends only on `seed`, the id and the text, so task retries are deterministic.
    `restored` is a round-trip check that is true if every encoding decodes to the original text.

    An empty text has one segmentation with no ids, and a null text has none. The model is loaded on the driver,
    by default from the directory in `TOKENIZER_DIR`.

    See `milepost.llm` for handling of very long texts, duplicate rows, null ids, empty tables and name collisions.
    """
    if n_samples < 1:
        raise ValueError("n_samples must be positive")
    vocabulary = Vocabulary(model_path or _get_default_model_path(), smoothing)

    def process_batch(batch: pa.RecordBatch) -> Columns:
        segmentations = sample_batch_segmentations(
            batch["text"], batch["seed"].to_numpy(), vocabulary, n_samples
        )
        texts = batch["text"].to_pylist()
        decoded = vocabulary.decode(segmentations.flatten().field("ids"))
        mismatched_rows = [
            row
            for row, text in zip(
                segmentations.value_parent_indices().to_pylist(), decoded
            )
            if text != texts[row]
        ]
        return {
            "segmentations": segmentations,
            "restored": ~np.isin(np.arange(len(texts)), mismatched_rows),
        }

    row_seed = xxhash64("doc_hash", lit(seed)).alias("seed")
    return annotate(
        docs, process_batch, _RESULT_SCHEMA, inputs=[row_seed], chunk_bytes=_CHUNK_BYTES
    )


def decode_pieces(ids: Column, model_path: str | None = None) -> Column:
    """Decode an array of piece ids to text. Null input returns null, and ids with no text are skipped."""
    vocabulary = Vocabulary(model_path or _get_default_model_path())
    return apply_arrow_udf(
        lambda batch: {"text": vocabulary.decode(batch["ids"])},
        "text string",
        ids.alias("ids"),
    )["text"]


def sample_batch_segmentations(
    texts: pa.Array, seeds: np.ndarray, vocabulary: Vocabulary, n_samples: int
) -> pa.ListArray:
    """Sample `segmentations` for a batch of texts, using one 64-bit seed per text."""
    lattice, seeds = Lattice(texts, vocabulary), seeds.view(np.uint64)
    batch_samples = [
        lattice.draw(mix64(mix64(seeds) + np.uint64(sample_index)))
        for sample_index in range(n_samples)
    ]
    text_offsets = lattice.text_starts.tolist()
    samples_by_text = [
        (
            _BestFirstSearch(lattice, start, stop, seed).best(batch_samples)
            if is_valid
            else []
        )
        for start, stop, seed, is_valid in zip(
            text_offsets, text_offsets[1:], seeds.tolist(), texts.is_valid().to_pylist()
        )
    ]
    samples = [sample for text_samples in samples_by_text for sample in text_samples]
    paths, log_probabilities, log_inclusions = (
        zip(*samples) if samples else ((), (), ())
    )
    edges = np.concatenate([np.zeros(0, np.int64), *paths])
    fields = {
        "ids": to_list_array(
            lengths_to_offsets([len(path) for path in paths]), lattice.ids[edges]
        ),
        "log_probability": pa.array(log_probabilities, pa.float64()),
        "log_inclusion": pa.array(log_inclusions, pa.float64()),
    }
    return to_list_array(
        lengths_to_offsets([len(text_samples) for text_samples in samples_by_text]),
        pa.record_batch(fields).to_struct_array(),
    )


def _get_default_model_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a SentencePiece model, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)


class _PrefixPaths(NamedTuple):
    """All paths that begin with `edges`."""

    log_mass: float
    edges: np.ndarray


class _DeviationPaths(NamedTuple):
    """All paths deviating from `path` at a step in `[first, stop)`. `costs` is its cumulative negative log probability."""

    path: np.ndarray
    costs: np.ndarray
    first: int
    stop: int

    @property
    def log_mass(self) -> float:
        """The log of these paths' total probability."""
        start_cost = self.costs.item(self.first)
        stop_cost = self.costs.item(self.stop)
        return (
            math.log(-math.expm1(start_cost - stop_cost)) - start_cost
            if stop_cost > start_cost
            else -math.inf
        )


class _BestFirstSearch:
    """Best-first search over one text's paths. The priority queue partitions the unsampled paths into disjoint sets."""

    def __init__(self, lattice: Lattice, start: int, stop: int, seed: int):
        self.lattice = lattice
        self.start = start
        self.stop = stop
        self.random = random.Random(seed)
        self.queue, self.tickets = [], count()
        self._push(_PrefixPaths(0.0, np.zeros(0, np.int64)), below=math.inf)

    def best(
        self, batch_samples: list[tuple[np.ndarray, np.ndarray]]
    ) -> list[tuple[np.ndarray, float, float]]:
        """Return up to `len(batch_samples)` paths, each with its log probability and log inclusion probability.

        One member of a set, sampled by probability, inherits the set's score, so the search descends directly from the
        best set to a complete path. The branches not taken are queued with scores truncated at that score.
        """
        results = []
        while self.queue and len(results) < len(batch_samples):
            cost, _, paths = heapq.heappop(self.queue)
            prefix = (
                paths if isinstance(paths, _PrefixPaths) else self._depart(paths, -cost)
            )
            path = self._complete(prefix.edges, *batch_samples[len(results)])
            costs = np.zeros(len(path) + 1)
            np.cumsum(-self.lattice.log_shares[path], out=costs[1:])
            results.append((path, -costs.item(-1)))
            self._push(
                _DeviationPaths(path, costs, len(prefix.edges), len(path)), below=-cost
            )
        threshold = -self.queue[0][0] if self.queue else -math.inf
        return [
            (
                path,
                log_probability,
                _log_inclusion_probability(log_probability - threshold),
            )
            for path, log_probability in results
        ]

    def _depart(self, deviations: _DeviationPaths, score: float) -> _PrefixPaths:
        """Sample the step at which the set's best path deviates, and the edge it takes."""
        path, costs, first, stop = deviations
        start_cost = costs.item(first)
        stop_cost = costs.item(stop)
        sampled_cost = start_cost - math.log1p(
            self.random.random() * math.expm1(start_cost - stop_cost)
        )
        step = (
            int(
                costs.searchsorted(
                    min(sampled_cost, math.nextafter(stop_cost, start_cost)), "right"
                )
            )
            - 1
        )
        branches = [
            _PrefixPaths(
                self.lattice.log_shares.item(edge) - costs.item(step),
                np.append(path[:step], edge),
            )
            for edge in self.lattice.edges_at(self._position(path[:step]))
            if edge != path.item(step)
        ]
        selected = max(branches, key=lambda branch: self._gumbel(branch.log_mass))
        for subset in (
            deviations._replace(stop=step),
            deviations._replace(first=step + 1),
            *branches,
        ):
            if subset is not selected:
                self._push(subset, below=score)
        return selected

    def _complete(
        self, prefix: np.ndarray, positions: np.ndarray, edges: np.ndarray
    ) -> np.ndarray:
        """Extend `prefix` to a complete random path, reusing the batch-level sample after the current span."""
        position = self._position(prefix)
        sampled_edges = []
        span_end = self.lattice.span_end(position)
        while position < span_end:
            candidates = self.lattice.edges_at(position)
            sampled_edges.append(
                max(
                    candidates,
                    key=lambda edge: self._gumbel(self.lattice.log_shares.item(edge)),
                )
            )
            position += self.lattice.lengths.item(sampled_edges[-1])
        suffix = edges[
            positions.searchsorted(span_end) : positions.searchsorted(self.stop)
        ]
        return np.concatenate([prefix, np.array(sampled_edges, np.int64), suffix])

    def _position(self, prefix: np.ndarray) -> int:
        return self.start + int(self.lattice.lengths[prefix].sum())

    def _push(self, paths: _PrefixPaths | _DeviationPaths, below: float) -> None:
        if (log_mass := paths.log_mass) > -math.inf:
            heapq.heappush(
                self.queue,
                (-self._gumbel_below(log_mass, below), next(self.tickets), paths),
            )

    def _gumbel(self, location: float) -> float:
        return location - math.log(-math.log(self.random.random() or 0.5))

    def _gumbel_below(self, location: float, upper_bound: float) -> float:
        untruncated = self._gumbel(location)
        return min(untruncated, upper_bound) - math.log1p(
            math.exp(-abs(untruncated - upper_bound))
        )


def _log_inclusion_probability(margin: float) -> float:
    """Return the log probability that a Gumbel variable exceeds a threshold `margin` below its location."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
