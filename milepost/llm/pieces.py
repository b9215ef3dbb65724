"""A SentencePiece vocabulary as a unigram model, and its segmentation lattice for a batch of texts."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from milepost.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

_SPACE_MARK = "▁"
# Processing is vectorised across spans up to this many bytes. Rare longer spans, such as runs of dashes, use a loop.
_SHORT_SPAN = 128


class Vocabulary:
    """The pieces of a SentencePiece model with byte fallback, stored as UTF-8 bytes with log weights.

    Unigram scores are used directly as log weights. BPE models only have ranks, which are weighted by Zipf's law.
    The model's normalisation is not applied, so every text round-trips exactly.
    """

    def __init__(self, model_path: str, smoothing: float = 1.0):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError(f"{model_path} has no byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        pieces = {
            piece_id: model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            for piece_id in regular_ids
        }
        bytes_by_id = {
            **pieces,
            **{
                piece_id: bytes([byte])
                for byte, piece_id in enumerate(self.byte_ids.tolist())
            },
        }
        self.spellings = pa.array(
            [bytes_by_id.get(piece_id, b"") for piece_id in ids], pa.binary()
        )
        self.lengths = pc.binary_length(self.spellings).to_numpy()
        self.prefix = b" " if model.normalize("a").startswith(_SPACE_MARK) else b""

        scores = np.array([model.get_score(piece_id) for piece_id in pieces])
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(pieces) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.log_weights = np.full(len(ids), smoothing * scores.min())
        self.log_weights[list(pieces)] = smoothing * scores
        self._index(pieces)

    def _index(self, pieces: dict[int, bytes]) -> None:
        """Build a trie in which transition `n` leads to node `n + 1`, and record the byte pairs found within pieces."""
        transitions, terminal_nodes = {}, {}
        self.joinable = np.zeros(1 << 16, bool)
        for piece_id, piece in pieces.items():
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes[node] = piece_id
            self.joinable[
                [left << 8 | right for left, right in zip(piece, piece[1:])]
            ] = True
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[list(terminal_nodes)] = list(terminal_nodes.values())

    def matches(
        self, data: np.ndarray, remaining_bytes: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return positions and ids of pieces that match within `remaining_bytes`, shortest first, with byte fallback."""
        matches_by_length = []
        unmatched = np.ones(len(data), bool)
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(positions):
            nodes = (
                self._steps.get_indexer(
                    nodes << 8 | data[positions + len(matches_by_length)]
                )
                + 1
            )
            ids = self._piece_at[nodes]
            matched = np.flatnonzero(ids >= 0)
            matches_by_length.append((positions[matched], ids[matched]))
            unmatched[matches_by_length[-1][0]] = False
            active = np.flatnonzero(
                (nodes > 0) & (remaining_bytes[positions] > len(matches_by_length))
            )
            positions = positions[active]
            nodes = nodes[active]
        return [
            (np.flatnonzero(unmatched), self.byte_ids[data[unmatched]]),
            *matches_by_length,
        ]

    def decode(self, sequences: pa.ListArray) -> list[str | None]:
        """Decode each list of ids to text. Null, control and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = sequences.flatten()
        in_vocabulary = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self.spellings))
        )
        data, piece_offsets = get_bytes_and_offsets(
            self.spellings.take(pc.if_else(in_vocabulary, ids, None))
        )
        texts = to_binary_array(
            piece_offsets[
                lengths_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
            ],
            data,
        )
        return [
            (
                text.removeprefix(self.prefix).decode(errors="replace")
                if is_valid
                else None
            )
            for text, is_valid in zip(
                texts.to_pylist(), sequences.is_valid().to_pylist()
            )
        ]


class Lattice:
    """All segmentations of a batch of texts, with probability proportional to the product of their piece weights.

    Texts are split into roughly word-sized spans that no piece can cross, and identical spans share nodes. Each node
    is one byte of a distinct span. Its outgoing edges are ordered longest first and hold their transition probability.
    Text `t` covers the bytes from `text_starts[t]` to `text_starts[t + 1]`.
    """

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary):
        texts = texts.cast(pa.binary())
        prefixed = pc.if_else(
            pc.equal(texts, b""),
            texts,
            pc.binary_join_element_wise(vocabulary.prefix, texts, b""),
        )
        data, self.text_starts = get_bytes_and_offsets(prefixed)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[self.text_starts] = True
        self._span_starts = np.flatnonzero(is_boundary)
        spans = to_binary_array(self._span_starts, data).dictionary_encode()
        distinct_data, offsets = get_bytes_and_offsets(spans.dictionary)
        self._span_nodes = offsets[spans.indices.to_numpy()]

        remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(distinct_data)
        )
        self._lay_edges(
            vocabulary.matches(distinct_data, remaining_bytes), len(distinct_data)
        )
        self.lengths = vocabulary.lengths[self.ids]
        self._weigh_edges(vocabulary.log_weights[self.ids], remaining_bytes)

    def _lay_edges(
        self, matches: list[tuple[np.ndarray, np.ndarray]], n_nodes: int
    ) -> None:
        self._degrees = np.bincount(
            np.concatenate([nodes for nodes, _ in matches]), minlength=n_nodes
        )
        self._first_edge = lengths_to_offsets(self._degrees)
        self.ids, write_offsets = (
            np.zeros(self._first_edge[-1], np.int32),
            self._first_edge[1:].copy(),
        )
        for nodes, ids in matches:
            write_offsets[nodes] -= 1
            self.ids[write_offsets[nodes]] = ids

    def _weigh_edges(
        self, log_weights: np.ndarray, remaining_bytes: np.ndarray
    ) -> None:
        """Run the backward algorithm from each span's end and normalise edge weights to transition probabilities."""
        sources = lengths_to_parent_indices(self._degrees)
        targets = np.where(
            self.lengths == remaining_bytes[sources],
            len(remaining_bytes),
            sources + self.lengths,
        )
        log_beta = np.zeros(len(remaining_bytes) + 1)
        near_nodes = np.flatnonzero(remaining_bytes <= _SHORT_SPAN)
        sorted_nodes = near_nodes[np.argsort(remaining_bytes[near_nodes])]
        for nodes in (
            np.split(
                sorted_nodes,
                lengths_to_offsets(np.bincount(remaining_bytes[near_nodes]))[2:-1],
            )
            if len(remaining_bytes)
            else ()
        ):
            degrees = self._degrees[nodes]
            edges = concat_ranges(self._first_edge[nodes], degrees)
            edge_offsets = lengths_to_offsets(degrees)[:-1]
            scores = log_weights[edges] + log_beta[targets[edges]]
            max_scores = np.maximum.reduceat(scores, edge_offsets)
            log_beta[nodes] = max_scores + np.log(
                np.add.reduceat(
                    np.exp(scores - np.repeat(max_scores, degrees)), edge_offsets
                )
            )
        self._weigh_far_nodes(
            np.flatnonzero(remaining_bytes > _SHORT_SPAN),
            log_weights,
            targets,
            log_beta,
        )
        self.log_shares = log_weights + log_beta[targets] - log_beta[sources]

        self._cumulative = np.exp(self.log_shares)
        for rank in range(1, self._degrees.max(initial=0) - 1):
            edges = self._first_edge[:-1][self._degrees > rank + 1] + rank
            self._cumulative[edges] += self._cumulative[edges - 1]
        self._cumulative[self._first_edge[1:] - 1] = np.inf

    def _weigh_far_nodes(
        self,
        nodes: np.ndarray,
        log_weights: np.ndarray,
        targets: np.ndarray,
        log_beta: np.ndarray,
    ) -> None:
        first_edge, log_weights, targets, log_beta = map(
            memoryview, (self._first_edge, log_weights, targets, log_beta)
        )
        for node in reversed(memoryview(nodes)):
            scores = [
                log_weights[edge] + log_beta[targets[edge]]
                for edge in range(first_edge[node], first_edge[node + 1])
            ]
            max_score = max(scores)
            log_beta[node] = max_score + math.log(
                sum([math.exp(score - max_score) for score in scores])
            )

    def edges_at(self, position: int) -> range:
        """Return the outgoing edges at a byte position in the batch."""
        span = self._span_starts.searchsorted(position, "right") - 1
        node = self._span_nodes[span] + position - self._span_starts[span]
        return range(self._first_edge[node], self._first_edge[node + 1])

    def span_end(self, position: int) -> int:
        """Return the first span boundary at or after `position`."""
        return self._span_starts.item(self._span_starts.searchsorted(position))

    def draw(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path per text and return the positions and edges. Each path depends only on its text and seed."""
        positions = self._span_starts[:-1]
        stops = self._span_starts[1:]
        nodes = self._span_nodes
        n_spans = np.diff(self._span_starts.searchsorted(self.text_starts))
        span_seeds = np.repeat(
            seeds - self.text_starts[:-1].view(np.uint64) * GOLDEN_RATIO_64, n_spans
        )
        sampled_edges = np.full(self.text_starts[-1], -1, np.int32)
        is_long = stops - positions > _SHORT_SPAN
        for start, stop, node, span_seed in zip(
            positions[is_long], stops[is_long], nodes[is_long], span_seeds[is_long]
        ):
            edges = self._choose(
                span_seed, np.arange(start, stop), node + np.arange(stop - start)
            )
            visited = _trace_positions(self.lengths[edges])
            sampled_edges[start + visited] = edges[visited]
        active = np.flatnonzero(~is_long)
        while len(active):
            positions = positions[active]
            stops = stops[active]
            nodes = nodes[active]
            span_seeds = span_seeds[active]
            edges = self._choose(span_seeds, positions, nodes)
            sampled_edges[positions], lengths = edges, self.lengths[edges]
            positions = positions + lengths
            nodes = nodes + lengths
            active = np.flatnonzero(positions < stops)
        positions = np.flatnonzero(sampled_edges >= 0)
        return positions, sampled_edges[positions].astype(np.int64)

    def _choose(
        self, span_seeds: np.ndarray, positions: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Select an outgoing edge at each position by inverse transform sampling."""
        uniform = (
            mix64(span_seeds + positions.view(np.uint64) * GOLDEN_RATIO_64)
            >> np.uint64(11)
        ).view(np.int64) / 2**53
        edges = self._first_edge[nodes]
        active = np.flatnonzero(uniform >= self._cumulative[edges])
        while len(active):
            edges[active] += 1
            active = active[uniform[active] >= self._cumulative[edges[active]]]
        return edges


def _trace_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the positions visited by starting at 0 and repeatedly advancing by `lengths[position]`."""
    lengths = memoryview(lengths)
    position = 0
    visited = []
    while position < len(lengths):
        visited.append(position)
        position += lengths[position]
    return np.array(visited)
