"""Deduplicate passages across documents using super-k-mer partitioning.

A window's minimiser is its word n-gram with the smallest hash. Identical windows have the same minimiser, and
adjacent windows usually share one. Each run of windows with the same minimiser (a super-k-mer) is therefore shuffled
as a single string to that minimiser's bucket, where sorting finds the duplicate windows. Hashes are used only for
partitioning; duplicates are identified by comparing the words themselves.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    isnull,
    struct,
    when,
    xxhash64,
)

from milepost.llm.arrays import (
    mark_run_starts,
    mix64,
    lengths_to_parent_indices,
    window_hashes,
    window_minima,
    window_ranks,
    window_starts,
)
from milepost.llm.frames import (
    DOC_KEY,
    Columns,
    annotate,
    flat_map_chunks,
    with_doc_key,
    settle,
    valid_utf8_text,
)
from milepost.llm.words import Words
from milepost.operators.joins import null_safe_join

_RUN_SCHEMA = "doc_order long, doc_hash long, n_windows int"
_SUPER_KMER_SCHEMA = f"{_RUN_SCHEMA}, start int, minimiser long, variant byte"
# A string can occur at several `starts` in a document. The duplicate windows begin `offset` words after each start.
_PACKED_SUPER_KMER_SCHEMA = (
    f"{_RUN_SCHEMA}, starts array<int>, minimiser long, packed binary"
)
_REPEAT_SCHEMA = f"{_RUN_SCHEMA}, starts array<int>, offset int"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: int, stop: int>>"
# Maximum number of packed strings that a task caches to avoid shuffling later duplicates.
_MAX_CACHE_ENTRIES = 50_000


def remove_repeated_substrings(
    docs: DataFrame, window: int = 50, minimiser_words: int = 8, bucket_size: int = 500
) -> DataFrame:
    """Remove from `text` every span of `window` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched against the original
    input, so the earliest document keeps all its occurrences of a passage. Documents with the same id are not
    deduplicated against each other, and texts with fewer than `window` words are left unchanged.

    Adds `n_words`, `n_removed` and `removed_spans` (half-open ranges of removed word positions). To limit skew, a
    minimiser with more than `bucket_size` super-k-mers, many of them distinct, has its windows shuffled individually.
    Neither `bucket_size` nor `minimiser_words` affects the result.

    See `milepost.llm` for the handling of very long texts, duplicate rows, null ids, empty tables and name clashes.
    """
    if window < 1 or minimiser_words < 1:
        raise ValueError("window and minimiser_words must be positive")
    keyed_docs = with_doc_key(docs)
    extract = partial(
        _find_super_kmers, window=window, minimiser_words=min(minimiser_words, window)
    )
    super_kmers = settle(
        flat_map_chunks(
            keyed_docs.select(*DOC_KEY, valid_utf8_text()), extract, _SUPER_KMER_SCHEMA
        )
    )

    # Keep `doc_id` so that this join and the final one read the same document columns and can reuse one shuffle.
    shared_super_kmers = _find_shared_super_kmers(super_kmers, bucket_size)
    candidates = keyed_docs.join(shared_super_kmers, DOC_KEY).select(
        *DOC_KEY, valid_utf8_text(), "super_kmers", "doc_id"
    )
    packed = flat_map_chunks(
        candidates, partial(_pack_super_kmers, window=window), _PACKED_SUPER_KMER_SCHEMA
    )
    bucket_key = when(isnull("packed"), col("doc_hash")).otherwise(
        coalesce("minimiser", xxhash64("packed"))
    )
    partitioned = (
        packed.select(
            bucket_key.alias("bucket"), *DOC_KEY, "starts", "n_windows", "packed"
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket", "doc_order")
    )
    repeats = (
        flat_map_chunks(
            partitioned, partial(_find_repeated_windows, window=window), _REPEAT_SCHEMA
        )
        .groupBy(DOC_KEY)
        .agg(collect_set(struct("starts", "offset", "n_windows")).alias("repeats"))
    )
    return annotate(
        docs,
        partial(_remove_repeated_words, window=window),
        _RESULT_SCHEMA,
        findings=repeats,
        inputs=["repeats"],
    )


def _find_super_kmers(
    chunks: Iterator[pa.RecordBatch], window: int, minimiser_words: int
) -> Iterator[Columns]:
    """Yield the position, minimiser and 6-bit content hash (`variant`) of each super-k-mer."""
    for chunk in chunks:
        words = Words(chunk["text"])
        ngrams = window_hashes(words.hashes(), minimiser_words)
        ngrams_per_window = window - minimiser_words + 1
        starts, counts = window_starts(words.offsets, window)
        minimisers = window_minima(ngrams, ngrams_per_window)[starts]
        parent_rows = lengths_to_parent_indices(counts)

        run_starts = np.flatnonzero(mark_run_starts(parent_rows, minimisers))
        n_windows, first_word, run_rows = (
            np.diff(run_starts, append=len(starts)),
            starts[run_starts],
            parent_rows[run_starts],
        )
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ngrams)])
        content_hashes = (
            prefix_sums[first_word + n_windows + ngrams_per_window - 1]
            - prefix_sums[first_word]
        )
        yield {
            **{name: chunk[name].take(run_rows) for name in DOC_KEY},
            "start": first_word - words.offsets[run_rows],
            "n_windows": n_windows,
            "minimiser": minimisers[run_starts].view(np.int64),
            "variant": (mix64(content_hashes) >> np.uint64(58)).astype(np.int8),
        }


def _find_shared_super_kmers(super_kmers: DataFrame, bucket_size: int) -> DataFrame:
    """Return each document's super-k-mers whose minimiser occurs in another document. Only these need shuffling."""
    # It takes hundreds of distinct strings to hit all 64 variants. Exact duplicates are reduced on the map side.
    has_high_cardinality = expr("bit_or(shiftleft(1L, variant)) = -1")
    shared_minimisers = (
        super_kmers.groupBy("minimiser")
        .agg(
            (F.min("doc_order") < F.max("doc_order")).alias("shared"),
            ((count("*") > bucket_size) & has_high_cardinality).alias("crowded"),
        )
        .filter("shared")
    )
    return settle(
        null_safe_join(super_kmers, shared_minimisers, ["minimiser"], "inner")
        .groupBy(DOC_KEY)
        .agg(
            collect_set(struct("start", "n_windows", "minimiser", "crowded")).alias(
                "super_kmers"
            )
        )
    )


def _pack_super_kmers(
    chunks: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    """Serialise each document's distinct super-k-mers as byte strings.

    Strings this task has emitted for an earlier document are known duplicates, so only their window runs are emitted.
    """
    doc_order_cache: dict[bytes, int] = {}

    def pack_document(
        doc_order: int, words: list[bytes], super_kmers: list[dict]
    ) -> Iterator[tuple]:
        pending = [tuple(kmer.values()) for kmer in super_kmers]
        starts_by_key = defaultdict(list)
        duplicate_ranges = []
        while pending:
            start, n_windows, minimiser, is_skewed = pending.pop()
            packed = b" ".join(words[start : start + n_windows + window - 1])
            if doc_order_cache.get(packed, doc_order) < doc_order:
                duplicate_ranges.append((start, start + n_windows))
                continue
            doc_order_cache[packed] = doc_order
            if is_skewed:
                pending += [
                    (window_start, 1, None, False)
                    for window_start in range(start, start + n_windows)
                ]
            else:
                starts_by_key[n_windows, minimiser, packed].append(start)
        yield from ((starts, *key) for key, starts in starts_by_key.items())
        yield from (
            ([start], stop - start, None, None)
            for start, stop in _merge_ranges(duplicate_ranges)
        )

    column_names = (*DOC_KEY, "starts", "n_windows", "minimiser", "packed")
    previous_key = None
    for chunk in chunks:
        rows = []
        for doc_order, doc_hash, text, super_kmers, _ in zip(
            *chunk.to_pydict().values()
        ):
            if (doc_order, doc_hash) != previous_key:
                previous_key = (doc_order, doc_hash)
                rows += [
                    (doc_order, doc_hash, *row)
                    for row in pack_document(
                        doc_order, text.encode().split(), super_kmers
                    )
                ]
            if len(doc_order_cache) > _MAX_CACHE_ENTRIES:
                doc_order_cache.clear()
        if rows:
            yield dict(zip(column_names, zip(*rows)))


def _find_repeated_windows(
    chunks: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    """Yield runs of windows that occur in an earlier document. Input must be sorted by bucket and document order.

    When a bucket spans chunks, only the strings that introduced a new window are carried over to the next chunk.
    """
    carryover = None
    for chunk in chunks:
        known_duplicates = chunk.filter(chunk["packed"].is_null())
        yield known_duplicates.append_column(
            "offset", pa.repeat(0, known_duplicates.num_rows)
        )
        new_rows = chunk.filter(chunk["packed"].is_valid())
        if not new_rows.num_rows:
            continue
        batch = (
            new_rows
            if carryover is None
            else pa.Table.from_batches([carryover, new_rows])
            .combine_chunks()
            .to_batches()[0]
        )
        words = Words(batch["packed"])
        starts, counts = window_starts(words.offsets, window)
        ranks = window_ranks(words.symbols(), window)[starts]
        parent_rows = lengths_to_parent_indices(counts)
        first_rows = np.full(ranks.max() + 1, batch.num_rows)
        np.minimum.at(first_rows, ranks, parent_rows)

        doc_order = batch["doc_order"].to_numpy()
        is_duplicate = (doc_order[first_rows[ranks]] < doc_order[parent_rows]) & (
            parent_rows >= batch.num_rows - new_rows.num_rows
        )
        run_starts = np.flatnonzero(mark_run_starts(parent_rows, is_duplicate))
        n_windows = np.diff(run_starts, append=len(starts))[is_duplicate[run_starts]]
        run_starts = run_starts[is_duplicate[run_starts]]
        run_rows = parent_rows[run_starts]
        yield {
            **{name: batch[name].take(run_rows) for name in (*DOC_KEY, "starts")},
            "offset": starts[run_starts] - words.offsets[run_rows],
            "n_windows": n_windows,
        }

        buckets = batch["bucket"].to_numpy()
        carryover = batch.filter(
            (buckets == buckets[-1]) & np.isin(np.arange(batch.num_rows), first_rows)
        )


def _remove_repeated_words(chunk: pa.RecordBatch, window: int) -> Columns:
    """Remove the words covered by duplicate windows from each text, along with their trailing whitespace."""
    words = Words(chunk["text"])
    texts = chunk["text"].cast(pa.binary()).to_pylist()
    spans = [
        _get_covered_word_ranges(repeats, window) if repeats else []
        for repeats in chunk["repeats"].to_pylist()
    ]
    for row, row_spans in enumerate(spans):
        if row_spans:
            text = texts[row]
            starts = (
                words.starts[words.offsets[row] : words.offsets[row + 1]]
                - words.text_starts[row]
            )
            boundaries = [
                0,
                *np.append(starts, len(text))[np.ravel(row_spans)],
                len(text),
            ]
            texts[row] = b"".join(
                text[start:stop]
                for start, stop in zip(boundaries[0::2], boundaries[1::2])
            )
    return {
        "text": texts,
        "n_words": words.counts,
        "n_removed": [
            sum(stop - start for start, stop in row_spans) for row_spans in spans
        ],
        "removed_spans": spans,
    }


def _get_covered_word_ranges(repeats: list[dict], window: int) -> list[tuple[int, int]]:
    return _merge_ranges(
        (start + offset, start + offset + n_windows + window - 1)
        for starts, offset, n_windows in map(dict.values, repeats)
        for start in starts
    )


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort half-open ranges and merge those that are adjacent or overlapping."""
    merged = []
    for start, stop in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged
