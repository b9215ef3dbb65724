"""Exact and approximate quantiles of integer and money columns, in bounded memory.

Spark's exact percentiles hold every distinct value in one task. This module refines histograms instead: each
pass counts values into a bounded number of ordered buckets, and the next subdivides only the bucket containing
the target rank. Ages and counts take one pass, typical amounts two, and no column more than five.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from milepost.functions.quoting import identifier
from milepost.schemas import MONEY

# The first pass uses log-scale buckets, so fewer than 20,000 cover all 16-digit values.
_BUCKETS_PER_LOG_UNIT = 256
_BUCKETS_PER_PASS = 4096
# Half the range of a money column in cents. Subtracting it makes every non-negative amount exact as a double.
_MIDPOINT_CENTS = 5 * 10**15


class _ValueRange(NamedTuple):
    """An inclusive range of a column's values, in cents. Covers the whole column if the bounds are None."""

    column: str
    low: int | None = None
    high: int | None = None


def exact_quantiles(
    rows: DataFrame, shares: Mapping[str, Sequence[Fraction]]
) -> dict[str, list[Decimal | None]]:
    """For each column and fraction in `shares`, return the smallest value with at least that fraction at or below it."""
    histograms = _compute_histograms(rows, [_ValueRange(column) for column in shares])
    ranks = {
        column: [
            max(1, math.ceil(p * sum(histograms[_ValueRange(column)].values())))
            for p in probabilities
        ]
        for column, probabilities in shares.items()
    }
    return _find_values_at_ranks(rows, ranks, histograms)


def exact_median(rows: DataFrame, column: str) -> Decimal | None:
    """Return the median, averaging the two middle values for an even count, or None if there are no values."""
    histograms = _compute_histograms(rows, [_ValueRange(column)])
    count = sum(histograms[_ValueRange(column)].values())
    if not count:
        return None
    return (
        sum(
            _find_values_at_ranks(
                rows, {column: [(count + 1) // 2, count // 2 + 1]}, histograms
            )[column]
        )
        / 2
    )


def approximate_quantiles(
    column: str, probabilities: Sequence[float], rank_error: float = 0.001
) -> Column:
    """Build a single-pass aggregate that estimates quantiles of non-negative amounts, without interpolation."""
    cents = f"CAST({identifier(column)} * 100 AS BIGINT) - {_MIDPOINT_CENTS}"
    probabilities_sql = ", ".join(f"{float(p)}D" for p in probabilities)
    quantiles_sql = f"percentile_approx({cents}, array({probabilities_sql}), {math.ceil(1 / rank_error)})"
    return expr(
        f"transform({quantiles_sql}, cents -> CAST((cents + {_MIDPOINT_CENTS}) * 0.01 AS {MONEY}))"
    )


def _find_values_at_ranks(
    rows: DataFrame,
    ranks: Mapping[str, Sequence[int]],
    histograms: Mapping[_ValueRange, dict[_ValueRange, int]],
) -> dict[str, list[Decimal | None]]:
    """Return the values at the given 1-based ranks. All searches share each pass over the data."""
    values = {
        column: [None] * len(target_ranks) for column, target_ranks in ranks.items()
    }
    pending = {
        (column, index): (_ValueRange(column), rank)
        for column, target_ranks in ranks.items()
        for index, rank in enumerate(target_ranks)
        if histograms[_ValueRange(column)]
    }
    while pending:
        refined = {
            key: _find_bucket_for_rank(histograms[bucket], rank)
            for key, (bucket, rank) in pending.items()
        }
        for (column, index), (bucket, _) in refined.items():
            values[column][index] = Decimal(bucket.low).scaleb(-2)
        pending = {
            key: (bucket, rank)
            for key, (bucket, rank) in refined.items()
            if bucket.low < bucket.high
        }
        histograms = _compute_histograms(
            rows, sorted({bucket for bucket, _ in pending.values()})
        )
    return values


def _find_bucket_for_rank(
    histogram: Mapping[_ValueRange, int], rank: int
) -> tuple[_ValueRange, int]:
    """Return the bucket containing `rank` and the relative rank within that bucket."""
    for bucket, count in sorted(histogram.items()):
        if rank <= count:
            return bucket, rank
        rank -= count
    raise RuntimeError("the table changed while its quantiles were being computed")


def _compute_histograms(
    rows: DataFrame, ranges: Sequence[_ValueRange]
) -> dict[_ValueRange, dict[_ValueRange, int]]:
    """Compute a histogram for each value range, all in one pass."""
    histograms = defaultdict(dict)
    if not ranges:
        return histograms
    cents = ", ".join(
        f"CAST({identifier(value_range.column)} * 100L AS BIGINT)"
        for value_range in ranges
    )
    bucket_cases = " ".join(
        f"WHEN {index} THEN {_bucket_sql(value_range)}"
        for index, value_range in enumerate(ranges)
    )
    bucket_counts = (
        rows.selectExpr(f"posexplode(array({cents})) AS (span, cents)")
        .selectExpr("span", "cents", f"CASE span {bucket_cases} END AS bucket")
        .filter("bucket IS NOT NULL")
        .groupBy("span", "bucket")
        .agg(F.min("cents"), F.max("cents"), F.count("*"))
    )
    for index, _, low, high, count in bucket_counts.collect():
        histograms[ranges[index]][_ValueRange(ranges[index].column, low, high)] = count
    return histograms


def _bucket_sql(value_range: _ValueRange) -> str:
    """Build SQL for a bucket index that is non-decreasing in `cents` and null outside the range."""
    if value_range.low is None:
        return f"floor(signum(cents) * log1p(abs(cents)) * {_BUCKETS_PER_LOG_UNIT})"
    width = (value_range.high - value_range.low) // _BUCKETS_PER_PASS + 1
    return f"IF(cents >= {value_range.low} AND cents <= {value_range.high}, (cents - ({value_range.low})) DIV {width}, NULL)"
