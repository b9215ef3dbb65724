"""Tests comparing exact quantiles with sorted lists, and approximate results with exact ones."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from decimal import Decimal
from fractions import Fraction

import pytest

from milepost.operators.quantiles import exact_median, exact_quantiles
from milepost.plans.customers.preparation_sql import VALID_CUSTOMERS
from milepost.plans.customers.segmentation import (
    SEGMENTS,
    approx_customer_quantiles,
    approx_financial_segments,
)
from milepost.plans.roads.accidents import (
    approx_distinct_counts,
    estimate_distinct_counts,
)
from milepost.plans.roads.accidents_sql import EXACT_DISTINCT_COUNTS
from tests.comparing import assert_same_rows, create_dataframe, run_sql, collect_tuples

ALL_DATA = pytest.mark.parametrize(
    "data", ["larger_data", "awkward_data", "empty_data"]
)


def assert_approx_quantile(value, sorted_values: list, probability: float) -> None:
    if not sorted_values:
        assert value is None
        return
    assert value in sorted_values
    assert bisect_left(sorted_values, value) <= (probability + 0.005) * len(
        sorted_values
    )
    assert bisect_right(sorted_values, value) >= (probability - 0.005) * len(
        sorted_values
    )


@pytest.mark.parametrize("count", [1, 2, 3, 3000])
def test_exact_quantiles_match_sorted_list(spark, count):
    rng = random.Random(count)
    base_cents = [0, 150_000, -(10**9), 10**16 - 10**7]
    cents = [
        rng.choice(base_cents) + rng.choice([0, rng.randrange(10**7)])
        for _ in range(count)
    ]
    rows = [
        (Decimal(amount).scaleb(-2), rng.randrange(-(2**31), 2**31), None)
        for amount in cents
    ]
    df = create_dataframe(
        spark,
        [*rows, (None, None, None)],
        "amount decimal(16,2), whole int, nothing int",
    )
    probabilities = [
        Fraction(1, 100),
        Fraction(1, 3),
        Fraction(1, 2),
        Fraction(2, 3),
        Fraction(9, 10),
        Fraction(1),
    ]
    actual = exact_quantiles(df, dict.fromkeys(df.columns, probabilities))
    for name, values in zip(
        ["amount", "whole"], map(sorted, zip(*(row[:2] for row in rows)))
    ):
        assert actual[name] == [
            values[math.ceil(probability * count) - 1] for probability in probabilities
        ]
        assert exact_median(df, name) == statistics.median(values)
    assert (
        actual["nothing"] == [None] * len(probabilities)
        and exact_median(df, "nothing") is None
    )


@ALL_DATA
def test_approx_quantiles_are_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    valid_rows = run_sql(VALID_CUSTOMERS, data_dir).to_pylist()
    estimates = collect_tuples(approx_customer_quantiles(spark, data_dir))
    assert (
        len({row[:3] for row in estimates})
        == len(estimates)
        == 40 * len({row["tipo_conta"] for row in valid_rows})
    )
    for account_type, name, percentile, count, value in estimates:
        values = sorted(
            row[name]
            for row in valid_rows
            if row["tipo_conta"] == account_type and row[name] is not None
        )
        assert count == len(values)
        assert_approx_quantile(value, values, percentile / 100)


@ALL_DATA
def test_approx_segments_use_cutoffs_near_tertiles(spark, request, data):
    data_dir = request.getfixturevalue(data)
    valid_rows = collect_tuples(
        run_sql(VALID_CUSTOMERS, data_dir).select(["cliente_id", "renda_mensal"])
    )
    segmented_rows = collect_tuples(approx_financial_segments(spark, data_dir))
    assert_same_rows([row[:2] for row in segmented_rows], valid_rows)
    incomes = sorted(income for _, income in valid_rows if income is not None)
    distinct_cutoffs = {row[3:] for row in segmented_rows}
    assert len(distinct_cutoffs) <= 1
    for lower, upper in distinct_cutoffs:
        assert_approx_quantile(lower, incomes, 1 / 3)
        assert_approx_quantile(upper, incomes, 2 / 3)
    for _, income, segment, *cutoffs in segmented_rows:
        assert segment == (
            None if income is None else SEGMENTS[bisect_left(cutoffs, income)]
        )


@ALL_DATA
def test_distinct_counts_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = {
        row[:3]: row[3:]
        for row in collect_tuples(run_sql(EXACT_DISTINCT_COUNTS, data_dir))
    }
    estimated = collect_tuples(approx_distinct_counts(spark, data_dir))
    assert_same_rows([row[:3] for row in estimated], exact)
    for row in estimated:
        for estimate, count in zip(row[3:], exact[row[:3]]):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_distinct_counts_ignore_row_order_and_duplicates(spark):
    df = spark.range(120_000, numPartitions=1).selectExpr(
        "string(floor(log(3, id + 1))) AS uf",
        *(
            f"string(id) AS {name}"
            for name in ("id", "id_veiculo", "latitude", "longitude")
        ),
    )
    baseline = collect_tuples(estimate_distinct_counts(df))
    assert all(
        abs(estimate - row[2]) <= 0.05 * row[2]
        for row in baseline
        for estimate in row[3:]
    )
    expected = [
        (is_total, uf, 2 * count, *estimates)
        for is_total, uf, count, *estimates in baseline
    ]
    assert_same_rows(
        collect_tuples(estimate_distinct_counts(df.union(df).repartition(7))), expected
    )
