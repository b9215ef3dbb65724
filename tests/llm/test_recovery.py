"""Tests that corpus jobs return the same rows when Spark recomputes lost shuffle output."""

import pytest

from milepost.llm import queries
from tests.comparing import assert_same_rows, collect_tuples
from tests.losses import losing_shuffle_output

SHUFFLING_JOBS = [
    queries.repeated_substrings,
    queries.repeated_lines,
    queries.near_duplicate_groups,
    queries.quality_scores,
    queries.quality_verdicts,
    queries.predicted_languages,
    queries.pseudonymised_texts,
    queries.benchmark_overlap,
]


def collect_flat_rows(df) -> list[tuple]:
    return [
        tuple(repr(value) if isinstance(value, list) else value for value in row)
        for row in collect_tuples(df)
    ]


@pytest.mark.parametrize("job", SHUFFLING_JOBS)
def test_results_are_unchanged_after_shuffle_output_loss(spark, given_data, job):
    baseline_rows = collect_flat_rows(job(spark, given_data))
    with losing_shuffle_output(spark) as affected_job_ids:
        recovered_rows = collect_flat_rows(job(spark, given_data))
    assert affected_job_ids and baseline_rows
    assert_same_rows(recovered_rows, baseline_rows)
