"""Test that jobs return the same rows when Spark recomputes lost shuffle output."""

import pytest

from milepost.plans.customers.segmentation import customer_segmentation
from milepost.plans.roads.proximity import accident_black_spots
from milepost.plans.roads.publishing import (
    accident_road_enrichment,
    enrichment_run_report,
)
from tests.comparing import assert_same_rows, collect_tuples
from tests.losses import losing_shuffle_output


@pytest.mark.parametrize(
    "job",
    [
        accident_road_enrichment,
        enrichment_run_report,
        accident_black_spots,
        customer_segmentation,
    ],
)
def test_lost_shuffle_output_does_not_change_results(spark, given_data, job):
    expected = collect_tuples(job(spark, given_data))
    with losing_shuffle_output(spark) as injected_failures:
        actual = collect_tuples(job(spark, given_data))
    assert injected_failures and expected
    assert_same_rows(actual, expected)
