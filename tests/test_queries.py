"""Compare each exact-result query with its reference SQL on provided, edge-case and empty datasets."""

from functools import partial

import pytest

from milepost.catalog import get_named_queries
from milepost.plans.customers import (
    analysis_sql,
    engagement_sql,
    preparation_sql,
    satisfaction_sql,
    segmentation_sql,
)
from milepost.plans.roads import (
    accidents_sql,
    cleaning_sql,
    coverage_sql,
    deliveries_sql,
    matching_sql,
    proximity_sql,
    publishing_sql,
    quality_sql,
    warehouse_sql,
)
from milepost.session import run_concurrently
from milepost.streaming import results_sql
from tests.comparing import assert_matches_sql
from tests.plans import assert_plans_scale, executed_plans

EXPECTED_SQL = {
    "accident_road_enrichment": publishing_sql.ENRICHED_ACCIDENT_FILES,
    "enrichment_run_report": publishing_sql.RUN_COUNTS,
    "prepare_accident_folder": publishing_sql.PREPARED_ACCIDENT_FILES,
    "prepare_survey_folder": publishing_sql.PREPARED_SURVEY_FILES,
    "survey_csv_export": publishing_sql.EXPORTED_SURVEYS,
    "accident_folder_scan": deliveries_sql.SCANNED_ACCIDENT_FILES,
    "survey_folder_scan": deliveries_sql.SCANNED_SURVEY_FILES,
    "ingest_file_report": deliveries_sql.FILE_STATUSES,
    "ingest_counts": deliveries_sql.FILE_TOTALS,
    "header_name_map": deliveries_sql.HEADER_NAMES,
    "schema_report": deliveries_sql.SCHEMA_COVERAGE,
    "column_type_inference": deliveries_sql.FILE_COLUMN_TYPES,
    "preview_join_keys": deliveries_sql.JOIN_KEY_PREVIEW,
    "project_accidents": cleaning_sql.PROJECTED_ACCIDENTS,
    "project_roads": cleaning_sql.PROJECTED_SURVEYS,
    "drop_empty_rows": cleaning_sql.NON_BLANK_SURVEYS,
    "drop_duplicate_rows": cleaning_sql.DISTINCT_SURVEYS,
    "clean_accident_rows": cleaning_sql.CLEANED_ACCIDENTS,
    "clean_survey_rows": cleaning_sql.CLEANED_SURVEYS,
    "cleaning_counts": cleaning_sql.CLEANING_COUNTS,
    "standardize_join_keys": cleaning_sql.RAW_AND_PARSED_KEYS,
    "coerce_join_keys": cleaning_sql.COERCED_SURVEY_KEYS,
    "parse_mixed_date_layouts": cleaning_sql.DATE_FORMAT_VARIANTS,
    "geo_date_left_join": matching_sql.ENRICHED_ACCIDENTS,
    "geo_date_join_known_keys": matching_sql.ENRICHED_ON_COMPLETE_KEYS,
    "join_match_rate": matching_sql.MATCH_RATE,
    "match_rate_by_state_month": matching_sql.MATCH_RATE_BY_STATE_MONTH,
    "match_rate_by_precision": matching_sql.MATCH_RATE_BY_PRECISION,
    "unmatched_accident_reasons": matching_sql.UNMATCHED_ACCIDENTS,
    "unmatched_surveys": matching_sql.UNMATCHED_SURVEYS,
    "join_fanout_keys": matching_sql.FANOUT_KEYS,
    "key_parse_failures": quality_sql.KEY_FAILURES,
    "column_profile": quality_sql.COLUMN_PROFILES,
    "repair_cell_encoding": quality_sql.ENCODING_REPAIRS,
    "cross_file_survey_copies": quality_sql.CROSS_FILE_DUPLICATES,
    "conflicting_accident_records": quality_sql.CONFLICTING_ACCIDENTS,
    "accident_summary": accidents_sql.ACCIDENT_SUMMARIES,
    "severity_by_road_condition": accidents_sql.SEVERITY_BY_CONDITION,
    "accident_totals_by_highway": accidents_sql.TOTALS_BY_HIGHWAY,
    "top_accident_places": accidents_sql.TOP_PLACES,
    "frequent_accident_places": accidents_sql.FREQUENT_PLACES,
    "latest_segment_survey": proximity_sql.LATEST_SEGMENT_SURVEYS,
    "nearest_surveyed_place": proximity_sql.NEAREST_SURVEYED_PLACES,
    "accident_black_spots": proximity_sql.BLACK_SPOTS,
    "fatality_by_circumstance": accidents_sql.FATALITY_BY_CIRCUMSTANCE,
    "survey_coverage_gaps": coverage_sql.COVERAGE_GAPS,
    "accident_rate_per_km_year": coverage_sql.ACCIDENT_RATES,
    "accident_warehouse_load": warehouse_sql.CURRENT_PEOPLE,
    "load_customers": preparation_sql.EXPORTED_RECORDS,
    "prepare_customer_files": preparation_sql.VALID_EXPORTED_RECORDS,
    "cast_customer_types": preparation_sql.TYPED_CUSTOMERS,
    "standardize_categoricals": preparation_sql.RELABELLED_CUSTOMERS,
    "validate_domains": preparation_sql.VALID_CUSTOMERS,
    "category_spelling_map": preparation_sql.LABEL_MAPPING,
    "customer_violation_counts": preparation_sql.VIOLATION_COUNTS,
    "impute_customer_values": preparation_sql.IMPUTED_CUSTOMERS,
    "age_band_profile": segmentation_sql.AGE_BAND_PROFILE,
    "financial_segment_profile": segmentation_sql.SEGMENT_PROFILE,
    "account_type_profile": segmentation_sql.ACCOUNT_TYPE_PROFILE,
    "satisfaction_analysis": satisfaction_sql.SATISFACTION_BY_GROUP,
    "nps_by_account_type": satisfaction_sql.NPS_BY_ACCOUNT_TYPE,
    "nps_by_app_usage": satisfaction_sql.NPS_BY_APP_USE,
    "satisfaction_by_segment": satisfaction_sql.SATISFACTION_BY_SEGMENT,
    "satisfaction_by_app_usage": satisfaction_sql.SATISFACTION_BY_APP_USE,
    "satisfaction_drivers": satisfaction_sql.RANKED_CORRELATIONS,
    "loyalty_impact": satisfaction_sql.LOYALTY_COMPARISON,
    "digital_engagement_analysis": engagement_sql.ENGAGEMENT_BY_GROUP,
    "app_adoption_by_age": engagement_sql.ADOPTION_BY_AGE,
    "app_adoption_by_account_type": engagement_sql.ADOPTION_BY_ACCOUNT_TYPE,
    "transactions_by_app_usage": engagement_sql.TRANSACTIONS_BY_APP_USE,
    "app_transactions_correlation": engagement_sql.APP_TRANSACTIONS_CORRELATION,
    "migration_candidates": engagement_sql.MIGRATION_CANDIDATES,
    "customer_analysis_run": analysis_sql.HEADLINE_REPORTS,
    "churn_rates": analysis_sql.CHURN_RATES,
    "customer_scorecard": analysis_sql.SCORECARD,
    "stream_survey_folder": publishing_sql.PREPARED_SURVEY_FILES,
    "stream_accident_enrichment": matching_sql.ENRICHED_ACCIDENTS,
    "stream_daily_accident_counts": results_sql.DAILY_COUNTS,
    "stream_accident_survey_matches": results_sql.TIMELY_MATCHES,
    "stream_customer_nps": results_sql.NET_PROMOTER_SCORES,
    "incremental_enrichment_merge": results_sql.ENRICHED_WITH_ARRIVALS,
    "segment_condition_upsert": results_sql.SEGMENT_CONDITIONS,
}
# These queries have no single exact result; their guarantees are tested in their own test modules.
CHECKED_ELSEWHERE = {
    "infer_types_and_nulls",
    "approx_distinct_counts",
    "approx_customer_quantiles",
    "approx_financial_segments",
    "customer_segmentation",
    "cluster_profile",
    "label_customer_export",
    "satisfaction_regression",
    "churn_risk_scores",
    "app_adoption_propensity",
}


def test_all_queries_have_test_coverage():
    assert set(get_named_queries()) == set(EXPECTED_SQL) | CHECKED_ELSEWHERE


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, name, given_data, awkward_data, empty_data):
    def check_query(data_dir: str) -> None:
        assert_matches_sql(
            get_named_queries()[name](spark, data_dir), EXPECTED_SQL[name], data_dir
        )

    with executed_plans(spark) as plans:
        run_concurrently(
            spark,
            *(
                partial(check_query, data_dir)
                for data_dir in (given_data, awkward_data, empty_data)
            )
        )
    assert_plans_scale(plans)
