"""Every query with a SQL statement of its result matches DuckDB on it."""

import os

import pytest

from churnscope import streaming
from churnscope.plans import calendar, curves, exposure, forecasts, hazards, jobs, measures, profiles, value
from tests.helpers import assert_same_rows, duckdb_over

CASES = {
    "hazard_by_tenure_and_month": (calendar.hazard_by_tenure_and_month, calendar.HAZARD_BY_TENURE_AND_MONTH_SQL),
    "survival_by_rate_plan": (calendar.survival_by_rate_plan, calendar.SURVIVAL_BY_RATE_PLAN_SQL),
    "market_difference_test": (calendar.market_difference_test, calendar.MARKET_DIFFERENCE_TEST_SQL),
    "lost_and_replaced_stops": (calendar.lost_and_replaced_stops, calendar.LOST_AND_REPLACED_STOPS_SQL),
    "delayed_entry_curves": (exposure.delayed_entry_curves, exposure.DELAYED_ENTRY_CURVES_SQL),
    "adjusted_market_curves": (exposure.adjusted_market_curves, exposure.ADJUSTED_MARKET_CURVES_SQL),
    "survival_bands": (exposure.survival_bands, exposure.SURVIVAL_BANDS_SQL),
    "account_churn_order": (exposure.account_churn_order, exposure.ACCOUNT_CHURN_ORDER_SQL),
    "eligible_subscriptions": (curves.eligible_subscriptions, curves.ELIGIBLE_SUBSCRIPTIONS_SQL),
    "tenure_counts": (curves.tenure_counts, curves.TENURE_COUNTS_SQL),
    "tenure_intervals": (curves.tenure_intervals, curves.TENURE_INTERVALS_SQL),
    "population_at_risk": (curves.population_at_risk, curves.POPULATION_AT_RISK_SQL),
    "hazard_curve": (curves.hazard_curve, curves.HAZARD_CURVE_SQL),
    "life_table": (curves.life_table, curves.LIFE_TABLE_SQL),
    "life_table_head": (curves.life_table_head, curves.LIFE_TABLE_HEAD_SQL),
    "stratified_life_table": (curves.stratified_life_table, curves.STRATIFIED_LIFE_TABLE_SQL),
    "curves_by_group": (curves.curves_by_group, curves.CURVES_BY_GROUP_SQL),
    "curves_by_start_year": (curves.curves_by_start_year, curves.CURVES_BY_START_YEAR_SQL),
    "curves_by_channel_group": (curves.curves_by_channel_group, curves.CURVES_BY_CHANNEL_GROUP_SQL),
    "start_month_survival": (curves.start_month_survival, curves.START_MONTH_SURVIVAL_SQL),
    "curves_as_of": (curves.curves_as_of, curves.CURVES_AS_OF_SQL),
    "survival_by_fee_band": (curves.survival_by_fee_band, curves.SURVIVAL_BY_FEE_BAND_SQL),
    "survival_by_account_size": (curves.survival_by_account_size, curves.SURVIVAL_BY_ACCOUNT_SIZE_SQL),
    "stop_type_profile": (profiles.stop_type_profile, profiles.STOP_TYPE_PROFILE_SQL),
    "tenure_profile": (profiles.tenure_profile, profiles.TENURE_PROFILE_SQL),
    "starts_stops_by_year": (profiles.starts_stops_by_year, profiles.STARTS_STOPS_BY_YEAR_SQL),
    "monthly_churn": (profiles.monthly_churn, profiles.MONTHLY_CHURN_SQL),
    "group_summary": (profiles.group_summary, profiles.GROUP_SUMMARY_SQL),
    "mean_stopped_tenure": (profiles.mean_stopped_tenure, profiles.MEAN_STOPPED_TENURE_SQL),
    "stop_reasons_by_market": (profiles.stop_reasons_by_market, profiles.STOP_REASONS_BY_MARKET_SQL),
    "cause_specific_hazards": (profiles.cause_specific_hazards, profiles.CAUSE_SPECIFIC_HAZARDS_SQL),
    "stop_reason_incidence": (profiles.stop_reason_incidence, profiles.STOP_REASON_INCIDENCE_SQL),
    "extract_run_summary": (profiles.extract_run_summary, profiles.EXTRACT_RUN_SUMMARY_SQL),
    "late_stop_corrections": (profiles.late_stop_corrections, profiles.LATE_STOP_CORRECTIONS_SQL),
    "quarantined_rows_summary": (profiles.quarantined_rows_summary, profiles.QUARANTINED_ROWS_SUMMARY_SQL),
    "hazard_at_tenure": (hazards.hazard_at_tenure, hazards.HAZARD_AT_TENURE_SQL),
    "observed_survival": (hazards.observed_survival, hazards.OBSERVED_SURVIVAL_SQL),
    "hazard_on_date": (hazards.hazard_on_date, hazards.HAZARD_ON_DATE_SQL),
    "hazard_trend": (hazards.hazard_trend, hazards.HAZARD_TREND_SQL),
    "hazard_confidence": (hazards.hazard_confidence, hazards.HAZARD_CONFIDENCE_SQL),
    "counts_by_group": (hazards.counts_by_group, hazards.COUNTS_BY_GROUP_SQL),
    "counts_by_start_year": (hazards.counts_by_start_year, hazards.COUNTS_BY_START_YEAR_SQL),
    "counts_by_lookback": (hazards.counts_by_lookback, hazards.COUNTS_BY_LOOKBACK_SQL),
    "counts_as_of": (hazards.counts_as_of, hazards.COUNTS_AS_OF_SQL),
    "counts_as_of_many": (hazards.counts_as_of_many, hazards.COUNTS_AS_OF_MANY_SQL),
    "conditional_survival": (measures.conditional_survival, measures.CONDITIONAL_SURVIVAL_SQL),
    "conditional_curve": (measures.conditional_curve, measures.CONDITIONAL_CURVE_SQL),
    "expected_remaining_days": (measures.expected_remaining_days, measures.EXPECTED_REMAINING_DAYS_SQL),
    "survival_at_milestones": (measures.survival_at_milestones, measures.SURVIVAL_AT_MILESTONES_SQL),
    "median_tenure": (measures.median_tenure, measures.MEDIAN_TENURE_SQL),
    "truncated_mean_tenure": (measures.truncated_mean_tenure, measures.TRUNCATED_MEAN_TENURE_SQL),
    "survival_ratio": (measures.survival_ratio, measures.SURVIVAL_RATIO_SQL),
    "fee_summary": (value.fee_summary, value.FEE_SUMMARY_SQL),
    "revenue_rates": (value.revenue_rates, value.REVENUE_RATES_SQL),
    "new_customer_revenue": (value.new_customer_revenue, value.NEW_CUSTOMER_REVENUE_SQL),
    "cohort_revenue": (value.cohort_revenue, value.COHORT_REVENUE_SQL),
    "customer_base_revenue": (value.customer_base_revenue, value.CUSTOMER_BASE_REVENUE_SQL),
    "retention_report": (value.retention_report, value.RETENTION_REPORT_SQL),
    "ingest_subscription_extract": (jobs.ingest_subscription_extract, jobs.INGEST_SUBSCRIPTION_EXTRACT_SQL),
    "survival_table_job": (jobs.survival_table_job, jobs.SURVIVAL_TABLE_JOB_SQL),
    "stratified_survival_table_job": (jobs.stratified_survival_table_job, jobs.STRATIFIED_SURVIVAL_TABLE_JOB_SQL),
    "revenue_rate_table_job": (jobs.revenue_rate_table_job, jobs.REVENUE_RATE_TABLE_JOB_SQL),
    "first_year_revenue_job": (jobs.first_year_revenue_job, jobs.FIRST_YEAR_REVENUE_JOB_SQL),
    "base_forecast_job": (jobs.base_forecast_job, jobs.BASE_FORECAST_JOB_SQL),
    "as_of_cube_job": (jobs.as_of_cube_job, jobs.AS_OF_CUBE_JOB_SQL),
    "subscription_history_job": (forecasts.subscription_history_job, forecasts.SUBSCRIPTION_HISTORY_JOB_SQL),
    "billed_revenue_rates_job": (forecasts.billed_revenue_rates_job, forecasts.BILLED_REVENUE_RATES_JOB_SQL),
    "billed_value_job": (forecasts.billed_value_job, forecasts.BILLED_VALUE_JOB_SQL),
    "base_plan_job": (forecasts.base_plan_job, forecasts.BASE_PLAN_JOB_SQL),
    "forecast_backtest_job": (forecasts.forecast_backtest_job, forecasts.FORECAST_BACKTEST_JOB_SQL),
    "active_subscription_value_job": (forecasts.active_subscription_value_job, forecasts.ACTIVE_SUBSCRIPTION_VALUE_JOB_SQL),
}

SLOW = {
    "withdraw_extract_run_job": (jobs.withdraw_extract_run_job, jobs.WITHDRAW_EXTRACT_RUN_JOB_SQL),
    "merge_subscription_extracts": (jobs.merge_subscription_extracts, jobs.MERGE_SUBSCRIPTION_EXTRACTS_SQL),
    "streaming_daily_stops": (streaming.streaming_daily_stops, streaming.STREAMING_DAILY_STOPS_SQL),
    "streaming_active_base": (streaming.streaming_active_base, streaming.STREAMING_ACTIVE_BASE_SQL),
    "streaming_life_table": (streaming.streaming_life_table, streaming.STREAMING_LIFE_TABLE_SQL),
}

# The small scale and the copy full of nulls, repeats and repeated keys.
FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, test_data_dir, folder, name):
    data_dir = os.path.join(test_data_dir, folder)
    plan, sql = CASES[name]
    actual = plan(spark, data_dir).toPandas()
    expected = duckdb_over(data_dir).execute(sql).df()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(SLOW))
def test_slow_queries_match_sql(spark, test_data_dir, name):
    data_dir = os.path.join(test_data_dir, "sf0.001")
    plan, sql = SLOW[name]
    actual = plan(spark, data_dir).toPandas()
    expected = duckdb_over(data_dir).execute(sql).df()
    assert_same_rows(actual, expected)
