"""Each query against the DuckDB statement that states its result."""

import pytest

from tillroll import jobs
from tillroll.operators import lines
from tillroll.plans import accounts, gaps, history, landing, operations, refresh, reports, sales, summaries, text_reports
from tillroll.sources import adapt

from .conftest import duck, normalise

CASES = {
    "customers_in_age_range": reports.CUSTOMERS_IN_AGE_RANGE_SQL,
    "customer_totals": reports.CUSTOMER_TOTALS_SQL,
    "customer_profile": reports.CUSTOMER_PROFILE_SQL,
    "country_stats": reports.COUNTRY_STATS_SQL,
    "age_gender_stats": reports.AGE_GENDER_STATS_SQL,
    "least_active_customer": reports.LEAST_ACTIVE_CUSTOMER_SQL,
    "active_customer_profile": reports.ACTIVE_CUSTOMER_PROFILE_SQL,
    "outlier_countries": reports.OUTLIER_COUNTRIES_SQL,
    "gender_age_stats": reports.GENDER_AGE_STATS_SQL,
    "per_customer_aggregate": summaries.PER_CUSTOMER_AGGREGATE_SQL,
    "transactions_with_customer": summaries.TRANSACTIONS_WITH_CUSTOMER_SQL,
    "tagged_union_by_customer": summaries.TAGGED_UNION_BY_CUSTOMER_SQL,
    "customers_by_activity": summaries.CUSTOMERS_BY_ACTIVITY_SQL,
    "inactive_customers": summaries.INACTIVE_CUSTOMERS_SQL,
    "orphan_transactions": summaries.ORPHAN_TRANSACTIONS_SQL,
    "top_spending_customers": summaries.TOP_SPENDING_CUSTOMERS_SQL,
    "country_customer_counts": summaries.COUNTRY_CUSTOMER_COUNTS_SQL,
    "country_spend_summary": summaries.COUNTRY_SPEND_SUMMARY_SQL,
    "customer_spend_profile": summaries.CUSTOMER_SPEND_PROFILE_SQL,
    "trans_log_quality_report": summaries.TRANS_LOG_QUALITY_REPORT_SQL,
    "customer_age_bands": summaries.CUSTOMER_AGE_BANDS_SQL,
    "age_gender_customer_counts": summaries.AGE_GENDER_CUSTOMER_COUNTS_SQL,
    "duplicate_customer_names": summaries.DUPLICATE_CUSTOMER_NAMES_SQL,
    "customers_quality_report": summaries.CUSTOMERS_QUALITY_REPORT_SQL,
    "items_distribution": summaries.ITEMS_DISTRIBUTION_SQL,
    "heavy_customers": summaries.HEAVY_CUSTOMERS_SQL,
    "dedup_transactions": summaries.DEDUP_TRANSACTIONS_SQL,
    "dedup_customers": summaries.DEDUP_CUSTOMERS_SQL,
    "parse_customer_lines": lines.PARSE_CUSTOMER_LINES_SQL,
    "parse_trans_lines": lines.PARSE_TRANS_LINES_SQL,
    "quarantine_customer_lines": lines.QUARANTINE_CUSTOMER_LINES_SQL,
    "quarantine_trans_lines": lines.QUARANTINE_TRANS_LINES_SQL,
    "line_fields": lines.LINE_FIELDS_SQL,
    "ingest_trans_lines": landing.INGEST_TRANS_LINES_SQL,
    "upsert_customer_register": landing.UPSERT_CUSTOMER_REGISTER_SQL,
    "late_trans_lines": landing.LATE_TRANS_LINES_SQL,
    "merge_new_transactions_into_totals": landing.MERGE_NEW_TRANSACTIONS_INTO_TOTALS_SQL,
    "stream_dedup_transactions": summaries.DEDUP_TRANSACTIONS_SQL,
    "stream_customer_totals": summaries.PER_CUSTOMER_AGGREGATE_SQL,
    "stream_country_stats": reports.COUNTRY_STATS_SQL,
    "stream_age_gender_stats": reports.AGE_GENDER_STATS_SQL,
    "stream_ingest_trans_lines": landing.INGEST_TRANS_LINES_SQL,
    "daily_landing_summary": landing.DAILY_LANDING_SUMMARY_SQL,
    "names_in_age_range_report": text_reports.NAMES_IN_AGE_RANGE_REPORT_SQL,
    "customer_totals_report": text_reports.CUSTOMER_TOTALS_REPORT_SQL,
    "customer_profile_report": text_reports.CUSTOMER_PROFILE_REPORT_SQL,
    "country_stats_report": text_reports.COUNTRY_STATS_REPORT_SQL,
    "age_gender_report": text_reports.AGE_GENDER_REPORT_SQL,
    "least_active_report": text_reports.LEAST_ACTIVE_REPORT_SQL,
    "active_profile_report": text_reports.ACTIVE_PROFILE_REPORT_SQL,
    "outlier_countries_report": text_reports.OUTLIER_COUNTRIES_REPORT_SQL,
    "gender_age_report": text_reports.GENDER_AGE_REPORT_SQL,
    "adapt_customers": adapt.ADAPT_CUSTOMERS_SQL,
    "adapt_transactions": adapt.ADAPT_TRANSACTIONS_SQL,
    "register_changes": landing.REGISTER_CHANGES_SQL,
    "current_customer_totals": landing.CURRENT_CUSTOMER_TOTALS_SQL,
    "customer_recency": landing.CUSTOMER_RECENCY_SQL,
    "stream_late_trans_lines": landing.LATE_TRANS_LINES_SQL,
    "compact_stream_table": summaries.PER_CUSTOMER_AGGREGATE_SQL,
    "customer_statements": accounts.CUSTOMER_STATEMENTS_SQL,
    "unusual_transactions": accounts.UNUSUAL_TRANSACTIONS_SQL,
    "newcomer_retention": accounts.NEWCOMER_RETENTION_SQL,
    "register_history": history.REGISTER_HISTORY_SQL,
    "transactions_as_of_landing": history.TRANSACTIONS_AS_OF_LANDING_SQL,
    "missing_transactions": gaps.MISSING_TRANSACTIONS_SQL,
    "daily_country_sales": sales.DAILY_COUNTRY_SALES_SQL,
    "refresh_all_reports": refresh.REFRESH_ALL_REPORTS_SQL,
    "project_columns": operations.PROJECT_COLUMNS_SQL,
    "filter_range": operations.FILTER_RANGE_SQL,
    "filter_having": operations.FILTER_HAVING_SQL,
    "order_by_text_key": operations.ORDER_BY_TEXT_KEY_SQL,
    "concat_fields": operations.CONCAT_FIELDS_SQL,
    "project_rename": operations.PROJECT_RENAME_SQL,
    "group_by_key": operations.GROUP_BY_KEY_SQL,
    "agg_count": operations.AGG_COUNT_SQL,
    "agg_sum": operations.AGG_SUM_SQL,
    "agg_min": operations.AGG_MIN_SQL,
    "agg_max": operations.AGG_MAX_SQL,
    "agg_avg": operations.AGG_AVG_SQL,
    "order_by": operations.ORDER_BY_SQL,
    "bottom_k": operations.BOTTOM_K_SQL,
    "format_money": operations.FORMAT_MONEY_SQL,
    "join_inner": operations.JOIN_INNER_SQL,
    "join_full_outer": operations.JOIN_FULL_OUTER_SQL,
    "join_left_outer": operations.JOIN_LEFT_OUTER_SQL,
    "join_broadcast": operations.JOIN_BROADCAST_SQL,
    "join_broadcast_left": operations.JOIN_BROADCAST_LEFT_SQL,
    "group_by_composite": operations.GROUP_BY_COMPOSITE_SQL,
    "agg_count_distinct": operations.AGG_COUNT_DISTINCT_SQL,
    "agg_carry_attribute": operations.AGG_CARRY_ATTRIBUTE_SQL,
    "split_field": operations.SPLIT_FIELD_SQL,
    "parse_number": operations.PARSE_NUMBER_SQL,
    "scan_customers": operations.SCAN_CUSTOMERS_SQL,
    "scan_transactions": operations.SCAN_TRANSACTIONS_SQL,
    "scan_lines": operations.CONCAT_FIELDS_SQL,
    "write_report": text_reports.CUSTOMER_TOTALS_REPORT_SQL,
    "write_delimited": operations.CONCAT_FIELDS_SQL,
    "write_tuple_keyed": text_reports.ACTIVE_PROFILE_REPORT_SQL,
    "write_overwrite": text_reports.COUNTRY_STATS_REPORT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, name):
    result = getattr(jobs, name)(spark, data_dir)
    expected = duck(data_dir).execute(CASES[name]).fetchall()
    assert normalise(result.collect()) == normalise(expected)
