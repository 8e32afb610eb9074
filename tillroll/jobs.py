"""Named jobs over a data folder.

Each function takes a session and a folder holding ``<table>.parquet`` files
and returns the job's result as a DataFrame for the caller to collect or
write. Most are lazy plans; jobs that checkpoint ordered data, run a stream
to the end, write and read back text, or size a broadcast do that work
before returning. The command-line entry (``python -m tillroll``) runs the
same plans on given input paths and writes their reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import cli
from tillroll.operators import activity, dedup, lines
from tillroll.plans import (
    accounts,
    estimates,
    gaps,
    history,
    landing,
    models,
    operations,
    prospects,
    refresh,
    release,
    reports,
    sales,
    signups,
    summaries,
    text_reports,
)
from tillroll.session import fresh_work_dir
from tillroll.sinks.text import delimited_lines, write_lines, write_table
from tillroll.sources import adapt
from tillroll.sources import text as text_sources
from tillroll.sources.tables import (
    read_bench_customer,
    read_bench_orders,
    read_customer_changes,
    read_customer_lines,
    read_customers,
    read_trans_lines,
    read_trans_log,
    table_path,
)
from tillroll.streaming import jobs as streams
from tillroll.streaming.tables import whole_table


def customers_in_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customers_in_age_range(read_customers(spark, data_dir))


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_totals(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_profile(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_stats(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def age_gender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.age_gender_stats(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def least_active_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.least_active_customer(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def active_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.active_customer_profile(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def outlier_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.outlier_countries(read_customers(spark, data_dir))


def gender_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.gender_age_stats(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def transactions_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.transactions_with_customer(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def tagged_union_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.tagged_union_by_customer(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def customers_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.customers_by_activity(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.inactive_customers(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.orphan_transactions(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def top_spending_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_spending_customers(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def country_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.country_customer_counts(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def country_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.country_spend_summary(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def customer_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.customer_spend_profile(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def trans_log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.trans_log_quality_report(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def customer_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.customer_age_bands(read_customers(spark, data_dir))


def age_gender_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.age_gender_customer_counts(read_customers(spark, data_dir))


def duplicate_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.duplicate_customer_names(read_customers(spark, data_dir))


def customers_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.customers_quality_report(read_customers(spark, data_dir))


def items_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.items_distribution(read_trans_log(spark, data_dir))


def heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.heavy_customers(read_trans_log(spark, data_dir))


def per_customer_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.per_customer_aggregate(read_trans_log(spark, data_dir))


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.dedup_transactions(read_trans_log(spark, data_dir))


def dedup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.dedup_customers(read_customers(spark, data_dir))


def customer_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_reports.customer_totals_report(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def customer_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_reports.customer_profile_report(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def country_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_reports.country_stats_report(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def age_gender_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_reports.age_gender_report(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def least_active_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_reports.least_active_report(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def active_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_reports.active_profile_report(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def gender_age_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_reports.gender_age_report(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def names_in_age_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_reports.names_in_age_range_report(read_customers(spark, data_dir))


def outlier_countries_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_reports.outlier_countries_report(read_customers(spark, data_dir))


def parse_customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.parse_customer_lines(read_customer_lines(spark, data_dir))


def parse_trans_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.parse_trans_lines(read_trans_lines(spark, data_dir))


def quarantine_customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.quarantine_customer_lines(read_customer_lines(spark, data_dir))


def quarantine_trans_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.quarantine_trans_lines(read_trans_lines(spark, data_dir))


def line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.line_fields(read_trans_lines(spark, data_dir))


def ingest_trans_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.ingest_trans_lines(read_trans_lines(spark, data_dir))


def upsert_customer_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.upsert_customer_register(read_customers(spark, data_dir), read_customer_lines(spark, data_dir))


def late_trans_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.late_trans_lines(read_trans_lines(spark, data_dir))


def merge_new_transactions_into_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.merge_new_transactions_into_totals(read_trans_log(spark, data_dir), read_trans_lines(spark, data_dir))


def approx_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_country_stats(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_amount_quantiles(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def sampled_age_gender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.sampled_age_gender_stats(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_heavy_customers(read_trans_log(spark, data_dir))


def customer_spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.customer_spend_segments(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def salary_from_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.salary_from_spend_model(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


# Streaming jobs: run the stream over the folder's table to the end, in a fresh
# work folder under the shared checkpoint folder, and read the final result.


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    work = fresh_work_dir(spark, name)
    return f"{work}/out", f"{work}/checkpoint"


def stream_dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = _stream_dirs(spark, "stream_dedup_transactions")
    streams.run_dedup_transactions(spark, whole_table(table_path(data_dir, "trans_log")), out, checkpoint).awaitTermination()
    return streams.read_dedup_transactions(spark, out)


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = _stream_dirs(spark, "stream_customer_totals")
    streams.run_customer_totals(spark, whole_table(table_path(data_dir, "trans_log")), out, checkpoint).awaitTermination()
    return streams.read_customer_totals(spark, out)


def stream_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = _stream_dirs(spark, "stream_country_stats")
    streams.run_country_stats(spark, whole_table(table_path(data_dir, "trans_log")), out, checkpoint).awaitTermination()
    return streams.read_country_stats(spark, out, read_customers(spark, data_dir))


def stream_age_gender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = _stream_dirs(spark, "stream_age_gender_stats")
    streams.run_age_gender_stats(spark, whole_table(table_path(data_dir, "trans_log")), out, checkpoint).awaitTermination()
    return streams.read_age_gender_stats(spark, out, read_customers(spark, data_dir))


def stream_ingest_trans_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = _stream_dirs(spark, "stream_ingest_trans_lines")
    streams.run_ingest_trans_lines(
        spark, whole_table(table_path(data_dir, "trans_lines")), f"{out}/log", f"{out}/quarantine", checkpoint
    ).awaitTermination()
    return streams.read_ingested(spark, f"{out}/log")


def stream_late_trans_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = _stream_dirs(spark, "stream_late_trans_lines")
    streams.run_late_trans_lines(spark, whole_table(table_path(data_dir, "trans_lines")), out, checkpoint).awaitTermination()
    return streams.read_late_trans_lines(spark, out)


def compact_stream_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running customer totals as a reader of the folded table gets them: the log lands as several files, streams
    in one batch for each, and the table is folded every second batch."""
    landing_dir = fresh_work_dir(spark, "trans_log_landing")
    read_trans_log(spark, data_dir).repartition(6).write.parquet(landing_dir)
    out, checkpoint = _stream_dirs(spark, "compact_stream_table")
    streams.run_customer_totals(
        spark, landing_dir, out, checkpoint, max_files_per_trigger=1, fold_every=2
    ).awaitTermination()
    return streams.read_customer_totals(spark, out)


def daily_landing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    out, checkpoint = _stream_dirs(spark, "daily_landing_summary")
    streams.run_land_trans_lines(spark, whole_table(table_path(data_dir, "trans_lines")), out, checkpoint).awaitTermination()
    return streams.read_daily_landing_summary(spark, out)


def run_named_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The command-line path end to end: the customer totals report written to a
    fresh folder from the folder's tables, read back as lines."""
    out = fresh_work_dir(spark, "run_named_query")
    paths = {"customers": table_path(data_dir, "customers"), "transactions": table_path(data_dir, "trans_log")}
    cli.run_job(spark, "customer_totals_report", paths, out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def adapt_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return adapt.adapt_customers(read_bench_customer(spark, data_dir))


def adapt_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return adapt.adapt_transactions(read_bench_orders(spark, data_dir))


# Single operations of the reports, each over the folder's tables.


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.project_columns(read_customers(spark, data_dir))


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.filter_range(read_customers(spark, data_dir))


def filter_having(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.filter_having(read_customers(spark, data_dir))


def order_by_text_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.order_by_text_key(read_customers(spark, data_dir))


def concat_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.concat_fields(read_customers(spark, data_dir))


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.project_rename(read_trans_log(spark, data_dir))


def group_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.group_by_key(read_trans_log(spark, data_dir))


def agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.agg_count(read_trans_log(spark, data_dir))


def agg_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.agg_sum(read_trans_log(spark, data_dir))


def agg_min(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.agg_min(read_trans_log(spark, data_dir))


def agg_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.agg_max(read_trans_log(spark, data_dir))


def agg_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.agg_avg(read_trans_log(spark, data_dir))


def order_by(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.order_by(read_trans_log(spark, data_dir))


def bottom_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.bottom_k(read_trans_log(spark, data_dir))


def format_money(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.format_money(read_trans_log(spark, data_dir))


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.join_inner(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def join_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.join_full_outer(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def join_left_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.join_left_outer(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def join_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.join_broadcast(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def join_broadcast_left(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.join_broadcast_left(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def group_by_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.group_by_composite(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def agg_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.agg_count_distinct(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def agg_carry_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.agg_carry_attribute(read_customers(spark, data_dir), read_trans_log(spark, data_dir))


def split_field(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.split_field(read_trans_lines(spark, data_dir))


def parse_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.parse_number(read_trans_lines(spark, data_dir))


# Text sources and sinks as round trips: write the folder's data in the shipped
# text layout to a fresh folder under the checkpoint root and read it back.


def scan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register written as headerless comma-delimited text and read back typed."""
    folder = fresh_work_dir(spark, "scan_customers")
    customers = read_customers(spark, data_dir)
    write_lines(delimited_lines(customers, customers.columns), folder)
    return text_sources.scan_customers(spark, folder)


def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log written as headerless comma-delimited text and read back typed."""
    folder = fresh_work_dir(spark, "scan_transactions")
    trans = read_trans_log(spark, data_dir)
    write_lines(delimited_lines(trans, trans.columns), folder)
    return text_sources.scan_transactions(spark, folder)


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register written as text and read back as untyped lines."""
    folder = fresh_work_dir(spark, "scan_lines")
    write_lines(operations.concat_fields(read_customers(spark, data_dir)), folder)
    return text_sources.scan_lines(spark, folder).withColumnRenamed("value", "line")


def _written(spark: SparkSession, lines: DataFrame, name: str, overwrite_twice: bool = False) -> DataFrame:
    folder = fresh_work_dir(spark, name)
    write_lines(lines, folder)
    if overwrite_twice:
        write_lines(lines, folder, overwrite=True)
    return spark.read.text(folder).withColumnRenamed("value", "line")


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tab-keyed customer totals report written to a folder and read back."""
    return _written(spark, customer_totals_report(spark, data_dir), "write_report")


def write_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register as comma-delimited lines written to a folder and read back."""
    return _written(spark, operations.concat_fields(read_customers(spark, data_dir)), "write_delimited")


def write_tuple_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuple-keyed active profile lines written to a folder and read back."""
    return _written(spark, active_profile_report(spark, data_dir), "write_tuple_keyed")


def write_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country report written, then written again over itself, and read back."""
    return _written(spark, country_stats_report(spark, data_dir), "write_overwrite", overwrite_twice=True)


def register_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.register_changes(read_customers(spark, data_dir), read_customer_lines(spark, data_dir))


def current_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.current_customer_totals(
        read_customers(spark, data_dir),
        read_trans_log(spark, data_dir),
        read_customer_lines(spark, data_dir),
        read_trans_lines(spark, data_dir),
    )


def customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.customer_recency(read_trans_lines(spark, data_dir))


def customer_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.customer_statements(read_trans_log(spark, data_dir))


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.unusual_transactions(read_trans_log(spark, data_dir))


def newcomer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.newcomer_retention(read_trans_log(spark, data_dir), read_trans_lines(spark, data_dir))


def _customer_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return read_customers(spark, data_dir), read_customer_lines(spark, data_dir), read_customer_changes(spark, data_dir)


def register_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.register_history(*_customer_tables(spark, data_dir))


def transactions_as_of_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.transactions_as_of_landing(read_trans_lines(spark, data_dir), *_customer_tables(spark, data_dir))


def link_repeated_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return signups.link_repeated_signups(history.current_customers(*_customer_tables(spark, data_dir)))


def missing_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaps.missing_transactions(read_trans_log(spark, data_dir), read_trans_lines(spark, data_dir))


def daily_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_country_sales(transactions_as_of_landing(spark, data_dir))


def refresh_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine reports as readers find them after a refresh from the folder's tables and feeds."""
    home = fresh_work_dir(spark, "refresh_all_reports")
    customers, customer_lines, customer_changes = _customer_tables(spark, data_dir)
    refresh.refresh_all_reports(
        home, customers, read_trans_log(spark, data_dir), customer_lines, customer_changes, read_trans_lines(spark, data_dir)
    )
    return refresh.refreshed_reports(spark, home)


def next_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_work_dir(spark, "next_purchase_scores")
    return prospects.next_purchase_scores(read_trans_log(spark, data_dir), read_trans_lines(spark, data_dir), out)


def anonymous_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The released table, written once and read back."""
    out = fresh_work_dir(spark, "anonymous_transactions")
    write_table(release.anonymous_transactions(read_customers(spark, data_dir), read_trans_log(spark, data_dir)), out)
    return spark.read.parquet(out)
