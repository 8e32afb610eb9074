"""Table maintenance jobs: outputs, quarantine, strict mode and reruns."""

import os
import tempfile

import pytest

from tillroll.operators.activity import per_customer_aggregate
from tillroll.operators.dedup import dedup_transactions
from tillroll.plans import landing, maintenance
from tillroll.sources.tables import read_customer_lines, read_customers, read_trans_lines, read_trans_log

from .conftest import normalise


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_ingest_appends_once(spark, odd):
    work = tempfile.mkdtemp(prefix="tillroll-ingest-")
    lines = read_trans_lines(spark, odd)
    log = f"{work}/log"
    dedup_transactions(read_trans_log(spark, odd)).write.parquet(log)
    before = spark.read.parquet(log).count()
    added = maintenance.ingest_into_log(spark, lines, log, f"{work}/quarantine")
    assert added == landing.ingest_trans_lines(lines).count()
    assert spark.read.parquet(log).count() == before + added
    assert maintenance.ingest_into_log(spark, lines, log, f"{work}/quarantine") == 0
    assert spark.read.parquet(log).count() == before + added
    assert spark.read.parquet(f"{work}/quarantine").count() == 12


def test_strict_mode_fails_on_bad_lines(spark, odd):
    work = tempfile.mkdtemp(prefix="tillroll-strict-")
    with pytest.raises(maintenance.BadLinesError):
        maintenance.ingest_into_log(spark, read_trans_lines(spark, odd), f"{work}/log", f"{work}/q", strict=True)
    assert spark.read.parquet(f"{work}/q").count() == 12


def test_upsert_register_rerun_is_stable(spark, odd):
    work = tempfile.mkdtemp(prefix="tillroll-upsert-")
    register, feed = read_customers(spark, odd), read_customer_lines(spark, odd)
    maintenance.upsert_register(spark, register, feed, f"{work}/v1", f"{work}/q1")
    merged = spark.read.parquet(f"{work}/v1")
    maintenance.upsert_register(spark, merged, feed, f"{work}/v2", f"{work}/q2")
    assert normalise(spark.read.parquet(f"{work}/v2").collect()) == normalise(merged.collect())
    assert spark.read.parquet(f"{work}/q1").count() == 1  # the header line


def test_merge_totals_matches_full_recount_and_is_stable(spark, odd):
    work = tempfile.mkdtemp(prefix="tillroll-totals-")
    log, lines = read_trans_log(spark, odd), read_trans_lines(spark, odd)
    per_customer_aggregate(log).write.parquet(f"{work}/t0")
    maintenance.merge_totals(spark, maintenance.stored_totals(spark, f"{work}/t0"), log, lines, f"{work}/t1")
    expected = landing.merge_new_transactions_into_totals(log, lines)
    assert normalise(spark.read.parquet(f"{work}/t1").collect()) == normalise(expected.collect())
    # After the new rows are in the log, merging the same lines changes nothing.
    full_log = log.unionByName(landing.ingest_trans_lines(lines))
    maintenance.merge_totals(spark, maintenance.stored_totals(spark, f"{work}/t1"), full_log, lines, f"{work}/t2")
    assert normalise(spark.read.parquet(f"{work}/t2").collect()) == normalise(expected.collect())


def test_merge_totals_in_any_order_with_ingest(spark, odd):
    work = tempfile.mkdtemp(prefix="tillroll-totals-")
    log, lines = read_trans_log(spark, odd), read_trans_lines(spark, odd)
    per_customer_aggregate(log).write.parquet(f"{work}/t0")
    expected = normalise(landing.merge_new_transactions_into_totals(log, lines).collect())
    full_log = log.unionByName(landing.ingest_trans_lines(lines))
    # Merged twice before the lines reach the log, and merged after they have.
    for i, (source, known) in enumerate([("t0", log), ("r0", log), ("t0", full_log)]):
        maintenance.merge_totals(spark, maintenance.stored_totals(spark, f"{work}/{source}"), known, lines, f"{work}/r{i}")
        assert normalise(spark.read.parquet(f"{work}/r{i}").collect()) == expected


def test_quarantine_keeps_the_lines_of_earlier_feeds(spark, odd):
    work = tempfile.mkdtemp(prefix="tillroll-quarantine-")
    lines = read_trans_lines(spark, odd)
    for feed in (lines, lines.where("line_no = 1"), lines):
        maintenance.ingest_into_log(spark, feed, f"{work}/log", f"{work}/quarantine")
        assert spark.read.parquet(f"{work}/quarantine").count() == 12


def test_bucketed_log_skips_the_tid_shuffle(spark, odd):
    import re

    from tillroll.plans import reports

    work = tempfile.mkdtemp(prefix="tillroll-bucketed-")
    maintenance.write_bucketed_log(read_trans_log(spark, odd), "trans_log_by_tid_test", f"{work}/log", 8)
    bucketed = spark.table("trans_log_by_tid_test")
    assert len(bucketed.inputFiles()) <= 8
    df = reports.customer_profile(read_customers(spark, odd), bucketed)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["cid", "cid"]
    plain = reports.customer_profile(read_customers(spark, odd), read_trans_log(spark, odd))
    assert normalise(df.collect()) == normalise(plain.collect())


def test_command_line_commands(spark, odd):
    from tillroll import cli

    work = tempfile.mkdtemp(prefix="tillroll-cli-")
    cli.main(["dedup", "--table", "transactions", "--path", f"{odd}/trans_log.parquet", "--out", f"{work}/log"])
    cli.main(["ingest", "--trans-lines", f"{odd}/trans_lines.parquet", "--log", f"{work}/log", "--quarantine", f"{work}/q"])
    cli.main(["ingest", "--trans-lines", f"{odd}/trans_lines.parquet", "--log", f"{work}/log", "--quarantine", f"{work}/q"])
    logged = spark.read.parquet(f"{work}/log")
    assert logged.count() == logged.select("tid").distinct().count() == 20000 + 1988
    cli.main(["run", "least_active_report", "--customers", f"{odd}/customers.parquet",
              "--transactions", f"{work}/log", "--out", f"{work}/least"])
    assert len(spark.read.text(f"{work}/least").collect()) == 1
    with pytest.raises(SystemExit):
        cli.main(["run", "no_such_job", "--out", f"{work}/x"])


def test_stream_command_runs_to_the_end(spark, odd):
    from tillroll import cli
    from tillroll.streaming import jobs as streams

    work = tempfile.mkdtemp(prefix="tillroll-stream-cli-")
    cli.main(["stream", "ingest", "--source", odd, "--glob", "trans_lines.parquet", "--out", f"{work}/log",
              "--quarantine", f"{work}/q", "--checkpoint", f"{work}/ck", "--once"])
    got = streams.read_ingested(spark, f"{work}/log")
    assert normalise(got.collect()) == normalise(landing.ingest_trans_lines(read_trans_lines(spark, odd)).collect())
    cli.main(["stream", "country-stats", "--source", odd, "--glob", "trans_log.parquet",
              "--out", f"{work}/c", "--checkpoint", f"{work}/ck2", "--once"])
    assert streams.read_country_stats(spark, f"{work}/c", read_customers(spark, odd)).count() > 0


def test_command_line_reads_the_bucketed_log_table(spark, odd):
    from tillroll import cli

    work = tempfile.mkdtemp(prefix="tillroll-cli-table-")
    cli.main(["dedup", "--table", "transactions", "--path", f"{odd}/trans_log.parquet", "--out", f"{work}/log",
              "--table-name", "trans_log_cli_test", "--buckets", "4"])
    cli.main(["run", "customer_totals_report", "--customers", f"{odd}/customers.parquet",
              "--transactions", "table:trans_log_cli_test", "--out", f"{work}/report"])
    from tillroll.plans import text_reports

    want = text_reports.customer_totals_report(read_customers(spark, odd), read_trans_log(spark, odd))
    assert sorted(r.value for r in spark.read.text(f"{work}/report").collect()) == sorted(r.line for r in want.collect())


def test_validate_and_core_job_commands(spark, odd):
    from tillroll import cli

    work = tempfile.mkdtemp(prefix="tillroll-validate-")
    cli.main(["validate", "trans-lines", "--lines", f"{odd}/trans_lines.parquet", "--good", f"{work}/good",
              "--quarantine", f"{work}/q"])
    assert spark.read.parquet(f"{work}/q").count() == 12
    assert spark.read.parquet(f"{work}/good").count() == 2011 - 12
    with pytest.raises(maintenance.BadLinesError):
        cli.main(["validate", "customer-lines", "--lines", f"{odd}/customer_lines.parquet", "--good",
                  f"{work}/good2", "--quarantine", f"{work}/q2", "--strict"])
    cli.main(["run", "customers_in_age_range", "--customers", f"{odd}/customers.parquet", "--out", f"{work}/names"])
    names = [r.value for r in spark.read.text(f"{work}/names").collect()]
    assert len(names) == 95 and names == sorted(names, key=lambda t: t.encode())
