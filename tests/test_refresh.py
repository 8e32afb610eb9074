"""Refreshing register, log and reports; gaps in ids; daily sales. The rows are made up for the tests."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans import gaps, refresh, sales, text_reports
from tillroll.sinks.text import write_lines
from tillroll.sources.tables import read_customer_changes, read_customer_lines, read_customers, read_trans_lines, read_trans_log

from .conftest import normalise


def test_refresh_again_and_after_a_failure(spark, data_root, tmp_path, monkeypatch):
    odd, home = os.path.join(data_root, "odd"), str(tmp_path / "home")
    feeds = [read(spark, odd) for read in (read_customer_lines, read_customer_changes, read_trans_lines)]
    with pytest.raises(FileNotFoundError):
        refresh.refreshed_reports(spark, home)
    refresh.refresh_all_reports(home, read_customers(spark, odd), read_trans_log(spark, odd), *feeds)
    first = normalise(refresh.refreshed_reports(spark, home).collect())
    assert {row[0] for row in first} == set(refresh.REPORTS)
    register, log = refresh.refreshed_tables(spark, home)

    # A refresh that breaks off at its last report leaves readers with the set before.
    def broken(*_):
        raise RuntimeError("no space left")

    with monkeypatch.context() as patch:
        patch.setitem(refresh._ACTIVITY_REPORTS, "gender_age_report", broken)
        with pytest.raises(RuntimeError):
            refresh.refresh_all_reports(home, register.limit(3), log.limit(5), *feeds)
    assert normalise(refresh.refreshed_reports(spark, home).collect()) == first

    # Nothing new has landed since, so the tables that came out give the same reports.
    refresh.refresh_all_reports(home, register, log, *feeds)
    assert normalise(refresh.refreshed_reports(spark, home).collect()) == first
    assert refresh._last_finished(spark, home)[0] == 2


def test_reports_of_one_refresh_share_one_pass_over_the_log(spark, tmp_path, monkeypatch):
    customers = spark.createDataFrame(
        [(1, "Ada", 25, "f", 1, Decimal("10.00")), (2, None, None, None, None, None), (2, None, None, None, None, None), (3, "Cy", 61, "m", 1, None)],
        schemas.CUSTOMERS,
    )
    log = spark.createDataFrame(
        [
            (1, 1, Decimal("5.00"), 2, "a"), (1, 1, Decimal("5.00"), 2, "a"), (2, 1, None, None, None), (3, 2, Decimal("-1.50"), 1, None),
            (4, None, Decimal("7.00"), 3, "b"), (5, None, None, None, None), (6, 9, Decimal("2.00"), 4, ""),
        ],
        schemas.TRANSACTIONS,
    )
    landed = lines_of(spark, [("x/tx-a-0000.csv", 1, "2026-10-01 00:00:00", "7,2,3.00,1,"), ("x/tx-a-0000.csv", 2, "2026-10-01 00:00:00", "1,1,9.00,1,")])
    feeds = [spark.createDataFrame([], schema) for schema in (schemas.CUSTOMER_LINES, schemas.CUSTOMER_CHANGES)]
    read, home = {}, str(tmp_path / "home")

    def noting_files(lines, path):
        read[os.path.basename(path)] = lines.inputFiles()
        write_lines(lines, path)

    monkeypatch.setattr(refresh, "write_lines", noting_files)
    refresh.refresh_all_reports(home, customers, log, *feeds, landed)
    assert read.keys() == set(refresh.REPORTS)
    assert [name for name, files in read.items() if any("/log/" in file for file in files)] == ["country_stats_report"]

    # Each report says the same as one that reads the log for itself.
    register, log = refresh.refreshed_tables(spark, home)
    assert log.count() == 7
    found = refresh.refreshed_reports(spark, home)
    for name in {*refresh.REPORTS} - {"names_in_age_range_report", "outlier_countries_report"}:
        alone = getattr(text_reports, name)(register, log)
        assert normalise(found.where(F.col("report") == name).select("line").collect()) == normalise(alone.collect()), name


def lines_of(spark, rows):
    schema = "file_name string, line_no long, loaded_at string, line string"
    return spark.createDataFrame(rows, schema).selectExpr("file_name", "line_no", "cast(loaded_at as timestamp) loaded_at", "line")


def test_missing_ids_of_several_shards(spark):
    early, late = "2026-10-01 00:00:00", "2026-10-02 00:00:00"
    lines = lines_of(spark, [
        ("x/tx-a-0000.csv", 1, early, "10,1,5.00,1,"),
        ("x/tx-a-0200.csv", 1, late, "10,1,5.00,1,"),  # sent again
        ("x/tx-a-0200.csv", 2, late, "20,1,5.00,1,"),
        ("x/tx-b-0000.csv", 1, early, "13,1,5.00,1,"),
        ("x/tx-b-0000.csv", 2, early, "17,1,5.00,1,"),
        ("x/tx-b-0000.csv", 3, early, "15,1,much,1,"),  # damaged, twice
        ("x/tx-b-0200.csv", 3, late, "15,1,much,1,"),
        ("other.csv", 1, early, "30,1,5.00,1,"),
        ("other.csv", 2, early, "32,1,5.00,1,"),
        ("x/tx-c-0000.csv", 1, early, "40,1,5.00,1,"),  # alone, so it has no gap
    ])
    log = spark.createDataFrame([(14, None, None, None, None), (5, None, None, None, None)], schemas.TRANSACTIONS)
    assert sorted(map(tuple, gaps.missing_transactions(log, lines).collect()), key=repr) == sorted([
        ("a", 11, 12, 0, "x/tx-a-0000.csv"),
        ("a", 15, 16, 1, "x/tx-a-0000.csv"),
        ("a", 18, 19, 0, "x/tx-a-0000.csv"),
        ("b", 15, 16, 1, "x/tx-b-0000.csv"),
        (None, 31, 31, 0, "other.csv"),
    ], key=repr)
    assert gaps.missing_transactions(log, lines.limit(0)).collect() == []


def test_sales_windows(spark):
    schema = "tid long, cid long, trans_total decimal(12,2), loaded_at string, country_code int"
    rows = [(1, 1, "10.00", "2026-10-01", 1), (2, 1, "5.00", "2026-10-15", 1), (3, 2, None, "2026-10-15", None), (4, None, "1.00", "2026-11-20", None)]
    trans = spark.createDataFrame([(t, c, None, at, k) for t, c, _, at, k in rows], schema).drop("trans_total")
    amounts = spark.createDataFrame([(t, a) for t, _, a, _, _ in rows], "tid long, a string").selectExpr("tid", "cast(a as decimal(12,2)) trans_total")
    trans = trans.join(amounts, "tid").selectExpr("tid", "cid", "trans_total", "cast(loaded_at as timestamp) loaded_at", "country_code")
    found = {(str(r.day), r.country_code): r for r in sales.daily_country_sales(trans).collect()}
    assert len(found) == 2 * 51 and sum(r.num_trans for r in found.values()) == 4
    assert found["2026-10-15", 1].change_7d is None  # nothing was sold in the week before
    assert found["2026-10-22", 1].change_7d == -1.0
    # Bought on 1 and 15 October: a buyer up to 11 November, and counted once.
    assert [found[day, 1].buyers_28d for day in ("2026-10-20", "2026-11-11", "2026-11-12")] == [1, 1, 0]
    assert found["2026-10-15", None].buyers_28d == 1 and found["2026-11-20", None].buyers_28d == 0
    assert sales.daily_country_sales(trans.limit(0)).collect() == []
