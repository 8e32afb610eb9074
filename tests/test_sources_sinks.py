"""Text sources and sinks: round trips, error modes and output folder modes."""

import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.errors import AnalysisException

from tillroll import cli, schemas
from tillroll.sinks.text import delimited_lines, write_lines
from tillroll.sources.text import scan_customers, scan_lines, scan_transactions


def fresh():
    return tempfile.mkdtemp(prefix="tillroll-test-")


def test_transactions_text_round_trip_keeps_edge_spaces_and_backslashes(spark):
    rows = [
        (1, 5, D("10.00"), 3, "ends with space "),
        (2, 5, D("-1.50"), 1, "ends with backslash\\"),
        (3, None, None, None, "\tleading tab"),
    ]
    df = spark.createDataFrame(rows, schemas.TRANSACTIONS)
    path = os.path.join(fresh(), "t")
    write_lines(delimited_lines(df, df.columns), path)
    back = sorted(tuple(r) for r in scan_transactions(spark, path).collect())
    assert back == sorted(rows, key=lambda r: r[0])


def test_failfast_and_permissive_reads(spark):
    path = os.path.join(fresh(), "c.csv")
    with open(path, "w") as f:
        # Made-up register lines; the second has a non-numeric age.
        f.write("1,Ann Able,30,Female,2,100.50\n2,Bob,thirty,Male,1,5.00\n")
    with pytest.raises(Exception):
        scan_customers(spark, path).collect()
    rows = scan_customers(spark, path, mode="PERMISSIVE").collect()
    assert [r.age for r in rows] == [30, None]
    assert [r.value for r in scan_lines(spark, path).collect()][1].startswith("2,Bob")


# Made-up register lines, each with one fault.
@pytest.mark.parametrize("line", ["2,Bob,30,Male,1,N/A", "2,Bob,30,Male,1", "2,Bob,30,Male,1,5.00,x", ",Bob,30,Male,1,5.00", "2,Bob,3O,Male,1,5.00"])
def test_strict_read_checks_columns_that_are_not_used(spark, line):
    path = os.path.join(fresh(), "c.csv")
    with open(path, "w") as f:
        f.write(f"1,Ann Able,30,Female,2,100.50\n\n{line}\n")
    for query in (lambda c: c.select("country_code").collect(), lambda c: c.groupBy("gender").count().collect(), lambda c: c.count()):
        with pytest.raises(Exception, match="malformed line"):
            query(scan_customers(spark, path))
        query(scan_customers(spark, path, mode="PERMISSIVE"))


def test_existing_output_folder_is_refused_unless_overwrite(spark):
    df = spark.createDataFrame([("a",)], "line string")
    path = os.path.join(fresh(), "out")
    write_lines(df, path)
    with pytest.raises(AnalysisException):
        write_lines(df, path)
    write_lines(spark.createDataFrame([("b",)], "line string"), path, overwrite=True)
    assert [r.value for r in spark.read.text(path).collect()] == ["b"]


def test_command_line_job_writes_report(spark, golden):
    c, t = golden
    base = fresh()
    c.write.parquet(f"{base}/c")
    t.write.parquet(f"{base}/t")
    out = f"{base}/report"
    cli.run_job(spark, "country_stats_report", {"customers": f"{base}/c", "transactions": f"{base}/t"}, out)
    assert [r.value for r in spark.read.text(out).collect()] == [
        "1\t3   10.00   1000.00",
        "10\t1   25.00   75.00",
        "2\t2   99.99   500.00",
        "null\t1   42.00   42.00",
    ]
    with pytest.raises(AnalysisException):
        cli.run_job(spark, "country_stats_report", {"customers": f"{base}/c", "transactions": f"{base}/t"}, out)
    with pytest.raises(ValueError):
        cli.run_job(spark, "least_active_report", {"customers": f"{base}/c", "transactions": f"{base}/t"}, out, True)
