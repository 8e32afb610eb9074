"""Lenient parsing, strict quarantine and field splitting of raw lines.

All lines below are made up for the tests; some are deliberately malformed.
"""

import datetime
from decimal import Decimal as D

from tillroll import schemas
from tillroll.operators import lines
from tillroll.plans import landing

TS = datetime.datetime(2026, 10, 1, 2, 0, 0)

CUSTOMER_LINES = [
    ("f1", 1, "cid,name,age,gender,country_code,salary"),
    ("f1", 2, "201,Ann Able,30,Female,2,100.50"),
    ("f1", 3, "202, Bo  Bee ,12O,male,1,99"),
    ("f1", 4, "203,Cy,,,,"),
    ("f1", 5, "204,Di,40,Male,3,12,50"),
    ("f1", 6, "205,Ed,41,Male"),
    ("f1", 7, " \t\r"),
    ("f1", 8, ""),
    ("f1", 9, ",No Id,20,Male,1,5.00"),
    ("f1", 10, "206,Flo,+7,Female, 4 ,-3.5\r"),
    ("f1", 11, "207,Gus,99999999999,Male,1,1.999"),
]


def test_parse_customer_lines(spark):
    df = spark.createDataFrame(CUSTOMER_LINES, schemas.CUSTOMER_LINES)
    got = {r.line_no: tuple(r)[2:] for r in lines.parse_customer_lines(df).collect()}
    assert 7 not in got and 8 not in got
    assert got[1] == (None, "name", None, "gender", None, None)
    assert got[2] == (201, "Ann Able", 30, "Female", 2, D("100.50"))
    assert got[3] == (202, " Bo  Bee ", None, "male", 1, D("99.00"))
    assert got[4] == (203, "Cy", None, None, None, None)
    assert got[5] == (204, "Di", 40, "Male", 3, D("12.00"))
    assert got[6] == (205, "Ed", 41, "Male", None, None)
    assert got[9] == (None, "No Id", 20, "Male", 1, D("5.00"))
    assert got[10] == (206, "Flo", 7, "Female", 4, D("-3.50"))
    assert got[11] == (207, "Gus", None, "Male", 1, None)


def test_quarantine_customer_lines(spark):
    df = spark.createDataFrame(CUSTOMER_LINES, schemas.CUSTOMER_LINES)
    got = {r.line_no: r.reason for r in lines.quarantine_customer_lines(df).collect()}
    assert got == {
        1: "bad_number",
        3: "bad_number",
        5: "field_count",
        6: "field_count",
        7: "blank",
        8: "blank",
        9: "missing_id",
        11: "bad_number",
    }


TRANS_LINES = [
    ("landing/t/2026-10-01/tx-a-0000.csv", 1, TS, "1,5,10.00,2,plain"),
    ("landing/t/2026-10-01/tx-a-0000.csv", 2, TS, "2,,,,"),
    ("landing/t/2026-10-01/tx-a-0000.csv", 3, TS, "3,5,1.5,3,has, comma"),
    ("landing/t/2026-10-01/tx-a-0000.csv", 4, TS, "4,5,-500.00,0,\tlead tab \\"),
    ("landing/t/2026-10-01/tx-a-0000.csv", 5, TS, "#4,5,1.00,1,x"),
]


def test_parse_and_quarantine_trans_lines(spark):
    df = spark.createDataFrame(TRANS_LINES, schemas.TRANS_LINES)
    parsed = {r.line_no: tuple(r)[3:] for r in lines.parse_trans_lines(df).collect()}
    assert parsed[2] == (2, None, None, None, None)
    assert parsed[3] == (3, 5, D("1.50"), 3, "has")
    assert parsed[4] == (4, 5, D("-500.00"), 0, "\tlead tab \\")
    assert parsed[5] == (None, 5, D("1.00"), 1, "x")
    bad = {r.line_no: r.reason for r in lines.quarantine_trans_lines(df).collect()}
    assert bad == {3: "field_count", 5: "bad_number"}


def test_line_fields_restore_the_line(spark):
    df = spark.createDataFrame(TRANS_LINES + [("f", 9, TS, "a,,b,\r"), ("f", 10, TS, "")], schemas.TRANS_LINES)
    fields = lines.line_fields(df).collect()
    rebuilt = {}
    for r in sorted(fields, key=lambda r: (r.file_name, r.line_no, r.position)):
        rebuilt.setdefault((r.file_name, r.line_no), []).append(r.field)
    for file_name, line_no, _, line in TRANS_LINES + [("f", 9, TS, "a,,b,\r"), ("f", 10, TS, "")]:
        assert ",".join(rebuilt[(file_name, line_no)]) == line.removesuffix("\r")
    assert rebuilt[("f", 10)] == [""]


def test_ingest_takes_earliest_line_and_late_lines(spark):
    later = TS + datetime.timedelta(hours=2)
    much_later = TS + datetime.timedelta(days=3)
    rows = [
        ("l/tx-a-0000.csv", 1, TS, "10,1,1.00,1,first"),
        ("l/tx-a-0200.csv", 1, later, "20,1,2.00,1,second"),
        ("l/tx-a-0200.csv", 2, later, "10,1,1.00,1,first"),
        ("l/tx-a-0400.csv", 1, much_later, "15,2,3.00,1,late one"),
        ("l/tx-b-0000.csv", 1, much_later, "5,3,4.00,1,other shard"),
    ]
    df = spark.createDataFrame(rows, schemas.TRANS_LINES)
    ingested = {r.tid: tuple(r) for r in landing.ingest_trans_lines(df).collect()}
    assert sorted(ingested) == [5, 10, 15, 20]
    assert ingested[10] == (10, 1, D("1.00"), 1, "first")
    late = {(r.file_name, r.line_no): r.delay_seconds for r in landing.late_trans_lines(df).collect()}
    # tid 10 re-sent in the same landing as tid 20: no earlier landing holds a larger tid.
    # tid 15 landed after tid 20 (landed at +2h): delay = 3 days - 2 hours.
    assert late == {("l/tx-a-0400.csv", 1): 3 * 86400 - 7200}


def test_upsert_register_newest_line_wins_and_is_idempotent(spark):
    register = spark.createDataFrame(
        [(1, "Old", 30, "Male", 1, D("10.00")), (1, "Old", 30, "Male", 1, D("10.00")), (2, "Keep", 40, "Female", 2, None)],
        schemas.CUSTOMERS,
    )
    feed = spark.createDataFrame(
        [("a", 1, "1,New A,31,Male,1,11.00"), ("b", 1, "1,New B,,Male,1,12.00"), ("a", 2, "3,Third,20,F,5,1.00")],
        schemas.CUSTOMER_LINES,
    )
    merged = landing.upsert_customer_register(register, feed)
    got = {r.cid: tuple(r) for r in merged.collect()}
    assert got == {
        1: (1, "New B", None, "Male", 1, D("12.00")),
        2: (2, "Keep", 40, "Female", 2, None),
        3: (3, "Third", 20, "F", 5, D("1.00")),
    }
    again = landing.upsert_customer_register(merged, feed)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)


def test_register_changes_lists_changed_and_new_fields(spark):
    register = spark.createDataFrame(
        [(1, "Old", 30, "Male", 1, D("10.00")), (2, "Keep", 40, "Female", 2, None)], schemas.CUSTOMERS
    )
    feed = spark.createDataFrame(
        [("a", 1, "1,Old,31,Male,1,10.00"), ("a", 2, "3,New,,F,5,1.00")], schemas.CUSTOMER_LINES
    )
    got = sorted(tuple(r) for r in landing.register_changes(register, feed).collect())
    assert got == [
        (1, False, "age", "30", "31"),
        (3, True, "country_code", None, "5"),
        (3, True, "gender", None, "F"),
        (3, True, "name", None, "New"),
        (3, True, "salary", None, "1.00"),
    ]


def test_carriage_return_inside_a_field_is_not_a_number(spark):
    # Made-up lines: only one trailing CR is removed, so the second stays in the field.
    rows = [("f", 1, TS, "0\r\r"), ("f", 2, TS, "7,1,2.50 \r,1,x"), ("f", 3, TS, "8,1,2.50,1,x\r")]
    df = spark.createDataFrame(rows, schemas.TRANS_LINES)
    parsed = {r.line_no: (r.tid, r.trans_total) for r in lines.parse_trans_lines(df).collect()}
    assert parsed == {1: (None, None), 2: (7, None), 3: (8, D("2.50"))}
    bad = {r.line_no: r.reason for r in lines.quarantine_trans_lines(df).collect()}
    assert bad == {1: "field_count", 2: "bad_number"}
