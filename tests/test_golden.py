"""Hand-computed results on a small fixture whose rows are all delivered twice."""

from decimal import Decimal as D

from tillroll.plans import reports, text_reports

from .conftest import normalise


def rows(df):
    return normalise(df.collect())


def test_customers_in_age_range(golden):
    c, _ = golden
    assert sorted(r.name for r in reports.customers_in_age_range(c).collect()) == [
        "Bob Bravo",
        "Bob Bravo",
        "Cy Charlie",
    ]


def test_customer_totals_keeps_inactive_and_orphans(golden):
    c, t = golden
    assert rows(reports.customer_totals(c, t)) == normalise(
        [
            (1, "Ada Alpha", 2, D("20.01")),
            (2, "Bob Bravo", 2, D("1250.50")),
            (3, "Cy Charlie", 1, D("99.99")),
            (4, "Di Delta", 1, D("500.00")),
            (5, "Bob Bravo", 2, D("50.50")),
            (6, "Eve Echo", 2, D("100.00")),
            (10, "Flo Foxtrot", 0, D("0.00")),
            (99, None, 1, D("42.00")),
        ]
    )


PROFILE = [
    (1, "Ada Alpha", D("1000.50"), 2, D("20.01"), 1),
    (2, "Bob Bravo", D("2000.00"), 2, D("1250.50"), 4),
    (3, "Cy Charlie", D("3000.25"), 1, D("99.99"), 2),
    (4, "Di Delta", D("4000.00"), 1, D("500.00"), 5),
    (5, "Bob Bravo", D("500.75"), 2, D("50.50"), 6),
    (6, "Eve Echo", D("9999.99"), 2, D("100.00"), 8),
]


def test_customer_profile(golden):
    c, t = golden
    expected = PROFILE + [(10, "Flo Foxtrot", D("100.00"), 0, D("0.00"), None)]
    assert rows(reports.customer_profile(c, t)) == normalise(expected)


def test_active_customer_profile(golden):
    c, t = golden
    assert rows(reports.active_customer_profile(c, t)) == normalise(PROFILE)


def test_country_stats(golden):
    c, t = golden
    assert rows(reports.country_stats(c, t)) == normalise(
        [
            (1, 3, D("10.00"), D("1000.00")),
            (2, 2, D("99.99"), D("500.00")),
            (10, 1, D("25.00"), D("75.00")),
            (None, 1, D("42.00"), D("42.00")),
        ]
    )


def test_age_gender_stats_rounds_half_up(golden):
    c, t = golden
    assert rows(reports.age_gender_stats(c, t)) == normalise(
        [
            ("[10,20)", "Female", D("10.01"), D("10.00"), D("10.01")),
            ("[20,30)", "Male", D("325.25"), D("20.25"), D("1000.00")),
            ("[50,60)", "Female", D("500.00"), D("500.00"), D("500.00")),
            ("[50,60)", "Male", D("99.99"), D("99.99"), D("99.99")),
            ("[60,70]", "Female", D("50.00"), D("25.00"), D("75.00")),
        ]
    )


def test_least_active_breaks_ties_by_lower_cid(golden):
    c, t = golden
    assert [tuple(r) for r in reports.least_active_customer(c, t).collect()] == [("Cy Charlie", 1)]


def test_outlier_countries_inclusive_bounds(golden):
    c, _ = golden
    assert sorted(r.country_code for r in reports.outlier_countries(c, low=1, high=3).collect()) == [1, 3, 10]


def test_gender_age_stats_unrounded(golden):
    c, t = golden
    assert rows(reports.gender_age_stats(c, t)) == normalise(
        [
            ("Female", "[10,20)", D("10.00"), D("10.01"), 10.005),
            ("Female", "[50,60)", D("500.00"), D("500.00"), 500.0),
            ("Female", "[60,70]", D("25.00"), D("75.00"), 50.0),
            ("Male", "[20,30)", D("20.25"), D("1000.00"), 325.25),
            ("Male", "[50,60)", D("99.99"), D("99.99"), 99.99),
        ]
    )


def lines(df):
    return [r.line for r in df.collect()]


def test_keyed_reports_are_in_key_text_order(golden):
    c, t = golden
    totals = lines(text_reports.customer_totals_report(c, t))
    assert totals[:3] == ["1\tAda Alpha   2   20.01", "10\tFlo Foxtrot   0   0.00", "2\tBob Bravo   2   1250.50"]
    assert totals[-1] == "99\t   1   42.00"
    profile = lines(text_reports.customer_profile_report(c, t))
    assert "10\tFlo Foxtrot   100.00   0   0.00   11" in profile
    countries = lines(text_reports.country_stats_report(c, t))
    assert countries == ["1\t3   10.00   1000.00", "10\t1   25.00   75.00", "2\t2   99.99   500.00", "null\t1   42.00   42.00"]
    bands = lines(text_reports.age_gender_report(c, t))
    assert bands[1] == "[20,30)    Male\t325.25   20.25   1000.00"
    assert bands == sorted(bands, key=lambda s: s.split("\t")[0].encode())


def test_delimited_and_tuple_reports(golden):
    c, t = golden
    assert lines(text_reports.least_active_report(c, t)) == ["Cy Charlie,1"]
    assert "(3,Cy Charlie,3000.25),1,99.99,2" in lines(text_reports.active_profile_report(c, t))
    gender_age = lines(text_reports.gender_age_report(c, t))
    assert "(Male,[20,30)),20.25,1000.00,325.25" in gender_age
    assert "(Female,[10,20)),10.00,10.01,10.005" in gender_age
    assert "(Female,[50,60)),500.00,500.00,500.0" in gender_age
    assert sorted(lines(text_reports.outlier_countries_report(c, 1, 3))) == ["1", "10", "3"]
    assert lines(text_reports.names_in_age_range_report(c)) == ["Bob Bravo", "Bob Bravo", "Cy Charlie"]


def test_true_extremes_and_intact_attributes(spark):
    from tillroll import schemas

    # Made-up rows: amounts outside the usual range, large item counts,
    # a hyphenated name and a negative salary.
    customers = spark.createDataFrame(
        [(1, "Ann-Marie O'Neil", 30, "Female", 1, D("-250.75")), (2, "Bo", 40, "Male", 1, D("10.00"))],
        schemas.CUSTOMERS,
    )
    trans = spark.createDataFrame(
        [(1, 1, D("1500.00"), 12, "x"), (2, 1, D("2500.00"), 30, "y"), (3, 2, D("-40.00"), 15, "z"),
         (4, 2, D("-10.00"), 99, "w")],
        schemas.TRANSACTIONS,
    )
    profile = {r.cid: tuple(r) for r in reports.customer_profile(customers, trans).collect()}
    assert profile[1] == (1, "Ann-Marie O'Neil", D("-250.75"), 2, D("4000.00"), 12)
    assert profile[2] == (2, "Bo", D("10.00"), 2, D("-50.00"), 15)
    stats = reports.country_stats(customers, trans).collect()
    assert [(r.country_code, r.num_customers, r.min_total, r.max_total) for r in stats] == [
        (1, 2, D("-40.00"), D("2500.00"))
    ]
    bands = {(r.age_range, r.gender): r.avg_total for r in reports.age_gender_stats(customers, trans).collect()}
    assert bands == {("[30,40)", "Female"): D("2000.00"), ("[40,50)", "Male"): D("-25.00")}
