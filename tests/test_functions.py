"""Column expressions: bands, rounding and text rendering."""

from decimal import Decimal as D


from tillroll.functions import age_band, double_text, rounded_mean


def test_age_bands_open_at_both_ends(spark):
    ages = [5, -1, 19, 20, 30, 39, 40, 49, 59, 60, 95, None]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r.band for r in df.select(age_band("age").alias("band")).collect()]
    assert got == [
        "[10,20)", "[10,20)", "[10,20)", "[20,30)", "[30,40)", "[30,40)",
        "[40,50)", "[40,50)", "[50,60)", "[60,70]", "[60,70]", None,
    ]


def test_rounded_mean_is_exact_for_large_counts(spark):
    # (sum, count) pairs whose exact mean sits just below or at a half cent.
    cases = [
        (D("20.01"), 2, D("10.01")),
        (D("-20.01"), 2, D("-10.01")),
        (D("10.00"), 3, D("3.33")),
        (D("1000049999999.99"), 100000000000, D("10.00")),
        (D("100049999.99"), 10_000_000, D("10.00")),
        (D("100050000.00"), 10_000_000, D("10.01")),
        (D("100050000.01"), 10_000_000, D("10.01")),
        (D("-100049999.99"), 10_000_000, D("-10.00")),
        (D("-100050000.00"), 10_000_000, D("-10.01")),
        (D("0.00"), 0, None),
    ]
    df = spark.createDataFrame([(s, n) for s, n, _ in cases], "s decimal(22,2), n bigint")
    got = [r.m for r in df.select(rounded_mean("s", "n").alias("m")).collect()]
    assert got == [e for _, _, e in cases]


def test_double_text_shortest_without_exponent(spark):
    values = [10.005, 500.0, 0.0005, 12345678.5, -0.00025, 1e21, 325.25, -7.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(double_text("v").alias("t")).collect()]
    assert got == ["10.005", "500.0", "0.0005", "12345678.5", "-0.00025", "1000000000000000000000.0", "325.25", "-7.0"]
    assert [float(g) for g in got] == values
