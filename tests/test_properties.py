"""Property tests: exact rounding and line parsing against plain-Python models."""

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tillroll import schemas
from tillroll.functions import rounded_mean
from tillroll.operators import lines

cents = st.integers(min_value=-(10**15), max_value=10**15)
counts = st.integers(min_value=1, max_value=10**12)


@settings(max_examples=4, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(st.tuples(cents, counts), min_size=50, max_size=50))
def test_rounded_mean_matches_decimal(spark, pairs):
    rows = [(Decimal(c) / 100, n) for c, n in pairs]
    df = spark.createDataFrame(rows, "s decimal(22,2), n bigint")
    got = [r.m for r in df.select(rounded_mean("s", "n").alias("m")).collect()]
    want = [(s / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for s, n in rows]
    assert got == want


# Generated raw lines: random mixes of digits, signs, points, spaces, tabs,
# commas, letters and carriage returns (made up for the test).
line_text = st.text(alphabet="0123456789+-. \t,aZ#\r", max_size=40)


def _number(text, pattern, low, high):
    t = re.sub(r"^[ \t]+|[ \t]+$", "", text)
    if not re.fullmatch(pattern, t):
        return None
    value = Decimal(t)
    return value if low <= value <= high else None


INT = r"[+-]?[0-9]+"
MONEY = r"[+-]?[0-9]+(\.[0-9]{1,2})?"


def model(line):
    """Expected (parsed row or None for a blank line, rejection reason) of a transaction line."""
    blank = re.fullmatch(r"[ \t\r]*", line) is not None
    body = line[:-1] if line.endswith("\r") else line
    f = body.split(",")

    def get(i):
        return f[i] if i < len(f) else None

    limits = {
        0: (INT, -(2**63), 2**63 - 1),
        1: (INT, -(2**63), 2**63 - 1),
        2: (MONEY, Decimal("-9999999999.99"), Decimal("9999999999.99")),
        3: (INT, -(2**31), 2**31 - 1),
    }
    parsed = []
    for i in range(5):
        v = get(i)
        if v is None or v == "":
            parsed.append(None)
        elif i in limits:
            parsed.append(_number(v, *limits[i]))
        else:
            parsed.append(v)
    if blank:
        reason = "blank"
    elif len(f) != 5:
        reason = "field_count"
    elif f[0] == "":
        reason = "missing_id"
    elif any(f[i] != "" and _number(f[i], *limits[i]) is None for i in limits):
        reason = "bad_number"
    else:
        reason = None
    return (None if blank else tuple(parsed)), reason


@settings(max_examples=4, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(line_text, min_size=200, max_size=200))
def test_trans_line_parsing_matches_model(spark, texts):
    import datetime

    ts = datetime.datetime(2026, 10, 1)
    rows = [("f", i, ts, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schemas.TRANS_LINES)
    parsed = {r.line_no: tuple(r)[3:] for r in lines.parse_trans_lines(df).collect()}
    reasons = {r.line_no: r.reason for r in lines.quarantine_trans_lines(df).collect()}
    for i, t in enumerate(texts):
        want_row, want_reason = model(t)
        got = parsed.get(i)
        if want_row is None:
            assert got is None, t
        else:
            assert got is not None, t
            assert tuple(None if v is None else (Decimal(v) if k < 4 else v) for k, v in enumerate(got)) == tuple(
                None if v is None else (Decimal(v) if k < 4 else v) for k, v in enumerate(want_row)
            ), t
        assert reasons.get(i) == want_reason, t


CUSTOMER_LIMITS = {
    0: (INT, -(2**63), 2**63 - 1),
    2: (INT, -(2**31), 2**31 - 1),
    4: (INT, -(2**31), 2**31 - 1),
    5: (MONEY, Decimal("-9999999999.99"), Decimal("9999999999.99")),
}


def customer_model(line):
    """Expected (parsed row or None for a blank line, rejection reason) of a register line."""
    blank = re.fullmatch(r"[ \t\r]*", line) is not None
    body = line[:-1] if line.endswith("\r") else line
    f = body.split(",")
    parsed = []
    for i in range(6):
        v = f[i] if i < len(f) else None
        if v is None or v == "":
            parsed.append(None)
        elif i in CUSTOMER_LIMITS:
            parsed.append(_number(v, *CUSTOMER_LIMITS[i]))
        else:
            parsed.append(v)
    if blank:
        reason = "blank"
    elif len(f) != 6:
        reason = "field_count"
    elif f[0] == "":
        reason = "missing_id"
    elif any(f[i] != "" and _number(f[i], *CUSTOMER_LIMITS[i]) is None for i in CUSTOMER_LIMITS):
        reason = "bad_number"
    else:
        reason = None
    return (None if blank else tuple(parsed)), reason


@settings(max_examples=4, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(st.lists(line_text, min_size=200, max_size=200))
def test_customer_line_parsing_matches_model(spark, texts):
    rows = [("f", i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schemas.CUSTOMER_LINES)
    parsed = {r.line_no: tuple(r)[2:] for r in lines.parse_customer_lines(df).collect()}
    reasons = {r.line_no: r.reason for r in lines.quarantine_customer_lines(df).collect()}
    numeric = set(CUSTOMER_LIMITS)
    for i, t in enumerate(texts):
        want_row, want_reason = customer_model(t)
        got = parsed.get(i)
        if want_row is None:
            assert got is None, t
        else:
            norm = [None if v is None else (Decimal(v) if k in numeric else v) for k, v in enumerate(got)]
            assert norm == [None if v is None else v for v in want_row], t
        assert reasons.get(i) == want_reason, t
