"""Jobs on empty inputs: nothing crashes and unmatched rows are handled."""

import inspect
import tempfile

import pytest

from tillroll import jobs, schemas
from tillroll.plans import reports

from .conftest import normalise

TABLES = {
    "customers": schemas.CUSTOMERS,
    "trans_log": schemas.TRANSACTIONS,
    "customer_lines": schemas.CUSTOMER_LINES,
    "trans_lines": schemas.TRANS_LINES,
    "customer_changes": schemas.CUSTOMER_CHANGES,
    "customer": schemas.BENCH_CUSTOMER,
    "orders": schemas.BENCH_ORDERS,
}


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-empty-")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


JOB_NAMES = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    df = getattr(jobs, name)(spark, empty_dir)
    rows = df.collect()
    if name == "customers_quality_report":
        assert sorted(r.num_rows for r in rows) == [0] * 8
    elif name == "trans_log_quality_report":
        assert sorted(r.num_rows for r in rows) == [0] * 9
    elif name == "salary_from_spend_model":
        assert [r.n_rows for r in rows] == [0, 0, 0, 0]
    else:
        assert rows == []


def test_customers_without_transactions(spark, golden):
    customers, trans = golden
    none = trans.limit(0)
    totals = sorted(normalise(reports.customer_totals(customers, none).collect()))
    assert [(r[0], r[2], r[3]) for r in totals] == [(c, 0, 0.0) for c in (1, 2, 3, 4, 5, 6, 10)]
    profile = reports.customer_profile(customers, none).collect()
    assert len(profile) == 7 and all(r.num_trans == 0 and r.min_items is None for r in profile)
    for job in [reports.country_stats, reports.age_gender_stats, reports.least_active_customer,
                reports.active_customer_profile, reports.gender_age_stats]:
        assert job(customers, none).collect() == []
