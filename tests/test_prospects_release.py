"""Purchase scores against what customers did, and released transactions against a buyer-by-buyer statement."""

import os
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.ml import PipelineModel

from tillroll import jobs
from tillroll.plans import prospects, release
from tillroll.sources.tables import read_customers, read_trans_lines, read_trans_log

from .conftest import duck, normalise


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_purchase_scores(spark, data_root, tmp_path, size):
    folder, out = os.path.join(data_root, size), str(tmp_path)
    log, lines = read_trans_log(spark, folder), read_trans_lines(spark, folder)
    rows = prospects.next_purchase_scores(log, lines, out).collect()
    buyers, others = [[r for r in rows if r.bought is b] for b in (True, False)]
    assert buyers and others and all(0 <= r.score <= 1 for r in rows) and len({r.cid for r in rows}) == len(rows)

    def ranked_right(value):
        pairs = [(value(b), value(o)) for b in buyers for o in others]
        return sum((b > o) + (b == o) / 2 for b, o in pairs) / len(pairs)

    share = len(buyers) / len(rows)
    quality = spark.read.parquet(f"{out}/quality").first()
    assert quality.squared_error == pytest.approx(sum((r.score - r.bought) ** 2 for r in rows) / len(rows))
    assert quality.squared_error_of_share == pytest.approx(share * (1 - share))
    assert quality.squared_error < quality.squared_error_of_share
    if len(rows) < 3000:
        assert quality.ranked_right == pytest.approx(ranked_right(lambda r: r.score))
        assert quality.ranked_right_by_count == pytest.approx(ranked_right(lambda r: r.num_before))
    assert quality.ranked_right >= quality.ranked_right_by_count

    # The stored model gives the same scores, and later purchases have no part in it.
    purchases = prospects.dated_purchases(log, lines)
    cutoff = purchases.selectExpr("max(loaded_at)").first()[0] - prospects.AHEAD
    again = prospects.purchase_scores(PipelineModel.load(f"{out}/model"), prospects.customers_at(purchases, cutoff))
    assert normalise(again.collect()) == normalise(rows)
    past = purchases.where((purchases.loaded_at <= cutoff) | purchases.loaded_at.isNull())
    blind = prospects.purchase_scores(prospects.fit_purchase_model(past, cutoff), prospects.customers_at(past, cutoff))
    assert {r.cid: round(r.score, 6) for r in blind.collect()} == {r.cid: round(r.score, 6) for r in rows}


def test_scores_without_a_feed(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    log, lines = read_trans_log(spark, folder), read_trans_lines(spark, folder)
    found = prospects.next_purchase_scores(log, lines.limit(0), str(tmp_path / "a")).collect()
    assert found and {(r.bought, r.score) for r in found} == {(False, 0.0)}
    assert prospects.next_purchase_scores(log.limit(0), lines.limit(0), str(tmp_path / "b")).collect() == []
    assert prospects.customers_at(prospects.dated_purchases(log.limit(0), lines), datetime(1990, 1, 1)).collect() == []


def test_released_transactions(spark, data_dir):
    rows = jobs.anonymous_transactions(spark, data_dir).collect()
    expected = duck(data_dir).execute(release.ANONYMOUS_TRANSACTIONS_SQL).fetchall()
    assert expected and normalise([r[1:] for r in rows]) == normalise(expected)
    details, persons = {}, defaultdict(set)
    for r in rows:
        shown = (r.age_range, r.gender, r.country_code)
        assert details.setdefault(r.person, shown) == shown
        persons[shown].add(r.person)
    assert min(map(len, persons.values())) >= 5
    # One person for each customer: the numbers of their transactions are the same.
    log = read_trans_log(spark, data_dir).select("tid", "cid").distinct().join(read_customers(spark, data_dir).select("cid").distinct(), "cid")
    sizes = sorted((r["count"] for r in log.groupBy("cid").count().collect()), reverse=True)
    shown = defaultdict(int)
    for r in rows:
        shown[r.person] += 1
    left = list(sizes)
    for size in shown.values():
        left.remove(size)
    assert len(left) == len(sizes) - len(shown)
    assert not set(shown) & {r.person for r in jobs.anonymous_transactions(spark, data_dir).collect()}
