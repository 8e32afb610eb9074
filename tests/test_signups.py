"""Repeated sign-ups against a comparison of all pairs."""

import os
import random

from tillroll import jobs
from tillroll.plans.signups import link_repeated_signups


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :]


def all_pairs(rows):
    people = [(cid, "".join((name or "").split()).lower(), age, name) for cid, name, age in rows]
    people = [p for p in people if p[1] and p[2] is not None]
    group = {p[0]: p[0] for p in people}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, (a, name, age, _) in enumerate(people):
        for b, other, its_age, _ in people[:i]:
            if abs(age - its_age) <= 1 and one_edit(name, other):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    members = {}
    for p in people:
        members.setdefault(root(p[0]), []).append(p)
    return sorted((p[0], g, len(m), p[3]) for g, m in members.items() if len(m) > 1 for p in m)


def test_equals_all_pairs(spark):
    # Names made up for the test: short ones over few letters, so that chains and hot keys occur.
    draw = random.Random(5)
    rows = [(i, "".join(draw.choices("aBé🙂 ", k=draw.choice([0, 1, 4, 6, 7]))), draw.choice([None, 5, 6, 8, 30, 31])) for i in range(300)]
    rows += [(300 + i, "Ann Smith", 40 + i % 4) for i in range(90)] + [(500, "Anne  smith", 44), (501, "An Smyth", 44), (502, None, 3), (503, "Bo", 99)]
    found = link_repeated_signups(spark.createDataFrame(rows, "cid long, name string, age int")).collect()
    assert sorted(map(tuple, found)) == all_pairs(rows)


def test_register_and_feeds(spark, data_root):
    folder = os.path.join(data_root, "odd")
    current = [tuple(r) for r in jobs.register_history(spark, folder).where("is_current").select("cid", "name", "age").collect()]
    assert sorted(map(tuple, jobs.link_repeated_signups(spark, folder).collect())) == all_pairs(current)


def test_empty_register(spark):
    assert link_repeated_signups(spark.createDataFrame([], "cid long, name string, age int")).count() == 0
