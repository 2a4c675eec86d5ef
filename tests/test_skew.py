"""Skew-safe rebuilds agree with plain row-level definitions.

The positions, gaps and features are computed from counted groups and
per-day offsets; these tests compare them with a direct per-row computation
in Python on rows where one member holds most of the data and many rows are
exact copies, and force the chunked expansion path with a tiny chunk size.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from hsaflow.operators import cadence, ranking

TX_SCHEMA = ("member_id bigint, amount decimal(18,3), category string, payment_date timestamp_ntz, "
             "received_at timestamp_ntz")


def _hot_rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    cats = ["ContEmployee", "ContEmployer", "DistNormal", None]
    for i in range(1500):
        member = 7 if i % 3 else rnd.choice([1, 2, 3])
        day = dt.datetime(2013, 1, 1) + dt.timedelta(days=rnd.randrange(0, 40), hours=rnd.choice([0, 0, 9]))
        amount = rnd.choice([Decimal("10.000"), Decimal("20.000"), None])
        rows.append((member, amount, rnd.choice(cats), day, None))
    rows += [(7, Decimal("10.000"), "ContEmployee", dt.datetime(2013, 1, 3), None)] * 300   # a large group of copies
    return rows


def _sort_key(r):
    member, amount, cat, ts, _ = r
    return (member, ts, cat is not None, cat or "", amount is not None, amount or 0)


def test_expand_counts_chunks(spark):
    groups = spark.createDataFrame([("a", 1), ("b", 7), ("c", 10)], "k string, n bigint")
    got = ranking.expand_counts(groups, "n", "i", chunk=3).collect()
    assert Counter((r.k, r.i) for r in got) == Counter(
        [("a", 1)] + [("b", i) for i in range(1, 8)] + [("c", i) for i in range(1, 11)])


def test_member_timeline_matches_row_order(spark):
    rows = _hot_rows()
    got = ranking.member_timeline(spark.createDataFrame(rows, TX_SCHEMA)).collect()
    expected = []
    by_member = {}
    for r in sorted((r for r in rows if r[3] is not None), key=_sort_key):
        by_member.setdefault(r[0], []).append(r)
    for member, rs in by_member.items():
        first = min(r[3] for r in rs)
        expected += [(member, i + 1, r[3], r[2], r[1], first) for i, r in enumerate(rs)]
    assert Counter(tuple(r) for r in got) == Counter(expected)


def test_deposit_gaps_match_row_order(spark):
    rows = _hot_rows()
    got = cadence.deposit_gaps(spark.createDataFrame(rows, TX_SCHEMA), 2013).collect()
    deps = sorted((r for r in rows if r[2] in ("ContEmployee", "ContEmployer")), key=_sort_key)
    expected, prev = [], {}
    seq = Counter()
    for member, amount, cat, ts, _ in deps:
        seq[member] += 1
        gap = (ts.date() - prev[member].date()).days if member in prev else 0
        prev[member] = ts
        expected.append((member, seq[member], ts, cat, amount, gap))
    assert Counter(tuple(r) for r in got) == Counter(expected)


def test_cadence_stats_match_definitions(spark):
    rows = _hot_rows()
    tx = spark.createDataFrame(rows, TX_SCHEMA)
    gaps = {}
    for r in cadence.deposit_gaps(tx, 2013).collect():
        gaps.setdefault(r.member_id, []).append(r.gap_days)
    for r in cadence.gap_std_dev(tx, 2013).collect():
        g = gaps[r.member_id]
        avg = sum(g) // len(g)
        assert r.avg_gap_days == avg
        assert abs(r.std_dev - (sum((x - avg) ** 2 for x in g) // len(g)) ** 0.5) < 1e-9


def test_big_group_expansion_in_features(spark):
    members = spark.createDataFrame([(7, "CA", "02134", "F", 1970, dt.datetime(2010, 1, 1))],
                                    "member_id bigint, state string, zip string, gender string, birth_year int, "
                                    "effective_date timestamp_ntz")
    dependents = spark.createDataFrame([(7, 0, "Self", 1970, "F", None, None)],
                                       "member_id bigint, dependent_id int, relationship string, birth_year int, "
                                       "gender string, state string, zip string")
    rows = [(7, Decimal("10.000"), "ContEmployee", dt.datetime(2013, 1, 3), None)] * 70000
    rows += [(7, Decimal("10.000"), "ContEmployee", dt.datetime(2013, 1, 9), None)]
    feats = cadence.cadence_features(spark.createDataFrame(rows, TX_SCHEMA), members, dependents, 2013)
    got = feats.groupBy("gap_days", "deposit").agg(F.count(F.lit(1)).alias("n")).collect()
    assert {(r.gap_days, r.deposit): r.n for r in got} == {(0, "Y"): 70000, (6, "N"): 1}


def test_history_pages_flatten_back(spark):
    tx = spark.createDataFrame(_hot_rows(), TX_SCHEMA)
    pages = cadence.deposit_history_pages(tx, 2013, page_size=7)
    assert pages.agg(F.max("count")).first()[0] <= 7
    flat = pages.select("member_id", F.inline("deposits")).select(
        "member_id", "seq", "payment_date", "category", "amount", "gap_days")
    assert Counter(tuple(r) for r in flat.collect()) == Counter(
        tuple(r) for r in cadence.deposit_gaps(tx, 2013).collect())
    first = {(r.member_id, r.page): r.first_seq for r in pages.collect()}
    assert all(seq == page * 7 + 1 for (_, page), seq in first.items())


def _joins(node):
    below = node.children()
    return [node] * (node.nodeName() == "Join") + [j for i in range(below.size()) for j in _joins(below.apply(i))]


def test_deposits_are_joined_by_day(spark, small_dir):
    from hsaflow.plans import jobs
    for job in (jobs.deposit_flag, jobs.deposit_cadence_all_years):
        joins = _joins(job(spark, small_dir)._jdf.queryExecution().optimizedPlan())
        assert joins
        for join in joins:  # a join on the member alone would put a pooled account's deposits into one task
            assert "_day#" in join.condition().toString() or "category#" not in join.output().toString()
