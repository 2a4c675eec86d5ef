"""Approximate reports stay within their error bounds of the exact figures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hsaflow.functions.dates import month_key
from hsaflow.operators import approx
from hsaflow.operators.joins import patient_claims, person_ages
from hsaflow.sources.feeds import Feeds


@pytest.fixture(scope="module")
def feeds(spark):
    import os
    return Feeds(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01")


def test_patients_per_procedure(feeds):
    claims, details = feeds.claims(), feeds.claim_details()
    members, dependents = feeds.members(), feeds.dependents()
    est = {(r.age, r.cpt_code): r.patients for r in
           approx.patients_per_procedure(claims, details, members, dependents).collect()}
    persons = person_ages(members, dependents).select("member_id", "dependent_id", "age").distinct()
    exact = (claims.join(details, "claim_id").join(persons, ["member_id", "dependent_id"])
             .groupBy("age", "cpt_code").agg(F.countDistinct("member_id", "dependent_id").alias("n")).collect())
    assert len(est) == len(exact)
    for r in exact:
        got = est[(r.age, r.cpt_code)]
        assert abs(got - r.n) <= (2 if r.n < 20 else 0.1 * r.n)


def test_active_members_per_month(feeds):
    claims, tx = feeds.claims(), feeds.transactions()
    est = {r.month: r.members for r in approx.active_members_per_month(claims, tx).collect()}
    active = (claims.select("member_id", month_key("service_start").alias("month"))
              .unionByName(tx.select("member_id", month_key("payment_date").alias("month")))
              .where("member_id IS NOT NULL AND month IS NOT NULL"))
    exact = active.groupBy("month").agg(F.countDistinct("member_id").alias("n")).collect()
    assert len(est) == len(exact)
    for r in exact:
        assert abs(est[r.month] - r.n) <= 0.05 * r.n


def test_spend_quantiles(feeds):
    claims, members, dependents = feeds.claims(), feeds.members(), feeds.dependents()
    got = {r.age: r for r in approx.spend_quantiles_by_age(claims, members, dependents).collect()}
    rows = patient_claims(claims, members, dependents).where("patient_amount IS NOT NULL")
    amounts = {}
    for r in rows.select("age", F.col("patient_amount").cast("double").alias("a")).collect():
        amounts.setdefault(r.age, []).append(r.a)
    assert set(got) == set(amounts)
    for age, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[age].claims == n
        for q, v in ((0.5, got[age].p50), (0.9, got[age].p90)):
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            target = q * n
            assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1
