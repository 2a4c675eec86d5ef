"""Account follow-up, late claims, lapse and de-identified extracts against results worked out by hand.

All members, movements, claims and the secret are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from hsaflow.functions.dates import tenure_months
from hsaflow.operators.accounts import contribution_limit_check, dormant_accounts, uncovered_withdrawals
from hsaflow.operators.deidentify import deidentified_claims
from hsaflow.operators.late_claims import late_claims_estimate
from hsaflow.plans import runs
from hsaflow.plans.lapse import contribution_lapse
from hsaflow.sinks.snapshots import read_current

MOVEMENTS = "member_id long, amount decimal(18,3), category string, payment_date timestamp_ntz"


def day(text):
    return dt.datetime.fromisoformat(text)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_expenses_of_a_year_without_withdrawals_count_later(spark):
    movements = spark.createDataFrame([
        (1, D("-100"), "DistNormal", day("2011-05-01")), (1, D("-50"), "DistNormal", day("2013-01-01")),
        (1, D("-9"), "Fee", day("2013-01-01")), (1, None, "DistNormal", day("2014-01-01")), (2, D("-10"), "DistNormal", day("2012-01-01"))], MOVEMENTS)
    claims = spark.createDataFrame([
        (1, D("30"), day("2011-12-31")), (1, D("200"), day("2012-03-01")), (1, D("-5"), day("2013-06-01")), (1, D("1"), None), (3, D("7"), day("2012-01-01"))],
        "member_id long, patient_amount decimal(18,3), service_start timestamp_ntz")
    assert rows(uncovered_withdrawals(movements, claims)) == [
        (1, 2011, D("100"), D("30"), D("70")), (1, 2013, D("150"), D("225"), D("0")), (2, 2012, D("10"), D("0"), D("10"))]


def test_contributions_against_the_limit(spark):
    movements = spark.createDataFrame([
        (1, D("3000"), "ContEmployee", day("2013-05-01")), (1, D("300.5"), "ContEmployer", day("2013-06-01")), (1, D("7"), "contemployee", day("2013-06-01")),
        (2, D("3300"), "ContEmployee", day("2013-05-01")), (2, D("1"), "ContEmployer", day("2019-05-01"))], MOVEMENTS)
    dependents = spark.createDataFrame([(1, 0), (2, 0), (2, 3), (2, None)], "member_id long, dependent_id int")
    limits = spark.createDataFrame([(2013, "self", 3250), (2013, "family", 3300)], "year long, coverage string, yearly_limit long")
    assert rows(contribution_limit_check(movements, dependents, limits)) == [
        (1, 2013, "self", D("3000"), D("300.5"), D("3300.5"), 3250, D("50.5")), (2, 2013, "family", D("3300"), D("0"), D("3300"), 3300, D("0")),
        (2, 2019, "family", D("0"), D("1"), D("1"), None, None)]


def test_dormant_members_per_state(spark):
    last = [(1, "2014-01-01"), (2, "2013-12-31T23:59:59"), (3, "2012-01-01"), (3, "2015-01-02"), (4, "2014-06-01"), (5, "2011-01-01")]
    movements = spark.createDataFrame([(m, None, None, day(d)) for m, d in last], MOVEMENTS)
    members = spark.createDataFrame([(1, "NY"), (2, "ny"), (2, "NY"), (2, "CA"), (3, None), (3, "NY")], "member_id long, state string")
    assert rows(dormant_accounts(movements, members, day("2015-01-01"))) == [
        ("CA", 2, day("2013-12-31T23:59:59"), 1), ("NY", 2, day("2013-12-31T23:59:59"), 2), ("NY", 3, day("2012-01-01"), 2), (None, 5, day("2011-01-01"), 1)]


def test_late_claims_triangle(spark):
    """January: 4 at once, 2 after one month, 1 after two. February: 5, then 4. March: 6 so far."""
    counts = {("2014-01", "2014-01"): 4, ("2014-01", "2014-02"): 2, ("2014-01", "2014-03"): 1,
              ("2014-02", "2014-02"): 4, ("2014-02", "2014-01"): 1, ("2014-02", "2014-03"): 4, ("2014-03", "2014-03"): 6}
    claims = [(service, arrival) for (service, arrival), n in counts.items() for _ in range(n)]
    table = [(i, day(f"{s}-10"), day(f"{a}-20")) for i, (s, a) in enumerate(claims)]
    table += [(0, day("2014-03-01"), day("2014-03-30")), (90, None, day("2014-01-01")), (91, day("2014-01-01"), day("2014-04-01")), (None, day("2014-01-01"), day("2014-01-01"))]
    got = late_claims_estimate(spark.createDataFrame(table, "claim_id long, service_start timestamp_ntz, received_at timestamp_ntz"), day("2014-04-01"))
    # Growth after the first month: (6 + 9) / (4 + 5); after the second: 7 / 6.
    want = [("2014-01", 7, 2, 1.0, 7.0), ("2014-02", 9, 1, 7 / 6, 9 * 7 / 6), ("2014-03", 6, 0, 15 / 9 * 7 / 6, 6 * 15 / 9 * 7 / 6)]
    for found, expected in zip(rows(got), want, strict=True):
        assert found == pytest.approx(expected)


def test_lapse_probability_looks_at_earlier_years_only(spark, tmp_path):
    """Members pay in every month; those who stop in autumn pay nothing in the year after."""
    table = []
    for member in range(60):
        for year in range(2010, 2015):
            months = 12 if (member + year) % 5 else 8
            if (member + year - 1) % 5 or year == 2010:
                table += [(member, D("10"), "ContEmployee", dt.datetime(year, m, 1 + member % 20)) for m in range(1, months + 1)]
    whole = spark.createDataFrame(table, MOVEMENTS)
    got = contribution_lapse(whole, 2013, str(tmp_path))
    known = spark.createDataFrame([r for r in table if r[3].year <= 2013] + [(1, D("1"), "ContEmployer", day("2016-01-01"))], MOVEMENTS)
    again = contribution_lapse(known, 2013, str(tmp_path / "again"))
    assert rows(got.select("member_id", "lapse_probability")) == rows(again.select("member_id", "lapse_probability"))
    assert all(r.lapsed is None for r in again.collect())
    assert all((r.lapse_probability > 0.5) == r.lapsed for r in got.collect())
    quality = read_current(spark, f"{tmp_path}/quality").first()
    assert quality.area_under_roc == 1.0 and 0 < quality.lapsed_share < 0.5
    first = contribution_lapse(whole, 2010, str(tmp_path / "first")).collect()
    assert first and all(0 <= r.lapse_probability <= 1 for r in first)


def test_pseudonyms_depend_on_the_secret(spark, tmp_path):
    claims = spark.createDataFrame([(1, 7, 0, "Dental", day("2013-02-03")), (2, 7, 0, None, None), (3, 7, 1, "Vision", day("2014-01-01")), (4, 8, 0, "Dental", None)],
                                   "claim_id long, member_id long, dependent_id int, claim_type string, service_start timestamp_ntz")
    claims = claims.selectExpr("*", "cast(1.5 as decimal(18,3)) repriced_amount", "cast(null as decimal(18,3)) patient_amount")
    persons = spark.createDataFrame([(7, 0, 1920, "F", "ny"), (7, 1, 1926, None, "ny")], "member_id long, dependent_id int, dependent_birth_year int, dependent_gender string, state string")
    secret = b"a made-up secret"
    got = deidentified_claims(claims, persons, secret, day("2015-01-01"))
    table = got.collect()
    assert sorted(map(str, (r[1:] for r in table))) == sorted(map(str, [
        (2013, 90, "F", "ny", "Dental", D("1.500"), None), (None, 90, "F", "ny", None, D("1.500"), None), (2014, 89, None, "ny", "Vision", D("1.500"), None)]))
    assert len({r.person_key for r in table}) == 2
    assert rows(got) == rows(deidentified_claims(claims, persons, secret, day("2015-01-01")))
    other = deidentified_claims(claims, persons, b"another", day("2015-01-01")).collect()
    assert not {r.person_key for r in table} & {r.person_key for r in other}
    plan = got._jdf.queryExecution().toString()
    assert "made-up" not in plan and secret.hex() not in plan


def test_tenure_counts_fractions_of_a_second(spark):
    start = spark.createDataFrame([(day("2014-06-01T00:00:00.500"),), (day("2014-06-01"),)], "start timestamp_ntz")
    assert [r[0] for r in start.select(tenure_months("start", day("2015-01-01"))).collect()] == [6, 7]


def test_reports_from_text_folders(spark, tmp_path):
    feeds = {"members": "MemberID,State,Zip,Gender,BirthYear,Date\n7,NY,10001,F,1980,2012-01-15\n",
             "dependents": '7,00,Self,1980,F,,\n7,1,Child,2010,"M\\,,\n',
             "claims": "1,7,01,Dental,,,2013-02-03,,10.00,5.00\n2,7,0,Vision,,,2013-02-04,,1,2.5\n",
             "claim_details": "1,10000\n1,10001\n2,10000\n",
             "transactions": "7,20.000,ContEmployee,2013-02-01\n7,5.000,ContEmployer,2013-02-11\n7,-1.5,Fee,2013-02-01\n"}
    for feed, text in feeds.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "part.csv").write_text(text)
    folders, out = {feed: str(tmp_path / feed) for feed in feeds}, str(tmp_path / "out")
    for as_of, ages in ((day("2015-01-01"), (5, 35)), (day("2020-01-01"), (10, 40))):
        got = rows(runs.csv_report_run(spark, folders, f"{out}/reports", as_of))
        assert got == sorted([("monthly_member_visits", 7, 1, None, "2013-02", 1, None, None), ("monthly_member_visits", 7, 0, None, "2013-02", 1, None, None),
                              ("monthly_visits_by_age", None, None, ages[0], "2013-02", 2, None, None),
                              ("monthly_visits_by_age", None, None, ages[1], "2013-02", 1, None, None),
                              ("monthly_balance_vs_spend", 7, None, None, "2013-02", None, 23.5, 7.5)], key=str)
    features = runs.csv_feature_run(spark, folders, f"{out}/features", 2013, day("2015-01-01")).collect()
    assert sorted((r.amount, r.gap_days, r.age, r.state, r.tenure_months, r.num_dependents) for r in features) == [
        (D("5.000"), 10, 35, "NY", 35, 1), (D("20.000"), 0, 35, "NY", 35, 1)]
    assert runs.csv_feature_run(spark, folders, f"{out}/features", 2011, day("2015-01-01")).count() == 0
