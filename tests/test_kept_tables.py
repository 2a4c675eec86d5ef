"""Yearly deliveries into kept tables, member segments and expected expenses, on feeds made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from decimal import Decimal as D

import pytest

from hsaflow.plans import expenses, keyed, runs
from hsaflow.plans.deliveries import load_deliveries
from hsaflow.plans.segments import VALUES, saver_segments
from hsaflow.sinks.snapshots import read_current
from hsaflow.sources.feeds import Feeds

CLAIMS = ("claim_id long, member_id long, dependent_id int, claim_type string, date_received timestamp_ntz, date_processed timestamp_ntz, "
          "service_start timestamp_ntz, service_end timestamp_ntz, repriced_amount decimal(18,3), patient_amount decimal(18,3), received_at timestamp_ntz")
MOVEMENTS = "member_id long, amount decimal(18,3), category string, payment_date timestamp_ntz, received_at timestamp_ntz"


def day(text):
    return text and dt.datetime.fromisoformat(text)


class MadeUpFeeds(Feeds):
    """Feeds with rows of the test instead of files."""

    def __init__(self, spark, movements, claims=(), lines=()):
        self.spark = spark
        self.rows = {"transactions": spark.createDataFrame(list(movements), MOVEMENTS), "claims": spark.createDataFrame(list(claims), CLAIMS),
                     "claim_details": spark.createDataFrame(list(lines), "claim_id long, cpt_code string")}

    def transactions(self):
        return self.rows["transactions"]

    def claims(self):
        return self.rows["claims"]

    def claim_details(self):
        return self.rows["claim_details"]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def paid(amount, paid_at, received, category="Fee", member=1):
    return member, amount and D(amount), category, day(paid_at), day(received)


def test_deliveries_add_to_the_kept_tables(spark, tmp_path):
    base = str(tmp_path)
    first = [paid("5", "2011-01-01", None), paid("1", "2011-01-01", "2012-01-01"), paid("2", "2011-01-01", "2012-12-31T23:59:59.5"), paid("3", "2012-01-01", "2012-05-01"),
             paid("9", None, "2012-05-01"), paid("9", "2012-01-01", "2012-05-01", member=None)]
    claims = [(i, 1, 0, None, None, day("2012-03-01"), None, None, None, D(amount), day(received))
              for i, amount, received in ((1, "10", "2012-04-01"), (2, "4", "2012-04-01"), (1, "7", "2013-04-01"))]
    lines = [(1, "99213"), (1, "99214")]
    early = [("claims", 2012, 3 - 1, 0, 1, 0, 1, D("10")), ("transactions", 0, 1, 0, 1, 0, 1, D("5")), ("transactions", 2012, 4, 1, 1, 1, 2, D("5"))]
    assert rows(load_deliveries(MadeUpFeeds(spark, first, claims[:2], lines), base)) == early
    table = rows(runs.read_keyed_table(spark, f"{base}/transactions", "transactions"))
    assert [(r[2], r[3]) for r in table] == [(day("2011-01-01"), D("2")), (day("2012-01-01"), D("3"))]
    versions = len(list((tmp_path / "transactions").iterdir()))
    assert rows(load_deliveries(MadeUpFeeds(spark, first, claims[:2], lines), base)) == early  # offered again: nothing happens
    assert len(list((tmp_path / "transactions").iterdir())) == versions
    later = [*first, paid("20", "2012-01-01", "2013-01-01"), paid(None, "2013-01-01", "2013-01-01")]
    want = sorted([*early, ("claims", 2013, 2, 0, 0, 1, 1, D("7")), ("transactions", 2013, 2, 0, 1, 1, 3, D("22"))], key=str)
    assert rows(load_deliveries(MadeUpFeeds(spark, later, claims, lines), base)) == want
    # A late file adds a row to the year 2012: that delivery and the one after it are loaded again.
    grown = [*later, paid("6", "2012-06-01", "2012-07-01")]
    got = rows(load_deliveries(MadeUpFeeds(spark, grown, claims, lines), base))
    assert got == rows(load_deliveries(MadeUpFeeds(spark, grown, claims, lines), f"{base}/afresh"))
    assert ("transactions", 2013, 2, 0, 1, 1, 4, D("28")) in got


def saver(member, *days):
    return [(member, D("1"), "ContEmployee", dt.datetime(2013, 1, 1) + dt.timedelta(d), None) for d in days]


def test_segments_are_as_tight_as_the_best_grouping(spark):
    patterns = [(0,), (0, 30), (0, 30, 60, 90), (0, 7, 14, 21, 28, 35), (0, 200), (0, 1, 2, 3, 4, 5, 6), (3, 100, 110)]
    table = [row for member in range(10) for row in saver(member, *patterns[member % 7])]
    got = saver_segments(spark.createDataFrame(table, MOVEMENTS), 2013, 3).collect()
    by_values = {tuple(r[v] for v in VALUES): r.segment for r in got}
    assert len(got) == 10 and len(by_values) == 7 and {r.segment for r in got} == {1, 2, 3}
    points = [[math.log1p(r[v]) for v in VALUES] for r in got]

    def spread(segments):
        total = 0.0
        for segment in set(segments):
            own = [p for p, s in zip(points, segments) if s == segment]
            middle = [sum(axis) / len(own) for axis in zip(*own)]
            total += sum((a - b) ** 2 for p in own for a, b in zip(p, middle))
        return total
    number = {values: i for i, values in enumerate(by_values)}
    which = [number[tuple(r[v] for v in VALUES)] for r in got]
    best = min(spread([grouping[i] for i in which]) for grouping in itertools.product(range(3), repeat=7) if len(set(grouping)) == 3)
    assert spread([r.segment for r in got]) == pytest.approx(best)


@pytest.mark.parametrize("members", [0, 1, 3])
def test_few_different_members_have_segments_of_their_own(spark, members):
    table = [row for m in range(members) for row in saver(m, *range(0, m + 1)) + saver(m + 10, *range(0, m + 1))]
    got = saver_segments(spark.createDataFrame(table, MOVEMENTS), 2013, 3).collect()
    assert len(got) == 2 * members
    assert sorted({(r.deposits, r.segment) for r in got}) == [(m + 1, m + 1) for m in range(members)]


def test_expected_expenses_lie_between_household_and_group(spark, tmp_path):
    """Two years; members 1 and 2 spend about the same every year, so their own averages count almost fully."""
    spent = {(1, 2012): "100", (1, 2013): "120", (2, 2012): "900", (2, 2013): "880", (1, 2014): "7"}
    claims = [(i, member, 0, None, None, day("2012-01-01"), day(f"{year}-05-01"), None, None, D(amount), day(f"{year}-06-01"))
              for i, ((member, year), amount) in enumerate(spent.items())]
    late = (99, 2, 0, None, None, None, day("2013-05-01"), None, None, D("5000"), day("2014-01-01"))
    unknown = (98, 2, 0, None, None, None, day("2013-05-01"), None, None, D("5000"), None)
    members = spark.createDataFrame([(1,), (2,), (2,), (None,)], "member_id long")
    persons = spark.createDataFrame([(1, 0), (2, 0)], "member_id long, dependent_id int")
    got = rows(expenses.next_year_expenses(spark.createDataFrame([*claims, late, unknown], CLAIMS), members, persons, 2013, str(tmp_path)))
    # Averages 110 and 890 around 500: spread 390² = 152,100. Years differ by 20 in each household: noise 200 / 2 = 100.
    share = 1 - 100 / 152_100
    assert got == [(1, D("7"), round(500 - share * 390, 2)), (2, D("0"), round(500 + share * 390, 2))]
    assert read_current(spark, f"{tmp_path}/quality").first().members == 2
    again = rows(expenses.next_year_expenses(spark.createDataFrame(claims[:4], CLAIMS), members, persons, 2013, str(tmp_path)))
    assert again == [(1, None, got[0][2]), (2, None, got[1][2])]
    none = expenses.next_year_expenses(spark.createDataFrame([], CLAIMS), members, persons, 2013, str(tmp_path))
    assert rows(none) == [(1, None, 0.0), (2, None, 0.0)]


def test_a_merge_shuffles_the_stored_table_once(spark, tmp_path):
    """The stored rows and the batch are dealt out once, in the ranges in which the table is then written."""
    def made(amount):
        return "'Fee' category", "timestamp_ntz'2013-01-01' payment_date", f"cast({amount} as decimal(18,3)) amount", "0L collapsed"

    base = str(tmp_path / "table")
    runs.write_keyed_table(spark.range(100).selectExpr("id member_id", *made(1)), "transactions", base)
    batch = spark.range(90, 120).selectExpr("id member_id", *made(2))
    merged = keyed.merge_batch(runs.read_keyed_table(spark, base, "transactions"), batch, keyed.TRANSACTIONS_KEY)
    assert merged._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.member_id, int(r.amount)) for r in merged.collect()) == [(m, 1 if m < 90 else 2) for m in range(120)]
