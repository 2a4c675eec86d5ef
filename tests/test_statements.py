"""Account statements, care episodes and report corrections against results worked out by hand.

All members, movements and claims are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hsaflow.operators.accounts import yearly_account_statement
from hsaflow.operators.aggregates import report_corrections
from hsaflow.operators.episodes import care_episodes

CLAIMS = ("claim_id long, member_id long, dependent_id int, claim_type string, date_processed timestamp_ntz, service_start timestamp_ntz, "
          "service_end timestamp_ntz, repriced_amount decimal(18,3), patient_amount decimal(18,3), received_at timestamp_ntz")
MOVEMENTS = "member_id long, amount decimal(18,3), category string, payment_date timestamp_ntz, received_at timestamp_ntz"


def day(text):
    return text and dt.datetime.fromisoformat(text)


def claim(number, member, start, end=None, amount=None, person=0, processed="2014-01-01", received=None):
    return number, member, person, None, day(processed), day(start), day(end), None, amount and D(amount), day(received)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_statement_has_years_without_movements(spark):
    movements = spark.createDataFrame([
        (1, D("100"), "ContEmployee", day("2011-03-01"), None), (1, D("-30"), "DistNormal", day("2011-12-31T23:59:59"), None),
        (1, D("7"), "fee", day("2013-01-01"), None), (1, D("2"), None, day("2013-05-01"), None), (1, D("-1"), "Fee", day("2013-05-01"), None),
        (1, D("9"), "Interest", day("2014-01-01"), None), (2, None, "Fee", day("2012-01-01"), None), (None, D("5"), "Fee", day("2012-01-01"), None)], MOVEMENTS)
    claims = spark.createDataFrame([claim(1, 1, "2012-02-02", amount="40"), claim(2, 1, "2010-02-02", amount="8"), claim(3, 1, None, amount="8"),
                                    claim(4, 1, "2012-12-02")], CLAIMS)
    zero = D("0")
    assert rows(yearly_account_statement(movements, claims, 2013)) == [
        (1, 2011, zero, D("100"), zero, D("-30"), zero, zero, zero, D("70"), zero),
        (1, 2012, D("70"), zero, zero, zero, zero, zero, zero, D("70"), D("40")),
        (1, 2013, D("70"), zero, zero, zero, zero, D("-1"), D("9"), D("78"), zero)]


def test_episodes_join_claims_up_to_the_gap(spark):
    claims = spark.createDataFrame([
        claim(1, 7, "2013-01-01T23:00:00", "2013-03-01", "5"), claim(2, 7, "2013-01-10", "2013-01-05"),      # ends before it starts: one day, inside the first
        claim(3, 7, "2013-03-31", amount="2"),                                                             # 30 days after the first claim's end
        claim(4, 7, "2013-05-01"),                                                                         # 31 days later
        claim(5, 7, "2013-05-01", person=1), claim(5, 7, "2013-05-02", "2013-08-01", "1", 1, "2013-01-01"),  # an earlier version names the end
        claim(6, None, "2013-05-01"), claim(7, 7, None), claim(8, 7, "2013-05-01", person=None)], CLAIMS)
    date = dt.date.fromisoformat
    assert rows(care_episodes(claims)) == [
        (7, 0, 1, date("2013-01-01"), date("2013-03-31"), 3, D("7")), (7, 0, 2, date("2013-05-01"), date("2013-05-01"), 1, None),
        (7, 1, 1, date("2013-05-01"), date("2013-08-01"), 1, None)]


def test_corrections_list_what_changed(spark):
    def paid(member, amount, received):
        return member, amount and D(amount), "Fee", day("2014-02-03"), day(received)
    movements = spark.createDataFrame([
        paid(1, "10", None), paid(1, "5", "2014-08-01"), paid(2, "10", "2014-01-01"), paid(2, None, "2014-08-01"), paid(3, "1", "2014-01-01"),
        paid(4, None, "2014-01-01"), paid(4, "0", "2014-07-01"), paid(5, "1", "2014-01-01"), paid(5, "1", "2015-01-01")], MOVEMENTS)
    claims = spark.createDataFrame([claim(m, m, "2014-02-09", amount="3", received="2014-03-01" if m != 3 else "2014-09-01") for m in range(1, 6)], CLAIMS)
    published, now = day("2014-07-01"), day("2015-01-01")
    assert rows(report_corrections(movements, claims, published, now)) == [
        (1, "2014-02", "corrected", 15.0, 3.0, 10.0, 3.0), (3, "2014-02", "added", 1.0, 3.0, None, None), (4, "2014-02", "corrected", 0.0, 3.0, None, 3.0)]
    assert rows(report_corrections(movements, claims, now, now)) == []
