"""Worked examples of the report and feature definitions, on rows built here."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from hsaflow.operators import aggregates, cadence, ranking
from hsaflow.plans import jobs
from hsaflow.sources.feeds import Feeds

TX_SCHEMA = ("member_id bigint, amount decimal(18,3), category string, payment_date timestamp_ntz, "
             "received_at timestamp_ntz")


def _tx(spark, rows):
    return spark.createDataFrame(rows, TX_SCHEMA)


def _deposits(spark, member, dates, category="ContEmployee"):
    return [(member, Decimal("10.000"), category, dt.datetime(2013, m, d), None) for m, d in dates]


def test_cadence_worked_examples(spark):
    rows = (_deposits(spark, 1, [(1, 1), (1, 15), (2, 1), (2, 4)])       # irregular
            + _deposits(spark, 2, [(3, 1)])                            # single
            + _deposits(spark, 3, [(1, 4), (1, 18), (2, 1)])           # fortnightly
            + _deposits(spark, 4, [(1, 31), (3, 1), (3, 1)]))          # same day
    tx = _tx(spark, rows)
    flags = cadence.deposit_flag(tx, 2013).orderBy("member_id", "seq").collect()
    by_member = {}
    for r in flags:
        by_member.setdefault(r.member_id, []).append((r.gap_days, r.deposit, r.std_dev))
    assert [g for g, _, _ in by_member[1]] == [0, 14, 17, 3]
    assert [f for _, f, _ in by_member[1]] == ["Y", "N", "N", "Y"]
    assert math.isclose(by_member[1][0][2], math.sqrt(51))
    assert by_member[2] == [(0, "Y", 0.0)]
    assert [f for _, f, _ in by_member[3]] == ["Y", "N", "N"] and math.isclose(by_member[3][0][2], math.sqrt(43))
    assert [g for g, _, _ in by_member[4]] == [0, 29, 0] and [f for _, f, _ in by_member[4]] == ["Y", "N", "Y"]
    means = {r.member_id: (r.deposits, r.gap_sum, r.avg_gap_days) for r in cadence.mean_gap(tx, 2013).collect()}
    assert means == {1: (4, 34, 8), 2: (1, 0, 0), 3: (3, 28, 9), 4: (3, 29, 9)}


def test_gaps_ignore_other_years_and_categories(spark):
    rows = (_deposits(spark, 1, [(1, 10)]) + [(1, Decimal("5.000"), "ContEmployer", dt.datetime(2012, 12, 30), None),
                                             (1, Decimal("5.000"), "DistNormal", dt.datetime(2013, 1, 5), None),
                                             (1, Decimal("5.000"), "contemployee", dt.datetime(2013, 1, 6), None)])
    got = cadence.deposit_gaps(_tx(spark, rows), 2013).collect()
    assert [(r.seq, r.gap_days) for r in got] == [(1, 0)]


def test_yearly_flag_example(spark):
    totals = [(1, 2008, 100.0), (1, 2009, 100.0), (1, 2011, 150.0), (1, 2012, None), (1, 2013, -20.0),
              (1, 2014, -10.0), (1, 2015, -30.0)]
    df = spark.createDataFrame(totals, "member_id bigint, year int, total double")
    got = aggregates.yearly_increase_flag(df).orderBy("year").collect()
    assert [r.is_maxed for r in got] == ["T", "F", "T", "F", "T", "T", "F"]


def test_top_k_ties_break_by_code(spark):
    rows = [(30, code, 1) for code in "ABCDEFGHIJK"] + [(40, None, 5), (40, "Z", 5)]
    df = spark.createDataFrame(rows, "age int, cpt_code string, cases bigint")
    top = ranking.top_k_per_group(df, "age", [F.col("cases").desc(), F.col("cpt_code").asc_nulls_last()], 10)
    got = sorted((r.age, r.cpt_code) for r in top.collect() if r.age == 30)
    assert [c for _, c in got] == list("ABCDEFGHIJ")
    assert [r.cpt_code for r in top.where("age = 40").orderBy(F.col("cpt_code").asc_nulls_last()).collect()] == ["Z", None]


def test_year_thirds(spark):
    from hsaflow.functions.dates import year_third
    df = spark.createDataFrame([(dt.datetime(2013, m, 1),) for m in (4, 5, 8, 9)] + [(None,)], "d timestamp_ntz")
    assert [r[0] for r in df.select(year_third("d")).collect()] == ["1", "2", "2", "3", "0"]


def test_tenure_counts_whole_months(spark):
    from hsaflow.functions.dates import tenure_months
    df = spark.createDataFrame([(dt.datetime(2005, 1, 31),), (dt.datetime(2014, 12, 1, 10),),
                                (dt.datetime(2014, 7, 1),), (None,)], "d timestamp_ntz")
    assert [r[0] for r in df.select(tenure_months("d", dt.datetime(2015, 1, 1))).collect()] == [119, 0, 6, None]
    january = df.select(tenure_months("d", dt.datetime(2015, 1, 1), january_start=True)).collect()
    assert [r[0] for r in january] == [119, 11, 12, None]


def test_contribution_dates_are_parsed_in_one_test(spark, small_dir, capsys):
    """Each test of a date parses its text again for every row of the feed."""
    cadence.deposits(Feeds(spark, small_dir).transactions(), 2013).explain()
    (kept,) = [line for line in capsys.readouterr().out.splitlines() if "Filter (" in line]
    assert kept.count("RLIKE(trim(payment_date") == 1


def test_deposits_of_several_years(spark):
    days = [(2011, 12, 31), (2012, 1, 1), (2012, 12, 31), (2013, 6, 1), (2014, 1, 1)]
    paid = _tx(spark, [(1, Decimal("5.000"), "ContEmployer", day and dt.datetime(*day), None) for day in [*days, None]])
    assert sorted(r.year for r in cadence.deposits(paid, {2012, 2014}).collect()) == [2012, 2012, 2014]
    assert sorted(r.year for r in cadence.deposits(paid, 2012).collect()) == [2012, 2012]
    assert cadence.deposits(paid, None).count() == 5


def test_keyed_rows_are_brought_together_before_their_monthly_sums(spark, small_dir, capsys):
    """Partial sums of rows dealt out by their own key are as many as the rows, and would double a task's memory."""
    jobs.monthly_balance_vs_spend_keyed(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "REPARTITION_BY_COL" in plan and "partial_sum" not in plan.split("REPARTITION_BY_COL")[1]
