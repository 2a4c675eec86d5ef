"""Parsing rules and raw-line routing on hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hsaflow.functions.parsing import clean_text, parse_money, parse_person_id, parse_timestamp
from hsaflow.sources.feeds import type_transactions


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_timestamps(spark):
    got = _one(spark, ["2012-08-07 09:04:31.286", "2012-08-07 09:04:31", "2013-12-20", " 2013-12-20 ",
                       "2013-02-30", "2013-13-01 00:00:00.000", "2013-1-5 00:00:00.000", "13/02/2013",
                       "0000-00-00 00:00:00.000", "2013-01-05 24:00:00", "", None, "TBD"], parse_timestamp)
    assert got[:4] == [dt.datetime(2012, 8, 7, 9, 4, 31, 286000), dt.datetime(2012, 8, 7, 9, 4, 31),
                       dt.datetime(2013, 12, 20), dt.datetime(2013, 12, 20)]
    assert got[4:] == [None] * 9


def test_money(spark):
    got = _one(spark, ["-17.450", "95.88", "12", " 40.000", "12,50", "$95.88", "12.3.4", "NaN", "abc",
                       "1.2345", "", None], parse_money)
    assert got[:4] == [Decimal("-17.450"), Decimal("95.880"), Decimal("12.000"), Decimal("40.000")]
    assert got[4:] == [None] * 8


def test_person_ids_and_text(spark):
    assert _one(spark, ["02", "2", " 10 ", "0", "x1", "", None], parse_person_id) == [2, 2, 10, 0, None, None, None]
    assert _one(spark, ["  a b ", "", "   ", None, "Self"], clean_text) == ["a b", None, None, None, "Self"]


def test_sample_movement_and_header(spark):
    # Rows shaped like the transaction feed, with a repeated header and a bad amount.
    raw = spark.createDataFrame(
        [(8101, "-17.450", "DistNormal", "2013-04-02 00:00:00.000", None),
         (None, "Amount", "Category", "PaymentAvailableDate", None),
         (9, "abc", "ContEmployee", "2013-01-01 00:00:00.000", None)],
        "member_id bigint, amount string, category string, payment_date string, received_at timestamp")
    rows = sorted(type_transactions(raw).collect(), key=lambda r: r.member_id)
    assert [(r.member_id, r.amount, r.category) for r in rows] == [
        (9, None, "ContEmployee"), (8101, Decimal("-17.450"), "DistNormal")]


def test_command_line_lists_every_job(capsys):
    from hsaflow.__main__ import available_jobs, main
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(available_jobs()) >= 70
