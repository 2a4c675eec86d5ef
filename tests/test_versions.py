"""Versions, repeats, replaced feeds and future dates, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt

from hsaflow.functions.dates import tenure_months
from hsaflow.operators.aggregates import processing_within
from hsaflow.plans import jobs, keyed

CLAIMS = ("claim_id bigint, member_id bigint, dependent_id int, claim_type string, date_received timestamp_ntz, "
          "date_processed timestamp_ntz, service_start timestamp_ntz, service_end timestamp_ntz, "
          "repriced_amount decimal(18,3), patient_amount decimal(18,3), received_at timestamp_ntz")
TRANSACTIONS = "member_id bigint, amount string, category string, payment_date string, received_at timestamp_ntz"


def _claims(spark):
    from decimal import Decimal
    day = lambda d: dt.datetime(2014, 3, d)
    first = (1, 5, 1, "Dental", day(1), day(3), day(1), day(1), Decimal(90), Decimal(70), day(4))
    later = (1, 5, 1, "Vision", day(1), day(9), day(1), day(1), Decimal(90), Decimal(20), day(9))
    return spark.createDataFrame([first, first, later], CLAIMS)


def test_tenure_of_accounts_that_open_later(spark):
    rows = [(dt.datetime(2015, 1, 15),), (dt.datetime(2015, 1, 1),), (dt.datetime(2014, 12, 15),), (dt.datetime(2013, 12, 31),)]
    got = spark.createDataFrame(rows, "start timestamp_ntz").select(tenure_months("start", dt.date(2015, 1, 1))).collect()
    assert [r[0] for r in got] == [-1, 0, 0, 12]


def test_categories_with_underscores_survive_storage(spark):
    table = spark.createDataFrame([(7, "Cont_Other", dt.datetime(2013, 5, 1), 3.5, 1)],
                                  "member_id bigint, category string, payment_date timestamp_ntz, amount double, collapsed bigint")
    assert keyed.scan_table(keyed.with_row_key(table, "transactions"), "transactions").collect() == table.collect()


def test_replaced_feed_gets_its_own_state(spark, tmp_path):
    def load(amount):
        row = (7, amount, "Fee", "2013-05-01", dt.datetime(2013, 5, 2))
        spark.createDataFrame([row], TRANSACTIONS).write.mode("overwrite").parquet(str(tmp_path / "transactions.parquet"))
        return [str(r.amount) for r in jobs.incremental_load_transactions(spark, str(tmp_path)).collect()]
    first = load("10.000")
    folder = jobs.kept_state(spark, "x", str(tmp_path), ["transactions"]).folder
    assert folder == jobs.kept_state(spark, "x", str(tmp_path), ["transactions"]).folder
    assert load("250.000") != first and folder != jobs.kept_state(spark, "x", str(tmp_path), ["transactions"]).folder
