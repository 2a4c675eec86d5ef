"""State kept between runs: new feed files continue it, replaced ones start it afresh, others change nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from hsaflow.plans import jobs

TRANSACTIONS = "member_id bigint, amount string, category string, payment_date string, received_at timestamp_ntz"
CLAIMS = ("claim_id bigint, member_id bigint, dependent_id string, claim_type string, date_received string, date_processed string, "
          "service_start string, service_end string, repriced_amount string, patient_amount string, received_at timestamp_ntz")


def add(spark, folder, feed, rows, schema, mode="append"):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).parquet(f"{folder}/{feed}.parquet")


def movement(member, amount, day="2013-05-01"):
    return member, amount, "Fee", day, dt.datetime(2013, 5, 2)


def stored(spark, folder):
    return sorted((r.member_id, str(r.amount)) for r in jobs.incremental_load_transactions(spark, folder).collect())


@pytest.fixture()
def folder(spark, tmp_path):
    add(spark, tmp_path, "transactions", [movement(7, "10.000"), movement(8, "1.000")], TRANSACTIONS)
    return str(tmp_path)


def test_stopped_load_is_repeated(spark, folder):
    """Files noted as begun but not as done are loaded again, with the same result."""
    state = jobs.kept_state(spark, "incremental_load_transactions/20140101T000000", folder, ["transactions"])
    assert len(state.new["transactions"]) == 1
    assert len(jobs.kept_state(spark, "incremental_load_transactions/20140101T000000", folder, ["transactions"]).new["transactions"]) == 1
    assert stored(spark, folder) == [(7, "10.000"), (8, "1.000")]


def test_claims_with_new_lines_are_loaded_again(spark, tmp_path):
    def claim(number, processed="2013-03-01"):
        return number, 7, "00", "Dental", None, processed, "2013-02-01", None, "5.00", "1.00", dt.datetime(2013, 3, 2)

    def codes():
        return sorted((r.claim_id, r.cpt_code) for r in jobs.incremental_load_claims(spark, str(tmp_path)).collect())
    add(spark, tmp_path, "claims", [claim(1), claim(2), claim(3)], CLAIMS)
    add(spark, tmp_path, "claim_details", [(1, "10000"), (2, "20000")], "claim_id bigint, cpt_code string")
    assert codes() == [(1, "10000"), (2, "20000")]
    add(spark, tmp_path, "claim_details", [(2, "20001"), (3, "30000"), (4, "40000")], "claim_id bigint, cpt_code string")
    assert codes() == [(1, "10000"), (2, "20001"), (3, "30000")]
    add(spark, tmp_path, "claims", [claim(4)], CLAIMS)
    assert codes() == [(1, "10000"), (2, "20001"), (3, "30000"), (4, "40000")]
