"""Plan shape: no cartesian products, no Python evaluation, no unpartitioned windows."""

from __future__ import annotations

import inspect
import re

import pytest

from hsaflow.plans import jobs

SKIP = {"output_dir", "kept_state",
        # Pseudonyms are made by a Python function on purpose: a built-in one would show the secret in the plan.
        "deidentified_claims"}
# Jobs that write run actions when called; their plans are checked through the pure jobs they reuse.
WRITING = {"rejected_records", "load_member_table", "load_claims_table", "load_transactions_table",
           "scan_member_table", "scan_claims_table", "scan_transactions_table", "load_warehouse",
           "incremental_load_transactions", "incremental_load_claims", "write_csv", "file_report_run",
           "keyed_report_run", "deposit_cadence_features", "write_features_by_member", "write_features_by_bucket",
           "monthly_member_visits", "load_warehouse_from_lines"}
PURE = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in SKIP | WRITING)


@pytest.mark.parametrize("query", PURE)
def test_plan_shape(spark, small_dir, query):
    plan = getattr(jobs, query)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{query} plans a {bad}"
    lines = [ln for ln in plan.splitlines() if ln.strip()]
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            above = " ".join(lines[max(0, i - 2):i])
            assert not re.search(r"\bWindow \[", above), f"{query} has a window without partition keys"


def test_filters_reach_the_scan(spark, small_dir):
    plan = jobs.read_transactions(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(member_id)]" in plan
    plan = jobs.monthly_patient_spend(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<claim_id:bigint,member_id:bigint,service_start:string,patient_amount:string>" in plan


def test_broadcasts_only_from_measured_sizes():
    from hsaflow.session import BROADCAST_LIMIT_BYTES, scaled_settings
    conf = scaled_settings(8)
    assert conf["spark.sql.autoBroadcastJoinThreshold"] == "-1"
    assert conf["spark.sql.adaptive.autoBroadcastJoinThreshold"] == str(BROADCAST_LIMIT_BYTES)
    assert conf["spark.sql.adaptive.enabled"] == "true" and conf["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_no_broadcast_before_sizes_are_measured(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = jobs.patient_claims(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    initial = plan.split("== Initial Plan ==")[-1]
    assert "BroadcastHashJoin" not in initial and "SortMergeJoin" in initial
