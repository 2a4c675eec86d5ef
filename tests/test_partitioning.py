"""Results do not depend on how many shuffle partitions a session uses."""

from __future__ import annotations

from collections import Counter

import pytest

from hsaflow.plans import jobs

QUERIES = ["member_timeline", "deposit_cadence_all_years", "latest_claim_versions", "monthly_visits_by_age_keyed",
           "top_procedures_by_age", "feed_quality_summary", "running_balance"]


@pytest.mark.parametrize("query", QUERIES)
def test_same_rows_with_one_or_many_partitions(spark, odd_dir, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = Counter(tuple(r) for r in getattr(jobs, query)(spark, odd_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = Counter(tuple(r) for r in getattr(jobs, query)(spark, odd_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


@pytest.mark.parametrize("query", ["tenure_months", "deposit_gaps", "incremental_load_transactions",
                                   "contributions_in_year", "member_profile"])
def test_same_rows_in_any_session_time_zone(spark, small_dir, query):
    from compare import assert_same
    from hsaflow.plans import jobs_sql
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert_same(getattr(jobs, query)(spark, small_dir), small_dir, getattr(jobs_sql, f"{query.upper()}_SQL"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
