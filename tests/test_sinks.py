"""Text output, versioned folders, incremental loads and bucketed feature files."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hsaflow.plans import jobs, keyed, runs
from hsaflow.sinks.snapshots import committed_versions, read_current


def test_csv_round_trip_and_refusal(spark, small_dir, tmp_path):
    report = jobs.monthly_member_visits(spark, small_dir)
    base = str(tmp_path / "visits")
    back = runs.write_report_csv(report, base)
    assert Counter(back.collect()) == Counter(report.collect())
    first = committed_versions(spark, base)
    with pytest.raises(FileExistsError):
        runs.write_report_csv(report, base, replace=False)
    assert committed_versions(spark, base) == first
    runs.write_report_csv(report, base)
    assert len(committed_versions(spark, base)) == 2


def test_incremental_load_is_idempotent(spark, tmp_path):
    schema = ("member_id bigint, amount decimal(18,3), category string, payment_date timestamp_ntz, "
              "received_at timestamp_ntz")
    t1, t2 = dt.datetime(2013, 1, 1), dt.datetime(2013, 2, 1)
    old = spark.createDataFrame([(1, Decimal("5.000"), "Fee", t1, None), (1, Decimal("7.000"), "Fee", t2, None)], schema)
    new = spark.createDataFrame([(1, Decimal("9.000"), "Fee", t2, None), (2, Decimal("1.000"), "Fee", t1, None),
                                 (None, Decimal("1.000"), "Fee", t1, None)], schema)
    base = str(tmp_path / "tx")
    runs.incremental_load(spark, base, keyed.load_transactions_table(old), "transactions")
    runs.incremental_load(spark, base, keyed.load_transactions_table(new), "transactions")
    once = sorted(runs.read_keyed_table(spark, base, "transactions").collect())
    runs.incremental_load(spark, base, keyed.load_transactions_table(new), "transactions")
    twice = sorted(runs.read_keyed_table(spark, base, "transactions").collect())
    assert once == twice
    assert [(r.member_id, r.payment_date, r.amount) for r in once] == [
        (1, t1, Decimal("5.000")), (1, t2, Decimal("9.000")), (2, t1, Decimal("1.000"))]


def test_row_keys_decode(spark):
    keys = spark.createDataFrame([("member", "100_02"), ("transactions", "9_Cont_Employee_2013-01-01"),
                                  ("transactions", None), ("claims", "1__2013-01-01")],
                                 "table_name string, row_key string")
    got = {r.row_key: (r.part1, r.part2, r.part3) for r in keyed.decode_row_keys(keys).collect()}
    assert got["100_02"] == ("100", "02", None)
    assert got["9_Cont_Employee_2013-01-01"] == (None, None, None)
    assert got[None] == (None, None, None)
    assert got["1__2013-01-01"] == ("1", "", "2013-01-01")


def test_feature_buckets_are_stable_and_whole(spark, small_dir, tmp_path):
    features = jobs._features(jobs.Feeds(spark, small_dir), 2013)
    a = sorted(runs.write_features_by_bucket(features, str(tmp_path / "a"), 16).collect())
    b = sorted(runs.write_features_by_bucket(features, str(tmp_path / "b"), 16).collect())
    assert a == b
    assert sum(r.rows for r in a) == features.count()
    assert sum(r.members for r in a) == features.select("member_id").distinct().count()


def test_features_by_member_round_trip(spark, small_dir, tmp_path):
    features = jobs._features(jobs.Feeds(spark, small_dir), 2013)
    base = str(tmp_path / "by_member")
    counts = runs.write_features_by_member(features, base)
    back = runs.read_csv(spark, base, runs.FEATURE_SCHEMA)
    assert Counter(back.drop("member").collect()) == Counter(features.collect())
    assert back.where(F.col("member") != F.col("member_id")).count() == 0
    assert sum(r.rows for r in counts.collect()) == features.count()


def test_reload_writes_identical_tables(spark, odd_dir, tmp_path):
    from hsaflow.sinks.snapshots import committed_versions
    from hsaflow.sources.feeds import Feeds
    base = str(tmp_path / "warehouse")
    first = sorted(tuple(r) for r in runs.load_warehouse(Feeds(spark, odd_dir), base).collect())
    second = sorted(tuple(r) for r in runs.load_warehouse(Feeds(spark, odd_dir), base).collect())
    assert first == second
    for table in ("member", "claims", "transactions"):
        old, new = committed_versions(spark, f"{base}/{table}")[-2:]
        a = Counter(tuple(r) for r in spark.read.parquet(old).collect())
        b = Counter(tuple(r) for r in spark.read.parquet(new).collect())
        assert a == b


def test_report_run_fails_when_one_report_cannot_be_written(spark, tmp_path):
    good = spark.createDataFrame([("a", 1)], "s string, n int")
    bad = spark.createDataFrame([("a,b", 1)], "s string, n int")
    with pytest.raises(Exception):
        runs.write_reports(spark, {"good": good, "bad": bad}, str(tmp_path / "reports")).collect()
    assert committed_versions(spark, str(tmp_path / "reports" / "bad")) == []


def test_a_member_stands_in_one_or_two_files(spark, tmp_path):
    """Each file of a keyed table holds a range of members, so that statistics rule out the others."""
    rows = spark.range(40_000).selectExpr("id % 4000 member_id", "'Fee' category", "timestamp_ntz'2013-01-01' + make_dt_interval(cast(id / 4000 as int)) payment_date",
                                          "cast(id as decimal(18,3)) amount", "0L collapsed")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # this small table would fit one file
    try:
        base = str(tmp_path / "table")
        runs.write_keyed_table(rows, "transactions", base)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = read_current(spark, base).groupBy(F.input_file_name().alias("file")).agg(F.min("member_id").alias("low"), F.max("member_id").alias("high")).collect()
    assert len(files) > 5
    assert all(sum(f.low <= member <= f.high for f in files) <= 2 for member in range(0, 4000, 7))
