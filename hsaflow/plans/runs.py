"""Jobs that write: the warehouse load, incremental loads, report runs and feature files.

Every output is a new version folder (see :mod:`hsaflow.sinks.snapshots`),
so a rerun after a failure never sees half-written data and never deletes
what it was given. Row counts that a job reports are counted from what was
written, which stays exact when lost tasks or stages are recomputed.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from hsaflow.operators.aggregates import monthly_balance_vs_spend, monthly_member_visits, monthly_visits_by_age
from hsaflow.operators.cadence import FEATURE_COLUMNS, cadence_features
from hsaflow.plans import keyed, reports
from hsaflow.sinks.snapshots import current_version, read_current, write_version
from hsaflow.sinks.text import read_csv, read_csv_folders, write_csv, write_csv_folders
from hsaflow.sources.feeds import Feeds



def write_keyed_table(table_df: DataFrame, table: str, base: str, in_ranges: bool = False) -> str:
    """Store a keyed table as Parquet with its row key, each file holding a range of members in key order.

    A filter on ``member_id`` then reads the one or two files of that range; a member with very many rows is spread over several.
    ``in_ranges`` says that the rows are dealt out that way already, as by :func:`hsaflow.plans.keyed.merge_batch`. The row
    key is made last, from the other columns, so it isn't shuffled.
    """
    keys = keyed.KEY_COLUMNS[table]
    rows = (table_df if in_ranges else table_df.repartitionByRange(*keys)).sortWithinPartitions(*keys)
    return write_version(keyed.with_row_key(rows, table), base, "parquet", {"compression": "zstd"})


def read_keyed_table(spark: SparkSession, base: str, table: str) -> DataFrame:
    """The current version of a stored keyed table, without its row key."""
    return keyed.scan_table(read_current(spark, base), table)


def load_table(spark: SparkSession, target: str, inp: DataFrame, weight: F.Column, collapse,
               out_base: str, rejected: DataFrame | None = None) -> DataFrame:
    """Write one keyed table and its rejects under ``out_base``; returns its one-row load summary.

    ``inp`` holds the table's input rows with a ``_rejected`` flag for a null
    key part, ``weight`` the feed rows each input row stands for, and
    ``collapse`` reduces the kept rows to one per key. The table goes to
    ``<out_base>/<target>`` and the rejects to ``<out_base>/rejects/<target>``,
    both with ``source_rows``; the summary is counted from the stored outputs,
    so it stays exact when tasks or stages are re-run. ``rejected`` may give the
    rows with a null key part by themselves, where they are cheaper to find alone.
    """
    table_base, rejects_base = f"{out_base}/{target}", f"{out_base}/rejects/{target}"
    table = write_keyed_table(collapse(inp.where(~F.col("_rejected")), weight), target, table_base)
    rejects = (inp if rejected is None else rejected).where(F.col("_rejected")).withColumn("source_rows", weight.cast("bigint"))
    rejects = write_version(rejects.drop(*[c for c in rejects.columns if c.startswith("_")]), rejects_base, "parquet")
    stored = spark.read.parquet(table).select("source_rows", F.lit(1).alias("_stored"))
    rejected = spark.read.parquet(rejects).select("source_rows", F.lit(0).alias("_stored"))
    kept = F.coalesce(F.sum(F.when(F.col("_stored") == 1, F.col("source_rows"))), F.lit(0))
    dropped = F.coalesce(F.sum(F.when(F.col("_stored") == 0, F.col("source_rows"))), F.lit(0))
    written = F.coalesce(F.sum("_stored"), F.lit(0))
    return stored.unionByName(rejected).agg(
        F.lit(target).alias("target"), (kept + dropped).cast("bigint").alias("rows_read"),
        dropped.cast("bigint").alias("rows_rejected"), written.cast("bigint").alias("rows_written"),
        (kept - written).cast("bigint").alias("rows_collapsed"))


def load_member(feeds: Feeds, out_base: str) -> DataFrame:
    """Write the keyed member table and its rejects; one summary row."""
    inp = keyed.member_table_input(feeds.members(), feeds.dependents())
    return load_table(feeds.spark, "member", inp, F.lit(1), keyed.collapse_member, out_base)


def load_claims(feeds: Feeds, out_base: str) -> DataFrame:
    """Write the keyed claims table and its rejects; one summary row."""
    return load_claim_rows(feeds.spark, feeds.claims(), feeds.claim_details(), out_base)


def load_claim_rows(spark: SparkSession, claims: DataFrame, details: DataFrame, out_base: str) -> DataFrame:
    """Write the keyed table of some typed claims and its rejects; one summary row."""
    unkeyed = claims.where(keyed.null_key(keyed.CLAIMS_KEY))
    their_lines = details.join(unkeyed.select("claim_id"), "claim_id", "left_semi")
    return load_table(spark, "claims", keyed.claims_table_input(claims, details), F.col("_lines"), keyed.collapse_claims, out_base,
                      keyed.claims_table_input(unkeyed, their_lines))


def load_transactions(feeds: Feeds, out_base: str) -> DataFrame:
    """Write the keyed transactions table and its rejects; one summary row."""
    return load_movement_rows(feeds.spark, feeds.transactions(), out_base)


def load_movement_rows(spark: SparkSession, movements: DataFrame, out_base: str) -> DataFrame:
    """Write the keyed table of some typed movements and its rejects; one summary row."""
    inp = keyed.transactions_table_input(movements)
    return load_table(spark, "transactions", inp, F.lit(1), keyed.collapse_transactions, out_base)


def load_warehouse(feeds: Feeds, out_base: str) -> DataFrame:
    """Read the five feeds, write the three keyed tables and their rejects, summarise the load.

    One summary row per table: feed rows read (joined rows for the member
    and claims tables), rows rejected for a null key part, rows written and
    rows collapsed into another row with the same key.
    """
    loads = [load_member, load_claims, load_transactions]
    summaries = run_together([lambda load=load: load(feeds, out_base) for load in loads])
    return summaries[0].unionByName(summaries[1]).unionByName(summaries[2])


def incremental_load(spark: SparkSession, base: str, batch: DataFrame, table: str) -> str:
    """Add a batch (one row per key) to the keyed table at ``base`` as a new version.

    The stored table is read from its current version and the result goes to
    a new one, so the table being read is never overwritten. An absent table
    becomes the batch alone; loading the same batch again changes nothing.
    """
    keys = keyed.KEY_COLUMNS[table]
    batch = batch.where(~keyed.null_key(keys))
    stored = current_version(spark, base) is not None
    merged = keyed.merge_batch(read_keyed_table(spark, base, table), batch.select(*keys, *keyed.VALUE_COLUMNS[table]), keys) if stored else batch
    return write_keyed_table(merged.select(*keys, *keyed.VALUE_COLUMNS[table]), table, base, in_ranges=stored)


def _schema_of(df: DataFrame) -> StructType:
    return StructType([StructField(f.name, f.dataType) for f in df.schema.fields])


def run_together(steps: list) -> list:
    """Run independent steps that each start Spark jobs concurrently; results in order.

    The jobs share the cluster's task slots instead of queuing one after
    another; the first failure is raised once all steps have finished.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def write_reports(spark: SparkSession, named: dict[str, DataFrame], out_base: str) -> DataFrame:
    """Write each report as text into ``<out_base>/<name>``; one row per report with its written rows.

    The reports are written concurrently. The counts are taken from the
    written text, so they are exact even when tasks were re-run during a write.
    """
    def write(name, df):
        write_csv(df, f"{out_base}/{name}", replace=True)
        back = read_csv(spark, f"{out_base}/{name}", _schema_of(df))
        return back.agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows"))

    counts = run_together([lambda n=name, d=df: write(n, d) for name, df in named.items()])
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def file_reports(feeds: Feeds, as_of=None) -> dict[str, DataFrame]:
    """The three file-path reports, by name."""
    claims, details = feeds.claims(), feeds.claim_details()
    return {
        "monthly_member_visits": monthly_member_visits(claims),
        "monthly_visits_by_age": monthly_visits_by_age(claims, details, feeds.members(), feeds.dependents(), as_of),
        "monthly_balance_vs_spend": monthly_balance_vs_spend(feeds.transactions(), claims),
    }


def file_report_run(feeds: Feeds, out_base: str, as_of=None) -> DataFrame:
    """The three file-path reports, straight from the feeds, written as text folders."""
    return write_reports(feeds.spark, file_reports(feeds, as_of), out_base)


REPORT_COLUMNS = {"member_id": "bigint", "dependent_id": "int", "age": "int", "month": "string", "visits": "bigint",
                  "account_balance": "double", "amount_spent": "double"}


def csv_report_run(spark: SparkSession, folders: dict[str, str], out: str, as_of: dt.datetime) -> DataFrame:
    """The three file-path reports from comma-separated feeds, written as text into ``<out>/<report>``.

    ``folders`` names the folder of each of the five feeds. Each report's newest version replaces the one
    before. Returns all reports as written, with their name in ``report``; columns that a report lacks are null.
    """
    named = file_reports(Feeds(spark, folders=folders), as_of)
    write_reports(spark, named, out)
    written = None
    for name, report in named.items():
        back = read_csv(spark, f"{out}/{name}", _schema_of(report))
        back = back.select(F.lit(name).alias("report"), *((F.col(c) if c in back.columns else F.lit(None)).cast(kind).alias(c)
                                                          for c, kind in REPORT_COLUMNS.items()))
        written = back if written is None else written.union(back)
    return written


def csv_feature_run(spark: SparkSession, folders: dict[str, str], out: str, year: int, as_of: dt.datetime) -> DataFrame:
    """Labelled deposit rows of one year from comma-separated feeds, written as one text folder per member.

    ``folders`` names the folders of members, dependents and transactions. The newest version under ``out``
    replaces the one before; its rows are returned as written.
    """
    feeds = Feeds(spark, folders=folders)
    write_features_by_member(cadence_features(feeds.transactions(), feeds.members(), feeds.dependents(), year, as_of), out)
    return read_csv_folders(spark, out, FEATURE_SCHEMA)


def keyed_report_run(spark: SparkSession, tables_base: str, out_base: str, as_of=None) -> DataFrame:
    """The five keyed-path reports over the stored keyed tables, written as text folders."""
    member = read_keyed_table(spark, f"{tables_base}/member", "member")
    claims = read_keyed_table(spark, f"{tables_base}/claims", "claims")
    transactions = read_keyed_table(spark, f"{tables_base}/transactions", "transactions")
    named = {
        "monthly_member_visits_keyed": reports.monthly_member_visits_keyed(claims),
        "monthly_visits_by_age_keyed": reports.monthly_visits_by_age_keyed(claims, member, as_of),
        "monthly_balance_vs_spend_keyed": reports.monthly_balance_vs_spend_keyed(transactions, claims, member),
        "top_procedures_by_age": reports.top_procedures_by_age(claims, member, as_of),
        "yearly_contribution_report": reports.yearly_contribution_report(transactions, member, as_of),
    }
    return write_reports(spark, named, out_base)


def write_report_csv(df: DataFrame, base: str, replace: bool = True) -> DataFrame:
    """Write a report as text and return what was written, read back with the report's schema."""
    schema = _schema_of(df)
    write_csv(df, base, replace=replace)
    return read_csv(df.sparkSession, base, schema)


FEATURE_SCHEMA = StructType([
    StructField("member_id", LongType()), StructField("age", IntegerType()), StructField("gender", StringType()),
    StructField("state", StringType()), StructField("tenure_months", LongType()),
    StructField("num_dependents", LongType()), StructField("amount", DecimalType(18, 3)),
    StructField("gap_days", IntegerType()), StructField("avg_gap_days", IntegerType()),
    StructField("std_dev", DoubleType()), StructField("deposit", StringType())])


def write_features_by_member(features: DataFrame, base: str) -> DataFrame:
    """One text folder per member (``member=<id>``), member_id kept in every row; returns the rows written for each."""
    write_csv_folders(features.withColumn("member", F.col("member_id")), base, "member")
    return read_csv_folders(features.sparkSession, base, FEATURE_SCHEMA).groupBy("member_id").agg(F.count(F.lit(1)).alias("rows"))


def member_bucket(member_id: F.Column, buckets: int) -> F.Column:
    """Stable hash bucket of a member id, the same on every run and every cluster."""
    return F.pmod(F.xxhash64(member_id), F.lit(buckets)).cast("int")


def write_features_by_bucket(features: DataFrame, base: str, buckets: int = 64) -> DataFrame:
    """Feature rows in ``buckets`` hash-bucket folders of members (``bucket=<n>``)."""
    out = features.withColumn("bucket", member_bucket(F.col("member_id"), buckets)).hint("rebalance", "bucket")
    write_csv(out, base, partition_by=["bucket"])
    back = read_csv(features.sparkSession, base, FEATURE_SCHEMA)
    return (back.groupBy(F.col("bucket").cast("int").alias("bucket"))
            .agg(F.countDistinct("member_id").alias("members"), F.count(F.lit(1)).alias("rows")))
