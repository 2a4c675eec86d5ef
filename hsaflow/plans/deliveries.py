"""Keyed tables kept over many runs, each adding the records that arrived in one year.

A delivery is loaded like a feed of its own, with its rejects beside it, and then put into the stored table, where it
replaces rows with the same key. A log lists the deliveries so far: what each brought and the version of the table it
left. It is written last, so a run that was stopped is repeated from the version before it. A delivery that is offered
again is skipped. One that has grown since, because feed files were added, is loaded again from the version before it,
and so are those that followed.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hsaflow.functions.dates import ntz_literal
from hsaflow.plans import keyed, runs
from hsaflow.sinks.snapshots import current_version, read_current, write_version
from hsaflow.sources.feeds import Feeds

LOG = logging.getLogger("hsaflow")
RESULT = ("target string, delivery int, rows_read bigint, rows_rejected bigint, rows_added bigint, rows_replaced bigint, "
          "rows_stored bigint, amount_stored decimal(28,3)")
ENTRY = f"{RESULT}, offered bigint, version string"
AMOUNTS = {"claims": "patient_amount", "transactions": "amount"}


def _offered(rows: DataFrame, weight: Column) -> list[tuple[int, int]]:
    """Deliveries in ascending order with their number of feed rows: one for each year of arrival, 0 without a time."""
    year = F.coalesce(F.year("received_at"), F.lit(0))
    return sorted(tuple(r) for r in rows.groupBy(year.alias("delivery")).agg(F.sum(weight).alias("rows")).collect())


def _arrived_in(delivery: int) -> Column:
    """Rows of one delivery, as a range of arrival times that reaches the scan."""
    at = F.col("received_at")
    return (at >= ntz_literal(dt.datetime(delivery, 1, 1))) & (at <= ntz_literal(dt.datetime(delivery, 12, 31, 23, 59, 59, 999999))) if delivery else at.isNull()


def add_deliveries(spark: SparkSession, target: str, offered: list[tuple[int, int]], load: Callable[[int, str], DataFrame], base: str) -> DataFrame:
    """Load those of the ``offered`` deliveries that the table under ``base`` doesn't hold yet; returns its log.

    ``load(delivery, folder)`` writes a delivery's own keyed table and rejects into a folder and returns its load summary.
    """
    table, log, keys = f"{base}/{target}", f"{base}/log/{target}", keyed.KEY_COLUMNS[target]
    held = sorted(read_current(spark, log).collect(), key=lambda e: e.delivery) if current_version(spark, log) else []
    same = [(e.delivery, e.offered) == known for e, known in zip(held, offered)]
    entries = [tuple(e) for e in held[:[*same, False].index(False)]]
    for delivery, rows in offered[len(entries):]:
        folder = f"{base}/deliveries/{target}/{delivery}"
        brought = load(delivery, folder).first()
        merged, stored_before = runs.read_keyed_table(spark, f"{folder}/{target}", target), 0
        if entries:
            *_, stored_before, _, _, version = entries[-1]
            merged = keyed.merge_batch(keyed.scan_table(spark.read.parquet(version), target), merged, keys)
        version = runs.write_keyed_table(merged, target, table, in_ranges=bool(entries))
        stored, amount = spark.read.parquet(version).agg(F.count(F.lit(1)), F.coalesce(F.sum(AMOUNTS[target]), F.lit(0)).cast("decimal(28,3)")).first()
        added = stored - stored_before
        entries.append((target, delivery, brought["rows_read"], brought["rows_rejected"], added, brought["rows_written"] - added, stored, amount, rows, version))
        write_version(spark.createDataFrame(entries, ENTRY).coalesce(1), log, "parquet")
        LOG.info("%s delivery %d: %d rows added, %d replaced", target, delivery, added, brought["rows_written"] - added)
    return spark.createDataFrame(entries, ENTRY).select(*(c.split()[0] for c in RESULT.split(", ")))


def load_deliveries(feeds: Feeds, base: str) -> DataFrame:
    """Bring the keyed claims and transactions tables under ``base`` up to date, one year of arrivals after another.

    One row per table and delivery: feed rows read and rejected, keys added and replaced, and what the table then held.
    """
    spark, details = feeds.spark, feeds.claim_details()
    claims, movements = feeds.claims().where("claim_id is not null"), feeds.transactions().where("member_id is not null")
    lines = details.groupBy("claim_id").agg(F.count(F.lit(1)).alias("_lines"))

    def claims_load(delivery: int, folder: str) -> DataFrame:
        return runs.load_claim_rows(spark, claims.where(_arrived_in(delivery)), details, folder)

    def movements_load(delivery: int, folder: str) -> DataFrame:
        return runs.load_movement_rows(spark, movements.where(_arrived_in(delivery)), folder)

    logs = runs.run_together([
        lambda: add_deliveries(spark, "claims", _offered(claims.join(lines, "claim_id", "left"), 1 + F.coalesce("_lines", F.lit(0))), claims_load, base),
        lambda: add_deliveries(spark, "transactions", _offered(movements, F.lit(1)), movements_load, base)])
    return logs[0].union(logs[1])
