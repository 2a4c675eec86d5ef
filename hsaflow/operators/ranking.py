"""Ordering within groups: top-k, positions in a member's timeline, count expansion.

A window partitioned by member would send all rows of one member to one
task; a pooled account can hold a large share of all rows, so positions are
computed hierarchically instead:

1. identical rows (equal in every output column) are counted, map-side;
2. those counts are summed per (member, day) and a window over each
   member's *days* gives the number of rows on earlier days;
3. a window over each (member, day) gives the rows before a group inside
   its day;
4. each counted group is expanded back into rows with consecutive positions
   by :func:`expand_counts`, which splits very large groups into chunks that
   spread over tasks.

The windows only ever see aggregated rows, and the largest window partition
is one member's groups of a single day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows generated per chunk when a counted group is expanded back into rows.
EXPAND_CHUNK = 1 << 16


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (planned as a window group limit)."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def expand_counts(groups: DataFrame, count_col: str, index_col: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Turn each row with count ``c`` into ``c`` rows carrying ``index_col`` = 1..c.

    Every group is first cut into descriptors of at most ``chunk`` rows. A
    round-robin repartition spreads them over the tasks, which then generate
    the rows, so the rows of a very large group are made in many places and no
    array larger than ``chunk`` is built.
    """
    c = F.col(count_col).cast("bigint")
    chunks = F.sequence(F.lit(0).cast("bigint"), F.floor((c - 1) / chunk).cast("bigint"))
    return (groups.withColumn("_chunk", F.explode(chunks))
            .repartition(int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions")))
            .withColumn(index_col, F.explode(F.sequence(F.col("_chunk") * chunk + 1, F.least(c, (F.col("_chunk") + 1) * chunk))))
            .drop("_chunk"))


def with_day(groups: DataFrame, ts: str) -> DataFrame:
    """Counted groups with their ``_day`` (date of ``ts``), rows without a day removed.

    Every consumer of the groups should start from this one relation: joins
    on the day let the optimizer add a not-null test on it, and when all
    branches already carry that test their plans stay identical, so Spark
    computes the shared groups (and scans the feed) once.
    """
    return groups.withColumn("_day", F.to_date(ts)).where(F.col("_day").isNotNull())


def positions_by_day(groups: DataFrame, keys: list[str], ts: str, order: list[Column],
                     count_col: str = "_n", extend_days: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``_before`` (rows of the same ``keys`` earlier in order) and ``_first_in_day`` to counted groups.

    ``groups`` holds one row per distinct sort key with its row count in
    ``count_col``; ``keys`` are the partition columns (a member, or a member
    and year). Also adds ``_day``, ``_prev_day`` (the previous day with
    rows), ``_day_rank`` (1 for the first day) and ``_member_first`` (the
    earliest timestamp). Windows over whole partitions run over the per-day
    table only. ``extend_days`` may add columns to that table: it has few rows
    per key, so joins and windows on the key alone belong there.
    """
    g = groups if "_day" in groups.columns else with_day(groups, ts)
    days = g.groupBy(*keys, "_day").agg(F.sum(count_col).alias("_day_n"), F.min(ts).alias("_day_min"))
    by_day = Window.partitionBy(*keys).orderBy("_day")
    days = days.select(
        *keys, "_day", "_day_n",
        F.min("_day_min").over(Window.partitionBy(*keys)).alias("_member_first"),
        F.coalesce(F.sum("_day_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_before_day"),
        F.lag("_day").over(by_day).alias("_prev_day"),
        F.row_number().over(by_day).alias("_day_rank"))
    if extend_days is not None:
        days = extend_days(days)
    in_day = Window.partitionBy(*keys, "_day").orderBy(*order)
    return (g.join(days, [*keys, "_day"])
            .withColumn("_before", F.col("_before_day") + F.coalesce(
                F.sum(count_col).over(in_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("_first_in_day", F.row_number().over(in_day) == 1)
            .drop("_before_day", "_day_n"))


def member_timeline(transactions: DataFrame) -> DataFrame:
    """Number each member's movements in time order, with the member's first payment date.

    Order: payment_date, category (nulls first), amount (nulls first), then
    arrival time. Rows that agree on the first three are interchangeable in
    the output, so they are counted as one group and given consecutive
    positions.
    """
    rows = transactions.where(F.col("payment_date").isNotNull())
    groups = with_day(rows.groupBy("member_id", "payment_date", "category", "amount")
                      .agg(F.count(F.lit(1)).alias("_n")), "payment_date")
    order = [F.col("payment_date").asc(), F.col("category").asc_nulls_first(),
             F.col("amount").asc_nulls_first()]
    placed = positions_by_day(groups, ["member_id"], "payment_date", order)
    out = expand_counts(placed, "_n", "_i")
    return out.select("member_id", (F.col("_before") + F.col("_i")).cast("bigint").alias("position"),
                      "payment_date", "category", "amount", F.col("_member_first").alias("first_seen"))
