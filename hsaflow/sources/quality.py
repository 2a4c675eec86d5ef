"""Validation counts per feed, computed in one aggregation pass per feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hsaflow.functions.parsing import parse_money, parse_timestamp
from hsaflow.sources.feeds import FEED_COLUMNS, FEED_DATES, FEED_ID, FEED_MONEY


def _bad_per_row(cols: list[str], parse) -> F.Column:
    if not cols:
        return F.lit(0)
    terms = [F.when(F.col(c).isNotNull() & parse(c).isNull(), 1).otherwise(0) for c in cols]
    return reduce(lambda a, b: a + b, terms)


def feed_quality(raw: DataFrame, feed: str) -> DataFrame:
    """One row of counts for a feed as stored (text untrimmed).

    Rows are first grouped on all columns (Spark combines repeats map-side,
    so a row repeated very often does not load one task); the counts then
    come from one small global aggregate over the distinct rows, each
    weighted by how often it occurred.
    """
    cols = FEED_COLUMNS[feed]
    distinct = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    w = F.col("_copies")
    return distinct.agg(
        F.lit(feed).alias("feed"),
        F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(FEED_ID[feed]).isNull(), w)), F.lit(0)).cast("bigint").alias("header_rows"),
        F.coalesce(F.sum(w - 1), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.sum(w * _bad_per_row(FEED_DATES.get(feed, []), parse_timestamp)), F.lit(0))
        .cast("bigint").alias("bad_dates"),
        F.coalesce(F.sum(w * _bad_per_row(FEED_MONEY.get(feed, []), parse_money)), F.lit(0))
        .cast("bigint").alias("bad_amounts"))


def feed_quality_summary(raw_feeds: dict[str, DataFrame]) -> DataFrame:
    """Counts for every feed in ``raw_feeds`` (feed name to stored table)."""
    parts = [feed_quality(df, name) for name, df in raw_feeds.items()]
    return reduce(DataFrame.unionByName, parts)
