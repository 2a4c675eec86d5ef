"""Readers of the five account feeds.

Each feed lives in a folder as ``<feed>.parquet`` (text columns as they
arrived) or as header-less comma-separated text. ``load_raw`` returns the feed
as stored; the ``type_*`` functions apply the parsing rules of
:mod:`hsaflow.functions.parsing` and drop rows whose id is null, which is
how header lines show up once a feed is read with a fixed schema.

Readers only project and filter, so Spark prunes columns and pushes the
``id IS NOT NULL`` predicate into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, ShortType, StringType, StructField, StructType

from hsaflow.functions.parsing import (clean_text, parse_int, parse_long, parse_money,
                                       parse_person_id, parse_timestamp)

# Column order of each feed, as in the feed files.
FEED_COLUMNS = {
    "members": ["member_id", "state", "zip", "gender", "birth_year", "effective_date"],
    "dependents": ["member_id", "dependent_id", "relationship", "birth_year", "gender", "state", "zip"],
    "claims": ["claim_id", "member_id", "dependent_id", "claim_type", "date_received",
               "date_processed", "service_start", "service_end", "repriced_amount",
               "patient_amount", "received_at"],
    "claim_details": ["claim_id", "cpt_code"],
    "transactions": ["member_id", "amount", "category", "payment_date", "received_at"],
}

# The id column whose null value marks a header row.
FEED_ID = {"members": "member_id", "dependents": "member_id", "claims": "claim_id",
           "claim_details": "claim_id", "transactions": "member_id"}

# Timestamp text and money text columns of each feed.
FEED_DATES = {"members": ["effective_date"],
              "claims": ["date_received", "date_processed", "service_start", "service_end"],
              "transactions": ["payment_date"]}
FEED_MONEY = {"claims": ["repriced_amount", "patient_amount"], "transactions": ["amount"]}


_SCHEMAS: dict[tuple, StructType] = {}


def feed_path(data_dir: str, feed: str) -> str:
    """Path of a feed's Parquet file in a feed folder."""
    return f"{data_dir.rstrip('/')}/{feed}.parquet"


def _status(spark: SparkSession, path: str) -> tuple[int, int]:
    """(modification time, total bytes) of a file or folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    st = fs.getFileStatus(p)
    size = st.getLen() if st.isFile() else fs.getContentSummary(p).getLength()
    return st.getModificationTime(), size


def _has_text(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file of comma-separated text stands at ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def load_raw(spark: SparkSession, data_dir: str, feed: str, files: list[str] | None = None) -> DataFrame:
    """A feed table as stored, columns in feed order; only the given `files` of it, if any are given.

    The stored schema is read once per file version and reused, so repeated
    reads start no schema job.
    """
    path = feed_path(data_dir, feed)
    mtime, size = _status(spark, path)
    key = (path, mtime, size)
    if key not in _SCHEMAS:
        _SCHEMAS[key] = spark.read.parquet(path).schema
    return spark.read.schema(_SCHEMAS[key]).parquet(*(files or [path])).select(*FEED_COLUMNS[feed])


def load_csv(spark: SparkSession, path: str | list[str], feed: str) -> DataFrame:
    """A header-less, unquoted comma-separated feed as all-text columns.

    Short lines are padded with nulls and long lines cut, as a positional
    schema does; headers stay as rows and are dropped by the typing step.
    """
    schema = StructType([StructField(c, StringType()) for c in FEED_COLUMNS[feed]])
    return (spark.read.schema(schema).option("header", "false").option("quote", "")
            .option("escape", "").option("mode", "PERMISSIVE").csv(path))


def observe_headers(raw: DataFrame, feed: str, observation: Observation) -> DataFrame:
    """Attach row and header-row counts to ``raw``; they are filled in by the first action."""
    is_header = F.col(FEED_ID[feed]).isNull()
    return raw.observe(observation, F.count(F.lit(1)).alias("rows"),
                       F.count(F.when(is_header, 1)).alias("header_rows"))


def _long(raw: DataFrame, c: str) -> Column:
    """An id column as BIGINT; an already integral column stays a plain column so filters on it reach the scan."""
    if isinstance(raw.schema[c].dataType, (LongType, IntegerType, ShortType)):
        return F.col(c).cast("bigint")
    return parse_long(c)


def _int(raw: DataFrame, c: str) -> Column:
    if isinstance(raw.schema[c].dataType, (IntegerType, ShortType)):
        return F.col(c)
    return parse_int(c)


def type_members(raw: DataFrame) -> DataFrame:
    """Typed members: trimmed text, parsed start date, rows without a member id dropped."""
    return (raw.select(
        _long(raw, "member_id").alias("member_id"),
        clean_text("state").alias("state"),
        clean_text("zip").alias("zip"),
        clean_text("gender").alias("gender"),
        _int(raw, "birth_year").alias("birth_year"),
        parse_timestamp("effective_date").alias("effective_date"))
        .where(F.col("member_id").isNotNull()))


def type_dependents(raw: DataFrame) -> DataFrame:
    """Typed dependents: integer person ids, trimmed text, rows without a member id dropped."""
    return (raw.select(
        _long(raw, "member_id").alias("member_id"),
        parse_person_id("dependent_id").alias("dependent_id"),
        clean_text("relationship").alias("relationship"),
        _int(raw, "birth_year").alias("birth_year"),
        clean_text("gender").alias("gender"),
        clean_text("state").alias("state"),
        clean_text("zip").alias("zip"))
        .where(F.col("member_id").isNotNull()))


def _received_at(raw: DataFrame) -> Column:
    return F.col("received_at").cast("timestamp_ntz")


def type_claims(raw: DataFrame) -> DataFrame:
    """Typed claims: person ids, dates and amounts parsed, rows without a claim id dropped."""
    return (raw.select(
        _long(raw, "claim_id").alias("claim_id"),
        _long(raw, "member_id").alias("member_id"),
        parse_person_id("dependent_id").alias("dependent_id"),
        clean_text("claim_type").alias("claim_type"),
        parse_timestamp("date_received").alias("date_received"),
        parse_timestamp("date_processed").alias("date_processed"),
        parse_timestamp("service_start").alias("service_start"),
        parse_timestamp("service_end").alias("service_end"),
        parse_money("repriced_amount").alias("repriced_amount"),
        parse_money("patient_amount").alias("patient_amount"),
        _received_at(raw).alias("received_at"))
        .where(F.col("claim_id").isNotNull()))


def type_claim_details(raw: DataFrame) -> DataFrame:
    """Typed procedure lines: trimmed codes, rows without a claim id dropped."""
    return (raw.select(_long(raw, "claim_id").alias("claim_id"),
                       clean_text("cpt_code").alias("cpt_code"))
            .where(F.col("claim_id").isNotNull()))


def type_transactions(raw: DataFrame) -> DataFrame:
    """Typed movements: amounts and dates parsed, rows without a member id dropped."""
    return (raw.select(
        _long(raw, "member_id").alias("member_id"),
        parse_money("amount").alias("amount"),
        clean_text("category").alias("category"),
        parse_timestamp("payment_date").alias("payment_date"),
        _received_at(raw).alias("received_at"))
        .where(F.col("member_id").isNotNull()))


TYPERS = {"members": type_members, "dependents": type_dependents, "claims": type_claims,
          "claim_details": type_claim_details, "transactions": type_transactions}


class Feeds:
    """Typed access to the five feeds in one folder.

    ``Feeds(spark, data_dir).claims()`` returns typed claims; every call
    builds a fresh lazy plan, so Catalyst prunes each use independently.
    A feed is ``<feed>.parquet``, or a folder (or file) ``<feed>`` holding
    header-less comma-separated text; ``fmt`` ("parquet" or "csv") settles which
    is read, by default the text where it is there. With `folders`, each feed is
    read as text from a place of its own.
    """

    def __init__(self, spark: SparkSession, data_dir: str = "", fmt: str | None = None, folders: dict[str, str] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self.folders = folders

    def path(self, feed: str) -> str:
        """Where a feed is stored."""
        if self.folders is not None:
            return self.folders[feed]
        text = f"{self.data_dir.rstrip('/')}/{feed}"
        return text if self.fmt == "csv" or self.fmt is None and _has_text(self.spark, text) else feed_path(self.data_dir, feed)

    def raw(self, feed: str, files: list[str] | None = None) -> DataFrame:
        """A feed as stored, or only some of its files."""
        path = self.path(feed)
        if path != feed_path(self.data_dir, feed):
            return load_csv(self.spark, files or path, feed)
        return load_raw(self.spark, self.data_dir, feed, files)

    def typed(self, feed: str, observation: Observation | None = None) -> DataFrame:
        """A feed typed by its reader, optionally counting rows and header rows."""
        raw = self.raw(feed)
        if observation is not None:
            raw = observe_headers(raw, feed, observation)
        return TYPERS[feed](raw)

    def members(self) -> DataFrame:
        """Typed members."""
        return self.typed("members")

    def dependents(self) -> DataFrame:
        """Typed dependents."""
        return self.typed("dependents")

    def claims(self) -> DataFrame:
        """Typed claims."""
        return self.typed("claims")

    def claim_details(self) -> DataFrame:
        """Typed procedure lines."""
        return self.typed("claim_details")

    def transactions(self) -> DataFrame:
        """Typed movements."""
        return self.typed("transactions")

    def feed_lines(self) -> DataFrame:
        """Raw loader lines (file_name, line_no, line)."""
        return self.spark.read.parquet(feed_path(self.data_dir, "feed_lines"))
