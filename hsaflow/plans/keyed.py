"""Keyed tables: one row per key, built from the feeds, and their row keys.

* member table: one row per (member, covered person), from members joined to
  dependents;
* claims table: one row per (member, claim, processing time), from claims
  that have procedure lines;
* transactions table: one row per (member, category, payment time); movements
  colliding on that key collapse into one.

Rows with a null key part are rejected. When several rows share a key the
row kept is the greatest by a fixed column order (nulls lowest), so a load
is deterministic and a rerun writes the same table. Collapsing is an
aggregation of ``max(struct(...))``, combined map-side.

Tables are stored as Parquet with a text ``row_key`` (parts joined by ``_``)
beside the key and value columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hsaflow.functions.keys import KEY_PARTS, build_row_key, key_parts
from hsaflow.functions.parsing import parse_long, parse_person_id, parse_timestamp

MEMBER_KEY = ["member_id", "dependent_id"]
MEMBER_VALUES = ["state", "zip", "gender", "birth_year", "effective_date", "relationship",
                 "dependent_birth_year", "dependent_gender", "dependent_state", "dependent_zip"]
CLAIMS_KEY = ["member_id", "claim_id", "date_processed"]
CLAIMS_VALUES = ["dependent_id", "claim_type", "date_received", "service_start", "service_end",
                 "repriced_amount", "patient_amount", "cpt_code"]
TRANSACTIONS_KEY = ["member_id", "category", "payment_date"]
TRANSACTIONS_VALUES = ["amount", "collapsed"]

KEY_COLUMNS = {"member": MEMBER_KEY, "claims": CLAIMS_KEY, "transactions": TRANSACTIONS_KEY}
VALUE_COLUMNS = {"member": MEMBER_VALUES, "claims": CLAIMS_VALUES, "transactions": TRANSACTIONS_VALUES}

TS_TEXT = "yyyy-MM-dd HH:mm:ss.SSS"


def null_key(keys: list[str]) -> F.Column:
    """True when any of the key columns is null."""
    out = F.lit(False)
    for k in keys:
        out = out | F.col(k).isNull()
    return out


def _source_rows(weight: F.Column | None) -> list[F.Column]:
    return [] if weight is None else [F.sum(weight).cast("bigint").alias("source_rows")]


def _collapse(rows: DataFrame, keys: list[str], order: list[str], weight: F.Column | None = None) -> DataFrame:
    """One row per key: the greatest ``order`` tuple, nulls lowest.

    With ``weight``, a ``source_rows`` column counts the input rows the kept
    row stands for, so load summaries can be counted from the stored table.
    """
    best = rows.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_best"), *_source_rows(weight))
    extra = ["source_rows"] if weight is not None else []
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order], *extra)


def member_table_input(members: DataFrame, dependents: DataFrame) -> DataFrame:
    """Joined (member row, person row) pairs with a ``_rejected`` flag for a null person id."""
    from hsaflow.operators.joins import households
    return households(members, dependents).withColumn("_rejected", null_key(MEMBER_KEY))


def collapse_member(pairs: DataFrame, weight: F.Column | None = None) -> DataFrame:
    """One member-table row per (member, person), optionally counting the input rows kept."""
    return _collapse(pairs, MEMBER_KEY, MEMBER_VALUES, weight)


def load_member_table(members: DataFrame, dependents: DataFrame) -> DataFrame:
    """The keyed member table from typed members and dependents."""
    return collapse_member(member_table_input(members, dependents).where(~F.col("_rejected")))


def claims_table_input(claims: DataFrame, details: DataFrame) -> DataFrame:
    """Claim rows that have procedure lines, with the greatest code and the line count.

    Every line of a claim shares the claim's key, and the code is the first
    tie-break, so reducing the lines to (greatest code, count) per claim
    before the join gives the same table as joining every line.
    ``_lines`` is the number of joined rows each claim row stands for.
    """
    lines = details.groupBy("claim_id").agg(F.max("cpt_code").alias("cpt_code"),
                                            F.count(F.lit(1)).alias("_lines"))
    return (claims.drop("received_at").join(lines, "claim_id")
            .withColumn("_rejected", null_key(CLAIMS_KEY)))


def collapse_claims(rows: DataFrame, weight: F.Column | None = None) -> DataFrame:
    """Greatest code first, then the other columns in output order."""
    order = ["cpt_code", *[c for c in CLAIMS_VALUES if c != "cpt_code"]]
    extra = ["source_rows"] if weight is not None else []
    return _collapse(rows, CLAIMS_KEY, order, weight).select(*CLAIMS_KEY, *CLAIMS_VALUES, *extra)


def load_claims_table(claims: DataFrame, details: DataFrame) -> DataFrame:
    """The keyed claims table from typed claims and procedure lines."""
    return collapse_claims(claims_table_input(claims, details).where(~F.col("_rejected")))


def transactions_table_input(transactions: DataFrame) -> DataFrame:
    """Typed movements with a ``_rejected`` flag for a null key part."""
    return transactions.withColumn("_rejected", null_key(TRANSACTIONS_KEY))


def collapse_transactions(rows: DataFrame, weight: F.Column | None = None) -> DataFrame:
    """One row per (member, category, payment time): the greatest amount and how many rows collapsed."""
    return (rows.groupBy(*TRANSACTIONS_KEY)
            .agg(F.max("amount").alias("amount"), (F.count(F.lit(1)) - 1).cast("bigint").alias("collapsed"),
                 *_source_rows(weight)))


def load_transactions_table(transactions: DataFrame) -> DataFrame:
    """The keyed transactions table from typed movements."""
    return collapse_transactions(transactions_table_input(transactions).where(~F.col("_rejected")))


def merge_batch(existing: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert: existing rows whose key is absent from the batch, plus every batch row.

    Batch rows must already be one per key with no null key part. Loading
    the same batch twice gives the same table. Both sides are dealt out once, by
    ranges of the key, so the result is in the order in which tables are stored.
    """
    rows = existing.withColumn("_new", F.lit(0)).unionByName(batch.withColumn("_new", F.lit(1)))
    newest = F.rank().over(Window.partitionBy(*keys).orderBy(F.col("_new").desc()))
    return rows.repartitionByRange(*keys).withColumn("_rank", newest).where(F.col("_rank") == 1).drop("_new", "_rank")


# Row keys --------------------------------------------------------------------------------------

def _key_text(table: str) -> list[F.Column]:
    if table == "member":
        return [F.col("member_id"), F.format_string("%02d", F.col("dependent_id"))]
    if table == "claims":
        return [F.col("member_id"), F.col("claim_id"), F.date_format("date_processed", TS_TEXT)]
    return [F.col("member_id"), F.col("category"), F.date_format("payment_date", TS_TEXT)]


def with_row_key(table_df: DataFrame, table: str) -> DataFrame:
    """A keyed table in stored form: ``row_key``, the key and value columns and ``source_rows`` when present.

    The key columns are stored with their own types, so any text survives in
    them and a filter on them reaches the scan.
    """
    extra = ["source_rows"] if "source_rows" in table_df.columns else []
    return table_df.select(build_row_key(*_key_text(table)).alias("row_key"), *KEY_COLUMNS[table], *VALUE_COLUMNS[table], *extra)


def scan_table(stored: DataFrame, table: str) -> DataFrame:
    """A stored keyed table without its row key."""
    return stored.select(*KEY_COLUMNS[table], *VALUE_COLUMNS[table])


def build_row_keys(members_raw: DataFrame, dependents_raw: DataFrame, claims_raw: DataFrame,
                   transactions_raw: DataFrame) -> DataFrame:
    """Distinct row keys of the three keyed tables, built from the key text as it arrived.

    Person ids keep their spelling (trimmed), dates keep their text; a null
    part becomes the empty string.
    """
    m = members_raw.select(parse_long("member_id").alias("member_id")).where(F.col("member_id").isNotNull())
    d = dependents_raw.select(parse_long("member_id").alias("member_id"),
                              F.trim("dependent_id").alias("dependent_id"))
    member_keys = m.join(d, "member_id").select(
        F.lit("member").alias("table_name"), build_row_key(F.col("member_id"), F.col("dependent_id")).alias("row_key"))
    claim_keys = (claims_raw.where(parse_long("claim_id").isNotNull())
                  .select(F.lit("claims").alias("table_name"),
                          build_row_key(F.col("member_id"), F.col("claim_id"), F.col("date_processed"))
                          .alias("row_key")))
    tx_keys = (transactions_raw.where(parse_long("member_id").isNotNull())
               .select(F.lit("transactions").alias("table_name"),
                       build_row_key(F.col("member_id"), F.col("category"), F.col("payment_date"))
                       .alias("row_key")))
    return member_keys.unionByName(claim_keys).unionByName(tx_keys).distinct()


def decode_row_keys(keys: DataFrame) -> DataFrame:
    """Row keys split into named text parts; a key with the wrong part count gives null parts."""
    expected = (F.when(F.col("table_name") == "member", KEY_PARTS["member"])
                .when(F.col("table_name") == "claims", KEY_PARTS["claims"])
                .when(F.col("table_name") == "transactions", KEY_PARTS["transactions"]))
    p1, p2, p3 = key_parts(F.col("row_key"), expected)
    return keys.select("table_name", "row_key", p1.alias("part1"), p2.alias("part2"), p3.alias("part3"))
