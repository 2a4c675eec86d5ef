"""Joins between feeds: households, claim lines and the person treated.

All joins are equi-joins on ids and are left to Catalyst: adaptive execution
turns a join into a broadcast only when the measured size of a side is below
the session's threshold, and splits skewed partitions of a shuffle join.

Reports that only count joined rows never materialise the join: each side is
first reduced to (key, multiplicity) and the multiplicities are multiplied.
That keeps the shuffled data proportional to the number of distinct keys,
not to the number of joined pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hsaflow.functions.dates import age_at

CLAIM_LINE_COLUMNS = ["claim_id", "member_id", "dependent_id", "claim_type", "date_received",
                      "date_processed", "service_start", "service_end", "repriced_amount",
                      "patient_amount", "cpt_code"]

HOUSEHOLD_COLUMNS = ["member_id", "state", "zip", "gender", "birth_year", "effective_date",
                     "dependent_id", "relationship", "dependent_birth_year", "dependent_gender",
                     "dependent_state", "dependent_zip"]


def households(members: DataFrame, dependents: DataFrame) -> DataFrame:
    """Every member row paired with each covered person of the same member.

    Members without dependents rows vanish; repeated rows multiply.
    """
    deps = dependents.select(
        "member_id", "dependent_id", "relationship",
        F.col("birth_year").alias("dependent_birth_year"), F.col("gender").alias("dependent_gender"),
        F.col("state").alias("dependent_state"), F.col("zip").alias("dependent_zip"))
    return members.join(deps, "member_id").select(*HOUSEHOLD_COLUMNS)


def claim_lines(claims: DataFrame, details: DataFrame) -> DataFrame:
    """Claims repeated once per procedure line; claims without lines vanish."""
    return claims.drop("received_at").join(details, "claim_id").select(*CLAIM_LINE_COLUMNS)


def person_ages(members: DataFrame, dependents: DataFrame, as_of=None) -> DataFrame:
    """Covered persons as (member_id, dependent_id, relationship, age, pairs).

    ``pairs`` is how many household rows (member row x dependents row) carry
    that person with that relationship and age, so joining it and weighting by
    ``pairs`` counts exactly what a join to :func:`households` would count.
    """
    member_rows = members.groupBy("member_id").agg(F.count(F.lit(1)).alias("_m"))
    persons = (dependents.where(F.col("dependent_id").isNotNull())
               .groupBy("member_id", "dependent_id", "relationship", "birth_year")
               .agg(F.count(F.lit(1)).alias("_d")))
    return (persons.join(member_rows, "member_id")
            .select("member_id", "dependent_id", "relationship",
                    age_at("birth_year", as_of).alias("age"),
                    (F.col("_m") * F.col("_d")).alias("pairs")))


def patient_claims(claims: DataFrame, members: DataFrame, dependents: DataFrame, as_of=None) -> DataFrame:
    """Claims joined to the person treated, with the patient's age.

    Every matching household row gives a row; claims whose person cannot be
    resolved vanish (null person ids never match).
    """
    hh = households(members, dependents).select(
        "member_id", "dependent_id", "relationship",
        age_at("dependent_birth_year", as_of).alias("age"))
    return (claims.join(hh, ["member_id", "dependent_id"])
            .select("claim_id", "member_id", "dependent_id", "service_start", "patient_amount",
                    "relationship", "age"))


def member_transactions(transactions: DataFrame, members: DataFrame) -> DataFrame:
    """Movements of members known to the members feed, each movement once (a semi-join)."""
    return transactions.join(members.select("member_id"), "member_id", "left_semi")


def orphan_claims(claims: DataFrame, members: DataFrame, dependents: DataFrame) -> DataFrame:
    """Distinct (claim, member, person) that match no household row, with a reason."""
    keys = claims.select("claim_id", "member_id", "dependent_id").distinct()
    known_members = members.select("member_id").distinct()
    persons = (households(members, dependents).select("member_id", "dependent_id")
               .where(F.col("dependent_id").isNotNull()).distinct())
    unmatched = keys.join(persons, ["member_id", "dependent_id"], "left_anti")
    flagged = unmatched.join(known_members.withColumn("_known", F.lit(True)), "member_id", "left")
    reason = (F.when(F.col("member_id").isNull() | F.col("_known").isNull(), "unknown_member")
              .when(F.col("dependent_id").isNull(), "null_person")
              .otherwise("unknown_person"))
    return flagged.select("claim_id", "member_id", "dependent_id", reason.alias("reason"))


def members_without_dependents(members: DataFrame, dependents: DataFrame,
                               transactions: DataFrame) -> DataFrame:
    """Members with no dependents rows, and whether they ever made a contribution."""
    alone = (members.select("member_id").distinct()
             .join(dependents.select("member_id"), "member_id", "left_anti"))
    depositors = (transactions.where(F.col("category").isin("ContEmployee", "ContEmployer"))
                  .select("member_id").distinct().withColumn("_dep", F.lit(True)))
    return (alone.join(depositors, "member_id", "left")
            .select("member_id", F.coalesce("_dep", F.lit(False)).alias("has_deposits")))
