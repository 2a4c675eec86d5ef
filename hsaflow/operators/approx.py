"""Approximate reports: distinct counts with HyperLogLog++ and quantiles with a sketch.

Both aggregates merge partial sketches map-side, so their cost does not
depend on how the rows are distributed over keys, and their memory per
group is fixed by the requested accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hsaflow.functions.dates import month_key
from hsaflow.operators.joins import patient_claims, person_ages

# Relative standard error of the distinct-patient estimate.
PATIENTS_RSD = 0.01
# Relative standard error of the active-member estimate.
MEMBERS_RSD = 0.01
# Quantile sketch accuracy: rank error is at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10000


def patients_per_procedure(claims: DataFrame, details: DataFrame, members: DataFrame,
                           dependents: DataFrame, as_of=None) -> DataFrame:
    """Estimated distinct patients per (age, procedure code) among matched claim lines.

    Repeated codes of a claim are dropped before the claims join; the estimate
    itself disregards persons that come more than once.
    """
    codes = details.select("claim_id", "cpt_code").distinct()
    pairs = (claims.select("claim_id", "member_id", "dependent_id").join(codes, "claim_id")
             .select("member_id", "dependent_id", "cpt_code"))
    persons = person_ages(members, dependents, as_of).select("member_id", "dependent_id", "age").distinct()
    matched = pairs.join(persons, ["member_id", "dependent_id"])
    return (matched.groupBy("age", "cpt_code")
            .agg(F.approx_count_distinct(F.xxhash64("member_id", "dependent_id"), PATIENTS_RSD)
                 .cast("bigint").alias("patients")))


def active_members_per_month(claims: DataFrame, transactions: DataFrame) -> DataFrame:
    """Estimated distinct members with a claim (month of service) or a movement (month of payment)."""
    active = (claims.select("member_id", month_key("service_start").alias("month"))
              .unionByName(transactions.select("member_id", month_key("payment_date").alias("month")))
              .where(F.col("member_id").isNotNull() & F.col("month").isNotNull()))
    return (active.groupBy("month")
            .agg(F.approx_count_distinct("member_id", MEMBERS_RSD).cast("bigint").alias("members")))


def spend_quantiles_by_age(claims: DataFrame, members: DataFrame, dependents: DataFrame,
                           as_of=None) -> DataFrame:
    """Approximate median and 90th percentile of per-claim patient spend, per patient age."""
    rows = patient_claims(claims, members, dependents, as_of).where(F.col("patient_amount").isNotNull())
    q = F.percentile_approx(F.col("patient_amount").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    return (rows.groupBy("age").agg(F.count(F.lit(1)).alias("claims"), q.alias("_q"))
            .select("age", "claims", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))
