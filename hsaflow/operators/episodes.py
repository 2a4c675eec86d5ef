"""Episodes of care: claims of one person that follow each other closely, taken as one illness.

Claims are first reduced to one row per person and first day, so that a person with very many claims has at most
one row per calendar day in the window that joins days into episodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hsaflow.operators.dedup import latest_claim_versions

PERSON = ["member_id", "dependent_id"]


def care_episodes(claims: DataFrame, max_gap: int = 30) -> DataFrame:
    """Each person's episodes in time order, with the days they cover, the number of claims and the patient's share.

    Claims belong to one episode when they overlap or at most ``max_gap`` days lie from the last day of one to the
    first of the other. A claim lasts from its service start to the latest service end that any of its versions names.
    """
    ends = claims.groupBy("claim_id").agg(F.max("service_end").alias("_end"))
    first = F.to_date("service_start")
    days = (latest_claim_versions(claims).where("member_id is not null and dependent_id is not null and service_start is not null")
            .join(ends, "claim_id")
            .groupBy(*PERSON, first.alias("_first"))
            .agg(F.max(F.greatest(first, F.to_date("_end"))).alias("_last"), F.count(F.lit(1)).alias("_claims"), F.sum("patient_amount").alias("_amount")))
    in_order = Window.partitionBy(*PERSON).orderBy("_first")
    reached = F.max("_last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reached.isNull() | (F.datediff("_first", reached) > max_gap), 1).otherwise(0)
    return (days.withColumn("_starts", starts)
            .withColumn("episode", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
            .groupBy(*PERSON, "episode")
            .agg(F.min("_first").alias("first_day"), F.max("_last").alias("last_day"), F.sum("_claims").alias("claims"),
                 F.sum("_amount").cast("decimal(28,3)").alias("patient_amount")))
