"""Claims that are still to come: growth of each service month's count, from a triangle of month by delay.

Older months show how many claims arrive after one, two or more months. Their growth from one delay to the
next, taken together, completes the months that are too recent to be whole. Only the first steps work on
claims; the triangle has at most one row per month and delay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hsaflow.functions.dates import as_of_value, ntz_literal


def _month_number(ts: str) -> Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def late_claims_estimate(claims: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Claims reported per service month before ``as_of`` (a month's first day) and the number expected in the end."""
    now = as_of_value(as_of)
    end = now.year * 12 + now.month - 1
    single = (claims.where(F.col("claim_id").isNotNull() & (F.col("received_at") < ntz_literal(now)))
              .groupBy("claim_id").agg(F.min("service_start").alias("service"), F.min("received_at").alias("arrival")))
    month = _month_number("service")
    counts = (single.select(month.alias("month"), F.greatest(_month_number("arrival") - month, F.lit(0)).alias("delay"))
              .where(F.col("month") < end).groupBy("month", "delay").agg(F.count(F.lit(1)).alias("claims")))
    months = counts.groupBy("month").agg(F.sum("claims").alias("reported")).withColumn("age_months", F.lit(end - 1) - F.col("month"))
    # Every known place of the triangle: claims of a month that had arrived after so many months.
    so_far = Window.partitionBy("month").orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    triangle = (months.select("month", "age_months", F.explode(F.sequence(F.lit(0), "age_months")).alias("delay"))
                .join(counts, ["month", "delay"], "left")
                .select("age_months", "delay", F.coalesce(F.sum("claims").over(so_far), F.lit(0)).alias("arrived"),
                        F.lead("delay").over(Window.partitionBy("month").orderBy("delay")).isNotNull().alias("goes_on")))
    # Growth from one delay to the next, over the months for which both are known.
    before = triangle.where("goes_on").groupBy("delay").agg(F.sum("arrived").alias("before"))
    after = triangle.where("delay > 0").groupBy((F.col("delay") - 1).alias("delay")).agg(F.sum("arrived").alias("after"))
    growth = before.join(after, "delay").select("delay", F.when(F.col("before") > 0, F.col("after") / F.col("before")).otherwise(1.0).alias("growth"))
    # A month still grows by every step from its age on.
    factors = growth.select(F.explode(F.sequence(F.lit(0), "delay")).alias("age_months"), "growth").groupBy("age_months").agg(F.product("growth").alias("factor"))
    factor = F.coalesce("factor", F.lit(1.0))
    name = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return months.join(factors, "age_months", "left").select(
        name.alias("service_month"), "reported", "age_months", factor.alias("factor"), (F.col("reported") * factor).alias("expected"))
