"""Follow-up on single accounts: yearly statements, contributions over the limit, withdrawals beyond expenses, dormant accounts.

Every report first reduces the feeds to one row per member and year (or member), inside each
map task where possible, so an account with very many movements is never handled row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hsaflow.functions.dates import as_of_value, ntz_literal

WITHDRAWAL = "DistNormal"
SUM = "decimal(28,3)"


# Movement categories with a column of their own in the yearly statement.
STATEMENT_KINDS = {"employee": "ContEmployee", "employer": "ContEmployer", "withdrawals": WITHDRAWAL, "interest": "Interest", "fees": "Fee"}


def yearly_account_statement(movements: DataFrame, claims: DataFrame, last_year: int) -> DataFrame:
    """Each member's balance at the start and end of every year, the movements between by kind, and the household's expenses.

    ``movements`` are distinct movements and ``claims`` the latest claim versions. A member has a row for every year
    from the first movement to ``last_year``, so the closing balance of a year opens the next one.
    """
    def money(column):
        return F.coalesce(column, F.lit(0)).cast(SUM)
    kinds = [*STATEMENT_KINDS, "other"]
    kind = F.lit("other")
    for name, category in STATEMENT_KINDS.items():
        kind = F.when(F.col("category") == category, name).otherwise(kind)
    yearly = (movements.where(F.col("member_id").isNotNull() & F.col("amount").isNotNull() & (F.year("payment_date") <= last_year))
              .groupBy("member_id", F.year("payment_date").alias("year"))
              .agg(*[F.sum(F.when(kind == name, F.col("amount"))).alias(name) for name in kinds]))
    spent = (claims.where(F.col("member_id").isNotNull()).groupBy("member_id", F.year("service_start").alias("year"))
             .agg(F.sum("patient_amount").alias("expenses")))
    years = yearly.groupBy("member_id").agg(F.min("year").alias("_first")).select(
        "member_id", F.explode(F.sequence("_first", F.lit(last_year))).alias("year"))
    rows = (years.join(yearly, ["member_id", "year"], "left").join(spent, ["member_id", "year"], "left")
            .select("member_id", "year", *[money(F.col(c)).alias(c) for c in [*kinds, "expenses"]]))
    net = sum((F.col(c) for c in kinds[1:]), F.col(kinds[0]))
    so_far = Window.partitionBy("member_id").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("closing_balance", F.sum(net).over(so_far).cast(SUM)).select(
        "member_id", "year", (F.col("closing_balance") - net).cast(SUM).alias("opening_balance"), *kinds, "closing_balance", "expenses")


def contribution_limit_check(movements: DataFrame, dependents: DataFrame, limits: DataFrame) -> DataFrame:
    """Yearly employee and employer contributions of each member against the limit for the year and coverage.

    ``movements`` are distinct movements. A member with a covered person besides the holder has family coverage.
    """
    def paid(category: str):
        return F.coalesce(F.sum(F.when(F.col("category") == category, F.col("amount"))), F.lit(0)).cast(SUM)
    yearly = (movements.where(F.col("category").isin("ContEmployee", "ContEmployer") & F.col("amount").isNotNull() & F.col("payment_date").isNotNull())
              .groupBy("member_id", F.year("payment_date").alias("year")).agg(paid("ContEmployee").alias("employee"), paid("ContEmployer").alias("employer")))
    families = dependents.where("dependent_id > 0").select("member_id", F.lit("family").alias("coverage")).distinct()
    checked = (yearly.join(families, "member_id", "left").withColumn("coverage", F.coalesce("coverage", F.lit("self")))
               .withColumn("contributed", (F.col("employee") + F.col("employer")).cast(SUM))
               .join(limits.select(F.col("year").cast("int").alias("year"), "coverage", "yearly_limit"), ["year", "coverage"], "left"))
    over = F.when(F.col("yearly_limit").isNotNull(), F.greatest(F.col("contributed") - F.col("yearly_limit"), F.lit(0))).cast(SUM)
    return checked.select("member_id", "year", "coverage", "employee", "employer", "contributed", "yearly_limit", over.alias("excess"))


def uncovered_withdrawals(movements: DataFrame, claims: DataFrame) -> DataFrame:
    """Per member and year with withdrawals: what was paid out and spent on care up to then, and the part not covered.

    ``movements`` are distinct movements and ``claims`` the latest claim versions. Years with expenses only count
    towards later years with withdrawals.
    """
    out = (movements.where((F.col("category") == WITHDRAWAL) & F.col("amount").isNotNull() & F.col("payment_date").isNotNull())
           .select("member_id", F.year("payment_date").alias("year"), (-F.col("amount")).alias("_out"), F.lit(None).cast("decimal(18,3)").alias("_spent")))
    spent = (claims.where(F.col("member_id").isNotNull() & F.col("patient_amount").isNotNull() & F.col("service_start").isNotNull())
             .select("member_id", F.year("service_start").alias("year"), F.lit(None).cast("decimal(18,3)").alias("_out"), F.col("patient_amount").alias("_spent")))
    yearly = out.union(spent).groupBy("member_id", "year").agg(F.sum("_out").alias("_out"), F.sum("_spent").alias("_spent"))
    so_far = Window.partitionBy("member_id").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    totals = yearly.select("member_id", "year", "_out", F.sum("_out").over(so_far).cast(SUM).alias("withdrawn"),
                           F.coalesce(F.sum("_spent").over(so_far), F.lit(0)).cast(SUM).alias("expenses"))
    return totals.where(F.col("_out").isNotNull()).select(
        "member_id", "year", "withdrawn", "expenses", F.greatest(F.col("withdrawn") - F.col("expenses"), F.lit(0)).cast(SUM).alias("uncovered"))


def dormant_accounts(transactions: DataFrame, members: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Members, per state, whose last movement up to ``as_of`` is more than twelve months old."""
    end = ntz_literal(as_of_value(as_of))
    last = transactions.where(F.col("payment_date") <= end).groupBy("member_id").agg(F.max("payment_date").alias("last_movement"))
    dormant = last.where(F.col("last_movement") < end - F.expr("INTERVAL 1 YEAR"))
    states = members.where("state is not null").select("member_id", F.upper("state").alias("state")).distinct()
    listed = dormant.join(states, "member_id", "left")
    number = listed.groupBy(F.col("state").alias("_state")).agg(F.count(F.lit(1)).alias("state_accounts"))
    return (listed.join(number, F.col("state").eqNullSafe(F.col("_state")))
            .select("state", "member_id", "last_movement", "state_accounts"))
