"""Grouped reports: visits, flows, spend, yearly totals and their combinations.

Every report is a ``groupBy().agg()`` with partial (map-side) aggregation, so
a member holding a large share of the rows is reduced inside each map task
before anything is shuffled. Money is summed as exact decimals and cast to
double only in the output.

Reports that combine several aggregates on the same key (monthly balance
against spend, the monthly member summary) union the tagged inputs and
aggregate once, instead of aggregating each input and joining the results:
one shuffle instead of three.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hsaflow.functions.dates import month_key, ntz_literal, year_third
from hsaflow.operators.joins import person_ages

DEPOSIT_CATEGORIES = ["ContEmployee", "ContEmployer"]


def _double(c):
    return F.col(c).cast("double") if isinstance(c, str) else c.cast("double")


def monthly_member_visits(claims: DataFrame) -> DataFrame:
    """Claims rows per (member, person, month of service); null keys form their own groups."""
    return (claims.groupBy("member_id", "dependent_id", month_key("service_start").alias("month"))
            .agg(F.count(F.lit(1)).alias("visits")))


def monthly_net_flow(transactions: DataFrame) -> DataFrame:
    """Signed sum of all movements per member and month of payment."""
    return (transactions.where(F.col("payment_date").isNotNull())
            .groupBy("member_id", month_key("payment_date").alias("month"))
            .agg(_double(F.sum("amount")).alias("net_flow"), F.count(F.lit(1)).alias("movements")))


def monthly_patient_spend(claims: DataFrame) -> DataFrame:
    """Patient share of claims per household (member) and month of service."""
    return (claims.where(F.col("member_id").isNotNull() & F.col("service_start").isNotNull())
            .groupBy("member_id", month_key("service_start").alias("month"))
            .agg(_double(F.sum("patient_amount")).alias("amount_spent"),
                 F.count(F.lit(1)).alias("claims")))


def _flow_and_spend(transactions: DataFrame, claims: DataFrame, *carried: str) -> DataFrame:
    """Movements and claims as one tagged relation on (member_id, month), with the ``carried`` columns that both have."""
    flow = transactions.select("member_id", month_key("payment_date").alias("month"),
                               F.col("amount").alias("_flow"), F.lit(None).cast("decimal(18,3)").alias("_spend"),
                               F.lit(1).alias("_is_flow"), F.lit(0).alias("_is_claim"), *carried)
    spend = claims.select("member_id", month_key("service_start").alias("month"),
                          F.lit(None).cast("decimal(18,3)").alias("_flow"), F.col("patient_amount").alias("_spend"),
                          F.lit(0).alias("_is_flow"), F.lit(1).alias("_is_claim"), *carried)
    return (flow.unionByName(spend)
            .where(F.col("member_id").isNotNull() & F.col("month").isNotNull()))


def monthly_balance_vs_spend(transactions: DataFrame, claims: DataFrame, keyed: bool = False) -> DataFrame:
    """A member's monthly net flow beside the patient share of claims in the same month.

    Only (member, month) pairs present on both sides are kept. "Balance" is
    one month's net flow, not a running balance (see :func:`running_balance`).
    ``keyed`` says that the rows were just reduced to one per key. Each task then holds a few rows of nearly every
    month, so summing them there would save little and take as much memory again; they are brought together first.
    """
    rows = _flow_and_spend(transactions, claims)
    return ((rows.repartition("member_id", "month") if keyed else rows)
            .groupBy("member_id", "month")
            .agg(_double(F.sum("_flow")).alias("account_balance"),
                 _double(F.sum("_spend")).alias("amount_spent"),
                 F.sum("_is_flow").alias("_flows"), F.sum("_is_claim").alias("_claims"))
            .where((F.col("_flows") > 0) & (F.col("_claims") > 0))
            .select("member_id", "month", "account_balance", "amount_spent"))


def report_corrections(transactions: DataFrame, claims: DataFrame, last_published: dt.datetime, as_of: dt.datetime) -> DataFrame:
    """Rows of :func:`monthly_balance_vs_spend` that records received since ``last_published`` added or changed.

    The published report covers what had arrived before ``last_published``, the new one what had arrived before
    ``as_of``; records without an arrival time belong to both. Both reports come from one aggregation. Their sums
    are compared as exact decimals.
    """
    def before(time: dt.datetime):
        return F.col("received_at").isNull() | (F.col("received_at") < ntz_literal(time))
    names = ["_flow", "_spend", "_is_flow", "_is_claim"]
    sums = (_flow_and_spend(transactions, claims, "received_at").where(before(as_of))
            .withColumn("_published", before(last_published)).groupBy("member_id", "month")
            .agg(*[F.sum(c).alias(c) for c in names], *[F.sum(F.when(F.col("_published"), F.col(c))).alias(f"_old{c}") for c in names]))
    published = (F.coalesce("_old_is_flow", F.lit(0)) > 0) & (F.coalesce("_old_is_claim", F.lit(0)) > 0)
    same = F.col("_flow").eqNullSafe(F.col("_old_flow")) & F.col("_spend").eqNullSafe(F.col("_old_spend"))
    return (sums.where((F.col("_is_flow") > 0) & (F.col("_is_claim") > 0) & ~(published & same))
            .select("member_id", "month", F.when(published, "corrected").otherwise("added").alias("change"),
                    _double("_flow").alias("account_balance"), _double("_spend").alias("amount_spent"),
                    F.when(published, _double("_old_flow")).alias("old_account_balance"),
                    F.when(published, _double("_old_spend")).alias("old_amount_spent")))


def member_monthly_summary(claims: DataFrame, transactions: DataFrame) -> DataFrame:
    """Visits, net flow and spend per member and month, months present on either side."""
    return (_flow_and_spend(transactions, claims)
            .groupBy("member_id", "month")
            .agg(F.sum("_is_claim").cast("bigint").alias("visits"),
                 _double(F.sum("_flow")).alias("net_flow"),
                 _double(F.sum("_spend")).alias("amount_spent")))


def yearly_totals(transactions: DataFrame) -> DataFrame:
    """Signed sum of all movements per member and calendar year."""
    return (transactions.where(F.col("payment_date").isNotNull())
            .groupBy("member_id", F.year("payment_date").alias("year"))
            .agg(_double(F.sum("amount")).alias("total")))


def increase_flag(totals: DataFrame, value: str) -> F.Column:
    """'T' when a year's value rises over the member's previous recorded year.

    The first recorded year is 'T' when positive. Later years are 'T' when
    the value is not null and the previous value is null or smaller. Years
    without a row are skipped, not treated as zero. The window runs over the
    already aggregated yearly rows, a handful per member.
    """
    w = Window.partitionBy("member_id").orderBy("year")
    prev = F.lag(value, 1).over(w)
    first = F.row_number().over(w) == 1
    v = F.col(value)
    return (F.when(first, F.when(v > 0, "T").otherwise("F"))
            .when(v.isNotNull() & (prev.isNull() | (v > prev)), "T")
            .otherwise("F"))


def yearly_increase_flag(totals: DataFrame) -> DataFrame:
    """Yearly totals with their rise flag (see :func:`increase_flag`)."""
    return totals.select("member_id", "year", "total", increase_flag(totals, "total").alias("is_maxed"))


def contributions_in_year(transactions: DataFrame, year: int = 2013) -> DataFrame:
    """Employee and employer contributions of one year, exact category match."""
    start, end = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    return (transactions
            .where(F.col("category").isin(*DEPOSIT_CATEGORIES)
                   & (F.col("payment_date") >= ntz_literal(start))
                   & (F.col("payment_date") < ntz_literal(end)))
            .select("member_id", "amount", "category", "payment_date"))


def contributions_by_year_third(transactions: DataFrame) -> DataFrame:
    """Employee and employer contributions per member, year and four-month third."""
    deposits = transactions.where(F.col("category").isin(*DEPOSIT_CATEGORIES)
                                  & F.col("payment_date").isNotNull())
    def part(cat):
        return F.coalesce(_double(F.sum(F.when(F.col("category") == cat, F.col("amount")))), F.lit(0.0))
    return (deposits.groupBy("member_id", F.year("payment_date").alias("year"),
                             year_third("payment_date").alias("third"))
            .agg(part("ContEmployee").alias("employee"), part("ContEmployer").alias("employer"),
                 F.count(F.lit(1)).alias("deposits")))


def running_balance(distinct_movements: DataFrame) -> DataFrame:
    """Month-end balance per member: running sum of all movements up to each month.

    Movements are first summed per member and month; the running sum is a
    window over those monthly rows only (a few dozen per member).
    """
    monthly = (distinct_movements
               .where(F.col("payment_date").isNotNull() & F.col("amount").isNotNull())
               .groupBy("member_id", month_key("payment_date").alias("month"))
               .agg(F.sum("amount").alias("_net")))
    w = Window.partitionBy("member_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("member_id", "month", _double("_net").alias("net_flow"),
                          _double(F.sum("_net").over(w)).alias("balance"))


def negative_balance_months(balances: DataFrame) -> DataFrame:
    """Months in which a member's month-end balance (from :func:`running_balance`) is below zero."""
    return (balances.where(F.col("balance") < 0)
            .select("member_id", "month", "balance", (-F.col("balance")).alias("shortfall")))


def processing_within(claims: DataFrame, days: int = 30) -> DataFrame:
    """Per claim type and month of receipt: claim versions and the share processed within ``days`` days.

    Repeated rows are one version. Only versions with both dates parsed count; the share is on the calendar
    days between receipt and processing.
    """
    from hsaflow.functions.dates import days_between
    timed = claims.distinct().where(F.col("date_received").isNotNull() & F.col("date_processed").isNotNull())
    on_time = (days_between("date_received", "date_processed") <= days).cast("int")
    return (timed.groupBy("claim_type", month_key("date_received").alias("month"))
            .agg(F.count(F.lit(1)).alias("versions"), F.sum(on_time).cast("bigint").alias("on_time"))
            .withColumn("on_time_share", F.col("on_time") / F.col("versions")))


def claim_processing_days(claims: DataFrame) -> DataFrame:
    """Days from service end to receipt, and from receipt to processing, per claim row."""
    from hsaflow.functions.dates import days_between
    return claims.select("claim_id", "member_id", "date_processed",
                         days_between("service_end", "date_received").alias("days_to_receive"),
                         days_between("date_received", "date_processed").alias("days_to_process"))


def _line_counts(claims: DataFrame, details: DataFrame, *claim_keys) -> DataFrame:
    """Procedure lines per claim row, reduced to the claim keys a report needs."""
    lines = details.groupBy("claim_id").agg(F.count(F.lit(1)).alias("_lines"))
    return (claims.select("claim_id", "member_id", "dependent_id", *claim_keys)
            .join(lines, "claim_id"))


def monthly_visits_by_age(claims: DataFrame, details: DataFrame, members: DataFrame,
                          dependents: DataFrame, as_of=None) -> DataFrame:
    """Procedure lines of claims matched to the treated person, per patient age and month.

    Equivalent to counting the rows of claim lines joined to households; the
    lines are counted per claim and the household rows per person first, so
    the joins shuffle counts rather than pairs.
    """
    per_person = (_line_counts(claims, details, month_key("service_start").alias("month"))
                  .groupBy("member_id", "dependent_id", "month").agg(F.sum("_lines").alias("_lines")))
    ages = person_ages(members, dependents, as_of)
    return (per_person.join(ages, ["member_id", "dependent_id"])
            .groupBy("age", "month").agg(F.sum(F.col("_lines") * F.col("pairs")).cast("bigint").alias("visits")))


def count_age_procedure(claims: DataFrame, details: DataFrame, members: DataFrame,
                        dependents: DataFrame, as_of=None) -> DataFrame:
    """Claim lines matched to the treated person, counted per patient age and code."""
    lines = details.groupBy("claim_id", "cpt_code").agg(F.count(F.lit(1)).alias("_lines"))
    per_person = (claims.select("claim_id", "member_id", "dependent_id").join(lines, "claim_id")
                  .groupBy("member_id", "dependent_id", "cpt_code").agg(F.sum("_lines").alias("_lines")))
    ages = person_ages(members, dependents, as_of)
    return (per_person.join(ages, ["member_id", "dependent_id"])
            .groupBy("age", "cpt_code").agg(F.sum(F.col("_lines") * F.col("pairs")).cast("bigint").alias("cases")))
