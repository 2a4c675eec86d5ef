"""Deposit cadence: gaps between a member's contributions, their spread and a label.

Definitions (per member and year, deposits ordered by payment date, then
category, then amount with nulls first):

* ``gap_days``: days since the previous deposit, 0 for the first;
* ``avg_gap_days``: floor(sum of gaps / number of deposits), the first
  deposit's zero gap included;
* ``std_dev``: sqrt(floor(sum of (gap - avg)^2 / number of deposits)), integer
  division before the root, so gaps 0, 14, 17, 3 give sqrt(51), not the
  population standard deviation;
* ``deposit``: 'Y' when the gap is at most ``std_dev``, else 'N' (so every
  first deposit is 'Y').

Only the first deposit of a day can have a non-zero gap, and the gaps of a
member telescope: their sum is the last deposit day minus the first. Mean
and spread therefore come from per-day aggregates, with sums of the day
differences and of their squares, and need no window over a member's rows.
Per-deposit rows are rebuilt from counted groups (see
:mod:`hsaflow.operators.ranking`), so a pooled account with a large share of
all deposits is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hsaflow.functions.dates import age_at, tenure_months
from hsaflow.operators.aggregates import DEPOSIT_CATEGORIES
from hsaflow.operators.ranking import expand_counts, positions_by_day, with_day


DEPOSIT_KEY = ["member_id", "payment_date", "category", "amount"]


def deposit_order() -> list[F.Column]:
    """Deposit order within a member: payment date, then category, then amount, nulls first."""
    return [F.col("payment_date").asc(), F.col("category").asc_nulls_first(),
            F.col("amount").asc_nulls_first()]


def deposits(transactions: DataFrame, year: int | Collection[int] | None = 2013) -> DataFrame:
    """Contributions (exact category match) with a parsed payment date, optionally of one year or several.

    The category is tested first and the date in one test, since every test of a feed's date parses its text again.
    """
    if year is None:
        dated = F.col("payment_date").isNotNull()
    else:
        dated = F.year("payment_date").isin(*([year] if isinstance(year, int) else sorted(year)))
    rows = transactions.where(F.col("category").isin(*DEPOSIT_CATEGORIES) & dated & F.col("member_id").isNotNull())
    return rows.select("member_id", F.year("payment_date").alias("year"), "payment_date", "category", "amount")


def _groups(deps: DataFrame, keys: list[str]) -> DataFrame:
    counted = deps.groupBy(*keys, "payment_date", "category", "amount").agg(F.count(F.lit(1)).alias("_n"))
    return with_day(counted, "payment_date")


def _mean_and_spread(rows: DataFrame) -> DataFrame:
    """Add avg_gap_days and std_dev to rows with deposits, gap_sum and _sq (sum of squared day differences)."""
    rows = rows.withColumn("_avg", F.floor(F.col("gap_sum") / F.col("deposits")).cast("bigint"))
    # sum over deposits of (gap - avg)^2 = sum(step^2) - 2*avg*sum(step) + n*avg^2
    spread = (F.col("_sq") - F.lit(2) * F.col("_avg") * F.col("gap_sum")
              + F.col("deposits") * F.col("_avg") * F.col("_avg"))
    return (rows.withColumn("avg_gap_days", F.col("_avg").cast("int"))
            .withColumn("std_dev", F.sqrt(F.floor(spread / F.col("deposits"))).cast("double")).drop("_avg", "_sq"))


def gap_stats(groups: DataFrame, keys: list[str] = ("member_id",)) -> DataFrame:
    """Per ``keys``: deposits, gap_sum, avg_gap_days and std_dev, from per-day aggregates.

    ``groups`` are counted deposits (one row per distinct deposit with its
    count in ``_n``), the same aggregate the positions are built from, so
    the feed is scanned once for both.
    """
    keys = list(keys)
    days = groups.groupBy(*keys, "_day").agg(F.sum("_n").alias("_day_n"))
    step = F.datediff("_day", F.lag("_day").over(Window.partitionBy(*keys).orderBy("_day")))
    days = days.withColumn("_step", step.cast("bigint"))
    per = days.groupBy(*keys).agg(
        F.sum("_day_n").alias("deposits"),
        F.coalesce(F.sum("_step"), F.lit(0)).cast("bigint").alias("gap_sum"),
        F.coalesce(F.sum(F.col("_step") * F.col("_step")), F.lit(0)).cast("bigint").alias("_sq"))
    return _mean_and_spread(per).select(*keys, F.col("deposits").cast("bigint").alias("deposits"), "gap_sum",
                                        "avg_gap_days", "std_dev")


def _days_with_stats(days: DataFrame, keys: list[str]) -> DataFrame:
    """The per-day table of :func:`positions_by_day` with the gap statistics of its keys."""
    whole = Window.partitionBy(*keys)
    step = F.datediff("_day", "_prev_day").cast("bigint")
    return _mean_and_spread(days.withColumn("deposits", F.sum("_day_n").over(whole))
                            .withColumn("gap_sum", F.coalesce(F.sum(step).over(whole), F.lit(0)).cast("bigint"))
                            .withColumn("_sq", F.coalesce(F.sum(step * step).over(whole), F.lit(0)).cast("bigint")))


def _placed(groups: DataFrame, keys: list[str], extend_days: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Counted deposit groups with their position offset and the gap of their first row."""
    placed = positions_by_day(groups, keys, "payment_date", deposit_order(), extend_days=extend_days)
    lead_gap = F.when(F.col("_day_rank") == 1, F.lit(0)).otherwise(F.datediff("_day", "_prev_day"))
    return placed.withColumn("_lead_gap", F.when(F.col("_first_in_day"), lead_gap).otherwise(F.lit(0)))


def _expand(placed: DataFrame) -> DataFrame:
    out = expand_counts(placed, "_n", "_i")
    return (out.withColumn("seq", (F.col("_before") + F.col("_i")).cast("int"))
            .withColumn("gap_days", F.when(F.col("_i") == 1, F.col("_lead_gap")).otherwise(F.lit(0)).cast("int")))


def counted_deposits(deps: DataFrame) -> DataFrame:
    """Equal deposits of a member as one row with their number (``_n``)."""
    return deps.groupBy(*DEPOSIT_KEY).agg(F.count(F.lit(1)).alias("_n"))


def gaps_of_counted(groups: DataFrame) -> DataFrame:
    """Every deposit of :func:`counted_deposits` with its position and the days since the previous one."""
    rows = _expand(_placed(with_day(groups, "payment_date"), ["member_id"]))
    return rows.select("member_id", "seq", "payment_date", "category", "amount", "gap_days")


def deposit_gaps(transactions: DataFrame, year: int = 2013) -> DataFrame:
    """Every contribution of ``year`` with its position and the days since the previous one."""
    return gaps_of_counted(counted_deposits(deposits(transactions, year)))


def mean_gap(transactions: DataFrame, year: int = 2013) -> DataFrame:
    """Per member: deposits of the year, the sum of their gaps and the integer mean gap."""
    groups = _groups(deposits(transactions, year), ["member_id"])
    return gap_stats(groups).select("member_id", "deposits", "gap_sum", "avg_gap_days")


def gap_std_dev(transactions: DataFrame, year: int = 2013) -> DataFrame:
    """Per member: the integer mean gap and the spread of the gaps around it."""
    groups = _groups(deposits(transactions, year), ["member_id"])
    return gap_stats(groups).select("member_id", "avg_gap_days", "std_dev")


def deposit_label(gap: str = "gap_days", std: str = "std_dev") -> F.Column:
    """'Y' when the gap is at most the member's spread, else 'N'."""
    return F.when(F.col(gap) <= F.col(std), "Y").otherwise("N")


def deposit_flag(transactions: DataFrame, year: int = 2013) -> DataFrame:
    """Every deposit of the year with its position, gap, the member's spread and its label."""
    keys = ["member_id"]
    rows = _expand(_placed(_groups(deposits(transactions, year), keys), keys, lambda days: _days_with_stats(days, keys)))
    return rows.select("member_id", "seq", "gap_days", "std_dev", deposit_label().alias("deposit"))


HISTORY_PAGE_SIZE = 1000


def deposit_history_pages(transactions: DataFrame, year: int = 2013, page_size: int = HISTORY_PAGE_SIZE) -> DataFrame:
    """Each member's deposits of a year nested into ordered lists of at most ``page_size`` items.

    Page ``p`` holds positions ``p * page_size + 1`` onwards; flattening all
    pages gives back the deposit rows. A member with many deposits gets many
    pages, so no list, task or row grows with the member's size.
    """
    rows = deposit_gaps(transactions, year)
    item = F.struct("seq", "payment_date", "category", "amount", "gap_days")
    page = F.floor((F.col("seq") - 1) / page_size).cast("int")
    return (rows.groupBy("member_id", page.alias("page"))
            .agg(F.sort_array(F.collect_list(item)).alias("deposits"))
            .select("member_id", "page", F.col("deposits")[0]["seq"].alias("first_seq"),
                    F.size("deposits").alias("count"), "deposits"))


def dependent_count(dependents: DataFrame) -> DataFrame:
    """Dependents rows per member minus one for the holder (repeats count)."""
    return (dependents.groupBy("member_id")
            .agg((F.count(F.lit(1)) - 1).cast("bigint").alias("num_dependents")))


def member_profile(members: DataFrame, dependents: DataFrame, as_of=None, january_start: bool = False) -> DataFrame:
    """One row per distinct members row: age, gender, state, tenure and dependents.

    Members without dependents rows vanish (inner join to the counts).
    ``january_start`` is passed to :func:`hsaflow.functions.dates.tenure_months`.
    """
    distinct_members = members.distinct()
    return (distinct_members.join(dependent_count(dependents), "member_id")
            .select("member_id", age_at("birth_year", as_of).alias("age"), "gender", "state",
                    tenure_months("effective_date", as_of, january_start).alias("tenure_months"),
                    "num_dependents"))


FEATURE_COLUMNS = ["member_id", "age", "gender", "state", "tenure_months", "num_dependents", "amount",
                   "gap_days", "avg_gap_days", "std_dev", "deposit"]


def cadence_features(transactions: DataFrame, members: DataFrame, dependents: DataFrame,
                     year: int | None = 2013, as_of=None, january_start: bool = False,
                     history: DataFrame | None = None) -> DataFrame:
    """One labelled row per contribution, with the member's profile.

    With ``year=None`` every year is computed on its own deposits (gaps never
    cross a year boundary) and a leading ``year`` column is added. The
    profile is joined to each member's days, which are few even for an account
    that holds much of all deposits. A member with several profiles gets each
    deposit once per profile. ``history`` may hold further columns, one row per
    ``member_id``; they are added at the end, null for other members.
    """
    keys = ["member_id"] if year is not None else ["member_id", "year"]
    groups = _groups(deposits(transactions, year), keys)
    profile = F.struct("age", "gender", "state", "tenure_months", "num_dependents")
    profiles = (member_profile(members, dependents, as_of, january_start)
                .groupBy("member_id").agg(F.collect_list(profile).alias("_profiles")))

    def extended(days: DataFrame) -> DataFrame:
        days = _days_with_stats(days, keys).join(profiles, "member_id")
        return days if history is None else days.join(history, "member_id", "left")

    placed = _placed(groups, keys, extended)
    rows = _expand(placed.select("*", F.inline("_profiles")).drop("_profiles")).withColumn("deposit", deposit_label())
    cols = FEATURE_COLUMNS if year is not None else ["year", *FEATURE_COLUMNS]
    return rows.select(*cols, *([] if history is None else [c for c in history.columns if c != "member_id"]))
