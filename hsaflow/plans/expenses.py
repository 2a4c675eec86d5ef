"""What each household will probably spend on care next year, so that members know how much to pay in.

One household's own average says little when its expenses swing from year to year, and the average of all households of
its size says nothing about the household. The expectation lies between the two. How far it follows the household's own
average (its credibility, as in Bühlmann's model for insurance) is learned from how much expenses differ between
households, compared with how much they differ between the years of one. Only claims that had arrived by the end of the
year in question count. Claims are first reduced to one row per member and year.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hsaflow.functions.dates import ntz_literal
from hsaflow.operators.dedup import latest_claim_versions
from hsaflow.sinks.snapshots import write_version

LOG = logging.getLogger("hsaflow")


def _yearly(versions: DataFrame) -> DataFrame:
    """Expenses by member and year of service, from the latest versions of claims."""
    return (versions.where("member_id is not null").groupBy("member_id", F.year("service_start").alias("year"))
            .agg(F.coalesce(F.sum("patient_amount"), F.lit(0)).cast("decimal(28,3)").alias("spent")))


def learn_expenses(households: DataFrame, years: int) -> DataFrame:
    """The model: for each household size the mean yearly expenses, and the credibility of a household's own average.

    ``households`` has the size (``persons``), the ``average`` over ``years`` years and the sum of ``squares``.
    """
    means = households.groupBy("persons").agg(F.avg("average").alias("mean"), F.sum(F.col("average") ** 2).alias("_own"),
                                              F.sum("squares").alias("_squares"), F.count(F.lit(1)).alias("households"))
    if years < 2:
        return means.select("persons", "mean", F.lit(1.0).alias("credibility"))
    total = F.sum("households")
    # Variance of a household's average around its true mean, and of the averages around the mean of their size.
    noise = (F.sum("_squares") - years * F.sum("_own")) / (years - 1) / years / total
    spread = (F.sum("_own") - F.sum(F.col("households") * F.col("mean") ** 2)) / total
    overall = means.agg(noise.alias("_noise"), spread.alias("_spread"))
    credibility = F.when(F.col("_spread") > 0, F.greatest(1 - F.col("_noise") / F.col("_spread"), F.lit(0.0))).otherwise(0.0)
    learned = overall.select(credibility.alias("credibility")).first()["credibility"]
    return means.select("persons", "mean", F.lit(float(learned)).alias("credibility"))


def next_year_expenses(claims: DataFrame, members: DataFrame, dependents: DataFrame, year: int, base: str) -> DataFrame:
    """Every member's expenses in the year after ``year`` (null before that year has any) and those expected for it.

    The model is saved under ``<base>/model``. Its error, beside that of the plain average of the household's years so
    far, is written to ``<base>/quality``.
    """
    spark = claims.sparkSession
    known = _yearly(latest_claim_versions(claims.where(F.col("received_at") < ntz_literal(f"{year + 1}-01-01")))
                    .where(F.year("service_start") <= year)).persist()
    years = max(1, known.select("year").distinct().count())
    spent = F.col("spent").cast("double")
    own = known.groupBy("member_id").agg((F.sum("spent").cast("double") / years).alias("average"), F.sum(spent * spent).alias("squares"))
    persons = dependents.groupBy("member_id").agg(F.countDistinct("dependent_id").alias("persons"))
    households = (members.where("member_id is not null").select("member_id").distinct()
                  .join(persons, "member_id", "left").join(own, "member_id", "left").na.fill(0))
    model = spark.read.parquet(write_version(learn_expenses(households, years), f"{base}/model", "parquet"))
    fitted = F.col("mean") + F.col("credibility") * (F.col("average") - F.col("mean"))
    # Whole cents, so that the order in which numbers were added up doesn't show.
    expected = households.join(model, "persons").select("member_id", "average", F.round(F.greatest(fitted, F.lit(0.0)), 2).alias("expected"))
    following = latest_claim_versions(claims).where(F.year("service_start") == year + 1)
    if following.isEmpty():
        return expected.select("member_id", F.lit(None).cast("decimal(28,3)").alias("actual"), "expected")
    result = (expected.join(_yearly(following).select("member_id", "spent"), "member_id", "left")
              .withColumn("actual", F.coalesce("spent", F.lit(0)).cast("decimal(28,3)")))
    _report(result, year, base)
    return result.select("member_id", "actual", "expected")


def _report(result: DataFrame, year: int, base: str) -> None:
    """Write and log the root mean square error of the expectations and of the plain average."""
    def error(column):
        return F.sqrt(F.avg((F.col(column) - F.col("actual").cast("double")) ** 2))
    quality = result.agg(F.lit(year).alias("year"), F.count(F.lit(1)).alias("members"), error("expected").alias("error"), error("average").alias("error_of_average"))
    path = write_version(quality, f"{base}/quality", "parquet")
    LOG.info("expenses after %d: %s", year, result.sparkSession.read.parquet(path).first().asDict())
