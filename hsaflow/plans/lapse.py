"""Which contributing members will pay nothing in during the next year.

The longer a member has not paid in by the end of a year, the likelier it is that nothing follows. How likely is
learned from earlier years, each with what followed it up to the end of the year in question: the
share of lapsed members per number of days is fitted by isotonic regression, so that the probability never falls
with the days. Learning works on one row per number of days; it depends on counts alone, not on the order of rows.
"""

from __future__ import annotations

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hsaflow.operators.aggregates import DEPOSIT_CATEGORIES
from hsaflow.sinks.snapshots import mark_committed, new_version, write_version

LOG = logging.getLogger("hsaflow")
# Weight of the days themselves in a probability; it orders members for whom the fitted share is the same.
DAYS_WEIGHT = 0.001


def contribution_years(transactions: DataFrame) -> DataFrame:
    """Per member and year with a contribution: ``days`` from the last one to the end of the year, and the ``following`` such year."""
    paid = transactions.where(F.col("category").isin(*DEPOSIT_CATEGORIES) & F.col("payment_date").isNotNull())
    years = paid.groupBy("member_id", F.year("payment_date").alias("year")).agg(F.max(F.to_date("payment_date")).alias("last"))
    following = F.lead("year").over(Window.partitionBy("member_id").orderBy("year"))
    return years.select("member_id", "year", F.datediff(F.make_date("year", F.lit(12), F.lit(31)), "last").alias("days"), following.alias("following"))


def contribution_lapse(transactions: DataFrame, year: int, base: str) -> DataFrame:
    """Members who contributed in ``year``, whether they lapsed in the next one, and the probability of it.

    The model is saved under ``<base>/model`` and its quality, beside the share of members who lapsed, under
    ``<base>/quality``. Without earlier years to learn from, the probability only ranks members by days.
    """
    spark = transactions.sparkSession
    years = contribution_years(transactions).persist()
    lapsed = F.coalesce(F.col("following") != F.col("year") + 1, F.lit(True))
    # What happened after `year` is out of sight here: for the year before it, a later contribution is none in `year`.
    learned = (years.where(F.col("year") < year).groupBy(F.col("days").cast("double").alias("days"))
               .agg(F.avg(lapsed.cast("double")).alias("share"), F.count(F.lit(1)).cast("double").alias("members")))
    scored = years.where(F.col("year") == year).select(
        "member_id", F.col("days").cast("double").alias("days"), lapsed.alias("lapsed"))
    by_days = F.col("days") / 366
    if learned.isEmpty():
        scored = scored.withColumn("lapse_probability", by_days)
    else:
        model = IsotonicRegression(featuresCol="days", labelCol="share", weightCol="members", predictionCol="fitted").fit(learned.coalesce(1))
        path = new_version(f"{base}/model")
        model.save(path)
        mark_committed(spark, path)
        scored = model.transform(scored).withColumn("lapse_probability", (1 - DAYS_WEIGHT) * F.col("fitted") + DAYS_WEIGHT * by_days)
    if years.where(F.col("year") == year + 1).isEmpty():
        return scored.select("member_id", F.lit(None).cast("boolean").alias("lapsed"), "lapse_probability")
    _report(scored, year, base)
    return scored.select("member_id", "lapsed", "lapse_probability")


def _report(scored: DataFrame, year: int, base: str) -> None:
    """Write and log how well the probabilities rank members who lapsed before the others."""
    labelled = scored.select(F.col("lapsed").cast("double").alias("label"), "lapse_probability")
    facts = labelled.agg(F.count(F.lit(1)).alias("members"), F.avg("label").alias("share")).first()
    area = None
    if facts["share"] not in (None, 0.0, 1.0):
        area = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="lapse_probability").evaluate(labelled)
    row = [(year, facts["members"], facts["share"], area)]
    write_version(scored.sparkSession.createDataFrame(row, "year int, members long, lapsed_share double, area_under_roc double"), f"{base}/quality", "parquet")
    LOG.info("lapse model %d: %d members, %s lapsed, area under ROC %s", *row[0])


def contribution_lapse_model(spark: SparkSession, data_dir: str, year: int = 2013) -> DataFrame:
    """Members who contributed in 2013 with the probability that they pay nothing in during 2014."""
    from hsaflow.plans.jobs import output_dir
    from hsaflow.sources.feeds import Feeds
    return contribution_lapse(Feeds(spark, data_dir).transactions(), year, output_dir(spark, f"contribution_lapse_model/{year}", data_dir))
