"""Mix documents from several sources to target shares, by weighted sampling without replacement.

Each source gets a target number of words. Complete passes over a source come
first. What is left of its target is filled by Efraimidis-Spirakis sampling: every
document draws an exponential key scaled by its quality weight, and documents
enter in key order until their running sum of words reaches the rest.

The running sum does not need a source in one place. Keys are cut into ranges;
each range is summed first, and a window runs only within a source and range.
Only the summary with one row per source is ordered as a whole. Everything is a
DataFrame operation, and the draws are hashes, so reruns agree.

Results for odd input: documents without words (null, empty or white space) are
never taken; a null source is a source of its own and comes last; exact repeats
of a row count as documents of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
# Key ranges for each doubling of the key. Whatever its weights are, a source has less than a thousandth of its documents in one range.
KEY_RANGES = 512


def counted(text: Column) -> Column:
    """Number of words (``size``) and of different words in a text, which is split once for both."""
    words = F.array(F.regexp_extract_all(text, F.lit(WORD), 0))
    return F.transform(words, lambda w: F.struct(F.greatest(F.size(w), F.lit(0)).cast("long").alias("size"),
                                                 F.size(F.array_distinct(w)).alias("different")))[0]


def source_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add a ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, weigh `weights` in turn and share
    `share` times all words. A target stops at `most` times its source's size; the
    excess goes to the other sources by weight until none is above. That is one
    common level per unit of weight, cut at each source's limit.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("_level", F.col("source").asc_nulls_last())
    up_to = by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    full = (sources.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
            .withColumn("_limit", most * F.col("source_size"))
            .withColumn("_level", F.col("_limit") / F.col("_weight"))
            .withColumn("_sum", share * F.sum("source_size").over(everything))
            .withColumn("_rest_weight", F.sum("_weight").over(everything) - F.sum("_weight").over(up_to))
            # Words given out if the level stood at this source's limit: it is full when they don't exceed the sum.
            .withColumn("_full", F.sum("_limit").over(up_to) + F.col("_level") * F.col("_rest_weight") <= F.col("_sum")))
    level = ((F.col("_sum") - F.sum(F.when(F.col("_full"), F.col("_limit")).otherwise(0.0)).over(everything))
             / F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_weight"))).over(everything))
    return full.select("source", "source_size",
                       F.when(F.col("_full"), F.col("_limit")).otherwise(F.least("_limit", level * F.col("_weight"))).alias("target"))


def drawn_keys(documents: DataFrame, quality: Column | None = None, seed: int = 7) -> DataFrame:
    """Each document (``document``) with its ``size``, its source, its drawn key and the range that the key is in."""
    draw = (F.shiftrightunsigned(F.xxhash64("document.doc_id", "_version", F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    drawn = (documents.select(F.struct("*").alias("document"), *([quality.alias("_quality")] if quality is not None else []))
             .withColumn("_counted", counted(F.coalesce("document.text", F.lit(""))))
             .withColumn("size", F.col("_counted.size")).withColumn("_version", F.xxhash64("document.text")))
    share_of_different = F.greatest(F.lit(0.05), F.col("_counted.different") / F.greatest(F.lit(1), F.col("size")))
    weight = F.coalesce(F.col("_quality") if quality is not None else share_of_different, F.lit(0.05))
    return (drawn.withColumn("_key", -F.log(draw) / weight)
            .withColumn("_range", F.floor(KEY_RANGES * F.log2(F.greatest("_key", F.lit(1e-300)))).cast("int"))
            .withColumn("_source", F.struct(F.col("document.source").isNull().alias("none"),
                                             F.coalesce("document.source", F.lit("")).alias("name"))))


def mix(documents: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS,
        quality: Column | None = None, seed: int = 7) -> DataFrame:
    """Per document: the input row (``document``), ``size``, ``source_size``, ``target`` and ``times`` it is taken.

    `quality` is a positive weight per document; heavier documents enter earlier.
    By default it is the share of different words, so that repetitive texts come late. The last document taken is the one that
    brings the sum nearest to the target.
    """
    drawn = drawn_keys(documents, quality, seed)
    ranges = drawn.groupBy("_source", "_range").agg(F.sum("size").alias("_words"))
    totals = ranges.groupBy("_source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(totals.select(F.when(~F.col("_source.none"), F.col("_source.name")).alias("source"), "source_size"),
                             share, most, weights)
    targets = targets.select(F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"))
                             .alias("_source"), "source_size", "target")
    before = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranges.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0))).drop("_words")
              .join(targets, "_source"))
    within = (Window.partitionBy("_source", "_range").orderBy("_key", "document.doc_id", "_version")
              .rowsBetween(Window.unboundedPreceding, -1))
    passes = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    rest = F.col("target") - passes * F.col("source_size")
    middle = F.col("_before") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    times = F.when(F.col("size") == 0, 0).otherwise(passes + F.when(middle < rest, 1).otherwise(0)).cast("int")
    return drawn.join(ranges, ["_source", "_range"]).select("document", "size", "source_size", "target", times.alias("times"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    taken = mix(documents).where("times > 0").select("document", F.explode(F.sequence(F.lit(1), "times")))
    return taken.select("document.*")
