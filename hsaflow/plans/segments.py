"""Groups of members who pay in alike, found by k-means on how often, how regularly and how evenly they deposit.

Members with equal values are one point with their number as its weight, so clustering works on the different points
only, and such members always share a segment. K-means finds a good grouping near the centres that it starts from. Good
ones are looked for first, from many random starts on a sample of the points (`SAMPLE` of them at most); all points then
move them to their final places, one Spark job a step.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hsaflow.operators import cadence
from hsaflow.operators.ranking import with_day

VALUES = ["deposits", "avg_gap_days", "std_dev"]
AXES = [f"_{v}" for v in VALUES]
SAMPLE = 5_000
STARTS = 50
STEPS = 100


def _nearest(centres: list[tuple]) -> Column:
    """The nearest centre of a point: squared distance and number of the centre."""
    return F.array_min(F.array(*[F.struct(sum(((F.col(axis) - float(at)) ** 2 for axis, at in zip(AXES, centre)), F.lit(0.0)).alias("distance"),
                                          F.lit(number).alias("segment")) for number, centre in enumerate(centres, 1)]))


def _all_used(points: DataFrame, centres: list[tuple]) -> list[tuple]:
    """The centres, those without a point moved to the point that lies farthest from its own centre."""
    while True:
        placed = points.withColumn("_at", _nearest(centres))
        used = {r[0] for r in placed.select("_at.segment").distinct().collect()}
        empty = [i for i in range(len(centres)) if i + 1 not in used]
        if not empty:
            return centres
        far = placed.orderBy(F.desc("_at.distance"), *VALUES).first()
        centres = [tuple(far[axis] for axis in AXES) if i == empty[0] else centre for i, centre in enumerate(centres)]


def _start(points: np.ndarray, weights: np.ndarray, k: int, random: np.random.Generator) -> tuple[float, list[tuple]]:
    """Spread and centres of a few k-means steps from centres drawn far apart from each other."""
    centres = points[[random.choice(len(points), p=weights / weights.sum())]]
    while len(centres) < k:
        far = weights * ((points[:, None] - centres) ** 2).sum(2).min(1)
        centres = np.vstack([centres, points[random.choice(len(points), p=far / far.sum())]])
    for _ in range(20):
        nearest = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        size = np.bincount(nearest, weights, k)
        sums = np.stack([np.bincount(nearest, weights * axis, k) for axis in points.T], 1)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return float((weights * ((points[:, None] - centres) ** 2).sum(2).min(1)).sum()), [tuple(c) for c in centres.tolist()]


def centres_of(points: DataFrame, k: int) -> list[tuple]:
    """Centres of ``k`` segments of weighted points, in order; the points themselves if there are no more than ``k``."""
    sample = points.orderBy(F.xxhash64(*VALUES), *VALUES).select(*AXES, "members").limit(max(SAMPLE, k + 1)).collect()
    if len(sample) <= k:
        return sorted(tuple(r)[:-1] for r in sample)
    table, random = np.array(sample, float), np.random.default_rng(0)
    centres = min(_start(table[:, :-1], table[:, -1], k, random) for _ in range(STARTS))[1]
    for _ in range(STEPS):
        means = (points.groupBy(_nearest(centres)["segment"].alias("segment"))
                 .agg(*[(F.sum(F.col(axis) * F.col("members")) / F.sum("members")).alias(axis) for axis in AXES]).collect())
        if len(means) < k:
            centres = _all_used(points, centres)
            continue
        moved = [tuple(r)[1:] for r in sorted(means)]
        if np.allclose(moved, centres, atol=1e-6):
            break
        centres = moved
    return sorted(_all_used(points, centres))


def saver_segments(transactions: DataFrame, year: int = 2013, k: int = 5) -> DataFrame:
    """Every member with deposits in ``year`` and one of at most ``k`` segments of members who pay in alike."""
    deposits = cadence.counted_deposits(cadence.deposits(transactions, year))
    members = cadence.gap_stats(with_day(deposits, "payment_date")).select("member_id", *VALUES, *[F.log1p(F.col(v)).alias(f"_{v}") for v in VALUES])
    points = members.groupBy(*VALUES, *[f"_{v}" for v in VALUES]).agg(F.count(F.lit(1)).alias("members")).persist()
    centres = centres_of(points, k)
    points.unpersist()
    segment = _nearest(centres)["segment"] if centres else F.lit(None).cast("int")
    return members.select("member_id", segment.alias("segment"), *VALUES)
