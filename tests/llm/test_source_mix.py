"""Target shares against step-by-step resharing, and the mix against its targets."""

from __future__ import annotations

import random

from hsaflow.llm.source_mix import drawn_keys, mix, mixed_documents, source_targets


def reshared(sizes, share=1.5, most=2.0):
    """Share by weight, cut at the limits and share the excess again, until nothing is above."""
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left, open_ = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), set(sizes)
    while open_ and left > 1e-9:
        part = left / sum(weight[s] for s in open_)
        left = 0.0
        for s in list(open_):
            target[s] += part * weight[s]
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.remove(s)
    return target


def test_targets_equal_step_by_step_sharing(spark):
    r = random.Random(2)
    for trial in range(4):
        sizes = {s: r.choice([0, 3, 50, 800, 9000]) for s in ["a", "b", "Z", "é", "漢", "", None][:3 + trial]}
        got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        want = reshared(sizes)
        assert {x.source for x in got} == set(sizes)
        assert all(abs(x.target - want[x.source]) < 1e-6 * max(1, want[x.source]) for x in got)


def test_mix_meets_targets_and_prefers_quality(spark):
    r = random.Random(4)
    rows = []
    for i in range(1500):
        source = "a" if i % 3 == 0 else r.choice(["b", "c", None])
        words = [str(r.randrange(1000)) for _ in range(r.randrange(1, 40))] if i % 2 else ["same"] * r.randrange(1, 40)
        rows.append((i, " ".join(words), source, 1, "x"))
    rows += [(2000, None, "a", 1, "x"), (2001, " \n", "zz", 1, "x"), (None, "one two", "a", 1, None), rows[5], rows[5]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, _key string")
    got = mix(frame).collect()
    assert len(got) == len(rows)
    sizes = {}
    for x in got:
        assert x.size == len((x.document.text or "").split()) and 0 <= x.times <= 2
        sizes[x.document.source] = sizes.get(x.document.source, 0) + x.size
    want = reshared(sizes)
    for source, size in sizes.items():
        own = [x for x in got if x.document.source == source]
        assert all(x.source_size == size and abs(x.target - want[source]) < 1e-6 * max(1, want[source]) for x in own)
        assert abs(sum(x.size * x.times for x in own) - want[source]) <= 20
        assert max(x.times for x in own) - min(x.times for x in own if x.size or size == 0) <= 1
    part = [x for x in got if x.size and 0.2 < want[x.document.source] / sizes[x.document.source] % 1 < 0.9]
    mean = lambda xs: sum(xs) / len(xs)
    assert mean([x.times for x in part if "same" not in x.document.text]) > mean([x.times for x in part if "same" in x.document.text])
    again = mix(frame.repartition(7)).collect()
    key = lambda x: (str(x.document), x.times)
    assert sorted(map(key, again)) == sorted(map(key, got))
    mixed = mixed_documents(frame)
    assert mixed.columns == frame.columns and mixed.count() == sum(x.times for x in got)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix(empty).count() == 0 and mixed_documents(empty).count() == 0


def test_key_ranges_are_even_for_any_weight(spark):
    """Documents of equal words get small weights; none of their key ranges holds much of a source."""
    from pyspark.sql import functions as F

    frame = spark.range(40_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("same "), 20).alias("text"), F.lit("a").alias("source"))
    largest = drawn_keys(frame).groupBy("_source", "_range").count().agg(F.max("count")).first()[0]
    assert largest < 0.005 * 40_000
