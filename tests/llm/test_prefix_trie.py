"""The trie of shared beginnings against a dictionary of all beginnings."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hsaflow.llm.prefix_trie import digested_turns, trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, next int"


def conversations(seed):
    """Invented chat turns: few different ones, so that conversations begin alike; with odd rows."""
    r = random.Random(seed)
    rows = []
    for conv in range(0, 120, 2):
        for turn in range(r.choice([1, 2, 3, 4, 9])):
            rows.append((conv, turn, r.choice(["user", "user", None]), r.choice(["a b", "a b", "c", "", None, "d  e\tf"])))
    rows += [(500, t, "user", "a b") for t in range(40)] + [(501, t, "user", "a b") for t in range(40)]
    rows += [(502, t, "user", "a b") for t in range(7)]
    rows += [(-7, None, "user", "late"), (-7, 3, "user", "x"), (-7, 3, "bot", "x"), (-7, 3, "bot", "x"), (None, 1, "user", "a b")]
    r.shuffle(rows)
    return rows


def nodes(told):
    """Expected rows from complete conversations: id -> list of (role, text)."""
    members = defaultdict(list)
    for conv in sorted(told):
        for d in range(len(told[conv]) + 1):
            members[tuple(told[conv][:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves = sum(below[c][0] for c in children[node]) or 1
        below[node] = leaves, own + sum(below[c][1] for c in children[node])
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), *below[n],
                   hashlib.sha256(",".join(str(c) for c in members[n] if len(told[c]) == len(n)).encode()).hexdigest())
                  for n in members)


def told(rows):
    out = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv is not None:
            out[conv].append((role or "", text or ""))
    return out


@pytest.mark.parametrize("stop_every, short", [(16, 50_000), (3, 5)])
def test_nodes_equal_brute_force(spark, stop_every, short):
    rows = conversations(4)
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    got = trie(digested_turns(frame), stop_every=stop_every, short=short).collect()
    assert sorted(tuple(r) for r in got) == nodes(told(rows))


def test_conversations_without_turns(spark):
    frame = spark.createDataFrame([(5, 0, "user", "hi", "", 1)], SCHEMA)
    ids = spark.createDataFrame([(5,), (3,), (9,)], "conv_id long")
    assert sorted(tuple(r) for r in trie(digested_turns(frame), ids).collect()) == nodes({5: [("user", "hi")], 3: [], 9: []})
    assert [tuple(r) for r in trie(digested_turns(frame).limit(0), ids).collect()] == nodes({5: [], 3: [], 9: []})


def test_empty_table(spark):
    assert trie(digested_turns(spark.createDataFrame([], SCHEMA))).count() == 0


def test_long_conversations_are_numbered_in_blocks(spark):
    """A conversation longer than a block, and one with all its turns unnumbered."""
    long = spark.range(10_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.lit("x").alias("text"))
    got = trie(digested_turns(long.union(long.withColumn("conv_id", F.lit(2)).withColumn("turn", F.lit(None).cast("long")))))
    assert got.agg(F.count("*"), F.max("depth"), F.min("n_convs"), F.max("saved_tokens")).first() == (10_001, 10_000, 2, 10_000)
