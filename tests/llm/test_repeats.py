"""Repeated passages against brute force: every window of every text in a dictionary of first positions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hsaflow.llm.suffix_repeats import remove_repeated_bytes, smaller_positions, without_repeated_bytes
from hsaflow.llm.word_repeats import remove_repeated_words

SCHEMA = "doc_id long, text string, _id string, _runs int, kept string"


def expected(rows, tokens, window):
    """Covered flags per row: windows whose tokens start earlier by (doc_id, start)."""
    first = {}
    split = [tokens(text or "") for _, text in rows]
    for (doc, _), own in zip(rows, split):
        for s in range(len(own) - window + 1):
            key, here = tuple(own[s:s + window]), (doc if doc is not None else float("inf"), s)
            first[key] = min(first.get(key, here), here)
    out = []
    for (doc, _), own in zip(rows, split):
        gone = [False] * len(own)
        for s in range(len(own) - window + 1):
            if first[tuple(own[s:s + window])] < (doc if doc is not None else float("inf"), s):
                gone[s:s + window] = [True] * window
        out.append((own, gone))
    return out


def corpus(seed, joiner=" "):
    """Random texts over few words, with shared passages, whole copies, a long text and odd rows."""
    r = random.Random(seed)
    word = lambda: r.choice(["ab", "é", "cde", "x", "yy", "zzz", "w0", "ß"]) + str(r.randrange(9))
    passage = [word() for _ in range(45)]
    rows = []
    for doc in range(60):
        words = [word() for _ in range(r.randrange(0, 90))]
        if r.random() < 0.5:
            cut = r.randrange(len(words) + 1)
            a, b = sorted(r.sample(range(46), 2))
            words[cut:cut] = passage[a:b]
        rows.append((doc * 3, joiner.join(words)))
    rows += [(200 + i, rows[i * 7][1]) for i in range(8)]
    rows += [(300, joiner.join(passage * 12)), (301, "a " * 400), (302, None), (303, ""), (304, " \t\n"), (None, rows[3][1])]
    return rows


@pytest.mark.parametrize("hot", [3, 20_000])
def test_words_equal_brute_force(spark, hot):
    rows = corpus(1) + [corpus(1)[5]]  # one row repeated exactly
    got = remove_repeated_words(spark.createDataFrame([(*x, "a", 1, "b") for x in rows], SCHEMA), window=20, hot=hot)
    want = sorted((d or -1, len(own), sum(gone), " ".join(w for w, g in zip(own, gone) if not g))
                  for (d, _), (own, gone) in zip(rows, expected(rows, str.split, 20)))
    assert sorted((r.document.doc_id or -1, r.n_words, r.n_removed, r.kept_text) for r in got.collect()) == want
    assert sum(x[2] for x in want) > 500


@pytest.mark.parametrize("hot", [3, 20_000])
def test_bytes_equal_brute_force(spark, hot):
    rows = corpus(2) + [corpus(2)[5], (400, "\0" * 250), (401, "b" + "\0" * 130)]
    got = remove_repeated_bytes(spark.createDataFrame([(*x, "a", 1, "b") for x in rows], SCHEMA), length=100, hot=hot)
    want = sorted((d or -1, len(own), sum(gone), sum(g and not b for g, b in zip(gone, [False, *gone])),
                   bytes(w for w, g in zip(own, gone) if not g))
                  for (d, _), (own, gone) in zip(rows, expected(rows, str.encode, 100)))
    assert sorted((r.document.doc_id or -1, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()) == want
    assert sum(x[2] for x in want) > 3000


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_words(empty).count() == 0
    assert remove_repeated_bytes(empty).count() == 0


def test_cut_documents_keep_columns_and_valid_text(spark):
    text = "".join(chr(0xE0 + i) for i in range(30)) + "".join(chr(0x400 + i) for i in range(50))
    rows = [(1, text, "a", 1, "b"), (2, "x" + text[1:] + " rest", "a", 1, "b"), (3, text, "c", 2, "d")]
    got = without_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert [r.asDict() for r in got] == [dict(zip(["doc_id", "text", "_id", "_runs", "kept"], x))
                                         for x in (rows[0], (2, "x rest", "a", 1, "b"))]


def test_smaller_positions():
    r = np.random.default_rng(3)
    position, group = r.integers(0, 30, 200), np.sort(r.integers(0, 12, 200))
    previous, following = smaller_positions(position, group)
    for i in range(200):
        ok = [j for j in range(200) if group[j] == group[i] and position[j] < position[i]]
        assert previous[i] == max([j for j in ok if j < i], default=-1)
        assert following[i] == min([j for j in ok if j > i], default=-1)
