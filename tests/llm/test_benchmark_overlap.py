"""Benchmark passages in documents against brute force over every window of words."""

from __future__ import annotations

import random
import re

import pytest

from hsaflow.llm.benchmark_overlap import longest_matches, mark_passages, without_passages

SCHEMA = "doc_id long, text string, hits string, document int"


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def tables(seed=3):
    """Invented items and documents that share passages, with short items and odd rows."""
    r = random.Random(seed)
    word = lambda: r.choice(["Ab", "é", "c3", "x", "ß", "zz"]) + str(r.randrange(4))
    items = [(i, " ".join(word() for _ in range(r.randrange(11, 60)))) for i in range(25)]
    items += [(50, items[3][1]), (51, "short one"), (51, "again short"), (52, None), (53, ""), (54, "?!"), (None, items[4][1] + " more words"),
              (55, "a " * 30), (7, "x0")]
    rows = []
    for doc in range(150):
        own = [word() for _ in range(r.randrange(40))]
        for _ in range(r.randrange(3)):
            part = (r.choice(items)[1] or "").split()
            a, b = sorted(r.randrange(len(part) + 1) for _ in range(2))
            at = r.randrange(len(own) + 1)
            own[at:at] = part[a:b]
        rows.append((doc, r.choice([" ", ", ", "\n"]).join(own)))
    rows += [(200, None), (201, ""), (202, "..."), (203, "A " * 500), (None, items[1][1]), (204, rows[5][1]), (5, rows[5][1]), (5, rows[5][1]),
             (205, " ".join(t or "" for _, t in items) * 5)]
    return rows, items


def brute(rows, items, window=10):
    windows = {}
    for item, text in items:
        own = words(text)
        n = min(window, len(own))
        for s in range(len(own) - n + 1) if own else ():
            windows.setdefault(tuple(own[s:s + n]), set()).add(item)
    out = []
    for doc, text in rows:
        own, hit, found = words(text), set(), set()
        for n in range(1, window + 1):
            for s in range(len(own) - n + 1):
                at = windows.get(tuple(own[s:s + n]))
                if at:
                    hit.update(range(s, s + n))
                    found |= at
        out.append((doc, len(own), len(hit), sorted(str(i) for i in found if i is not None)))
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_hits_equal_brute_force(spark, block_bytes):
    rows, items = tables()
    documents = spark.createDataFrame([(*row, "h", 1) for row in rows], SCHEMA)
    got = mark_passages(documents, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes).collect()
    want = brute(rows, items)
    order = lambda row: str(row)
    assert sorted(((r.document.doc_id, r.n_words, sum(e - f for f, e in r.hits), r["items"]) for r in got), key=order) == sorted(want, key=order)
    assert all(a.end < b.first for r in got for a, b in zip(r.hits, r.hits[1:]))
    assert sum(1 for w in want if w[2]) > 30


def test_longest_matches_equal_brute_force(spark):
    rows, items = tables(8)
    items = [(i, t) for n, (i, t) in enumerate(items) if i not in {i for i, _ in items[:n]}]
    got = longest_matches(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    texts = [(doc, words(text)) for doc, text in rows]
    want = {}
    for item, text in items:
        own = words(text)
        for s in range(len(own)):
            if len(own) - s < min(10, len(own)):
                continue
            best = max(sum(1 for _ in _common(own[s:], t[p:])) for _, t in texts for p in range(len(t)))
            if best >= min(10, len(own)):
                want[None if item is None else str(item), s] = best
    found = {(r.item_id, r.item_word): r for r in got.collect()}
    assert {k: r.n_words for k, r in found.items()} == want
    own = {str(i): words(t) for i, t in items}
    for (item, at), r in found.items():  # the match stands where it is said to be
        if item is not None:
            assert own[item][at:at + r.n_words] in [t[r.word:r.word + r.n_words] for doc, t in texts if doc == r.doc_id]


def _common(a, b):
    for x, y in zip(a, b):
        if x != y:
            return
        yield x


def test_documents_with_passages_go(spark):
    rows, items = tables()
    left = without_passages(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert left.columns == ["doc_id", "text"]
    assert sorted(map(str, left.collect())) == sorted(str(r) for r in spark.createDataFrame(
        [row for row, found in zip(rows, brute(rows, items)) if not found[2]], "doc_id long, text string").collect())


def test_empty_tables(spark):
    rows, items = tables()
    documents, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert mark_passages(documents.limit(0), benchmark).count() == 0
    assert longest_matches(documents, benchmark.limit(0)).count() == 0
    assert all(not r.hits and not r["items"] for r in mark_passages(documents, benchmark.limit(0)).collect())
