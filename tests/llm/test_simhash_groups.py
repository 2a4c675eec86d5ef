"""Fingerprints and groups against a plain computation over all pairs of small rows."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from hsaflow.llm.simhash_groups import (contracted, fingerprint, group_documents, linked, one_per_group, shard_links,
                                        shard_masks)


def plain_fingerprint(text, size=4):
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), seed=42) for i in range(max(1, len(words) - size + 1))] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(values, bits):
    """Smallest place reachable from each value over pairs at most `bits` apart."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def clustered(r, centres, each):
    values = []
    for _ in range(centres):
        value = r.getrandbits(64)
        for _ in range(each):
            values.append(value)
            for _ in range(r.randrange(1, 5)):
                value ^= 1 << r.randrange(64)
    return sorted(set(values))


def test_vantage_tree_finds_every_link():
    r = random.Random(1)
    values = clustered(r, 30, 8) + [r.getrandbits(12) for _ in range(300)] + [r.getrandbits(64) for _ in range(300)]
    values = sorted(set(values))
    assert linked(np.array(values, np.uint64), 4).tolist() == plain_groups(values, 4)


def test_masks_leave_no_pair_apart():
    r = random.Random(2)
    for number in (10, 10**8, 10**12):
        masks = shard_masks(4, number)
        for _ in range(500):
            difference = sum(1 << b for b in r.sample(range(64), 4))
            assert any(not difference & m for m in masks)


def test_shards_and_contraction_equal_all_pairs(spark):
    r = random.Random(3)
    values = clustered(r, 12, 12) + [r.getrandbits(64) for _ in range(40)]
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    for number in (10, 10**8):
        links = shard_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 4, number)
        root = {a: b for a, b in contracted(links).collect()}
        label = plain_groups(values, 4)
        groups, want = {}, {}
        for v, group in zip(signed, label):
            groups.setdefault(root.get(v, v), set()).add(v)
            want.setdefault(group, set()).add(v)
        assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_documents(spark):
    r = random.Random(4)
    word = lambda: r.choice("ABCdeéÉß") + str(r.randrange(300))
    base = [[word() for _ in range(300)] for _ in range(12)]
    rows = []
    for i in range(60):
        words = list(r.choice(base))
        if i % 2:
            words[r.randrange(300)] = word()
        rows.append((i + 5, " ".join(words), "x", 1))
    rows += [(90, None, "x", 1), (91, "", "x", 1), (92, " \n ", "x", 1), (93, "One", "x", 1), (94, "one", "x", 1), rows[0],
             (None, "no id at all", "x", 1), (None, rows[1][1], "x", 1), (95, " ".join(base[0] * 40), "x", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, _first int")
    values = [plain_fingerprint(t or "") for _, t, *_ in rows]
    assert values == [fingerprint((t or "").encode(), 4) for _, t, *_ in rows]
    label = plain_groups(values, 4)
    least = {g: min((d for (d, *_), h in zip(rows, label) if h == g and d is not None), default=None) for g in label}
    got = sorted(map(str, map(tuple, group_documents(frame).collect())))
    assert got == sorted(str((d, f"{v:016x}", least[g])) for (d, *_), v, g in zip(rows, values, label))
    kept = one_per_group(frame)
    assert kept.columns == frame.columns
    assert sorted(str(x.doc_id) for x in kept.collect()) == sorted(str(v) for v in least.values())


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert group_documents(empty).count() == 0 and one_per_group(empty).count() == 0
