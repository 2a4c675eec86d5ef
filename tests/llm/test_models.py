"""Digests, quality, toxicity and license scans on small invented texts, held-out documents included."""

from __future__ import annotations

import hashlib
import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from hsaflow.llm import byte_digest, license_scan, passage_attention, quality_rules, toxic_terms

SCHEMA = "doc_id long, text string, score int, kept string"
ODD = [(9001, None), (9002, ""), (9003, " \n\t"), (9004, "x"), (9005, "long " * 30_000), (None, "no id here"), (9004, "x")]


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents of invented words: good prose, junk with symbols, and abuse with made-up swear words."""
    r = random.Random(7)
    prose = lambda n: [r.choice("bdfglmnprst") + r.choice("aeiou") + r.choice("lmnrst") + r.choice(["", "a", "en", "is", "or"]) for _ in range(n)]
    rows, labels = [], []
    for i in range(900):
        words, kind = prose(r.randrange(60, 200)), i % 3
        if kind == 1:
            words = [w + r.choice(["***", "$$$", "###"]) for w in words]
        if kind == 2:
            for _ in range(3):
                words[r.randrange(len(words))] = r.choice(["grobnak", "Zwuffel", "krogzik", "grobnik", "zwuffl."])
        rows.append((i, " ".join(words)))
        labels.append((i, int(kind != 1), int(kind == 2)))
    frame = spark.createDataFrame([(*x, 1, "a") for x in rows + ODD], SCHEMA)
    return frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), {x[0]: x for x in labels}


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def accuracy(rows, labels, place, least):
    right = [(x.score >= least) == labels[x.document.doc_id][place] for x in rows if x.document.doc_id in labels and held_out(x.document.doc_id)]
    assert len(right) > 100
    return np.mean(right)


def test_attention_scores_held_out_documents(spark, corpus):
    frame, labels, known = corpus
    got = passage_attention.score_documents(frame, passage_attention.fit(frame, labels)).collect()
    assert len(got) == 907 and all(0 <= x.score <= 1 for x in got)
    assert accuracy(got, known, 1, 0.3) > 0.95


def test_attention_gradients():
    r = np.random.default_rng(1)
    x, first, label = r.normal(size=(12, 6)), np.array([0, 3, 4, 9]), np.array([1.0, 0, 1, 0])
    text = np.repeat(np.arange(4), np.diff([*first, 12]))
    shapes = {"w": (6, 5), "b": (5,), "content": (5, 3), "gate": (5, 3), "attend": (3,), "out": (5,), "bias": (1,)}
    net = {k: r.normal(size=s) for k, s in shapes.items()}

    def loss():
        score = passage_attention._forward(net, x, first, text)["score"]
        return np.mean(np.logaddexp(0, score) - label * score)
    slopes = passage_attention._gradients(net, x, first, text, label)
    for k, value in net.items():
        flat = value.reshape(-1)
        for i in range(len(flat)):
            old = flat[i]
            flat[i] = old + 1e-5
            up = loss()
            flat[i] = old - 1e-5
            down = loss()
            flat[i] = old
            assert abs((up - down) / 2e-5 - slopes[k].reshape(-1)[i]) < 1e-6


def test_toxic_terms_and_misspellings(spark, corpus):
    frame, labels, known = corpus
    model = toxic_terms.fit(frame, labels)
    assert {"grobnak", "zwuffel", "krogzik"} <= set(model.terms)
    got = toxic_terms.score_documents(frame, model).collect()
    assert len(got) == 907 and accuracy(got, known, 2, 0.5) > 0.97


def test_automaton_equals_edit_distance():
    r = random.Random(3)
    terms = ["".join(r.choice("abc") for _ in range(r.randrange(5, 8))) for _ in range(25)]
    trie = toxic_terms.build_trie(terms)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, before = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        swapped = [a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)]
        return 1 if a != b and b in swapped else row[-1]
    for _ in range(2000):
        word = "".join(r.choice("abc") for _ in range(r.randrange(3, 9)))
        least = min(distance(word, t) for t in terms)
        assert toxic_terms.nearest(trie, word) == (least if least <= 1 else None)


def test_toxic_terms_joined_by_signs_or_with_swapped_letters():
    matcher = toxic_terms.Matcher(["grobnak", "zwuffel"])  # made-up swear words
    texts = ["a grobnak's b", "grobnak/zwuffel", "so,grobnak,zwufefl", "gorbnak", "gr0bnak", "x/gr0bnak's", "lamp's grob/nikel", 'said "grobnak/x']
    data = [np.frombuffer(text.encode(), np.uint8) for text in texts]
    found = matcher.count(np.concatenate(data), np.cumsum([0, *map(len, data)]))
    assert found.tolist() == [[1, 0, 0, 0], [2, 0, 0, 0], [1, 1, 0, 0], [0, 1, 0, 0], [0, 1, 0, 0], [0, 1, 0, 0], [0, 0, 0, 0], [0, 0, 1, 0]]


def test_lexicon_keeps_every_term_that_marks_toxic_texts(spark):
    terms = ["".join(x) for x in itertools.islice(itertools.product("abcdefghij", repeat=4), 6000)]  # made-up words
    rows = [(" ".join(f"{before} {term}" for term in terms), 1) for before in "klmnopqr"]
    assert toxic_terms.learn_lexicon(spark.createDataFrame(rows, "text string, label int")) == terms


def test_quality_counts_equal_plain_counting(spark, corpus):
    frame, labels, known = corpus
    r = random.Random(5)
    lines = [" ".join(r.choice(["ä", "b*", "<c>", "[dd]"]) for _ in range(r.randrange(4))) for _ in range(12)]
    texts = ["\n".join(r.choice(lines) for _ in range(r.randrange(15))) for _ in range(150)]
    extra = spark.createDataFrame([(10_000 + i, t, 1, "a") for i, t in enumerate(texts)], SCHEMA)
    got = quality_rules.judged(frame.union(extra), quality_rules.fit(frame, labels)).collect()
    right = []
    for x in got:
        text = x.document.text or ""
        words, seen, repeated = text.split(), {}, set()
        for i in range(len(words) - 2):
            seen.setdefault(tuple(words[i:i + 3]), []).append(i)
        for places in seen.values():
            if len(places) > 1:
                repeated.update(p + s for p in places for s in range(3))
        with_word = [line for line in text.split("\n") if line.split()]
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(with_word) - len(set(with_word)), len(repeated))
        assert x.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (x.kept and x.base_failed)
        if held_out(x.document.doc_id) and x.document.doc_id in known:
            right.append(x.kept == known[x.document.doc_id][1])
    assert np.mean(right) > 0.97


def test_digests_of_edited_and_next_documents(spark, corpus):
    rows = corpus[0].where("doc_id is not null").dropDuplicates(["doc_id"]).collect()
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {x.doc_id: x for x in byte_digest.edited_likeness(frame).collect()}
    order = sorted(rows, key=lambda x: -x.doc_id)
    assert len(got) == len(rows)
    digest = lambda t: byte_digest.digests(pa.array([t]))
    for x, after in list(zip(order, [*order[1:], order[0]]))[::9]:
        text, following = x.text or "", after.text or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        found = got[x.doc_id]
        assert found.n_chars == len(text) and found.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found.fingerprint == digest(text).tobytes().hex() and found.edited_fingerprint == digest(edited).tobytes().hex()
        assert found.near_next == byte_digest.likeness(digest(text), digest(following))[0]
    assert np.mean([x.near_edited > x.near_next for x in got.values() if x.n_chars > 100]) > 0.9


def test_digests_of_documents_without_id(spark):
    rows = [(None, "last one " * 30), (4, None), (9, "first one " * 40), (-(1 << 62), "before the last " * 20)]
    got = {x.doc_id: x for x in byte_digest.edited_likeness(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    text = dict(rows)
    assert set(got) == set(text)
    for doc, after in ((9, 4), (4, -(1 << 62)), (-(1 << 62), None), (None, 9)):  # descending ids, no id last, then the first again
        own, following = text[doc] or "", text[after] or ""
        cut = len(own) // 3
        assert got[doc].edited_sha256 == hashlib.sha256((own[:len(own) - cut] + following[:cut]).encode()).hexdigest()


def test_license_notices(spark):
    filler = " ".join(f"w{i}" for i in range(70))
    texts = [filler + " Licensed under the Apache License, Version 2.0. " + filler,
             "this work is licensed under the GNU general public license version 3", filler, None, "", "License",
             "Released under the MIT License.\n" + filler + " Licensed under CC BY-NC 4.0."]
    frame = spark.createDataFrame([(i, t, 1, "a") for i, t in enumerate(texts)], SCHEMA)
    got = {(x.document.doc_id, x.license) for x in license_scan.find_notices(frame).collect()}
    assert got == {(0, "Apache-2.0"), (1, "GPL-3.0"), (6, "MIT"), (6, "CC-BY-NC-4.0")}


def found_licenses(*texts):
    known = license_scan.Templates(license_scan.common_licenses(), 0.8)
    data = [np.frombuffer(text.encode(), np.uint8) for text in texts]
    best = known.search(*license_scan.shingles(np.concatenate(data), np.cumsum([0, *map(len, data)])))
    return [{known.names[i] for row, i in best if row == at} for at in range(len(texts))]


def test_reworded_and_cut_license_headers():
    gnu = ("{} is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n"
           "# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.")
    filler = " ".join(f"w{i}" for i in range(90))
    assert found_licenses(
        filler + "\n# " + gnu.format("This program", "General Public License", 3) + filler,
        gnu.format("Our little tool", "General Public License", 2), gnu.format("This library", "Lesser General Public License", "2.1"),
        gnu.format("This program", "Affero General Public License", 3)[:-30], filler) == [
            {"GPL-3.0"}, {"GPL-2.0"}, {"LGPL-2.1"}, {"AGPL-3.0"}, set()]


def test_short_mentions_and_spdx_lines():
    filler = " ".join(f"word{i}" for i in range(30))
    texts = {"SPDX-License-Identifier: Apache-2.0": {"Apache-2.0"}, "SPDX-License-Identifier: MIT": {"MIT"}, "SPDX-License-Identifier: CC-BY-SA-4.0": {"CC-BY-SA-4.0"},
             "SPDX-License-Identifier: GPL-3.0-or-later": {"GPL-3.0"}, "This project is under the MIT license": {"MIT"}, "Licensed under the GPL v3": {"GPL-3.0"},
             "It is under the GNU LGPLv2.1, dual licensed": {"LGPL-2.1"}, "under the MIT": set(), "Under the license MIT": set()}
    assert found_licenses(*texts) == list(texts.values())
    assert found_licenses(*(f"{filler} {text}. {filler}" for text in texts)) == list(texts.values())
    assert found_licenses("it is under the", "MIT License") == [set(), set()]  # no phrase goes over the end of a text


def test_retrieval_finds_what_exact_containment_finds():
    """Notices with words changed at random, against every passage and every stretch of the text."""
    random = np.random.default_rng(3)
    notices = {name: texts[:3] for name, texts in license_scan.NOTICES.items()}
    known = license_scan.Templates(notices, 0.8)
    expected = found = 0
    for _ in range(300):
        name = list(notices)[random.integers(len(notices))]
        words = notices[name][random.integers(len(notices[name]))].split()
        if random.random() < 0.5:
            words[random.integers(len(words))] = "changed"
        text = " ".join([*(f"a{i}" for i in range(random.integers(40))), *words, *(f"b{i}" for i in range(random.integers(40)))]).encode()
        hashed = license_scan.shingles(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        own = hashed.shingles
        exact = {known.license[i] for i, part in enumerate(known.parts) for start in range(len(own))
                 if len(np.intersect1d(part, own[start:start + 2 * len(part)])) >= 0.8 * len(part)}
        retrieved = {known.license[i] for i, place in known._retrieve(*hashed[:2]) if known._confirm(known.parts[i], own, place) is not None}
        assert retrieved <= exact
        expected, found = expected + len(exact), found + len(retrieved)
    assert expected > 100 and found >= 0.99 * expected


def test_license_texts_whole_and_in_part():
    texts = {name: text[-1] for name, text in license_scan.common_licenses().items() if len(text[-1]) > 700}
    assert {"AGPL-3.0", "LGPL-2.1", "CC0-1.0", "EPL-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause"} <= set(texts)
    assert found_licenses(*texts.values()) == [{name} for name in texts]
    long = {name: text for name, text in texts.items() if len(text) > 10_000}
    assert all(name in found for name, found in zip(long, found_licenses(*(text[len(text) // 4:len(text) // 2] for text in long.values()))))


def test_notices_of_two_versions_in_one_document():
    first, second = "This work is licensed under the GNU General Public License, version 3", "That work is licensed under the GNU General Public License, version 2"
    filler = " ".join(f"w{i}" for i in range(50))
    assert found_licenses(f"{first}. {filler} {second}.", f"{first}. {second}.", first, second) == [
        {"GPL-2.0", "GPL-3.0"}, {"GPL-2.0", "GPL-3.0"}, {"GPL-3.0"}, {"GPL-2.0"}]


def test_empty_tables(spark):
    empty, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert passage_attention.score_documents(empty, passage_attention.fit(empty, labels)).count() == 0
    assert toxic_terms.score_documents(empty, toxic_terms.fit(empty, labels)).count() == 0
    assert quality_rules.judged(empty, quality_rules.fit(empty, labels)).count() == 0
    assert byte_digest.edited_likeness(empty).count() == 0 and byte_digest.fingerprints(empty).count() == 0
    assert license_scan.find_notices(empty).count() == 0
