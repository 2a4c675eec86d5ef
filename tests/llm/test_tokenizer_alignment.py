"""Token alignment against byte offsets worked out token by token with the tokenizers' own libraries."""

from __future__ import annotations

import os
import random
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hsaflow.llm.tokenizer_alignment import align, link_statistics

SCHEMA = "doc_id long, text string, links string, document int"


def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def texts():
    """Invented texts over many kinds of characters, with special tokens' strings, control characters and odd rows."""
    r = random.Random(11)
    letters = "abcdeéßñ漢字🙂 \t\n'’.,!0123  the ing tion  \x1c\x85²½"
    own = ["".join(r.choice(letters) for _ in range(r.randrange(200))) for _ in range(150)]
    pieces = ["hello", "world", "unbelievable", "it's", "<|endoftext|>", "<s>", "</s>", "<0x41>", "1234567", "  ", "naïve", "Straße"]
    own += [" ".join(r.choice(pieces) for _ in range(r.randrange(80))) for _ in range(100)]
    return own + [None, "", " ", "   ", "a", " a", "x" * 3000, "hello world " * 2000, own[3], "\u0000", "▁"]


def expected(text, a_tokenizer, a_bytes, b_tokenizer, b_bytes):
    if not text:
        return [], [], []
    a = a_tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = b_tokenizer.encode(text)
    if not b"".join(a_bytes[i] for i in a) == b"".join(b_bytes(i) for i in b) == (" " + text).encode():
        return [], [], []
    ends, at = {}, 0
    for i in a:
        at += len(a_bytes[i])
        ends[at] = i
    groups, links, at, from_a, left = [], [], 0, 0, list(a)
    own, place = [], 0
    for i in b:
        own.append(i)
        at += len(b_bytes(i))
        if at in ends:
            mine = []
            while place < at:
                mine.append(left.pop(0))
                place += len(a_bytes[mine[-1]])
            groups.append(",".join(map(str, mine)) + "|" + ",".join(map(str, own)))
            links.append((ends[at], i))
            own = []
    return (len(a), len(b)), groups, links


def test_alignment_equals_byte_offsets(spark):
    a_path, b_path = paths()
    a_tokenizer, model = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a_tokenizer.encode_special_tokens = True
    back = {chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else None: b for b in range(256)}
    back |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}
    a_bytes = {i: bytes(back[c] for c in t) for t, i in a_tokenizer.get_vocab(with_added_tokens=False).items()}

    def b_bytes(i):
        return bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()

    rows = texts()
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(rows)], SCHEMA)
    stored = align(documents, a_path, b_path).cache()
    got = {r.document.doc_id: r for r in link_statistics(stored, model.get_piece_size()).collect()}
    assert len(got) == len(rows)
    want = [expected(t, a_tokenizer, a_bytes, model, b_bytes) for t in rows]
    counts = Counter(link for _, _, links in want for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for i, (sizes, groups, links) in enumerate(want):
        row = got[i]
        assert (row.n_a, row.n_b) == (tuple(sizes) or (0, 0)), rows[i]
        assert row.groups == ";".join(groups)
        assert row.links == [a * model.get_piece_size() + b for a, b in links]
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)
    assert sum(1 for sizes, _, _ in want if sizes) > 150


def test_empty_table(spark):
    a_path, b_path = paths()
    aligned = align(spark.createDataFrame([], SCHEMA), a_path, b_path)
    assert link_statistics(aligned, 32_000).count() == 0
    nothing = align(spark.createDataFrame([(None, None, None, None)], SCHEMA), a_path, b_path)
    assert link_statistics(nothing, 32_000).select("n_a", "n_best", "count_sum", F.size("links")).first() == (0, 0, 0, 0)
