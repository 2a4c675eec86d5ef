"""Encoding and decoding against the tokenizers library, on all kinds of characters and odd rows."""

from __future__ import annotations

import os
import random
import sys

from tokenizers import Tokenizer

from hsaflow.llm.pair_bpe import decode, encode, split_words

SCHEMA = "doc_id long, text string, ids string, document int"


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_text_equal_the_library(spark):
    r = random.Random(5)
    letters = "abcdeéßñ漢字🙂 \t\n'’.,!0123  the ing tion  \x1c\x85²½"
    texts = ["".join(r.choice(letters) for _ in range(r.randrange(300))) for _ in range(200)]
    texts += [None, "", " ", "aaaaaaaaaaa", "it's we'll I'D", "a<|endoftext|>b  <|endoftext|>", "x" * 5000, "hello world " * 3000,
              "hello world", "hello world", "combining é ‍﻿"]
    rows = [(i, t, "a", 2) for i, t in enumerate(texts)]
    got = decode(encode(spark.createDataFrame(rows, SCHEMA), vocabulary()), vocabulary()).collect()
    library = Tokenizer.from_file(vocabulary())
    assert len(got) == len(rows)
    for row in got:
        want = library.encode(texts[row.document.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == want
        assert row.text == library.decode(want, skip_special_tokens=False)
        assert row.document.ids == "a" and row.document.document == 2


def test_split_classes_equal_the_library():
    """Every character falls into the same class of the split pattern."""
    split = Tokenizer.from_file(vocabulary()).pre_tokenizer
    for first in range(0, sys.maxunicode + 1, 4096):
        characters = [chr(c) for c in range(first, first + 4096) if not 0xD800 <= c < 0xE000]
        text = "".join(f"a{c}1{c}!{c} {c}" for c in characters)
        assert split_words(text) == [text[a:b] for _, (a, b) in split.pre_tokenize_str(text)]


def test_empty_table(spark):
    assert decode(encode(spark.createDataFrame([], SCHEMA), vocabulary()), vocabulary()).count() == 0
