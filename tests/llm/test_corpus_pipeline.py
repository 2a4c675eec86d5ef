"""The corpus pipeline from raw documents to token ids, on texts made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hsaflow.llm.passage_attention import spread_passages


def text(draw, words, number):
    return " ".join(draw.choice(words) for _ in range(number))


def test_documents_become_token_ids(spark, tmp_path):
    draw = random.Random(4)
    syllables = ["ba", "ren", "ti", "lo", "sum", "ka", "vel", "dor", "mi", "ust"]
    words = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(2000)]
    shared = text(draw, words, 40)
    good = {i: text(draw, words, 200) for i in range(40)}
    good[20] = f"{good[20]} {shared}"
    good[21] = f"{shared} {good[21]}"
    junk = {i: text(draw, ["CLICK!!", "$$$", "free###", "WIN", "now>>>", *words[:40]], 200) for i in range(100, 140)}
    documents = [*good.items(), *junk.items(), (200, good[3]), (201, "too short"), (202, None), (203, "")]
    labels = [(i, 1, 0) for i in good] + [(i, 0, 0) for i in junk]
    spark.createDataFrame([(i, t, None, "web", 0) for i, t in documents], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {r.doc_id: vocabulary.decode(r.ids, skip_special_tokens=False) for r in rows}
    copies = {3, 200} & set(got)
    assert len(copies) == 1 and set(got) - copies == set(good) - {3}
    assert sum(shared in t for t in got.values()) == 1
    assert all(t == good[i] for i, t in got.items() if i not in (21, 200))
    words_taken = sum(len(got[r.doc_id].split()) for r in rows)
    assert words_taken == pytest.approx(1.5 * sum(len(t.split()) for t in got.values()), rel=0.05)  # the mix repeats documents


def test_training_passages_reach_over_the_whole_text():
    bag = np.arange(1000)[:, None]
    chosen = spread_passages(bag, 10)[:, 0]
    assert chosen[0] == 0 and chosen[-1] == 999 and len(set(chosen)) == 10 and (np.diff(chosen) == 111).all()
    assert len(spread_passages(bag[:10], 10)) == 10
