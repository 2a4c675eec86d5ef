"""Quality rules for documents: counted properties and a calibrated classifier over hashed words and characters.

The counts decide first: a text that is too short or mostly repeats itself fails.
The others are judged by a logistic regression on hashed words, word pairs and
byte triplets, fitted on labelled documents and calibrated on a part kept back
from fitting, against a fixed probability.

Results for odd input: null, empty and blank texts have no words and fail; exact
repeats of a row are judged alike; without labelled rows the classifier passes
everything that the counts pass; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hsaflow.llm.labelled import calibrated, fit_logistic, sigmoid, training_documents
from hsaflow.llm.text_arrays import BYTE_CODES, chunks, column, hash_runs, hash_spans, mix, stretches, words

SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 0.5
LEAST_PROBABILITY = 0.5
TRAINING_ROWS = 6_000
FEATURES = 2_048  # per kind of feature
KINDS = 3
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Model(NamedTuple):
    """One weight per hashed feature, by kind, and the calibrated intercept."""

    weights: np.ndarray
    bias: float


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each item stands again in its text, and whether it stood there before; items come in order."""
    keys = mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    twice, before = np.empty(len(keys), bool), np.empty(len(keys), bool)
    twice[order], before[order] = same[1:] | same[:-1], same[:-1]
    return twice, before


def counts(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray, word_bounds: np.ndarray,
           codes: np.ndarray) -> np.ndarray:
    """The counted properties (`COUNTS`) of some texts, given their bytes and words, one column each."""
    number = len(bounds) - 1
    first_bytes = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    letters = first_bytes[ends] - first_bytes[starts]
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    # Lines: between line feeds and text boundaries; only lines with a word count.
    cuts = np.unique(np.concatenate([np.flatnonzero(data == 10) + 1, bounds]))
    begin, end = cuts[:-1], cuts[1:]
    end = end - (data[end - 1] == 10) if len(end) else end
    with_word = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    begin, end = begin[with_word], end[with_word]
    owner = np.searchsorted(bounds, begin, "right") - 1
    lines = np.bincount(owner[_repeats(owner, hash_spans(data, begin, end))[1]], minlength=number)
    # Words inside three-word windows that occur at least twice in the text.
    owner, within = stretches(np.maximum(np.diff(word_bounds) - 2, 0))
    at = word_bounds[owner] + within
    at = at[_repeats(owner, hash_runs(codes, 3)[at])[0]]
    repeated = np.zeros(len(starts), bool)
    for step in range(3):
        repeated[at + step] = True
    return np.stack([np.diff(word_bounds), _sums(letters, word_bounds), _sums(symbol[data], bounds), lines,
                     _sums(repeated, word_bounds)], 1)


def _hashed(data: np.ndarray, bounds: np.ndarray, word_bounds: np.ndarray, codes: np.ndarray):
    """Per kind of feature: the hashed feature and the text of every occurrence."""
    for length, tokens, edges in ((1, codes, word_bounds), (2, codes, word_bounds), (3, BYTE_CODES[data], bounds)):
        owner, within = stretches(np.maximum(np.diff(edges) - length + 1, 0))
        hashes = hash_runs(tokens, length)[edges[owner] + within] if len(owner) else np.zeros(0, np.uint64)
        yield (hashes >> np.uint64(53)).astype(np.int64), owner


def shares(texts: pa.Array) -> np.ndarray:
    """Share of each hashed feature among all of its kind, one row per text."""
    rows = []
    for first, last, data, bounds in chunks(texts):
        starts, ends, word_bounds = words(data, bounds)
        codes, number = hash_spans(data, starts, ends), last - first
        kinds = []
        for feature, owner in _hashed(data, bounds, word_bounds, codes):
            table = np.bincount(owner * FEATURES + feature, minlength=number * FEATURES).reshape(number, FEATURES)
            kinds.append((table / np.maximum(1, table.sum(1, keepdims=True))).astype(np.float32))
        rows.append(np.concatenate(kinds, 1))
    return np.concatenate(rows) if rows else np.zeros((0, KINDS * FEATURES), np.float32)


def fit(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit on at most `rows` labelled documents (``quality`` 1: good); every fifth of them calibrates."""
    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                found = shares(column(part, "text"))
                places = [np.flatnonzero(row) for row in found]
                yield pa.record_batch([column(part, "label"), pa.array([p.astype(np.uint16).tobytes() for p in places], pa.binary()),
                                       pa.array([row[p].tobytes() for row, p in zip(found, places)], pa.binary())],
                                      names=["label", "places", "values"])
    sample = (training_documents(documents, labels, "quality", rows).orderBy("doc_id", F.xxhash64("text"))
              .select("text", "label").mapInArrow(run, "label int, places binary, values binary").toArrow())
    order = np.argsort(np.arange(len(sample)) % 5 == 0, kind="stable")  # rows for calibration come last
    label = sample["label"].to_numpy().astype(np.float32)[order]
    features = np.zeros((len(label), KINDS * FEATURES), np.float32)
    for row, at in zip(features, order.tolist()):
        row[np.frombuffer(sample["places"][at].as_py(), np.uint16)] = np.frombuffer(sample["values"][at].as_py(), np.float32)
    if len(set(label.tolist())) < 2:
        return Model(np.zeros(KINDS * FEATURES, np.float32), 10.0)
    scale = 1 / (np.sqrt(np.einsum("ij,ij->j", features, features) / len(label)) + 1e-3)
    features *= scale
    learned = len(label) - -(-len(label) // 5)
    weights, bias = fit_logistic(features[:learned], label[:learned])
    slope, shift = calibrated(features[learned:] @ weights + bias, label[learned:])
    return Model((weights * scale * slope).astype(np.float32), bias * slope + shift)


def judged(documents: DataFrame, model: Model, least_words: int = LEAST_WORDS, most_repeated: float = MOST_REPEATED,
           least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """Per document: the input row (``document``), its counts, ``base_failed``, ``quality`` (probability) and ``kept``."""
    frame = documents.select(F.struct("*").alias("document"))
    schema = T.StructType([*frame.schema.fields, *(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("quality", T.DoubleType())])
    by_kind = model.weights.reshape(KINDS, FEATURES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = column(batch, "document")
            for first, last, data, bounds in chunks(pc.struct_field(rows, "text")):
                starts, ends, word_bounds = words(data, bounds)
                codes = hash_spans(data, starts, ends)
                score = np.full(last - first, model.bias)
                for weights, (feature, owner) in zip(by_kind, _hashed(data, bounds, word_bounds, codes)):
                    number = np.bincount(owner, minlength=len(score))
                    score += np.bincount(owner, weights[feature], len(score)) / np.maximum(1, number)
                found = counts(data, bounds, starts, ends, word_bounds, codes)
                yield pa.record_batch([rows.slice(first, last - first), *map(pa.array, found.T.astype(np.int64)), pa.array(sigmoid(score))],
                                      names=schema.names)
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (frame.mapInArrow(run, schema).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least_probability)))


def kept_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass all rules, unchanged."""
    return judged(documents, fit(documents, labels)).where("kept").select("document.*")
