"""Remove word passages that occur earlier in the corpus, found by doubling window lengths.

Words are maximal stretches without ASCII white space. A window of `window`
consecutive words is removed where the same words also start earlier (in a
document with a smaller id, or earlier in the same document); windows are judged
on the input, so removing one never changes the verdict on another.

The search goes level by level. Windows a quarter as long are counted first;
only those that repeat are extended to twice the length, counted again, and
extended once more to the full length. Most text drops out at the first level.

Results for odd input: a null or empty text has no words and loses none; a text
shorter than a window keeps all; exact repeats of a row (same id and text) get
the same result; rows that share an id with different texts are compared by
start position; a null id counts as the last document; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hsaflow.llm.repeat_search import (HOT_RUN, Runs, Windows, among, covered, found_runs, grouped_windows, keyed,
                                       marked_windows, repeated_runs, texts_of, with_marks, without_copies)
from hsaflow.llm.text_arrays import chunks, column, hash_runs, hash_spans, sampled_runs, words


def _windows(window: int, level: int):
    """Finds windows by a chosen run of a quarter (level 1) or half (level 2) their length."""
    quarter = window // 4

    def find(data: np.ndarray, bounds: np.ndarray, runs: Runs | None) -> Windows:
        starts, ends, bounds = words(data, bounds)
        codes = hash_spans(data, starts, ends)
        hashes = hash_runs(codes, quarter)
        if len(codes) < window:
            none = np.zeros(0, np.int64)
            return Windows(none, none, none, np.zeros(0, np.uint64), bounds, codes)
        owner, start, number, place = grouped_windows(bounds, sampled_runs(hashes, window - quarter + 1), window)
        if level == 1:
            return Windows(owner, start, number, hashes[place], bounds, codes)
        if runs is not None and level == 2:
            keep = among(runs, hashes[place])[0]
            owner, start, number, place = owner[keep], start[keep], number[keep], place[keep]
        # Extend the run to twice its length inside the window: to the right where there is room, else to the left.
        left = np.clip(place - (window - 2 * quarter) - start, 0, number)
        parts = [(owner, start, left, place - quarter), (owner, start + left, number - left, place)]
        owner, start, number, place = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((start, owner))
        order = order[number[order] > 0]
        runs_twice = hash_runs(codes, 2 * quarter)
        owner, start, number, keys = owner[order], start[order], number[order], runs_twice[place[order]]
        if level == 3:
            keep = among(runs, keys)[0]
            owner, start, number, keys = owner[keep], start[keep], number[keep], keys[keep]
        return Windows(owner, start, number, keys, bounds, codes)
    return find


def _content(window: int):
    def content(data: np.ndarray, codes: np.ndarray, start: np.ndarray, number: np.ndarray) -> list[bytes]:
        hashes = hash_runs(codes, window)
        return [hashes[a:b].tobytes() for a, b in zip(start.tolist(), (start + number).tolist())]
    return content


def _mark(pieces: list[bytes], place: np.ndarray, of: np.ndarray, step: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Windows whose hash stands at an earlier position of the same place."""
    hashes = np.frombuffer(b"".join(pieces), np.uint64)
    order = np.lexsort((rank, hashes, place))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(place[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    later = np.zeros(len(order), bool)
    later[order] = rank[order] > rank[order][first]
    return later


def remove_repeated_words(documents: DataFrame, window: int = 20, hot: int = HOT_RUN) -> DataFrame:
    """Per document: the input row (``document``), ``n_words``, ``n_removed`` and ``kept_text``.

    `window` is the shortest repeated passage that is removed, in words (at least
    4). ``kept_text`` joins the remaining words by single spaces. `hot` is the
    number of occurrences from which a run's windows are spread; it does not
    change the result.
    """
    frame = keyed(documents)
    different, copies = without_copies(frame)
    short = repeated_runs(found_runs(different, _windows(window, 1)), hot)
    twice = repeated_runs(found_runs(different.join(short, ["_id", "_version"]), _windows(window, 2)), hot)
    marked = marked_windows(different.join(twice, ["_id", "_version"]), _windows(window, 3), _content(window), window, _mark)
    schema = T.StructType([frame.schema["document"], T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])
    return with_marks(frame, marked.union(copies)).mapInArrow(lambda batches: _kept(batches, schema.names, window), schema)


def _kept(batches: Iterator[pa.RecordBatch], names: list[str], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = column(batch, "_marks")
        for first, last, data, bounds in chunks(texts_of(batch)):
            texts, totals, removed = [], [], []
            for row in range(first, last):
                own = data[bounds[row - first]:bounds[row - first + 1]].tobytes().split()
                gone = covered(marks, row, len(own), window)
                totals.append(len(own))
                removed.append(int(gone.sum()))
                texts.append(b" ".join([w for w, g in zip(own, gone.tolist()) if not g] if removed[-1] else own))
            yield pa.record_batch([column(batch, "document").slice(first, last - first), pa.array(totals, pa.int64()),
                                   pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                                  names=names)
