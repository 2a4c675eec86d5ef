"""Remove byte strings that occur earlier in the corpus, by suffix order and previous occurrences.

Texts are UTF-8 bytes. A byte is removed when a string of `length` bytes that
covers it also starts earlier (in a document with a smaller id, or earlier in
the same document). Strings are judged on the input, and the first occurrence of
each stays.

Whole copies of a text are marked first. Stretches of the other texts that may
repeat are brought together by content, and equal stretches are marked as a
whole. The suffixes starting in the rest are sorted by their first `length`
bytes; one is removed when a suffix with the same bytes starts earlier in the
corpus (previous or next smaller position). How far a match goes on beyond that
is not computed, as it doesn't change what is removed.

Results for odd input: a null or empty text has no bytes and loses none; a text
shorter than `length` keeps all; exact repeats of a row (same id and text) get
the same result; rows that share an id with different texts are compared by
start position; a null id counts as the last document; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hsaflow.llm.repeat_search import (HOT_RUN, Runs, Windows, among, covered, found_runs, grouped_windows, keyed,
                                       marked_windows, repeated_runs, texts_of, with_marks, without_copies)
from hsaflow.llm.text_arrays import BYTE_CODES, chunks, column, hash_runs, sampled_runs


def _windows(length: int):
    """Finds strings of `length` bytes by a chosen run of a sixth their length."""
    part = max(1, length // 6)

    def find(data: np.ndarray, bounds: np.ndarray, runs: Runs | None) -> Windows:
        codes = BYTE_CODES[data]
        if len(codes) < length:
            none = np.zeros(0, np.int64)
            return Windows(none, none, none, np.zeros(0, np.uint64), bounds, codes)
        hashes = hash_runs(codes, part)
        owner, start, number, place = grouped_windows(bounds, sampled_runs(hashes, length - part + 1), length)
        keys = hashes[place]
        if runs is not None:
            keep = among(runs, keys)[0]
            owner, start, number, keys = owner[keep], start[keep], number[keep], keys[keep]
        return Windows(owner, start, number, keys, bounds, codes)
    return find


def _content(length: int):
    def content(data: np.ndarray, codes: np.ndarray, start: np.ndarray, number: np.ndarray) -> list[bytes]:
        whole = data.tobytes()
        return [whole[a:b] for a, b in zip(start.tolist(), (start + number + length - 1).tolist())]
    return content


def smaller_positions(position: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place the nearest one before and after it that holds a smaller position in the same group; -1: none."""
    def before(position: np.ndarray, group: np.ndarray) -> np.ndarray:
        n = len(position)
        at = np.arange(n)
        near = at - 1
        left = at
        while len(left):
            to = near[left]
            same = (to >= 0) & (group[to] == group[left])
            near[left[~same]] = -1
            left, to = left[same], to[same]
            larger = position[to] >= position[left]
            left, to = left[larger], to[larger]
            near[left] = near[to]
        return near
    back = before(position[::-1], group[::-1])[::-1]
    return before(position, group), np.where(back < 0, -1, len(position) - 1 - back)


def _mark(length: int):
    def mark(pieces: list[bytes], place: np.ndarray, of: np.ndarray, step: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Suffixes of the pieces that match an earlier one over `length` bytes."""
        text = b"".join(pieces)
        first = np.cumsum([0, *map(len, pieces)])[:-1]
        heads = np.ndarray((len(text) - length + 1,), f"S{length}", text, 0, (1,))[first[of] + step]
        suffixes = np.argsort(heads, kind="stable")
        ordered = heads[suffixes]
        # Neighbours in suffix order with a common prefix of `length` bytes form a group.
        group = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
        previous, following = smaller_positions(rank[suffixes], group)
        later = np.zeros(len(of), bool)
        later[suffixes] = (previous >= 0) | (following >= 0)
        return later
    return mark


def remove_repeated_bytes(documents: DataFrame, length: int = 100, hot: int = HOT_RUN,
                          whole_characters: bool = False) -> DataFrame:
    """Per document: the input row (``document``), ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary).

    `length` is the shortest repeated string that is removed, in bytes (at least
    4). ``n_spans`` counts maximal removed stretches; ``kept`` holds the remaining
    bytes. A cut may fall inside a character; `whole_characters` then drops the
    rest of it from ``kept``, so that it is valid UTF-8. `hot` is the number of occurrences
    from which a run's strings are spread; it does not change the result.
    """
    frame = keyed(documents)
    different, copies = without_copies(frame)
    runs = repeated_runs(found_runs(different, _windows(length)), hot)
    marked = marked_windows(different.join(runs, ["_id", "_version"]), _windows(length), _content(length), length, _mark(length))
    schema = T.StructType([frame.schema["document"], *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")),
                           T.StructField("kept", T.BinaryType())])
    return with_marks(frame, marked.union(copies)).mapInArrow(lambda batches: _kept(batches, schema.names, length, whole_characters), schema)


def _kept(batches: Iterator[pa.RecordBatch], names: list[str], length: int,
          whole_characters: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = column(batch, "_marks")
        for first, last, data, bounds in chunks(texts_of(batch)):
            kept, removed, spans = [], [], []
            for row in range(first, last):
                own = data[bounds[row - first]:bounds[row - first + 1]]
                gone = covered(marks, row, len(own), length)
                removed.append(int(gone.sum()))
                spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
                rest = (own[~gone] if removed[-1] else own).tobytes()
                kept.append(rest.decode(errors="ignore").encode() if whole_characters and removed[-1] else rest)
            yield pa.record_batch([column(batch, "document").slice(first, last - first), pa.array(np.diff(bounds)),
                                   pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                  names=names)


def without_repeated_bytes(documents: DataFrame, length: int = 100) -> DataFrame:
    """The documents with repeated strings cut out of their texts; those left without a word are dropped."""
    cut = remove_repeated_bytes(documents, length, whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("document.text"))
    return (cut.where((F.col("n_removed") == 0) | F.col("kept").cast("string").rlike(r"[^\x20\x09-\x0D]"))
            .select(*(text.alias(c) if c == "text" else F.col(f"document.`{c}`") for c in documents.columns)))
