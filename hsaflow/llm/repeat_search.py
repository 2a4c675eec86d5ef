"""Shared search for token windows that occur earlier in a corpus.

A window is `window` consecutive tokens (words or bytes) of one document. Two
equal windows choose the same run of tokens within them (`sampled_runs`), so it
is enough to look at about one run in `window / 2` tokens: a window can only
repeat where its chosen run does. The search goes in steps, each a Spark
shuffle on a hash of token content:

1. documents whose whole text stands in an earlier one are marked and leave the search;
2. runs that occur only once in the corpus are dropped;
3. the windows around the other runs are sent, with their content, to one place
   per run, and every window that also starts earlier (smaller document id, or
   same document and earlier start) is marked;
4. the marked stretches go back to their documents.

A run that occurs very often would gather many different windows in one place.
From `hot` occurrences on, its windows travel one by one under a hash of their
own content, and equal ones are folded to their first before they are sent, so
that no place receives more than one row per task for them. Results do not
depend on `hot`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hsaflow.llm.text_arrays import chunks, column, hash_runs, stretches
from hsaflow.session import work_dir

HOT_RUN = 20_000
LAST_ID = (1 << 63) - 1
WHOLE = -1  # end of a mark that covers a whole text
# Windows compared at once when rows of one place are worked through.
WINDOWS_AT_ONCE = 1 << 19
# Windows of frequent runs that a task remembers before it starts afresh.
REMEMBERED = 100_000


class Windows(NamedTuple):
    """Windows of some texts, put together where they chose the same run."""

    owner: np.ndarray   # text
    start: np.ndarray   # first window's start among the tokens of all texts
    number: np.ndarray  # windows in a row
    run: np.ndarray     # 64-bit key of their run
    bounds: np.ndarray  # boundaries of the texts among the tokens
    codes: np.ndarray   # a hash of every token


# Given the bytes and text boundaries of some texts and the runs known to repeat, the windows.
Finder = Callable[[np.ndarray, np.ndarray, "Runs | None"], Windows]


class Runs(NamedTuple):
    """Sorted keys of runs that repeat, and which of them are frequent."""

    keys: np.ndarray
    hot: np.ndarray


FOUND = T.StructType([T.StructField("_id", T.LongType()), T.StructField("_version", T.IntegerType()),
                      T.StructField("_run", T.LongType()), T.StructField("_times", T.LongType())])
SENT = T.StructType([T.StructField("_place", T.LongType()), T.StructField("_id", T.LongType()),
                     T.StructField("_version", T.IntegerType()), T.StructField("_start", T.LongType()),
                     T.StructField("_windows", T.IntegerType()), T.StructField("_content", T.BinaryType())])
MARKED = T.StructType([T.StructField("_id", T.LongType()), T.StructField("_version", T.IntegerType()),
                       T.StructField("_from", T.LongType()), T.StructField("_to", T.LongType())])


def keyed(documents: DataFrame) -> DataFrame:
    """The documents as structs, with the keys that lead results back to them.

    Rows without an id count as the last document. Rows sharing an id are told
    apart by a hash of their text; exact repeats of a row share their result.
    """
    return documents.select(F.struct("*").alias("document"),
                            F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("_id"),
                            F.hash("text").alias("_version"))


def without_copies(frame: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The keyed documents whose text is in no earlier one, and a mark over the whole text for the others.

    However many copies a text has, the search then sees it once.
    """
    key = [F.bitwise_not("_text").alias("_text"), "_version", "_length"]
    texts = frame.select("_id", F.xxhash64("document.text").alias("_text"), "_version", F.length("document.text").alias("_length"))
    first = texts.groupBy("_text", "_version", "_length").agg(F.min("_id").alias("_first")).select(*key, "_first")
    copies = saved(texts.select("_id", *key).join(first, ["_text", "_version", "_length"]).where("_first < _id")
                   .select("_id", "_version").distinct())
    return (frame.join(copies, ["_id", "_version"], "left_anti"),
            copies.select("_id", "_version", F.lit(0).cast("long").alias("_from"), F.lit(WHOLE).cast("long").alias("_to")))


def saved(frame: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the cluster's shared checkpoint folder."""
    folder, context = work_dir(frame.sparkSession), frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return frame.checkpoint()


def texts_of(batch: pa.RecordBatch) -> pa.Array:
    """The texts of a batch of keyed documents."""
    return pc.struct_field(column(batch, "document"), "text")


def grouped_windows(bounds: np.ndarray, places: np.ndarray,
                    window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of each text that chose the same run: text, first start, number of windows, place of the run."""
    owner, within = stretches(np.maximum(np.diff(bounds) - window + 1, 0))
    starts = bounds[owner] + within
    place = places[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return owner[first], starts[first], np.diff(np.append(first, len(starts))), place[first]


def found_runs(frame: DataFrame, find: Finder) -> DataFrame:
    """Every chosen run of every document with its number of occurrences there; null and empty texts have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = (column(batch, c).to_numpy(zero_copy_only=False) for c in ("_id", "_version"))
            known = known_runs(batch)
            for first, _, data, bounds in chunks(texts_of(batch)):
                found = find(data, bounds, known)
                owner, keys = found.owner, found.run
                if not len(keys):
                    continue
                order = np.lexsort((keys, owner))
                owner, keys = owner[order], keys[order]
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
                at = np.flatnonzero(new)
                yield pa.record_batch([pa.array(ids[first + owner[at]]), pa.array(versions[first + owner[at]]),
                                       pa.array(keys[at].view(np.int64)), pa.array(np.diff(np.append(at, len(keys))))],
                                      names=FOUND.names)
    return frame.mapInArrow(run, FOUND)


def known_runs(batch: pa.RecordBatch) -> Runs | None:
    """The repeated runs listed beside the documents of a batch; None before the first count."""
    if "_runs" not in batch.schema.names:
        return None
    flat = column(batch, "_runs").flatten()
    keys, at = np.unique(flat.field(0).to_numpy(zero_copy_only=False).view(np.uint64), return_index=True)
    return Runs(keys, flat.field(1).to_numpy(zero_copy_only=False)[at])


def among(runs: Runs, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are repeated runs, and which of them are frequent ones."""
    if not len(runs.keys):
        return np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(runs.keys, keys), len(runs.keys) - 1)
    known = runs.keys[at] == keys
    return known, known & runs.hot[at]


def repeated_runs(found: DataFrame, hot: int) -> DataFrame:
    """Per document, its runs that occur more than once in the corpus.

    Counting combines before the shuffle. The join uses a new key, so that both
    of its sides are shuffled for it and adaptive execution can split a run that
    very many documents share.
    """
    counts = (found.groupBy("_run").agg(F.sum("_times").alias("_all")).where("_all > 1")
              .select(F.bitwise_not("_run").alias("_key"), (F.col("_all") >= hot).alias("hot")))
    return (found.select("_id", "_version", F.bitwise_not("_run").alias("_key")).join(counts, "_key")
            .groupBy("_id", "_version")
            .agg(F.collect_list(F.struct(F.bitwise_not("_key").alias("run"), "hot")).alias("_runs")))


def marked_windows(frame: DataFrame, find: Finder, content: Callable, window: int, mark: Callable) -> DataFrame:
    """Stretches of tokens covered by windows that also start earlier in the corpus."""
    sent = frame.mapInArrow(lambda batches: _send(batches, find, content, window), SENT)
    return (sent.repartition(F.col("_place")).sortWithinPartitions("_place", "_id", "_start")
            .mapInArrow(lambda batches: _compare(batches, window, mark), MARKED))


def _send(batches: Iterator[pa.RecordBatch], find: Finder, content: Callable, window: int) -> Iterator[pa.RecordBatch]:
    """Windows around repeated runs with their content; those met before only as marks.

    What was met is forgotten after each batch, but for windows of frequent runs, which the whole task sends once.
    """
    frequent: dict = {}
    for batch in batches:
        ids, versions = (column(batch, c).to_numpy(zero_copy_only=False) for c in ("_id", "_version"))
        runs, seen = known_runs(batch), {}
        order = np.argsort(ids, kind="stable")
        for first, _, data, bounds in chunks(texts_of(batch).take(pa.array(order))):
            found = find(data, bounds, runs)
            owner, start, number, place = found.owner, found.start, found.number, found.run
            hot = among(runs, place)[1]
            if hot.any():  # each window of a frequent run goes by its own content
                of, step = stretches(np.where(hot, number, 1))
                owner, hot, start, number = owner[of], hot[of], start[of] + step, np.where(hot, 1, number)[of]
                place = np.where(hot, hash_runs(found.codes, window)[start], place[of])
            pieces = content(data, found.codes, start, number)
            row, begin = order[first + owner], start - found.bounds[owner]
            here = list(zip(ids[row].tolist(), begin.tolist()))
            place = place.view(np.int64).copy()
            mark = np.zeros(len(pieces), bool)
            for i, (at, piece) in enumerate(zip(place.tolist(), pieces)):
                met = frequent if hot[i] else seen
                if met.get((at, piece), here[i]) < here[i]:
                    pieces[i], mark[i] = b"", True
                else:
                    met[at, piece] = here[i]
            if len(frequent) > REMEMBERED:
                frequent.clear()
            place[mark] = ids[row[mark]]
            # Marks that follow each other in a document become one row.
            new = np.ones(len(mark), bool)
            new[1:] = ~(mark[1:] & mark[:-1] & (row[1:] == row[:-1]) & (begin[1:] == begin[:-1] + number[:-1]))
            at = np.flatnonzero(new)
            number = np.add.reduceat(number, at) if len(at) else number
            yield pa.record_batch([pa.array(place[at]), pa.array(ids[row[at]]), pa.array(versions[row[at]], pa.int32()), pa.array(begin[at]),
                                   pa.array(number, pa.int32()), pa.array([pieces[i] for i in at.tolist()], pa.binary())], names=SENT.names)


def whole_places(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Rows sorted by place in tables of about `size` windows that never divide a place."""
    held, windows = [], 0
    for batch in batches:
        held.append(batch)
        windows += pc.sum(column(batch, "_windows")).as_py() or 0
        if windows < size:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        places = table["_place"].to_numpy()
        cut = int(np.searchsorted(places, places[-1]))
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
            windows = pc.sum(table["_windows"].slice(cut)).as_py()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _compare(batches: Iterator[pa.RecordBatch], window: int, mark: Callable) -> Iterator[pa.RecordBatch]:
    """Marks for windows that repeat an earlier one of the same place."""
    for table in whole_places(batches, WINDOWS_AT_ONCE):
        place, ids, version, start, number = (table[c].to_numpy() for c in SENT.names[:5])
        pieces = table["_content"].to_pylist()
        whole, different = _fold(place.tolist(), list(zip(ids.tolist(), start.tolist())), pieces)
        at = np.flatnonzero(whole)
        owner, begin, end = [at], [start[at]], [start[at] + number[at] - 1 + window]
        if len(different):
            of, step = stretches(number[different])
            where = start[different][of] + step
            hit = np.flatnonzero(mark([pieces[i] for i in different], place[different][of], of, step,
                                      ranks(ids[different][of], where)))
            new = np.ones(len(hit), bool)
            new[1:] = (hit[1:] != hit[:-1] + 1) | (of[hit[1:]] != of[hit[:-1]])
            first = np.flatnonzero(new)
            owner.append(different[of[hit[first]]])
            begin.append(where[hit[first]])
            end.append(where[hit[np.append(first[1:], len(hit))[:len(first)] - 1]] + window)
        owner = np.concatenate(owner)
        yield pa.record_batch([pa.array(ids[owner]), pa.array(version[owner]), pa.array(np.concatenate(begin)),
                               pa.array(np.concatenate(end))], names=MARKED.names)


def _fold(places: list, here: list, pieces: list) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose whole content stands earlier in their place, and the rows left to compare.

    Rows come sorted by place and position. A place left with one content has nothing to compare.
    """
    whole, different, own, seen, last = np.zeros(len(places), bool), [], [], {}, None
    for i, piece in enumerate(pieces):
        if places[i] != last:
            different += own if len(seen) > 1 else []
            own, seen, last = [], {}, places[i]
        if not piece or seen.setdefault(piece, here[i]) < here[i]:
            whole[i] = True
        else:
            own.append(i)
    different += own if len(seen) > 1 else []
    return whole, np.array(different, np.int64)


def ranks(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Corpus order of windows: by document id, then start; equal positions share a rank."""
    order = np.lexsort((starts, ids))
    new = np.ones(len(ids), bool)
    new[1:] = (np.diff(ids[order]) != 0) | (np.diff(starts[order]) != 0)
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.cumsum(new)
    return rank


def with_marks(frame: DataFrame, marked: DataFrame) -> DataFrame:
    """The keyed documents, each with the list of its marked stretches (null: none)."""
    marks = marked.groupBy("_id", "_version").agg(F.collect_set(F.struct("_from", "_to")).alias("_marks"))
    return frame.join(marks, ["_id", "_version"], "left")


def covered(marks: pa.Array, row: int, length: int, window: int) -> np.ndarray:
    """Which of a document's `length` tokens its marks cover; a copy shorter than a window repeats none."""
    if not marks.is_valid()[row].as_py():
        return np.zeros(length, bool)
    begin, end = (marks[row].values.field(i).to_numpy() for i in (0, 1))
    if (end == WHOLE).any():
        return np.full(length, length >= window)
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, end, -1)
    return np.cumsum(change[:-1]) > 0
