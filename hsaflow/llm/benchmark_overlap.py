"""Find passages of benchmark items in training documents, and remove the documents that hold them.

Words are runs of digits, letters and non-ASCII characters, with A-Z in lower
case. Documents are worked through in shards of neighbouring texts. For each
shard a suffix array over its words is built, and every suffix of a benchmark item
is searched in it by bisection, word by word: the suffixes that agree so far are
one stretch of the array, which each further word narrows. The stretch after the
first `window` words gives all places of that passage; the last stretch that is not empty
gives the longest verbatim match.

Benchmark items are the queries. They are sent to all tasks in blocks of bounded
size; a benchmark that takes several blocks is searched block by block, with the
result so far written in between.

Results for odd input: null and empty texts have no words and no matches; items
without words match nothing; an item shorter than the window matches as a whole;
items without an id mark words but are not listed; items that share an id are
listed once; repeated rows get the same result; empty tables give empty results
or documents without matches. All input columns stay in ``document``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hsaflow.llm.repeat_search import saved
from hsaflow.llm.text_arrays import chunks, column, flat_texts, hash_spans, stretches

# Bytes of text in one shard, and bytes of benchmark items sent to the tasks at once.
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 32 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[128:] = IN_WORD[ord("0"):ord("9") + 1] = IN_WORD[ord("a"):ord("z") + 1] = True


def hashed_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of some texts, and the word boundaries of the texts."""
    data = LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = IN_WORD[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]  # a word never runs on into the next text
    begins[inner] = inside[inner]
    ends[inner - 1] = inside[inner - 1]
    starts = np.flatnonzero(begins)
    return hash_spans(data, starts, np.flatnonzero(ends) + 1), np.searchsorted(starts, bounds)


class Items(NamedTuple):
    """Benchmark items as word codes. A code is the place of the word's hash in the sorted ``vocabulary``, plus one."""

    vocabulary: np.ndarray
    codes: np.ndarray        # all items after each other, a zero behind each
    start: np.ndarray        # suffixes that begin a window
    owner: np.ndarray        # item of each such suffix
    length: np.ndarray       # words of its window
    alike: np.ndarray        # number of its window: equal for equal windows
    longest: int             # words of the longest item
    ids: list[str | None]


def read_items(texts: pa.Array, ids: list[str | None], window: int) -> Items:
    """Items ready to be searched for."""
    hashes, bounds = hashed_words(*flat_texts(texts))
    vocabulary, codes = np.unique(hashes, return_inverse=True)
    sizes = np.diff(bounds)
    owner, step = stretches(sizes + 1)
    spaced = np.zeros(len(owner), np.int32)
    spaced[step < sizes[owner]] = codes + 1
    keep = np.flatnonzero((step + np.minimum(window, sizes[owner]) <= sizes[owner]) & (sizes[owner] > 0))
    length = np.minimum(window, sizes[owner[keep]])
    contents = [spaced[a:a + n].tobytes() for a, n in zip(keep.tolist(), length.tolist())]
    numbers: dict[bytes, int] = {}
    alike = np.array([numbers.setdefault(c, len(numbers)) for c in contents], np.int64)
    return Items(vocabulary, spaced, keep, owner[keep], length, alike, int(sizes.max(initial=0)), ids)


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes that begin with a known word, in order of their first `depth` words or more.

    A code of zero ends a suffix. Suffixes ranked by their first words are ranked by twice as many in each step.
    """
    at = np.flatnonzero(codes)
    rank = np.append(codes, 0).astype(np.int64)
    base, done = len(codes) + int(codes.max(initial=0)) + 2, 1
    while True:
        key = rank[at] * base + rank[np.minimum(at + done, len(codes))]
        order = np.argsort(key)
        at, key = at[order], key[order]
        new = np.ones(len(at), bool)
        new[1:] = key[1:] != key[:-1]
        done *= 2
        if done >= depth or new.all():
            return at
        rank[at] = np.cumsum(new)


def narrow(codes: np.ndarray, suffixes: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int,
           word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each stretch low..high of the suffix array, the part whose suffixes go on with `word` after `depth` words."""
    def bisect(low: np.ndarray, high: np.ndarray, behind: bool) -> np.ndarray:
        low, high = low.copy(), high.copy()
        left = np.flatnonzero(low < high)
        while len(left):
            middle = (low[left] + high[left]) // 2
            here = codes[suffixes[middle] + depth]
            up = here <= word[left] if behind else here < word[left]
            low[left[up]] = middle[up] + 1
            high[left[~up]] = middle[~up]
            left = left[low[left] < high[left]]
        return low
    begin = bisect(low, high, False)
    return begin, bisect(begin, high, True)


class Shard(NamedTuple):
    """Word codes of some documents, a zero behind each, with their suffix array."""

    codes: np.ndarray
    bounds: np.ndarray     # word boundaries of the documents
    suffixes: np.ndarray

    def first(self) -> np.ndarray:
        """Place of each document's first word among the codes."""
        return self.bounds[:-1] + np.arange(len(self.bounds) - 1)

    def place(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document and word within it of places among the codes."""
        first = self.first()
        owner = np.searchsorted(first, at, "right") - 1
        return owner, at - first[owner]


def read_shard(data: np.ndarray, bounds: np.ndarray, items: Items) -> Shard:
    """The shard of some texts; words that no item has are zero."""
    hashes, bounds = hashed_words(data, bounds)
    codes = np.zeros(len(hashes) + len(bounds), np.int32)
    if len(items.vocabulary):
        found = np.minimum(np.searchsorted(items.vocabulary, hashes), len(items.vocabulary) - 1)
        owner, step = stretches(np.diff(bounds))
        codes[np.arange(len(hashes)) + owner] = np.where(items.vocabulary[found] == hashes, found + 1, 0)
    return Shard(codes, bounds, suffix_array(codes, items.longest))


def search(shard: Shard, items: Items) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per number of words matched: the item suffixes that match so far, and their stretches of the suffix array."""
    left = np.arange(len(items.start))
    low, high = np.zeros(len(left), np.int64), np.full(len(left), len(shard.suffixes))
    for depth in range(items.longest):
        word = items.codes[items.start[left] + depth]
        low, high = narrow(shard.codes, shard.suffixes, low, high, depth, word)
        more = (low < high) & (word > 0)
        left, low, high = left[more], low[more], high[more]
        if not len(left):
            return
        yield depth + 1, left, low, high


def passages(shard: Shard, items: Items, change: np.ndarray) -> list[list[str]]:
    """Ids of the items of which each document holds a window.

    Adds the places where a covered run of words begins (+1) and where it is over (-1) to `change`.
    """
    owners: list[set[str]] = [set() for _ in range(int(items.alike.max(initial=-1)) + 1)]
    for window, item in zip(items.alike.tolist(), items.owner.tolist()):
        if items.ids[item] is not None:
            owners[window].add(items.ids[item])
    names: list[set[str]] = [set() for _ in shard.bounds[1:]]
    for depth, left, low, high in search(shard, items):
        # Equal windows have the same places, so one of them stands for all.
        whole = np.flatnonzero(items.length[left] == depth)
        whole = whole[np.unique(items.alike[left[whole]], return_index=True)[1]]
        of, step = stretches(high[whole] - low[whole])
        at = shard.suffixes[low[whole][of] + step]
        np.add.at(change, at, 1)
        np.add.at(change, at + depth, -1)
        pairs = np.unique(np.stack([shard.place(at)[0], items.alike[left[whole]][of]]), axis=1)
        for document, window in pairs.T.tolist():
            names[document].update(owners[window])
        if depth == items.length.max():
            break
    return [sorted(n) for n in names]


def item_blocks(benchmark: DataFrame, window: int, size: int) -> Iterator[Items]:
    """The benchmark in blocks of about `size` bytes of text."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    number = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // size
    for block in range(number):
        here = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(number)) == block).toPandas()
        yield read_items(pa.array(here["text"], pa.string()), [i if isinstance(i, str) else None for i in here["item_id"]], window)


def mark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: the input row (``document``), ``n_words``, ``hits`` and ``items``.

    ``hits`` lists the stretches of words (first, and the one behind the last) that are covered by
    `window` words in a row that also stand in a benchmark item; ``items`` lists the ids of those items as sorted text.
    """
    struct = documents.select(F.struct("*").alias("document"))
    spans = T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([struct.schema["document"], T.StructField("n_words", T.LongType()), T.StructField("hits", spans),
                           T.StructField("items", T.ArrayType(T.StringType()))])
    frame = struct
    for block, items in enumerate(item_blocks(benchmark, window, block_bytes)):
        sent = documents.sparkSession.sparkContext.broadcast(items)
        frame = (saved(frame) if block else frame).mapInArrow(lambda batches, sent=sent: _mark(batches, sent.value, schema.names), schema)
    return frame


def _mark(batches: Iterator[pa.RecordBatch], items: Items, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = column(batch, "document")
        for first, last, data, bounds in chunks(rows.field("text"), SHARD_BYTES):
            shard = read_shard(data, bounds, items)
            change = np.zeros(len(shard.codes) + 1, np.int64)
            found = passages(shard, items, change)
            if "hits" in batch.schema.names:  # what earlier blocks of the benchmark found
                before = column(batch, "hits").slice(first, last - first)
                of = shard.first()[stretches(before.value_lengths().to_numpy(zero_copy_only=False))[0]]
                for field, step in (("first", 1), ("end", -1)):
                    np.add.at(change, of + before.flatten().field(field).to_numpy(), step)
                earlier = column(batch, "items").slice(first, last - first).to_pylist()
                found = [sorted({*a, *b}) for a, b in zip(found, earlier)]
            edge = np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0)
            owner, begin = shard.place(np.flatnonzero(edge > 0))
            end = begin + np.flatnonzero(edge < 0) - np.flatnonzero(edge > 0)
            hits = pa.StructArray.from_arrays([pa.array(begin), pa.array(end)], names=["first", "end"])
            ends = pa.array(np.searchsorted(owner, np.arange(last - first + 1)), pa.int32())
            yield pa.record_batch([rows.slice(first, last - first), pa.array(np.diff(shard.bounds)), pa.ListArray.from_arrays(ends, hits),
                                   pa.array(found, pa.list_(pa.string()))], names=names)


def without_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no passage of a benchmark item."""
    return mark_passages(documents, benchmark, window).where(F.size("hits") == 0).select("document.*")


def longest_matches(documents: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The longest verbatim match of every suffix of an item in all documents, with a place where it stands.

    Columns: ``item_id`` (text), ``item_word``, ``n_words``, ``doc_id`` and ``word``; places of words count from 0. Suffixes
    that match less than a window are left out. Of several places the first document's is given.
    """
    schema = T.StructType([T.StructField("item_id", T.StringType()), *(T.StructField(c, T.LongType()) for c in ("item_word", "n_words")),
                           T.StructField("doc_id", documents.schema["doc_id"].dataType), T.StructField("word", T.LongType())])
    found = None
    for items in item_blocks(benchmark, window, block_bytes):
        sent = documents.sparkSession.sparkContext.broadcast(items)
        here = documents.select("doc_id", "text").mapInArrow(lambda batches, sent=sent: _longest(batches, sent.value, schema.names), schema)
        found = here if found is None else found.union(here)
    best = F.min(F.struct(-F.col("n_words"), "doc_id", "word")).alias("best")
    return found.groupBy("item_id", "item_word").agg(best).select(
        "item_id", "item_word", (-F.col("best.col1")).alias("n_words"), "best.doc_id", "best.word")


def _longest(batches: Iterator[pa.RecordBatch], items: Items, names: list[str]) -> Iterator[pa.RecordBatch]:
    first_word = np.append(0, np.flatnonzero(items.codes == 0) + 1)
    for batch in batches:
        ids = column(batch, "doc_id")
        for first, _, data, bounds in chunks(column(batch, "text"), SHARD_BYTES):
            shard = read_shard(data, bounds, items)
            matched, low, high = (np.zeros(len(items.start), np.int64) for _ in range(3))
            for depth, left, begin, end in search(shard, items):
                matched[left], low[left], high[left] = depth, begin, end
            long = np.flatnonzero((matched > 0) & (matched >= items.length))
            if not len(long):
                continue
            different, back = np.unique(np.stack([low[long], high[long]]), axis=1, return_inverse=True)
            size = different[1] - different[0]
            of, step = stretches(size)
            at = np.minimum.reduceat(shard.suffixes[different[0][of] + step], np.cumsum(size) - size)[back.ravel()]
            document, word = shard.place(at)
            yield pa.record_batch([pa.array([items.ids[i] for i in items.owner[long].tolist()], pa.string()),
                                   pa.array(items.start[long] - first_word[items.owner[long]]), pa.array(matched[long]),
                                   ids.take(pa.array(first + document)), pa.array(word)], names=names)
