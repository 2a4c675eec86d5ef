"""Byte-level BPE encoding and decoding of a documents table with an existing vocabulary.

Words that are new to a batch are encoded together. An index maps blocks of
neighbouring merge ranks to all places in those words where a pair of such a rank
stands. Blocks are taken in ascending order; in each, every word merges its own
lowest rank, and only the entries of the neighbouring pairs change. Words don't
affect each other, so the ids are those of merging one pair at a time.

The vocabulary file is read once, by the caller's process, and sent to the
tasks; its size is that of the vocabulary and does not depend on the corpus.

Results for odd input: null and empty texts have no tokens and decode to an empty
text; repeated rows are encoded alike; an empty table gives an empty result. All
input columns stay, whatever their names.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers.pre_tokenizers import ByteLevel

from hsaflow.llm.text_arrays import column, stretches

# How byte-level vocabularies of this family split text before merging: contractions, letters, numbers, other
# characters, each with a leading space, and white space.
SPLIT = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+")
# The same for texts of ASCII characters only, where the standard library is faster.
ASCII_SPLIT = re.compile(r"'(?:[stmd]|re|ve|ll)| ?(?:[A-Za-z]+|[0-9]+|[^\sA-Za-z0-9]+)|\s+(?!\S)|\s+", re.ASCII)
# Below this character, all versions of Unicode agree on letters and numbers.
UNSETTLED = regex.compile("[\u0558-\U0010FFFF]")
# Tokens of known words that a task keeps before it starts afresh.
REMEMBERED = 3_000_000
# New words merged together at most; bounds the size of one pair index.
TOGETHER = 100_000
# Neighbouring ranks that share one entry of the pair index.
BLOCK = 512


class Vocabulary(NamedTuple):
    """A byte-level BPE vocabulary; merges are in rank order, and their pairs are also kept sorted for lookup."""

    tokens: list[bytes]      # by id
    single: np.ndarray       # id of each single byte
    merges: np.ndarray       # left, right and merged id, by rank
    pairs: np.ndarray        # sorted pairs as one number each
    ranks: np.ndarray        # rank of each sorted pair
    added: dict[str, int]    # strings that are one token wherever they stand


def printed_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary in the tokenizers library's JSON format."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    codes, model = printed_bytes(), stored["model"]
    added = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ids = model["vocab"]
    tokens = [b""] * (max([*ids.values(), *added.values()]) + 1)
    for token, at in ids.items():
        tokens[at] = bytes(codes[c] for c in token)
    for token, at in added.items():
        tokens[at] = token.encode()
    merges = {}
    for pair in model["merges"]:
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges.setdefault((ids[left], ids[right]), ids[left + right])
    table = np.array([(*pair, merged) for pair, merged in merges.items()], np.int64).reshape(-1, 3)
    pairs = (table[:, 0] << 32) | table[:, 1]
    single = {code: ids[shown] for shown, code in codes.items()}
    return Vocabulary(tokens, np.array([single[b] for b in range(256)]), table, np.sort(pairs), np.argsort(pairs), added)


def encode_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words one after the other, and each word's boundaries among them.

    The words are merged together. `places` is the pair index: by block of ranks,
    where in the words each pair stands that the vocabulary can merge. Blocks are
    taken in ascending order; in each, every word gets its lowest rank merged, at
    all places where that pair stands.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.concatenate([[0], np.cumsum(sizes)])
    symbol, word = vocabulary.single[np.frombuffer(b"".join(words), np.uint8)], np.repeat(np.arange(len(words)), sizes)
    after, before = np.arange(1, len(symbol) + 1, dtype=np.int32), np.arange(-1, len(symbol) - 1, dtype=np.int32)
    filled = np.flatnonzero(sizes)
    after[ends[1:][filled] - 1] = before[ends[:-1][filled]] = -1  # words are separate chains
    rank = np.full(len(symbol), -1, np.int32)  # of the pair that starts at a place; -1: none to merge
    places, active = {}, []

    def file(left: np.ndarray, blocks: np.ndarray) -> None:
        """Add places to the index."""
        order = np.argsort(blocks, kind="stable")
        left, blocks = left[order], blocks[order]
        cuts = np.flatnonzero(np.diff(blocks, prepend=-1)).tolist()
        for block, a, b in zip(blocks[cuts].tolist(), cuts, [*cuts[1:], len(left)]):
            if block not in places:
                heapq.heappush(active, block)
                places[block] = []
            places[block].append(left[a:b])

    def add(left: np.ndarray) -> None:
        """Look up the pairs that start at these places and file those that can be merged."""
        rank[left] = -1
        left = left[after[left] >= 0]
        pair = (symbol[left] << 32) | symbol[after[left]]
        at = np.minimum(np.searchsorted(vocabulary.pairs, pair), len(vocabulary.pairs) - 1)
        known = vocabulary.pairs[at] == pair
        left = left[known]
        rank[left] = vocabulary.ranks[at[known]]
        file(left, rank[left] // BLOCK)

    if len(vocabulary.pairs):
        add(np.arange(len(symbol)))
    while active:
        block = heapq.heappop(active)
        left = np.sort(np.concatenate(places.pop(block)))
        valid = (np.diff(left, prepend=-1) > 0) & (rank[left] >= 0) & (rank[left] // BLOCK == block)
        left = left[valid]  # without places that are filed twice or lost a part to an earlier merge
        if not len(left):
            continue
        first = np.flatnonzero(np.diff(word[left], prepend=-1))
        lowest = np.repeat(np.minimum.reduceat(rank[left], first), np.diff(np.append(first, len(left))))
        later = left[rank[left] > lowest]
        file(later, np.full(len(later), block))
        left = left[rank[left] == lowest]
        # In a run of one symbol every second pair is merged, from the left.
        number = np.arange(len(left))
        run = np.maximum.accumulate(np.where(np.append(True, after[left[:-1]] != left[1:]), number, 0))
        left = left[(number - run) % 2 == 0]
        right = after[left]
        following = after[right]
        symbol[left], symbol[right] = vocabulary.merges[rank[left], 2], -1
        after[left], rank[right] = following, -1
        inner = following >= 0
        before[following[inner]] = left[inner]
        previous = before[left]
        add(np.concatenate([left, previous[previous >= 0]]))
    return symbol[symbol >= 0], np.concatenate([[0], np.cumsum(symbol >= 0)])[ends]


def encode(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document: the input row (``document``) and its token ``ids`` (array of int)."""
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    frame = documents.selectExpr("struct(*) AS document")
    schema = T.StructType([frame.schema["document"], T.StructField("ids", T.ArrayType(T.IntegerType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, numbers = shared.value, None
        added = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.added, key=len, reverse=True))) + ")") \
            if vocabulary.added else None
        for batch in batches:
            if numbers is None or len(tokens) > REMEMBERED:
                numbers, tokens, starts = defaultdict(count().__next__), np.zeros(0, np.int32), np.zeros(1, np.int64)
            texts, split = pc.struct_field(column(batch, "document"), "text"), []
            for text in texts:  # each word gets a number when it first comes
                split.append(np.fromiter(map(numbers.__getitem__, _split(text.as_py() or "", added)), np.int32))
            while new := list(islice(numbers, len(starts) - 1, len(starts) - 1 + TOGETHER)):
                ids, bounds = encode_words([b"" if word in vocabulary.added else word.encode() for word in new], vocabulary)
                whole = [i for i, word in enumerate(new) if word in vocabulary.added]
                ids = np.insert(ids, bounds[whole], [vocabulary.added[new[i]] for i in whole]) if whole else ids
                bounds = bounds + np.searchsorted(whole, np.arange(len(bounds)))
                tokens, starts = np.concatenate([tokens, ids.astype(np.int32)]), np.concatenate([starts, starts[-1] + bounds[1:]])
            for first in range(0, len(split), 1000):
                part = split[first:first + 1000]
                words = np.concatenate(part)
                lengths = starts[words + 1] - starts[words]
                of, step = stretches(lengths)
                ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *map(len, part)])]
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens[starts[words][of] + step]))
                yield pa.record_batch([column(batch, "document").slice(first, len(part)), lists], names=schema.names)
    return frame.mapInArrow(run, schema)


@cache
def _new_letters() -> regex.Pattern:
    """Letters and numbers that this Python's Unicode tables don't know yet."""
    new = [c for c in range(128, sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Cn"]
    last = [c for c, d in zip(new, [*new[1:], -1]) if d != c + 1]
    first = [c for c, d in zip(new, [-1, *new[:-1]]) if d != c - 1]
    return regex.compile("[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(first, last)) + "]")


def split_words(text: str) -> list[str]:
    """The words of a text in the vocabulary's sense.

    Unicode gains letters over time. Texts with characters that are new to this
    Python go through the tokenizers library, whose classes are the measure.
    """
    if text.isascii():
        return ASCII_SPLIT.findall(text)
    if not UNSETTLED.search(text) or not _new_letters().search(text):
        return SPLIT.findall(text)
    return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]


def _split(text: str, added: regex.Pattern | None) -> list[str]:
    """A text's words; tokens that stand for themselves are taken out first."""
    if added is None or not added.search(text):
        return split_words(text)
    parts = added.split(text)
    return list(chain.from_iterable([part] if i % 2 else split_words(part) for i, part in enumerate(parts)))


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add the decoded ``text`` to rows with token ``ids``; bytes that are no valid UTF-8 become U+FFFD."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path).tokens)
    schema = T.StructType([*encoded.schema.fields, T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shared.value
        for batch in batches:
            lists = column(batch, "ids")
            flat, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            texts = [b"".join(map(tokens.__getitem__, flat[a:b].tolist())).decode(errors="replace")
                     for a, b in zip(ends[:-1], ends[1:])]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=schema.names)
    return encoded.mapInArrow(run, schema)
