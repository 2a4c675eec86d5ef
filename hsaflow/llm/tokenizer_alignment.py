"""Align the tokens of two tokenizers over the same texts.

Every text is tokenised whole by a byte-level BPE vocabulary (A) and by a
sentencepiece model (B). Places where a token marked with a leading space starts
on both sides are anchors: all tokens before them end together. Anchors split a
document into short windows of token ids, mostly single words, which are aligned
by the byte offsets at which tokens of both sides end. The same windows come back
all the time, so a task remembers the alignment of each pair of id tuples.

An A token and a B token that end together are linked. The shorter of the two is
then a suffix of the longer, so the number of different links is bounded by the
two vocabularies (under a million), however large the corpus is; the table of
their counts can therefore be sent to all tasks.

Results for odd input: null and empty texts, and texts that a tokenizer doesn't
give back unchanged, have no tokens; repeated rows are aligned alike; an empty
table gives an empty result. All input columns stay in ``document``.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hsaflow.llm.pair_bpe import UNSETTLED, read_vocabulary
from hsaflow.llm.text_arrays import chunks, column

# How the byte-level vocabulary splits text before merging, as the tokenizers library does.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Window alignments that a task remembers before it starts afresh.
REMEMBERED = 150_000
# Documents whose links are counted at once.
ROWS = 200


class Tokenizers:
    """Both tokenizers, made from the contents of their files, with the bytes that each token stands for."""

    def __init__(self, a_path: str, b_path: str):
        with open(a_path, encoding="utf-8") as file:
            self.a_file = file.read()
        with open(b_path, "rb") as file:
            self.b_file = file.read()
        vocabulary = read_vocabulary(a_path)
        merged = vocabulary.merges[:, 2]
        self.a_bytes = vocabulary.tokens
        self.plain = [i for i in range(len(self.a_bytes)) if i not in set(vocabulary.added.values())]
        self.ordered = bool((np.diff(merged) > 0).all())  # ids rank merges, as the faster library needs
        model = self.b
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
                        for i in range(model.get_piece_size()) for piece in [model.id_to_piece(i)]]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("a", "b", "a_fast")}

    @cached_property
    def a(self) -> tokenizers.Tokenizer:
        """The byte-level tokenizer; strings of special tokens inside a text are plain text to it."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        made = tokenizers.Tokenizer.from_str(self.a_file)
        made.encode_special_tokens = True
        made.no_truncation()
        made.no_padding()
        return made

    @cached_property
    def a_fast(self) -> tiktoken.Encoding:
        """The same vocabulary in a library that is twice as fast."""
        return tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks={self.a_bytes[i]: i for i in self.plain}, special_tokens={})

    @cached_property
    def b(self) -> sentencepiece.SentencePieceProcessor:
        """The sentencepiece tokenizer."""
        return sentencepiece.SentencePieceProcessor(model_proto=self.b_file)

    def encode_a(self, text: str) -> list[int]:
        """Token ids of a text; characters on whose class versions of Unicode differ are left to the tokenizer's own library."""
        if self.ordered and not UNSETTLED.search(text):
            return self.a_fast.encode_ordinary(text)
        return self.a.encode(text, add_special_tokens=False).ids


class Aligner:
    """Aligns token ids of both sides window by window and remembers the windows."""

    def __init__(self, both: Tokenizers):
        self.both = both
        self.lengths = [np.array([len(t) for t in tokens], np.int64) for tokens in (both.a_bytes, both.b_bytes)]
        self.sizes = [lengths.tolist() for lengths in self.lengths]
        self.names = [list(map(str, range(len(sizes)))) for sizes in self.sizes]
        self.spaced = [np.array([t[:1] == b" " for t in tokens]) for tokens in (both.a_bytes, both.b_bytes)]
        self.groups: dict[bytes, str] = {}  # of each window met, and its links
        self.links: dict[bytes, bytes] = {}

    def align(self, text: str) -> tuple[int, int, str, np.ndarray]:
        """Numbers of A and B tokens, their groups as text, and a number for the pair of ids of each link."""
        both, none = self.both, (0, 0, "", np.zeros(0, np.int32))
        if not text:
            return none
        whole = " " + text
        a, b = both.encode_a(whole), both.b.encode(text)
        raw = whole.encode()
        if b"".join(map(both.a_bytes.__getitem__, a)) != raw or b"".join(map(both.b_bytes.__getitem__, b)) != raw:
            return none
        starts = []
        for ids, lengths, spaced in zip((a, b), self.lengths, self.spaced):
            ids = np.array(ids)
            size = lengths[ids]
            at = np.flatnonzero(spaced[ids])
            starts.append((at, (np.cumsum(size) - size)[at]))
        (at_a, from_a), (at_b, from_b) = starts
        _, i, j = np.intersect1d(from_a, from_b, assume_unique=True, return_indices=True)
        # Both sides start with a space, so the first anchor is at the start.
        cuts_a, cuts_b = [*at_a[i].tolist(), len(a)], [*at_b[j].tolist(), len(b)]
        # The ids of a window as packed numbers; B ids are moved behind those of A, so that each pair of tuples is different.
        packed_a, packed_b = np.array(a, np.int32).tobytes(), (np.array(b, np.int32) + len(both.a_bytes)).tobytes()
        ends_a, ends_b = ((4 * np.array(cuts)).tolist() for cuts in (cuts_a, cuts_b))
        windows = [packed_a[i:j] + packed_b[k:n] for i, j, k, n in zip(ends_a, ends_a[1:], ends_b, ends_b[1:])]
        if len(self.groups) >= REMEMBERED:
            self.groups.clear()
            self.links.clear()
        groups = list(map(self.groups.get, windows))
        if None in groups:
            for n, window in enumerate(windows):
                if groups[n] is None:
                    if window not in self.groups:
                        self.groups[window], self.links[window] = self.window(a[cuts_a[n]:cuts_a[n + 1]], b[cuts_b[n]:cuts_b[n + 1]])
                    groups[n] = self.groups[window]
        return len(a), len(b), ";".join(groups), np.frombuffer(b"".join(map(self.links.__getitem__, windows)), np.int32)

    def window(self, a: list[int], b: list[int]) -> tuple[str, bytes]:
        """Groups of a window, cut where tokens of both sides end, and its links."""
        (size_a, size_b), (name_a, name_b), count = self.sizes, self.names, len(self.both.b_bytes)
        groups, links = [], []
        others, at, own_b, own_a, end_b = iter(b), 0, [], [], 0
        for i in a:
            own_a.append(name_a[i])
            at += size_a[i]
            while end_b < at:
                j = next(others)
                own_b.append(name_b[j])
                end_b += size_b[j]
            if end_b == at:
                groups.append(",".join(own_a) + "|" + ",".join(own_b))
                links.append(i * count + j)
                own_a, own_b = [], []
        return ";".join(groups), struct.pack(f"{len(links)}i", *links)


def align(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Per document: the input row (``document``), ``n_a``, ``n_b``, ``groups`` and ``links``.

    ``groups`` lists the smallest groups of tokens that cover the same bytes, as in
    ``a1,a2|b1;a3|b2,b3``. ``links`` has one number for every A and B token that end
    together: the A id times the size of the B vocabulary, plus the B id. Texts are
    read as A sees them with a space in front, which B adds by itself.
    """
    both = Tokenizers(a_path, b_path)
    if len(both.a_bytes) * len(both.b_bytes) >= 1 << 31:
        raise ValueError("pairs of these vocabularies don't fit 32 bits")
    sent = documents.sparkSession.sparkContext.broadcast(both)
    frame = documents.select(F.struct("*").alias("document"))
    schema = T.StructType([frame.schema["document"], T.StructField("n_a", T.LongType()), T.StructField("n_b", T.LongType()),
                           T.StructField("groups", T.StringType()), T.StructField("links", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(sent.value)
        for batch in batches:
            rows = column(batch, "document")
            texts = rows.field("text")
            for first, last, _, _ in chunks(texts):
                n_a, n_b, groups, links = zip(*(aligner.align(t) for t in texts.slice(first, last - first).to_pylist()))
                ends = pa.array(np.cumsum([0, *map(len, links)]), pa.int32())
                yield pa.record_batch([rows.slice(first, last - first), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                                       pa.array(groups, pa.string()), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(links)))],
                                      names=schema.names)
    return frame.mapInArrow(run, schema)


def pieces(b_path: str) -> int:
    """Size of a sentencepiece model's vocabulary."""
    return sentencepiece.SentencePieceProcessor(model_file=b_path).get_piece_size()


def link_statistics(aligned: DataFrame, b_size: int) -> DataFrame:
    """Adds ``n_best`` and ``count_sum`` to aligned documents, from the counts of their links in the whole table.

    ``n_best`` counts the links whose pair of ids is the commonest of its B id, ties
    included; ``count_sum`` adds up the counts of all links. `aligned` is read twice,
    so it should be stored; `b_size` is the size of the B vocabulary.
    """
    counts = aligned.select(F.explode("links").alias("pair")).groupBy("pair").count().toArrow()
    pairs, number = (counts[c].combine_chunks().to_numpy() for c in ("pair", "count"))
    order = np.argsort(pairs)
    pairs, number = pairs[order], number[order]
    highest = np.zeros(b_size, np.int64)
    np.maximum.at(highest, pairs % b_size, number)
    sent = aligned.sparkSession.sparkContext.broadcast((pairs, number, number == highest[pairs % b_size]))
    schema = T.StructType([*aligned.schema, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, number, best = sent.value
        for part in (batch.slice(first, ROWS) for batch in batches for first in range(0, batch.num_rows, ROWS)):
            links = column(part, "links")
            ends = np.cumsum([0, *links.value_lengths().to_numpy(zero_copy_only=False)])
            at = np.searchsorted(pairs, links.flatten().to_numpy())
            sums = [np.append(0, np.cumsum(values[at], dtype=np.int64)) for values in (best, number)]
            yield pa.record_batch([*part.columns, *(pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums)], names=schema.names)
    return aligned.mapInArrow(run, schema)
