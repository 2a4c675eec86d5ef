"""Toxic documents by abusive terms, misspelled ones included, weighed by their surroundings.

The lexicon comes from labelled documents: terms that stand almost only in toxic
ones, after many different words (so that copies of one text don't add terms).
Its trie is searched with a Levenshtein automaton, which follows all spellings
within one edit of a word at once; a swap of two neighbouring letters is one edit.
Terms are also found in words joined by signs, such as a slash. Each match is then judged by the words around
it: terms inside quotation marks or after words that report speech count apart
from plain ones. A logistic regression over these counts gives the score.

Results for odd input: null and empty texts have no terms and get the lowest
score; exact repeats of a row are scored alike; without labelled rows the lexicon
is empty and every score is the same; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hsaflow.llm.labelled import fit_logistic, sigmoid, training_documents
from hsaflow.llm.text_arrays import chunks, column, hash_spans, words

TRAINING_ROWS = 20_000
LEAST_CONTEXTS = 8       # different words before a term in toxic texts
LEAST_TOXIC = 0.9        # share of a term's documents that are toxic
LEAST_FUZZY = 5          # letters a term needs before misspellings count
WINDOW = 8               # words on each side that make up a match's surroundings
QUOTES = "\"“”„«»‹›"
# Words that introduce someone else's speech.
REPORTING = frozenset("said says wrote writes called quoted quote reported alleged claims so-called".split())
LETTERS = regex.compile(r"[\p{L}\p{M}]+")
KINDS = 4                # exact or misspelled, plain or quoted


class Trie(NamedTuple):
    """Lexicon terms by letter; an end holds the term's length."""

    children: dict[str, "Trie"]
    end: list[int]


def build_trie(terms: list[str]) -> Trie:
    """The trie of some terms."""
    root = Trie({}, [])
    for term in terms:
        node = root
        for letter in term:
            node = node.children.setdefault(letter, Trie({}, []))
        node.end[:] = [len(term)]
    return root


def nearest(trie: Trie, word: str) -> int | None:
    """Edits (0 or 1) between a word and the nearest term, None if there is none.

    Runs the word's Levenshtein automaton over the trie: a state is a place in the
    word and whether the one edit is used up, and only branches that some state
    can still follow are entered.
    """
    node = trie
    for letter in word:
        node = node.children.get(letter)
        if node is None:
            break
    if node is not None and node.end:
        return 0
    active, size = [(trie, 0, False)], len(word)
    while active:
        node, at, used = active.pop()
        if node.end and node.end[0] >= LEAST_FUZZY and size - at + used <= 1:
            return 1
        if not used:
            active += [(child, at, True) for child in node.children.values()]                 # a letter is missing
            if at < size:
                active.append((node, at + 1, True))                                           # a letter too many
                active += [(child, at + 1, True) for letter, child in node.children.items() if letter != word[at]]
            if at + 1 < size and (child := node.children.get(word[at + 1])) is not None and word[at] in child.children:
                active.append((child.children[word[at]], at + 2, True))                       # two letters are swapped
        if at < size and (child := node.children.get(word[at])) is not None:
            active.append((child, at + 1, used))
    return None


def learn_lexicon(sample: DataFrame) -> list[str]:
    """Terms that mark toxic texts in a sample of labelled ones (``text``, ``label``)."""
    tokens = F.transform(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]+"), 0), lambda w: w)
    pairs = (sample.select(F.xxhash64("text").alias("row"), "label", tokens.alias("tokens"))
             .select("row", "label", F.explode(F.expr("transform(tokens, (w, i) -> struct(w AS term, if(i > 0, tokens[i - 1], '') AS before))")))
             .select("row", "label", "col.*").where("length(term) >= 4"))
    found = (pairs.groupBy("term", "before").agg(F.max("label").alias("toxic"), F.min("label").alias("always"))
             .groupBy("term").agg(F.sum("toxic").alias("contexts"), F.avg("always").alias("share")))
    chosen = found.where((F.col("contexts") >= LEAST_CONTEXTS) & (F.col("share") >= LEAST_TOXIC))
    return sorted(r.term for r in chosen.select("term").collect())


class Matcher:
    """Counts matches in texts; remembers for each different token what it holds: terms, misspelled terms, signs of quotation."""

    def __init__(self, terms: list[str], most_known: int = 2_000_000):
        self.trie, self.most = build_trie(terms), most_known
        self.heads = {t[:2] for t in terms}
        self.tails = {t[-2:] for t in terms}
        self.longest = max(map(len, terms), default=0) + 1
        self.hashes, self.kinds = np.zeros(0, np.uint64), np.zeros((0, 3), np.int32)

    def edits(self, word: str) -> int | None:
        """Edits (0 or 1) between a word and the nearest term, None if there is none."""
        # One edit leaves the first or the last two letters of a term as they are.
        if 4 <= len(word) <= self.longest and (word[:2] in self.heads or word[-2:] in self.tails):
            return nearest(self.trie, word)
        return None

    def kind(self, token: bytes) -> tuple[int, int, int]:
        """How many terms and misspelled terms a token holds, and whether it has a sign or word of quotation."""
        word = token.decode(errors="replace").lower()
        runs = [run.span() for run in LETTERS.finditer(word)]
        found, at = [0, 0], 0
        while at < len(runs):
            # A sign or digit may stand for a letter, so neighbouring runs are also tried as one word, the longest first.
            last = at
            while last + 1 < len(runs) and runs[last + 1][1] - runs[at][0] <= self.longest:
                last += 1
            while last >= at and (edits := self.edits(word[runs[at][0]:runs[last][1]])) is None:
                last -= 1
            if last >= at:
                found[edits] += 1
            at = max(at, last) + 1
        return *found, int(any(word[a:b] in REPORTING for a, b in runs) or any(sign in word for sign in QUOTES))

    def _kinds(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.array([self.kind(data[a:b].tobytes()) for a, b in zip(starts, ends)], np.int32).reshape(-1, 3)

    def count(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Matches of each of the `KINDS` per text."""
        starts, ends, word_bounds = words(data, bounds)
        hashes = hash_spans(data, starts, ends)
        different, at, places = np.unique(hashes, return_index=True, return_inverse=True)
        known = np.searchsorted(self.hashes, different)
        new = np.flatnonzero(np.append(self.hashes, 0)[known] != different) if len(self.hashes) else np.arange(len(different))
        if len(new):
            kinds = self._kinds(data, starts[at[new]], ends[at[new]])
            held = len(self.hashes) < self.most
            merged = np.concatenate([self.hashes, different[new]] if held else [different[new]])
            if not held:  # start afresh with this batch's words
                new = np.arange(len(different))
                merged, kinds = different, self._kinds(data, starts[at], ends[at])
            order = np.argsort(merged)
            self.kinds = np.concatenate([self.kinds, kinds] if held else [kinds])[order]
            self.hashes = merged[order]
        kind = self.kinds[np.searchsorted(self.hashes, different)][places] if len(different) else np.zeros((0, 3), np.int32)
        hits = np.flatnonzero(kind[:, 0] + kind[:, 1])
        text = np.searchsorted(word_bounds, hits, "right") - 1
        cues = np.concatenate([[0], np.cumsum(kind[:, 2])])
        near = cues[np.minimum(hits + WINDOW + 1, word_bounds[text + 1])] - cues[np.maximum(hits - WINDOW, word_bounds[text])]
        found = np.zeros((len(bounds) - 1, KINDS), np.int64)
        for edits in (0, 1):
            np.add.at(found, (text, edits + 2 * (near > 0)), kind[hits, edits])
        return found


def features(found: np.ndarray) -> np.ndarray:
    """What the score is made of: whether each kind of match occurs, and how often on a logarithmic scale."""
    return np.concatenate([found > 0, np.log1p(found) / 4], 1).astype(np.float32)


class Model(NamedTuple):
    """Lexicon and weights of the matches' counts."""

    terms: list[str]
    weights: np.ndarray
    bias: float


def fit(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Learn lexicon and weights from at most `rows` labelled documents (``toxic`` 1: toxic), never held-out ones."""
    sample = training_documents(documents, labels, "toxic", rows)
    terms = learn_lexicon(sample)
    counted = _counted(sample.select(F.struct("text", "label").alias("document")), terms)
    table = counted.select("document.label", "found").groupBy("label", "found").count().orderBy("label", "found").toArrow()
    if not terms or len(set(table["label"].to_pylist())) < 2:
        return Model(terms, np.zeros(2 * KINDS, np.float32), 0.0)
    times = np.minimum(table["count"].to_numpy(), rows)
    found = np.repeat(np.array(table["found"].to_pylist()), times, axis=0)
    return Model(terms, *fit_logistic(features(found), np.repeat(table["label"].to_numpy(), times).astype(np.float32), 1e-4, 1500))


def _counted(frame: DataFrame, terms: list[str]) -> DataFrame:
    schema = T.StructType([frame.schema["document"], T.StructField("found", T.ArrayType(T.LongType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(terms)
        for batch in batches:
            rows = column(batch, "document")
            for first, last, data, bounds in chunks(pc.struct_field(rows, "text")):
                found = matcher.count(data, bounds)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(last - first + 1) * KINDS, pa.int32()), pa.array(found.ravel().astype(np.int64)))
                yield pa.record_batch([rows.slice(first, last - first), lists], names=schema.names)
    return frame.mapInArrow(run, schema)


def score_documents(documents: DataFrame, model: Model) -> DataFrame:
    """Per document: the input row (``document``), its matches by kind (``found``) and its ``score`` (probability)."""
    counted = _counted(documents.select(F.struct("*").alias("document")), model.terms)
    total = F.lit(float(model.bias))
    for kind in range(KINDS):
        number = F.col("found")[kind]
        total = total + F.when(number > 0, float(model.weights[kind])).otherwise(0.0) + F.log1p(number) / 4 * float(model.weights[KINDS + kind])
    return counted.withColumn("score", 1 / (1 + F.exp(-total)))
