"""Groups of near-duplicate documents: SimHash fingerprints linked by Hamming distance with vantage-point trees.

A text's fingerprint has 64 bits; a bit is set when it is set in more than half
of the XXH64 hashes (seed 42) of its word shingles. Documents whose fingerprints
differ in few bits are linked, and linked documents form a group.

Equal fingerprints are folded to one before anything else. Different ones are
spread over shards so that every linked pair meets: the 64 bits are cut into more
blocks than bits may differ, so a linked pair agrees on some of the blocks
entirely, and a shard holds the fingerprints that agree on a choice of blocks.
The number of blocks grows with the number of fingerprints, which keeps shards
small. In a shard a vantage-point tree splits the fingerprints by distance from
one of them. By the triangle inequality only those near the split on both sides
can still form pairs across it, so the rest is never compared. A shard passes on
one link per fingerprint, not its pairs; the links are then contracted to groups.

Results for odd input: texts without words (null, empty, white space) have
fingerprint zero and are linked like any other; exact repeats of a row share
fingerprint and group; rows without an id get a group id only from members that
have one; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hsaflow.llm.repeat_search import keyed, saved, texts_of
from hsaflow.llm.text_arrays import column

SEED = 42
LEAF = 128
# Fingerprints a shard should hold on average, at most.
SHARD_SIZE = 2_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text given as UTF-8 bytes; A-Z count as lower case."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    last = ends[min(shingle_words, len(words)) - 1:] - 1
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())], np.uint64)
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[part:part + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, its row keys and its ``fingerprint`` as a signed 64-bit number."""
    frame = keyed(documents).select(F.struct("document.text").alias("document"), F.col("document.doc_id").cast("long").alias("doc_id"),
                                    "_id", "_version")
    schema = T.StructType([*frame.schema.fields[1:], T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch).cast(pa.binary())
            values = np.array([fingerprint(text.as_py() or b"", shingle_words) for text in texts], np.uint64)
            yield pa.record_batch([*batch.columns[1:], pa.array(values.view(np.int64))], names=schema.names)
    return frame.mapInArrow(run, schema)


def shard_masks(bits: int, number: int) -> list[int]:
    """Bit masks such that two fingerprints differing in at most `bits` bits agree under one of them.

    With b blocks, a pair leaves at least b - bits blocks untouched. More blocks
    give longer keys and so smaller shards, at the price of more of them.
    """
    blocks = bits + 1
    while blocks < bits + 4 and number / 2 ** (64 * (blocks - bits) / blocks) > SHARD_SIZE:
        blocks += 1
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - bits)]


def union(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the groups of linked items; every item's label is the smallest place in its group."""
    while True:
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            return
        np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (label[label] != label).any():
            label[:] = label[label]


def linked(points: np.ndarray, bits: int) -> np.ndarray:
    """For each fingerprint the first one of its group, linking those at most `bits` apart.

    Works down a vantage-point tree: a set is split at the middle distance from
    one of its points, and pairs across the split are sought only among points
    within `bits` of it.
    """
    label, every = np.arange(len(points)), np.arange(len(points))
    todo = [(every, every)]
    while todo:
        left, right = todo.pop()
        if not len(left) or not len(right):
            continue
        work = len(left) * len(right)
        if work > LEAF * LEAF:
            vantage = points[left[len(left) // 2]]
            near, far = (np.bitwise_count(points[side] ^ vantage).astype(np.int16) for side in (left, right))
            middle = int(np.median(near))
            parts = [(left[near <= middle], right[far <= middle]), (left[near > middle], right[far > middle]),
                     (left[(near <= middle) & (near > middle - bits)], right[(far > middle) & (far <= middle + bits)])]
            if left is not right:
                parts.append((left[(near > middle) & (near <= middle + bits)], right[(far <= middle) & (far > middle - bits)]))
            else:  # keep a set paired with itself recognisable
                parts[:2] = [(part, part) for part, _ in parts[:2]]
            if sum(len(a) * len(b) for a, b in parts) < 0.9 * work:
                todo += parts
                continue
        for first in range(0, len(left), 256):
            own = left[first:first + 256]
            for start in range(0, len(right), 1 << 14):
                other = right[start:start + (1 << 14)]
                a, b = np.nonzero(np.bitwise_count(points[own][:, None] ^ points[other][None, :]) <= bits)
                union(label, own[a], other[b])
    return label


def shard_links(values: DataFrame, bits: int, number: int) -> DataFrame:
    """Links (``a``, ``b``) that connect every group of fingerprints, at most one per fingerprint and shard."""
    masks = shard_masks(bits, number)
    key = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)) for m in masks)))
    sharded = values.select("fingerprint", key.alias("mask", "part")).repartition("mask", "part").sortWithinPartitions("mask", "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shard = [], None
        for batch in batches:
            points, mask, part = (column(batch, c).to_numpy() for c in ("fingerprint", "mask", "part"))
            cuts = np.flatnonzero((np.diff(mask) != 0) | (np.diff(part) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(points)]):
                if shard != (mask[a], part[a]):
                    yield from _links(held, bits)
                    held, shard = [], (mask[a], part[a])
                held.append(points[a:b])
        yield from _links(held, bits)
    return sharded.mapInArrow(run, "a long, b long").distinct()


def _links(held: list[np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    points = np.concatenate(held).view(np.uint64) if held else np.zeros(0, np.uint64)
    if len(points) < 2:
        return
    label = linked(points, bits)
    at = np.flatnonzero(label != np.arange(len(label)))
    if len(at):
        yield pa.record_batch([pa.array(points[at].view(np.int64)), pa.array(points[label[at]].view(np.int64))], names=["a", "b"])


def contracted(links: DataFrame) -> DataFrame:
    """Members of linked groups (``a``) with the smallest member of their group (``b``).

    Every round first ties each node's larger neighbours to its smallest
    neighbour, then its smaller ones, until only stars are left; the number of
    rounds grows with the logarithm of a group's size. Rows never outnumber the links.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", "least")).where("a <> b").distinct())
        links = saved(small)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state


def near_groups(prints: DataFrame, bits: int = 4) -> DataFrame:
    """Add to fingerprinted documents ``component_id``, the smallest document id in the group, and ``_first``, its row key."""
    key = F.bitwise_not("fingerprint").alias("_key")
    values = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("component_id"), F.min(F.struct("_id", "_version")).alias("_first")))
    roots = contracted(shard_links(values, bits, values.count()))
    named = values.join(roots.select(F.col("a").alias("fingerprint"), F.col("b").alias("root")), "fingerprint", "left")
    named = named.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = named.groupBy("root").agg(F.min("component_id").alias("component_id"), F.min("_first").alias("_first"))
    # Joined on a key of its own, so that a fingerprint shared by very many documents can be split.
    found = named.select("fingerprint", "root").join(groups, "root").select(key, "component_id", "_first")
    return prints.withColumn("_key", key).join(found, "_key").drop("_key")


def group_documents(documents: DataFrame, shingle_words: int = 4, bits: int = 4) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (smallest id of its group)."""
    grouped = near_groups(saved(fingerprints(documents, shingle_words)), bits)
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(documents: DataFrame, shingle_words: int = 4, bits: int = 4) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest id stays, once."""
    grouped = near_groups(saved(fingerprints(documents, shingle_words)), bits)
    first = grouped.select("_first.*").distinct()
    once = Window.partitionBy("_id", "_version").orderBy(F.lit(1))
    kept = keyed(documents).join(first, ["_id", "_version"], "left_semi").withColumn("_copy", F.row_number().over(once))
    return kept.where("_copy = 1").select("document.*")
