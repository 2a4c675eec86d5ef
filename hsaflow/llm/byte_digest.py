"""Short fingerprints of texts that stay close when a text is edited: quartile digests of byte triplets.

Each byte starts three triplets taken from it and the next three bytes. Triplets
are hashed to 128 buckets and counted. The digest tells for each bucket in which
quartile of all buckets its count lies (two bits), and the text's length on a
logarithmic scale (one byte); it is written as 66 hex digits. The difference of
two digests adds up the quartile steps and the steps in length; a likeness of 0
means a difference as large as between unrelated bytes, or larger.

Results for odd input: null and empty texts share one digest; texts under four
bytes differ only in length; equal texts have equal digests; an empty table gives
an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hsaflow.llm.text_arrays import chunks, column, stretches

BUCKETS = 128
# Expected difference of two digests with independent quartiles: 1.25 steps a bucket.
UNRELATED = 1.25 * BUCKETS
# Bytes of text in one range of documents, about.
PART_BYTES = 32 << 20
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_LAST = -(1 << 63)


def digests(texts: pa.Array) -> np.ndarray:
    """Digest bytes of each text: 128 quartiles of two bits, then the length."""
    out = np.zeros((len(texts), BUCKETS // 4 + 1), np.uint8)
    for first, last, data, bounds in chunks(texts):
        number, values = last - first, data.astype(np.uint32)
        owner, within = stretches(np.maximum(np.diff(bounds) - 3, 0))
        starts = bounds[owner] + within
        counts = np.zeros(number * BUCKETS, np.int64)
        for chosen in ((0, 1, 2), (0, 1, 3), (0, 2, 3)):
            mixed = np.zeros(max(0, len(values) - 3), np.uint32)
            for place, multiplier in zip(chosen, _MULTIPLIERS):
                mixed = (mixed ^ values[place:place + len(mixed)]) * multiplier
                mixed ^= mixed >> np.uint32(15)
            counts += np.bincount(owner * BUCKETS + (mixed[starts] >> np.uint32(25)), minlength=len(counts))
        counts = counts.reshape(number, BUCKETS)
        limits = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
        quartiles = (counts[:, :, None] > limits[:, None, :]).sum(2, dtype=np.uint8).reshape(number, -1, 4)
        out[first:last, :-1] = (quartiles << np.array([6, 4, 2, 0], np.uint8)).sum(2, dtype=np.uint8)
        out[first:last, -1] = np.minimum(255, np.round(8 * np.log2(1 + np.diff(bounds))))
    return out


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """From 0 (as different as unrelated texts) to 1 (equal digests), row by row."""
    shifts = np.array([6, 4, 2, 0], np.uint8)
    quartiles = [((side[:, :-1, None] >> shifts) & 3).astype(np.int16) for side in (left, right)]
    steps = np.abs(quartiles[0] - quartiles[1]).sum((1, 2)) + np.abs(left[:, -1].astype(np.int16) - right[:, -1])
    return 1 - np.minimum(1, steps / UNRELATED)


def fingerprints(documents: DataFrame) -> DataFrame:
    """Per document: the input row (``document``) and its ``fingerprint``."""
    frame = documents.select(F.struct("*").alias("document"))
    schema = T.StructType([*frame.schema.fields, T.StructField("fingerprint", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = digests(pc.struct_field(column(batch, "document"), "text"))
            yield pa.record_batch([*batch.columns, pa.array([row.tobytes().hex() for row in found], pa.string())], names=schema.names)
    return frame.mapInArrow(run, schema)


def in_descending_order(documents: DataFrame, parts: int) -> DataFrame:
    """Texts in partitions that each hold consecutive documents in descending id order, and then the one that follows.

    The id ranges come from approximate quantiles, so no id holds up the rest.
    The first document of each range goes to the range before it as well (that of
    the first range to the last one). Only the range limits and one id per range
    pass through the driver.
    """
    ids = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("_id"), F.xxhash64("text").alias("_version"), "doc_id", "text")
    shares = [i / parts for i in range(1, parts)]
    limits = sorted(set(ids.agg(F.percentile_approx("_id", shares, 10_000)).first()[0] or [])) if shares else []
    limit_array = F.array(*map(F.lit, limits)).cast("array<bigint>")
    ids = ids.withColumn("_part", F.size(F.filter(limit_array, lambda limit: limit > F.col("_id"))))
    firsts = ids.groupBy("_part").agg(F.min(F.struct(F.bitwise_not("_id").alias("order"), "_version")).alias("first")).orderBy("_part").collect()
    rows = [(~f.first.order, f.first._version, before._part) for f, before in zip(firsts, [*firsts[-1:], *firsts[:-1]])]
    guests = documents.sparkSession.createDataFrame(rows, "_id long, _version long, _to int")  # one row per range
    both = F.filter(F.array(F.struct("_part", F.lit(0).alias("_guest")), F.struct(F.col("_to").alias("_part"), F.lit(1).alias("_guest"))),
                    lambda to: to._part.isNotNull())
    return (ids.join(F.broadcast(guests), ["_id", "_version"], "left")
            .select(F.inline(both), "_id", "_version", "doc_id", "text")
            .repartition("_part").sortWithinPartitions("_part", "_guest", F.desc("_id"), "_version"))


def edited_likeness(documents: DataFrame) -> DataFrame:
    """How near each document's fingerprint stays to that of an edited copy, and how near the next document's is.

    The copy has the last third of the characters replaced by the start of the
    next document in descending id order (after the last comes the first). Per
    document: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. Documents that share an
    id are ordered by a hash of their text; one without an id comes last.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)
    ordered = in_descending_order(documents, parts)
    schema = T.StructType([T.StructField("doc_id", ordered.schema["doc_id"].dataType), T.StructField("n_chars", T.LongType()),
                           *(T.StructField(c, T.StringType()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")),
                           *(T.StructField(c, T.DoubleType()) for c in ("near_edited", "near_next"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                table = pa.Table.from_batches([held, part] if held is not None else [part]).combine_chunks()
                held = part.slice(part.num_rows - 1)
                yield _compared(table, schema.names)
    return ordered.mapInArrow(run, schema)


def _compared(table: pa.Table, names: list[str]) -> pa.RecordBatch:
    """Every row but the last against the row after it, where both are of one range and the first is no guest."""
    part, guest = table["_part"].to_numpy(), table["_guest"].to_numpy()
    at = np.flatnonzero((part[:-1] == part[1:]) & (guest[:-1] == 0))
    texts = [text or "" for text in table["text"].to_pylist()]
    copies = []
    for i in at:
        replaced = len(texts[i]) // 3
        copies.append(texts[i][:len(texts[i]) - replaced] + texts[i + 1][:replaced])
    own, edited = digests(pa.array(texts, pa.string())), digests(pa.array(copies, pa.string()))
    hexed = lambda rows: pa.array([row.tobytes().hex() for row in rows], pa.string())
    return pa.record_batch([
        table["doc_id"].combine_chunks().take(pa.array(at)), pa.array([len(texts[i]) for i in at], pa.int64()),
        pa.array([hashlib.sha256(copy.encode()).hexdigest() for copy in copies], pa.string()), hexed(own[at]), hexed(edited),
        pa.array(likeness(own[at], edited), pa.float64()), pa.array(likeness(own[at], own[at + 1]), pa.float64())], names=names)
