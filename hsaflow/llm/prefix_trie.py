"""The tree of shared beginnings of conversations, with what keeping each beginning once saves.

A node is a different sequence of first turns; its conversations are those that
begin with it. Every node belongs to the conversation with the smallest id among
them. The nodes of one conversation follow each other downwards, as a path.

Sums over subtrees come from an Euler tour. It enters every node before and exits
it after the nodes below, so a subtree is a stretch of the tour, and its sums are
differences of running sums at the two arcs of its node. The tour starts as a linked list
that only knows what follows what: stretches along one path make one link, and the
links are ranked by pointer jumping. Some links, chosen by hash, are stops. All
others jump ahead until they point to a stop, in a number of rounds that doesn't grow with the
table; the stops then form a shorter list of the same kind, which is ranked first.

Running sums are taken in blocks, with the sums of earlier blocks added, so that
one very long conversation, or the tour as a whole, is never one task's work.

Results for odd input: a null turn comes first, and turns with the same number are
ordered by role and text; null roles and texts are empty; repeated rows are
further turns; rows without a conversation id are left out; an empty table has no
nodes. Further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hsaflow.llm.repeat_search import saved
from hsaflow.llm.text_arrays import column

# Rows of one group that a task sums up at once.
BLOCK = 4096
TOUR_BLOCK = 1 << 16
# One link in so many is a stop of the tour, and a list of at most so many stops is ranked in one task.
STOP_EVERY = 16
SHORT_LIST = 50_000
LINK = "struct<conv_id:bigint,depth:bigint,exit:boolean>"
LINK_TYPE = pa.struct([("conv_id", pa.int64()), ("depth", pa.int64()), ("exit", pa.bool_())])


def running_sums(frame: DataFrame, group: list[str], block: Column, order: list[Column | str], sums: dict[str, Column]) -> DataFrame:
    """Adds running sums within each group, the row itself included.

    `block` numbers pieces of a group that follow each other in `order`; each piece is summed by itself.
    """
    frame, keys = frame.withColumn("_block", block), [*group, "_block"]
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (frame.groupBy(*keys).agg(*(F.sum(value).alias(name) for name, value in sums.items()))
              .select(*keys, *(F.sum(name).over(earlier).alias(f"_{name}") for name in sums)).where(F.col(f"_{next(iter(sums))}").isNotNull()))
    own = frame.select("*", *(F.sum(value).over(inside).alias(name) for name, value in sums.items()))
    return (own.join(before, keys, "left")
            .select(*(c for c in frame.columns if c != "_block"), *((F.col(n) + F.coalesce(f"_{n}", F.lit(0))).alias(n) for n in sums)))


def digested_turns(conversations: DataFrame) -> DataFrame:
    """The turns in order: ``conv_id``, ``depth`` (from 1), two 64-bit hashes of role and text, and the ``words`` of the text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    block = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62)))
    numbered = running_sums(turns, ["conv_id"], block, [F.col("turn").asc_nulls_first(), "role", "text"], {"depth": F.lit(1)})
    return numbered.select("conv_id", "depth", *(F.xxhash64(F.lit(n), "role", "text").alias(f"turn{n}") for n in (1, 2)),
                           F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))


def _beginnings(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """For every conversation and depth, two hashes of its first turns up to there and up to the one before."""
    placed = turns.select("conv_id", "depth", "words", *(F.xxhash64(F.lit(n), "depth", f"turn{n}").alias(f"turn{n}") for n in (1, 2)))
    halves = {f"sum{n}{part}": F.shiftrightunsigned(f"turn{n}", 32) if part == "a" else F.col(f"turn{n}").bitwiseAND((1 << 32) - 1)
              for n in (1, 2) for part in "ab"}
    summed = running_sums(placed, ["conv_id"], F.floor((F.col("depth") - 1) / BLOCK), ["depth"], halves)

    def key(n: int, last: bool) -> Column:
        return F.xxhash64(F.lit(n), *(F.col(s) if last else F.col(s) - value for s, value in halves.items()))
    first = F.col("depth") == 1
    rows = summed.select("conv_id", "depth", "words", *(key(n, True).alias(f"key{n}") for n in (1, 2)),
                         *(F.when(first, 0).otherwise(key(n, False)).alias(f"above{n}") for n in (1, 2)))
    zero = [F.lit(0).cast("long").alias(c) for c in rows.columns[1:]]
    return rows.union(ids.select(F.col("conv_id").cast("long").alias("conv_id"), *zero))


def _following(tops: DataFrame) -> DataFrame:
    """Adds ``sibling``: the path that leaves the same node next after this one, by conversation id."""
    node = ["parent", "above"]
    tops = tops.withColumn("_block", F.floor(F.col("conv_id") / BLOCK))
    first = tops.groupBy(*node, "_block").agg(F.min("conv_id").alias("_first"))
    later = first.select(*node, "_block", F.lead("_first").over(Window.partitionBy(*node).orderBy("_block")).alias("_later")).where("_later is not null")
    here = F.lead("conv_id").over(Window.partitionBy(*node, "_block").orderBy("conv_id"))
    return (tops.withColumn("_next", here).join(later, [*node, "_block"], "left")
            .withColumn("sibling", F.coalesce("_next", "_later")).drop("_block", "_next", "_later"))


def _link(conv_id: str | Column, depth: Column, leaving: bool) -> Column:
    conv_id = F.col(conv_id) if isinstance(conv_id, str) else conv_id
    return F.struct(conv_id.alias("conv_id"), depth.cast("long").alias("depth"), F.lit(leaving).alias("exit")).cast(LINK)


def tour_links(paths: DataFrame, branches: DataFrame) -> DataFrame:
    """The Euler tour as a linked list: ``link``, the ``next`` one, and the number of arcs (``length``) in each.

    `paths` has a row per conversation with nodes of its own: the first and last ``depth`` (``top``, ``bottom``), the
    ``parent`` path it leaves at depth ``above`` and its next ``sibling``. `branches` has the ``first`` path that leaves each
    node, besides the one that the node is on.
    """
    last = branches.select("conv_id", F.col("depth").alias("bottom"), "first")
    down = (paths.join(last, ["conv_id", "bottom"], "left")
            .select(_link("conv_id", F.col("top"), False).alias("link"),
                    F.when(F.col("first").isNotNull(), _link("first", F.col("bottom") + 1, False))
                    .otherwise(_link("conv_id", F.col("bottom"), True)).alias("next"), (F.col("bottom") - F.col("top") + 1).alias("length")))
    # On its way up, the tour leaves a path wherever others branch off.
    starts = (paths.select("conv_id", F.col("bottom").alias("depth"), F.lit(None).cast("long").alias("first"))
              .union(branches.select("conv_id", "depth", "first")).groupBy("conv_id", "depth").agg(F.max("first").alias("first")))
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    starts = starts.select("conv_id", "depth", F.lead("depth").over(upwards).alias("stop"), F.lead("first").over(upwards).alias("branch"))
    up = starts.join(paths, "conv_id").select(
        _link("conv_id", F.col("depth"), True).alias("link"),
        F.when(F.col("stop").isNotNull(), _link("branch", F.col("stop") + 1, False))
        .when(F.col("sibling").isNotNull(), _link("sibling", F.col("top"), False))
        .when(F.col("parent").isNotNull(), _link("parent", F.col("above"), True)).alias("next"),
        (F.col("depth") - F.coalesce("stop", F.col("top") - 1)).alias("length"))
    return down.union(up)


def ranked(links: DataFrame, stop_every: int = STOP_EVERY, short: int = SHORT_LIST, level: int = 0) -> DataFrame:
    """For every ``link`` of a linked list, the summed ``length`` of itself and all links after it (``left``)."""
    def stops(link: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(level), link), F.lit(stop_every)) == 0

    done, moving = None, saved(links)
    ahead = moving
    while True:
        arrived = moving.where(F.col("next").isNull() | stops("next"))
        done = arrived if done is None else done.union(arrived)
        moving = moving.where(F.col("next").isNotNull() & ~stops("next"))
        if moving.isEmpty():
            break
        # All links jump as far as the one that they point to has come.
        step = ahead.select(F.col("link").alias("next"), F.col("next").alias("_next"), F.col("length").alias("_length"))
        moving = saved(moving.join(step, "next").select("link", F.col("_next").alias("next"), (F.col("length") + F.col("_length")).alias("length")))
        ahead = moving.union(done)
    done = saved(done)
    shorter = done.where(stops("link"))
    if shorter.count() <= short:
        left = shorter.repartition(1).mapInArrow(_walk, f"link {LINK}, left long")
    else:
        left = ranked(shorter, stop_every, short, level + 1)
    left = left.select(F.col("link").alias("next"), F.col("left").alias("_left"))
    return done.join(left, "next", "left").select("link", (F.col("length") + F.coalesce("_left", F.lit(0))).alias("left"))


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranks a short list of stops by following it from its end."""
    rows = [(tuple(r["link"].values()), r["next"] and tuple(r["next"].values()), r["length"]) for batch in batches for r in batch.to_pylist()]
    before = {following: (link, length) for link, following, length in rows}
    at, total, links, left = None, 0, [], []
    while at in before:
        at, length = before[at]
        total += length
        links.append(dict(zip(("conv_id", "depth", "exit"), at)))
        left.append(total)
    yield pa.record_batch([pa.array(links, LINK_TYPE), pa.array(left, pa.int64())], names=["link", "left"])


def _ends(last: DataFrame) -> DataFrame:
    """Per node where conversations end: SHA-256 of their ids in ascending order, joined by commas.

    Ids are joined piece by piece; the digest then reads the pieces in order, however many there are.
    """
    pieces = (last.groupBy("key1", "key2", F.floor(F.col("conv_id") / BLOCK).alias("_block"))
              .agg(F.concat_ws(",", F.array_sort(F.collect_list("conv_id")).cast("array<string>")).alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for one, two, ids in zip(*(column(batch, c).to_pylist() for c in ("key1", "key2", "ids"))):
                if (one, two) != node:
                    done += [(*node, state.hexdigest())] if node else []
                    node, state = (one, two), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield rows(done)
        yield rows([(*node, state.hexdigest())] if node else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([d[i] for d in done], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))],
                               names=["key1", "key2", "ends_sha256"])
    return (pieces.repartition("key1", "key2").sortWithinPartitions("key1", "key2", "_block")
            .mapInArrow(digest, "key1 long, key2 long, ends_sha256 string"))


def trie(turns: DataFrame, ids: DataFrame | None = None, stop_every: int = STOP_EVERY, short: int = SHORT_LIST) -> DataFrame:
    """One row per shared beginning of conversations, the empty one included.

    `turns` comes from `digested_turns`; `ids` may list conversations (``conv_id``), some of them without turns. Columns:
    ``conv_id`` (smallest of the node's conversations), ``depth`` (turns), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_tokens`` (both over the node's subtree; a node saves the words of its last turn for every conversation but
    one) and ``ends_sha256`` (of the ids of conversations that end there).
    """
    ids = turns.select("conv_id").distinct() if ids is None else ids
    rows = saved(_beginnings(turns, ids))
    nodes = saved(rows.groupBy("key1", "key2").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        *(F.max(c).alias(c) for c in ("words", "above1", "above2"))))
    root = nodes.where("depth = 0").first()
    root_id = F.lit(root["conv_id"] if root else None).cast("long")

    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("depth").alias("bottom"))
    above = nodes.join(owned.select("conv_id", F.col("top").alias("depth"), "bottom"), ["conv_id", "depth"])
    above = above.select("conv_id", F.col("depth").alias("top"), "bottom", "above1", "above2", (F.col("depth") - 1).alias("above"))
    parents = nodes.where("depth > 0").select(F.col("key1").alias("above1"), F.col("key2").alias("above2"), F.col("conv_id").alias("parent"))
    deeper = above.where("top > 1").join(parents, ["above1", "above2"])
    shallow = above.where("top <= 1").withColumn("parent", F.when(F.col("top") == 1, root_id))
    tops = deeper.unionByName(shallow).drop("above1", "above2")
    paths = saved(_following(tops.where("parent is not null")).unionByName(tops.where("parent is null").withColumn("sibling", F.lit(None).cast("long"))))
    branches = saved(paths.where("parent is not null").groupBy(F.col("parent").alias("conv_id"), F.col("above").alias("depth"))
                     .agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("others")))

    links = tour_links(paths, branches)
    places = saved(ranked(links, stop_every, short).join(links.select("link", "length"), "link"))
    facts = (nodes.join(paths.select("conv_id", "top", "bottom", "parent"), "conv_id")
             .join(branches.select("conv_id", "depth", "others"), ["conv_id", "depth"], "left")
             .select("key1", "key2", "conv_id", "depth", F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("parent")).alias("parent_conv_id"),
                     "n_convs", ((F.col("depth") < F.col("bottom")).cast("long") + F.coalesce("others", F.lit(0))).alias("n_children"),
                     ((F.col("n_convs") - 1) * F.col("words")).alias("own_saving")))
    # Positions count from the end of the tour: "left" falls by one with each arc.
    arcs = places.select("link.*", F.posexplode(F.sequence(F.lit(1), F.col("length"))), "left").select(
        "conv_id", (F.col("depth") + F.when(F.col("exit"), -F.col("pos")).otherwise(F.col("pos"))).alias("depth"), "exit",
        (F.col("left") - F.col("pos")).alias("left"))
    weighed = arcs.join(facts.select("conv_id", "depth", "own_saving", (F.col("n_children") == 0).cast("long").alias("leaf")), ["conv_id", "depth"])
    entered = (~F.col("exit")).cast("long")
    tour = running_sums(weighed, [], F.floor(-F.col("left") / TOUR_BLOCK), [F.desc("left")],
                        {"leaves": entered * F.col("leaf"), "saving": entered * F.col("own_saving")})

    def below(total: str, own: str) -> Column:
        return F.sum(F.when(F.col("exit"), F.col(total)).otherwise(F.col(own) - F.col(total)))
    subtrees = tour.groupBy("conv_id", "depth").agg(below("leaves", "leaf").alias("n_leaves"), below("saving", "own_saving").alias("saved_tokens"))
    last = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "key1", "key2")).alias("last")).select("conv_id", "last.key1", "last.key2")
    return (facts.join(subtrees, ["conv_id", "depth"]).join(_ends(last), ["key1", "key2"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))
