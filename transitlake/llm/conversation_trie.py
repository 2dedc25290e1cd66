"""Trie of conversations that begin alike, with totals of every subtree.

A node stands for a distinct sequence of first turns; a training run that
computes each node once saves what its other conversations would cost. A
node's totals need every node below it. Depths are therefore cut into bands
of a fixed height: a node adds its values only to its ancestors within its
band. The lowest depth of each band then forms a trie of its own, as many
times less deep as a band is high, which is summed in the same way, and its
totals go to the ancestors in the band above. Neither the number of passes
nor the number of copies of a node grows with the length of a conversation.

Texts never move: after the first scan a turn is two numbers that stand for
all turns up to it, and the length of its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.tables import stored

BAND = 16
# Two independent odd multipliers; a sequence of turns is known by both sums.
_FACTORS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_KEY = ["k1", "k2"]
_ROOT = 0
# Conversation numbers joined to one piece of text before it is hashed.
_PIECE = 1 << 14


def _power(factor: int, exponent: int) -> int:
    return pow(factor, exponent, 1 << 64)


def numbered_turns(turns: DataFrame, order: list[Column], columns: list[str], marks: tuple[Column, Column] | None = None) -> DataFrame:
    """Turns with their ``depth``, from 1 within each ``conv_id`` in the given order.

    With ``marks``, two numbers for the content of a turn, ``k1`` and ``k2``
    identify the sequence of all turns up to it. A conversation of any length
    is spread over tasks: each task numbers its own turns, and what its first
    conversation had in earlier tasks is added afterwards.
    """
    keys = [f"_o{i}" for i in range(len(order))]
    lanes = len(marks or ())
    slim = turns.select("conv_id", *columns, *[c.alias(k) for c, k in zip(order, keys)],
                        *[m.alias(k) for m, k in zip(marks or (), _KEY)], F.monotonically_increasing_id().alias("_row"))
    sort = ["conv_id", *keys, "_row"]
    ordered = slim.repartitionByRange(*sort).sortWithinPartitions(*sort).select("conv_id", *columns, *_KEY[:lanes])
    schema = ordered.select("conv_id", *columns).schema.add("depth", "long")
    for key in _KEY[:lanes]:
        schema = schema.add(key, "long")
    schema = schema.add("_part", "integer")
    width = 1 + len(columns)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, last, depth, sums = TaskContext.get().partitionId(), None, 0, [np.uint64(0)] * lanes
        for batch in batches:
            if not batch.num_rows:
                continue
            conv = batch.column(0).to_numpy(zero_copy_only=False)
            new = np.flatnonzero(np.concatenate([[conv[0] != last], conv[1:] != conv[:-1]]))
            cuts = np.unique(np.concatenate([[0], new, [len(conv)]]))
            own = np.arange(len(conv)) - np.repeat(cuts[:-1], np.diff(cuts)) + 1
            carried = 0 if len(new) and new[0] == 0 else depth
            keys = []
            for lane, factor in enumerate(_FACTORS[:lanes]):
                power = np.multiply.accumulate(np.full(len(conv), factor, np.uint64))[own - 1]
                power[:cuts[1]] *= np.uint64(_power(factor, carried))
                running = np.cumsum(batch.column(width + lane).to_numpy().view(np.uint64) * power, dtype=np.uint64)
                before = np.concatenate([[np.uint64(0)], running])[cuts[:-1]]
                if carried:
                    before[:1] -= sums[lane]
                running -= np.repeat(before, np.diff(cuts))
                sums[lane] = running[-1]
                keys.append(pa.array(running.view(np.int64)))
            own[:cuts[1]] += carried
            last, depth = conv[-1], int(own[-1])
            yield pa.record_batch([*batch.columns[:width], pa.array(own), *keys, pa.array(np.full(len(conv), part, np.int32))], schema.names)

    done = stored(ordered.mapInArrow(number, schema), "numbered-turns")
    end = F.struct("conv_id", "depth", *_KEY[:lanes])
    # One row per task: its first conversation may go on from the task before.
    tasks = done.groupBy("_part").agg(F.min("conv_id").alias("first"), F.max(end).alias("end")).orderBy("_part").collect()
    earlier, carry = {}, None
    for task in tasks:
        at, goes_on = task.end, carry is not None and carry[0] == task.first
        if goes_on:
            earlier[task["_part"]] = carry
        joined = carry if goes_on and at.conv_id == task.first else (None, 0, [0] * lanes)
        values = [(before + _power(f, joined[1]) * at[k]) % (1 << 64) for before, f, k in zip(joined[2], _FACTORS, _KEY)]
        carry = (at.conv_id, joined[1] + at.depth, values)
    if not earlier:
        return done.drop("_part")

    def add_earlier(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, conv = batch.column(len(batch.columns) - 1).to_numpy(), batch.column(0).to_numpy(zero_copy_only=False)
            columns = [c.to_numpy().copy() for c in batch.columns[width:-1]]
            for p in np.unique(part).tolist():
                if p in earlier:
                    name, depth, sums = earlier[p]
                    rows = (part == p) & (conv == name)
                    columns[0][rows] += depth
                    for column, total, factor in zip(columns[1:], sums, _FACTORS):
                        lane = column.view(np.uint64)
                        lane[rows] = lane[rows] * np.uint64(_power(factor, depth)) + np.uint64(total)
            yield pa.record_batch([*batch.columns[:width], *[pa.array(c) for c in columns]], schema.names[:-1])

    return done.mapInArrow(add_earlier, done.drop("_part").schema)


def _with_ancestors(turns: DataFrame, band: int) -> DataFrame:
    """Each turn with its ancestors: ``up``, those of its band and itself, and ``top``, the last one above the band.

    ``top`` is null below the root. A group holds at most one band of one conversation.
    """
    number = F.floor((F.col("depth") - 1) / band)
    # The lowest turn of a band also is the top of the next one.
    bands = F.when(F.col("depth") % band == 0, F.array(number, number + 1)).otherwise(F.array(number))
    rest = [c for c in turns.columns if c not in ("conv_id", "depth", *_KEY)]
    turn = F.struct("depth", *_KEY, *rest)
    path = (turns.select("conv_id", F.explode(bands).alias("_band"), turn.alias("_turn"))
            .groupBy("conv_id", "_band").agg(F.array_sort(F.collect_list("_turn")).alias("_path")))
    key = lambda t: F.struct(t["k1"].alias("k1"), t["k2"].alias("k2"))
    has_top = (F.col("_band") > 0).cast("int")
    own = F.slice("_path", has_top + 1, F.size("_path"))
    split = path.select("conv_id", F.when(has_top == 1, key(F.col("_path")[0])).alias("top"), own.alias("_own"))
    each = split.select("conv_id", "top", F.transform("_own", key).alias("_keys"), F.posexplode("_own").alias("_at", "_turn"))
    return each.select("conv_id", "_turn.*", "top", F.slice("_keys", F.lit(1), F.col("_at") + 1).alias("up"))


def _subtree_sums(turns: DataFrame, nodes: DataFrame, values: list[str], band: int) -> DataFrame:
    """Sums of ``values`` over the subtree of every node: ``k1``, ``k2`` and one column per value.

    ``nodes`` has one row per node with its ``depth``, ``up`` and ``top``;
    ``turns`` holds the conversations they come from.
    """
    deeper = nodes.agg(F.max("depth")).first()[0] or 0
    if deeper > band:
        tops = turns.where(F.col("depth") % band == 0).select("conv_id", (F.col("depth") / band).cast("long").alias("depth"), *_KEY)
        below = nodes.where("top is not null").groupBy("top.k1", "top.k2").agg(*[F.sum(v).alias(v) for v in values])
        upper = _with_ancestors(tops, band).groupBy(*_KEY).agg(*[F.first(c).alias(c) for c in ("depth", "top", "up")])
        upper = stored(upper.join(below, _KEY, "left").na.fill(0, values), "band-tops")
        sums = _subtree_sums(tops, upper, values, band).select(*_KEY, *[F.col(v).alias(f"_{v}") for v in values])
        nodes = nodes.join(sums, _KEY, "left").select(
            "up", *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values])
    return (nodes.select(F.explode("up").alias("_a"), *values).groupBy("_a.k1", "_a.k2").agg(*[F.sum(v).alias(v) for v in values]))


def _hashed_ends(ends: DataFrame) -> DataFrame:
    """Per node, the conversations that end there: ``n_ends`` and the SHA-256 of their sorted, comma-joined numbers.

    Sorted numbers are first joined to pieces of text by many tasks, so that
    the one task that hashes a node reads few rows, one after the other.
    """
    sort = [*_KEY, "conv_id"]
    piece = "k1 long, k2 long, first long, n long, piece string"

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k1, k2, conv = (c.to_numpy() for c in batch.columns)
            new = np.flatnonzero((k1[1:] != k1[:-1]) | (k2[1:] != k2[:-1])) + 1
            cuts = np.unique(np.concatenate([[0], new, np.arange(0, len(k1), _PIECE), [len(k1)]]))
            texts = [",".join(map(str, conv[a:b].tolist())) for a, b in zip(cuts, cuts[1:])]
            at = cuts[:-1]
            yield pa.record_batch([pa.array(x) for x in (k1[at], k2[at], conv[at], np.diff(cuts), texts)], ["k1", "k2", "first", "n", "piece"])

    pieces = ends.select(*sort).repartitionByRange(*sort).sortWithinPartitions(*sort).mapInArrow(join, piece)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, key, n, state = ["k1", "k2", "n_ends", "ends_sha256"], None, 0, None
        for batch in batches:
            done = []
            for k1, k2, _, size, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (k1, k2) == key:
                    state.update(b"," + text.encode())
                    n += size
                    continue
                if key is not None:
                    done.append((*key, n, state.hexdigest()))
                key, n, state = (k1, k2), size, hashlib.sha256(text.encode())
            if done:
                yield pa.record_batch([pa.array(c) for c in zip(*done)], names)
        if key is not None:
            yield pa.record_batch([pa.array([v]) for v in (*key, n, state.hexdigest())], names)

    return (pieces.repartition(*_KEY).sortWithinPartitions(*_KEY, "first")
            .mapInArrow(digest, "k1 long, k2 long, n_ends long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id`` is the smallest conversation that begins with the node's turns,
    ``parent_conv_id`` that of its parent; ``n_convs``, ``n_children`` and
    ``n_leaves`` count conversations, children and childless nodes below;
    ``saved_tokens`` adds up, over the subtree, the length of each node's last
    text times its conversations but one; ``ends_sha256`` identifies the
    conversations that have no further turn. The root (depth 0) belongs to all.

    ``conversations`` may name further ones that have no turns, by ``conv_id``.
    A null role or text counts as empty. Turns are ordered by ``turn``, null
    first; those that share a place are ordered by their content, so repeated
    rows are turns of their own. Turns without a ``conv_id`` are left out, and
    without any conversation there is no node.
    """
    content = F.concat_ws(":", F.length(F.coalesce("role", F.lit(""))), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    digest = F.md5(content)
    marks = F.xxhash64(F.lit(1), digest), F.xxhash64(F.lit(2), digest)
    sized = turns.where("conv_id is not null").withColumn("chars", F.length(F.coalesce("text", F.lit(""))).cast("long"))
    rows = stored(numbered_turns(sized, [F.col("turn"), digest], ["chars"], marks), "prefixes")

    last = rows.groupBy("conv_id").agg(F.max(F.struct("depth", *_KEY)).alias("_end")).select("conv_id", "_end.k1", "_end.k2")
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(last, "conv_id", "left_anti")
        last = last.union(silent.select("conv_id", F.lit(_ROOT).alias("k1"), F.lit(_ROOT).alias("k2")))
    last = stored(last, "conversation-ends")
    everyone = last.agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id")).first()
    ends = stored(_hashed_ends(last), "trie-ends")

    parent = F.when(F.size("up") > 1, F.try_element_at("up", F.size("up") - 1)).otherwise(F.col("top"))
    nodes = stored(
        _with_ancestors(rows, band).groupBy(*_KEY).agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
            *[F.first(c).alias(c) for c in ("depth", "chars", "top", "up")])
        .join(ends, _KEY, "left").withColumns({
            "n_leaves": (F.col("n_convs") == F.coalesce("n_ends", F.lit(0))).cast("long"),
            "saved_tokens": (F.col("n_convs") - 1) * F.col("chars"),
            "p1": F.coalesce(parent["k1"], F.lit(_ROOT)), "p2": F.coalesce(parent["k2"], F.lit(_ROOT)),
        }), "trie-nodes")
    sums = _subtree_sums(rows, nodes, ["n_leaves", "saved_tokens"], band)
    children = nodes.groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count(F.lit(1)).alias("n_children"))
    whole = nodes.agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    root = whole.select(
        F.lit(_ROOT).alias("k1"), F.lit(_ROOT).alias("k2"), F.lit(everyone.conv_id).cast(rows.schema["conv_id"].dataType).alias("conv_id"),
        F.lit(0).cast("long").alias("depth"), F.lit(everyone.n).alias("n_convs"), F.lit(None).cast("long").alias("p1"),
        F.lit(None).cast("long").alias("p2"), F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens")).where(F.lit(everyone.n > 0)).join(ends.drop("n_ends"), _KEY, "left")
    below = nodes.select(*_KEY, "conv_id", "depth", "n_convs", "p1", "p2", "ends_sha256").join(sums, _KEY)
    every = stored(below.unionByName(root).join(children, _KEY, "left"), "trie")
    parents = every.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    return every.join(parents, ["p1", "p2"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
