"""A trie of conversation prefixes: which beginnings conversations share, and what sharing them saves.

A node is a sequence of turns with which at least one conversation starts.  Conversations are
compared by the digests of their turns, and equal ones count as one path with a number of copies.

1. Splitters, drawn from the paths, cut the sorted paths into shards.
2. A node can have members in two shards only if a splitter starts with it.  These nodes are the
   skeleton: the trie of the splitters, which is broadcast.
3. Each shard is sorted and finishes all of its other nodes by itself.  To skeleton nodes it
   contributes partial sums, which are reduced and then added up along the skeleton.

The skeleton has at most as many nodes as the splitters have turns, whatever the number of
conversations.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedflow.llm.batches import sorted_groups
from bedflow.session import written

# Turns up to which conversations are compared; the rest of one that is alone by then is a plain chain.
HELD_TURNS = 4096
# Paths in a shard, as long as that takes no more than MOST_SHARDS.
SHARD_PATHS = 50_000
MOST_SHARDS = 10_000
# Paths drawn for each splitter.
_DRAWS = 20
_DIGEST = 16
# Ids that are joined to one text before it is hashed.
_JOINED = 1000
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ended long"


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 1 in ascending order, NULL first.

    Rows are sorted in ranges over all groups, so that one group may hold any share of them.
    """
    placed = written(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn(
        "_at", F.monotonically_increasing_id()), "sorted-rows").withColumn("_range", F.shiftright("_at", 33))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(group, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows")).withColumn(
        "_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    return placed.join(ranges, [group, "_range"]).withColumn(
        name, F.col("_at") - F.col("_first") + F.col("_before") + 1).select(*rows.columns, name)


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their start."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // _DIGEST
    apart = np.frombuffer(a[:size], dtype=np.uint64) != np.frombuffer(b[:size], dtype=np.uint64)
    return int(apart.argmax()) * 8 // _DIGEST


def node_lines(paths: Iterable[bytes]) -> Iterator[tuple[list[int], int]]:
    """For each of the sorted paths: its nodes from the root on, and how many of them earlier paths have.

    Nodes are numbered as they appear, the root being 0, so every node has a larger number than its parent.
    """
    line, before, count = [0], b"", 1
    for path in paths:
        old = shared_turns(before, path) + 1
        new = len(path) // _DIGEST + 1 - old
        line, before, count = [*line[:old], *range(count, count + new)], path, count + new
        yield line, old


def _finish(shard: pa.Table, borders: list[tuple[bytes, list[int]]]) -> pa.RecordBatch:
    """The nodes of one shard; ``borders`` holds its first and last splitter with their skeleton nodes."""
    parent, depth, chars, skeleton, ends = [-1], [0], [0], [0], []
    paths = shard["path"].to_pylist()
    for path, sizes, (line, old) in zip(paths, shard["chars"].to_pylist(), node_lines(paths)):
        parent += line[old - 1 : -1]
        depth += range(old, len(line))
        chars += sizes[old - 1 :]
        known, nodes = max(((shared_turns(path, border), nodes) for border, nodes in borders), default=(0, []))
        skeleton += [nodes[d] if d <= known else -1 for d in range(old, len(line))]
        ends.append(line[-1])
    parent, depth, chars, skeleton, ends = map(np.array, (parent, depth, chars, skeleton, ends))
    ids, copies, onward = (shard[c].to_numpy() for c in ("conv_id", "copies", "onward"))
    convs, children, leaves, saved = np.zeros((4, len(parent)), dtype=np.int64)
    lowest = np.full(len(parent), np.iinfo(np.int64).max)
    ended, chain = np.full((2, len(parent)), -1)
    np.add.at(convs, ends, copies)
    np.minimum.at(lowest, ends, ids)
    np.add.at(children, ends, onward)
    np.add.at(leaves, ends, onward)
    has_end, has_chain = np.zeros((2, len(parent)), dtype=bool)
    has_end[ends[~onward]], has_chain[ends[onward]] = True, True
    ended[ends[~onward]], chain[ends[onward]] = ids[~onward], ids[onward]
    own = np.flatnonzero(skeleton < 0)
    own = own[np.argsort(-depth[own], kind="stable")]
    for at in np.split(own, np.flatnonzero(np.diff(depth[own])) + 1):
        leaves[at] = np.maximum(leaves[at], 1)
        saved[at] += (convs[at] - 1) * chars[at]
        for total, part in ((convs, convs[at]), (leaves, leaves[at]), (saved, saved[at]), (children, 1)):
            np.add.at(total, parent[at], part)
        np.minimum.at(lowest, parent[at], lowest[at])
    above = skeleton[parent]
    above[0] = -1
    return pa.RecordBatch.from_arrays(
        [pa.array(lowest), pa.array(depth.astype(np.int32)), pa.array(lowest[parent], mask=(above >= 0) | (skeleton >= 0)), pa.array(convs),
         pa.array(children), pa.array(leaves), pa.array(saved), pa.array(ended, mask=~has_end), pa.array(chain, mask=~has_chain),
         pa.array(chars), pa.array(skeleton, mask=skeleton < 0), pa.array(above, mask=(above < 0) | (skeleton >= 0))],
        names=["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ended", "chain", "chars", "node", "above"])


def _join_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of up to _JOINED ids of one group, from sorted rows."""
    for batch in batches:
        groups, ids = batch.column("ended").to_numpy(), batch.column("conv_id").to_pylist()
        cuts = np.flatnonzero(np.diff(groups)) + 1
        starts = [s for a, b in zip([0, *cuts], [*cuts, len(ids)]) for s in range(a, b, _JOINED)]
        texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)])]
        yield pa.RecordBatch.from_arrays([pa.array(groups[starts]), pa.array([ids[s] for s in starts], pa.int64()), pa.array(texts)],
                                         names=["ended", "first_id", "ids"])


def _hash_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each group's texts in order; only the state of one hash is held."""
    group, state = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"ended": pa.array([group], pa.int64()), "ends_sha256": [state.hexdigest()]})

    for batch in batches:
        for ended, ids in zip(batch.column("ended").to_pylist(), batch.column("ids").to_pylist()):
            if state is not None and ended == group:
                state.update(b"," + ids.encode())
                continue
            if state is not None:
                yield done()
            group, state = ended, hashlib.sha256(ids.encode())
    if state is not None:
        yield done()


def _splitters(classes: DataFrame, count: int) -> list[bytes]:
    """Paths that cut all of them into parts of about equal size."""
    spark = classes.sparkSession
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), min(MOST_SHARDS, count // SHARD_PATHS))
    drawn = classes.filter(F.pmod(F.xxhash64("path"), F.lit(1 << 40)) <= int((1 << 40) * min(1.0, _DRAWS * shards / max(count, 1))))
    parts = drawn.select("path", F.ntile(shards).over(Window.orderBy("path")).alias("part"))
    firsts = {r["path"] for r in parts.groupBy("part").agg(F.min("path").alias("path")).collect()}
    return [bytes(p) for p in sorted(firsts)][1:]


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one on.

    ``turns`` needs ``conv_id`` (integer), ``turn``, ``role`` and ``text``.  Turns are ordered by
    ``turn``, NULL first, and those with one number by their content; repeated rows are turns of
    their own.  NULL in ``role`` or ``text`` is the same as empty.  Rows without a conv_id take no
    part.  ``conversations`` may name further conversations in ``conv_id``, which have no turns.

    Returns ``conv_id`` (the smallest conversation that starts so) and ``depth`` (number of turns),
    which name a node; ``parent_conv_id``; ``n_convs`` that start so; ``n_children``; ``n_leaves``
    below, itself included; ``saved_tokens``, the characters that storing each turn below once saves;
    and ``ends_sha256``, the SHA-256 of the comma-joined ids of those conversations that end here,
    by which members can be compared.  No conversations give no rows.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turns = written(numbered(turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"), F.length(text).cast("long").alias("chars")),
        "conv_id", ["turn", "digest"], "position").drop("turn"), "turn-digests")

    def path(*more: F.Column) -> list[F.Column]:
        line = F.array_sort(F.collect_list(F.struct("position", "digest", "chars")))
        return [F.unhex(F.array_join(line["digest"], "")).alias("path"), line["chars"].alias("chars"), *more]

    # Of the conversations longer than HELD_TURNS, those that are alone in how they start.
    long = turns.groupBy("conv_id").agg(F.max("position").alias("last")).filter(F.col("last") > HELD_TURNS)
    heads = turns.filter(F.col("position") <= HELD_TURNS).join(long, "conv_id").groupBy("conv_id", "last").agg(*path())
    alone = written(heads.groupBy(F.md5("path").alias("head")).agg(F.min("conv_id").alias("conv_id"), F.min("last").alias("last"),
                                                                  F.count("*").alias("alike")).filter("alike = 1").drop("head", "alike"), "long-conversations")
    held = turns.join(alone, "conv_id", "left").filter(F.col("last").isNull() | (F.col("position") <= HELD_TURNS))
    paths = held.groupBy("conv_id").agg(*path(F.max(F.col("last").isNotNull()).alias("onward")))
    if conversations is not None:
        named = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        paths = paths.unionByName(named.join(turns, "conv_id", "left_anti").select(
            "conv_id", F.lit(b"").alias("path"), F.array().cast("array<long>").alias("chars"), F.lit(False).alias("onward")))
    paths = written(paths, "conversation-paths")
    classes = written(paths.groupBy("path", "onward").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"), F.any_value("chars").alias("chars")), "distinct-paths")

    splitters = _splitters(classes, classes.count())
    lines = [line for line, _ in node_lines(splitters)]
    skeleton = spark.sparkContext.broadcast((splitters, lines))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = [bisect_right(skeleton.value[0], p) for p in batch.column("path").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shards, pa.int32())], names=[*batch.schema.names, "shard"])

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = list(zip(*skeleton.value))
        for shard in sorted_groups(batches, ["shard"]):
            number = shard["shard"][0].as_py()
            yield _finish(shard, borders[max(0, number - 1) : number + 1])

    dealt = classes.mapInArrow(deal, "path binary, onward boolean, conv_id long, copies long, chars array<long>, shard int")
    nodes = written(dealt.repartitionById(len(splitters) + 1, F.col("shard")).sortWithinPartitions("shard", "path").mapInArrow(
        finish, f"{_NODE}, chain long, chars long, node long, above long"), "trie-nodes")

    parts = nodes.filter("node is not null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *(F.sum(c).alias(c) for c in _SUMS),
        *(F.max(c).alias(c) for c in ("ended", "chain", "chars"))).collect()
    top = _add_up({r["node"]: r.asDict() for r in parts}, lines)
    top = spark.createDataFrame([tuple(n[c] for c in ("node", "conv_id", "depth", "parent_conv_id", *_SUMS, "ended", "chain")) for n in top],
                                f"node long, {_NODE}, chain long")
    local = nodes.filter("node is null").join(top.select(F.col("node").alias("_node"), F.col("conv_id").alias("_conv")), F.col("above") == F.col("_node"), "left")
    found = local.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_conv")).select(top.columns).unionByName(top)

    # What is left of a long conversation that is alone: one node per turn.
    chains = turns.filter(F.col("position") > HELD_TURNS).join(alone, "conv_id").join(
        found.filter("chain is not null").select(F.col("conv_id").alias("_above"), F.col("chain").alias("conv_id")), "conv_id")
    last = F.col("position") == F.col("last")
    chains = chains.select("conv_id", F.col("position").cast("int").alias("depth"),
                           F.when(F.col("position") == HELD_TURNS + 1, F.col("_above")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
                           F.lit(1).alias("n_convs"), F.when(last, 0).otherwise(1).alias("n_children"), F.lit(1).alias("n_leaves"),
                           F.lit(0).alias("saved_tokens"), F.when(last, F.col("conv_id")).alias("ended"))
    everything = found.drop("node", "chain").unionByName(chains)

    copied = paths.join(classes.filter("copies > 1").select("path", "onward", F.col("conv_id").alias("ended")), ["path", "onward"]).select("ended", "conv_id")
    joined = copied.repartitionByRange("ended", "conv_id").sortWithinPartitions("ended", "conv_id").mapInArrow(
        _join_ids, "ended long, first_id long, ids string")
    digests = joined.repartition("ended").sortWithinPartitions("ended", "first_id").mapInArrow(_hash_ids, "ended long, ends_sha256 string")
    single = F.sha2(F.coalesce(F.col("ended").cast("string"), F.lit("")).cast("binary"), 256)
    return everything.join(digests, "ended", "left").select(
        "conv_id", "depth", "parent_conv_id", *(F.col(c).cast("long").alias(c) for c in _SUMS), F.coalesce("ends_sha256", single).alias("ends_sha256"))


def _add_up(nodes: dict[int, dict], lines: list[list[int]]) -> list[dict]:
    """Finish the skeleton nodes from the partial sums of all shards, from the deepest on."""
    parents = {below: above for line in lines for above, below in zip(line, line[1:])}
    for number in sorted(nodes, reverse=True):
        node = nodes[number]
        node["n_leaves"] = max(node["n_leaves"], 1)
        node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
        if number in parents:
            above = nodes[parents[number]]
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                above[name] += node[name]
            above["n_children"] += 1
            above["conv_id"] = min(above["conv_id"], node["conv_id"])
    for number, node in nodes.items():
        node["parent_conv_id"] = nodes[parents[number]]["conv_id"] if number in parents else None
    return list(nodes.values())
