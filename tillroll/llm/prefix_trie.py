"""A trie of conversation prefixes, with the totals of every subtree.

Conversations that start with the same turns share nodes, so the trie tells
what a prefix cache saves. It is built from sorted paths, one digest per turn:

1. A bounded sample gives splitters, which cut the order of all paths into
   shards. Only the beginnings of splitters can have conversations in several
   shards. The trie of these beginnings, the skeleton, is broadcast.
2. Each shard finishes all other nodes in one pass over its sorted paths. For
   skeleton nodes it returns partial totals.
3. The partial totals are added up, and passed up the skeleton.

Many equal conversations are spread over shards too, since paths are ordered
by conversation id within equal ones.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import arrow_schema
from tillroll.session import materialise

DIGEST = 32  # characters of a turn's digest in a path
# Splitters are cut to this many turns, which bounds the skeleton. Conversations
# that are equal for longer than that are not split between shards.
SKELETON_DEPTH = 64
SAMPLES_PER_SHARD = 32
ENDS_CHARS = 1 << 13  # characters of conversation ids written in one row

NODE_COLUMNS = (
    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
)
NODE_SCHEMA = ", ".join(f"{c} {'string' if c == 'ends_sha256' else 'bigint'}" for c in NODE_COLUMNS)
# skeleton: the skeleton node that a partial row belongs to. above: the skeleton node over a
# finished node. ends: ids of conversations that end at a skeleton node, in order.
SHARD_SCHEMA = NODE_SCHEMA + ", skeleton int, above int, words bigint, ends string"
WORD = r"[^\x20\x09-\x0D]+"


def whole_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation, conv_id and turns (an array of role and text), from one row per turn.

    Ordered by turn, NULL first; turns with the same number by role, then text. A NULL role
    or text reads as empty. Rows without a conv_id are left out.
    """
    text = lambda c: F.coalesce(turns[c].cast("string"), F.lit("")).alias(c)
    ordered = F.sort_array(F.collect_list(F.struct(turns["turn"], text("role"), text("text"))))
    plain = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.where(turns["conv_id"].isNotNull()).groupBy("conv_id").agg(plain.alias("turns"))


def turn_digest(turn: Column) -> Column:
    """Equal for turns of the same role and text only."""
    role = F.coalesce(turn["role"], F.lit(""))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, F.coalesce(turn["text"], F.lit("")))
    return F.substring(F.sha2(content, 256), 1, DIGEST)


def turn_words(turn: Column) -> Column:
    return F.regexp_count(F.coalesce(turn["text"], F.lit("")), F.lit(WORD))


class Skeleton:
    """The trie of all splitters' beginnings. Node 0 is the root; parents have smaller numbers."""

    def __init__(self, splitters: list[tuple[str, int]]):
        self.children: list[dict[str, int]] = [{}]
        self.parents: list[int | None] = [None]
        for path, _ in splitters:
            node = 0
            for at in range(0, len(path), DIGEST):
                known = self.children[node]
                if path[at : at + DIGEST] not in known:
                    known[path[at : at + DIGEST]] = len(self.children)
                    self.children.append({})
                    self.parents.append(node)
                node = known[path[at : at + DIGEST]]


def find_splitters(paths: DataFrame, shards: int) -> list[tuple[str, int]]:
    """Keys that cut the order of (path, conv_id) into about equal shards."""
    start = F.substring("path", 1, SKELETON_DEPTH * DIGEST).alias("path")
    sample = paths.orderBy(F.xxhash64("conv_id")).select(start, "conv_id").limit(SAMPLES_PER_SHARD * shards)
    keys = sorted((r.path, r.conv_id) for r in sample.collect())
    return sorted({keys[k * len(keys) // shards] for k in range(1, shards)}) if keys else []


@dataclass(slots=True)
class Node:
    """An open node: totals over what has been closed below it in this shard."""

    depth: int
    words: int
    skeleton: int | None
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: object = None  # digest so far, or for a skeleton node the ids themselves
    below: list[tuple] = field(default_factory=list)  # finished children, which still need this node's conv_id

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(conv_id, self.conv_id)
        self.n_convs += n_convs


class ShardTrie:
    """Builds the trie of one shard from its paths in order; `rows` collects what is finished."""

    def __init__(self, skeleton: Skeleton):
        self.skeleton = skeleton
        self.path = ""
        self.open = [Node(0, 0, 0)]
        self.rows: list[tuple] = []

    def add(self, path: str, conv_id: int, words: list[int]) -> None:
        shared = 0
        while shared < len(self.open) - 1 and self._turn(path, shared) == self._turn(self.path, shared):
            shared += 1
        self.close_below(shared)
        for depth in range(shared, len(words)):
            above = self.open[-1].skeleton
            own = None if above is None else self.skeleton.children[above].get(self._turn(path, depth))
            self.open.append(Node(depth + 1, words[depth], own))
        self.path = path
        self.end_at(self.open[-1], conv_id)

    @staticmethod
    def _turn(path: str, depth: int) -> str:
        return path[depth * DIGEST : (depth + 1) * DIGEST]

    def end_at(self, node: Node, conv_id: int) -> None:
        node.add(conv_id, 1)
        if node.skeleton is None:
            if node.ends is None:
                node.ends = hashlib.sha256(str(conv_id).encode())
            else:
                node.ends.update(f",{conv_id}".encode())
        else:
            node.ends = f"{node.ends},{conv_id}" if node.ends else str(conv_id)
            if len(node.ends) > ENDS_CHARS:
                self.write_ends(node)

    def write_ends(self, node: Node) -> None:
        first = int(node.ends.split(",", 1)[0])
        self.rows.append((first, *[None] * 7, node.skeleton, None, None, node.ends))
        node.ends = None

    def close_below(self, depth: int) -> None:
        while len(self.open) > depth + 1:
            self.close(self.open.pop(), self.open[-1])

    def close(self, node: Node, parent: Node | None) -> None:
        if node.skeleton is not None:
            if node.ends:
                self.write_ends(node)
            totals = (node.n_convs, node.n_children, node.n_leaves, node.saved_tokens)
            self.rows.append((node.conv_id, node.depth, None, *totals, None, node.skeleton, None, node.words, None))
            return
        self.rows += [(*row[:2], node.conv_id, *row[3:], None, None, None, None) for row in node.below]
        leaves = node.n_leaves or 1
        saved = node.saved_tokens + (node.n_convs - 1) * node.words
        ends = (node.ends or hashlib.sha256()).hexdigest()
        row = (node.conv_id, node.depth, None, node.n_convs, node.n_children, leaves, saved, ends)
        if parent.skeleton is None:
            parent.below.append(row)
        else:
            self.rows.append((*row, None, parent.skeleton, None, None))
        parent.add(node.conv_id, node.n_convs)
        parent.n_children += 1
        parent.n_leaves += leaves
        parent.saved_tokens += saved

    def finish(self) -> None:
        if self.open[0].n_convs or len(self.open) > 1:
            self.close_below(0)
            self.close(self.open[0], None)


def build_shard(
    batches: Iterator[pa.RecordBatch], skeleton: Skeleton, schema: pa.Schema, batch_rows: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Nodes and partial totals of one shard, whose rows (path, conv_id, words) come in order."""
    trie = ShardTrie(skeleton)

    def written() -> pa.RecordBatch:
        rows, trie.rows = trie.rows, []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    for batch in batches:
        for path, conv_id, words in zip(*(column.to_pylist() for column in batch.columns)):
            trie.add(path, conv_id, words)
            if len(trie.rows) >= batch_rows:
                yield written()
    trie.finish()
    if trie.rows:
        yield written()


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per skeleton node over its conversation ids, which come in order, piece by piece."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        found = [pa.array([node], pa.int32()), pa.array([digest.hexdigest()])]
        return pa.RecordBatch.from_arrays(found, ["skeleton", "ends_sha256"])

    for batch in batches:
        for skeleton, ends in zip(batch["skeleton"].to_pylist(), batch["ends"].to_pylist()):
            if skeleton == node:
                digest.update(f",{ends}".encode())
            else:
                if digest:
                    yield row()
                node, digest = skeleton, hashlib.sha256(ends.encode())
    if digest:
        yield row()


def finish_skeleton(skeleton: Skeleton, partial: dict[int, dict], ends: dict[int, str]) -> list[tuple]:
    """The skeleton's nodes with whole totals, by number: children come after their parents."""
    nodes = [Node(**totals) for _, totals in sorted(partial.items())]
    for node in reversed(nodes):
        node.n_leaves = node.n_leaves or 1
        node.saved_tokens += (node.n_convs - 1) * node.words
        if node.skeleton:
            parent = nodes[skeleton.parents[node.skeleton]]
            parent.add(node.conv_id, node.n_convs)
            parent.n_children += 1
            parent.n_leaves += node.n_leaves
            parent.saved_tokens += node.saved_tokens
    none = hashlib.sha256().hexdigest()
    return [
        (n.conv_id, n.depth, nodes[skeleton.parents[n.skeleton]].conv_id if n.skeleton else None,
         n.n_convs, n.n_children, n.n_leaves, n.saved_tokens, ends.get(n.skeleton, none))
        for n in nodes
    ]


def build_prefix_trie(conversations: DataFrame, shards: int | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    conversations: conv_id and turns, an array of structs with role and text
    (see whole_conversations). A NULL or empty array is a conversation without turns; a
    NULL role or text reads as empty; rows without a conv_id are left out; rows that
    share one count as conversations of their own. No conversations give no rows.

    Returns per node: conv_id (the smallest that starts this way), depth in
    turns, parent_conv_id, n_convs, n_children, n_leaves (nodes without children
    in its subtree, itself included), saved_tokens (words that later conversations repeat,
    over the subtree), and a digest of the ids of conversations that end here.

    A conversation's turns are handled in one row, as digests and word counts.
    `shards` defaults to the session's number of shuffle partitions.
    """
    spark = conversations.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    turns = F.coalesce(conversations["turns"], F.array())
    paths = conversations.where(conversations["conv_id"].isNotNull()).select(
        F.array_join(F.transform(turns, turn_digest), "").alias("path"),
        conversations["conv_id"].cast("bigint").alias("conv_id"),
        F.transform(turns, turn_words).alias("words"),
    )
    paths = materialise(paths, "conversation-paths")
    splitters = find_splitters(paths, shards)
    skeleton = Skeleton(splitters)
    sent = spark.sparkContext.broadcast((splitters, skeleton))

    @F.pandas_udf("int")
    def shard_of(path: pd.Series, conv_id: pd.Series) -> pd.Series:
        return pd.Series([bisect_left(sent.value[0], key) for key in zip(path, conv_id)], dtype="int32")

    sorted_shards = paths.repartitionById(shards, shard_of("path", "conv_id")).sortWithinPartitions("path", "conv_id")
    schema = arrow_schema(SHARD_SCHEMA)
    built = sorted_shards.mapInArrow(lambda batches: build_shard(batches, sent.value[1], schema), SHARD_SCHEMA)
    built = materialise(built, "prefix-trie")

    # From here on, everything that reaches the driver is as large as the skeleton at most.
    totals = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    partial = built.where("skeleton is not null and ends is null").groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("words").alias("words"),
        *[F.sum(c).alias(c) for c in totals],
    )
    ends = built.where("ends is not null").select("skeleton", "conv_id", "ends").repartition("skeleton")
    ends = ends.sortWithinPartitions("skeleton", "conv_id").mapInArrow(digest_ends, "skeleton int, ends_sha256 string")
    known_ends = {r.skeleton: r.ends_sha256 for r in ends.collect()}
    top = finish_skeleton(skeleton, {r.skeleton: r.asDict() for r in partial.collect()}, known_ends)
    finished = built.where("skeleton is null")
    if not top:
        return finished.select(*NODE_COLUMNS)
    over = spark.createDataFrame([(k, row[0]) for k, row in enumerate(top)], "above int, above_conv_id bigint")
    parent = F.coalesce("parent_conv_id", "above_conv_id").alias("parent_conv_id")
    finished = finished.join(F.broadcast(over), "above", "left").select(
        *[parent if c == "parent_conv_id" else c for c in NODE_COLUMNS]
    )
    return finished.union(spark.createDataFrame(top, NODE_SCHEMA))
