"""Near-duplicate texts by a chosen-path similarity join.

A text is the set of its five-word shingles, sketched by minwise tokens. In
each of several independent trees, documents branch by the minwise tokens that
their node selects: one or two of them, so that a pair at the threshold keeps
about one common path however deep the tree gets. Documents of a node are
compared by their sketches. A node too large for one task is compared in blocks, and
if it is not all connected after that, it branches again. Each branching may part a pair,
so documents of nodes that stay large get as many more trees as the stated recall takes
at that depth.

Documents with similar sketches form clusters wider than the components. The texts
of a cluster then meet, and whole sets confirm each link.

Texts with the same set are one document to the join. Only components are
wanted, so documents already connected are not compared again: a group of
many thousand near copies costs about one comparison per copy.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import arrow_schema, map_columns, marked_to_stay, text_id
from tillroll.llm.components import component_labels
from tillroll.session import materialise

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
# Least share of pairs just at the threshold that meet in a node where they are compared.
RECALL = 0.999
# Trees for all documents, enough for the recall while few branchings are needed.
TREES = 8
TOKENS = 128
# Documents of a node, and characters of a cluster's texts, that one task compares at a time.
NODE_DOCUMENTS = 5_000
CLUSTER_CHARS = 10_000_000
# A node that is still large after so many branchings is compared in full.
MAX_DEPTH = 12
# Least share of common minwise tokens for documents of one cluster. A pair just at the threshold
# falls below it with a probability of about one in ten thousand, a closer pair less often.
HOPEFUL_SHARE = 0.6
WORDS_KEPT = 1_000_000

_RANDOM = np.random.default_rng(5)
WORD_FACTORS = _RANDOM.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
TOKEN_FACTORS = _RANDOM.integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hash of each word seen."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_set(text: str, words: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of five words.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer
    words is one shingle; without words the set is empty.
    """
    found = text.encode().lower().split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    if len(words) > WORDS_KEPT:
        words.clear()
    codes = np.fromiter(map(words.__getitem__, found), dtype=np.uint64, count=len(found))
    size = min(SHINGLE_WORDS, len(codes))
    n = len(codes) - size + 1
    mixed = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        mixed += codes[i : i + n] * WORD_FACTORS[i]
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def minwise_tokens(shingles: np.ndarray) -> bytes:
    """The upper half of the least product with each factor, 4 bytes per token."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 2048):
        products = shingles[at : at + 2048, None] * TOKEN_FACTORS
        np.minimum(least, products.min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(">u4").tobytes()


def _sketch():
    words = WordHashes()

    def work(doc_id, text_id, text):
        sets = [shingle_set(t.as_py(), words) for t in text]
        tokens = [minwise_tokens(s) for s in sets]
        return {
            "doc_id": doc_id,
            "text_id": text_id,
            "n_shingles": [len(s) for s in sets],
            "set_digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
            "tokens": tokens,
            "sketch": [t[3::4] for t in tokens],
        }

    return work


def connected_groups(n: int, take: Callable, alike: Callable) -> list[list[int]]:
    """The positions below n of each group that chains of alike documents connect, single ones left out.

    take(rest) prepares the documents at some positions, and alike(a, taken)
    tells which of them are like document a. Documents that are reached are not
    compared with each other, so a group of near copies costs about one
    comparison per copy.
    """
    waiting, rest, left, groups = np.ones(n, dtype=bool), np.arange(n), n, []
    taken = take(rest)
    for first in range(n):
        if not waiting[first]:
            continue
        waiting[first], left, todo, group = False, left - 1, [first], [first]
        while todo and left:
            if 2 * left < len(rest):
                rest = np.flatnonzero(waiting)
                taken = take(rest)
            a = todo.pop()
            found = rest[alike(a, taken) & waiting[rest]].tolist()
            if found:
                waiting[found], left = False, left - len(found)
                todo += found
                group += found
        if len(group) > 1:
            groups.append(group)
    return groups


def _by_sketch():
    def compare(n_shingles, sketch):
        sizes = n_shingles.to_numpy()
        tokens = np.frombuffer(b"".join(sketch.to_pylist()), dtype=np.uint8).reshape(-1, TOKENS).T.copy()

        def alike(a, taken):
            of_others, others = taken
            common = (others == tokens[:, a, None]).sum(axis=0, dtype=np.uint8)
            fit = 100 * np.minimum(sizes[a], of_others) >= THRESHOLD_PERCENT * np.maximum(sizes[a], of_others)
            return fit & (common >= HOPEFUL_SHARE * TOKENS)

        return lambda rest: (sizes[rest], tokens[:, rest]), alike

    return compare


def _by_full_set():
    words = WordHashes()

    def compare(text):
        sets = [shingle_set(t, words) for t in text.to_pylist()]
        sizes = np.array(list(map(len, sets)))
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        marked = np.zeros(codes.max() + 1, dtype=np.int32)
        codes = np.split(codes, np.cumsum(sizes)[:-1])

        def take(rest):
            return sizes[rest], np.concatenate([codes[k] for k in rest]), np.cumsum(sizes[rest]) - sizes[rest]

        def alike(a, taken):
            of_others, others, starts = taken
            marked[codes[a]] = 1
            common = np.add.reduceat(marked[others], starts)
            marked[codes[a]] = 0
            return 100 * common >= THRESHOLD_PERCENT * (sizes[a] + of_others - common)

        return take, alike

    return compare


def pairs_within(rows: DataFrame, start: Callable) -> DataFrame:
    """Pairs (a, b) that connect the alike documents of each group, each with the smallest it is connected to.

    rows: group, text_id, and the columns that the function made by `start`
    compares by. A task holds one group at a time. Groups that share documents
    mostly give the same pairs.
    """
    columns = arrow_schema("a bigint, b bigint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compare, held = start(), None
        for batch in chain(batches, [None]):
            if batch is not None:
                held = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch]).combine_chunks()
            if held is None or not held.num_rows:
                continue
            group, ids = held.column(0).to_numpy(), held.column(1).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
            if batch is not None:
                cuts.pop()  # the last group may go on in the next batch
            found = []
            for at, end in zip(cuts, cuts[1:]):
                if end - at > 1:
                    compared = [c.combine_chunks() for c in held.slice(at, end - at).columns[2:]]
                    for members in connected_groups(end - at, *compare(*compared)):
                        members = np.sort(ids[at:end][members])
                        found.append((np.full(len(members) - 1, members[0]), members[1:]))
            held = held.slice(cuts[-1])
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], schema=columns)

    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(run, "a bigint, b bigint")


def connect(rows: DataFrame, start: Callable, limit: int) -> tuple[DataFrame, DataFrame | None]:
    """Pairs (a, b) that connect the alike documents of each node, and what may be missing.

    rows: node, text_id, weight, and the columns to compare by. Nodes that weigh
    more than the limit are dealt into blocks, twice, so that large groups of
    near copies still become one. The second table has the rows of such nodes
    that hold several components, with `apart` for those outside the heaviest
    one; it is None if there are none.
    """
    compared = [c for c in rows.columns if c not in ("node", "text_id", "weight")]
    heavy = rows.groupBy("node").agg(F.sum("weight").alias("total")).where(F.col("total") > limit)
    heavy = materialise(heavy, "heavy-nodes")
    if heavy.isEmpty():
        whole = rows.select(F.col("node").alias("group"), "text_id", *compared)
        return materialise(pairs_within(whole, start), "pairs"), None
    blocks = F.ceil(F.col("total") / limit)
    block = lambda deal: F.xxhash64("node", F.lit(deal), F.pmod(F.xxhash64("text_id", "node", F.lit(deal)), blocks))
    groups = F.when(F.col("total").isNull(), F.array("node")).otherwise(F.array(block(0), block(1)))
    dealt = rows.join(heavy, "node", "left").select(F.explode(groups).alias("group"), "text_id", *compared)
    pairs = materialise(pairs_within(dealt, start), "pairs")

    labels = component_labels(pairs).withColumnRenamed("id", "text_id")
    known = rows.join(heavy.select("node"), "node").join(labels, "text_id", "left")
    known = known.withColumn("component", F.coalesce("component", "text_id"))
    parts = known.groupBy("node", "component").agg(F.sum("weight").alias("part"))
    several = parts.groupBy("node").agg(
        F.sum("part").alias("total"), F.max(F.struct("part", "component")).alias("main"), F.count(F.lit(1)).alias("n")
    )
    several = several.where("n > 1").select("node", "total", "main")
    apart = F.col("component") != F.col("main.component")
    several = known.join(several, "node").withColumn("apart", apart).withColumn("rest", F.expr("total - main.part"))
    several = materialise(several.drop("component", "main"), "several-components")
    return pairs, None if several.isEmpty() else several


def connect_rest(several: DataFrame, start: Callable, limit: int) -> DataFrame:
    """Pairs (a, b) that complete `connect`: each document meets all that stand apart.

    Every document has a row and a column of a grid. It goes to all cells of its
    row, and one that stands apart to all cells of its column as well.
    """
    compared = [c for c in several.columns if c not in ("node", "text_id", "weight", "total", "rest", "apart")]
    n_rows, n_columns = (F.ceil(F.col(c) / limit) for c in ("total", "rest"))
    row, column = F.pmod(F.xxhash64("text_id"), n_rows), F.pmod(F.xxhash64("text_id", F.lit(1)), n_columns)
    cell = lambda i, j: F.xxhash64("node", i, j)
    first = F.lit(0).cast("long")
    cells = F.transform(F.sequence(first, n_columns - 1), lambda j: cell(row, j))
    more = F.transform(F.sequence(first, n_rows - 1), lambda i: cell(i, column))
    cells = F.array_distinct(F.when(F.col("apart"), F.concat(cells, more)).otherwise(cells))
    dealt = several.select(F.explode(cells).alias("group"), "text_id", *compared)
    return materialise(pairs_within(dealt, start), "pairs")


def children(node: Column) -> Column:
    """The child nodes of a document: one selected token, or two for a third of the nodes."""
    first = F.pmod(F.xxhash64(node, F.lit(1)), F.lit(TOKENS))
    second = F.pmod(F.xxhash64(node, F.lit(2)), F.lit(TOKENS))
    child = lambda pick: F.xxhash64(node, pick, F.substring("tokens", (4 * pick + 1).cast("int"), F.lit(4)))
    twice = F.pmod(F.xxhash64(node, F.lit(3)), F.lit(THRESHOLD_PERCENT)) < 100 - THRESHOLD_PERCENT
    return F.when(twice, F.array_distinct(F.array(child(first), child(second)))).otherwise(F.array(child(first)))


@cache
def trees_needed(depth: int) -> int:
    """Trees in which a pair at the threshold keeps a common path with the stated recall.

    The pair's share of common tokens varies around its similarity, and with
    it the odds in all trees at once.
    """
    alike, twice = THRESHOLD_PERCENT / 100, (100 - THRESHOLD_PERCENT) / THRESHOLD_PERCENT
    chances, parted = [], []
    for k in range(math.ceil(HOPEFUL_SHARE * TOKENS), TOKENS + 1):
        chances.append(math.comb(TOKENS, k) * alike**k * (1 - alike) ** (TOKENS - k))
        lost = 0.0
        for _ in range(depth):
            one = 1 - k / TOKENS * (1 - lost)
            lost = (1 - twice) * one + twice * one**2
        parted.append(lost)
    trees = 1
    while np.dot(chances, np.power(parted, trees)) > 1 - RECALL:
        trees += 1
    return trees


def tree_level(sketches: DataFrame, first: int, end: int) -> DataFrame:
    """Rows (node, text_id, weight, n_shingles, sketch) of the nodes below the roots of trees first to end - 1."""
    trees = F.explode(F.sequence(F.lit(first).cast("long"), F.lit(end - 1).cast("long"))).alias("node")
    return branched(sketches.select("text_id", "n_shingles", "sketch", "tokens", trees))


def branched(rows: DataFrame) -> DataFrame:
    """Each document in the child nodes of its node."""
    node = F.explode(children(F.col("node"))).alias("node")
    return rows.select(node, "text_id", F.lit(1).alias("weight"), "n_shingles", "sketch")


def pairs_below(level: DataFrame, sketches: DataFrame) -> tuple[DataFrame, DataFrame | None, int]:
    """Branch until the nodes are small or all connected.

    Gives pairs that connect documents with similar sketches, the documents
    that branched on at a depth for which the first trees are too few, and the
    greatest depth.
    """
    depth, pairs, deep = 1, None, None
    while True:
        found, several = connect(level, _by_sketch, NODE_DOCUMENTS)
        pairs = found if pairs is None else pairs.union(found)
        if several is None:
            return pairs, deep, depth
        if depth == MAX_DEPTH:
            return pairs.union(connect_rest(several, _by_sketch, NODE_DOCUMENTS)), deep, depth
        depth += 1
        if deep is None and trees_needed(depth) > TREES:
            deep = several.select("text_id").distinct()
        onward = several.select("node", "text_id", "n_shingles", "sketch")
        level = branched(onward.join(sketches.select("text_id", "tokens"), "text_id"))


def hopeful_pairs(sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all documents whose sketches allow a link.

    Documents of nodes that stay large go through further trees if so many
    branchings could part a pair in all of the first.
    """
    level, trees, pairs, deep = tree_level(sketches, 0, TREES), TREES, None, None
    while True:
        found, deeper, depth = pairs_below(level, sketches)
        pairs = found if pairs is None else pairs.union(found)
        if trees_needed(depth) <= trees:
            return pairs.distinct()
        deep = deeper if deep is None else deep
        level = tree_level(sketches.join(deep, "text_id", "left_semi"), trees, trees_needed(depth))
        trees = trees_needed(depth)


def near_duplicate_links(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect every component, by links confirmed on whole sets.

    sketches: text_id, n_shingles, tokens and sketch of documents with distinct,
    non-empty sets. Similar sketches give wide clusters, which hold every link.
    The texts of a cluster then meet, and their whole sets decide.
    """
    clusters = component_labels(materialise(hopeful_pairs(sketches), "hopeful-pairs"))
    clusters = clusters.select(F.col("id").alias("text_id"), F.col("component").alias("node"))
    # Always the same join, so that costs grow evenly with the number of texts.
    texts = texts.join(clusters.hint("merge"), "text_id").dropDuplicates(["text_id"])
    texts = materialise(texts.select("node", "text_id", F.length("text").alias("weight"), "text"), "clustered-texts")
    links, several = connect(texts, _by_full_set, CLUSTER_CHARS)
    return links if several is None else links.union(connect_rest(several, _by_full_set, CLUSTER_CHARS))


def marked_rows(docs: DataFrame) -> DataFrame:
    """The rows of mark_near_duplicates, with their text_id."""
    rows = docs.select("doc_id", text_id(docs).alias("text_id"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    schema = "doc_id bigint, text_id bigint, n_shingles bigint, set_digest binary, tokens binary, sketch binary"
    sketches = materialise(map_columns(rows, schema, _sketch), "sketches")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id").alias("first")
    classes = (
        sketches.where("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min(F.struct(place, "n_shingles", "tokens", "sketch")).alias("least"))
        .select("set_digest", "least.*")
        .withColumn("text_id", F.col("first.text_id"))
    )
    classes = materialise(classes, "shingle-classes")
    links = near_duplicate_links(rows.select("text_id", "text"), classes.drop("first", "set_digest"))
    labels = component_labels(links).withColumnRenamed("id", "text_id")
    linked = materialise(classes.select("text_id", "first").join(labels, "text_id"), "linked-classes")
    least = materialise(linked.groupBy("component").agg(F.min("first").alias("least")), "components")
    linked = linked.join(least, "component").select("text_id", "least")
    first = classes.join(linked, "text_id", "left").select("set_digest", F.coalesce("least", "first").alias("first"))
    component = F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id"))
    kept = F.coalesce(F.col("first.text_id") == F.col("text_id"), F.lit(True))
    return sketches.join(first, "set_digest", "left").select(
        "doc_id", "text_id", "n_shingles", component.alias("component_id"), kept.alias("kept")
    )


def mark_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: its number of shingles, its component, and whether it stays.

    A component's id is its smallest doc_id, and that document stays; one
    without a doc_id stays only if the whole component has none. Texts
    without words (NULL, empty or blank) are components of their own. Repeated
    rows of one doc_id are one document if their texts are equal.
    """
    return marked_rows(docs).drop("text_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, one of each component, with all their columns."""
    return marked_to_stay(docs, marked_rows(docs))
