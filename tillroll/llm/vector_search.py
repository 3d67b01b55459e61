"""Nearest neighbours by inner product, with candidates abandoned dimension by dimension.

An extra component gives all vectors one norm, so that the largest inner
product becomes the smallest distance. Vectors are rotated at random and dealt
to lists around centres. Within the lists that a query probes, distances are
summed over one block of rotated dimensions after another, for all pairs at
once while many are left. After each block a hypothesis test drops the
candidates whose partial distance shows that their full distance is beyond the
query's limit. What is left is scored exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import map_columns
from tillroll.session import materialise

FOUND_SCHEMA = "query_id bigint, vec_id bigint, score double"
# The index is fitted on at most this many vectors; every vector is then dealt to its list.
SAMPLE_ROWS = 40_000
ROWS_PER_LIST_SAMPLED = 40
# Candidates and queries that meet in one call; larger lists are split.
BLOCK_ROWS = 1024
# Share of a block's pairs below which distances are summed pair by pair.
FEW_PAIRS = 0.02


@dataclass
class ListIndex:
    """Centres of the lists, the rotation, and how many lists a query probes."""

    rotation: np.ndarray
    centres: np.ndarray
    max_norm: float
    probes: int

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Add the component that gives every vector the norm max_norm, and rotate."""
        rest = self.max_norm**2 - (vectors**2).sum(axis=1)
        return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0))]) @ self.rotation

    def lift_queries(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors, np.zeros(len(vectors))]) @ self.rotation

    def far(self, lifted: np.ndarray) -> np.ndarray:
        """Squared distances to the centres, less a constant for each vector."""
        return (self.centres**2).sum(axis=1) - 2 * lifted @ self.centres.T


def fit_index(sample: np.ndarray, lists: int, max_norm: float, k: int, recall: float) -> ListIndex:
    """k-means centres on the sample, and the probes that reach `recall` within it."""
    rng = np.random.default_rng(0)
    dims = sample.shape[1] + 1
    rotation = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
    index = ListIndex(rotation, np.zeros((0, dims)), max_norm, lists)
    lifted = index.lift(sample)
    index.centres = lifted[rng.permutation(len(lifted))[:lists]]
    for _ in range(10):
        nearest = index.far(lifted).argmin(axis=1)
        counts = np.bincount(nearest, minlength=lists)
        sums = np.zeros((lists, dims))
        np.add.at(sums, nearest, lifted)
        index.centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], index.centres)
    nearest = index.far(lifted).argmin(axis=1)
    trial = rng.permutation(len(sample))[:300]
    products = sample[trial] @ sample.T
    products[np.arange(len(trial)), trial] = -np.inf
    best = np.argsort(-products, axis=1)[:, : min(k, len(sample) - 1)]
    order = np.argsort(index.far(index.lift_queries(sample[trial])), axis=1)
    rank = np.argsort(order, axis=1)
    if best.size:
        needed = np.sort(np.take_along_axis(rank, nearest[best], axis=1), axis=None)
        index.probes = int(needed[int(recall * (needed.size - 1))]) + 1
    return index


def _deal(index: ListIndex, sizes: dict[int, int] | None, k: int):
    """Lists of candidates (sizes is None), or the lists that queries probe."""

    def work(vec_id, embedding):
        vectors = np.array(embedding.to_pylist(), dtype=float)
        if sizes is None:
            return {"list": index.far(index.lift(vectors)).argmin(axis=1), "vec_id": vec_id, "embedding": embedding}
        order = np.argsort(index.far(index.lift_queries(vectors)), axis=1)
        held = np.cumsum(np.vectorize(lambda j: sizes.get(j, 0))(order), axis=1)
        # Probe further while the lists hold too few rows for k neighbours and the query itself.
        take = np.maximum(index.probes, (held <= k).sum(axis=1) + 1)
        rows = [(int(j), i) for i, n in enumerate(take) for j in order[i, :n]]
        at = [i for _, i in rows]
        return {"list": [j for j, _ in rows], "vec_id": vec_id.take(at), "embedding": embedding.take(at)}

    return lambda: work


def scan_block(
    index: ListIndex, k: int, block: int, doubt: float, queries: pd.DataFrame, rows: pd.DataFrame
) -> pd.DataFrame:
    """Each query's k best rows of this block of a list, ties to the smaller vec_id."""
    ids, query_ids = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    x, q = np.stack(rows["embedding"]).astype(float), np.stack(queries["embedding"]).astype(float)
    rotated, wanted = index.lift(x), index.lift_queries(q)
    dims = rotated.shape[1]
    part = np.zeros((len(q), len(x)))

    def add(seen: int) -> None:
        """Add the next dimensions to the partial distances of all pairs at once."""
        old, new = wanted[:, seen : seen + block], rotated[:, seen : seen + block]
        part[...] += (old**2).sum(axis=1)[:, None] + (new**2).sum(axis=1)
        part[...] -= 2 * old @ new.T

    add(0)
    part[query_ids[:, None] == ids] = np.inf
    # The k rows that lead after the first block bound the distance of the k-th neighbour.
    lead = np.argpartition(part, min(k, len(ids)) - 1, axis=1)[:, : min(k, len(ids))]
    limit = ((rotated[lead] - wanted[:, None]) ** 2).sum(axis=2).max(axis=1)
    slack = 1e-9 * (1 + index.max_norm**2)

    def largest(limits, seen):
        """The largest partial distance with which a pair may still be within its limit."""
        doubted = limits * (seen / dims) * (1 + doubt / np.sqrt(seen)) ** 2 if seen < dims else limits
        return doubted + slack

    seen = min(block, dims)
    alive = part <= largest(limit, seen)[:, None]
    np.put_along_axis(alive, lead, True, axis=1)
    alive &= np.isfinite(part)
    # While many pairs are left, one matrix product costs less than picking them out.
    while seen < dims and alive.mean() > FEW_PAIRS:
        add(seen)
        seen = min(seen + block, dims)
        alive &= part <= largest(limit, seen)[:, None]
    if seen == dims and len(ids) > k:
        # All distances are known: only the k smallest, and those that equal them, are scored.
        part[~alive] = np.inf
        limit = np.minimum(limit, np.partition(part, k - 1, axis=1)[:, k - 1])
        alive &= part <= largest(limit, dims)[:, None]
    at_query, at_row = np.nonzero(alive)
    distance = part[at_query, at_row]
    while seen < dims:
        here = slice(seen, seen + block)
        distance += ((rotated[at_row, here] - wanted[at_query, here]) ** 2).sum(axis=1)
        seen = min(seen + block, dims)
        keep = distance <= largest(limit[at_query], seen)
        at_query, at_row, distance = at_query[keep], at_row[keep], distance[keep]
    score = (x[at_row] * q[at_query]).sum(axis=1)
    order = np.lexsort((ids[at_row], -score, at_query))
    at_query, at_row, score = at_query[order], at_row[order], score[order]
    place = np.arange(len(order)) - np.searchsorted(at_query, at_query)
    best = place < k
    return pd.DataFrame(
        {"query_id": query_ids[at_query[best]], "vec_id": ids[at_row[best]], "score": score[best]}
    )


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors that are not NULL or zero and hold finite numbers only, as doubles."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(finite & F.exists(value, lambda x: x != 0)).select(
        "vec_id", value.cast("array<double>").alias("embedding")
    )


def nearest_neighbours(
    vectors: DataFrame,
    query_step: int = 20,
    k: int = 20,
    recall: float = 0.97,
    dims_per_block: int = 16,
    doubt: float = 2.5,
) -> DataFrame:
    """The k rows of largest inner product for each row whose vec_id divides by query_step.

    Vectors that are NULL, zero, or hold NULL or non-finite components take no
    part, nor do vectors of another length than the commonest. `recall` is the
    share of true neighbours that the probed lists hold in the sample; `doubt`
    is the width of the test, in units of its error. Repeated rows of one
    vec_id are candidates each; a query is never its own neighbour.
    """
    usable = usable_vectors(vectors)
    lengths = usable.groupBy(F.size("embedding").alias("dims")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)).alias("norm2"),
    )
    common = lengths.orderBy(F.desc("n"), "dims").first()
    if common is None:
        return usable.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("embedding") == common["dims"])
    lists = int(max(1, min(common["n"] ** 0.5 / 2, SAMPLE_ROWS / ROWS_PER_LIST_SAMPLED)))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(lists * ROWS_PER_LIST_SAMPLED)
    sample = np.array([row["embedding"] for row in sample.select("embedding").collect()])
    index = fit_index(sample, lists, common["norm2"] ** 0.5, k, recall)

    dealt_schema = "list int, vec_id bigint, embedding array<double>"
    dealt = materialise(map_columns(usable, dealt_schema, _deal(index, None, k)), "vector-lists")
    sizes = {r["list"]: r["count"] for r in dealt.groupBy("list").count().collect()}
    asked = usable.where(F.pmod("vec_id", F.lit(query_step)) == 0)
    asked = materialise(map_columns(asked, dealt_schema, _deal(index, sizes, k)), "vector-probes")
    asked_sizes = {r["list"]: r["count"] for r in asked.groupBy("list").count().collect()}

    def in_blocks(df: DataFrame, own: dict[int, int], own_name: str, other: dict[int, int], other_name: str):
        """Deal a list's rows to blocks by hash, and copy each to every block of the other side."""
        spark = df.sparkSession
        blocks = [(j, -(-own.get(j, 0) // BLOCK_ROWS), -(-other.get(j, 0) // BLOCK_ROWS)) for j in range(lists)]
        blocks = spark.createDataFrame(blocks, "list int, own long, other long")
        return df.join(F.broadcast(blocks), "list").where("other > 0").select(
            "list", "vec_id", "embedding",
            F.pmod(F.xxhash64("vec_id"), F.col("own")).alias(own_name),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("other") - 1)).alias(other_name),
        )

    cell = ["list", "row_block", "query_block"]
    left = in_blocks(asked, asked_sizes, "query_block", sizes, "row_block").groupBy(cell)
    right = in_blocks(dealt, sizes, "row_block", asked_sizes, "query_block").groupBy(cell)

    def scan(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return scan_block(index, k, dims_per_block, doubt, queries, rows)

    found = left.cogroup(right).applyInPandas(scan, FOUND_SCHEMA)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
