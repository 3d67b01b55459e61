"""Pack token sequences into as few training sequences as possible.

Texts longer than a sequence are cut into full pieces. Every other piece is an
item with three demands: tokens, one document, and attention cost (the square
of its length, since tokens attend within their own document). Items go,
largest first, to the open sequence in which they leave the smallest weighted
norm of free capacity, among those where all three capacities suffice.
"""

from __future__ import annotations

import zlib
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import keep_in_worker, keyed_text, map_columns
from tillroll.llm.wordwise import WordwiseEncoder, in_parts
from tillroll.session import materialise

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLACE_SCHEMA = PIECE_SCHEMA + ", sequence_id bigint, offset bigint"
# Pieces packed together in one task. More would save at most a sequence or two in thousands.
PIECES_PER_GROUP = 10_000


def _start(tokenizer_file: str, max_tokens: int, end_id: int):
    encoder = keep_in_worker(("packing", tokenizer_file), partial(WordwiseEncoder, tokenizer_file))
    end = np.array([end_id], dtype="<u4").tobytes()

    def work(doc_ids, texts):
        rows = []
        doc_id = iter(doc_ids.to_pylist())
        for part in in_parts(texts.to_pylist()):
            for ids in encoder.encode(part):
                ids, doc = ids + end, next(doc_id)
                for k, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    piece = ids[at : at + 4 * max_tokens]
                    rows.append((doc, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
        return dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), zip(*rows)))

    return work


def token_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Each document's ids and a closing end_id, cut into pieces of at most max_tokens."""
    start = partial(_start, tokenizer_file, max_tokens, end_id)
    return map_columns(keyed_text(docs), PIECE_SCHEMA, start)


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Bin number of each item. capacity: tokens, documents and attention cost of one bin."""
    bins = np.empty(len(lengths), dtype=np.int64)
    free = np.empty((len(lengths), 3))
    names = np.empty(len(lengths), dtype=np.int64)
    n_open = n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    smallest = lengths.min(initial=capacity[0])
    for item in order:
        demand = np.array([lengths[item], 1.0, float(lengths[item]) ** 2])
        left = free[:n_open] - demand
        norm = ((left / capacity) ** 2 @ weights) + np.where((left < 0).any(axis=1), np.inf, 0.0)
        best = int(norm.argmin()) if n_open else -1
        if best < 0 or np.isinf(norm[best]):
            best = n_open
            free[best], names[best] = capacity - demand, n_bins
            n_open, n_bins = n_open + 1, n_bins + 1
        else:
            free[best] = left[best]
        bins[item] = names[best]
        if free[best][0] < smallest or free[best][1] < 1 or free[best][2] < smallest**2:
            n_open -= 1
            free[best], names[best] = free[n_open], names[n_open]
    return bins


def _pack_group(group: int, pieces: pd.DataFrame, capacity: tuple, weights: tuple) -> pd.DataFrame:
    pieces = pieces.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
    bins = best_fit(pieces["length"].to_numpy(), np.array(capacity, float), np.array(weights, float))
    pieces["sequence_id"] = (group << 32) + bins
    pieces["offset"] = pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"]
    return pieces.drop(columns="pack_group")


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = 2048,
    max_documents: int | None = None,
    max_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
) -> DataFrame:
    """Give every piece a sequence_id and its offset there, without gaps from 0.

    The limits on documents and attention cost default to the largest values
    that a sequence of max_tokens can reach. A limit too small for a piece on
    its own is an error. Pieces are dealt to groups of about 10,000 by a hash,
    so that packing spreads over tasks. No pieces give no rows.
    """
    capacity = (max_tokens, max_documents or max_tokens, max_attention or max_tokens**2)
    sizes = pieces.agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("longest")).first()
    longest = sizes["longest"] or 0
    if longest > capacity[0] or longest**2 > capacity[2]:
        raise ValueError(f"a piece of {longest} tokens exceeds the capacity of an empty sequence")
    groups = sizes["n"] // PIECES_PER_GROUP + 1
    dealt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("pack_group")

    def pack(key, group):
        return _pack_group(int(key[0]), group, capacity, weights)

    return pieces.select("*", dealt).groupBy("pack_group").applyInPandas(pack, PLACE_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048) -> DataFrame:
    """Tokenize, cut and pack whole documents; a NULL or empty text is its end id alone.

    Returns one row per piece. Documents with the same doc_id are packed as
    documents of their own.
    """
    pieces = materialise(token_pieces(docs, tokenizer_file, max_tokens), "token-pieces")
    return pack_pieces(pieces, max_tokens)
