"""Which tokens of two tokenizers cover the same text, per document and corpus-wide.

Tokenizer A is byte-level BPE, tokenizer B a sentencepiece model. Both cut the
same bytes; where tokens of both end at the same byte, the text falls into
groups that can be matched on their own. Such shared cuts are found by divide
and conquer: a common end near the middle splits an interval, both halves are
split in turn, and an interval without a common end is a group.

Neither tokenizer has a token that reaches from a word over the space behind
it, so every text is first cut there, and each worker aligns equal stretches
once. Per block of texts a table of links is written; the corpus-wide counts
meet the texts through these tables, never through single documents.
"""

from __future__ import annotations

import hashlib
import json
import re
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import keep_in_worker, keyed_text, map_columns
from tillroll.llm.bpe_trie import byte_letters
from tillroll.llm.wordwise import in_parts
from tillroll.session import materialise

# Each block of texts has a row per text and a row per id pair that they link. links: the numbers of
# the text's distinct pairs among the block's own; times: how often the text links each.
BLOCK_SCHEMA = """block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string,
    links binary, times binary, n_pairs bigint, number bigint, pair bigint, n_docs bigint"""
RESULT_SCHEMA = """doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint,
    n_best bigint, count_sum bigint, groups_sha256 string"""
GROUPS_SCHEMA = "doc_id bigint, token_groups string"

# The split pattern of the byte-level tokenizer file.
BYTE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE_RUN = re.compile(r"\s |\0")
WORD_END = re.compile(r"(?<=\S)(?= )")
# Aligned stretches held per worker; a full store is emptied, which costs time but never a result.
STORE_SIZE = 200_000
LEARNT_AT_ONCE = 20_000
# Characters of text in a block. Larger blocks repeat fewer links, but take more memory.
BLOCK_CHARS = 2_000_000


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the A tokens and of the B tokens that end together, in order.

    The arguments are the tokens' end offsets over the same bytes. Divide and
    conquer, with all intervals of a level split in one step: an interval
    [left, right) of A tokens is cut at its shared end nearest the middle.
    """
    if not len(a_ends):
        return np.empty((2, 0), np.int64)
    cuts = [(np.array([len(a_ends) - 1]), np.array([len(b_ends) - 1]))]
    left, right = np.array([0]), np.array([len(a_ends) - 1])
    while len(left):
        i, j = nearest_shared(a_ends, b_ends, left, right)
        has = i >= 0
        i, j, left, right = i[has], j[has], left[has], right[has]
        cuts.append((i, j))
        left, right = np.concatenate([left, i + 1]), np.concatenate([i, right])
        left, right = left[left < right], right[left < right]
    a_cuts, b_cuts = map(np.concatenate, zip(*cuts))
    return np.sort(a_cuts), np.sort(b_cuts)


def nearest_shared(a_ends, b_ends, left, right) -> tuple[np.ndarray, np.ndarray]:
    """In each interval, the A token nearest the middle that ends with a B token, and the latter; or -1.

    Looks ever further from the middle, twice as far each time, by bisection among B's ends.
    """
    i, j = np.full((2, len(left)), -1)
    middle, todo, near, far = (left + right) // 2, np.arange(len(left)), 0, 1
    while len(todo):
        away = np.arange(near, far)
        at = middle[todo, None] + np.stack([away, -away], axis=1).ravel()
        inside = (at >= left[todo, None]) & (at < right[todo, None])
        ends = a_ends[np.where(inside, at, 0)]
        to = np.searchsorted(b_ends, ends)
        shared = inside & (b_ends[to] == ends)
        best = shared.argmax(axis=1)[:, None]
        has = np.take_along_axis(shared, best, 1)[:, 0]
        i[todo[has]] = np.take_along_axis(at, best, 1)[has, 0]
        j[todo[has]] = np.take_along_axis(to, best, 1)[has, 0]
        todo = todo[~has & inside.any(axis=1)]
        near, far = far, 2 * far
    return i, j


def stretches(text: str) -> list[str]:
    """The text, which starts with a space, cut between every word's end and the space behind it."""
    if SPACE_RUN.search(text):
        return WORD_END.split(text)
    return text.replace(" ", "\0 ").split("\0")[1:]


class StretchAligner:
    """Both tokenizers, and the aligned groups and links of each stretch seen so far."""

    def __init__(self, a_file: str, b_file: str):
        import sentencepiece
        import tiktoken

        with open(a_file, encoding="utf-8") as f:
            model = json.load(f)["model"]
        letters = byte_letters()
        # Merges are numbered in the order of their ids, so the ids serve as ranks.
        ranks = {bytes(map(letters.get, t)): i for t, i in model["vocab"].items() if letters.keys() >= set(t)}
        self.encode_bytes = tiktoken.Encoding(
            "byte-level", pat_str=BYTE_WORDS, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self.a_length = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_length[list(ranks.values())] = [len(token) for token in ranks]
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=b_file)
        names = self.pieces.id_to_piece(list(range(self.pieces.get_piece_size())))
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        self.b_length = np.array([len(b) for b in self.b_bytes])
        self.lone_space = names.index("▁")
        self.marked_ids = [f"{i}{mark}" for i in range(max(len(self.a_length), len(names))) for mark in ",|;"]
        self.marked_length = np.array([*map(len, self.marked_ids)])
        self.forget()

    def forget(self) -> None:
        """Start with an empty store. Of each stretch it holds, by its number: how many A tokens, B
        tokens, groups and links it has, its groups as text, and its links' id pairs one after the other."""
        self.number: dict[str, int] = {}
        self.sizes = np.empty((0, 4), np.int64)
        self.written: list[str] = []
        self.links = np.empty(0, np.int64)

    def encode_b(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has: none if its tokens do not spell it.

        The model puts a space before each text, but not before an empty one.
        """
        found = self.pieces.encode([text[1:] for text in texts], num_threads=1)
        found = [ids if text != " " else [self.lone_space] for text, ids in zip(texts, found)]
        spell = lambda ids: b"".join(map(self.b_bytes.__getitem__, ids))
        if spell(chain.from_iterable(found)) != "".join(texts).encode():
            found = [ids if spell(ids) == text.encode() else [] for text, ids in zip(texts, found)]
        return np.array([*chain.from_iterable(found)], np.int64), np.array([*map(len, found)], np.int64)

    def encode_a(self, texts: list[str]) -> np.ndarray:
        """Ids of all texts in a row. Texts without white space at their end are encoded as one."""
        apart = [text for text in texts if text[-1].isspace()]
        if not apart:
            return np.array(self.encode_bytes("".join(texts)), np.int64)
        return np.array([*chain.from_iterable(map(self.encode_bytes, texts))], np.int64)

    def learn(self, texts: list[str]) -> None:
        """Align new stretches, laid end to end."""
        b, n_b = self.encode_b(texts)
        spelled = [text if n else "" for text, n in zip(texts, n_b.tolist())]
        a = self.encode_a([text for text in spelled if text])
        a_ends, b_ends = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        a_cuts, b_cuts = shared_cuts(a_ends, b_ends)
        # Each stretch of bytes without any token's end inside is the overlap of one A and one B token.
        ends = np.union1d(a_ends, b_ends)
        links = a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]
        text_ends = np.concatenate([[0], b_ends])[np.cumsum(n_b)]
        per_text = lambda ends: np.diff(np.searchsorted(ends, text_ends, side="right"), prepend=0)
        n_a, n_groups, n_links = per_text(a_ends), per_text(a_ends[a_cuts]), per_text(ends)
        self.number.update(zip(texts, range(len(self.number), len(self.number) + len(texts))))
        self.sizes = np.concatenate([self.sizes, np.stack([n_a, n_b, n_groups, n_links], axis=1)])
        self.written += self.write_groups(a, b, a_cuts, b_cuts, n_a + n_b)
        self.links = np.concatenate([self.links, links])

    def write_groups(self, a, b, a_cuts, b_cuts, n_tokens) -> list[str]:
        """Each stretch's groups as text; n_tokens: how many tokens of A and B it has."""
        a_last, b_last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_last[a_cuts], b_last[b_cuts] = 1, 2  # followed by a bar, by a semicolon
        # Groups in order, A's tokens before B's.
        place = np.concatenate([2 * (np.cumsum(a_last) - a_last), np.cumsum(b_last) - b_last + 1])
        ids, last = np.concatenate([a, b]), np.concatenate([a_last, b_last])
        marked = (3 * ids + last)[np.argsort(place, kind="stable")]
        text = "".join(map(self.marked_ids.__getitem__, marked.tolist()))
        ends = np.concatenate([[0], np.cumsum(self.marked_length[marked])])[np.cumsum(n_tokens)].tolist()
        return [text[start : end - 1] if start < end else "" for start, end in zip([0, *ends], ends)]

    def cut_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts' stretches, one text after the other, and how many each text has.

        A text with a stretch that the tokens do not spell has none.
        """
        cut = [stretches(" " + text) if text else [] for text in texts]
        if len(self.number) > STORE_SIZE:
            self.forget()
        new = list(set(chain.from_iterable(cut)) - self.number.keys())
        for start in range(0, len(new), LEARNT_AT_ONCE):
            self.learn(new[start : start + LEARNT_AT_ONCE])
        words = np.fromiter(map(self.number.__getitem__, chain.from_iterable(cut)), np.int64)
        n_words = np.fromiter(map(len, cut), np.int64)
        void = self.sizes[words, 0] == 0
        if void.any():
            whole = sums(void, n_words) == 0
            words, n_words = words[np.repeat(whole, n_words)], n_words * whole
        return words, n_words

    def groups(self, texts: list[str]) -> list[str]:
        """Every text's groups, as `a1,a2|b1;a3|b2,b3`."""
        words, n_words = self.cut_texts(texts)
        written = [self.written[word] for word in words.tolist()]
        return [";".join(written[end - n : end]) for end, n in zip(np.cumsum(n_words).tolist(), n_words.tolist())]


def aligner(a_file: str, b_file: str) -> StretchAligner:
    """This worker's aligner, with all that it has seen in earlier tasks."""
    return keep_in_worker(("aligner", a_file, b_file), partial(StretchAligner, a_file, b_file))


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of the given sizes, empty runs included."""
    running = np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(sizes, dtype=np.int64)
    return running[ends] - running[ends - sizes]


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1 ... of every run, one run after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


def byte_runs(numbers: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive runs of the given sizes as one binary value each, in the fewest bytes that fit all."""
    data = numbers.astype(np.min_scalar_type(numbers.max(initial=0)))
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32) * data.itemsize
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def read_runs(values: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of byte_runs, one run after the other."""
    data = b"".join(values.to_pylist())
    return np.frombuffer(data, f"u{len(data) // max(sizes.sum(), 1) or 1}")


def block_of(known: StretchAligner, doc_ids: pa.Array, texts: list[str]) -> pa.Table:
    """The rows of a block of texts."""
    words, n_words = known.cut_texts(texts)
    n_a, n_b, n_groups = (sums(known.sizes[words, k], n_words) for k in range(3))
    written = [known.written[word] for word in words.tolist()]
    digests = [
        hashlib.sha256(";".join(written[end - n : end]).encode()).hexdigest() if n else ""
        for end, n in zip(np.cumsum(n_words).tolist(), n_words.tolist())
    ]
    n_links = known.sizes[:, 3]
    first = np.cumsum(n_links) - n_links
    pair, links = np.unique(known.links[runs(first[words], n_links[words])], return_inverse=True)
    text = np.repeat(np.arange(len(texts)), sums(n_links[words], n_words))
    found, times = np.unique(text * len(pair) + links, return_counts=True)
    text, links = np.divmod(found, max(len(pair), 1))
    n_pairs = np.bincount(text, minlength=len(texts))
    of_texts = dict(doc_id=doc_ids, n_a=n_a, n_b=n_b, n_groups=n_groups, groups_sha256=digests)
    of_texts |= dict(links=byte_runs(links, n_pairs), times=byte_runs(times, n_pairs), n_pairs=n_pairs)
    of_pairs = dict(number=np.arange(len(pair)), pair=pair, n_docs=np.bincount(links, minlength=len(pair)))
    return pa.concat_tables([pa.table(of_texts), pa.table(of_pairs)], promote_options="default")


def _start_blocks(a_file: str, b_file: str):
    known, numbers = aligner(a_file, b_file), count(TaskContext.get().partitionId() << 32)

    def work(doc_id, text):
        blocks, done = [], 0
        for part in in_parts((t.as_py() for t in text), BLOCK_CHARS):
            rows = block_of(known, doc_id[done : done + len(part)], part)
            done += len(part)
            blocks.append(rows.append_column("block", pa.repeat(next(numbers), len(rows))))
        rows = pa.concat_tables(blocks).combine_chunks()
        return {name: rows[name].combine_chunks() for name in rows.column_names}

    return work


def _start_groups(a_file: str, b_file: str):
    known = aligner(a_file, b_file)

    def work(doc_id, text):
        parts = in_parts(text.to_pylist(), BLOCK_CHARS)
        return {"doc_id": doc_id, "token_groups": [*chain.from_iterable(map(known.groups, parts))]}

    return work


def aligned_groups(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Every text's aligned groups as text: `a1,a2|b1;a3|b2,b3`, token ids of A and of B."""
    return map_columns(keyed_text(docs), GROUPS_SCHEMA, partial(_start_groups, a_file, b_file))


def link_counts(blocks: DataFrame) -> DataFrame:
    """For each linked id pair, the number of texts that link it, and whether it is A's best.

    Columns: pair (A's id in the upper 32 bits, B's in the lower), n, is_best
    (no other pair of this A id is linked in more texts).
    """
    counts = blocks.where("pair is not null").groupBy("pair").agg(F.sum("n_docs").alias("n"))
    same_a = Window.partitionBy(F.shiftright("pair", 32))  # at most B's vocabulary
    return counts.withColumn("is_best", F.col("n") == F.max("n").over(same_a))


def _sum_links(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Each text's sums over its links, from the corpus-wide counts of its block's pairs."""
    n_pairs = texts["n_pairs"].to_numpy()
    links, times = read_runs(texts["links"], n_pairs), read_runs(texts["times"], n_pairs)
    n, best = np.zeros((2, len(pairs)), np.int64)
    n[pairs["number"]], best[pairs["number"]] = pairs["n"], pairs["is_best"]
    out = texts.select(["doc_id", "n_a", "n_b", "n_groups"])
    for name, value in (("n_links", times), ("n_best", times * best[links]), ("count_sum", times * n[links])):
        out = out.append_column(name, pa.array(sums(value, n_pairs)))
    return out.append_column("groups_sha256", texts["groups_sha256"])


def align_documents(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Tokens, groups and links of every text, weighed by the corpus-wide counts of their id pairs.

    a_file: a byte-level BPE file of the tokenizers library; b_file: a
    sentencepiece model with byte fallback. Special tokens' strings are plain
    text. A link is a token of A and a token of B that share bytes. Per row of
    docs: n_a and n_b tokens, n_groups, n_links, n_best (links whose id pair no
    other pair of the A id beats), count_sum (over all links, in how many texts
    the pair is linked), and a digest of the groups.

    NULL and empty texts, and texts that the tokens do not spell (such as those
    that hold the piece model's own space mark), have no tokens: all zeros and an
    empty digest. Repeated rows give repeated results and count as texts of
    their own; other columns of docs are ignored.
    """
    start = partial(_start_blocks, a_file, b_file)
    blocks = materialise(map_columns(keyed_text(docs), BLOCK_SCHEMA, start), "aligned-blocks")
    texts = blocks.where("pair is null").drop("number", "pair", "n_docs")
    pairs = blocks.where("pair is not null").select(F.col("block").alias("of_block"), "number", "pair")
    pairs = pairs.join(link_counts(blocks), "pair")
    return texts.groupBy("block").cogroup(pairs.groupBy("of_block")).applyInArrow(_sum_links, RESULT_SCHEMA)
