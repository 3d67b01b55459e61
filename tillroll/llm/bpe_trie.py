"""Byte-level BPE over a trie of distinct words, and its exact inverse.

The last token of a prefix's encoding follows from shorter prefixes: it is
the one vocabulary token t that ends the prefix and may stand after the last
token of what comes before t. So a depth-first walk over a trie of the
distinct words finds the encoding of every shared prefix once, and each
word's ids are read by stepping back from its node.
"""

from __future__ import annotations

import hashlib
import json
from functools import partial
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from tillroll.llm.batches import keep_in_worker, keyed_text, map_columns
from tillroll.llm.wordwise import BYTE_WORDS, WordwiseEncoder, in_parts

ROUND_TRIP_SCHEMA = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
END = -1


def byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte, back to the byte.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the letters from U+0100 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TrieBpe:
    """Merge table of a byte-level BPE file, with encoding by trie and decoding by table."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        vocab = spec["model"]["vocab"]
        self.ids = {as_bytes(token): i for token, i in vocab.items() if all(c in letters for c in token)}
        self.merged = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = map(as_bytes, pair if isinstance(pair, list) else pair.split(" "))
            self.merged[left, right] = rank
        self.longest = max(map(len, self.ids))
        self.endings = {t[-k:] for t in self.ids for k in range(1, len(t) + 1)}
        self.text_of = {i: token for token, i in self.ids.items()}
        self.text_of |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        self.may_follow: dict[tuple[bytes, bytes], bool] = {}

    def merge(self, word: bytes) -> list[bytes]:
        """Plain BPE: join the pair of lowest rank, leftmost first, until none is left."""
        parts = [word[i : i + 1] for i in range(len(word))]
        none = len(self.merged)
        while len(parts) > 1:
            ranks = [self.merged.get(pair, none) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == none:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def fits(self, before: bytes, token: bytes) -> bool:
        """Whether BPE of the two tokens' text gives just these two tokens."""
        known = self.may_follow.get((before, token))
        if known is None:
            known = self.merge(before + token) == ([before, token] if before else [token])
            self.may_follow[before, token] = known
        return known

    def encode_stretches(self, stretches: list[str]) -> list[bytes]:
        """Ids of stretches of several words, each distinct word encoded once."""
        split = [BYTE_WORDS.findall(stretch) for stretch in stretches]
        words = list(set(chain.from_iterable(split)))
        ids = dict(zip(words, self.encode_words(words)))
        return [b"".join(map(ids.__getitem__, parts)) for parts in split]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each distinct word."""
        root: dict = {}
        for k, word in enumerate(words):
            node = root
            for byte in word.encode():
                node = node.setdefault(byte, {})
            node[END] = k
        out = [b""] * len(words)
        # last[d]: last token of the encoding of the first d bytes on the path to this node.
        path, last = bytearray(), [b""]
        todo = [(0, None, root)]
        while todo:
            depth, byte, node = todo.pop()
            if byte is not None:
                del path[depth - 1 :], last[depth:]
                path.append(byte)
                last.append(self._last_token(bytes(path[-self.longest :]), last))
            for step, child in node.items():
                if step == END:
                    out[child] = self._ids(last)
                else:
                    todo.append((depth + 1, step, child))
        return out

    def _last_token(self, tail: bytes, last: list[bytes]) -> bytes:
        """The one token that ends the path and fits behind the encoding before it."""
        depth = len(last)
        for size in range(1, len(tail) + 1):
            token = tail[-size:]
            if token not in self.endings:
                break
            if token in self.ids and self.fits(last[depth - size], token):
                return token
        raise ValueError(f"no token ends {tail!r}")

    def _ids(self, last: list[bytes]) -> bytes:
        tokens, depth = [], len(last) - 1
        while depth:
            tokens.append(self.ids[last[depth]])
            depth -= len(last[depth])
        return np.array(tokens[::-1], dtype="<u4").tobytes()

    def decode(self, ids: bytes) -> str:
        tokens = np.frombuffer(ids, dtype="<u4").tolist()
        return b"".join(map(self.text_of.__getitem__, tokens)).decode("utf-8", "replace")


def _coders(path: str) -> tuple[TrieBpe, WordwiseEncoder]:
    bpe = TrieBpe(path)
    return bpe, WordwiseEncoder(path, bpe.encode_stretches)


def _start(path: str):
    bpe, encoder = keep_in_worker(("round-trip", path), partial(_coders, path))

    def work(doc_id, text):
        n, ids_sha, text_sha = [], [], []
        for part in in_parts(text.to_pylist()):
            for ids in encoder.encode(part):
                n.append(len(ids) // 4)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                text_sha.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
        return {"doc_id": doc_id, "n_tokens": n, "ids_sha256": ids_sha, "decoded_sha256": text_sha}

    return work


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every text, decode it again, and return both digests per document.

    A NULL or empty text has no tokens. Repeated rows give repeated results;
    other columns of `docs` are ignored. No shuffle: each task works on its
    own rows and holds one trie of the batch's new words.
    """
    return map_columns(keyed_text(docs), ROUND_TRIP_SCHEMA, partial(_start, tokenizer_file))
