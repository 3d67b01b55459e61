"""The prefix trie and the source mix against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tillroll.llm.prefix_trie import build_prefix_trie, whole_conversations
from tillroll.llm.source_mix import mix_sources, take_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CONVERSATIONS = "conv_id long, turns array<struct<role: string, text: string>>, depth int, path string"


def trie_by_hand(conversations: list[tuple[int, list[tuple[str, str]]]]) -> set[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
            if d:
                children[turns[: d - 1]].add(turns[:d])
        ends[turns].append(conv_id)
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(WORD.findall(n[-1][1])) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        out.add((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]),
            sum(not children[n] for n in below), saved, digest,
        ))
    return out


def made_up_conversations() -> list[tuple]:
    """Made-up chats: random ones over few turns, a hot group of equal ones, deep chains, odd rows."""
    rng = random.Random(4)
    turns = [("user", "a b"), ("user", "a  b"), ("assistant", "one two three"), ("user", ""), ("", "user")]
    found = [(i, [rng.choice(turns) for _ in range(rng.randint(0, 5))]) for i in range(300)]
    found += [(i, [("user", "hello there"), ("assistant", "yes")]) for i in range(1000, 1400)]
    found += [(i, [("user", str(d % 7)) for d in range(70 + i % 3)]) for i in range(2000, 2060)]
    return found + [(-3, None), (3000, [(None, None), ("user", None)])]


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_trie_equals_plain_python(spark, shards):
    rows = made_up_conversations()
    table = spark.createDataFrame([(*r, 1, "x") for r in rows] + [(None, [("user", "a")], 1, "x")], CONVERSATIONS)
    found = build_prefix_trie(table, shards).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == trie_by_hand(rows)
    assert build_prefix_trie(table.limit(0), shards).count() == 0


def test_turns_are_ordered_with_null_first(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, None), (1, 0, "user", "b"), (1, 0, "assistant", "b")]
    rows.append((None, 0, "user", "x"))
    found = whole_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in found.collect()] == [
        (1, [("", ""), ("assistant", "b"), ("user", "b"), ("user", "c")])
    ]


def targets_by_hand(sizes: dict, weights=(5, 2, 1), most=3.0) -> dict:
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target = {}
    while len(target) < len(names):
        left = sum(sizes.values()) - sum(target.values())
        share = {s: weight[s] for s in names if s not in target}
        share = {s: left * w / sum(share.values()) for s, w in share.items()}
        above = {s: most * sizes[s] for s in share if share[s] > most * sizes[s]}
        target |= above or share
    return target


def made_up_sources(spark):
    rng = random.Random(6)
    sources = [""] + 9 * ["a", "b", "é", "Z", None, "empty", "hot"]  # "" is too small for its weight
    rows = [(i, " ".join("w" * 3 for _ in range(rng.randint(0, 40))), rng.choice(sources)) for i in range(900)]
    rows = [(i, None if source == "empty" else text, source) for i, text, source in rows]
    rows += [(i, "one two\n three ", "hot") for i in range(1000, 1600)] + [(7000, "w " * 900, "a")]
    schema = "doc_id long, text string, source string, size int, target double"
    return spark.createDataFrame([(*r, 1, 2.0) for r in rows], schema)


def test_mix_reaches_targets_in_whole_and_cut_copies(spark):
    docs = made_up_sources(spark).repartition(5)
    found = mix_sources(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in found:
        assert r.size == len(WORD.findall(texts[r.doc_id])) and 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    target = targets_by_hand(sizes)
    assert len(found) == len(texts)
    assert any(t == 3 * sizes[s] > 0 for s, t in target.items())  # a source is clamped
    assert all(r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source]) for r in found)
    assert all(abs(taken[s] - target[s]) < 1 for s in target)
    assert set(mix_sources(docs.repartition(2)).collect()) == set(found)


def test_mixed_texts_hold_the_taken_words(spark):
    docs = made_up_sources(spark)
    mixed = mix_sources(docs)
    words = defaultdict(int)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in take_texts(docs, mixed).collect():
        assert texts[r.doc_id].startswith(r.text)
        words[r.doc_id] += len(WORD.findall(r.text))
    assert words == {r.doc_id: r.taken for r in mixed.collect() if r.taken}


def test_mix_of_odd_and_of_no_documents(odd_docs, no_docs):
    assert mix_sources(odd_docs).count() == odd_docs.count()
    assert mix_sources(no_docs).count() == 0
