"""The prefix trie against a plain count over all prefixes, on made-up turns."""

import collections
import hashlib
import random

import pytest

from tillroll.llm.conversation_trie import prefix_trie

COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def plain_trie(conversations):
    members = collections.defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    inner = {node[:-1] for node in members if node}
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if n not in inner]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in convs if conversations[c] == node)
        parent = min(members[node[:-1]]) if node else None
        rows.append((convs[0], len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_trie_equals_a_plain_count(spark, coalesce):
    random.seed(4)
    conversations = {c: tuple((random.choice("ua"), random.choice(["é", "no", ""])) for _ in range(random.choice([1, 2, 3, 6]))) for c in range(150)}
    # Many copies of one conversation, some of them longer, a very long one, and one without turns.
    conversations |= {c: conversations[0] * 3 for c in range(150, 260)} | {c: conversations[0] * 4 for c in range(260, 270)}
    conversations |= {270: tuple(("u", "x" * (i % 7)) for i in range(120)), 271: ()}
    rows = [(c, i or None, role if role != "a" else None, text or None, 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    plain = {c: tuple((r if r != "a" else "", t) for r, t in turns) for c, turns in conversations.items()}
    random.shuffle(rows)
    rows.append((None, 1, "u", "lost", 0))
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        got = [tuple(r) for r in prefix_trie(frame, ids).select(*COLUMNS).collect()]
        assert prefix_trie(frame.where("conv_id < 0")).count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    key = lambda row: tuple(-1 if x is None else x for x in row)
    assert sorted(got, key=key) == sorted(plain_trie(plain), key=key)


def test_repeated_turns_count_as_turns(spark):
    frame = spark.createDataFrame([(1, 1, "u", "hi"), (1, 1, "u", "hi"), (2, 1, "u", "hi")], "conv_id long, turn int, role string, text string")
    got = {(r.depth, r.n_convs, r.saved_tokens) for r in prefix_trie(frame).collect()}
    assert got == {(0, 2, 2), (1, 2, 2), (2, 1, 0)}
