"""Ranked search against a plain score of every document, on made-up texts."""

import collections
import math
import random
import re

from tillroll.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def plain_search(docs, items, k):
    found = [(i, plain_terms(t)) for i, t in docs if i is not None and plain_terms(t)]
    n_docs, n_terms = len(found), sum(len(t) for _, t in found)
    held = collections.Counter(t for _, ts in found for t in set(ts))
    counts = [(i, len(ts), collections.Counter(ts)) for i, ts in found]
    rows = []
    for item, wanted in items.items():
        scored = []
        for doc, n, tf in counts:
            m = 100 - 50 + 50 * n * n_docs // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
            scored.append((-sum(weight(t) * (10**9 * tf[t] // (1000 * tf[t] + 20 * m)) for t in wanted if tf[t]), doc))
        best = sorted(x for x in scored if x[0] < 0)[:k]
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)]
    return rows


def test_search_equals_a_plain_score(spark, monkeypatch):
    random.seed(6)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "naïve", "7", "Straße"]
    text = lambda n: "".join(random.choice(words[: random.choice([5, 65])]) + random.choice([" ", "-", "\n", ". "]) for _ in range(n))
    docs = [(i, text(random.choice([1, 5, 40, 200]))) for i in range(700)]
    docs += [(i + 700, docs[3][1]) for i in range(60)] + [(800, None), (801, ""), (802, "!?"), (803, text(20_000)), (None, "w1"), (5, docs[5][1])]
    items = [(i, text(12)) for i in range(12)] + [(20, "w1 W1 w2"), (21, None), (22, "unheard"), (23, ""), (None, "w3"), (1, "w9 été")]
    wanted = collections.defaultdict(set)
    for item, t in items:
        wanted[item] |= set(plain_terms(t))
    documents = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, score int")
    frame = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, rank int")
    key = lambda row: tuple(-1 if x is None else x for x in row)
    want = sorted(plain_search(docs, wanted, 10), key=key)
    assert sorted(map(tuple, ranked_search.search(documents, frame, 10).collect()), key=key) == want
    # The same in several blocks of items, short lists and small steps.
    for name, value in (("ITEM_BYTES", 300), ("ENTRIES", 500), ("STEP", 1)):
        monkeypatch.setattr(ranked_search, name, value)
    assert sorted(map(tuple, ranked_search.search(documents, frame, 10).collect()), key=key) == want
    for few, some in ((documents.where("doc_id < 0"), frame), (documents, frame.where("item_id < 0"))):
        assert ranked_search.search(few, some).count() == 0


def test_reading_stops_before_the_end_of_the_lists():
    import numpy as np

    docs = np.arange(10_000)
    # Two lists whose first places hold the same documents.
    impact = np.concatenate([10_000 - docs, 10_000 - docs])
    lists = ranked_search.ImpactLists(docs, np.tile(docs, 2), np.repeat([0, 1], 10_000), impact)
    looked_up = []
    plain = lists.look_up
    lists.look_up = lambda terms, docs: looked_up.append(len(docs)) or plain(terms, docs)
    found, scores = lists.best([0, 1], 5, 0, 8)
    assert found.tolist() == [0, 1, 2, 3, 4] and scores[0] == 20_000
    assert sum(looked_up) < 100
