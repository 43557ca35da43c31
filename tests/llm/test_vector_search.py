"""Nearest vectors against all pairs, on made-up vectors."""

import numpy as np
import pytest

from tillroll.llm import vector_search

SCHEMA = "vec_id long, embedding array<double>, score int"


def all_pairs(rows, queries, k):
    """Nearest rows of equal length for each query, by cosine and then id."""
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    found = {}
    for q in queries & unit.keys():
        near = sorted((-round(float(unit[q] @ v), 9), i) for i, v in unit.items() if i != q and len(v) == len(unit[q]))
        found[q] = [i for _, i in near[:k]]
    return found


def hits(frame, k=5):
    found = {}
    for r in sorted(vector_search.nearest(frame, frame.where("vec_id % 5 = 0"), k).collect(), key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(found.setdefault(r.query_id, [])) + 1
        found[r.query_id].append(r.vec_id)
    return found


def test_small_tables_are_searched_whole(spark):
    random = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(random.normal(size=(60, 8)))]
    # Twelve copies of one vector, a repeated row, and vectors that take no part.
    rows += [(i, rows[0][1]) for i in range(60, 72)] + rows[7:8]
    rows += [(75, None), (80, []), (85, [0.0] * 8), (90, [float("nan")] * 8), (95, [1.0, None]), (None, [1.0] * 8), (100, [1.0]), (101, [-2.0])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    want = all_pairs([r for r in rows if r[0] is not None], set(range(0, 105, 5)), 5)
    assert hits(frame) == want and want[100] == [101]
    assert hits(frame.where("vec_id < 0")) == {}


@pytest.mark.parametrize("grouped", [True, False])
def test_most_neighbours_are_found(spark, monkeypatch, grouped):
    for name, value in (("CELL", 8), ("FIRST_WALK", 32), ("BLOCK_BYTES", 16_000), ("SAMPLE_BYTES", 100_000)):
        monkeypatch.setattr(vector_search, name, value)
    random = np.random.default_rng(3)
    x = random.normal(size=(3000, 24))
    if grouped:
        # A third of all vectors lie in one group.
        group = np.where(np.arange(3000) % 3 == 0, 0, np.arange(3000) % 40)
        x = x * 0.15 + random.normal(size=(40, 24))[group]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = hits(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA))
    want = all_pairs(rows, set(range(0, 3000, 5)), 5)
    assert got.keys() == want.keys() and all(len(v) == 5 for v in got.values())
    assert sum(len({*got[q]} & {*want[q]}) for q in want) >= 0.95 * 5 * len(want)


def test_cells_far_from_a_query_are_skipped():
    random = np.random.default_rng(4)
    x = random.normal(size=(20, 16))[np.arange(4000) % 20] + random.normal(size=(4000, 16)) * 0.05
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    index = vector_search.MultiIndex(x, 20_000)
    cell, distance = index.place(x)
    import pyarrow as pa

    cells = np.unique(cell)
    figures = [[f(distance[cell == c]) for c in cells] for f in (len, min, max)]
    index.fill(pa.table([cells, *map(np.array, figures)], ["cell", "n", "near", "far"]), 100)
    visited = index.count[index.cells(x[0], 0.05)].sum()
    assert visited < 500
