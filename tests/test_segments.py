import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.operators import segments as seg


def run(amounts, start, threshold):
    t = start
    for a in amounts:
        t += a
        if t > threshold:
            t = 0
    return t


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(-300, 900), min_size=1, max_size=60),
    st.integers(-2000, 1000),
)
def test_segment_function_matches_direct_run(amounts, start):
    threshold = 1000
    lower = min(start, 0)
    f = seg.segment_function(np.asarray(amounts, dtype="int64"), threshold, lower)
    for t in {start, lower, threshold, 0}:
        if lower <= t <= threshold:
            assert f(t, threshold) == run(amounts, t, threshold)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(-300, 900), min_size=1, max_size=15), min_size=1, max_size=8))
def test_split_key_start_totals(pieces):
    """One key spread over consecutive partitions: folded starts equal a direct run."""
    threshold = 1000
    segs = [(pid, 0, "k", int(np.sum(p)), int(np.max(np.cumsum(p)))) for pid, p in enumerate(pieces)]
    bounds = seg.lower_bounds(segs)
    funcs = {(pid, 0): seg.segment_function(np.asarray(p, dtype="int64"), threshold, bounds[(pid, 0)])
             for pid, p in enumerate(pieces[:-1])}
    starts = seg.continued_starts(segs, funcs, threshold)
    flat = []
    for pid, p in enumerate(pieces):
        if pid > 0:
            assert starts[pid] == ("k", run(flat, 0, threshold))
        flat += p
