import numpy as np
import pytest

from tillroll.functions.text import strip


def _docs(spark, texts):
    return spark.createDataFrame([(f"s{i}", t) for i, t in enumerate(texts)], "source string, text string")


def python_chunks(text, size=300, overlap=50):
    # Chunk i covers the characters from i * (size - overlap) on; the last one is the last that starts inside the text.
    step = size - overlap
    return [text[i * step : i * step + size] for i in range(-(-len(text) // step))]


def _vectors(spark, vecs, name):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vecs)], f"{name} long, vec array<float>")


def brute(q, x, k, exclude_self):
    out = []
    for i, a in enumerate(q):
        d = [(float(((np.asarray(a, "float64") - np.asarray(b, "float64")) ** 2).sum()), j) for j, b in enumerate(x)
             if not (exclude_self and i == j)]
        out += [(i, r + 1, j, dist) for r, (dist, j) in enumerate(sorted(d)[:k])]
    return out


def test_strip_matches_python(spark):
    samples = ["  a b  ", "\t\nx\r\n", " y ", "", "   "]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    assert [r[0] for r in df.select(strip("s")).collect()] == [s.strip() for s in samples]
