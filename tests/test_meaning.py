"""Matching by meaning, on made-up words."""

import random

import numpy as np
from tillroll.operators.meaning import MeaningEncoder

TOPICS = range(6)


def texts():
    """Each topic has two sets of terms that never meet, but stand among the same other words."""
    random.seed(8)
    for topic in TOPICS:
        around = [f"around{topic}x{i}" for i in range(8)]
        for terms in ("policy", "staff"):
            for _ in range(40):
                said = random.sample(around, 4) + random.sample([f"{terms}{topic}x{i}" for i in range(5)], 2) + ["the", "of"]
                yield " ".join(random.sample(said, len(said)))


def test_vectors_have_one_length_and_follow_the_text(spark):
    odd = ["alpha beta", "alpha beta", "", None, "?!", "gamma", "unheard of"]
    frame = spark.createDataFrame(list(enumerate(odd)), "id long, text string")
    encoder = MeaningEncoder(dim=48, meaning_dim=16).fit(frame.where("id < 6"), "text")
    found = {r.id: np.array(r.embedding) for r in encoder.transform(frame, "text").collect()}
    assert {len(v) for v in found.values()} == {48}
    assert (found[0] == found[1]).all() and abs(np.linalg.norm(found[0]) - 1) < 1e-6
    assert not any(found[i].any() for i in (2, 3, 4, 6))
    nothing = MeaningEncoder().fit(frame.where("id < 0"), "text").transform(frame, "text")
    assert not np.array([r.embedding for r in nothing.collect()]).any()


def test_encoding_many_texts_holds_the_words_of_one():
    import tracemalloc

    import numpy as np
    import pyarrow as pa

    from tillroll.operators import meaning

    n, size = 5000, 60
    found = pa.array([f"word{i % 997}" for i in range(n * size)])
    texts = pa.ListArray.from_arrays(np.arange(n + 1, dtype="int32") * size, found)
    tracemalloc.start()
    encoded = meaning._text_vectors(texts, {f"word{i}": 1.0 for i in range(997)}, 0.0, {}, 24, 8, 0.5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(np.linalg.norm(encoded.flatten().to_numpy().reshape(n, 32), axis=1), 1)
    # The vectors take 0.6 MB; 300,000 words as Python objects would take about 17 MB.
    assert peak < 3e6
