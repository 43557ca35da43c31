"""Stages of the corpus pipeline on rows whose ids are missing or repeated, and links of small documents."""

import collections

import numpy as np

import corpus_pipeline
from tillroll.llm import jaccard_join


def text(start):
    return " ".join(f"word{n}" for n in range(start, start + 40))


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def test_one_row_of_each_group_stays(spark):
    rows = [(None, "a", text(0)), (3, "a", text(0)), (2, "a", text(0)), (2, "a", text(0)), (2, "a", text(500))]
    rows += [(None, "a", text(100)), (None, "a", text(100) + " more"), (None, "b", text(200))]
    got = corpus_pipeline.one_of_each_group(spark, frame(spark, rows), "").collect()
    assert sorted((r.doc_id or 0, r.text.split()[0]) for r in got) == [(0, "word100"), (0, "word200"), (2, "word0"), (2, "word500")]


def test_mix_takes_rows_without_id(spark):
    rows = [(None if n % 2 else n // 4, "a", text(n)) for n in range(40)]
    got = corpus_pipeline.weighted_mix(spark, frame(spark, rows), "").collect()
    taken = collections.Counter(r.text for r in got)
    assert len(got) == 60 and set(taken) == {r[2] for r in rows} and max(taken.values()) == 2


def test_equal_documents_stay_linked_beside_one_without_id(spark):
    rows = [(None, "a", text(0)), (1, "a", text(0)), (2, "a", text(0))]
    assert {r.component_id for r in jaccard_join.link_documents(frame(spark, rows)).collect()} == {1}


def test_small_linked_sets_share_a_signature():
    tops, frequent = jaccard_join.size_bands(400), np.zeros(jaccard_join.CELLS, bool)
    for seed in (44964, 10013080, 10052167, 40031123):
        size = 36 + seed % 31
        shingles = np.random.default_rng(seed).integers(0, 2**63, size * 2, dtype=np.uint64)
        one, other = (jaccard_join.signatures(np.sort(shingles[:n]), frequent, tops) for n in (size, size - size // 4))
        assert np.intersect1d(one, other).size


def test_stages_keep_columns_with_names_of_their_own_figures(spark):
    prose = lambda n: " ".join(f"word{i}" for i in range(n, n + 80)) + "."
    rows = [(i, "a", prose(100 * i), 1000 + i, f"p{i}", i * 0.5) for i in range(6)] + [(6, "a", prose(0), 1006, "p6", 3.0), (7, None, None, 7, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n_words long, position string, kept double")
    for stage in (corpus_pipeline.good_documents, corpus_pipeline.one_of_each_group, corpus_pipeline.new_passages, corpus_pipeline.weighted_mix):
        got = stage(spark, docs, "")
        assert got.columns == docs.columns
        assert {tuple(r)[3:] for r in got.collect()} <= {r[3:] for r in rows}
        assert stage(spark, docs.where("doc_id < 0"), "").count() == 0
    assert {r.doc_id for r in corpus_pipeline.good_documents(spark, docs, "").collect()} == set(range(7))
    assert {r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()} == {0, 1, 2, 3, 4, 5, 7}
