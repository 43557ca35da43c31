"""From raw documents to training sequences.

Five stages, each written as Parquet before the next one reads it: drop documents
of poor quality, keep one of each group of near-duplicates, cut passages that
earlier documents hold already, mix the sources to their target weights, and pack
what is left into sequences.  Every stage but the last returns the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import jaccard_join, mixing, packing, quality, repeat_removal
from tillroll.llm.common import WorkTables, documents, numbered


def _with_text(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    """``docs`` with a new text, and ``n_chars`` in step with it."""
    docs = docs.withColumn("text", text)
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(*columns)


def _with_row_numbers(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Whole documents as ``_doc`` with a ``position`` of their own, ascending by ``doc_id`` with missing ids last."""
    whole = docs.select(F.struct("*").alias("_doc"))
    return numbered(WorkTables(spark, "rows"), whole, [F.asc_nulls_last("_doc.doc_id"), F.col("_doc.text")], "rows")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that failed."""
    # The rules name their figures as they like, so the document's own columns stay apart.
    judged = quality.judge(docs.select("text", F.struct("*").alias("_doc"))).where("kept")
    kept = judged.select(*[F.col("clean_text" if c == "text" else f"_doc.`{c}`").alias(c) for c in docs.columns])
    return _with_text(kept, F.col("text"), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, that with the smallest id; ids may be missing or repeated."""
    rows = _with_row_numbers(spark, docs)
    groups = jaccard_join.link_documents(rows.select(F.col("position").alias("doc_id"), "_doc.text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("position"))
    return rows.join(first, "position", "left_semi").select("_doc.*")


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document holds; texts may become empty."""
    return _with_text(repeat_removal.without_repeats(docs), F.col("text"), docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the weighted mix of sources takes it."""
    rows = _with_row_numbers(spark, docs)
    copies = mixing.mix(rows.select(F.col("position").alias("doc_id"), "_doc.source", "_doc.text")).where("copies > 0")
    copies = copies.select(F.col("doc_id").alias("position"), F.sequence(F.lit(1), F.col("copies").cast("int")).alias("_copies"))
    return rows.join(copies, "position").select("_doc", F.explode("_copies")).select("_doc.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their place in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", good_documents),
    ("n-gram Jaccard join", one_of_each_group),
    ("suffix-array dedup", new_passages),
    ("mixing sources to target weights", weighted_mix),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    work = WorkTables(spark, "corpus")
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, sf_dir), f"stage{number}")
    return docs
