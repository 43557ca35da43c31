"""Jobs over the text tables: each takes (spark, tables folder) and returns one row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.tables import read_table
from . import html_text, jaccard_join, mixing, packing, quality, ranked_search, repeat_removal, token_counts, token_files, toxicity, vector_dedup, vector_search
from .common import documents


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and return digests of what is read back."""
    out = fresh_dir(spark, "token-ids")
    token_files.write_token_files(documents(spark, folder, "doc_id", "text"), out)
    return token_files.token_digests(token_files.read_token_files(spark, out))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    judged = quality.judge(documents(spark, folder, "doc_id", "text"))
    figures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *figures)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their place in training sequences of 2048 tokens."""
    return packing.pack(documents(spark, folder, "doc_id", "text"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix takes of every document."""
    return mixing.mix(documents(spark, folder, "doc_id", "source", "text"))


def longest_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    return token_counts.count_tokens(documents(spark, folder, "doc_id", "text"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees the labels of every third document."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = documents(spark, folder, "doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return vector_dedup.link_vectors(read_table(spark, folder, "embeddings", ("vec_id", "embedding")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract(read_table(spark, folder, "pages", ("page_id", "url", "html")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicate documents by shared five-word shingles."""
    return jaccard_join.link_documents(documents(spark, folder, "doc_id", "text"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 50-byte passages of earlier ones."""
    return repeat_removal.removal_digests(documents(spark, folder, "doc_id", "text"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    items = read_table(spark, folder, "benchmark", ("item_id", "text"))
    return ranked_search.search(documents(spark, folder, "doc_id", "text"), items)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings", ("vec_id", "embedding"))
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"))
