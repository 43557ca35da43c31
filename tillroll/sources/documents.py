"""Policy documents and staff questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import POLICY_SUFFIX, source_name


def documents_from_table(policy_documents: DataFrame, suffix: str = POLICY_SUFFIX) -> DataFrame:
    """One row per stored policy file: ``source`` (file name without suffix) and ``text``."""
    return policy_documents.select(source_name("file_name", suffix).alias("source"), "text")


def read_documents(spark: SparkSession, path: str, suffix: str = POLICY_SUFFIX) -> DataFrame:
    """One row per text file under ``path``: its whole text, named by the file name without suffix."""
    df = spark.read.option("wholetext", "true").text(path)
    return df.select(source_name(F.col("_metadata.file_name"), suffix).alias("source"), F.col("value").alias("text"))
