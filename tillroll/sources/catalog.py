"""Publishing results under logical names: views and replaced tables.

Tables belong to a published set (``sources.published``) and are registered as
temporary views, so a job never depends on a metastore, and readers of a table
that is being replaced see it whole, as it was or as it is.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ..sources.files import read_csv_inferred
from .published import publish_tables


def register_sources(spark: SparkSession, sources: Mapping[str, DataFrame]) -> None:
    """Expose source DataFrames (or stored tables) under logical names."""
    for alias, df in sources.items():
        df.createOrReplaceTempView(alias)


def materialize(df: DataFrame, name: str, kind: str = "view", root: str | None = None) -> DataFrame:
    """Publish ``df`` as a view, or as table ``name`` of the set in ``root``; returns the published frame."""
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind != "table" or root is None:
        raise ValueError("kind must be 'view', or 'table' with a root folder")
    published = publish_tables(spark, root, {name: df}).read(name)
    published.createOrReplaceTempView(name)
    return published


def load_raw_tables(spark: SparkSession, csv_paths: Mapping[str, str], root: str) -> DataFrame:
    """Drop and recreate one table per CSV source with inferred types; report row counts.

    Returns one row per table: its name, row count and inferred schema.
    """
    reports = []
    for name, path in csv_paths.items():
        table = materialize(read_csv_inferred(spark, path), name, "table", root)
        schema = table.schema.simpleString()
        reports.append(
            table.groupBy().count().selectExpr(f"'{name}' AS table_name", "count AS row_count", f"'{schema}' AS column_types")
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
