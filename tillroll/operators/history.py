"""A versioned, append-only table built from plain Parquet folders.

Layout of a table folder::

    data/load_id=<n>/   rows of load n (one partition per load)
    _log/               one row per commit: a load ('append') or a column added ('add_column')

A load writes its partition first and its log row last, so a reader -- who
only sees logged loads -- never sees a half-written load, and a retried
load simply overwrites its unlogged partition.  Adding a column only logs a
wider schema: old files are read with the new column as NULL and no data
file is rewritten.  Every commit reads the small log once.  This assumes
one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.paths import path_exists

LOG_SCHEMA = "seq int, load_id int, committed_at timestamp, operation string, row_count bigint, schema string"


class TableExists(RuntimeError):
    pass


class NoVersionAtTime(RuntimeError):
    pass


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    path = f"{root}/_log"
    return spark.read.schema(LOG_SCHEMA).parquet(path) if path_exists(spark, path) else None


def _log_rows(spark: SparkSession, root: str) -> list:
    """Every commit (one small row each), oldest first; empty when the table does not exist."""
    log = _log(spark, root)
    return [] if log is None else sorted(log.collect(), key=lambda r: r["seq"])


def _require(rows: list, root: str) -> list:
    if not rows:
        raise FileNotFoundError(f"no versioned table at {root}")
    return rows


def _loads(rows: list) -> list:
    return [r for r in rows if r["operation"] == "append"]


def _schema_of(row) -> T.StructType:
    return T.StructType.fromJson(json.loads(row["schema"]))


def _commit(spark: SparkSession, root: str, seq: int, load_id: int, at: dt.datetime, op: str, rows: int, schema) -> None:
    entry = spark.createDataFrame([(seq, load_id, at, op, rows, schema.json())], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{root}/_log")


def _write_load(df: DataFrame, root: str, seq: int, load_id: int, committed_at: dt.datetime, schema: T.StructType) -> int:
    """Write the load's partition, then its log row (the commit)."""
    spark = df.sparkSession
    unknown = [c for c in df.columns if c not in schema.fieldNames()]
    if unknown:
        raise ValueError(f"columns {unknown} are not in the table; add them with add_column first")
    obs = Observation(f"load_{load_id}")
    aligned = df.select(
        *[
            F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
    aligned.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option(
        "compression", "zstd"
    ).parquet(f"{root}/data/load_id={load_id}")
    rows = int(obs.get["rows"])
    _commit(spark, root, seq, load_id, committed_at, "append", rows, schema)
    return rows


def current_schema(spark: SparkSession, root: str) -> T.StructType:
    """The newest logged schema (from the last load or column change)."""
    return _schema_of(_require(_log_rows(spark, root), root)[-1])


def initial_load(df: DataFrame, root: str, committed_at: dt.datetime) -> int:
    """Create the table with its first load; fails if the table already exists."""
    if _log(df.sparkSession, root) is not None:
        raise TableExists(root)
    return _write_load(df, root, 1, 1, committed_at, T.StructType(list(df.schema.fields)))


def append_load(df: DataFrame, root: str, committed_at: dt.datetime) -> int:
    """Append ``df`` as the next load (a new version); no de-duplication."""
    rows = _require(_log_rows(df.sparkSession, root), root)
    next_id = max(r["load_id"] for r in _loads(rows)) + 1
    return _write_load(df, root, rows[-1]["seq"] + 1, next_id, committed_at, _schema_of(rows[-1]))


def add_column(spark: SparkSession, root: str, name: str, data_type: str, changed_at: dt.datetime | None = None) -> None:
    """Widen the table's schema; no data file is rewritten and no version is added."""
    rows = _require(_log_rows(spark, root), root)
    schema = _schema_of(rows[-1])
    if name in schema.fieldNames():
        raise ValueError(f"column {name} exists")
    wider = T.StructType(schema.fields + [T.StructField(name, T.DataType.fromDDL(data_type))])
    last_load = max(r["load_id"] for r in _loads(rows))
    when = changed_at or dt.datetime.now(dt.timezone.utc)
    _commit(spark, root, rows[-1]["seq"] + 1, last_load, when, "add_column", 0, wider)


def _read_loads(spark: SparkSession, root: str, load_ids: list[int], schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField("load_id", T.IntegerType())])
    df = spark.read.schema(full).option("basePath", f"{root}/data").parquet(f"{root}/data")
    return df.where(F.col("load_id").isin(*load_ids))


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """All logged loads, read with the newest schema; unlogged partitions stay invisible."""
    rows = _require(_log_rows(spark, root), root)
    return _read_loads(spark, root, [r["load_id"] for r in _loads(rows)], _schema_of(rows[-1]))


def read_as_of_version(spark: SparkSession, root: str, load_id: int) -> DataFrame:
    """Loads 1..``load_id`` with the schema logged for that load (partition-pruned)."""
    loads = [r for r in _loads(_require(_log_rows(spark, root), root)) if r["load_id"] <= load_id]
    if not loads or loads[-1]["load_id"] != load_id:
        raise ValueError(f"no load {load_id}")
    return _read_loads(spark, root, [r["load_id"] for r in loads], _schema_of(loads[-1]))


def version_at(spark: SparkSession, root: str, at: dt.datetime) -> int:
    """The last load committed at or before ``at`` (commit time, not sale time)."""
    at_utc = at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)
    log = _log(spark, root)
    if log is None:
        raise FileNotFoundError(f"no versioned table at {root}")
    done = log.where((F.col("operation") == "append") & (F.col("committed_at") <= F.lit(at_utc)))
    v = done.agg(F.max("load_id")).first()[0]
    if v is None:
        raise NoVersionAtTime(f"no load committed at or before {at.isoformat()}")
    return int(v)


def read_as_of_time(spark: SparkSession, root: str, at: dt.datetime) -> DataFrame:
    """The table as it stood at commit time ``at``; an error before the first commit."""
    return read_as_of_version(spark, root, version_at(spark, root, at))


def load_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per load, oldest commit first."""
    log = _log(spark, root)
    if log is None:
        raise FileNotFoundError(f"no versioned table at {root}")
    return (
        log.where(F.col("operation") == "append")
        .select("load_id", "committed_at", "operation", "row_count")
        .orderBy("committed_at", "load_id")
    )


def data_files(spark: SparkSession, root: str) -> DataFrame:
    """The table's data files with their sizes, from the file listing alone (no data is read)."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(f"{root}/data")
    )
    return listing.select(
        F.col("path").alias("file_path"),
        F.col("length").alias("file_size"),
        F.regexp_extract("path", r"/load_id=([0-9]+)/", 1).cast("int").alias("load_id"),
    ).orderBy("file_path")
