"""Token-id files: frequency-ranked ids in a byte-aligned variable-length code.

Every id is replaced by its rank in the whole collection, so that frequent ids
are small numbers.  A rank takes one to four bytes, low byte first.  Control
bytes, stored apart from the data bytes, hold the lengths of four ranks each
(two bits per rank, first rank in the lowest bits), so numpy decodes a whole
document with a table lookup instead of a loop.

A folder of files holds ``ranks`` (the id of each rank) and ``documents``,
Parquet files in ascending order of ``doc_id`` with one row per document:
``before`` (ids in the same file part ahead of it), ``n_tokens`` and ``coded``
(control bytes, then data bytes, compressed with Zstandard).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import WorkTables, small_batches
from .encoding import tokenizer_path, word_encoder

END_ID = 0
# Byte lengths of the four ranks that each control byte describes.
_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.int64) + 1
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def code_ranks(ranks: np.ndarray) -> bytes:
    """Control bytes, then data bytes, of an array of ranks below 2**32."""
    ranks = ranks.astype("<u4")
    lengths = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = lengths - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]
    return control.astype(np.uint8).tobytes() + data.tobytes()


def decode_ranks(coded: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that ``code_ranks`` wrote."""
    raw = np.frombuffer(coded, np.uint8)
    n_control = -(-n // 4)
    lengths = _LENGTHS[raw[:n_control]].ravel()[:n]
    starts = np.cumsum(lengths) - lengths
    data = np.concatenate([raw[n_control:], np.zeros(3, np.uint8)]).astype(np.uint32)
    value = data[starts] | data[starts + 1] << 8 | data[starts + 2] << 16 | data[starts + 3] << 24
    return value & _MASKS[lengths]


def _encoded(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and the document's ids with the end id, as bytes: all lowest bytes first, then the next ones."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in small_batches(batches):
            ids = [_planes(np.append(x, END_ID).astype("<u4")) for x in encoder.encode(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return rows.mapInArrow(encode, "doc_id long, ids binary")


def _planes(ids: np.ndarray) -> bytes:
    """Three byte planes of the ids; vocabularies stay below 2**24 entries."""
    return ids.view(np.uint8).reshape(-1, 4)[:, :3].T.tobytes()


def _ids(planes: bytes) -> np.ndarray:
    low, mid, high = np.frombuffer(planes, np.uint8).reshape(3, -1).astype(np.uint32)
    return low | mid << 8 | high << 16


def _ranked_ids(encoded: DataFrame) -> np.ndarray:
    """Ids from most to least frequent over all documents (ties: smaller id first)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in small_batches(batches):
            # One count for many documents: it is as long as the vocabulary.
            n = np.bincount(np.concatenate([_ids(x) for x in batch.column("ids").to_pylist()]), minlength=len(total))
            n[: len(total)] += total
            total = n
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    counts = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    rows = sorted((-r["n"], r["id"]) for r in counts.collect())
    return np.array([r[1] for r in rows], np.uint32)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None) -> None:
    """Encode whole texts (null: empty), end each with id 0 and write the collection's files to ``folder``.

    Repeated rows are written as often as they occur, rows without ``doc_id``
    first.  The driver holds one count per vocabulary entry.
    """
    spark = docs.sparkSession
    work = WorkTables(spark, "token-files")
    encoded = work.save(_encoded(docs, tokenizer or tokenizer_path("byte_bpe_50k.json")), "encoded")
    by_rank = _ranked_ids(encoded)
    rank_of = np.zeros(int(by_rank.max()) + 1 if len(by_rank) else 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3)
        for batch in small_batches(batches):
            ids = [_ids(x) for x in batch.column("ids").to_pylist()]
            coded = [pack.compress(code_ranks(rank_of[x])) for x in ids]
            columns = [batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()), pa.array(coded, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "coded"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            ends = before + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends - sizes)], [*batch.schema.names, "before"])
            before = int(ends[-1]) if len(ends) else before

    # Saved, as dealing rows by ranges reads them twice.
    coded = work.save(encoded.mapInArrow(code, "doc_id long, n_tokens long, coded binary"), "coded")
    work.drop("encoded")
    (
        coded.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(place, "doc_id long, n_tokens long, coded binary, before long")
        .withColumn("part", F.spark_partition_id())
        .write.option("compression", "none")
        .parquet(f"{folder}/documents")
    )
    ranks = spark.createDataFrame([(by_rank.astype("<u4").tobytes(),)], "ids binary")
    ranks.coalesce(1).write.parquet(f"{folder}/ranks")
    work.drop("coded")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the files of ``folder``: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    rows = spark.read.parquet(f"{folder}/ranks").collect()
    by_rank = np.frombuffer(rows[0]["ids"], "<u4") if rows else np.zeros(0, "<u4")
    stored = spark.read.parquet(f"{folder}/documents")
    offsets, total = [], 0
    for r in sorted(stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()):
        offsets.append((r["part"], total))
        total += r["n"]
    parts = spark.createDataFrame(offsets, "part int, _offset long")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in small_batches(batches, 200):
            sizes, coded = batch.column("n_tokens").to_pylist(), batch.column("coded").to_pylist()
            ids = [by_rank[decode_ranks(unpack.decompress(c), n)].astype("<u4").tobytes() for c, n in zip(coded, sizes)]
            columns = [batch.column("doc_id"), batch.column("start"), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    placed = stored.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("_offset"))
    schema = "doc_id long, start long, ids binary"
    return placed.select("doc_id", "start", "n_tokens", "coded").mapInArrow(decode, schema)


def token_digests(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of decoded documents."""
    n_tokens = F.floor(F.octet_length("ids") / 4).cast("long")
    return tokens.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
