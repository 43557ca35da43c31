"""Remove passages that already occur in an earlier document.

Documents are cut into segments so that equal strings of the wanted length
always start in segments with the same anchor, the smallest hash among the short
strings they contain.  Segments are brought together by anchor.  A segment that is the
same in an earlier document is a repeat as a whole.  Where segments with one
anchor differ, their text goes into enhanced suffix arrays, whose common-prefix
interval trees give all maximal repeats with all their occurrences.  Bytes of
every occurrence outside the earliest document are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import WorkTables, mix64, small_batches, texts
from .shingles import _FACTOR, _INVERSE, _powers
from .suffix_array import common_prefixes, maximal_repeats, suffix_array

LENGTH = 50
ANCHOR = 20
# Longer segments (of monotonous text) are cut after this many string starts.
SEGMENT_STARTS = 70
# Segments handled in one group, and bytes of text in one suffix array, on average.
BUCKET_SEGMENTS = 500_000
ARRAY_BYTES = 400_000
_SPAN = "doc_id long, version long, start long, length long"


def segments(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, start and length of the segments of one text.

    Every string of ``length`` bytes lies in the segment that holds its start,
    and strings that are equal have equal anchors.
    """
    raw = np.frombuffer(text, np.uint8)
    if len(raw) < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _powers(_FACTOR, len(raw)), out=sums[1:])
    back = _powers(_INVERSE, len(raw))
    least = mix64((sums[ANCHOR:] - sums[:-ANCHOR]) * back[: len(raw) - ANCHOR + 1])
    # Minimum over all short strings of each string, by doubling the reach.
    reach, wanted = 1, length - ANCHOR + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    new = np.concatenate([[True], least[1:] != least[:-1]])
    starts = np.flatnonzero(new)
    if np.diff(starts, append=len(least)).max() > SEGMENT_STARTS:
        place = np.arange(len(least)) - np.repeat(starts, np.diff(starts, append=len(least)))
        starts = np.flatnonzero(place % SEGMENT_STARTS == 0)
    ends = np.append(starts[1:], len(least)) + length - 1
    return least[starts], mix64((sums[ends] - sums[starts]) * back[starts]), starts, ends - starts


def _compare(table: pa.Table) -> pa.Table:
    """Segments that repeat an earlier document as a whole, and with ``array`` set those whose text must be compared."""
    parts = []
    for row in table.select(["ids", "versions", "owners", "anchors", "contents", "starts", "lengths"]).to_pylist():
        owner = np.frombuffer(row["owners"], np.uint16)
        starts = np.frombuffer(row["starts"], np.uint16).reshape(2, -1).astype(np.int64)
        parts.append(
            (
                np.frombuffer(row["anchors"], np.uint32),
                np.frombuffer(row["contents"], np.uint64),
                np.frombuffer(row["ids"], np.int64)[owner],
                np.frombuffer(row["versions"], np.int64)[owner],
                starts[0] | starts[1] << 16,
                np.frombuffer(row["lengths"], np.uint16).astype(np.int64),
            )
        )
    columns = [np.concatenate(c) for c in zip(*parts)]
    order = np.lexsort((columns[2], columns[1], columns[0]))
    anchor, content, doc, version, start, length = (c[order] for c in columns)
    new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    new_content = new_anchor | np.concatenate([[True], content[1:] != content[:-1]])
    group, same = np.flatnonzero(new_anchor), np.flatnonzero(new_content)
    sizes = np.diff(np.append(group, len(doc)))
    earliest = np.repeat(doc[same], np.diff(np.append(same, len(doc))))
    several = np.minimum.reduceat(doc, group) < np.maximum.reduceat(doc, group)
    several &= np.add.reduceat(new_content.astype(np.int64), group) > 1
    repeat = doc > earliest
    compare = ~repeat & np.repeat(several, sizes)
    bucket = table.column("bucket")[0].as_py()
    array = mix64(anchor.astype(np.uint64), bucket).view(np.int64)
    keep = repeat | compare
    return pa.table(
        {
            "doc_id": doc[keep],
            "version": version[keep],
            "start": start[keep],
            "length": length[keep],
            "array": pa.array(array[keep], mask=repeat[keep]),
        }
    )


def _repeated_parts(table: pa.Table) -> pa.Table:
    """Occurrences of maximal repeats in all but the earliest document, for segments with the same anchors."""
    text = [t + b"\0" for t in table.column("text").to_pylist()]
    sizes = np.array([len(t) for t in text])
    data = np.frombuffer(b"".join(text), np.uint8)
    owner = np.repeat(np.arange(len(text)), sizes)
    begin = np.cumsum(sizes) - sizes
    left = np.repeat(begin + sizes - 1, sizes) - np.arange(len(data))
    order, ranks = suffix_array(data, int(sizes.max()))
    order = order[left[order] >= LENGTH]
    prefixes = common_prefixes(data, order, ranks, left)
    before = np.where(order == begin[owner[order]], -1, data[order - 1].astype(np.int64))
    doc = table.column("doc_id").to_numpy()[owner[order]]
    places, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for length, first, last in maximal_repeats(prefixes, before, LENGTH):
        later = np.flatnonzero(doc[first : last + 1] > doc[first : last + 1].min()) + first
        places.append(order[later])
        lengths.append(np.full(len(later), length))
    place, length = np.concatenate(places), np.concatenate(lengths)
    # Of all repeats that start at one place, the longest covers the others.
    keep = np.lexsort((length, place))
    keep = keep[np.append(place[keep][1:] != place[keep][:-1], True)] if len(keep) else keep
    place, length = place[keep], length[keep]
    row = owner[place]
    return pa.table(
        {
            "doc_id": table.column("doc_id").to_numpy()[row],
            "version": table.column("version").to_numpy()[row],
            "start": table.column("start").to_numpy()[row] + place - begin[row],
            "length": length,
        }
    )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans of each document that repeat a document with a smaller ``doc_id``.

    One row per document that has any: ``doc_id``, ``version`` (hash of the text,
    which tells apart rows that share an id) and ``spans``, an array of byte
    starts and lengths that may overlap.  Rows without ``doc_id`` take no part.
    """
    spark = docs.sparkSession
    work = WorkTables(spark, "repeats")
    rows = _versioned(docs).where("doc_id is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A segment holds about half as many string starts as a string has short strings, at least.
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size * 2 // (LENGTH - ANCHOR) // BUCKET_SEGMENTS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["bucket", "ids", "versions", "owners", "anchors", "contents", "starts", "lengths"]
        for batch in small_batches(batches, 4000):
            found = [segments(t) for t in texts(batch.column("text"))]
            owner = np.repeat(np.arange(len(found), dtype=np.uint16), [len(f[0]) for f in found])
            anchor, content, start, length = (np.concatenate(c) for c in zip(*found))
            ids, versions = batch.column("doc_id").to_numpy(), batch.column("version").to_numpy()
            bucket = (anchor >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            out = []
            for number in np.flatnonzero(np.diff(edges)):
                at = order[edges[number] : edges[number + 1]]
                used, local = np.unique(owner[at], return_inverse=True)
                halves = np.stack([start[at] & 0xFFFF, start[at] >> 16]).astype(np.uint16)
                arrays = (
                    ids[used],
                    versions[used],
                    local.astype(np.uint16),
                    anchor[at].astype(np.uint32),
                    content[at],
                    halves,
                    length[at].astype(np.uint16),
                )
                out.append((int(number), *(a.tobytes() for a in arrays)))
            if out:
                types = [pa.int32()] + [pa.binary()] * 7
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    blobs = ", ".join(f"{n} binary" for n in ("ids", "versions", "owners", "anchors", "contents", "starts", "lengths"))
    found = rows.mapInArrow(cut, f"bucket int, {blobs}").groupBy("bucket").applyInArrow(_compare, f"{_SPAN}, array long")
    found = work.save(found, "segments")

    unclear = found.where("array is not null")
    arrays = max(int(unclear.agg(F.sum("length")).first()[0] or 0) // ARRAY_BYTES, 1)
    asked = unclear.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "length", "array")).alias("asked"))
    joined = rows.join(asked, ["doc_id", "version"]).select("doc_id", "version", "text", F.explode("asked").alias("s"))
    part = F.expr("substring(cast(text as binary), cast(s.start as int) + 1, cast(s.length as int))")
    pieces = joined.select("doc_id", "version", "s.start", part.alias("text"), F.pmod("s.array", F.lit(arrays)).alias("array"))
    partly = work.save(pieces.groupBy("array").applyInArrow(_repeated_parts, _SPAN), "parts")

    names = ["doc_id", "version", "start", "length"]
    spans = found.where("array is null").select(*names).union(partly.select(*names))
    return spans.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "length")).alias("spans"))


def _versioned(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("version", F.xxhash64("text"))


def _kept(text: bytes, spans: list[dict] | None) -> tuple[bytes, int, int]:
    """What is left of a text, the number of removed bytes and of removed runs."""
    if not spans:
        return text, 0, 0
    start = np.array([s["start"] for s in spans])
    edge = np.zeros(len(text) + 1, np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + np.array([s["length"] for s in spans]), -1)
    gone = np.cumsum(edge)[:-1] > 0
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), runs


def removal_digests(docs: DataFrame) -> DataFrame:
    """What removing repeated passages does to each row of ``docs``.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept_sha256`` over the remaining UTF-8 bytes.  Null texts are empty.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            out = []
            for text, spans in zip(texts(batch.column("text")), batch.column("spans").to_pylist()):
                kept, removed, runs = _kept(text, spans)
                out.append((len(text), removed, runs, hashlib.sha256(kept).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 3 + [pa.string()])]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    joined = _versioned(docs).join(repeated_spans(docs), ["doc_id", "version"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; characters cut in half go as a whole.

    All columns stay.  Texts that only repeat earlier documents become empty.
    """
    spans = repeated_spans(docs).toDF("_doc_id", "_version", "_spans")
    version = F.xxhash64(F.coalesce(docs["text"].cast("string"), F.lit("")))
    joined = docs.join(spans, (docs["doc_id"] == spans["_doc_id"]) & (version == spans["_version"]), "left")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            at = batch.schema.get_field_index("text")
            spans = batch.column("_spans").to_pylist()
            text = [
                _kept(t.encode(), s)[0].decode(errors="ignore") if s else t
                for t, s in zip(batch.column("text").to_pylist(), spans)
            ]
            yield batch.drop_columns(["_spans"]).set_column(at, "text", pa.array(text, pa.string()))

    return joined.drop("_doc_id", "_version").mapInArrow(clean, docs.schema)
