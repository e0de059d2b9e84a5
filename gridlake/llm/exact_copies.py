"""Exact copies of texts, found through a minimal perfect hash over the digests of earlier texts.

The index of a corpus is a table of buckets by digest. A bucket's hash function is a list of
bit arrays: each digest takes a bit of the first array in which no other digest meets it, and
the number of set bits before that one is its slot, so n digests fill n slots. A slot holds the
full SHA-256 digest, the place of the copy that stays and the number of copies. A digest from
new documents is a repeat when the slot it leads to has the same 32 bytes; all others are
grouped among themselves. Only distinct digests meet, so groups of copies fill no task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.common import share_package, store

# Digests that one bucket holds on average.
BUCKET_DIGESTS = 1 << 15
# Bits per digest in each array of a hash function.
ROOM = 2
# Groups with a larger share of all documents than one in so many are sent to every task: as many at most.
MOST_HOT = 1000
INDEX = "bucket long, sizes binary, bits binary, digests binary, doc_ids binary, rows binary, copies binary"
NO_ID = -(1 << 63)


def _positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest (four 64-bit words) falls in the bit array of a level."""
    h = (digests[:, level % 4] ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32)) ^ digests[:, (level + 1) % 4]) * np.uint64(0xD6E8FEB86659FD93)
    return ((h ^ (h >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bit arrays for distinct digests, and the size of each."""
    arrays, left = [np.zeros(0, bool)], digests
    while len(left):
        size = max(8, ROOM * len(left))
        at = _positions(left, len(arrays) - 1, size)
        arrays.append(np.bincount(at, minlength=size) == 1)
        left = left[~arrays[-1][at]]
    return np.concatenate(arrays), np.array([len(a) for a in arrays[1:]], np.int64)


def slots_of(digests: np.ndarray, bits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slot of each digest; any slot, or -1, for digests that the function was not made for."""
    before = np.cumsum(bits) - bits
    slots, open_ = np.full(len(digests), -1, np.int64), np.arange(len(digests))
    first = 0
    for level, size in enumerate(sizes.tolist()):
        at = first + _positions(digests[open_], level, size)
        slots[open_[bits[at]]] = before[at[bits[at]]]
        open_ = open_[~bits[at]]
        first += size
    return slots


def text_digests(docs: DataFrame) -> DataFrame:
    """Store ``doc_id``, ``row`` (unique long) and ``digest`` (SHA-256 of the UTF-8 text; null: as empty) of every document."""
    return store(docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                             F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")), "digests")


def distinct_digests(digests: DataFrame) -> DataFrame:
    """Each digest once: ``digest``, ``copies`` and the ``doc_id`` and ``row`` of the copy that stays.

    That is the one with the largest ``doc_id`` (null: least), then the largest ``row``.
    """
    last = F.max(F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "row")).alias("last")
    return digests.groupBy("digest").agg(last, F.count("*").alias("copies")).select("digest", "last.*", "copies")


def _bucket(buckets: int):
    return F.pmod(F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long"), F.lit(buckets)).alias("bucket")


def _words(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u8").reshape(-1, 4)


def _index_bucket(table: pa.Table) -> pa.Table:
    digests = _words(table["digest"])
    bits, sizes = perfect_hash(digests)
    order = np.argsort(slots_of(digests, bits, sizes))
    cells = [sizes, np.packbits(bits), digests[order], *(table[c].to_numpy()[order] for c in ("doc_id", "row", "copies"))]
    return pa.table([table["bucket"][:1].combine_chunks(), *[pa.array([c.tobytes()], pa.binary()) for c in cells]],
                    ["bucket", "sizes", "bits", "digests", "doc_ids", "rows", "copies"])


def build_index(digests: DataFrame, buckets: int) -> DataFrame:
    """Store the index of the documents with these digests (see ``text_digests``), one row per bucket."""
    share_package(digests.sparkSession)
    return store(distinct_digests(digests).select("*", _bucket(buckets)).groupBy("bucket").applyInArrow(_index_bucket, INDEX), "index")


GROUPS = "digest binary, doc_id long, row long, copies long"


def _look_up(index: pa.Table, new: pa.Table) -> pa.Table:
    """All digests of a bucket with the copy that stays and the number of copies, earlier and new together."""
    cells = lambda name, kind: np.frombuffer(index[name][0].as_py() if index.num_rows else b"", kind)
    digests, sizes = cells("digests", "<u8").reshape(-1, 4), cells("sizes", np.int64)
    bits = np.unpackbits(cells("bits", np.uint8))[:sizes.sum()].astype(bool)
    doc_ids, rows, copies = (cells(c, np.int64).copy() for c in ("doc_ids", "rows", "copies"))
    asked = _words(new["digest"])
    new_ids, new_rows, new_copies = (new[c].to_numpy() for c in ("doc_id", "row", "copies"))
    slots = slots_of(asked, bits, sizes)
    known = slots >= 0
    known[known] = (digests[slots[known]] == asked[known]).all(axis=1)
    at = slots[known]
    copies[at] += new_copies[known]
    later = (new_ids[known] > doc_ids[at]) | ((new_ids[known] == doc_ids[at]) & (new_rows[known] > rows[at]))
    doc_ids[at[later]], rows[at[later]] = new_ids[known][later], new_rows[known][later]
    names = np.concatenate([digests, asked[~known]])
    return pa.table({
        "digest": pa.array([n.tobytes() for n in names], pa.binary()),
        "doc_id": np.concatenate([doc_ids, new_ids[~known]]), "row": np.concatenate([rows, new_rows[~known]]),
        "copies": np.concatenate([copies, new_copies[~known]])})


def look_up(index: DataFrame, digests: DataFrame, buckets: int) -> DataFrame:
    """Groups of equal texts over the indexed documents and new ones: ``digest``, ``doc_id`` and ``row`` of the copy that stays, ``copies``."""
    new = distinct_digests(digests).select("*", _bucket(buckets))
    return index.groupBy("bucket").cogroup(new.groupBy("bucket")).applyInArrow(_look_up, GROUPS)


def exact_copies(docs: DataFrame) -> DataFrame:
    """Each document with the copy of its text that stays: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Documents up to the middle of the range of ids are the earlier ones and are indexed; the
    others are looked up. The result does not depend on where the table is parted. Texts are
    equal when all their bytes are; null counts as empty. The largest ``doc_id`` of a group stays;
    of rows that repeat it, one. Other columns are ignored.
    """
    digests = text_digests(docs)
    rows, low, high = digests.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    middle = 0 if low is None else (low + high) // 2
    buckets = rows // BUCKET_DIGESTS + 1
    earlier = F.coalesce(F.col("doc_id") <= middle, F.lit(True))
    groups = look_up(build_index(digests.where(earlier), buckets), digests.where(~earlier), buckets)
    groups = store(groups.where("copies > 1").toDF("digest", "keep_id", "keep_row", "group_size"), "groups")
    # Documents of very large groups find theirs in a short list, so that they need not meet in one task.
    hot = groups.where(F.col("group_size") * MOST_HOT > rows)
    hot = F.broadcast(hot.toDF("_digest", "_keep_id", "_keep_row", "_group_size"))
    # A row number never has the 32 bytes of a digest.
    found = digests.join(hot, F.col("digest") == F.col("_digest"), "left").withColumn(
        "_key", F.when(F.col("_digest").isNull(), F.col("digest")).otherwise(F.col("row").cast("string").cast("binary")))
    found = found.join(groups.withColumnRenamed("digest", "_key"), "_key", "left")
    size = F.coalesce("_group_size", "group_size", F.lit(1))
    keep_row = F.coalesce("_keep_row", "keep_row", "row")
    keep_id = F.when(size == 1, F.col("doc_id")).otherwise(F.nullif(F.coalesce("_keep_id", "keep_id"), F.lit(NO_ID)))
    return found.select("doc_id", keep_id.alias("keep_id"), size.cast("long").alias("group_size"),
                        (keep_row == F.col("row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
