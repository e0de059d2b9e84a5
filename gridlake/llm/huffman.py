"""Token-id files: canonical, length-limited Huffman coding in independently decodable blocks.

Layout under one folder (all Parquet, written and read by Spark)::

    codebook/   id, length          code length of every id that occurs
    blocks/     part, block, start, opened, documents, lengths, checkpoints, payload

``start`` is the position of the block's first id within its part, ``opened`` that of
the first id of the block's first document, which an earlier block may hold; parts hold
ascending document ids and follow one another. A block holds about
``BLOCK_TOKENS`` ids and names the documents whose ids it holds, with how many;
a long document may span blocks. ``checkpoints`` has the bit offset of every
``CHECKPOINT``-th id, so a reader can start there, or decode all of these runs
side by side with one table look-up a step, as ``decode_block`` does.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.llm.common import share_package
from gridlake.llm.tokens import ids_of, token_table

LONGEST_CODE = 18
BLOCK_TOKENS = 1 << 18
CHECKPOINT = 128
BLOCK_SCHEMA = ("part int, block int, start long, opened long, documents array<long>, lengths array<long>, "
                "checkpoints binary, payload binary")


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits for positive ``counts`` (package-merge)."""
    n = len(counts)
    if n <= 1:
        return np.ones(n, np.int64)
    longest = max(longest, int(n - 1).bit_length())
    order = np.argsort(counts, kind="stable")
    coins = counts[order].astype(np.float64)
    # A level's list holds single coins and packages of two from the level below, by weight.
    levels, packages = [], np.zeros(0)
    for _ in range(longest):
        values = np.concatenate([coins, packages])
        by_weight = np.argsort(values, kind="stable")
        levels.append(by_weight < n)
        values = values[by_weight]
        packages = values[0:len(values) // 2 * 2:2] + values[1::2]
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for single in reversed(levels):
        coins_taken = int(single[:take].sum())
        lengths[:coins_taken] += 1
        take = 2 * (take - coins_taken)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


@dataclass
class Codebook:
    """Canonical codes: within one length, codes ascend with the id, so lengths alone restore them."""

    ids: np.ndarray
    lengths: np.ndarray

    def __post_init__(self):
        order = np.lexsort((self.ids, self.lengths))
        self.ids, self.lengths = self.ids[order].astype(np.int64), self.lengths[order].astype(np.int64)
        self.longest = int(self.lengths[-1]) if len(order) else 1
        spans = 1 << (self.longest - self.lengths)
        self.codes = (np.cumsum(spans) - spans) >> (self.longest - self.lengths)
        self.spans = spans

    def by_id(self) -> tuple[np.ndarray, np.ndarray]:
        size = int(self.ids.max()) + 1 if len(self.ids) else 0
        codes, lengths = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        codes[self.ids], lengths[self.ids] = self.codes, self.lengths
        return codes, lengths

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Id and code length for every value of the next ``longest`` bits."""
        pad = (1 << self.longest) - int(self.spans.sum())
        return (np.concatenate([np.repeat(self.ids, self.spans), np.zeros(pad, np.int64)]).astype(np.uint32),
                np.concatenate([np.repeat(self.lengths, self.spans), np.ones(pad, np.int64)]).astype(np.int64))


def encode_block(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, bytes]:
    """Payload (most significant bit first) and checkpoints of one block."""
    bits = lengths[ids]
    ends = np.cumsum(bits)
    starts = ends - bits
    # A code touches one or two 32-bit words; bits of different codes never overlap, so sums are unions.
    placed = codes[ids] << (64 - bits - (starts & 31)).astype(np.uint64)
    word = starts >> 5
    out = np.zeros(int(ends[-1] >> 5) + 3, np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    out[word[first]] += np.add.reduceat(placed >> np.uint64(32), first)
    out[word[first] + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), first)
    return out.astype(">u4").tobytes(), starts[::CHECKPOINT].astype("<u4").tobytes()


def decode_block(payload: bytes, checkpoints: bytes, count: int, table: tuple[np.ndarray, np.ndarray],
                 longest: int) -> np.ndarray:
    """The block's ids; all runs between checkpoints advance together."""
    words = np.frombuffer(payload, ">u4").astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    at = np.frombuffer(checkpoints, "<u4").astype(np.int64)
    symbols, lengths = table
    out = np.zeros((len(at), CHECKPOINT), np.uint32)
    last = len(pairs) - 1
    for step in range(CHECKPOINT):
        shift = (64 - longest - (at & 31)).astype(np.uint64)
        key = (pairs[np.minimum(at >> 5, last)] >> shift) & np.uint64((1 << longest) - 1)
        key = key.astype(np.int64)
        out[:, step] = symbols[key]
        at = at + lengths[key]
    return out.reshape(-1)[:count]


def _id_runs(cells: pa.Array, counts: pa.Array):
    """All ids of a column of a token table, a few million at a time."""
    offsets = np.frombuffer(cells.buffers()[1], np.int32)[cells.offset:cells.offset + len(cells) + 1]
    total = int(pc.sum(counts).as_py() or 0)
    if total:
        data = memoryview(cells.buffers()[2])[offsets[0]:offsets[-1]]
        ids = np.frombuffer(data, f"<u{len(data) // total}")
        for first in range(0, total, 1 << 22):
            yield ids[first:first + (1 << 22)]


def count_ids(tokens: DataFrame) -> DataFrame:
    """How often each id occurs in ``ids``: one row per id, counted in each task before the shuffle."""
    def count(batches):
        totals = np.zeros(1, np.int64)
        for batch in batches:
            for ids in _id_runs(batch.column(0), batch.column(1)):
                found = np.bincount(ids)
                if len(found) > len(totals):
                    found[:len(totals)] += totals
                    totals = found
                else:
                    totals[:len(found)] += found
        ids = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(totals[ids])], ["id", "count"])

    found = tokens.select("ids", "n_tokens").mapInArrow(count, "id long, count long")
    return found.groupBy("id").agg(F.sum("count").alias("count"))


def write_token_files(tokens: DataFrame, path: str, order: str = "doc_id", block_tokens: int = BLOCK_TOKENS) -> None:
    """Write a token table (``order``, ``ids``, ``n_tokens``) to ``path`` in ascending ``order`` (nulls first).

    The codebook comes from the counts of all ids; it has a row per id of the vocabulary at most,
    which bounds what the driver holds and sends to the tasks.
    """
    spark = tokens.sparkSession
    share_package(spark)
    counted = np.array([tuple(r) for r in count_ids(tokens).collect()], np.int64).reshape(-1, 2)
    counted = counted[np.argsort(counted[:, 0])]
    book = Codebook(counted[:, 0], code_lengths(counted[:, 1]))
    spark.createDataFrame(list(zip(book.ids.tolist(), book.lengths.tolist())), "id long, length long") \
        .coalesce(1).write.parquet(f"{path}/codebook")
    codes, lengths = book.by_id()

    def encode(batches):
        part, block, start = TaskContext.get().partitionId(), 0, 0
        held, names, sizes, total, opened = [], [], [], 0, 0

        def close():
            payload, checkpoints = encode_block(np.concatenate(held), codes, lengths)
            row = [part, block, start, opened, names, sizes, checkpoints, payload]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()),
                     pa.list_(pa.int64()), pa.binary(), pa.binary()]
            columns = [n.split()[0] for n in BLOCK_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], columns)

        for batch in batches:
            for name, cell, n in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                ids, begins = ids_of(cell, n), start + total
                while len(ids):
                    opened = opened if held else begins
                    some = ids[:block_tokens - total]
                    held.append(some)
                    names.append(name)
                    sizes.append(len(some))
                    total += len(some)
                    ids = ids[len(some):]
                    if total == block_tokens:
                        yield close()
                        block, start = block + 1, start + total
                        held, names, sizes, total = [], [], [], 0
        if total:
            yield close()

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (tokens.select(order, "ids", "n_tokens").repartitionByRange(n, order).sortWithinPartitions(order)
     .mapInArrow(encode, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks"))


def crc_shift(crc: int, zeros: int) -> int:
    """The CRC-32 register after ``zeros`` more zero bytes (without the final inversion)."""
    def times(matrix: list[int], vector: int) -> int:
        out = 0
        for row in matrix:
            if vector & 1:
                out ^= row
            vector >>= 1
        return out

    matrix = [0xEDB88320] + [1 << n for n in range(31)]  # one zero bit
    for _ in range(3):
        matrix = [times(matrix, row) for row in matrix]  # one zero byte
    while zeros:
        if zeros & 1:
            crc = times(matrix, crc)
        matrix = [times(matrix, row) for row in matrix]
        zeros >>= 1
    return crc


def joined_crc(pieces: list[tuple[int, int]]) -> int:
    """CRC-32 of a byte string from its parts' (CRC-32, length in bytes), in order."""
    total = pieces[0][0]
    for crc, size in pieces[1:]:
        total = crc_shift(total, size) ^ crc
    return total


def read_token_files(spark: SparkSession, path: str, summarise) -> DataFrame:
    """Decode every block; ``summarise`` turns each document's run of ids in a block into a number.

    One row per run: ``part``, ``doc_id``, ``opened`` (position of the document's first id in
    the part), ``start`` (that of the run), ``n_tokens``, ``summary``, and ``inside``: whether the
    run is surely a whole document, as it neither begins nor ends its block.
    """
    share_package(spark)
    book = np.array([tuple(r) for r in spark.read.parquet(f"{path}/codebook").collect()], np.int64).reshape(-1, 2)
    book = Codebook(book[:, 0], book[:, 1])

    def decode(batches):
        table = book.table()
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["lengths"], np.int64)
                ends = np.cumsum(sizes)
                ids = decode_block(row["payload"], row["checkpoints"], int(ends[-1]), table, book.longest)
                starts = row["start"] + ends - sizes
                opened = np.concatenate([[row["opened"]], starts[1:]])
                inside = np.arange(len(sizes)) % max(1, len(sizes) - 1) > 0
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(sizes), row["part"], np.int32)), pa.array(row["documents"], pa.int64()),
                    pa.array(opened), pa.array(starts), pa.array(sizes),
                    pa.array([summarise(ids[e - n:e]) for e, n in zip(ends.tolist(), sizes.tolist())], pa.int64()),
                    pa.array(inside),
                ], ["part", "doc_id", "opened", "start", "n_tokens", "summary", "inside"])

    return spark.read.parquet(f"{path}/blocks").mapInArrow(
        decode, "part int, doc_id long, opened long, start long, n_tokens long, summary long, inside boolean")


def document_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum covers the decoded
    ids as little-endian unsigned 32-bit integers. Runs of a document that spans blocks are
    joined by their checksums, so no task needs all of its ids.
    """
    runs = read_token_files(spark, path, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    totals = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum(size).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def join_runs(batches):
        for batch in batches:
            cells = [sorted(tuple(r.values()) for r in runs) for runs in batch.column("runs").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("part"), batch.column("doc_id"), batch.column("opened"),
                pa.array([sum(r[1] for r in c) for c in cells], pa.int64()),
                pa.array([joined_crc([(r[2], 4 * r[1]) for r in c]) for c in cells], pa.int64()),
            ], ["part", "doc_id", "opened", "n_tokens", "summary"])

    columns = ["part", "doc_id", "opened", "n_tokens", "summary"]
    cut = runs.where(~F.col("inside")).groupBy("part", "doc_id", "opened").agg(
        F.collect_list(F.struct("start", "n_tokens", "summary")).alias("runs"))
    cut = cut.mapInArrow(join_runs, "part int, doc_id long, opened long, n_tokens long, summary long")
    return runs.where("inside").select(columns).unionByName(cut).join(totals, "part").select(
        "doc_id", (F.col("opened") + F.col("before")).alias("start"), "n_tokens", F.col("summary").alias("ids_crc32"))


def encoded_documents(docs: DataFrame, tokenizer_path: str, path: str) -> DataFrame:
    """Tokenise every text, write its ids to files under ``path`` and digest what the files hold."""
    write_token_files(token_table(docs, tokenizer_path, ["doc_id"]), path)
    return document_digests(docs.sparkSession, path)
