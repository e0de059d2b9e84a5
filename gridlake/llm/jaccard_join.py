"""Exact n-gram Jaccard join as a blocked sparse product of documents and word n-grams.

Two documents link when their sets of word 5-grams have a Jaccard similarity of at
least 0.8. The rows of the incidence matrix are the distinct sets, its columns the
n-grams. Size-derived bounds keep the product small: of a set with n members, only the
``n - ceil(0.8 n) + 1`` first in a common order can hold the first n-gram that it shares
with a similar set, so only these enter the product, and sizes must be within 0.8 of
each other. The order puts n-grams that many documents have last. Their frequencies come
from a table of ``CELLS`` counters over all documents, whose size is fixed; any common
order gives the same links, a better one fewer candidates.

Columns are multiplied in blocks by n-gram hash. In a column of m sets each meets about
log m others, not all of them; overlaps are then counted on the whole sets. What these
links leave unconnected is completed: sets that share a column but not a component meet
in a second product. In both, a signature of 1024 bits a set gives a lower bound of how many
n-grams two sets do not share, and only pairs that it leaves open are compared in full: first
each set with its nearest by that bound, then those pairs whose sets are not connected yet. So
a group of m near copies costs m log m pairs of names but about m whole sets, and no link
between components is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.common import binary_column, share_package, store, text_slices
from gridlake.llm.components import components

NGRAM = 5
SIMILAR_PERCENT = 80
CELLS = 1 << 20
CELL_CHUNK = 1 << 14
SLICE_BYTES = 2 << 20
# Text whose n-grams are held at a time.
SET_BYTES = 1 << 20
SIGNATURE_BITS = 1024
# Bits that tell which documents may be needed; 64 of them are one row of a table that every task gets.
MARK_BITS = 1 << 24
# Members of a column that meet in one task; larger columns are split into pairs of parts.
PART = 4096
# Sets that are compared with one other set in one task.
PARTNERS = 256

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(0, 1 << 64, 256, np.uint64, endpoint=False)
_PLACES = _random.integers(0, 1 << 64, NGRAM, np.uint64, endpoint=False) | np.uint64(1)
_BASE = int(_random.integers(0, 1 << 62)) * 4 + 5
_LOWERED = bytes(b + 32 * (65 <= b <= 90) for b in range(256))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_powers: list[np.ndarray] = []


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, for positions up to ``size``."""
    if not _powers or len(_powers[0]) < size:
        size = size * 5 // 4
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table))
        _powers[:] = tables
    return _powers


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(texts: pa.Array, table: bytes = _LOWERED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (64 bits) of all words in order, and where the words of each text begin and the last end.

    Words are runs of bytes other than ASCII white space, after ``table`` has replaced each byte.
    """
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = memoryview(texts.buffers()[2] or b"")[offsets[0]:offsets[-1]].tobytes().translate(table)
    offsets = offsets - offsets[0]
    data = np.frombuffer(raw, np.uint8)
    inside = np.concatenate([[False], ~_IS_SPACE[data], [False]])
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | breaks))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | breaks))
    power, inverse = _power_tables(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * power[:len(data)])])
    words = _mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return words, np.searchsorted(starts, offsets)


def ngram_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes (64 bits) of each text; texts of fewer words count as one n-gram.

    A-Z are lower-cased. Null and blank texts have empty sets.
    """
    words, first = word_hashes(texts)
    grams = np.zeros(max(0, len(words) - NGRAM + 1), np.uint64)
    for k in range(NGRAM):
        grams += words[k:k + len(grams)] * _PLACES[k]
    grams = _mix(grams)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= NGRAM:
            out.append(np.unique(grams[a:b - NGRAM + 1]))
        else:
            out.append(_mix((words[a:b] * _PLACES[:b - a]).sum(keepdims=True, dtype=np.uint64)) if b > a else grams[:0])
    return out


def set_id(grams: np.ndarray) -> int:
    """A 64-bit name that equal sets share."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes())).astype(np.int64))


def signature(grams: np.ndarray) -> bytes:
    """For each of ``SIGNATURE_BITS`` cells, whether an odd number of the set's members falls into it.

    Two signatures differ in at most as many bits as the sets have members that they do not share.
    """
    cells = np.bincount((grams >> np.uint64(40)).astype(np.int64) % SIGNATURE_BITS, minlength=SIGNATURE_BITS)
    return np.packbits((cells & 1).astype(np.uint8)).tobytes()


def _sets(batches):
    """Per slice of the batches: the slice and its texts' n-gram sets."""
    for table in text_slices(batches, "text", SET_BYTES):
        yield table, ngram_sets(table["text"].combine_chunks())


def prefix_length(n):
    """How many members of an ordered set of ``n`` can hold the first one shared with a similar set."""
    return n - (SIMILAR_PERCENT * n + 99) // 100 + 1


def _measure(batches):
    """Rows (doc_id, set, n_grams, signature) of all documents, then the task's n-gram counters in chunks."""
    cells = np.zeros(CELLS, np.uint32)
    names = ["doc_id", "set", "n_grams", "signature", "chunk", "counts"]
    for table, sets in _sets(batches):
        sizes = np.array([len(s) for s in sets], np.int64)
        cells += np.bincount((np.concatenate(sets) & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS).astype(np.uint32)
        none = pa.nulls(len(sets), pa.int32())
        yield pa.RecordBatch.from_arrays([
            table["doc_id"].combine_chunks(), pa.array([set_id(s) for s in sets], pa.int64(), mask=sizes == 0),
            pa.array(sizes), pa.array([signature(s) for s in sets], pa.binary()), none, pa.nulls(len(sets), pa.binary())], names)
    chunks = np.flatnonzero(cells.reshape(-1, CELL_CHUNK).any(axis=1))
    if len(chunks):
        none = pa.nulls(len(chunks), pa.int64())
        counts = binary_column(cells.reshape(-1, CELL_CHUNK)[chunks].reshape(-1), np.arange(len(chunks) + 1) * CELL_CHUNK)
        yield pa.RecordBatch.from_arrays([none, none, none, pa.nulls(len(chunks), pa.binary()), pa.array(chunks.astype(np.int32)), counts], names)


def _add_counts(batches):
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, cell in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts = np.frombuffer(cell.as_buffer(), np.uint32)
            totals[chunk] = totals.get(chunk, 0) + counts.astype(np.uint64)
    yield pa.RecordBatch.from_arrays([
        pa.array(list(totals), pa.int32()),
        pa.array([np.minimum(t, 2**32 - 1).astype(np.uint32).tobytes() for t in totals.values()], pa.binary())], ["chunk", "counts"])


def _product_rows(frequency, blocks: int):
    """For each set its prefix, dealt out to blocks of columns; equal sets of a task go once."""
    def emit(batches):
        cells, seen = frequency.value, set()
        for _, sets in _sets(batches):
            grams, nodes, sizes = [], [], []
            for s in sets:
                if len(s) and (node := set_id(s)) not in seen:
                    seen.add(node)
                    order = np.lexsort((s, cells[(s & np.uint64(CELLS - 1)).astype(np.int64)]))
                    grams.append(s[order[:prefix_length(len(s))]])
                    nodes.append(node)
                    sizes.append(len(s))
            if not nodes:
                continue
            counts = np.array([len(g) for g in grams])
            flat = np.concatenate(grams)
            block = ((flat >> np.uint64(40)) % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(block, kind="stable")
            ends = np.searchsorted(block[order], np.arange(blocks + 1))
            used = np.flatnonzero(np.diff(ends))
            bounds = np.concatenate([ends[used], [len(flat)]])
            owner = np.repeat(np.arange(len(nodes)), counts)[order]
            yield pa.RecordBatch.from_arrays([
                pa.array(used.astype(np.int32)), binary_column((flat[order] & np.uint64(0xFFFFFFFF)).astype("<u4"), bounds),
                binary_column(np.array(nodes, "<i8")[owner], bounds), binary_column(np.array(sizes, "<u4")[owner], bounds),
            ], ["block", "grams", "nodes", "sizes"])
    return emit


def _multiply(batches):
    """Candidate pairs (a, b) of a block's columns, and the members of columns that have more pairs."""
    parts = []
    for batch in batches:
        for block, *cells in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
            grams, nodes, sizes = (np.frombuffer(c.as_buffer(), t) for c, t in zip(cells, ("<u4", "<i8", "<u4")))
            parts.append((grams.astype(np.uint64) | np.uint64(block << 32), nodes, sizes))
    if not parts:
        return
    keys, nodes, sizes = (np.concatenate(x) for x in zip(*parts))
    del parts
    order = np.argsort(keys, kind="stable")
    shared = keys[order]
    shared = np.concatenate([[False], shared[1:] == shared[:-1]])
    shared[:-1] |= shared[1:]
    order = order[shared]
    order = order[np.lexsort((nodes[order], sizes[order], keys[order]))]
    keys, nodes, sizes = keys[order], nodes[order], sizes[order].astype(np.int64)
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
    keys, nodes, sizes = keys[fresh], nodes[fresh], sizes[fresh]
    pairs, step = [np.zeros((0, 2), np.int64)], 1
    while step < len(keys):
        near = np.flatnonzero((keys[step:] == keys[:-step]) & (100 * sizes[:-step] >= SIMILAR_PERCENT * sizes[step:]))
        if not len(near):
            break
        found = np.stack([nodes[near], nodes[near + step]], axis=1)
        pairs.append(np.unique(np.sort(found, axis=1), axis=0))
        step *= 2
    pairs = np.unique(np.concatenate(pairs), axis=0)
    names = ["a", "b", "column", "size"]
    none = pa.nulls(len(pairs), pa.int64())
    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), none, none], names)
    # Columns of four sets or more have pairs that were not formed; equal columns are told once.
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1))) if len(keys) else np.zeros(0, np.int64)
    ends, told = np.append(starts[1:], len(keys)), set()
    for a, b in zip(starts.tolist(), ends.tolist()):
        if b - a > 3 and (name := set_id(nodes[a:b])) not in told:
            told.add(name)
            yield pa.RecordBatch.from_arrays([
                pa.array(nodes[a:b]), pa.nulls(b - a, pa.int64()), pa.array(np.full(b - a, name)), pa.array(sizes[a:b])], names)


def _can_be_similar(unshared: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether sets that together have ``sizes`` members, ``unshared`` or more of them in one set only, can be similar."""
    return (100 + SIMILAR_PERCENT) * unshared <= (100 - SIMILAR_PERCENT) * sizes


def _possible_pairs(batches):
    """The candidate pairs that their signatures leave open, with the least number of n-grams not shared."""
    for batch in batches:
        x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(batch.num_rows, SIGNATURE_BITS // 64) for c in ("x", "y"))
        unshared = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
        pairs = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(unshared)], ["a", "b", "unshared"])
        yield pairs.filter(pa.array(_can_be_similar(unshared, batch.column("sizes").to_numpy())))


def _open_pairs(members: pa.Table) -> pa.Table:
    """Pairs of a column's members from different components that can be similar by their sizes and signatures."""
    node, component, size = (members[c].to_numpy() for c in ("node", "component", "size"))
    bits = np.frombuffer(b"".join(members["signature"].to_pylist()), np.uint64).reshape(len(node), -1)
    pairs = [np.zeros((0, 2), np.int64)]
    for at in range(0, len(node), 256):
        rows = slice(at, at + 256)
        unshared = np.zeros((len(node[rows]), len(node)), np.int64)
        for word in bits.T:
            unshared += np.bitwise_count(word[rows, None] ^ word)
        unshared = np.maximum(unshared, abs(size[rows, None] - size))
        near = _can_be_similar(unshared, size[rows, None] + size)
        a, b = np.nonzero(near & (component[rows, None] != component) & (node[rows, None] < node))
        pairs.append(np.stack([node[a + at], node[b]], axis=1))
    pairs = np.concatenate(pairs)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _similar(batches):
    """The pairs (a, b) whose sets are similar enough.

    Rows are (b, part, node, text): in each part of b's pairs the text of b itself comes first, then
    those of its partners. Texts of another set than ``node``, which share a document's id, are passed over.
    """
    last, x = None, None
    for table, sets in _sets(batches):
        a, b = [], []
        for y, hub, part, node in zip(sets, *(table[c].to_pylist() for c in ("b", "part", "node"))):
            if not len(y) or (hub, part, node) == last or set_id(y) != node:
                continue
            if node == hub:
                last, x = (hub, part, node), y
            elif last == (hub, part, hub):
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                if 100 * shared >= SIMILAR_PERCENT * (len(x) + len(y) - shared):
                    a.append(node)
                    b.append(hub)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def likely(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most rows whose ``doc_id`` is not among ``_holder`` of ``wanted``, and with all that are.

    So the texts of documents without a partner are not shuffled. The bits are MARK_BITS / 64 rows at most; with
    far more wanted documents than bits, fewer of the others are left out.
    """
    bit = lambda column: F.pmod(F.xxhash64(column), F.lit(MARK_BITS))
    marks = wanted.select(bit("_holder").alias("bit")).groupBy(F.expr("bit div 64").alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("_bits"))
    marked = docs.withColumn("_bit", bit("doc_id")).join(F.broadcast(marks), F.expr("_bit div 64 = _word"))
    return marked.where("getbit(_bits, int(_bit % 64)) = 1").select(docs.columns)


def similar_pairs(docs: DataFrame, holders: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those distinct ``pairs`` (a, b) that are similar, by the whole text of one document each (``holders``: node, doc_id).

    The partners of one b meet in parts of about ``PARTNERS``, each with one copy of b's text. Texts are
    shuffled rather than their sets, which take several times the space.
    """
    parts = pairs.groupBy("b").agg(F.ceil(F.count("*") / PARTNERS).alias("parts"))
    partners = pairs.join(parts, "b").select("b", F.pmod(F.xxhash64("a"), "parts").alias("part"), F.col("a").alias("node"))
    hubs = parts.select("b", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("b").alias("node"))
    wanted = store(partners.union(hubs).join(holders.withColumnRenamed("doc_id", "_holder"), "node"), "wanted")
    texts = likely(docs.select("doc_id", "text"), wanted).join(wanted, F.col("doc_id").eqNullSafe(F.col("_holder")))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = texts.select("b", "part", "node", "text").repartition(n, "b", "part")
    return met.sortWithinPartitions("b", "part", F.col("node") != F.col("b"), "node").mapInArrow(_similar, "a long, b long").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's group of near duplicates: ``doc_id``, ``n_grams`` (size of its set), ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable by links. Documents without words
    have an empty set and no link. One row per input row; rows with the same set link.
    """
    spark = docs.sparkSession
    share_package(spark)
    docs = docs.select("doc_id", "text")
    found = store(docs.mapInArrow(_measure, "doc_id long, set long, n_grams long, signature binary, chunk int, counts binary"), "ngrams")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = found.where("chunk is not null").select("chunk", "counts").repartition(min(n, CELLS // CELL_CHUNK), "chunk")
    cells = np.zeros(CELLS, np.uint32)
    for chunk, counts in counted.mapInArrow(_add_counts, "chunk int, counts binary").collect():  # CELLS counters in all
        cells[chunk * CELL_CHUNK:(chunk + 1) * CELL_CHUNK] = np.frombuffer(counts, np.uint32)
    frequency = spark.sparkContext.broadcast(cells)
    blocks = 2 * n
    rows = docs.mapInArrow(_product_rows(frequency, blocks), "block int, grams binary, nodes binary, sizes binary")
    product = store(rows.repartitionById(n, "block").mapInArrow(_multiply, "a long, b long, column long, size long"), "pairs")
    documents = found.where("chunk is null")
    holders = documents.where("set is not null").groupBy(F.col("set").alias("node")).agg(F.min("doc_id").alias("doc_id"))
    signatures = documents.where("set is not null").groupBy(F.col("set").alias("node")).agg(
        F.first("signature").alias("signature"), F.first("n_grams").alias("n"))
    candidates = product.where("b is not null").select("a", "b").distinct()
    signed = candidates.join(signatures.toDF("a", "x", "m"), "a").join(signatures.toDF("b", "y", "n"), "b")
    possible = store(signed.select("a", "b", "x", "y", (F.col("m") + F.col("n")).alias("sizes")).mapInArrow(
        _possible_pairs, "a long, b long, unshared long"), "candidates")
    nearest = store(possible.groupBy("a").agg(F.min(F.struct("unshared", "b")).alias("near")).select("a", "near.b"), "nearest")
    first = components(store(similar_pairs(docs, holders, nearest), "similar"))
    apart = possible.select("a", "b")
    for side in ("a", "b"):
        apart = apart.join(first.toDF(side, f"_{side}"), side, "left").withColumn(f"_{side}", F.coalesce(f"_{side}", side))
    apart = apart.where("_a <> _b").select("a", "b")
    # Sets that share a column but are not connected yet.
    members = product.where("b is null").select(F.col("a").alias("node"), "column", "size").distinct()
    members = members.join(first, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = members.groupBy("column").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.ceil(F.count("*") / PART).alias("parts"))
    members = members.join(mixed.where("x < y").drop("x", "y"), "column").join(signatures.drop("n"), "node")
    # Each pair of a column's parts is one group, so that no column has to fit into one task.
    members = members.withColumn("part", F.pmod(F.xxhash64("node"), "parts")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).where("parts = 1 or part <> other")
    members = members.select("column", "node", "component", "size", "signature",
                             F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    open_pairs = members.groupBy("column", "low", "high").applyInArrow(_open_pairs, "a long, b long").distinct()
    open_pairs = store(open_pairs.union(apart).distinct().join(nearest, ["a", "b"], "left_anti"), "open-pairs")
    more = similar_pairs(docs, holders, open_pairs)
    groups = components(first.toDF("a", "b").union(more))
    labelled = holders.join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "doc_id")
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labelled = labelled.drop("doc_id").join(smallest, "component").select("node", "component_id")
    return documents.join(labelled, F.col("set") == F.col("node"), "left").select(
        "doc_id", "n_grams", F.coalesce("component_id", "doc_id").alias("component_id"))
