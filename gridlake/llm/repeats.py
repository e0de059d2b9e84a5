"""Repeated passages across a corpus, from suffix arrays over the places that can repeat.

Strings of ``LEAST`` bytes that occur twice hold the same anchor: of the 32-byte
substrings inside them, the one with the smallest hash, at the same distance from their
start. All strings of the corpus therefore fall into runs that share an anchor, and only
runs whose anchor occurs twice can repeat. These are brought together by anchor, and
within each group an enhanced suffix array finds the maximal repeats: a stack scan of
the common-prefix lengths yields the interval tree, and an interval counts when the bytes
to the left of its members differ. Every group comes with all of its occurrences. A
passage longer than a run appears as several overlapping groups.

Copies of a whole text, and equal runs within a task, are told apart by hash and go on
once. The runs at the ends of a passage also hold each document's own text and all differ.
So where an anchor has more than ``MOST_RUNS`` places, its runs are not brought together:
each of their strings of ``LEAST`` bytes is dealt out by its own hash, and all its places
but the first are repeats. This removes the same bytes, and a passage that a third of all
documents share does not fill one task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.common import binary_column, share_package, store, text_slices
from gridlake.llm.jaccard_join import SLICE_BYTES, _BYTE_VALUES, _mix, _power_tables

LEAST = 100
# Stands for a missing document id, before all others.
NO_ID = -(1 << 63)
ANCHOR = 32
REACH = LEAST - ANCHOR + 1
# Runs of one anchor that meet in one task.
MOST_RUNS = 4096
# Strings whose first place a task remembers at a time.
MOST_SEEN = 1 << 19
# Columns that tell what was removed from a document.
REMOVED = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
# Marks places (below 2^31) whose anchor has more than MOST_RUNS.
MANY = np.uint32(1 << 31)


def slice_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts (null: none) and where each begins and the last ends."""
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one anchor: text, first start, last start, anchor place, anchor hash."""
    none = np.zeros(0, np.int64)
    if len(data) < LEAST:
        return none, none, none, none, none.view(np.uint64)
    power, inverse = _power_tables(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * power[:len(data)])])
    n = len(data) - ANCHOR + 1
    hashes = _mix((sums[ANCHOR:] - sums[:n]) * inverse[:n])
    # The upper half orders anchors, the lower half is their place: the leftmost of equal ones wins.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    width = 1
    while width * 2 <= REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    starts = len(data) - LEAST + 1
    place = (np.minimum(least[:starts], least[REACH - width:REACH - width + starts]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:starts]
    inside = np.arange(starts) + LEAST <= offsets[text + 1]
    fresh = inside & np.concatenate([[True], (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]])
    first = np.flatnonzero(fresh)
    ends = np.flatnonzero(inside & np.concatenate([fresh[1:] | ~inside[1:], [True]]))
    return text[first], first, ends, place[first], hashes[place[first]]


def _anchor_rows(blocks: int):
    """Anchors of all distinct texts, dealt out by hash: where the same one occurs is found per block."""
    def emit(batches):
        seen = set()
        for table in text_slices(batches, "text", SLICE_BYTES):
            data, offsets = slice_bytes(table["text"].combine_chunks())
            names = table["text_id"].to_numpy()
            fresh = np.array([not (x in seen or seen.add(x)) for x in names.tolist()], bool)
            text, _, _, place, hashes = anchored_runs(data, offsets)
            keep = fresh[text]
            text, place, hashes = text[keep], place[keep], hashes[keep]
            if not len(text):
                continue
            block = ((hashes >> np.uint64(40)) % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(block, kind="stable")
            ends = np.searchsorted(block[order], np.arange(blocks + 1))
            used = np.flatnonzero(np.diff(ends))
            bounds = np.concatenate([ends[used], [len(order)]])
            text = text[order]
            yield pa.RecordBatch.from_arrays([
                pa.array(used.astype(np.int32)), binary_column((hashes[order] & np.uint64(0xFFFFFFFF)).astype("<u4"), bounds),
                binary_column(names[text], bounds),
                binary_column((place[order] - offsets[text]).astype("<u4"), bounds)], ["block", "anchors", "texts", "places"])
    return emit


def _repeated_anchors(most_runs: int):
    """Per text the places of its anchors that occur again, in it or in another text; ``MANY`` marks frequent ones."""
    def emit(batches):
        parts = []
        for batch in batches:
            for block, *cells in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
                anchors, texts, places = (np.frombuffer(c.as_buffer(), t) for c, t in zip(cells, ("<u4", "<i8", "<u4")))
                parts.append((anchors.astype(np.uint64) | np.uint64(block << 32), texts, places))
        if not parts:
            return
        keys, texts, places = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(keys, kind="stable")
        same = np.concatenate([[False], keys[order][1:] == keys[order][:-1]])
        same[:-1] |= same[1:]
        order = order[same]
        order = order[np.lexsort((places[order], texts[order], keys[order]))]
        keys, texts, places = keys[order], texts[order], places[order]
        # Tasks may send the same text: only different occurrences make a repeat.
        fresh = np.ones(len(keys), bool)
        fresh[1:] = (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1]) | (places[1:] != places[:-1])
        keys, texts, places = keys[fresh], texts[fresh], places[fresh]
        again = np.concatenate([[False], keys[1:] == keys[:-1]]) if len(keys) else np.zeros(0, bool)
        again[:-1] |= again[1:]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        count = np.diff(np.append(first, len(keys)))
        places = np.where(np.repeat(count, count) > most_runs, places | MANY, places)
        order = np.argsort(texts[again], kind="stable")
        texts, places = texts[again][order], places[again][order]
        starts = np.flatnonzero(np.diff(texts, prepend=texts[:1] + 1)) if len(texts) else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([
            pa.array(texts[starts]), binary_column(places, np.append(starts, len(texts)))], ["text_id", "places"])
    return emit


def _runs_to_compare(batches):
    """The runs around repeated anchors; equal runs of a task after the first are repeats already.

    Of runs around frequent anchors, the names of all their strings take the place of the run.
    """
    names = ["anchor", "doc_id", "text_id", "start", "length", "run"]
    first_seen: dict[bytes, tuple[int, int, int]] = {}

    def is_later(name: bytes, at: tuple[int, int, int]) -> bool:
        """Whether the string has an earlier place; if not, this is its first so far."""
        before = first_seen.get(name)
        if before is not None and before < at:
            return True
        first_seen[name] = at
        return False

    for table in text_slices(batches, "text", SLICE_BYTES):
        if len(first_seen) > MOST_SEEN:
            first_seen.clear()
        data, offsets = slice_bytes(table["text"].combine_chunks())
        owners = list(zip(table["doc_id"].to_pylist(), table["text_id"].to_pylist()))
        text, first, last, place, hashes = anchored_runs(data, offsets)
        mark = np.zeros(len(data) + 1, np.uint8)
        for cell, o, end in zip(table["places"].to_pylist(), offsets[:-1], offsets[1:]):
            for places in cell:
                places = np.frombuffer(places, "<u4")
                places = places[(places & ~MANY) < end - o]  # others are those of a text with the same name
                mark[(places & ~MANY) + o] = 1 + (places >= MANY)
        rows: list[tuple] = []
        keep = mark[place] > 0
        raw = data.tobytes()
        for t, a, b, h, many in zip(text[keep].tolist(), first[keep].tolist(), last[keep].tolist(),
                                    hashes[keep].view(np.int64).tolist(), (mark[place[keep]] > 1).tolist()):
            run, owner, start = raw[a:b + LEAST], owners[t], a - int(offsets[t])
            name = xxhash.xxh3_128_digest(run)
            if first_seen.get(name) == (*owner, start):  # the same document in a repeated row
                continue
            if is_later(name, (*owner, start)):
                rows.append((h, *owner, start, len(run), None))
            elif not many:
                rows.append((h, *owner, start, len(run), run))
            else:
                repeated = 0  # strings just before this one that are repeats
                for i in range(b - a + 1):
                    name = xxhash.xxh3_128_digest(run[i:i + LEAST])
                    if is_later(name, (*owner, start + i)):
                        repeated += 1
                        continue
                    if repeated:
                        rows.append((h, *owner, start + i - repeated, LEAST + repeated - 1, None))
                        repeated = 0
                    rows.append((int.from_bytes(name[:8], "little", signed=True), *owner, start + i, LEAST, name))
                if repeated:
                    rows.append((h, *owner, start + b - a + 1 - repeated, LEAST + repeated - 1, None))
        types = [pa.int64()] * 5 + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, types)], names)


def suffix_array(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at ``starts`` by their first 256 bytes, and common prefixes of neighbours.

    No run is longer. ``data`` ends in 128 zeros at least; ranks of 8 bytes are doubled until
    they cover 128, and two of these order a suffix.
    """
    words = np.zeros(len(data), np.uint64)
    for k in range(8):
        words[:len(data) - k] |= data[k:].astype(np.uint64) << np.uint64(56 - 8 * k)
    levels, width = [words], 8
    while width < 128:
        low = levels[-1]
        second = np.concatenate([low[width:], np.zeros(width, low.dtype)])
        if width == 8:
            low, second = (np.unique(x, return_inverse=True)[1].astype(np.uint64) for x in (low, np.append(low, 0)))
            levels[-1] = low
            second = np.concatenate([low[width:], np.full(width, low[-1])])
        levels.append(np.unique((low << np.uint64(32)) | second, return_inverse=True)[1].astype(np.uint64))
        width *= 2
    order = starts[np.argsort((levels[-1][starts] << np.uint64(32)) | levels[-1][starts + 128], kind="stable")]
    common = np.zeros(len(order), np.int64)
    i, j = order[:-1].copy(), order[1:].copy()
    for level, width in zip([levels[-1], *reversed(levels)], [128, 128, 64, 32, 16, 8]):
        same = (level[np.minimum(i, len(data) - 1)] == level[np.minimum(j, len(data) - 1)]) & (np.maximum(i, j) < len(data))
        i, j = i + width * same, j + width * same
    for _ in range(8):
        same = (np.maximum(i, j) < len(data)) & (data[np.minimum(i, len(data) - 1)] == data[np.minimum(j, len(data) - 1)])
        i, j = i + same, j + same
    common[1:] = i - order[:-1]
    return order, common


def maximal_repeats(runs: list[bytes]) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Maximal repeats of ``LEAST`` bytes or more over distinct strings: length, strings and offsets of all occurrences."""
    sizes = np.array([len(r) for r in runs], np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    # UTF-8 has no byte 255: where a string ends, it differs from all that go on.
    data = np.frombuffer(b"\xff".join(runs) + b"\xff" + bytes(128), np.uint8)
    count = sizes - LEAST + 1
    owner = np.repeat(np.arange(len(runs)), count)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    where = np.full(len(data), -1, np.int64)
    where[begins[owner] + offset] = np.arange(len(owner))
    order, common = suffix_array(data, begins[owner] + offset)
    entry = where[order]
    room = sizes[owner[entry]] - offset[entry]
    common[1:] = np.minimum(common[1:], np.minimum(room[1:], room[:-1]))
    left = np.where(offset[entry] > 0, data[np.maximum(order - 1, 0)].astype(np.int64), -1 - np.arange(len(order)))
    # Stretches of neighbours with a long common prefix; if all their left bytes agree, so do those of all parts.
    cuts = np.flatnonzero(common < LEAST)
    stops = np.append(cuts[1:], len(order))
    low, high = np.minimum.reduceat(left, cuts), np.maximum.reduceat(left, cuts)
    found = []
    for a, b in zip(cuts[(stops - cuts > 1) & (low != high)].tolist(), stops[(stops - cuts > 1) & (low != high)].tolist()):
        stack: list[tuple[int, int]] = []  # open intervals: common prefix, first member
        for i, height in enumerate([*common[a + 1:b].tolist(), 0], a + 1):
            begin = i - 1
            while stack and stack[-1][0] > height:
                size, begin = stack.pop()
                if (left[begin:i] != left[begin]).any():
                    members = entry[begin:i]
                    found.append((size, owner[members], offset[members]))
            if height >= LEAST and (not stack or stack[-1][0] < height):
                stack.append((height, begin))
    return found


def _repeats(batches):
    """Occurrences of maximal repeats but for the first of each, from rows sorted by anchor."""
    names = ["doc_id", "text_id", "start", "length"]

    def later(places: set[tuple[int, int, int]], size: int):
        first = min(places)
        # Names of single strings are shorter than these.
        return [(*p, max(size, LEAST)) for p in places if p != first]

    def compare(group: dict[bytes, set[tuple[int, int, int]]]):
        """``group``: the distinct runs of some anchors with all places, to which equal runs add nothing new."""
        out = [x for run, places in group.items() for x in later(places, len(run))]
        runs = [run for run in group if len(run) >= LEAST]
        firsts = [min(group[run]) for run in runs]
        for size, owners, offsets in maximal_repeats(runs) if len(runs) > 1 else []:
            out += later({(*firsts[o][:2], firsts[o][2] + d) for o, d in zip(owners.tolist(), offsets.tolist())}, size)
        return out

    group, held, last, alone = {}, 0, None, {}
    for batch in batches:
        out = []
        for anchor, doc_id, text_id, start, length, run in zip(*(c.to_pylist() for c in batch.columns)):
            if run is None:
                out.append((doc_id, text_id, start, length))
                continue
            if anchor != last:
                # Anchors with one distinct run have nothing to compare beyond its copies.
                if len(alone) == 1:
                    (one, places), = alone.items()
                    out += later(places, len(one))
                else:
                    group.update(alone)
                    held += sum(map(len, alone))
                alone, last = {}, anchor
                if held > SLICE_BYTES:
                    out += compare(group)
                    group, held = {}, 0
            alone.setdefault(run, set()).add((doc_id, text_id, start))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)
    group.update(alone)
    if out := compare(group):
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)


def _cut(batches):
    """Each text without its repeated spans."""
    for table in text_slices(batches, "_text", SLICE_BYTES):
        data, offsets = slice_bytes(table["_text"].combine_chunks())
        found = []
        for a, b, spans in zip(offsets[:-1].tolist(), offsets[1:].tolist(), table["_spans"].to_pylist()):
            size = b - a
            marks = np.zeros(size + 1, np.int64)
            for start, length in [tuple(s.values()) for s in spans or []]:
                marks[start] += 1
                marks[start + length] -= 1
            gone = np.cumsum(marks)[:size] > 0
            kept = data[a:b][~gone].tobytes()
            spans = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if size else 0
            found.append((size, size - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
        columns = [pa.array(c, t) for c, t in zip(zip(*found), [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()])]
        out = table.drop(["_text", "_spans"])
        for name, column in zip(REMOVED, columns):
            out = out.append_column(name, column)
        yield from out.to_batches()


def repeated_spans(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """All occurrences of repeated strings but the first: ``doc_id``, ``text_id``, ``start``, ``length`` (bytes), overlaps included.

    ``texts`` has one document for each distinct text (``doc_id``, ``text_id``); others are not searched.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchors = docs.select("text_id", "text").mapInArrow(_anchor_rows(2 * n), "block int, anchors binary, texts binary, places binary")
    repeated = anchors.repartitionById(n, "block").mapInArrow(_repeated_anchors(MOST_RUNS), "text_id long, places binary")
    repeated = repeated.groupBy("text_id").agg(F.collect_list("places").alias("places")).join(texts, "text_id")
    searched = docs.join(repeated, ["doc_id", "text_id"])
    runs = searched.mapInArrow(_runs_to_compare, "anchor long, doc_id long, text_id long, start long, length long, run binary")
    spread = F.when(F.col("run").isNull(), F.xxhash64("doc_id", "start")).otherwise(F.col("anchor"))
    return runs.withColumn("anchor", spread).repartition(n, "anchor").sortWithinPartitions("anchor").mapInArrow(
        _repeats, "doc_id long, text_id long, start long, length long")


def without_repeats(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Every document without the bytes of repeated strings: ``keep`` and what was removed.

    A byte goes when a string of ``LEAST`` bytes that covers it also starts earlier: in a
    document with a smaller ``doc_id`` (null first) or earlier in the same one. Adds ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept_sha256`` (of the bytes that
    remain) and ``kept``, their text without characters that a cut has split. These take the
    place of columns in ``keep`` that have the same names.
    Null texts are empty. Rows with the same ``doc_id`` and text count as one document; different
    texts with one ``doc_id`` are documents of their own, ordered by a hash of the text.
    """
    share_package(docs.sparkSession)
    keep = [c for c in keep if c not in REMOVED]
    key = [F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("text_id")]
    keyed = docs.select(*key, "text")
    # The second hash tells apart the few texts that share a name among very many.
    named = store(keyed.select("doc_id", "text_id", F.xxhash64(F.lit(1), "text").alias("check"),
                               F.octet_length("text").cast("long").alias("size")).where(f"size >= {LEAST}"), "texts")
    texts = named.groupBy("text_id", "check").agg(F.min("doc_id").alias("doc_id"))
    # A later copy of a whole text repeats from its first byte to its last.
    copies = named.join(texts.withColumnRenamed("doc_id", "_holder"), ["text_id", "check"]).where("doc_id > _holder").select(
        "doc_id", "text_id", F.lit(0).cast("long").alias("start"), F.col("size").alias("length")).distinct()
    spans = store(repeated_spans(keyed, texts.select("doc_id", "text_id").distinct()).unionByName(copies).groupBy("doc_id", "text_id").agg(
        F.collect_list(F.struct("start", "length")).alias("_spans")), "spans")
    spans = spans.withColumnsRenamed({"doc_id": "_edited", "text_id": "_edited_text"})
    kept = docs.select(*keep, F.col("text").alias("_text"), *(k.alias(name) for k, name in zip(key, ["_key", "_key_text"])))
    joined = kept.join(spans, (F.col("_key") == F.col("_edited")) & (F.col("_key_text") == F.col("_edited_text")), "left").drop(
        "_key", "_key_text", "_edited", "_edited_text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.select(keep).schema) if keep else ""
    return joined.mapInArrow(_cut, f"{schema}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")
