"""The trie of conversation prefixes, with subtree totals gathered by van Emde Boas recursion.

A trie of depth D is cut at half its depth into an upper trie and the lower forests below
the cut; each of these is cut again until one level is left. A lower forest's totals are
grafted onto the node above it (the cut prefix, which has a name) and count for each of
that node's ancestors in its upper trie. The bits of a depth tell all cuts above a node,
so every level of the recursion is worked on at once: a node sends its weight once per
cut, weights are added up per cut prefix, and each sum goes up one upper trie. That takes
N log D rows for N nodes, where sending every weight to every ancestor would take N D.

Prefixes are named by two 64-bit sums (exclusive or) of hashes of their turns and places.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.common import store

NODE = ["place", "high", "low"]
# Turns, and members, that are handled as one unit before units are put together.
STRETCH_BITS = 10
NO_MEMBERS = hashlib.sha256(b"").hexdigest()


def running(rows: DataFrame, stretch: Column, order: list[str | Column], fold, values: dict[str, Column]) -> DataFrame:
    """Add running totals of ``values`` by ``fold`` (sum or exclusive or) within each conversation, each row included.

    ``stretch`` must not fall in the order of rows. Only a stretch is sorted in one task; what
    comes before it is one row per stretch. ``rows`` is read twice.
    """
    rows = rows.withColumn("_stretch", F.coalesce(stretch, F.lit(-(1 << 62)).cast("long")))
    sums = rows.groupBy("conv_id", "_stretch").agg(*[fold(v).alias(f"_{n}") for n, v in values.items()])
    earlier = Window.partitionBy("conv_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumns({f"_{n}": F.coalesce(fold(f"_{n}").over(earlier), F.lit(0)) for n in values})
    inside = Window.partitionBy("conv_id", "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    together = (lambda a, b: a.bitwiseXOR(b)) if fold is F.bit_xor else (lambda a, b: a + b)
    return rows.withColumns({n: fold(v).over(inside) for n, v in values.items()}).join(sums, ["conv_id", "_stretch"]).withColumns(
        {n: together(F.col(n), F.col(f"_{n}")) for n in values}).drop("_stretch", *[f"_{n}" for n in values])


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Store each conversation's prefixes, the empty one included.

    Columns: ``conv_id``, ``place`` (number of turns), ``high`` and ``low`` (its name), ``above_high``
    and ``above_low`` (the name without its last turn), ``n_chars`` (of its last text).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = store(turns.select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"),
                                F.length(text).cast("long").alias("n_chars")), "turns")
    placed = store(running(hashed, F.shiftright("turn", STRETCH_BITS), [F.col("turn").asc_nulls_first(), "a", "b"],
                           F.sum, {"place": F.lit(1).cast("long")}), "places")
    high, low = F.xxhash64("a", "b", "place"), F.xxhash64("b", "place", "a")
    named = running(placed, F.shiftright("place", STRETCH_BITS), ["place"], F.bit_xor, {"high": high, "low": low})
    named = named.select("conv_id", *NODE, F.col("high").bitwiseXOR(high).alias("above_high"),
                         F.col("low").bitwiseXOR(low).alias("above_low"), "n_chars")
    zero = F.lit(0).cast("long")
    roots = conversations.select("conv_id").distinct().select(
        "conv_id", zero.alias("place"), zero.alias("high"), zero.alias("low"), F.lit(None).cast("long").alias("above_high"),
        F.lit(None).cast("long").alias("above_low"), zero.alias("n_chars"))
    return store(named.unionByName(roots), "prefixes")


def graft(nodes: DataFrame, paths: DataFrame, weights: list[str]) -> DataFrame:
    """The sums of ``weights`` over all nodes below each node that has any: ``place``, ``high``, ``low`` and the sums.

    ``nodes`` has ``conv_id`` (a member) and ``place``; ``paths`` the prefixes of all conversations.
    """
    # Bit k of a depth: the node is in the lower half of a part of 2^(k+1) levels, whose cut is above the lower half.
    cuts = F.expr("transform(filter(sequence(0, length(bin(place)) - 1), k -> getbit(place, k) = 1), "
                  "k -> shiftleft(shiftright(place, k), k) - 1)")
    sent = nodes.where("place > 0").select("conv_id", F.explode(cuts).alias("place"), *weights)
    added = lambda rows, keys: rows.groupBy(*keys).agg(*[F.sum(w).alias(w) for w in weights])
    per_member = added(sent, ["conv_id", "place"])
    at_cut = per_member.join(paths.select("conv_id", *NODE), ["conv_id", "place"])
    lower = at_cut.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), *[F.sum(w).alias(w) for w in weights])
    # The cut node at depth c closes the upper trie that starts at depth (c + 1) without its lowest bit.
    upward = lower.select("conv_id", F.explode(F.expr("sequence((place + 1) & place, place)")).alias("place"), *weights)
    return added(upward.join(paths.select("conv_id", *NODE), ["conv_id", "place"]), NODE)


def _hash_lists(batches):
    """SHA-256 of each node's member list, whose parts arrive in order; only one part is held."""
    last, state = None, None
    for batch in batches:
        done = []
        for *node, part in zip(*(batch.column(c).to_pylist() for c in (*NODE, "members"))):
            if node != last:
                if last:
                    done.append((*last, state.hexdigest()))
                last, state = node, hashlib.sha256(part.encode())
            else:
                state.update(b"," + part.encode())
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], d)) for d in done])
    if last:
        yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], [*last, state.hexdigest()]))])


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct prefix (a node) of the conversations' turns in order, from the empty root.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns go by ``turn`` (null first), ties
    by a hash of role and text. Null roles and texts are empty. ``conversations`` lists all
    ``conv_id``, also those without turns; no conversation, no node. Other columns are ignored.

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in the subtree, itself
    included), ``saved_tokens`` (characters that need not be read again when members share their
    prefixes, over the subtree) and ``ends_sha256`` (of the comma-joined ids that end here).
    """
    paths = prefixes(turns, conversations)
    found = store(paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("above_high").alias("above_high"),
        F.first("above_low").alias("above_low"), F.first("n_chars").alias("n_chars")), "nodes")
    above = [(F.col("place") - 1).alias("place"), F.col("above_high").alias("high"), F.col("above_low").alias("low")]
    children = found.where("place > 0").select(*above).groupBy(*NODE).agg(F.count("*").alias("n_children"))
    nodes = found.join(children, NODE, "left").fillna(0, ["n_children"]).withColumns({
        "saved": (F.col("n_convs") - 1) * F.col("n_chars"), "leaves": (F.col("n_children") == 0).cast("long")})
    nodes = store(nodes, "nodes")
    below = graft(nodes, paths, ["saved", "leaves"]).withColumnsRenamed({"saved": "saved_below", "leaves": "leaves_below"})
    parents = found.select((F.col("place") + 1).alias("place"), F.col("high").alias("above_high"), F.col("low").alias("above_low"),
                           F.col("conv_id").alias("parent_conv_id"))
    ends = paths.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*")
    parts = ends.groupBy(*NODE, F.shiftright("conv_id", STRETCH_BITS).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("members"))
    lists = parts.repartition(*NODE).sortWithinPartitions(*NODE, "part").mapInArrow(
        _hash_lists, "place long, high long, low long, ends_sha256 string")
    return nodes.join(below, NODE, "left").join(lists, NODE, "left").join(parents, ["place", "above_high", "above_low"], "left").select(
        "conv_id", F.col("place").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        (F.col("leaves") + F.coalesce("leaves_below", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("saved_below", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"))
