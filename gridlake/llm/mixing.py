"""Mixing sources to target weights by a low-discrepancy schedule of equal blocks.

Each source's documents are shuffled and laid end to end, then cut into blocks of
``BLOCK_WORDS`` words. The mix has one slot per block it takes. Sources own
consecutive intervals of the cumulative weights, measured in slots, and slot *i* of
the mix goes to the source that the *i*-th van der Corput point falls into, so every
stretch of the mix is close to the target proportions. The point set is a
permutation, hence its inverse gives a block's slot directly from the block's rank in
its source: documents find their slots by arithmetic, without a table of all slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.common import WORD, buckets_for, running_totals, store

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 2048


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Words to take per source: ``source``, ``source_size``, ``target``.

    Sources in code-point order (null last) weigh ``weights``, repeating, and share the
    total size. A target stops at ``most`` times its source's size and the excess goes to
    the others by weight: each target is ``min(most * size, level * weight)`` with the one
    level that uses up the total. Only one row per source is ordered here.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = by_source.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    ranked = ranked.withColumn("_weight", weight).withColumn("_most", F.col("source_size") * float(most))
    # Sources reach their limit in order of limit / weight; the level follows from those that have not.
    order = Window.orderBy(F.col("_most") / F.col("_weight"), "_rank")
    everything = Window.partitionBy()
    levels = ranked.select(
        "*", F.sum("source_size").over(everything).alias("_total"),
        F.coalesce(F.sum("_most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("_full"),
        F.sum("_weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("_open"),
    ).withColumn("_level", (F.col("_total") - F.col("_full")) / F.col("_open"))
    fits = F.when(F.col("_level") * F.col("_weight") <= F.col("_most"), F.col("_level"))
    return levels.withColumn("_level", F.max(fits).over(everything)).select(
        "source", "source_size",
        F.least(F.col("_most"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_most"))).alias("target"))


def mix_schedule(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS,
                 block: int = BLOCK_WORDS) -> DataFrame:
    """The mix as pieces of documents, over a stored table ``row`` (unique long), ``source``, ``size``.

    Documents are shuffled by a hash of their ``doc_id``, where there is one, so that the mix does not
    depend on how the table is parted into files and tasks.

    Columns of the input plus ``source_size``, ``target``, ``slot`` (place of the piece's
    block in the mix), ``epoch`` (repeat, from 0) and the words ``first_word`` to
    ``last_word`` (exclusive) that the piece has. Documents that the mix leaves out have
    one row with null ``slot``. Each source's pieces add up to its target rounded to a word.
    """
    targets = source_targets(sizes, weights, most).withColumn("_take", F.round("target").cast("long"))
    blocks = F.ceil(F.col("source_size") / block)
    rest = F.when(F.col("source_size") > 0, F.col("_take") % F.col("source_size")).otherwise(0)
    epochs = F.when(F.col("source_size") > 0, F.expr("_take div source_size")).otherwise(0)
    slots = epochs * blocks + F.ceil(rest / block)
    targets = targets.select("*", blocks.alias("_blocks"), rest.alias("_rest"), epochs.alias("_epochs"), slots.alias("_slots"))
    owned = F.sum("_slots").over(Window.orderBy(F.col("source").asc_nulls_last()))
    targets = targets.withColumn("_first_slot", owned - F.col("_slots")).withColumn(
        "_bits", F.length(F.bin(F.sum("_slots").over(Window.partitionBy()))))
    n = buckets_for(sizes.count())
    placed = running_totals(
        sizes.withColumn("_shuffle", F.xxhash64("doc_id" if "doc_id" in sizes.columns else "row")).withColumn("_part", F.pmod("_shuffle", F.lit(n))),
        ["source"], ["_shuffle", "size", "row"], "size", "_at", "_part")
    same = placed["source"].eqNullSafe(targets["source"])
    placed = placed.join(targets, same).drop(targets["source"]).drop("_shuffle", "_part")
    # Epoch e takes the stream up to _limit: whole, or up to the rest in the last one.
    limit = F.when(F.col("epoch") < F.col("_epochs"), F.col("source_size")).otherwise(F.col("_rest"))
    pieces = placed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_epochs"))).alias("epoch")).withColumn(
        "_end", F.least(F.col("_at") + F.col("size"), limit))
    first, last = F.expr(f"_at div {block}"), F.expr(f"(_end - 1) div {block}")
    numbers = F.when(F.col("_end") > F.col("_at"), F.sequence(first, last))
    pieces = pieces.where((F.col("_end") > F.col("_at")) | (F.col("epoch") == 0)).select(
        "*", F.explode_outer(numbers).alias("_block"))
    taken = F.col("_block").isNotNull()
    rank = F.col("_first_slot") + F.col("epoch") * F.col("_blocks") + F.col("_block")
    reversed_bits = F.conv(F.reverse(F.expr("lpad(bin(_rank), _bits, '0')")), 2, 10).cast("long")
    return pieces.withColumn("_rank", rank).select(
        *sizes.columns, "source_size", "target", reversed_bits.alias("slot"), "epoch",
        F.when(taken, F.greatest("_at", F.col("_block") * block) - F.col("_at")).alias("first_word"),
        F.when(taken, F.least("_end", (F.col("_block") + 1) * block) - F.col("_at")).alias("last_word"))


def document_sizes(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Store each document's number of words (null text: 0) with ``keep``, ``source`` and a unique ``row``."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return store(docs.select(*keep, "source", words.alias("size"), F.monotonically_increasing_id().alias("row")), "sizes")


def words_taken(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``source_size``, ``target`` (its source's), ``taken`` (repeats counted), ``slots``.

    ``slots`` are the places in the mix of the blocks that hold its words, in order.
    """
    taken = F.coalesce(F.sum(F.col("last_word") - F.col("first_word")), F.lit(0)).cast("long")
    return mix_schedule(document_sizes(docs, ["doc_id"])).groupBy(
        "row", "doc_id", "size", "source_size", "target").agg(
            taken.alias("taken"), F.array_sort(F.collect_list("slot")).alias("slots")).drop("row")
