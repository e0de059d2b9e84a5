"""Packing token streams into fixed windows with every source at its share throughout.

Deficit round-robin: in each round every source's queue earns tokens in proportion to
its target share and sends packets (documents, in pieces of a window at most) as long
as its balance covers them; what it has not spent is carried on. A packet therefore
leaves in the first round in which the source's earnings reach the end of the packet
in its queue. That closed form needs no loop over queues: the packets' order, and the
windows cut from it, follow from running totals over small metadata rows, so balances
carry across windows and partitions alike.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.common import BUCKET_ROWS, buckets_for, running_totals, share_package, store
from gridlake.llm.tokens import ids_of, token_table

WINDOW = 2048


def pack(documents: DataFrame, window: int = WINDOW, share: str | None = None) -> DataFrame:
    """Pieces of a stored table ``row`` (unique long), ``source``, ``n_tokens`` in windows of ``window`` ids.

    Returns ``row``, ``start`` (ids of the document before the piece), ``length``,
    ``sequence_id`` and ``offset``. Windows are full but for the last. ``share`` names a
    column with the source's weight; by default sources weigh as many ids as they have,
    so that all queues run out together. A source that ends early leaves its share to the others.
    """
    n = buckets_for(documents.count())
    placed = running_totals(
        documents.withColumn("_shuffle", F.xxhash64("row")).withColumn("_part", F.pmod("_shuffle", F.lit(n))),
        ["source"], ["_shuffle", "row"], "n_tokens", "_queued", "_part")
    weight = F.max(share) if share else F.sum("n_tokens")
    sources = documents.groupBy(F.col("source").alias("_source")).agg(weight.cast("double").alias("_weight"))
    total = sources.agg(F.sum("_weight").alias("t")).first()["t"] or 1.0
    placed = placed.join(sources, F.col("source").eqNullSafe(F.col("_source")))
    packets = placed.select(
        "row", "source", "_queued", "_weight", "n_tokens",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(window).cast("long"))).alias("_from"),
    ).where("n_tokens > 0").withColumn("_size", F.least(F.lit(window), F.col("n_tokens") - F.col("_from")))
    earned = F.col("_weight") * float(window) / total
    packets = packets.select(
        "row", "source", "_from", "_size", (F.col("_queued") + F.col("_from")).alias("_place"),
        F.ceil((F.col("_queued") + F.col("_from") + F.col("_size")) / earned).alias("_round"))
    # A round sends about one window; a bucket of rounds holds about BUCKET_ROWS / 2 packets.
    sent = running_totals(packets.withColumn("_rounds", F.expr(f"_round div {BUCKET_ROWS // 4}")), [],
                          ["_round", F.col("source").asc_nulls_last(), "_place"], "_size", "_at", "_rounds")
    first, last = F.expr(f"_at div {window}"), F.expr(f"(_at + _size - 1) div {window}")
    begin = F.greatest(F.col("_at"), F.col("sequence_id") * window)
    end = F.least(F.col("_at") + F.col("_size"), (F.col("sequence_id") + 1) * window)
    return sent.select("*", F.explode(F.sequence(first, last)).alias("sequence_id")).select(
        "row", (F.col("_from") + begin - F.col("_at")).alias("start"), (end - begin).alias("length"),
        "sequence_id", (begin - F.col("sequence_id") * window).alias("offset"))


def packed_pieces(docs: DataFrame, tokenizer_path: str, window: int = WINDOW) -> DataFrame:
    """Tokenise and pack whole documents; one row per piece, with the checksum of its ids.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.
    """
    share_package(docs.sparkSession)
    tokens = token_table(docs, tokenizer_path, ["doc_id", "source"])
    pieces = store(pack(tokens.select("row", "source", "n_tokens"), window), "pieces")
    by_document = pieces.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "length", "sequence_id", "offset"))).alias("pieces"))

    def digest(batches):
        for batch in batches:
            cells = batch.column("pieces")
            flat = cells.flatten()
            count = pc.list_value_length(cells).to_numpy()
            owner = np.repeat(np.arange(len(count)), count)
            ids = [ids_of(c, n) for c, n in zip(batch.column("ids"), batch.column("n_tokens").to_pylist())]
            starts, lengths = flat.field("start").to_pylist(), flat.field("length").to_pylist()
            sums = [zlib.crc32(ids[o][s:s + n].astype("<u4")) for o, s, n in zip(owner.tolist(), starts, lengths)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(owner)), flat.field("start"), flat.field("length"),
                pa.array(sums, pa.int64()), batch.column("n_tokens").take(pa.array(owner)),
                flat.field("sequence_id"), flat.field("offset"),
            ], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return tokens.join(by_document, "row").select("doc_id", "n_tokens", "ids", "pieces").mapInArrow(
        digest, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
