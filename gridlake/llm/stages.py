"""Corpus operators applied to documents: each function returns the columns it was given.

``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``n_chars`` is kept up to date where it exists.
Rows that share a ``doc_id`` count as one document: they stay, go and are taken together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm import jaccard_join, mixing, quality, repeats
from gridlake.llm.common import WORD, store


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` counted from the text as it is now."""
    counted = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in columns else docs
    return counted.select(columns)


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``gone``, which are stored first: the planner then knows their size."""
    return docs.join(store(gone.select("doc_id"), "gone"), "doc_id", "left_anti").select(docs.columns)


def passing_quality(docs: DataFrame) -> DataFrame:
    """Documents that the quality rules keep."""
    measured = store(quality.measure(docs.select("doc_id", "text", "lang")).drop("text"), "quality")
    return _without(docs, quality.judge(measured).where("not kept"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, and all without words."""
    return _without(docs, jaccard_join.near_duplicates(docs).where("doc_id <> component_id"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents without repeated passages; those of which no word is left go."""
    # Under names of their own, as documents may have columns named like the operator's results.
    others = {c: f"_own{i}" for i, c in enumerate(docs.columns) if c != "text"}
    named = docs.select("doc_id", "text", *(F.col(f"`{c}`").alias(own) for c, own in others.items()))
    cut = repeats.without_repeats(named, list(others.values())).select(
        F.col("kept").alias("text"), *(F.col(own).alias(c) for c, own in others.items()))
    return _with_text(cut.where(F.col("text").rlike(WORD)), docs.columns)


def mixed(docs: DataFrame) -> DataFrame:
    """Documents once for each time the mix takes them, in its order; where it takes a part, the text ends there.

    A document that lies in several blocks stands at the first of their slots.
    """
    schedule = mixing.mix_schedule(mixing.document_sizes(docs, ["doc_id"])).where("slot is not null")
    taken = schedule.groupBy("row", "doc_id", "size", "epoch").agg(
        F.max("last_word").cast("int").alias("_words"), F.min("slot").alias("_slot"))
    words = F.when(F.col("_words") < F.col("size"), F.col("_words")).otherwise(-1)
    taken = taken.groupBy("row", "doc_id").agg(F.collect_list(F.struct("_slot", words.alias("_words"))).alias("_takes"))
    # Rows that repeat an id all take what the first of them takes, so that they do not multiply.
    taken = taken.groupBy(F.col("doc_id").alias("_taken_id")).agg(F.min_by("_takes", "row").alias("_takes"))
    copies = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_taken_id"))).select(docs["*"], F.inline("_takes"))
    copies = copies.orderBy("_slot", "doc_id")
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), 0), F.lit(1), F.greatest("_words", F.lit(0))), " ")
    return _with_text(copies.withColumn("text", F.when(F.col("_words") < 0, F.col("text")).otherwise(part)), docs.columns)
