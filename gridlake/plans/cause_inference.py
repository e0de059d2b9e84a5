"""Causes for unplanned interruptions filed without one, learned from the explanations of the others.

A naive Bayes classifier over words, fitted and applied by aggregations: how many explained
interruptions of each category a word occurs in, relative to the category's share of all. A
word seen in one category only always speaks for that category, however rare it is. Everything
is learned and answered once per distinct explanation, so that equal ones get equal answers,
and word weights are whole numbers, so that sums do not depend on their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.causes import UNICODE_WHITESPACE, UNKNOWN
from gridlake.operators.lineage import materialise

# Word weights are logarithms in units of 2^-20.
UNIT = float(1 << 20)
HELD_OUT_OF = 5


def _plain(explanation: str) -> Column:
    return F.lower(F.btrim(F.col(explanation), F.lit(UNICODE_WHITESPACE)))


def _words(text: Column) -> Column:
    """The distinct words of a text, without punctuation around them."""
    bare = lambda w: F.regexp_replace(w, r"^\p{P}+|\p{P}+$", "")
    words = F.transform(F.split(text, rf"[{UNICODE_WHITESPACE}]+"), lambda w: F.when(bare(w) == "", w).otherwise(bare(w)))
    return F.array_distinct(F.filter(words, lambda w: w != ""))


def explained(silver: DataFrame) -> DataFrame:
    """Unplanned interruptions with an explanation, and its plain text."""
    return silver.where("is_unplanned").withColumn("text", _plain("explanation")).where(F.col("text") != "")


def learn(known: DataFrame) -> tuple[dict[str, float], DataFrame]:
    """From ``text`` and ``cause_normalised``: each category's share, and every word's weights in order of category."""
    counts = materialise(known.groupBy("text", "cause_normalised").agg(F.count(F.lit(1)).alias("n")))
    # One row per category of the vocabulary.
    totals = {r[0]: r[1] for r in counts.groupBy("cause_normalised").agg(F.sum("n")).orderBy("cause_normalised").collect()}
    shares = {c: n / sum(totals.values()) for c, n in totals.items()}
    by_word = counts.select("cause_normalised", "n", F.explode(_words(F.col("text"))).alias("word"))
    seen = [F.sum(F.when(F.col("cause_normalised") == c, F.col("n")).otherwise(0)) for c in shares]
    weights = [F.rint(F.log1p(n / share) * UNIT).cast("long") for n, share in zip(seen, shares.values())]
    return shares, by_word.groupBy("word").agg(F.array(*weights).alias("weights"))


def propose(texts: DataFrame, shares: dict[str, float], words: DataFrame) -> DataFrame:
    """Each distinct ``text`` with ``proposed_cause`` and ``confidence``, the category's probability."""
    if not shares:
        return texts.select("text", F.lit(None).cast("string").alias("proposed_cause"), F.lit(None).cast("double").alias("confidence")).distinct()
    distinct = texts.select("text").distinct()
    found = distinct.select("text", F.explode(_words(F.col("text"))).alias("word")).join(words, "word", "left")
    sums = found.groupBy("text").agg(*[F.coalesce(F.sum(F.col("weights")[i]), F.lit(0)).alias(f"s{i}") for i in range(len(shares))])
    scores = F.array(*[F.struct((F.col(f"s{i}") / UNIT + F.log(F.lit(share))).alias("score"), F.lit(cause).alias("cause"))
                       for i, (cause, share) in enumerate(shares.items())])
    best = sums.select("text", scores.alias("scores"), F.array_max(scores).alias("best"))
    odds = F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp(s["score"] - F.col("best.score")))
    return best.select("text", F.col("best.cause").alias("proposed_cause"), (1 / odds).alias("confidence"))


def infer_unknown_causes(silver: DataFrame) -> DataFrame:
    """A proposed cause for every explained unplanned interruption whose cause is unknown.

    Both results are null when no cause is known at all. Silver itself keeps its unknown causes.
    """
    rows = explained(silver)
    model = learn(rows.where(F.col("cause_normalised") != UNKNOWN))
    unknown = rows.where(F.col("cause_normalised") == UNKNOWN).select(
        "edb", "interruption_identifier", "start_datetime", "explanation", "text")
    return unknown.join(propose(unknown, *model), "text").drop("text")


def cause_inference_accuracy(silver: DataFrame) -> DataFrame:
    """One row: how often held-out known causes are found, beside always naming the most frequent category.

    A fifth of the distinct explanations, with all their interruptions, is kept out of the learning.
    """
    known = explained(silver).where(F.col("cause_normalised") != UNKNOWN).select("text", "cause_normalised")
    held_out = F.pmod(F.xxhash64("text"), F.lit(HELD_OUT_OF)) == 0
    shares, words = learn(known.where(~held_out))
    most_frequent = max(shares, key=shares.get, default=None)
    tested = known.where(held_out).groupBy("text", "cause_normalised").agg(F.count(F.lit(1)).alias("n"))
    judged = tested.join(propose(tested, shares, words), "text")
    rate = lambda right: F.try_divide(F.sum(F.when(right, F.col("n")).otherwise(0)), F.sum("n")).cast("double")
    return judged.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("held_out_rows"), rate(F.col("cause_normalised") == F.col("proposed_cause")).alias("accuracy"),
        rate(F.col("cause_normalised") == F.lit(most_frequent)).alias("most_frequent_accuracy"))
