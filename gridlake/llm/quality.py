"""Document quality rules: repetition and length limits, and divergence from the language's usual text.

A document's histograms of character classes and of its language's common words (those
that most of the language's documents hold) are compared with the language's reference,
the mean over all its documents, by the Jensen-Shannon divergence (base 2: 0 for equal,
1 for disjoint distributions). Short texts have noisy histograms, so each comparison has
a least length. Everything is built from Spark's own functions; texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.common import WORD

SPACES = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
MOST_CLASS_DIVERGENCE = 0.06
LEAST_WORDS_FOR_COMMON = 100
MOST_COMMON_DIVERGENCE = 0.06

# Character classes of the histogram, in the order in which they are taken out of the text; the rest is the last class.
CHARACTER_CLASSES = (r"\p{Ll}", r"\s", r"\p{Lu}", r".,;:'\"?!()\-", r"\p{N}")
# Number of common words of each language.
N_COMMON = 10


def _words_in_repeats(ordered: Column) -> Column:
    """Number of words in repeated windows, from the sorted (window hash, position) pairs of a text."""
    again = F.filter(ordered, lambda s, i: F.coalesce(s["g"] == F.get(ordered, i - 1)["g"], F.lit(False))
                     | F.coalesce(s["g"] == F.get(ordered, i + 1)["g"], F.lit(False)))
    return F.size(F.array_distinct(F.flatten(F.transform(again, lambda s: F.array(s["i"], s["i"] + 1, s["i"] + 2)))))


def common_words(docs: DataFrame) -> DataFrame:
    """The ``N_COMMON`` words that most documents of each language hold: ``_lang``, ``_common_words``.

    A document counts once for each of its words, so that one which repeats a word does not make it common.
    Ties go to the word that sorts first. Like the references, the result is local data with a row per language.
    """
    words = docs.select(F.col("lang").alias("_lang"), F.explode(F.array_distinct(F.split("text", SPACES))).alias("_word"))
    held = words.where("_lang is not null and _word <> ''").groupBy("_lang", "_word").agg(F.count("*").alias("_held"))
    rank = F.row_number().over(Window.partitionBy("_lang").orderBy(F.desc("_held"), "_word"))
    first = held.withColumn("_rank", rank).where(F.col("_rank") <= N_COMMON)
    listed = first.groupBy("_lang").agg(F.sort_array(F.collect_list(F.struct("_rank", "_word")))["_word"].alias("_common_words"))
    return docs.sparkSession.createDataFrame(listed.collect(), "_lang string, _common_words array<string>")


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` plus its text counts and histograms (null text: as empty).

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` are long;
    ``_classes`` and ``_common`` hold the shares of the character classes and common words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    count = F.size("_words")
    gram = F.transform(F.sequence(F.lit(1), count - 2), lambda i: F.xxhash64(
        F.element_at("_words", i), F.element_at("_words", i + 1), F.element_at("_words", i + 2)))
    ordered = F.sort_array(F.transform("_grams", lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    # Each step is a column of its own, so that it is computed once however often it is used.
    # The driver has just held this table, a row per language, so it also fits into each task.
    out = docs.join(F.broadcast(common_words(docs)), F.col("lang") == F.col("_lang"), "left").withColumn(
        "_words", F.array_remove(F.split(text, SPACES), "")).withColumn(
        "_grams", F.when(count >= 4, gram)).withColumn(
        "_ordered", F.when(F.size(F.array_distinct("_grams")) < F.size("_grams"), ordered)).withColumn(
        "_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))).withColumn("_left0", text)
    sizes = []
    for i, members in enumerate(CHARACTER_CLASSES):
        out = out.withColumn(f"_left{i + 1}", F.regexp_replace(f"_left{i}", f"[{members}]+", ""))
        sizes.append(F.length(f"_left{i}") - F.length(f"_left{i + 1}"))
    sizes.append(F.length(f"_left{len(sizes)}"))
    # No word is empty, so that a missing common word is found nowhere.
    common = [count - F.size(F.array_remove("_words", F.coalesce(F.get("_common_words", F.lit(i)), F.lit("")))) for i in range(N_COMMON)]
    shares = lambda parts, whole: F.when(whole > 0, F.array(*[p / whole for p in parts]))
    out = out.withColumns({
        "n_words": count.cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(f"_left{len(sizes) - 1}", r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.when(F.col("_ordered").isNull(), 0).otherwise(_words_in_repeats(F.col("_ordered"))).cast("long"),
        "_classes": shares(sizes, F.length(text)),
        "_common": shares(common, count),
    })
    return out.drop("_lang", "_common_words", "_words", "_grams", "_ordered", "_lines", *[f"_left{i}" for i in range(len(sizes))])


def language_references(measured: DataFrame) -> DataFrame:
    """Mean histograms per language over all documents: ``_lang``, ``_class_mean``, ``_common_mean``.

    The means are summed in each task before the shuffle. The result has a row per language
    and comes back as local data, whose size the planner knows when it joins.
    """
    bins = {"_classes": len(CHARACTER_CLASSES) + 1, "_common": N_COMMON}
    means = [F.avg(F.col(name)[i]).alias(f"{name}{i}") for name, n in bins.items() for i in range(n)]
    rows = [(r["lang"], *[[float(r[f"{name}{i}"] or 0) for i in range(n)] for name, n in bins.items()])
            for r in measured.groupBy("lang").agg(*means).collect() if r["lang"] is not None]
    return measured.sparkSession.createDataFrame(rows, "_lang string, _class_mean array<double>, _common_mean array<double>")


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon divergence in bits of two distributions over the same bins; what is missing to 1 is one more bin."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b)
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    both = lambda a, b: (part(a, b) + part(b, a)) / 2
    return total(F.zip_with(p, q, both)) + both(F.greatest(F.lit(0.0), 1 - total(p)), F.greatest(F.lit(0.0), 1 - total(q)))


def judge(measured: DataFrame) -> DataFrame:
    """Measured documents plus ``class_divergence``, ``common_divergence``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated three-word
    windows. The divergences are null for texts under their least length and for languages
    without documents; a null passes. Empty and null texts fail the base rule.
    """
    judged = measured.join(language_references(measured), F.col("lang") == F.col("_lang"), "left")
    long_enough = F.col("n_words") >= LEAST_WORDS
    base = ~long_enough | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumns({
        "class_divergence": F.when(long_enough, divergence(F.col("_classes"), F.col("_class_mean"))),
        "common_divergence": F.when(F.col("n_words") >= LEAST_WORDS_FOR_COMMON,
                                    divergence(F.col("_common"), F.col("_common_mean"))),
        "base_failed": base,
    }).withColumn("kept", ~F.col("base_failed")
                  & F.coalesce(F.col("class_divergence") <= MOST_CLASS_DIVERGENCE, F.lit(True))
                  & F.coalesce(F.col("common_divergence") <= MOST_COMMON_DIVERGENCE, F.lit(True))
                  ).drop("_classes", "_common", "_lang", "_class_mean", "_common_mean")
