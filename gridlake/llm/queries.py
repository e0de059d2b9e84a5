"""Runnable corpus queries over a folder with ``documents`` and ``pages`` tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import exact_copies, huffman, jaccard_join, mixing, packing, quality, repeats, toxicity, url_rules
from gridlake.llm.common import store
from gridlake.session import new_run_folder
from gridlake.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder`` (default: the folder that ``TOKENIZER_DIR`` names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all texts as Huffman-coded token files; per document, what the files hold."""
    docs = read_table(spark, folder, "documents")
    return huffman.encoded_documents(docs, tokenizer_path(), new_run_folder(spark, "token-files"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with sources at their target weights takes."""
    return mixing.words_taken(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host and path with the rule that decides on it and the verdict."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, url_rules.rule_table(spark)).drop("url")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences with sources at their shares throughout."""
    return packing.packed_pieces(read_table(spark, folder, "documents"), tokenizer_path())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text counts and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    measured = store(quality.measure(docs).drop("text"), "quality")
    return quality.judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_divergence", "common_divergence")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of distinct word 5-grams and its group of near duplicates."""
    docs = read_table(spark, folder, "documents")
    return jaccard_join.near_duplicates(docs).withColumnRenamed("n_grams", "n_shingles")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that also start earlier in the corpus."""
    return repeats.without_repeats(read_table(spark, folder, "documents"), ["doc_id"]).drop("kept")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic, and whether it counts as such."""
    docs = read_table(spark, folder, "documents")
    models = toxicity.train(docs, read_table(spark, folder, "labels"))
    return toxicity.score(docs, models).select(
        "doc_id", F.col("toxic").alias("toxic_probability"), (F.col("toxic") >= 0.5).alias("toxic"),
        F.col("quality").alias("quality_probability"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the copy of its text that stays and the number of equal texts."""
    return exact_copies.exact_copies(read_table(spark, folder, "documents"))
