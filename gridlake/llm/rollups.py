"""Token totals kept by deltas: by source, language and tokenizer version.

A batch of changes (documents added, removed or counted anew) becomes signed sums, which
are appended to the ledger; totals are the sums over all committed batches. Nothing stored
is ever rewritten: an attempt writes its deltas first and then a row in ``commits``, and
only the first committed attempt of a batch counts. A batch that is sent again, after
a crash or by mistake, changes nothing.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.common import share_package, store, text_slices
from gridlake.llm.tokens import tokenizer_of

KEYS = ("source", "lang", "tokenizer")
COMMITS = "batch string, attempt string"


def token_counts(docs: DataFrame, tokenizer_path: str, version: str) -> DataFrame:
    """Store ``doc_id``, ``source``, ``lang``, ``tokenizer`` (``version``) and ``n_tokens`` of every text (null: 0)."""
    share_package(docs.sparkSession)

    def count(batches):
        tokenizer = tokenizer_of(tokenizer_path)
        for table in text_slices(batches, "text"):
            counts = pa.array(tokenizer.encode(table["text"].combine_chunks())[1], pa.int64())
            yield from table.drop(["text"]).append_column("n_tokens", counts).to_batches()

    kept = docs.select("doc_id", "source", "lang", "text").mapInArrow(count, "doc_id long, source string, lang string, n_tokens long")
    return store(kept.withColumn("tokenizer", F.lit(version)), "counts")


def deltas(changes: DataFrame) -> DataFrame:
    """Signed sums of ``changes``: ``before`` and ``after`` are a document's counts, null where it does not exist.

    An insert has no ``before``, a delete no ``after``; a document that moves to another key is
    a delete and an insert. Sums are formed in each task before the shuffle.
    """
    tokens = F.coalesce("after", F.lit(0)) - F.coalesce("before", F.lit(0))
    documents = F.col("after").isNotNull().cast("long") - F.col("before").isNotNull().cast("long")
    return changes.groupBy(*KEYS).agg(F.sum(documents).alias("documents"), F.sum(tokens).cast("long").alias("tokens"))


def _commits(spark: SparkSession, path: str) -> DataFrame:
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/commits")
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], COMMITS)
    return spark.read.schema(COMMITS).parquet(f"{path}/commits")


def commit_batch(changes: DataFrame, path: str, batch: str) -> bool:
    """Add a batch to the ledger at ``path``; False when it is there already."""
    spark = changes.sparkSession
    if _commits(spark, path).where(F.col("batch") == batch).limit(1).count():
        return False
    attempt = uuid.uuid4().hex
    deltas(changes).select("*", F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt")).write.mode("append").parquet(f"{path}/deltas")
    spark.createDataFrame([(batch, attempt)], COMMITS).coalesce(1).write.mode("append").parquet(f"{path}/commits")
    return True


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version over all committed batches."""
    valid = _commits(spark, path).groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return spark.read.parquet(f"{path}/deltas").join(valid, ["batch", "attempt"], "left_semi").groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 or tokens <> 0")
