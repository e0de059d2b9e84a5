"""URL allow and block rules by host suffix and path prefix.

A rule holds for its host and all subdomains, for paths that start with its path.
Each URL is expanded into the host suffixes and path prefixes whose shape (number of
host labels, length of path) some rule has; these expressions meet the rules in an
equi-join on a short hash, then full digests confirm the match and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
DEFAULT_VERDICT = "allow"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rule_table(spark: SparkSession, rules=RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def host_and_path(url: str = "url"):
    """Host (A-Z lower-cased) and path of a URL; both empty when it is null or has no ``://``."""
    rest = F.when(F.contains(F.col(url), F.lit("://")), F.expr(f"substr(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Every row of ``urls`` (with a ``url``) plus ``host``, ``path``, ``rule`` and ``verdict``.

    The longest matching rule (host and path together, then host) decides; without one,
    ``rule`` is null and the verdict ``default``. Columns of these names in ``urls`` are replaced.
    The driver holds the rules' distinct shapes, of which there are no more than host depths
    times path lengths.
    """
    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = host_and_path()
    rows = urls.select(*kept, host.alias("host"), path.alias("path"), F.monotonically_increasing_id().alias("_row"))
    labels, length = F.size(F.split("host", r"\.")), F.length("path")
    shapes = [tuple(r) for r in rules.select(labels, length).distinct().collect()]
    expressions = [
        F.when((labels >= k) & (length >= n), F.concat(F.substring_index("host", ".", -k), F.lit("\n"), F.substring("path", 1, n)))
        for k, n in sorted(shapes)
    ]
    digest = F.sha2(F.col("_expression"), 256)
    expanded = rows.select("*", F.explode_outer(
        F.filter(F.array(*expressions), lambda e: e.isNotNull()) if expressions else F.array().cast("array<string>")
    ).alias("_expression")).withColumn("_digest", digest).withColumn("_prefix", F.substring("_digest", 1, 8))
    known = rules.select(
        F.concat("host", F.lit("\n"), "path").alias("_expression"),
        F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
                 F.concat("host", "path").alias("rule"), "verdict").alias("_rule"),
    ).withColumn("_rule_digest", digest).select("_rule", "_rule_digest", F.substring("_rule_digest", 1, 8).alias("_prefix"))
    matched = expanded.join(known, "_prefix", "left")
    best = F.max(F.when(F.col("_digest") == F.col("_rule_digest"), F.col("_rule")))
    others = [F.first(c).alias(c) for c in [*kept, "host", "path"]]
    return matched.groupBy("_row").agg(*others, best.alias("_best")).select(
        *kept, "host", "path", F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
