"""One name per company: different spellings of a name across datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from gridlake.operators.components import linked_groups
from gridlake.operators.lineage import materialise


def _plain_name():
    """Names without accents, case, outer white space and runs of it; one call per distinct name."""

    @pandas_udf("string")
    def plain(names):
        import unicodedata

        import pandas as pd

        def clean(name: str) -> str:
            bare = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
            return " ".join(bare.lower().split())

        return pd.Series([clean(n) for n in names])

    return plain


def similar_names(names: DataFrame, max_difference: int) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct ``name`` whose edit distance is at most that percentage of the longer one.

    If a name of length L takes at most d edits, one of its d + 1 parts stands unchanged in the other
    name, at most d places away. Only names that share such a part are compared.
    """
    if not 0 <= max_difference < 100:
        raise ValueError("max_difference is a percentage below 100")
    edits = F.expr(f"{max_difference} * size div 100")
    parts = lambda df: df.withColumn("edits", edits).withColumn("part", F.explode(F.expr("sequence(0L, edits)"))).withColumns({
        "at": F.expr("part * size div (edits + 1)"), "width": F.expr("(part + 1) * size div (edits + 1) - part * size div (edits + 1)")})
    sized = names.select("name", F.length("name").cast("long").alias("own"))
    longer = parts(sized.withColumn("size", F.col("own"))).select(
        F.col("name").alias("b"), "size", "part", F.expr("substring(name, int(at + 1), int(width))").alias("text"))
    # The other name is as long or shorter; it looks for parts of every length that it may be compared with.
    sizes = F.expr(f"sequence(own, own * 100 div {100 - max_difference} + 1)")
    shorter = parts(sized.withColumn("size", F.explode(sizes))).where("size - own <= edits").withColumn(
        "place", F.explode(F.expr("sequence(at - edits, at + edits)"))).where("place >= 0 and place + width <= own")
    shorter = shorter.select(F.col("name").alias("a"), "size", "part", F.expr("substring(name, int(place + 1), int(width))").alias("text"))
    pairs = shorter.join(longer, ["size", "part", "text"]).where("a <> b").select("a", "b").distinct()
    return pairs.where(100 * F.levenshtein("a", "b") <= max_difference * F.greatest(F.length("a"), F.length("b")))


def company_name_mapping(interruptions: DataFrame, disclosures: DataFrame, max_difference: int = 15) -> DataFrame:
    """Every company name of both datasets with the spelling that stands for the company.

    That is the spelling with most rows in both, ties to the smallest. ``score`` is the likeness of the two
    cleaned names, from 0 to 1. The work is on distinct names, after one count per dataset.
    """
    counted = [
        df.where("edb is not null").groupBy("edb").agg(F.count(F.lit(1)).alias("n")).select(
            "edb", F.when(F.lit(own == 0), F.col("n")).otherwise(0).alias("interruption_rows"),
            F.when(F.lit(own == 1), F.col("n")).otherwise(0).alias("disclosure_rows"))
        for own, df in enumerate((interruptions, disclosures))]
    names = counted[0].unionByName(counted[1]).groupBy("edb").agg(
        F.sum("interruption_rows").alias("interruption_rows"), F.sum("disclosure_rows").alias("disclosure_rows"))
    names = materialise(names.withColumn("name", _plain_name()(F.col("edb"))))
    groups = linked_groups(similar_names(names.select("name").distinct(), max_difference))
    grouped = names.join(groups, F.col("name") == F.col("member"), "left").withColumn("company", F.coalesce("group", "name"))
    most = Window.partitionBy("company").orderBy((F.col("interruption_rows") + F.col("disclosure_rows")).desc(), "edb")
    first = grouped.withColumn("place", F.row_number().over(most)).where("place = 1").select(
        "company", F.col("edb").alias("canonical_edb"), F.col("name").alias("canonical_name"))
    size = F.greatest(F.length("name"), F.length("canonical_name"))
    score = F.when(F.col("name") == F.col("canonical_name"), 1.0).otherwise(1 - F.levenshtein("name", "canonical_name") / size)
    return grouped.join(first, "company").select("edb", "canonical_edb", score.alias("score"), "interruption_rows", "disclosure_rows")
