"""Groups of linked values, by passing the smallest member on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.operators.lineage import materialise


def linked_groups(links: DataFrame) -> DataFrame:
    """For links ``a``, ``b``: every value in them as ``member``, with ``group``, the smallest one reachable.

    Each pass gives a member the smallest group of its neighbours and then that group's own group,
    so the number of passes grows with the logarithm of the longest chain.
    """
    both = materialise(links.select("a", "b").union(links.select("b", "a")).distinct())
    groups = materialise(both.groupBy(F.col("a").alias("member")).agg(F.least("a", F.min("b")).alias("group")))
    while True:
        nearby = both.join(groups, F.col("b") == F.col("member")).groupBy(F.col("a").alias("member")).agg(F.min("group").alias("nearby"))
        closer = groups.join(nearby, "member").select("member", F.least("group", "nearby").alias("group"), F.col("group").alias("before"))
        own = groups.select(F.col("member").alias("group"), F.col("group").alias("further"))
        passed = materialise(closer.join(own, "group", "left").select("member", F.least("group", "further").alias("group"), "before"))
        groups = passed.select("member", "group")
        if passed.where("group <> before").isEmpty():
            return groups
