"""Materialising an intermediate result once.

Used where a plan reads the same compact intermediate twice (for example a
histogram joined with its own bin totals): Catalyst prunes each branch
differently, so the shuffle that produced it would otherwise run twice. The
result is written with a reliable checkpoint to the shared checkpoint
folder, which also cuts the lineage, so a lost executor recomputes from the
stored copy rather than from the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridlake.session import checkpoint_root


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it back, cutting lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
