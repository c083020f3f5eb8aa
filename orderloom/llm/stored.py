"""Intermediate tables in the shared folder, and reproducible folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.sources.store import new_output_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and return a scan of it.

    Later steps then read files every executor can reach, so a lost executor
    costs a task and not the steps before it.
    """
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(column: str, folds: int) -> Column:
    """Fold 0 .. folds-1 of a row, from the CRC-32 of its id written as text."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds, F.lit(-1))
