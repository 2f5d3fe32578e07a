"""Intermediate tables in the shared folder that every executor sees."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwright.session import new_work_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and return the written table.

    Later branches read the table instead of repeating the work, and a lost
    executor never sends recomputation back past it.
    """
    path = new_work_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
