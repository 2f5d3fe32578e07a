"""Cut a DataFrame's lineage by writing it to the shared checkpoint folder.

Used where one intermediate table feeds many branches of a plan (per-account
positions, search candidates): later stages read the written table instead of
re-planning and re-running its whole history, and a lost executor does not
send recomputation back to the start.

Tables are written as Parquet, which is compact.  Spark then knows their true sizes, and
plans over them start anew: a plan that joins such tables again and again, as the search does
level by level, takes no longer to optimise at the last level than at the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwright.session import new_work_path


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` below the session's checkpoint folder and return a DataFrame over the written data."""
    path = new_work_path(df.sparkSession, "cut")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
