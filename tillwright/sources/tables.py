"""Read the engine's input tables from a folder of Parquet files.

Each table is read with Parquet's own schema and then projected onto the
engine's explicit schema, so later operators can rely on exact column types.
Projection happens in the scan, so Catalyst still prunes unused columns and
pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the schema of table ``name`` (casts are no-ops when types agree)."""
    schema = TABLES[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; the file is ``<folder>/<name>.parquet``."""
    return conform(spark.read.parquet(table_path(folder, name)), name)


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
