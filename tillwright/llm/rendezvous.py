"""Records spread over weighted shards by rendezvous hashing, and written as one folder per shard.

Every shard draws a number from each record's key, and the record goes to the
shard with the best draw.  The draws of other shards never change, so a new
shard takes records only into itself, about as many as its weight asks for, and
a removed one hands out only its own.

Rows move once, to the tasks that write their shard.  Spark splits a shard that
is too large for one task by size, so neither a heavy shard nor a key shared by
many rows holds up the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROW_BITS = 33  # monotonically_increasing_id counts a partition's rows in these bits


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that a record key belongs to; shard i gets a share of keys in proportion to weights[i].

    Keys are hashed as text, so an id means the same shard whether it is stored as int, long or string.
    A null key is a key like any other.  A shard of weight zero gets nothing.
    """
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError("weights must not be negative, and one must be above zero")

    def draw(shard: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 11)
        weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), shard + 1)
        return F.struct((-F.log((bits + 1) / F.lit(2.0 ** 53)) / weight).alias("draw"), shard.alias("shard"))

    usable = F.array(*[F.lit(i) for i, w in enumerate(weights) if w > 0])
    return F.array_min(F.transform(usable, draw))["shard"]


def write_shards(records: DataFrame, key: str, weights: Sequence[float], path: str) -> None:
    """Write ``records`` to the new folder ``path``, in a folder ``shard=N`` per shard that has any.

    Each row is stored whole in the column ``record``, so its own columns may have any names.  Repeated
    rows are all kept.  ``place`` orders the rows of a shard; ``with_slots`` turns it into a number.
    """
    placed = records.select(shard_of(F.col(key), weights).alias("shard"), F.struct("*").alias("record"))
    placed.hint("rebalance", "shard").sortWithinPartitions("shard") \
        .withColumn("place", F.monotonically_increasing_id()) \
        .write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, records: DataFrame) -> DataFrame:
    """Rows written by ``write_shards`` as (record, place, shard); ``records`` gives the columns of a record."""
    schema = records.select(F.struct("*").alias("record"), F.lit(0).cast("long").alias("place"),
                            F.lit(0).alias("shard")).schema
    return spark.read.schema(schema).parquet(path)


def with_slots(rows: DataFrame) -> DataFrame:
    """Replace ``place`` by ``slot``: the row's number in its shard, from 0 without gaps.

    ``rows`` holds all rows of ``read_shards`` with any columns beside ``shard`` and ``place``; few and
    narrow ones are best.  Each writing task left one run of places per shard, so its rows are
    counted, and running sums over those counts give every run its first slot.
    """
    task = F.shiftright("place", ROW_BITS).alias("task")
    runs = rows.groupBy("shard", task).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = runs.select("shard", "task", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("base"))
    return rows.withColumn("task", task).join(bases, ["shard", "task"]) \
        .select(*[c for c in rows.columns if c != "place"], (F.col("place") + F.col("base")).alias("slot"))
