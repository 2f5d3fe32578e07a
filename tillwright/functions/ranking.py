"""Row numbers and running sums within groups that may be arbitrarily large.

A window partitioned by account sends a whole account to one task.  When one
account holds a large share of all rows that task becomes the job.  These
helpers instead range-partition by (group, order) so a large group spans many
tasks, number or sum rows inside each range partition, and add an offset per
(partition, group) taken from a small table of per-partition totals.  Every
window they use covers at most one range partition, or at most one row per
partition.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.lineage import cut

_PID = "_range_pid"


def _cols(names: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _range_partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    joined = left.join(right, cond, "inner")
    return joined.select(*[left[c] for c in left.columns],
                         *[right[c] for c in right.columns if c not in keys])


def _ranged(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence, partitions: int | None) -> DataFrame:
    """``df`` range-partitioned, each row with its partition's number, written once.

    Range bounds are sampled whenever the exchange runs.  Rows and per-partition totals must come
    from one run, or their partition numbers would mean different ranges.
    """
    n = _range_partitions(df, partitions)
    return cut(df.repartitionByRange(n, *_cols(group_cols), *_cols(order_cols))
               .withColumn(_PID, F.spark_partition_id()))


def row_number_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence,
                      out: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group by ``order_cols``.

    ``order_cols`` must order each group's rows totally for the result to be
    deterministic.  With no ``group_cols`` the numbering is global.
    """
    ranged = _ranged(df, group_cols, order_cols, partitions)
    local_w = Window.partitionBy(_PID, *group_cols).orderBy(*_cols(order_cols))
    local = ranged.withColumn("_local_rn", F.row_number().over(local_w))
    counts = ranged.groupBy(_PID, *group_cols).agg(F.count(F.lit(1)).alias("_part_count"))
    before = Window.partitionBy(*group_cols).orderBy(_PID) \
                   .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_part_count").over(before), F.lit(0))) \
                    .drop("_part_count")
    joined = _null_safe_join(local, offsets, [_PID, *group_cols])
    return joined.withColumn(out, (F.col("_offset") + F.col("_local_rn")).cast("long")) \
                 .drop(_PID, "_local_rn", "_offset")


def running_sum_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence,
                       value_col: str, out: str = "running_sum",
                       partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value_col`` over the group's rows up to and including this one."""
    ranged = _ranged(df, group_cols, order_cols, partitions)
    local_w = Window.partitionBy(_PID, *group_cols).orderBy(*_cols(order_cols)) \
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local_sum", F.sum(value_col).over(local_w))
    totals = ranged.groupBy(_PID, *group_cols).agg(F.sum(value_col).alias("_part_sum"))
    before = Window.partitionBy(*group_cols).orderBy(_PID) \
                   .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.sum("_part_sum").over(before)).drop("_part_sum")
    joined = _null_safe_join(local, offsets, [_PID, *group_cols])
    value_type = df.schema[value_col].dataType
    total = F.col("_local_sum") + F.coalesce(F.col("_offset"), F.lit(0))
    return joined.withColumn(out, total.cast(value_type)) \
                 .drop(_PID, "_local_sum", "_offset")
