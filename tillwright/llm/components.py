"""Connected components of a graph held as a table of links, by alternating star contractions.

Each round points every node at the smallest node it can see, first through its
larger neighbours, then through its smaller ones.  Rounds grow with the
logarithm of the longest chain, every step is a join or a pre-aggregated
minimum, and no node's links ever have to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.lineage import cut


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionAll(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return (node, component) for every linked node; ``component`` is the smallest node reachable.

    ``left`` and ``right`` are comparable columns naming the two ends of a link.
    Repeated links, links in both directions and self links are allowed; links
    with a null end are ignored.  Nodes without a link to another node have no row,
    and an empty table gives an empty result.
    """
    a, b = F.col(left), F.col(right)
    links = cut(links.where(a.isNotNull() & b.isNotNull() & (a != b))
                .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = _state(links)
    while state[0]:
        links = cut(_small_star(_large_star(links)))
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .unionAll(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
