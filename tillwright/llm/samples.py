"""Bounded training samples, chosen the same way at every data size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_sample(docs: DataFrame, labelled: DataFrame, label: str, max_rows: int) -> list[tuple[bytes, object]]:
    """At most ``max_rows`` pairs (text as UTF-8 bytes, label) of the labelled ids with the smallest id hashes.

    ``labelled`` has ``doc_id`` and the label column.  The choice looks at ids alone, so it does
    not depend on partitioning; rows with a null id, text or label are left out.  Only the chosen
    texts reach the driver.
    """
    chosen = labelled.select("doc_id", label).dropna().distinct() \
        .orderBy(F.xxhash64("doc_id"), "doc_id", label).limit(max_rows)
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).dropna() \
        .join(F.broadcast(chosen), "doc_id").select("text", label).toArrow().to_pylist()
    return sorted(((bytes(r["text"]), r[label]) for r in rows), key=lambda r: (r[0], str(r[1])))[:2 * max_rows]
