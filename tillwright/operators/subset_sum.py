"""Exact subset-sum search over many accounts at once.

A search group (an account, or an account and stage) has candidate rows
``(id, cents)`` and a target in cents.  A match is a non-empty set of distinct
candidates whose amounts add up to the target exactly; amounts may have either
sign and rows with equal amounts are distinct.

Two strategies, both exact:

* **Meet in the middle** for groups of at most ``mitm_max`` candidates
  (Horowitz and Sahni, 1974).  A group's candidates are collected into one
  array (bounded by ``mitm_max``), split in two halves by id, and the sums of all
  subsets of each half are built by doubling, one item after the other.  Halves meet
  in an equi-join on ``(group, left_sum = target - right_sum)``.  Counting
  aggregates each half by (sum, size) first, so no match is materialised.

* **Bounded sizes** for larger groups, where only subsets of up to three rows
  are searched.  Size one is a filter, size two an equi-join of per-value
  counts (or of rows, when listing), and size three runs over value-sorted
  blocks of ``BLOCK`` rows: block triples whose value ranges can reach the
  target become tasks, and each task counts or lists its triples with sorted
  searches over Arrow batches.  No task holds more than three blocks, however
  large the group.
"""

from __future__ import annotations

from typing import Optional, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwright.functions.lineage import cut
from tillwright.functions.ranking import row_number_within
from tillwright.operators.sum_tables import subset_sums

BLOCK = 512
MAX_MITM = 40
MAX_LISTED = 6  # rows of a match that can be listed for a group of any size


def to_cents(amount: F.Column) -> F.Column:
    """Money to whole cents as a long (exact for decimal(18,2))."""
    return (amount * 100).cast("long")


# --------------------------------------------------------------------------
# meet in the middle
# --------------------------------------------------------------------------

def group_sizes(cands: DataFrame, keys: Sequence[str]) -> DataFrame:
    return cands.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def _collect_groups(cands: DataFrame, targets: DataFrame, keys: Sequence[str], max_n: int) -> DataFrame:
    """One row per group of at most ``max_n`` candidates: items sorted by id, and the target."""
    small = group_sizes(cands, keys).where(F.col("n") <= max_n).select(*keys)
    rows = cands.join(small, list(keys), "left_semi")
    collected = rows.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("id", "cents"))).alias("items"))
    # Groups with a target but no candidates still search (and find nothing).
    with_target = targets.join(small, list(keys), "left_semi").join(collected, list(keys), "left")
    return with_target.withColumn(
        "items", F.coalesce("items", F.array().cast("array<struct<id:bigint,cents:bigint>>")))


def _enumerate_half(groups: DataFrame, keys: Sequence[str], side: str, size_hi_col: Optional[str] = None) -> DataFrame:
    """Every subset of a half as (keys, target, mask, sum, bits); bit i of the mask stands for the half's item i."""
    h = "CAST(floor(size(items) / 2) AS INT)"
    arr_expr = f"slice(items, 1, {h})" if side == "left" else f"slice(items, {h} + 1, size(items) - {h})"
    most = F.coalesce(F.col(size_hi_col), F.lit(MAX_MITM)) if size_hi_col else F.lit(MAX_MITM)
    parts = groups.select(*keys, "target", most.alias("_most"), F.expr(arr_expr).alias("half"))
    parts = parts.repartition(*keys)
    # Each item doubles the sums: first those without it, then those with it.  So a sum's position is its mask.
    sums = F.aggregate("half", F.array(F.lit(0).cast("long")),
                       lambda found, item: F.concat(found, F.transform(found, lambda s: s + item["cents"])))
    return parts.select(*keys, "target", "_most", F.posexplode(sums).alias("mask", "sum")) \
        .withColumn("bits", F.bit_count("mask").cast("int")).where("bits <= _most").drop("_most")


def _ids_of(items: str, mask: str) -> F.Column:
    return F.transform(F.filter(items, lambda item, i: F.getbit(F.col(mask), i) == 1), lambda item: item["id"])


def _size_filter(size_col, size_hi: Optional[int], size_hi_col: Optional[str]):
    cond = size_col >= 1
    if size_hi is not None:
        cond = cond & (size_col <= size_hi)
    if size_hi_col is not None:
        cond = cond & (F.col(size_hi_col).isNull() | (size_col <= F.col(size_hi_col)))
    return cond


def mitm_count(cands: DataFrame, targets: DataFrame, keys: Sequence[str], max_n: int,
               size_hi: Optional[int] = None) -> DataFrame:
    """Per group of at most ``max_n`` candidates: (keys, size, match_count), one row per size with matches."""
    groups = _collect_groups(cands, targets, keys, max_n)
    left = _enumerate_half(groups, keys, "left") \
        .groupBy(*keys, "target", "sum", "bits").agg(F.count(F.lit(1)).alias("lc")) \
        .withColumnRenamed("sum", "lsum").withColumnRenamed("bits", "lbits")
    right = _enumerate_half(groups, keys, "right") \
        .groupBy(*keys, "target", "sum", "bits").agg(F.count(F.lit(1)).alias("rc")) \
        .select(*keys, (F.col("target") - F.col("sum")).alias("lsum"),
                F.col("bits").alias("rbits"), "rc")
    met = left.join(right, [*keys, "lsum"])
    size = (F.col("lbits") + F.col("rbits")).alias("size")
    met = met.select(*keys, size, (F.col("lc") * F.col("rc")).alias("pairs"))
    return met.where(_size_filter(F.col("size"), size_hi, None)) \
              .groupBy(*keys, "size").agg(F.sum("pairs").cast("long").alias("match_count"))


def mitm_list(cands: DataFrame, targets: DataFrame, keys: Sequence[str], max_n: int,
              size_hi: Optional[int] = None, size_hi_col: Optional[str] = None) -> DataFrame:
    """Every match of groups of at most ``max_n`` candidates: (keys, size, ids ascending)."""
    groups = _collect_groups(cands, targets, keys, max_n)
    left = _enumerate_half(groups, keys, "left", size_hi_col) \
        .select(*keys, F.col("sum").alias("lsum"), F.col("bits").alias("lbits"), F.col("mask").alias("lmask"))
    right = _enumerate_half(groups, keys, "right", size_hi_col) \
        .select(*keys, (F.col("target") - F.col("sum")).alias("lsum"),
                F.col("bits").alias("rbits"), F.col("mask").alias("rmask"))
    met = left.join(right, [*keys, "lsum"])
    if size_hi_col is not None:
        met = met.join(targets.select(*keys, size_hi_col), list(keys))
    size = F.col("lbits") + F.col("rbits")
    # Only matches name their rows.
    half = F.floor(F.size("items") / 2).cast("int")
    items = groups.dropDuplicates(list(keys)).select(
        *keys, F.slice("items", F.lit(1), half).alias("left_items"), F.slice("items", half + 1, F.size("items") - half).alias("right_items"))
    met = met.where(_size_filter(size, size_hi, size_hi_col)).join(items, list(keys))
    return met.select(*keys, size.cast("int").alias("size"),
                      F.concat(_ids_of("left_items", "lmask"), _ids_of("right_items", "rmask")).alias("ids"))


def smallest_match(ids: Sequence[int], cents: Sequence[int], target: int) -> Optional[tuple[int, list[int], bool]]:
    """How many matches have the fewest rows, the first of them by ids, and whether no other set of any size matches.

    Each half's subsets are grouped by sum and size, so equal amounts do not multiply the work.
    """
    half, sides = len(ids) // 2, []
    for amounts in (cents[:half], cents[half:]):
        keys = (subset_sums(amounts) << 6) + subset_sums([1] * len(amounts))
        order = np.argsort(keys, kind="stable")
        found, first, ways = np.unique(keys[order], return_index=True, return_counts=True)
        sides.append((found, ways, order[first + ways - 1]))  # of equal subsets, the one with the earliest rows
    (left, left_ways, left_best), (right, right_ways, right_best) = sides
    size, need = left & 63, (target - (left >> 6)) << 6
    start, stop = np.searchsorted(right, need), np.searchsorted(right, need + 64)
    met = stop > start
    if not met.any():
        return None
    so_far = np.concatenate([[0], np.cumsum(right_ways)])
    matches = int((left_ways * (so_far[stop] - so_far[start])).sum())
    fewest = (size[met] + (right[start[met]] & 63)).min()
    rest = need + fewest - size
    at = np.minimum(np.searchsorted(right, rest), len(right) - 1)
    best = np.flatnonzero((size <= fewest) & (right[at] == rest))
    top = best[np.argmax(left_best[best])]
    chosen = (int(left_best[top]) << (len(ids) - half)) | int(right_best[at[top]])
    return (int((left_ways[best] * right_ways[at[best]]).sum()),
            [x for i, x in enumerate(ids) if chosen >> (len(ids) - 1 - i) & 1], matches == 1)


def smallest_matches(cands: DataFrame, targets: DataFrame, keys: Sequence[str], max_n: int = MAX_MITM) -> DataFrame:
    """``smallest_match`` of every group of at most ``max_n`` candidates that has one: (keys, match_count, ids, only_match)."""
    groups = _collect_groups(cands, targets, keys, max_n).select(*keys, "target", "items.id", "items.cents")
    schema = T.StructType([*[f for f in groups.schema.fields if f.name in keys], T.StructField("match_count", T.LongType()),
                           T.StructField("ids", T.ArrayType(T.LongType())), T.StructField("only_match", T.BooleanType())])

    def search(frames):
        for frame in frames:
            rows = [(*key, smallest_match(list(map(int, ids)), list(map(int, cents)), int(target)))
                    for *key, target, ids, cents in frame.itertuples(index=False)]
            yield pd.DataFrame([(*key, *found) for *key, found in rows if found], columns=schema.names)

    # Few rows that take long each: deal them out to all tasks.
    tasks = int(cands.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return groups.repartition(tasks).mapInPandas(search, schema)


# --------------------------------------------------------------------------
# bounded sizes for large groups
# --------------------------------------------------------------------------

def _with_target(cands: DataFrame, targets: DataFrame, keys: Sequence[str]) -> DataFrame:
    return cands.join(targets.select(*keys, "target"), list(keys))


def singles_count(cands: DataFrame, targets: DataFrame, keys: Sequence[str]) -> DataFrame:
    rows = _with_target(cands, targets, keys).where(F.col("cents") == F.col("target"))
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("match_count")) \
               .withColumn("size", F.lit(1))


def pairs_count(cands: DataFrame, targets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pairs of distinct rows summing to the target, counted from per-value row counts."""
    hist = _with_target(cands, targets, keys).groupBy(*keys, "target", "cents") \
        .agg(F.count(F.lit(1)).alias("c"))
    lo = hist.where(2 * F.col("cents") < F.col("target")) \
        .select(*keys, (F.col("target") - F.col("cents")).alias("cents"), F.col("c").alias("c_lo"))
    hi = hist.where(2 * F.col("cents") > F.col("target")).select(*keys, "cents", F.col("c").alias("c_hi"))
    cross = lo.join(hi, [*keys, "cents"]).select(*keys, (F.col("c_lo") * F.col("c_hi")).alias("m"))
    halves = hist.where(2 * F.col("cents") == F.col("target")) \
        .select(*keys, (F.col("c") * (F.col("c") - 1) / 2).cast("long").alias("m"))
    return cross.unionByName(halves).groupBy(*keys).agg(F.sum("m").cast("long").alias("match_count")) \
        .where(F.col("match_count") > 0).withColumn("size", F.lit(2))


def singles_list(cands: DataFrame, targets: DataFrame, keys: Sequence[str]) -> DataFrame:
    rows = _with_target(cands, targets, keys).where(F.col("cents") == F.col("target"))
    return rows.select(*keys, F.lit(1).alias("size"), F.array("id").alias("ids"))


def pairs_list(cands: DataFrame, targets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pairs found by an equi-join on the complementary amount; only matching pairs are built."""
    a = _with_target(cands, targets, keys).select(
        *keys, F.col("id").alias("id_a"), (F.col("target") - F.col("cents")).alias("need"))
    b = cands.select(*keys, F.col("id").alias("id_b"), F.col("cents").alias("need"))
    met = a.join(b, [*keys, "need"]).where(F.col("id_a") < F.col("id_b"))
    return met.select(*keys, F.lit(2).alias("size"), F.array("id_a", "id_b").alias("ids"))


def _block_tasks(cands: DataFrame, targets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of value-sorted blocks, replicated to every block triple that can reach the target."""
    rows = _with_target(cands, targets, keys)
    ranked = row_number_within(rows, keys, ["cents", "id"], out="rank")
    ranked = cut(ranked.withColumn("blk", F.floor((F.col("rank") - 1) / BLOCK).cast("long")))
    stats = cut(ranked.groupBy(*keys, "target", "blk").agg(F.min("cents").alias("lo"), F.max("cents").alias("hi")))
    # A group's block list has one entry per BLOCK rows.  Each first block meets it in a task of its own.
    lists = stats.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("blk", "lo", "hi"))).alias("blocks"))
    spread = int(cands.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firsts = stats.join(lists, list(keys)).repartition(spread, *keys, "blk")
    pairs = firsts.select(*keys, "target", F.col("blk").alias("b1"), "lo", "hi", "blocks",
                          F.explode(F.filter("blocks", lambda b: b["blk"] >= F.col("blk"))).alias("second"))
    thirds = F.filter("blocks", lambda b: (b["blk"] >= F.col("second.blk"))
                      & (F.col("lo") + F.col("second.lo") + b["lo"] <= F.col("target"))
                      & (F.col("hi") + F.col("second.hi") + b["hi"] >= F.col("target")))
    triples = pairs.select(*keys, "b1", F.col("second.blk").alias("b2"), F.explode(thirds).alias("third")) \
        .select(*keys, "b1", "b2", F.col("third.blk").alias("b3"))
    members = triples.select(*keys, "b1", "b2", "b3",
                             F.explode(F.array_distinct(F.array("b1", "b2", "b3"))).alias("blk"))
    return members.join(ranked.select(*keys, "target", "blk", "rank", "id", "cents"), [*keys, "blk"])


def _triples_in_task(pdf: pd.DataFrame, listing: bool):
    """Triples i<j<k (by rank) with i in block b1, j in b2, k in b3 summing to the target."""
    target = int(pdf["target"].iloc[0])
    b1, b2, b3 = (int(pdf[c].iloc[0]) for c in ("b1", "b2", "b3"))
    pdf = pdf.sort_values("rank")
    blocks = {b: pdf[pdf["blk"] == b] for b in {b1, b2, b3}}
    a, b, c = blocks[b1], blocks[b2], blocks[b3]
    ra, ca, ia = (a[x].to_numpy(np.int64) for x in ("rank", "cents", "id"))
    rb, cb, ib = (b[x].to_numpy(np.int64) for x in ("rank", "cents", "id"))
    rc, cc, ic = (c[x].to_numpy(np.int64) for x in ("rank", "cents", "id"))
    ii, jj = np.meshgrid(np.arange(len(ra)), np.arange(len(rb)), indexing="ij")
    ii, jj = ii.ravel(), jj.ravel()
    keep = ra[ii] < rb[jj]
    ii, jj = ii[keep], jj[keep]
    need = target - ca[ii] - cb[jj]
    lo = np.searchsorted(cc, need, side="left")
    hi = np.searchsorted(cc, need, side="right")
    after = np.searchsorted(rc, rb[jj], side="right")
    start = np.maximum(lo, after)
    counts = np.clip(hi - start, 0, None)
    if not listing:
        return int(counts.sum())
    hit = counts > 0
    ii, jj, start, counts = ii[hit], jj[hit], start[hit], counts[hit]
    rep_i, rep_j = np.repeat(ii, counts), np.repeat(jj, counts)
    offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    kk = np.repeat(start, counts) + offsets
    return np.stack([ia[rep_i], ib[rep_j], ic[kk]], axis=1)


def triples_count(cands: DataFrame, targets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: number of 3-row matches, computed over value-sorted blocks."""
    tasks = _block_tasks(cands, targets, keys)
    key_fields = [f for f in tasks.schema.fields if f.name in keys]
    out_schema = T.StructType([*key_fields, T.StructField("match_count", T.LongType())])

    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        row = {k: pdf[k].iloc[0] for k in keys}
        row["match_count"] = _triples_in_task(pdf, listing=False)
        return pd.DataFrame([row])

    per_task = tasks.groupBy(*keys, "b1", "b2", "b3").applyInPandas(count, out_schema)
    return per_task.groupBy(*keys).agg(F.sum("match_count").cast("long").alias("match_count")) \
        .where(F.col("match_count") > 0).withColumn("size", F.lit(3))


def triples_list(cands: DataFrame, targets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every 3-row match: (keys, size, ids ascending)."""
    tasks = _block_tasks(cands, targets, keys)
    key_fields = [f for f in tasks.schema.fields if f.name in keys]
    out_schema = T.StructType([*key_fields, T.StructField("ids", T.ArrayType(T.LongType()))])

    def listing(pdf: pd.DataFrame) -> pd.DataFrame:
        found = _triples_in_task(pdf, listing=True)
        out = {k: pd.Series([pdf[k].iloc[0]] * len(found), dtype=object) for k in keys}
        out["ids"] = pd.Series([sorted(int(x) for x in row) for row in found], dtype=object)
        return pd.DataFrame(out)

    per_task = tasks.groupBy(*keys, "b1", "b2", "b3").applyInPandas(listing, out_schema)
    return per_task.withColumn("size", F.lit(3))


def bounded_count(cands: DataFrame, targets: DataFrame, keys: Sequence[str], size_hi: int) -> DataFrame:
    """(keys, size, match_count) for sizes 1..size_hi (at most 3), any group size."""
    if size_hi > 3:
        raise ValueError("bounded-size search covers subsets of at most three rows")
    parts = [singles_count(cands, targets, keys)]
    if size_hi >= 2:
        parts.append(pairs_count(cands, targets, keys))
    if size_hi >= 3:
        parts.append(triples_count(cands, targets, keys))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*keys, F.col("size").cast("int").alias("size"), "match_count")


def _runs(cands: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Every subset of two or three rows: (keys, sum, first, last, ids ascending)."""
    out = cands.select(*keys, F.col("cents").alias("sum"), F.col("id").alias("first"), F.col("id").alias("last"),
                       F.array("id").alias("ids"))
    more = cands.select(*keys, F.col("id").alias("_id"), F.col("cents").alias("_cents"))
    for _ in range(size - 1):
        out = out.join(more, list(keys)).where("_id > last") \
            .select(*keys, (F.col("sum") + F.col("_cents")).alias("sum"), "first", F.col("_id").alias("last"),
                    F.array_append("ids", F.col("_id")).alias("ids"))
    return out


def halves_list(cands: DataFrame, targets: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Every match of four to six rows: its smaller ids and its larger ids, each two or three, meet on their sums."""
    rows = cands.join(targets.select(*keys), list(keys), "left_semi")
    low = _runs(rows, keys, size // 2).join(targets.select(*keys, "target"), list(keys)) \
        .select(*keys, (F.col("target") - F.col("sum")).alias("sum"), F.col("last").alias("low_last"),
                F.col("ids").alias("low_ids"))
    high = _runs(rows, keys, size - size // 2).select(*keys, "sum", "first", "ids")
    return low.join(high, [*keys, "sum"]).where("low_last < first") \
        .select(*keys, F.lit(size).alias("size"), F.concat("low_ids", "ids").alias("ids"))


def bounded_list(cands: DataFrame, targets: DataFrame, keys: Sequence[str], size_hi: int) -> DataFrame:
    """Every match of up to ``size_hi`` rows (at most ``MAX_LISTED``), for groups of any size."""
    if size_hi > MAX_LISTED:
        raise ValueError(f"bounded-size listing covers subsets of at most {MAX_LISTED} rows")
    parts = [singles_list(cands, targets, keys)]
    if size_hi >= 2:
        parts.append(pairs_list(cands, targets, keys))
    if size_hi >= 3:
        parts.append(triples_list(cands, targets, keys))
    parts.extend(halves_list(cands, targets, keys, size) for size in range(4, size_hi + 1))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*keys, F.col("size").cast("int").alias("size"), "ids")
