"""Merkle tree manifests of tables: one digest vouches for every row, and each row can prove its place.

Rows are leaves.  A slot pivot builds the tree: conditional aggregates spread
each parent's children into one column per slot.  Hashing the joined columns
gives the parent, and leaving out a child's own column gives its siblings.  One
pivot spans as many levels of the tree as ``SLOTS`` columns hold, so even a tree
over all rows needs few shuffles.  On the way down, parents hand their proof to
their children.  A group's rows never have to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.ranking import row_number_within
from tillwright.llm.scratch import stored

SLOTS = 16
PROOF = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts joined; null parts are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf(*values: Column) -> Column:
    """Digest of a row: each value with its length in bytes before it, ``-`` for a null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _pivot(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """One row per parent, ``levels`` above ``nodes`` (tree, number, node): its slots and its digest.

    Columns ``l0_0``, ``l0_1``.. hold the children, ``l1_0``.. the nodes above those, up to the parent's
    ``digest``.  A level that the tree doesn't have, as a single node was left below, repeats that node.
    """
    width = fanout ** levels
    slot = F.col("number") % width
    parents = nodes.groupBy("tree", F.floor(F.col("number") / width).alias("parent")) \
        .agg(*[F.max(F.when(slot == s, F.col("node"))).alias(f"child_{s}") for s in range(width)])
    rows = parents.select("*", *[F.col(f"child_{s}.digest").alias(f"l0_{s}") for s in range(width)])
    for level in range(levels):
        size = fanout ** (levels - level - 1)
        runs = [[F.col(f"l{level}_{fanout * i + s}") for s in range(fanout)] for i in range(size)]
        rows = rows.select("*", *[F.when(_exists(level, fanout), F.when(run[0].isNotNull(), digest(*run)))
                                  .otherwise(run[0] if i == 0 else None).alias(f"l{level + 1}_{i}")
                                  for i, run in enumerate(runs)])
    return rows.withColumnRenamed(f"l{levels}_0", "digest")


def _exists(level: int, fanout: int) -> Column:
    """Whether more than one node of the tree is left at ``level`` of a pivot, so that they have parents."""
    return (F.col("parent") > 0) | F.col(f"l{level}_1").isNotNull()


def _steps(slot: int, fanout: int, levels: int) -> Column:
    """The siblings of a child on its way up through one pivot, level by level."""
    steps = []
    for level in range(levels):
        own = slot // fanout ** level
        first = own - own % fanout
        before = F.concat_ws("", *[F.col(f"l{level}_{s}") for s in range(first, own)])
        after = F.concat_ws("", *[F.col(f"l{level}_{s}") for s in range(own + 1, first + fanout)])
        steps.append(F.when(_exists(level, fanout), F.struct(before.alias("before"), after.alias("after"))))
    return F.array_compact(F.array(*steps))


def _trees(leaves: DataFrame, fanout: int) -> tuple[DataFrame, list[DataFrame]]:
    """Root of each tree over ``leaves`` (tree, number from 0, node with ``digest``), and all pivots, lowest first."""
    levels = 1
    while fanout ** (levels + 1) <= SLOTS:
        levels += 1
    pivots, nodes = [], leaves
    while not pivots or not nodes.where("number > 0").isEmpty():
        pivots.append(stored(_pivot(nodes, fanout, levels), "manifest-level"))
        nodes = pivots[-1].select("tree", F.col("parent").alias("number"), F.struct("digest").alias("node"))
    return nodes.select("tree", "node.digest"), pivots


def _proofs(tops: DataFrame, pivots: list[DataFrame], fanout: int) -> DataFrame:
    """Hand proofs down from ``tops`` (tree, top, proof): returns (tree, node, top, proof) for every leaf."""
    down = tops.withColumn("number", F.lit(0).cast("long"))
    for pivot in reversed(pivots):
        width = sum(c.startswith("child_") for c in pivot.columns)
        levels = next(n for n in range(1, width + 1) if fanout ** n >= width)
        children = F.array(*[F.when(F.col(f"child_{s}").isNotNull(), F.struct(
            (F.col("parent") * width + s).alias("number"), F.col(f"child_{s}").alias("node"),
            F.concat(_steps(s, fanout, levels), "proof").alias("proof"))) for s in range(width)])
        down = pivot.join(down.withColumnRenamed("number", "parent"), ["tree", "parent"]) \
            .select("tree", "top", F.explode(F.array_compact(children)).alias("child")).select("tree", "top", "child.*")
    return down.drop("number")


def manifest(rows: DataFrame, group: Column, order: Column, values: list[Column], kept: Column,
             fanout: int = 2) -> DataFrame:
    """A tree over the rows of each group, and one over the groups' roots.

    ``values`` are hashed to a row's leaf.  Leaves stand in ascending ``order``, groups in that of their
    names as UTF-8 bytes, nulls first in both.  Every ``fanout`` consecutive nodes get a parent, until one
    node is left.  Returns one row per row: (kept, leaf, subroot, root, proof).  ``kept`` is any column
    expression over ``rows``, such as an id.  ``proof`` lists the siblings before and after the path from
    leaf to root, for ``folded``.

    Rows that tie in ``order`` stand in the order of their leaves; repeated rows are leaves of their own.
    An empty table gives an empty manifest.
    """
    if not 2 <= fanout <= SLOTS:
        raise ValueError(f"fanout must lie between 2 and {SLOTS}")
    named = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    leaves = stored(rows.select(named.alias("tree"), order.alias("order"), leaf(*values).alias("digest"),
                                kept.alias("kept")), "manifest-leaves")
    numbered = row_number_within(leaves, ["tree"], ["order", "digest"], "number") \
        .select("tree", (F.col("number") - 1).alias("number"), F.struct("digest", "number", "kept").alias("node"))
    subroots, pivots = _trees(numbered, fanout)
    groups = row_number_within(subroots, [], ["tree"], "number") \
        .select(F.lit("").alias("tree"), (F.col("number") - 1).alias("number"), F.struct("digest", "tree").alias("node"))
    roots, upper = _trees(groups, fanout)
    above = _proofs(roots.select("tree", F.struct(F.col("digest").alias("root")).alias("top"),
                                 F.array().cast(PROOF).alias("proof")), upper, fanout)
    tops = above.select("node.tree", F.struct(F.col("node.digest").alias("subroot"), "top.root").alias("top"), "proof")
    return _proofs(tops, pivots, fanout).select("node.kept", F.col("node.digest").alias("leaf"), "top.*", "proof")


def folded(leaf_digest: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it equals the manifest's root if the row is unchanged."""
    return F.aggregate(proof, leaf_digest, lambda node, step: digest(step["before"], node, step["after"]))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, from leaf to root and left to right."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))
