"""Skew-safe numbering, running sums and substring matching equal their simple definitions."""

import random

from pyspark.sql import functions as F

import math

from tillwright.functions.combinatorics import binomial_sum_expr, subsets_expr
from tillwright.functions.lineage import cut
from tillwright.functions.matching import _name_grams, contains_pairs
from tillwright.functions.ranking import row_number_within, running_sum_within


def skewed_rows(seed=11, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if rnd.random() < 0.6 else f"g{rnd.randint(0, 5)}"
        rows.append((group, (i * 7919) % 10007, rnd.randint(-50, 50)))
    return rows


def test_row_number_within_groups(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "g string, k bigint, v bigint")
    got = {(r.g, r.k): r.rn for r in row_number_within(df, ["g"], ["k"], out="rn", partitions=7).collect()}
    for g in {r[0] for r in rows}:
        keys = sorted(k for gg, k, _ in rows if gg == g)
        for pos, k in enumerate(keys, start=1):
            assert got[(g, k)] == pos


def test_global_row_number(spark):
    df = spark.range(0, 250).withColumn("k", (F.col("id") * 37) % 251)
    got = sorted((r.k, r.rn) for r in row_number_within(df, [], ["k"], out="rn", partitions=5).collect())
    assert [rn for _, rn in got] == list(range(1, 251))


def test_running_sum_within_groups(spark):
    rows = skewed_rows(seed=3)
    df = spark.createDataFrame(rows, "g string, k bigint, v bigint")
    got = {(r.g, r.k): r.s for r in running_sum_within(df, ["g"], ["k"], "v", out="s", partitions=6).collect()}
    for g in {r[0] for r in rows}:
        total = 0
        for k, v in sorted((k, v) for gg, k, v in rows if gg == g):
            total += v
            assert got[(g, k)] == total


def test_names_emit_only_substrings_as_long_as_a_key(spark):
    names = spark.createDataFrame([("Harbour 0000040 Vault",)], "name string")
    keys = spark.createDataFrame([("0000040 ",)], "_gram string")
    grams = [r._gram for r in _name_grams(names, "name", keys).collect()]
    assert "0000040 " in grams and len(grams) == 22


def test_contains_pairs_equals_nested_loop(spark):
    names = ["Main Savings 0000040", "Travel VAULT 0000040", "rainy day vault", "Checking", "ab", "Vaultless"]
    patterns = ["vault", "0000040 ", "savings", "x", "a", "", "day vault", "a very long pattern text"]
    n = spark.createDataFrame([(x,) for x in names], "name string")
    p = spark.createDataFrame([(x,) for x in patterns], "pattern string")
    got = sorted((r.name, r.pattern) for r in contains_pairs(n, "name", p, "pattern").collect())
    want = sorted((a, b) for a in names for b in patterns if b.lower() in a.lower())
    assert got == want


LONG_MAX = 2 ** 63 - 1


def exact_sum(n, lo, hi):
    total = sum(math.comb(n, r) for r in range(lo, hi + 1))
    return total if total <= LONG_MAX else None


def test_binomial_sums(spark):
    cases = [(50, 1, 3), (14, 1, 14), (1718, 1, 3), (1718, 1, 87), (100, 95, 100), (62, 0, 62),
             (64, 1, 64), (5, 3, 2), (67, 1, 33), (66, 60, 66)]
    df = spark.createDataFrame(cases, "n int, lo int, hi int")
    got = [r.c for r in df.select(binomial_sum_expr("n", "lo", "hi").alias("c")).collect()]
    assert got == [exact_sum(*c) for c in cases]


def test_subset_counts(spark):
    df = spark.createDataFrame([(n,) for n in (0, 1, 20, 62, 63, 64, 1718)], "n bigint")
    got = [r.c for r in df.select(subsets_expr("n").alias("c")).collect()]
    assert got == [2 ** n - 1 if 2 ** n - 1 <= LONG_MAX else None for n in (0, 1, 20, 62, 63, 64, 1718)]


def test_plans_over_written_tables_start_anew(spark):
    """Conditions that held before a cut would be carried into every later join, and multiply there."""
    rows = spark.range(5).where("id > 2").selectExpr("id", "id AS again")
    written = cut(rows)
    assert sorted(written.collect()) == sorted(rows.collect())
    assert written._jdf.queryExecution().analyzed().constraints().isEmpty()
