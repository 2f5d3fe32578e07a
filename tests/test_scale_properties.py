"""Properties that only show on larger or differently stored tables."""

import datetime as dt
import itertools
import math
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillwright.functions.combinatorics import binomial_sum_expr
from tillwright.functions.parsing import typed_money
from tillwright.functions.ranking import row_number_within, running_sum_within
from tillwright.operators import balances
from tillwright.operators import subset_sum as ss
from tillwright.plans.reconcile import RunInputs, reconcile
from tillwright.schemas import TABLES
from tillwright.streaming import pipelines


@pytest.fixture(scope="module")
def many_rows(spark):
    """120,000 rows in scrambled order, a third of them in one group, over several partitions."""
    key = F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("g"), F.col("id") % 97))
    rows = spark.range(0, 120_000, numPartitions=7).withColumn("g", key) \
        .withColumn("o", F.xxhash64("id")).withColumn("v", F.col("id") % 11).withColumn("note", F.lit("x"))
    return rows.repartition(6, "v")


def test_row_numbers_equal_a_window(many_rows):
    want = many_rows.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("o")).cast("long"))
    got = row_number_within(many_rows, ["g"], ["o"], out="n", partitions=16)
    assert got.columns == want.columns
    assert got.count() == 120_000 and got.exceptAll(want).isEmpty()


def test_running_sums_equal_a_window(many_rows):
    want = many_rows.withColumn("s", F.sum("v").over(Window.partitionBy("g").orderBy("o")))
    got = running_sum_within(many_rows, ["g"], ["o"], "v", out="s", partitions=16)
    assert got.count() == 120_000 and got.exceptAll(want).isEmpty()


def test_matches_of_up_to_six_rows_in_large_groups(spark):
    rng = random.Random(5)
    cents = [rng.randint(-3000, 3000) for _ in range(44)]
    cands = spark.createDataFrame([("a", i, c) for i, c in enumerate(cents)], "account string, id long, cents long")
    targets = spark.createDataFrame([("a", 9000)], "account string, target long")
    for size in (4, 5):
        want = {c for c in itertools.combinations(range(44), size) if sum(cents[i] for i in c) == 9000}
        got = [tuple(r.ids) for r in ss.halves_list(cands, targets, ["account"], size).collect()]
        assert len(got) == len(want) and set(got) == want
    few = cands.where("id < 14")
    want = {c for c in itertools.combinations(range(14), 6) if sum(cents[i] for i in c) == sum(cents[:6])}
    targets = targets.withColumn("target", F.lit(sum(cents[:6])).cast("long"))
    assert {tuple(r.ids) for r in ss.halves_list(few, targets, ["account"], 6).collect()} == want


def test_stream_reads_a_table_of_part_files(spark, scratch):
    rows = [(dt.date(2023, 5, d), f"a{d % 3}", d) for d in range(1, 10)]
    spark.createDataFrame(rows, "balance_date date, account string, balance int") \
        .withColumn("balance", F.col("balance").cast("decimal(18,2)")).repartition(4) \
        .write.parquet(f"{scratch}/balance_rows.parquet")
    got = pipelines.run_latest_balances(spark, f"{scratch}::balance_rows.parquet", f"{scratch}/o", f"{scratch}/c")
    assert {(r.account, int(r.online_balance)) for r in got.collect()} == {("a0", 9), ("a1", 7), ("a2", 8)}


def test_typed_money_beyond_the_column_is_unreadable(spark):
    rows = spark.createDataFrame([("$99999999999999999999",), ("$1,234.50",)], "t string")
    assert [str(r[0]) for r in rows.select(typed_money(F.col("t"))).collect()] == ["None", "1234.50"]


def test_checkpoint_history_skips_states_without_the_account(spark):
    def day(n):
        return dt.date(2023, 1, n)

    saved = spark.createDataFrame(
        [("s1", dt.datetime(2023, 1, 1), "a", 10, day(5)), ("s2", dt.datetime(2023, 1, 2), "b", 1, day(5)),
         ("s3", dt.datetime(2023, 1, 3), "a", 7, day(3))],
        "state_name string, saved_at timestamp, account string, last_reconciled_balance int, last_reconciled_date date")
    got = {(r.account, r.state_name): (r.balance_change and float(r.balance_change), r.days_moved)
           for r in balances.checkpoint_history(saved).collect()}
    assert got == {("a", "s1"): (None, None), ("a", "s3"): (-3.0, -2), ("b", "s2"): (None, None)}


def test_a_run_that_requires_integrity_writes_nothing_on_broken_rows(spark, scratch):
    open_but_settled = (1, dt.date(2023, 5, 2), "shop", None, "a", "s", None, False, None, dt.date(2023, 5, 3))
    ledger = spark.createDataFrame([open_but_settled], TABLES["ledger_rows"])
    inputs = RunInputs(None, spark.createDataFrame([], TABLES["balance_rows"]), ledger,
                       spark.createDataFrame([], TABLES["checkpoint_rows"]), require_integrity=True)
    with pytest.raises(ValueError, match="broken ledger rows"):
        reconcile(inputs, f"{scratch}/work")
    assert not os.path.exists(f"{scratch}/work")


def test_combination_counts_of_small_and_huge_groups(spark):
    cases = [(n, lo, hi) for n in (1, 5, 40, 66, 67, 68, 70, 140, 3_000_000) for lo in (1, 2, 30) for hi in (1, 2, 3, n // 2, n)
             if lo <= hi <= n]
    rows = spark.createDataFrame(cases, "n long, lo long, hi long").withColumn("c", binomial_sum_expr("n", "lo", "hi"))
    for r in rows.collect():
        exact = sum(math.comb(r.n, k) for k in range(r.lo, min(r.hi, r.lo + 100) + 1))
        assert r.c == (exact if exact < 2**63 else None), r
