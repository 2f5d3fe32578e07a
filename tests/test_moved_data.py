"""Imports, settlements and detail files leave in place what they do not change, on rows made up here."""

import datetime as dt

from tests.helpers import money
from tests.test_added_jobs import ledger_row
from tests.test_repairs import EXPORT, day
from tillwright.operators import ingest, replacing
from tillwright.plans import reconcile as plan
from tillwright.schemas import BALANCES, CHECKPOINTS, LEDGER


def test_keys_are_compared_without_their_texts(spark):
    # Made-up names that would run into each other if the parts of a key were only strung together.
    stored = [list(ledger_row(1, day(1), 5, "a")), list(ledger_row(2, day(1), 5, "ab")), list(ledger_row(3, day(1), 5, "n"))]
    stored[0][5], stored[1][5], stored[2][5] = "bc", "x", None
    listed = [(1, day(1), "m", "c", "ab", "c", money(5)), (2, day(1), "m", "c", "ab", "x", money(5)), (3, day(1), "m", "c", "n", "", money(5))]
    ledger, export = spark.createDataFrame([tuple(r) for r in stored], LEDGER), spark.createDataFrame(listed, EXPORT)
    assert [r.line_no for r in ingest.new_transactions(export, ledger).collect()] == [1]
    assert [r.id for r in ingest.stale_transactions(ledger, export).collect()] == [1]
    keys = ingest.key_counts(export, ledger)
    assert keys.columns == ["key", "m", "n"] and {len(r.key) for r in keys.collect()} == {16}


def run_inputs(spark, scratch, **more):
    tables = {"ledger": ([ledger_row(1, day(2), 6, "a"), ledger_row(2, day(2), 7, "b"), ledger_row(3, day(3), 9, "b")], LEDGER),
              "balances": ([(day(9), "a", money(16)), (day(9), "b", money(1))], BALANCES),
              "checkpoints": ([("a", money(10), day(1)), ("b", money(10), day(1))], CHECKPOINTS)}
    return plan.RunInputs(export_rows=None, **{k: spark.createDataFrame(*v) for k, v in tables.items()}, **more)


def test_a_run_without_an_export_writes_no_copy_of_the_ledger(spark, scratch):
    import os

    result = plan.reconcile(run_inputs(spark, scratch), f"{scratch}/run")
    assert {r.id: r.reconciled for r in result.ledger.collect()} == {1: True, 2: False, 3: False}
    assert "import" not in os.listdir(f"{scratch}/run")
    assert [(r.id, r.running_balance) for r in result.details.orderBy("id").collect()] == [(2, money(17)), (3, money(26))]


def test_a_review_settles_and_decides_in_one_pass(spark, scratch):
    ids = "account string, stage string, ids array<long>, id long, action string"
    inputs = run_inputs(spark, scratch)
    inputs.balances = spark.createDataFrame([(day(9), "a", money(16)), (day(9), "b", money(19))], BALANCES)
    inputs.rejections = spark.createDataFrame([("b", "recent")], "account string, stage string")
    result = plan.apply_review(inputs, spark.createDataFrame([("b", "exact", [2], 2, "delete")], ids), f"{scratch}/run")
    assert {r.id: (r.reconciled, r.reconcile_date) for r in result.ledger.collect()} == {1: (True, day(9)), 3: (True, day(9))}


def test_single_pairs_need_no_python(spark, monkeypatch):
    monkeypatch.setattr(replacing, "_pairs_of_a_day", None)
    stale = [list(ledger_row(i, day(1), 10 * i, "a")) for i in range(1, 4)] + [list(ledger_row(9, day(1), 5, "b"))]
    for row in stale:
        row[5] = "coffee"
    new = [(1, day(1), "m", "c", "a", "coffee", money(26)), (2, day(2), "m", "c", "b", "coffee", money(9)), (3, day(2), "m", "c", "b", "coffee", money(2))]
    got = replacing.paired_charges(spark.createDataFrame([tuple(r) for r in stale], LEDGER), spark.createDataFrame(new, EXPORT))
    assert sorted((r.id, r.line_no) for r in got.collect()) == [(3, 1), (9, 3)]
