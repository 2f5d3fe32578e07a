"""Small made-up accounts whose outcome is known by hand.

One account with a checkpoint of 100.00 on 2024-03-01 and a latest balance on
2024-03-31 unless stated otherwise; rows are open and written (id, day, amount).
"""

import datetime as dt

import pytest

from tests.helpers import money
from tillwright.operators import positions, search
from tillwright.schemas import BALANCES, CHECKPOINTS, LEDGER


def ledger_df(spark, rows, account="A", reconciled_ids=()):
    data = [(i, dt.date(2024, 3, day), "m", "c", account, f"s{i}", money(amt), i in reconciled_ids, None,
             dt.date(2024, 3, 1) if i in reconciled_ids else None) for i, day, amt in rows]
    return spark.createDataFrame(data, LEDGER)


def state(spark, rows, balance, account="A", reconciled_ids=()):
    ledger = ledger_df(spark, rows, account, reconciled_ids)
    cps = spark.createDataFrame([(account, money(100), dt.date(2024, 3, 1))], CHECKPOINTS)
    bal = spark.createDataFrame([(dt.date(2024, 3, 31), account, money(balance))], BALANCES)
    return ledger, cps, bal


def outcome(spark, rows, balance, rejections=None):
    ledger, cps, bal = state(spark, rows, balance)
    pos = positions.account_discrepancies(ledger, cps, bal)
    rej = None
    if rejections:
        rej = spark.createDataFrame([("A", s) for s in rejections], "account string, stage string")
    return search.explain_discrepancies(ledger, pos, rej).collect()[0], ledger, pos


CASES = [
    ("adds up", [(1, 10, 0.10), (2, 11, 0.20)], 100.30, ("balanced", None, 0)),
    ("pending on the window's edge", [(1, 10, -20), (2, 26, -5)], 80.00, ("pending", "recent", 1)),
    ("one day outside the window", [(1, 10, -20), (2, 25, -5)], 80.00, ("needs_review", "exact", 1)),
    ("several recent matches", [(1, 28, -2), (2, 29, -3), (3, 30, -5)], 95.00, ("needs_review", "recent", 2)),
    ("a zero amount", [(1, 29, -5), (2, 30, 0)], 100.00, ("needs_review", "recent", 2)),
    ("a duplicate charge", [(1, 10, -9), (2, 11, -9)], 91.00, ("needs_review", "exact", 2)),
    ("on the boundary's edge", [(1, 4, -7), (2, 15, -20), (3, 30, -4)], 80.00, ("needs_review", "boundary", 1)),
    ("one day outside the boundary", [(1, 5, -7), (2, 15, -20), (3, 30, -4)], 80.00, ("needs_review", "full", 1)),
    ("mixed signs", [(1, 10, 50), (2, 12, -30), (3, 14, -1)], 99.00, ("needs_review", "full", 1)),
    ("no explanation", [(1, 10, -20), (2, 12, -5)], 74.99, ("unresolved", None, 0)),
]


@pytest.mark.parametrize("label,rows,balance,expected", CASES, ids=[c[0] for c in CASES])
def test_staged_search_outcome(spark, label, rows, balance, expected):
    got, _, _ = outcome(spark, rows, balance)
    assert (got.status, got.stage, got.match_count) == expected


def test_rejecting_recent_moves_to_the_next_stage(spark):
    got, _, _ = outcome(spark, [(1, 28, -2), (2, 29, -3), (3, 30, -5)], 95.00, rejections=["recent"])
    assert (got.status, got.stage, got.match_count) == ("needs_review", "exact", 1)


def test_over_budget_account(spark):
    rows = [(i, 10, -1) for i in range(1, 23)]
    got, _, _ = outcome(spark, rows, 50.00)
    assert got.status == "over_budget"


def test_missing_inputs(spark):
    ledger = ledger_df(spark, [(1, 10, -5)], account="A").unionByName(ledger_df(spark, [(2, 10, -5)], account="B"))
    cps = spark.createDataFrame([("A", money(100), dt.date(2024, 3, 1))], CHECKPOINTS)
    bal = spark.createDataFrame([(dt.date(2024, 3, 31), "B", money(10))], BALANCES)
    pos = positions.account_discrepancies(ledger, cps, bal)
    got = {r.account: r.status for r in search.explain_discrepancies(ledger, pos).collect()}
    assert got == {"A": "no_balance", "B": "needs_opening"}


def test_reconciled_decoy_is_not_a_candidate(spark):
    rows = [(1, 10, -20), (2, 26, -5), (3, 27, -5)]
    ledger, cps, bal = state(spark, rows, 80.00, reconciled_ids=(3,))
    pos = positions.account_discrepancies(ledger, cps, bal)
    assert search.explain_discrepancies(ledger, pos).collect()[0].status == "pending"
    with_decoy = search.recent_candidates(ledger, pos, include_reconciled=True).count()
    assert with_decoy == 2
