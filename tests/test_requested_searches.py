"""Requested searches, review exports and runs from files, against brute force and hand-written rows."""

import csv
import datetime as dt
import itertools
import random

import pytest

from tests.helpers import money
from tests.test_added_jobs import BALANCE_DATE, ledger_row
from tillwright.operators import positions, search
from tillwright.operators.subset_sum import triples_count
from tillwright.schemas import BALANCES, CHECKPOINTS, LEDGER, SEARCH_OVERRIDES


def test_requested_searches_decide_what_the_budget_left_open(spark):
    """Each account has 45 open rows of 2.00 or more, so nothing is within budget except the exact stage."""
    early = dt.date(2024, 2, 1)
    ledger, checkpoints, balances, overrides = [], [], [], []
    ids = itertools.count(1)

    def account(name, amounts, target, *requests, day=early):
        rows = [ledger_row(next(ids), day, a, name) for a in amounts]
        ledger.extend(rows)
        total = sum(r[6] for r in rows)
        checkpoints.append((name, money(100), dt.date(2024, 1, 1)))
        balances.append((BALANCE_DATE, name, money(100) + total - money(target)))
        overrides.extend((name, stage, size) for stage, size in requests)

    evens = [2 * i for i in range(1, 46)]
    account("not asked", evens, 7 * 100)
    account("any size", evens, 1500, ("full", None))  # needs far more than six rows
    account("out of reach", evens, 701, ("full", None), ("limited", None))  # odd, while every sum is even
    account("limited wins", evens, 170, ("full", 1), ("limited", 2), ("limited", 1))
    account("too few rows", evens, 340, ("full", 3))
    account("four rows", evens, 340, ("full", 4))
    account("rejected", evens, 170, ("full", 2))
    account("one recent", [2 ** i / 100 for i in range(1, 25)], 0.14, ("recent", None), day=BALANCE_DATE)
    account("several recent", evens, 100, ("recent", 2), day=BALANCE_DATE)
    # Sixty recent rows with one match, of seven rows: too many rows and too large a match to list them all.
    seven = [0.01 * 2 ** i for i in range(7)] + [1.28 * i for i in range(2, 55)]
    account("seven recent", seven, 1.27, ("recent", None), day=BALANCE_DATE)
    account("within budget", [1, 2, 4], 7, ("full", 1))
    frames = [spark.createDataFrame(*x) for x in
              ((ledger, LEDGER), (checkpoints, CHECKPOINTS), (balances, BALANCES), (overrides, SEARCH_OVERRIDES))]
    pos = positions.account_discrepancies(*frames[:3]).checkpoint()
    rejections = spark.createDataFrame([("rejected", "full")], "account string, stage string")
    outcomes, matches = search.requested_searches(frames[0], pos, frames[3], rejections)
    got = {r.account: (r.status, r.stage) for r in outcomes.collect()}
    assert got == {
        "not asked": ("over_budget", None), "any size": ("needs_review", "forced"),
        "out of reach": ("unresolved", None), "limited wins": ("needs_review", "limited"),
        "too few rows": ("unresolved", None), "four rows": ("needs_review", "forced"),
        "rejected": ("unresolved", None), "one recent": ("pending", "recent"),
        "several recent": ("needs_review", "recent"), "seven recent": ("pending", "recent"), "within budget": ("needs_review", "full"),
    }
    listed = {}
    for r in matches.collect():
        listed.setdefault(r.account, []).append(tuple(r.ids))
    amounts = {r[0]: r[6] for r in ledger}
    assert {tuple(sorted(amounts[i] for i in m)) for m in listed["limited wins"]} == {
        (money(a), money(170 - a)) for a in (80, 82, 84)}
    assert [sum(amounts[i] for i in m) for m in listed["one recent"]] == [money(0.14)]
    assert [(len(m), sum(amounts[i] for i in m)) for m in listed["seven recent"]] == [(7, money(1.27))]
    assert {sum(amounts[i] for i in m) for m in listed["any size"]} == {money(1500)}
    assert len(listed["four rows"]) == sum(sum(c) == 340 for c in itertools.combinations(evens, 4))


def test_triples_of_one_large_account_equal_enumeration(spark):
    rng = random.Random(3)
    cents = [rng.randint(-50_000, 50_000) for _ in range(3000)]
    rows = spark.createDataFrame([("a", i, c) for i, c in enumerate(cents)], "account string, id long, cents long")
    got = triples_count(rows, spark.createDataFrame([("a", 1234)], "account string, target long"), ["account"])
    counts, expected = {}, 0
    for k, c in enumerate(cents):  # pairs of earlier rows, by sum
        expected += counts.get(1234 - c, 0)
        for earlier in cents[:k]:
            counts[earlier + c] = counts.get(earlier + c, 0) + 1
    assert [r.match_count for r in got.collect()] == [expected]


def test_requests_for_few_rows_need_no_tables_of_sums(spark, monkeypatch):
    monkeypatch.setattr(search.sum_tables, "find_matches", None)
    cands = spark.createDataFrame([(a, i, 10 * i) for a in ("one", "two", "three", "several", "none") for i in range(1, 101)],
                                  "account string, id long, cents long")
    targets = spark.createDataFrame([("one", 1, 70), ("two", 2, 1990), ("three", 3, 2960), ("several", 3, 2950), ("none", 3, 5)],
                                    "account string, max_size int, target long")
    got = {r.account: (r.match_count, r.ids) for r in search._answers(cands, targets, ["account"]).collect()}
    # 97 + 99 + 100 and no other set of three adds up to 296; 295 is 96 + 99 + 100 or 97 + 98 + 100.
    assert got == {"one": (1, [7]), "two": (1, [99, 100]), "three": (1, [97, 99, 100]), "several": (2, [96, 99, 100])}
