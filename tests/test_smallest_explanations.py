"""The search over any number of candidates, against enumeration and counting by sums."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest

from tests.helpers import money
from tests.test_added_jobs import BALANCE_DATE, ledger_row
from tillwright.operators import positions, search
from tillwright.schemas import BALANCES, CHECKPOINTS, LEDGER


def ways_by_size(cents, target):
    """Number of sets of each size that reach the target, counted over (size, sum)."""
    reached = {(0, 0): 1}
    for c in cents:
        more = defaultdict(int, reached)
        for (size, total), n in reached.items():
            more[size + 1, total + c] += n
        reached = more
    return {size: n for (size, total), n in sorted(reached.items()) if total == target and size}


def frames(spark, groups):
    cands = [(name, i, c) for name, (cents, *_) in groups.items() for i, c in enumerate(cents)]
    targets = [(name, target, most) for name, (_, target, most) in groups.items()]
    return (spark.createDataFrame(cands, "account string, id long, cents long"),
            spark.createDataFrame(targets, "account string, target long, most long"))


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(4)
    out = {"even": ([2 * rng.randint(-90, 90) for _ in range(50)], 301, None), "one row": ([5], 5, None),
           "powers": ([3 ** i for i in range(14)] + [10 ** 8 + i for i in range(20)], sum(3 ** i for i in range(0, 14, 2)), None),
           "needs seven": ([100] * 60, 700, 7), "six won't do": ([100] * 60, 700, 6), "nothing": ([1, 2], 9, None),
           "zero too": ([7, 0] + [1000 + i for i in range(50)], 7, None)}
    for i in range(4):
        cents = [rng.randint(-40_000, 300_000) for _ in range(rng.choice([18, 33, 47]))]
        out[f"random {i}"] = (cents, sum(rng.sample(cents, rng.randint(2, 6))), rng.choice([None, 3, 8]))
    return out


def test_smallest_explanation_of_every_account(spark):
    ledger, checkpoints, balances, ids = [], [], [], itertools.count(1)

    def account(name, amounts, target):
        rows = [ledger_row(next(ids), dt.date(2024, 2, 1), a, name) for a in amounts]
        ledger.extend(rows)
        checkpoints.append((name, money(100), dt.date(2024, 1, 1)))
        balances.append((BALANCE_DATE, name, money(100) + sum(r[6] for r in rows) - money(target)))
        return [r[0] for r in rows]

    a = account("one way", [1, 2, 4, 8], 5)
    b = account("a zero beside it", [1, 2, 4, 0], 6)
    account("none", [2] * 45, 7)
    c = account("nine of many", [10] * 45, 90)
    account("balanced", [1, 2], 0)
    big = account("beyond the range", [1] * 100, 20)
    tables = [spark.createDataFrame(*x) for x in ((ledger, LEDGER), (checkpoints, CHECKPOINTS), (balances, BALANCES))]
    got = {r.account: tuple(r)[1:] for r in
           search.smallest_explanations(tables[0], positions.account_discrepancies(*tables).checkpoint(), first_limit=10).collect()}
    assert got == {"one way": (2, 1, [a[0], a[2]], True), "a zero beside it": (2, 1, [b[1], b[2]], False),
                   "none": (None, 0, None, False), "nine of many": (9, 886163135, c[:9], False),
                   "beyond the range": (20, None, big[:20], False)}
