"""Override searches and unseeded accounts, run as jobs over small tables the tests write.

Expected matches come from a brute-force enumeration of every subset.
"""

import datetime as dt
import itertools

from tests.helpers import money
from tillwright.jobs import ledger as ledger_jobs
from tillwright.jobs import search as search_jobs
from tillwright.schemas import BALANCES, CHECKPOINTS, LEDGER, MANUAL_OPENINGS, ROLLUP_RULES, SEARCH_OVERRIDES

BALANCE_DATE = dt.date(2024, 3, 31)


def write_tables(spark, folder, ledger, checkpoints, balances, overrides=(), manual=()):
    frames = {
        "ledger_rows": (ledger, LEDGER),
        "checkpoint_rows": (checkpoints, CHECKPOINTS),
        "balance_rows": (balances, BALANCES),
        "search_overrides": (list(overrides), SEARCH_OVERRIDES),
        "manual_openings": (list(manual), MANUAL_OPENINGS),
        "rollup_rules": ([], ROLLUP_RULES),
    }
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def ledger_row(i, day, amount, account, reconciled=False):
    return (i, day, f"m{i}", "c", account, f"s{i}", money(amount), reconciled, None,
            dt.date(2024, 3, 1) if reconciled else None)


def override_case():
    """Account 'big' has 45 open rows (more than an unlimited search can list); 'small' has 6."""
    rows = []
    for i in range(1, 46):
        amount = ((i * 37) % 23 - 11) + (i % 4) * 0.05
        rows.append(ledger_row(i, dt.date(2024, 3, 1 + i % 31), amount, "big"))
    small = [(101, 2, -3.10), (102, 10, -1.05), (103, 27, -2.05), (104, 29, 1.00), (105, 30, -1.00),
             (106, 31, 0.00)]
    rows += [ledger_row(i, dt.date(2024, 3, d), a, "small") for i, d, a in small]
    # A reconciled row whose amount alone would explain the gap: never a candidate.
    rows.append(ledger_row(107, dt.date(2024, 3, 30), -4.15, "small", reconciled=True))
    # The big account's gap is the sum of two of its rows, so a size-2 search has matches.
    targets = {"big": rows[2][6] + rows[9][6], "small": money(-4.15)}
    checkpoints, balances = [], []
    for account, target in targets.items():
        open_total = sum(r[6] for r in rows if r[4] == account and not r[7])
        checkpoints.append((account, money(100), dt.date(2024, 3, 1)))
        # target = -discrepancy = open_total - (balance - checkpoint)
        balances.append((BALANCE_DATE, account, money(100) + open_total - money(target)))
    overrides = [("big", "full", None), ("big", "full", 2), ("big", "full", 5), ("big", "full", 7),
                 ("big", "recent", None),
                 ("small", "full", None), ("small", "boundary", 2), ("small", "unknown", None)]
    return rows, checkpoints, balances, overrides, targets


def brute_force(rows, account, target, max_size, since=None, near=None):
    cands = [r for r in rows if r[4] == account and not r[7]
             and (since is None and near is None
                  or (since is not None and r[1] >= since)
                  or (near is not None and abs((r[1] - near).days) <= 3))]
    want = round(target * 100)
    found = set()
    for size in range(1, (max_size or len(cands)) + 1):
        for combo in itertools.combinations(cands, size):
            if sum(round(c[6] * 100) for c in combo) == want:
                found.add((size, tuple(sorted(c[0] for c in combo))))
    return found


def test_override_search_lists_every_feasible_request(spark, scratch):
    rows, checkpoints, balances, overrides, targets = override_case()
    folder = write_tables(spark, scratch, rows, checkpoints, balances, overrides)
    got = {}
    for r in search_jobs.override_search(spark, folder).collect():
        got.setdefault((r.account, r.stage, r.max_size), set()).add((r.size, tuple(r.ids)))
    recent_since = BALANCE_DATE - dt.timedelta(days=5)
    expected = {
        ("big", "full", 2): brute_force(rows, "big", targets["big"], 2),
        ("big", "full", 5): brute_force(rows, "big", targets["big"], 5),
        ("big", "recent", None): brute_force(rows, "big", targets["big"], None, since=recent_since),
        ("small", "full", None): brute_force(rows, "small", targets["small"], None),
        ("small", "boundary", 2): brute_force(rows, "small", targets["small"], 2, since=recent_since,
                                              near=dt.date(2024, 3, 1)),
    }
    expected = {k: v for k, v in expected.items() if v}
    assert expected[("big", "full", 2)] and expected[("small", "full", None)]
    assert got == expected


def test_override_refusals_name_the_unlistable_requests(spark, scratch):
    rows, checkpoints, balances, overrides, _ = override_case()
    folder = write_tables(spark, scratch, rows, checkpoints, balances, overrides)
    got = {(r.account, r.stage, r.max_size, r.n) for r in search_jobs.override_refusals(spark, folder).collect()}
    assert got == {("big", "full", None, 45), ("big", "full", 7, 45)}


def test_still_unseeded_lists_first_days_of_accounts_without_an_opening(spark, scratch):
    d = dt.date
    rows = [
        ledger_row(1, d(2024, 3, 5), -1, "has checkpoint"),
        ledger_row(2, d(2024, 3, 5), -2, "reported opening"),
        ledger_row(3, d(2024, 3, 6), -3, "typed opening"),
        ledger_row(4, d(2024, 3, 7), -4, "unreadable opening"),
        ledger_row(5, d(2024, 3, 7), -5, "unreadable opening"),
        ledger_row(6, d(2024, 3, 9), -6, "unreadable opening"),
        ledger_row(7, d(2024, 3, 8), -7, "no opening", reconciled=True),
        ledger_row(8, d(2024, 3, 10), -8, "no opening"),
    ]
    checkpoints = [("has checkpoint", money(10), d(2024, 3, 1))]
    balances = [(d(2024, 3, 4), "reported opening", money(50)),
                (d(2024, 3, 7), "typed opening", money(60)),
                (d(2024, 3, 31), "no opening", money(70))]
    # Openings as a reviewer might type them (made up for the test).
    manual = [("typed opening", None, "$1,234.56"), ("unreadable opening", None, "about forty")]
    folder = write_tables(spark, scratch, rows, checkpoints, balances, manual=manual)
    got = sorted((r.id, r.account, r.transaction_date) for r in ledger_jobs.still_unseeded(spark, folder).collect())
    assert got == [(4, "unreadable opening", d(2024, 3, 7)), (5, "unreadable opening", d(2024, 3, 7)),
                   (7, "no opening", d(2024, 3, 8))]
