"""Imports that replace pending charges, roll-backs, openings, renames and movements, on rows made up here."""

import datetime as dt
import random

from tests.helpers import money
from tests.test_added_jobs import ledger_row
from tillwright.functions import parsing
from tillwright.operators import balances, ingest, positions, replacing
from tillwright.schemas import BALANCES, CHECKPOINTS, LEDGER

EXPORT = "line_no long, transaction_date date, merchant string, category string, account string, " \
         "original_statement string, amount decimal(18,2)"


def day(n, month=3):
    return dt.date(2024, month, n)


def pairs_by_hand(stale, new):
    """Every possible pair in order, passing over rows already taken."""
    possible = sorted(((n[1] - s[1]).days, abs(n[6] - s[6]), s[0], n[0]) for s in stale for n in new
                      if s[4] == n[4] and (s[5] or "") == n[5] and 0 <= (n[1] - s[1]).days <= 5 and (n[5] or s[6] == n[6]))
    taken, out = set(), []
    for _, _, row, line in possible:
        if ("s", row) not in taken and ("n", line) not in taken:
            taken |= {("s", row), ("n", line)}
            out.append((row, line))
    return sorted(out)


def test_pending_charges_become_what_they_posted_as(spark):
    rng = random.Random(9)
    statements = ["coffee", "fuel", "", None]
    ledger, lines = [], []
    for i in range(1, 160):
        row = list(ledger_row(i, day(rng.randint(1, 12)), rng.randint(1, 6), rng.choice("ab"), reconciled=i % 3 == 0))
        row[5] = rng.choice(statements)
        ledger.append(tuple(row))
    for i in range(160):
        lines.append((i, day(rng.randint(1, 16)), "posted", "c", rng.choice("ab"), rng.choice(["coffee", "fuel", ""]),
                      money(rng.randint(1, 6) + rng.choice([0, 0.5]))))
    stored = {(r[1], r[5] or "", r[6], r[4]) for r in ledger}
    listed = {(r[1], r[5], r[6], r[4]) for r in lines}
    stale = [r for r in ledger if (r[1], r[5] or "", r[6], r[4]) not in listed]
    new = [r for r in lines if (r[1], r[5], r[6], r[4]) not in stored]
    want = pairs_by_hand(stale, new)
    old, export = spark.createDataFrame(ledger, LEDGER), spark.createDataFrame(lines, EXPORT)
    replaced = replacing.replaced_charges(old, export).checkpoint()
    assert sorted((r.id, r.line_no) for r in replaced.collect()) == want and len(want) > 20
    after = replacing.import_replacing(old, export, replaced).checkpoint()
    got, by_line, partner = {r.id: r for r in after.collect()}, {r[0]: r for r in lines}, dict(want)
    assert len(got) == len(ledger) + len(new) - len(want)
    for r in ledger:
        changed = by_line[partner[r[0]]] if r[0] in partner else None
        assert tuple(got[r[0]]) == (r if changed is None else (r[0], changed[1], *r[2:6], changed[6], *r[7:]))
    assert replacing.replaced_charges(after, export).isEmpty() and ingest.new_transactions(export, after).isEmpty()


def test_openings_from_the_nearest_balance(spark):
    ledger = spark.createDataFrame([ledger_row(i, day(10), 5, a) for i, a in enumerate(["before", "after", "reported", "none", "kept"])]
                                   + [ledger_row(9, day(12), 2, "after"), ledger_row(10, day(20), 2, "after")], LEDGER)
    checkpoints = spark.createDataFrame([("kept", money(1), day(1))], CHECKPOINTS)
    reported = spark.createDataFrame(
        [(day(1), "before", money(1)), (day(7), "before", money(3)), (day(7), "before", money(4)), (day(10), "before", money(9)),
         (day(9), "reported", money(1)), (day(8), "reported", money(1)), (day(12), "after", money(50)), (day(13), "after", money(60)),
         (day(11), "after", None)], BALANCES)
    got = {r.account: tuple(r)[1:] for r in balances.derived_openings(ledger, checkpoints, reported).collect()}
    assert got == {"before": (day(9), day(7), money(4), money(4)), "after": (day(9), day(12), money(50), money(43))}


def test_movements_the_ledger_lacks(spark):
    ledger = spark.createDataFrame([ledger_row(1, day(2), 5, "a"), ledger_row(2, day(4), 5, "a", True), ledger_row(3, day(4), 5, "a"),
                                    ledger_row(4, day(1), 99, "a"), ledger_row(5, day(4), 1, "no checkpoint")], LEDGER)
    checkpoints = spark.createDataFrame([("a", money(10), day(1)), ("no rows", money(1), day(1))], CHECKPOINTS)
    reported = spark.createDataFrame([(day(2), "a", money(15)), (day(5), "a", money(20)), (day(6), "a", money(27)),
                                      (day(1), "a", money(0)), (day(9), "no rows", money(5))], BALANCES)
    got = sorted(tuple(r) for r in balances.unexplained_movements(ledger, checkpoints, reported).collect())
    assert got == [("a", day(2), day(5), money(5), money(10), money(-5), 2), ("a", day(5), day(6), money(7), money(0), money(7), 0)]


def test_accounts_listed_under_another_name(spark):
    ledger = [list(ledger_row(i, day(2), 5, a)) for i, a in enumerate(["old", "old", "old", "part", "part"])]
    for row, statement in zip(ledger, ["x", "x", "", "y", "z"]):
        row[5] = statement
    lines = [(1, day(2), "m", "c", "New", "x", money(5)), (2, day(2), "m", "c", "New", "x", money(5)),
             (3, day(2), "m", "c", "New", "", money(5)), (4, day(2), "m", "c", "vault", "y", money(5)), (5, day(2), "m", "c", "part", "z", money(5))]
    got = ingest.renamed_accounts(spark.createDataFrame([tuple(r) for r in ledger], LEDGER), spark.createDataFrame(lines, EXPORT))
    assert sorted(tuple(r) for r in got.collect()) == [("old", "New", 2, money(10), 3, False), ("part", "vault", 1, money(5), 2, True)]


def test_texts_that_end_in_a_line_feed_are_set_aside(spark):
    rows = spark.createDataFrame([("a", "2023-05-02", "12.50"), ("a", "2023-05-02\n", "12.50"), ("a", "2023-05-02", "12.50\n"),
                                  ("a", "5/2/2023 10:00", "-3"), ("a", "5/2/2023 10:00\n", "-3")], "account string, d string, m string")
    got = rows.select(parsing.invalid_reason(rows["account"], rows["d"], rows["m"])).collect()
    assert [r[0] for r in got] == [None, "date", "amount", None, "date"]
