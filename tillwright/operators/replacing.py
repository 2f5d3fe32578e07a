"""Vanished pending charges paired with the charges they became.

A charge often posts some days after it was pending, and with another amount,
such as a tip.  Then its stored row is stale and the posted one is new.  Pairs are
taken in a fixed order: fewest days apart, smallest change of amount, stored id,
export line.  Each row has one partner at most.

Rows that are a given number of days apart can only pair within one account,
statement and day.  So each number of days is one join, and its groups are
independent of one another, however the rows are spread.  Nearly all groups have a
single row on one side and so a single pair, which an aggregation finds.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from heapq import heapify, heappop, heapreplace

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.lineage import cut
from tillwright.operators.ingest import append_transactions, keyed_ledger, new_transactions, stale_transactions
from tillwright.schemas import LEDGER_COLUMNS

LONGEST_WAIT = 5  # days from a pending charge to its posting
GROUP = ["account", "original_statement", "pending_date", "needed"]


def closest_pairs(old: list[tuple[int, int]], new: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Pair (cents, id) with (cents, line number), closest amounts first, then by id and line number."""
    lines: dict[int, list[int]] = defaultdict(list)
    for cents, line in sorted(new, reverse=True):
        lines[cents].append(line)  # the smallest line number comes last
    amounts = sorted(lines)

    def best(cents: int, row: int) -> tuple[int, int, int, int]:
        at = bisect_left(amounts, cents)
        near = min((abs(a - cents), lines[a][-1], a) for a in amounts[max(0, at - 1):at + 1])
        return near[0], row, near[1], near[2]

    waiting = [(*best(cents, row), cents) for cents, row in old] if amounts else []
    heapify(waiting)
    pairs = []
    while waiting and amounts:
        _, row, line, amount, cents = waiting[0]
        if not lines[amount] or lines[amount][-1] != line:  # taken since: look again
            heapreplace(waiting, (*best(cents, row), cents))
            continue
        heappop(waiting)
        pairs.append((row, line))
        lines[amount].pop()
        if not lines[amount]:
            del amounts[bisect_left(amounts, amount)]
    return pairs


def _pairs_of_a_day(stale: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
    found = closest_pairs(list(zip(stale["cents"], stale["id"])), list(zip(new["cents"], new["line_no"])))
    return pd.DataFrame(found, columns=["id", "line_no"], dtype="int64")


def replaced_charges(ledger: DataFrame, transactions: DataFrame, longest_wait: int = LONGEST_WAIT) -> DataFrame:
    """Stale stored rows with the new export row that each became; see ``paired_charges``."""
    return paired_charges(stale_transactions(ledger, transactions), new_transactions(transactions, ledger), longest_wait)


def _pairs_apart(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pairs (id, line_no) of rows that agree in ``GROUP``."""
    sizes = cut(old.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("old_rows"))
                .join(new.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("new_rows")), GROUP))
    single = F.least("old_rows", "new_rows") == 1
    apart = F.abs(F.col("cents") - F.col("new_cents"))
    pairs = old.join(sizes.where(single).select(*GROUP), GROUP) \
        .join(new.select(*GROUP, F.col("cents").alias("new_cents"), "line_no"), GROUP) \
        .groupBy(*GROUP).agg(F.min(F.struct(apart.alias("apart"), "id", "line_no")).alias("pair")).select("pair.id", "pair.line_no")
    several = sizes.where(~single).select(*GROUP)
    if several.isEmpty():
        return pairs
    old, new = (side.join(several, GROUP, "left_semi").groupBy(*GROUP) for side in (old, new))
    return pairs.unionByName(old.cogroup(new).applyInPandas(_pairs_of_a_day, "id long, line_no long"))


def paired_charges(stale: DataFrame, new: DataFrame, longest_wait: int = LONGEST_WAIT) -> DataFrame:
    """Vanished stored rows with the new export row that each became: (id, line_no, old and new date and amount).

    Account and statement must be equal, and without a statement the amounts, too.  The new date is up to
    ``longest_wait`` days after the stored one.  One task pairs the vanished and new rows of one account,
    statement and day if both are several.
    """
    needed = F.when(F.col("original_statement") == "", F.col("amount")).otherwise(0)
    cents = (F.col("amount") * 100).cast("long").alias("cents")
    key = ["account", "original_statement"]
    stale = keyed_ledger(stale).select(*key, F.col("transaction_date").alias("old_date"), needed.alias("needed"), "amount", cents, "id")
    new = new.select(*key, F.col("transaction_date").alias("new_date"), needed.alias("needed"), "amount", cents, "line_no")
    # Only rows with a possible partner go on.
    new = cut(new)
    stale = cut(stale.join(cut(new.select(*key).distinct()), key, "left_semi"))
    new = cut(new.join(stale.select(*key).distinct(), key, "left_semi"))
    stale_left, new_left, found = stale, new, None
    for days in range(longest_wait + 1):
        old_side = stale_left.withColumnRenamed("old_date", "pending_date")
        new_side = new_left.withColumn("pending_date", F.date_sub("new_date", days))
        pairs = cut(_pairs_apart(old_side, new_side))
        found = pairs if found is None else found.unionByName(pairs)
        stale_left, new_left = stale_left.join(pairs, "id", "left_anti"), new_left.join(pairs, "line_no", "left_anti")
    return found.join(stale.select("id", "old_date", F.col("amount").alias("old_amount")), "id") \
        .join(new.select("line_no", "new_date", F.col("amount").alias("new_amount")), "line_no") \
        .select("id", "line_no", "old_date", "new_date", "old_amount", "new_amount")


def import_replacing(ledger: DataFrame, transactions: DataFrame, replaced: DataFrame) -> DataFrame:
    """The ledger after an import in which ``replaced`` rows take their new date and amount, and keep all else."""
    return ledger_with(ledger, new_transactions(transactions, ledger), replaced)


def ledger_with(ledger: DataFrame, new: DataFrame, replaced: DataFrame) -> DataFrame:
    """``ledger`` with its ``replaced`` rows changed, and with the other ``new`` rows."""
    moved = ledger.join(replaced.select("id", "new_date", "new_amount"), "id", "left") \
        .withColumn("transaction_date", F.coalesce("new_date", "transaction_date")) \
        .withColumn("amount", F.coalesce("new_amount", "amount")).select(*LEDGER_COLUMNS)
    added = new.join(replaced.select("line_no"), "line_no", "left_anti")
    return append_transactions(moved, added)
