"""Daily balances: latest figures, sub-account roll-ups, openings and checks.

Balances are small next to the ledger (one row per account and day), but
every operator is still a keyed aggregation or join so it scales with the
number of accounts.
"""

from __future__ import annotations

import datetime as dt
from typing import Optional

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions import parsing
from tillwright.functions.matching import contains_pairs
from tillwright.schemas import MONEY, CHECKPOINT_COLUMNS


def latest_balance(balances: DataFrame) -> DataFrame:
    """Per account, the greatest date with a non-null balance and the largest balance on it."""
    top = balances.where(F.col("balance").isNotNull()) \
        .groupBy("account").agg(F.max(F.struct("balance_date", "balance")).alias("_top"))
    return top.select("account", F.col("_top.balance_date").alias("balance_date"),
                      F.col("_top.balance").alias("online_balance"))


def _rule_parents(accounts: DataFrame, rules: DataFrame) -> DataFrame:
    """Per distinct rule, the smallest account containing its parent pattern."""
    return contains_pairs(accounts, "account", rules, "parent_pattern") \
        .groupBy("child_pattern", "parent_pattern").agg(F.min("account").alias("parent"))


def _rule_children(accounts: DataFrame, rules: DataFrame) -> DataFrame:
    return contains_pairs(accounts, "account", rules, "child_pattern") \
        .select(F.col("account").alias("child"), "child_pattern", "parent_pattern")


def subaccount_totals(balances: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule and date, the total of the child accounts' non-null balances."""
    distinct_rules = rules.select("child_pattern", "parent_pattern").distinct()
    accounts = balances.select("account").distinct()
    children = _rule_children(accounts, distinct_rules)
    rows = balances.join(children, balances["account"] == children["child"])
    return rows.groupBy("child_pattern", "parent_pattern", "balance_date").agg(
        F.coalesce(F.sum("balance"), F.lit(0)).cast(MONEY).alias("child_total"))


def rollup_balances(balances: DataFrame, rules: DataFrame) -> DataFrame:
    """Raise each parent row by its sub-accounts' total that day; other rows are unchanged.

    A parent is the smallest account containing a rule's parent pattern, case
    ignored.  A child counts once per parent even when several rules link them.
    """
    distinct_rules = rules.select("child_pattern", "parent_pattern").distinct()
    accounts = balances.select("account").distinct()
    links = _rule_children(accounts, distinct_rules) \
        .join(_rule_parents(accounts, distinct_rules), ["child_pattern", "parent_pattern"]) \
        .select("parent", "child").distinct()
    child_rows = balances.join(links, balances["account"] == links["child"])
    totals = child_rows.groupBy(F.col("parent").alias("account"), "balance_date") \
        .agg(F.coalesce(F.sum("balance"), F.lit(0)).alias("_child_total"), F.lit(True).alias("_is_parent"))
    joined = balances.join(totals, ["account", "balance_date"], "left")
    raised = F.when(F.col("_is_parent"), F.col("balance") + F.col("_child_total")).otherwise(F.col("balance"))
    return joined.select("balance_date", "account", raised.cast(MONEY).alias("balance"))


def unseeded_accounts(ledger: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Ledger accounts without a checkpoint, with their earliest transaction date."""
    first = ledger.groupBy("account").agg(F.min("transaction_date").alias("earliest_date"))
    return first.join(checkpoints.select("account"), "account", "left_anti")


def balance_on(balances: DataFrame) -> DataFrame:
    """Per account and date, the largest non-null balance."""
    return balances.where(F.col("balance").isNotNull()) \
        .groupBy("account", "balance_date").agg(F.max("balance").alias("balance"))


def opening_balances(unseeded: DataFrame, balances: DataFrame) -> DataFrame:
    """The balance dated exactly the day before each unseeded account's first transaction."""
    want = unseeded.withColumn("opening_date", F.date_sub("earliest_date", 1))
    day = balance_on(balances).withColumnRenamed("balance_date", "opening_date") \
        .withColumnRenamed("balance", "opening_balance")
    return want.join(day, ["account", "opening_date"], "left") \
        .select("account", "earliest_date", "opening_date", "opening_balance")


def opening_review(ledger: DataFrame, openings: DataFrame) -> DataFrame:
    """First-day transactions of accounts with neither checkpoint nor reported opening."""
    missing = openings.where(F.col("opening_balance").isNull()) \
        .select("account", F.col("earliest_date").alias("transaction_date"))
    return ledger.join(missing, ["account", "transaction_date"], "left_semi") \
        .select("id", "account", "transaction_date", "merchant", "amount")


def manual_opening_values(manual_openings: DataFrame) -> DataFrame:
    """Reviewer-typed openings with their parsed value (null when unreadable)."""
    return manual_openings.select("account", "balance_date", "balance_text",
                                  parsing.typed_money(F.col("balance_text")).alias("value"))


def seed_checkpoints(checkpoints: DataFrame, ledger: DataFrame, balances: DataFrame,
                     manual_openings: Optional[DataFrame] = None) -> DataFrame:
    """Existing checkpoints plus one per unseeded ledger account that has an opening.

    The opening is the reported balance on the day before the first
    transaction; failing that, the largest readable manual value (ties to the
    latest date), dated as supplied or else the day before the first transaction.
    """
    unseeded = unseeded_accounts(ledger, checkpoints)
    reported = opening_balances(unseeded, balances)
    seeded = reported.select("account", "earliest_date", "opening_date", "opening_balance")
    if manual_openings is not None:
        manual = manual_opening_values(manual_openings).where(F.col("value").isNotNull()) \
            .groupBy("account").agg(F.max(F.struct("value", "balance_date")).alias("_m"))
        seeded = seeded.join(manual, "account", "left")
        use_manual = F.col("opening_balance").isNull() & F.col("_m").isNotNull()
        seeded = seeded.select(
            "account",
            F.when(use_manual, F.col("_m.value")).otherwise(F.col("opening_balance")).alias("opening_balance"),
            F.when(use_manual, F.coalesce(F.col("_m.balance_date"), F.col("opening_date")))
             .otherwise(F.col("opening_date")).alias("opening_date"))
    new_rows = seeded.where(F.col("opening_balance").isNotNull()).select(
        "account", F.col("opening_balance").cast(MONEY).alias("last_reconciled_balance"),
        F.col("opening_date").alias("last_reconciled_date"))
    return checkpoints.select(*CHECKPOINT_COLUMNS).unionByName(new_rows)


def balance_conflicts(balances: DataFrame) -> DataFrame:
    """Account days reported with two or more distinct non-null balances."""
    return balances.groupBy("account", "balance_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("balance").alias("distinct_values"),
        F.min("balance").alias("min_balance"),
        F.max("balance").alias("max_balance")).where(F.col("distinct_values") >= 2)


def balance_gaps(balances: DataFrame) -> DataFrame:
    """Calendar days missing between each account's first and last reported day."""
    present = balances.where(F.col("balance").isNotNull()).select("account", "balance_date").distinct()
    span = present.groupBy("account").agg(F.min("balance_date").alias("_lo"), F.max("balance_date").alias("_hi"))
    inner = span.where(F.datediff("_hi", "_lo") >= 2)
    days = inner.select("account", F.explode(F.sequence(F.date_add("_lo", 1), F.date_sub("_hi", 1))).alias("missing_date"))
    return days.join(present.withColumnRenamed("balance_date", "missing_date"),
                     ["account", "missing_date"], "left_anti")


def balance_only_accounts(balances: DataFrame, ledger: DataFrame) -> DataFrame:
    """Accounts with balance rows but no ledger rows."""
    per_account = balances.groupBy("account").agg(F.count(F.lit(1)).alias("row_count"),
                                                   F.max("balance_date").alias("last_date"))
    return per_account.join(ledger.select("account").distinct(), "account", "left_anti")


def stale_checkpoints(ledger: DataFrame, checkpoints: DataFrame, balances: DataFrame) -> DataFrame:
    """Accounts whose latest balance is older than their checkpoint."""
    accounts = ledger.select("account").distinct()
    latest = latest_balance(balances)
    joined = accounts.join(checkpoints, "account").join(latest, "account")
    return joined.where(F.col("balance_date") < F.col("last_reconciled_date")) \
        .select("account", "last_reconciled_date", "balance_date")


def first_divergence_date(ledger: DataFrame, checkpoints: DataFrame, balances: DataFrame) -> DataFrame:
    """The first day after the checkpoint where the balance is not checkpoint plus movements.

    Ledger movements are first summed per account and day, so the running sum
    runs over at most one row per calendar day of an account.
    """
    cp = checkpoints.select("account", F.col("last_reconciled_balance").alias("_b"),
                            F.col("last_reconciled_date").alias("_c"))
    daily = ledger.join(cp, "account").where(F.col("transaction_date") > F.col("_c")) \
        .groupBy("account", F.col("transaction_date").alias("day")).agg(F.sum("amount").alias("_moved"))
    days = balance_on(balances).join(cp, "account").where(F.col("balance_date") > F.col("_c")) \
        .select("account", F.col("balance_date").alias("day"), "balance", "_b")
    events = days.join(daily, ["account", "day"], "full_outer")
    upto = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = events.withColumn("_cum", F.sum(F.coalesce("_moved", F.lit(0))).over(upto))
    checked = running.where(F.col("balance").isNotNull()) \
        .withColumn("expected", (F.col("_b") + F.col("_cum")).cast(MONEY)) \
        .where(F.col("balance") != F.col("expected"))
    first = checked.groupBy("account").agg(F.min(F.struct("day", "balance", "expected")).alias("_f"))
    return first.select("account", F.col("_f.day").alias("divergence_date"),
                        F.col("_f.balance").alias("balance"), F.col("_f.expected").alias("expected"))


def checkpoint_history(saved: DataFrame) -> DataFrame:
    """Each account's checkpoint in every saved state, and how far it moved since the state before.

    States that lack an account are skipped.  An account has one row per saved state, so its window stays small.
    """
    order = Window.partitionBy("account").orderBy("saved_at", "state_name")
    balance, date = F.col("last_reconciled_balance"), F.col("last_reconciled_date")
    return saved.select("account", "state_name", "saved_at", "last_reconciled_balance", "last_reconciled_date",
                        (balance - F.lag(balance).over(order)).cast(MONEY).alias("balance_change"),
                        F.date_diff(date, F.lag(date).over(order)).alias("days_moved"))


def first_days_without_opening(ledger: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """First-day transactions of ledger accounts that have no checkpoint."""
    first = unseeded_accounts(ledger, checkpoints) \
        .select("account", F.col("earliest_date").alias("transaction_date"))
    return ledger.join(first, ["account", "transaction_date"], "left_semi") \
        .select("id", "account", "transaction_date", "merchant", "amount")


def derived_openings(ledger: DataFrame, checkpoints: DataFrame, balances: DataFrame) -> DataFrame:
    """Openings that nobody reported, worked out from the nearest reported balance and the ledger.

    For accounts with neither a checkpoint nor a balance on the day before their first transaction.  The last
    balance before that day is taken as it is.  Failing that, the first one after it is, less all
    amounts up to its date.  Accounts without any balance have no row.
    """
    want = unseeded_accounts(ledger, checkpoints).select("account", F.date_sub("earliest_date", 1).alias("opening_date"))
    day, gap = F.struct("balance_date", "balance"), F.date_diff("balance_date", "opening_date")
    nearest = balance_on(balances).join(want, "account").groupBy("account", "opening_date").agg(
        F.count_if(gap == 0).alias("reported"), F.max(F.when(gap < 0, day)).alias("before"), F.min(F.when(gap > 0, day)).alias("after")) \
        .where("reported = 0").select("account", "opening_date", F.coalesce("before", "after").alias("day")) \
        .select("account", "opening_date", "day.*")
    moved = ledger.join(nearest.select("account", "balance_date"), "account").where("transaction_date <= balance_date") \
        .groupBy("account").agg(F.sum("amount").alias("moved"))
    opening = F.col("balance") - F.coalesce("moved", F.lit(0))
    return nearest.join(moved, "account", "left").select("account", "opening_date", "balance_date", "balance",
                                                         opening.cast(MONEY).alias("opening_balance"))


def unexplained_movements(ledger: DataFrame, checkpoints: DataFrame, balances: DataFrame) -> DataFrame:
    """Stretches between an account's known balances in which the ledger moved by another amount.

    Known days are the checkpoint and every later day with a balance.  ``suspects`` counts the stretch's
    transactions that alone make up the difference.  Each day of a stretch is a row of a small calendar, so
    transactions meet their stretch in an equal join, and equal amounts are counted before it.
    """
    start = checkpoints.select("account", F.col("last_reconciled_date").alias("start"))
    later = balance_on(balances).join(start, "account").where("balance_date > start").drop("start")
    first = checkpoints.join(ledger.select("account").distinct(), "account", "left_semi") \
        .select("account", F.col("last_reconciled_date").alias("balance_date"), F.col("last_reconciled_balance").alias("balance"))
    known = later.join(first.select("account"), "account", "left_semi").select(*first.columns).unionByName(first)
    order = Window.partitionBy("account").orderBy("balance_date")  # an account has one row per day at most
    stretches = known.select("account", F.lag("balance_date").over(order).alias("from_date"), F.col("balance_date").alias("to_date"),
                             (F.col("balance") - F.lag("balance").over(order)).alias("balance_change")).where("from_date IS NOT NULL")
    calendar = stretches.select("account", "to_date", F.explode(F.sequence(F.date_add("from_date", 1), "to_date"))
                                .alias("transaction_date"))
    amounts = ledger.groupBy("account", "transaction_date", "amount").agg(F.count(F.lit(1)).alias("rows")) \
        .join(calendar, ["account", "transaction_date"]).groupBy("account", "to_date", "amount").agg(F.sum("rows").alias("rows"))
    moved = amounts.groupBy("account", "to_date").agg(F.sum(F.col("amount") * F.col("rows")).alias("moved"))
    ledger_change = F.coalesce("moved", F.lit(0)).cast(MONEY)
    off = stretches.join(moved, ["account", "to_date"], "left").withColumn("ledger_change", ledger_change) \
        .withColumn("unexplained", (F.col("balance_change") - F.col("ledger_change")).cast(MONEY)).where("unexplained != 0")
    alone = amounts.select("account", "to_date", (-F.col("amount")).cast(MONEY).alias("unexplained"), F.col("rows").alias("suspects"))
    return off.join(alone, ["account", "to_date", "unexplained"], "left").select(
        "account", "from_date", "to_date", F.col("balance_change").cast(MONEY).alias("balance_change"), "ledger_change",
        "unexplained", F.coalesce("suspects", F.lit(0)).cast("long").alias("suspects"))
