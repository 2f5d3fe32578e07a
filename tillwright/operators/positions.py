"""Per-account positions of the ledger: open items, totals and discrepancies.

The discrepancy of an account is its reported balance change since the last
checkpoint minus its open ledger rows; only exactly 0.00 is balanced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.ranking import running_sum_within
from tillwright.operators.balances import latest_balance
from tillwright.operators.ingest import IMPORT_KEY, keyed_ledger
from tillwright.schemas import MONEY

POSITION_COLUMNS = ["account", "initial_balance", "initial_date", "online_balance", "balance_date",
                    "open_count", "open_total", "discrepancy"]
CANDIDATE_COLUMNS = ["account", "id", "transaction_date", "amount"]


def ledger_accounts(ledger: DataFrame) -> DataFrame:
    """Distinct ledger accounts with their row counts."""
    return ledger.groupBy("account").agg(F.count(F.lit(1)).alias("row_count"))


def open_items(ledger: DataFrame) -> DataFrame:
    """Every open row, whatever its date."""
    return ledger.where(~F.col("reconciled"))


def open_totals(ledger: DataFrame) -> DataFrame:
    """Per account, the count and exact sum of open rows (0 when none)."""
    is_open = ~F.col("reconciled")
    return ledger.groupBy("account").agg(
        F.count_if(is_open).alias("open_count"),
        F.coalesce(F.sum(F.when(is_open, F.col("amount"))), F.lit(0)).cast(MONEY).alias("open_total"))


def account_discrepancies(ledger: DataFrame, checkpoints: DataFrame, balances: DataFrame) -> DataFrame:
    """One row per ledger account with checkpoint, latest balance, open total and discrepancy."""
    totals = open_totals(ledger)
    cp = checkpoints.select("account", F.col("last_reconciled_balance").alias("initial_balance"),
                            F.col("last_reconciled_date").alias("initial_date"))
    joined = totals.join(cp, "account", "left").join(latest_balance(balances), "account", "left")
    discrepancy = (F.col("online_balance") - F.col("initial_balance") - F.col("open_total")).cast(MONEY)
    return joined.select("account", "initial_balance", "initial_date", "online_balance", "balance_date",
                         "open_count", "open_total", discrepancy.alias("discrepancy"))


def searched_accounts(positions: DataFrame) -> DataFrame:
    """Accounts with a known, non-zero discrepancy, with target = -discrepancy."""
    return positions.where(F.col("discrepancy").isNotNull() & (F.col("discrepancy") != 0)) \
        .withColumn("target", (-F.col("discrepancy")).cast(MONEY))


def running_balance(ledger: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Open rows of checkpointed accounts with checkpoint plus open amounts accumulated by id."""
    rows = open_items(ledger).join(
        checkpoints.select("account", "last_reconciled_balance"), "account")
    summed = running_sum_within(rows, ["account"], ["id"], "amount", out="_cum")
    return summed.select("account", "id", "transaction_date", "amount",
                         (F.col("last_reconciled_balance") + F.col("_cum")).cast(MONEY).alias("running_balance"))


def open_item_aging(ledger: DataFrame, balances: DataFrame) -> DataFrame:
    """Open rows per account and age bucket, age measured to the latest balance date."""
    latest = latest_balance(balances).select("account", "balance_date")
    rows = open_items(ledger).join(latest, "account")
    age = F.datediff("balance_date", "transaction_date")
    bucket = (F.when(age < 0, "future").when(age <= 5, "0-5").when(age <= 30, "6-30")
              .when(age <= 90, "31-90").otherwise("91+"))
    return rows.groupBy("account", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("open_count"), F.sum("amount").cast(MONEY).alias("open_total"))


def ledger_integrity(ledger: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Rows whose settlement fields contradict each other or the checkpoint; first problem only."""
    cp = checkpoints.select("account", F.col("last_reconciled_date").alias("_cp_date"),
                            F.lit(True).alias("_has_cp"))
    rows = ledger.join(cp, "account", "left")
    problem = (F.when(F.col("reconciled") & F.col("reconcile_date").isNull(), "reconciled_without_date")
               .when(~F.col("reconciled") & F.col("reconcile_date").isNotNull(), "open_with_date")
               .when(F.col("reconcile_date") < F.col("transaction_date"), "settled_before_posted")
               .when(F.col("reconcile_date") > F.col("_cp_date"), "settled_after_checkpoint")
               .when(F.col("reconciled") & F.col("_has_cp").isNull(), "reconciled_without_checkpoint")
               .when(F.col("original_statement").isNull(), "null_statement"))
    return rows.select("id", "account", problem.alias("problem")).where(F.col("problem").isNotNull())


def require_integrity(ledger: DataFrame, checkpoints: DataFrame) -> None:
    """Raise an error when the stored tables break an integrity rule; a null statement is tolerated."""
    broken = ledger_integrity(ledger, checkpoints).where(F.col("problem") != "null_statement") \
        .groupBy("problem").count().collect()  # one row per rule
    if broken:
        raise ValueError("broken ledger rows: " + ", ".join(sorted(f"{r['problem']} ({r['count']})" for r in broken)))


def duplicate_charge_groups(ledger: DataFrame) -> DataFrame:
    """Stored rows sharing an import key, with their ids ascending."""
    key = ["account", "transaction_date", "original_statement", "amount"]
    groups = keyed_ledger(ledger).groupBy(*key).agg(F.count(F.lit(1)).alias("row_count"),
                                                   F.array_sort(F.collect_list("id")).alias("ids"))
    return groups.where(F.col("row_count") >= 2)
