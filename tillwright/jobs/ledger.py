"""Jobs over the stored ledger, checkpoints and balances (no export involved)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.lineage import cut
from tillwright.jobs._common import CUTOFF, tables
from tillwright.operators import balances as bal
from tillwright.operators import ingest, positions, settle
from tillwright.schemas import LEDGER_COLUMNS
from tillwright.session import new_work_path
from tillwright.sources.state import StateStore
from tillwright.sources.tables import table_path


def ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ledger accounts to reconcile, with their row counts."""
    return positions.ledger_accounts(tables(spark, data_dir).ledger_rows)


def open_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """All open ledger rows: the candidate set of a full search."""
    return positions.open_items(tables(spark, data_dir).ledger_rows) \
        .select("account", "id", "transaction_date", "amount")


def open_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the count and exact sum of open rows."""
    return positions.open_totals(tables(spark, data_dir).ledger_rows)


def account_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which accounts do not add up, and by how much."""
    t = tables(spark, data_dir)
    return positions.account_discrepancies(t.ledger_rows, t.checkpoint_rows, t.balance_rows)


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open rows with the balance after each, accumulated in id order."""
    t = tables(spark, data_dir)
    return positions.running_balance(t.ledger_rows, t.checkpoint_rows)


def open_item_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open rows per account and age bucket."""
    t = tables(spark, data_dir)
    return positions.open_item_aging(t.ledger_rows, t.balance_rows)


def ledger_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows whose settlement fields contradict each other or the checkpoint."""
    t = tables(spark, data_dir)
    return positions.ledger_integrity(t.ledger_rows, t.checkpoint_rows)


def duplicate_charge_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows that share an import key."""
    return positions.duplicate_charge_groups(tables(spark, data_dir).ledger_rows)


def expired_open_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open rows dated before the cutoff."""
    rows = ingest.expired_open_items(tables(spark, data_dir).ledger_rows, CUTOFF)
    return rows.select("id", "transaction_date", "merchant", "amount", "account")


def purge_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete open rows dated before the cutoff and write the ledger as a new version."""
    t = tables(spark, data_dir)
    purged = ingest.purge_expired(t.ledger_rows, CUTOFF).select(*LEDGER_COLUMNS)
    store = StateStore(spark, new_work_path(spark, "purge_expired"))
    store.save(purged, t.checkpoint_rows, note="purge expired open rows")
    return store.load()[0]


def unseeded_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger accounts without a checkpoint, with their first transaction date."""
    t = tables(spark, data_dir)
    return bal.unseeded_accounts(t.ledger_rows, t.checkpoint_rows)


def opening_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported balance on the day before an unseeded account's first transaction."""
    t = tables(spark, data_dir)
    return bal.opening_balances(bal.unseeded_accounts(t.ledger_rows, t.checkpoint_rows), t.balance_rows)


def opening_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-day transactions of accounts that lack any opening balance."""
    t = tables(spark, data_dir)
    openings = bal.opening_balances(bal.unseeded_accounts(t.ledger_rows, t.checkpoint_rows), t.balance_rows)
    return bal.opening_review(t.ledger_rows, openings)


def stale_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose latest balance is older than their checkpoint."""
    t = tables(spark, data_dir)
    return bal.stale_checkpoints(t.ledger_rows, t.checkpoint_rows, t.balance_rows)


def first_divergence_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """First day after the checkpoint where balance and ledger movements disagree."""
    t = tables(spark, data_dir)
    return bal.first_divergence_date(t.ledger_rows, t.checkpoint_rows, t.balance_rows)


def balance_only_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts reporting balances without ledger rows."""
    t = tables(spark, data_dir)
    return bal.balance_only_accounts(t.balance_rows, t.ledger_rows)


def latest_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's most recent reported balance."""
    return bal.latest_balance(tables(spark, data_dir).balance_rows)


def balance_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account days reported with several distinct balances."""
    return bal.balance_conflicts(tables(spark, data_dir).balance_rows)


def balance_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days missing inside each account's balance series."""
    return bal.balance_gaps(tables(spark, data_dir).balance_rows)


def subaccount_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sub-account rule and date, the children's total balance."""
    t = tables(spark, data_dir)
    return bal.subaccount_totals(t.balance_rows, t.rollup_rules)


def rollup_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances with parent rows raised by their sub-accounts."""
    t = tables(spark, data_dir)
    return bal.rollup_balances(t.balance_rows, t.rollup_rules)


def manual_opening_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer-typed openings parsed into amounts."""
    return bal.manual_opening_values(tables(spark, data_dir).manual_openings)


def seed_checkpoints_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed checkpoints for new accounts and write the checkpoint table as a new version.

    The first-day transactions of accounts that still lack an opening are written beside it.
    """
    t = tables(spark, data_dir)
    rolled = bal.rollup_balances(t.balance_rows, t.rollup_rules)
    seeded = bal.seed_checkpoints(t.checkpoint_rows, t.ledger_rows, rolled, t.manual_openings)
    work = new_work_path(spark, "seed_checkpoints")
    store = StateStore(spark, f"{work}/state")
    store.save(t.ledger_rows, seeded, note="seed checkpoints")
    written = store.load()[1]
    bal.first_days_without_opening(t.ledger_rows, written).write.parquet(f"{work}/still_unseeded")
    return written


def still_unseeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-day transactions of accounts that seeding could not give an opening."""
    t = tables(spark, data_dir)
    rolled = bal.rollup_balances(t.balance_rows, t.rollup_rules)
    seeded = bal.seed_checkpoints(t.checkpoint_rows, t.ledger_rows, rolled, t.manual_openings)
    return bal.first_days_without_opening(t.ledger_rows, seeded)


def checkpoint_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's checkpoint in every saved state, and how far each run moved it."""
    return bal.checkpoint_history(spark.read.parquet(table_path(data_dir, "saved_checkpoints")))


def derived_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening balances worked out from the nearest reported balance and the ledger."""
    t = tables(spark, data_dir)
    return bal.derived_openings(t.ledger_rows, t.checkpoint_rows, bal.rollup_balances(t.balance_rows, t.rollup_rules))


def unexplained_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches between reported balances in which balance and ledger moved by different amounts."""
    t = tables(spark, data_dir)
    return bal.unexplained_movements(t.ledger_rows, t.checkpoint_rows, bal.rollup_balances(t.balance_rows, t.rollup_rules))


def roll_back_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that don't add up to their newest sound checkpoint, and write that as a new state."""
    t = tables(spark, data_dir)
    pos = positions.account_discrepancies(t.ledger_rows, t.checkpoint_rows, t.balance_rows)
    chosen = cut(settle.sound_checkpoints(t.ledger_rows, pos, t.saved_checkpoints))
    StateStore(spark, new_work_path(spark, "roll_back_accounts")).save(
        *settle.roll_back(t.ledger_rows, t.checkpoint_rows, chosen), note="roll back accounts")
    return chosen
