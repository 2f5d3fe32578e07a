"""Jobs that compare the latest transaction export with the stored ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.lineage import cut
from tillwright.jobs._common import CUTOFF, tables
from tillwright.operators import balances as bal
from tillwright.operators import ingest, positions, replacing, settle
from tillwright.plans.importing import import_snapshot as import_plan
from tillwright.schemas import LEDGER_COLUMNS
from tillwright.session import new_work_path
from tillwright.sources.state import StateStore


def _latest(spark: SparkSession, data_dir: str, cutoff=CUTOFF) -> DataFrame:
    return ingest.latest_transactions(tables(spark, data_dir).export_rows, cutoff)


def latest_export_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently modified transaction export file and its row count."""
    exports = tables(spark, data_dir).export_rows
    return ingest.latest_file(exports, name_prefix="transactions", name_suffix=".csv")


def quarantine_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the latest export that cannot be imported, with the reason; written to their own table."""
    rows = ingest.rows_of_latest_file(tables(spark, data_dir).export_rows)
    bad = ingest.quarantine(rows).select("line_no", "reason", "date_text", "account", "amount_text")
    path = new_work_path(spark, "quarantine")
    bad.write.parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def normalize_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest export as typed transactions on or after the cutoff."""
    return _latest(spark, data_dir).select(*ingest.TRANSACTION_COLUMNS)


def remap_subaccounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sub-account export rows renamed to their parent account."""
    t = tables(spark, data_dir)
    rows = ingest.latest_transactions(t.export_rows, CUTOFF)
    return ingest.remap_subaccounts(rows, t.rollup_rules).select("line_no", "account", "mapped_account")


def diff_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched, new and stale rows of the latest export against the ledger."""
    return ingest.diff_snapshot(_latest(spark, data_dir), tables(spark, data_dir).ledger_rows)


def new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows an import would append."""
    rows = ingest.new_transactions(_latest(spark, data_dir), tables(spark, data_dir).ledger_rows)
    return rows.select(*ingest.TRANSACTION_COLUMNS)


def stale_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows the latest export no longer carries."""
    rows = ingest.stale_transactions(tables(spark, data_dir).ledger_rows, _latest(spark, data_dir))
    return rows.select("id", "account", "transaction_date", "merchant", "amount", "reconciled")


def import_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New rows, matched pairs and stale rows of one import."""
    return ingest.import_counts(_latest(spark, data_dir), tables(spark, data_dir).ledger_rows)


def diff_snapshot_multiset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import counts when repeated identical rows are separate occurrences."""
    return ingest.import_counts_multiset(_latest(spark, data_dir), tables(spark, data_dir).ledger_rows)


def merchant_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs whose export merchant differs from the stored one."""
    return ingest.merchant_renames(_latest(spark, data_dir), tables(spark, data_dir).ledger_rows)


def amount_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stale stored rows paired with new export rows that differ only in amount."""
    return ingest.amount_changes(_latest(spark, data_dir), tables(spark, data_dir).ledger_rows)


def delete_stale_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete every stale stored row and write the ledger as a new version."""
    t = tables(spark, data_dir)
    kept = ingest.delete_stale(t.ledger_rows, _latest(spark, data_dir), mode="all")
    store = StateStore(spark, new_work_path(spark, "delete_stale"))
    store.save(kept, t.checkpoint_rows, note="delete all stale rows")
    return store.load()[0]


def export_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys added, removed or repeated differently between the two newest exports."""
    exports = tables(spark, data_dir).export_rows
    files = ingest.export_files(exports)
    newest = files.agg(F.max(F.struct("file_time", "file_name")).alias("f")).select("f.file_name")
    runner_up = files.join(newest, "file_name", "left_anti") \
        .agg(F.max(F.struct("file_time", "file_name")).alias("f")).select("f.file_name")
    # Both file tables hold a single row, so broadcasting them is bounded.
    newer = exports.join(F.broadcast(newest), "file_name", "left_semi")
    older = exports.join(F.broadcast(runner_up), "file_name", "left_semi")
    return ingest.snapshot_changes(ingest.normalize(older), ingest.normalize(newer))


def import_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the latest export into the ledger and write it as a new version.

    Beside the ledger, the run writes what a reviewer needs: the rows set aside with their reasons, the
    counts of new, matched and stale rows, and the stale rows by account and date.
    """
    t = tables(spark, data_dir)
    result = import_plan(t.export_rows, t.ledger_rows, t.rollup_rules, cutoff=CUTOFF)
    work = new_work_path(spark, "import_snapshot")
    result.quarantined.write.parquet(f"{work}/quarantined")
    result.counts.write.parquet(f"{work}/counts")
    result.stale_rows.orderBy("account", "transaction_date", "id").write.parquet(f"{work}/stale")
    store = StateStore(spark, f"{work}/state")
    store.save(result.ledger, t.checkpoint_rows, note="import latest export")
    return store.load()[0]


def _latest_by_parent(t) -> DataFrame:
    """The latest export's transactions under their parent accounts, as an import compares them."""
    return import_plan(t.export_rows, t.ledger_rows, t.rollup_rules, cutoff=CUTOFF).transactions


def settled_period_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, back-dated new transactions and vanished reconciled rows in periods already settled."""
    t = tables(spark, data_dir)
    return ingest.settled_period_changes(_latest_by_parent(t), t.ledger_rows, t.checkpoint_rows, CUTOFF)


def returning_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that reviewers' decisions delete although the latest export still lists them."""
    t = tables(spark, data_dir)
    pos = cut(positions.account_discrepancies(t.ledger_rows, t.checkpoint_rows, t.balance_rows))
    after = cut(settle.apply_decisions(t.ledger_rows, pos, t.decisions))
    return ingest.returning_deletions(t.ledger_rows, after, _latest_by_parent(t))


def post_import_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrepancies after importing the latest export and rolling up sub-account balances."""
    t = tables(spark, data_dir)
    result = import_plan(t.export_rows, t.ledger_rows, t.rollup_rules, cutoff=CUTOFF)
    rolled = bal.rollup_balances(t.balance_rows, t.rollup_rules)
    return positions.account_discrepancies(result.ledger, t.checkpoint_rows, rolled)


def renamed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose stored transactions the latest export lists under another name."""
    return ingest.renamed_accounts(tables(spark, data_dir).ledger_rows, cut(_latest(spark, data_dir)))


def import_replacing_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the latest export; a vanished pending charge becomes the charge it posted as.

    The ledger is written as a new version, and the replaced rows beside it for review.
    """
    t = tables(spark, data_dir)
    imported = import_plan(t.export_rows, t.ledger_rows, t.rollup_rules, cutoff=CUTOFF)
    replaced = cut(replacing.paired_charges(imported.stale_rows, imported.new_rows))
    work = new_work_path(spark, "import_replacing_pending")
    replaced.write.parquet(f"{work}/replaced")
    store = StateStore(spark, f"{work}/state")
    store.save(replacing.ledger_with(t.ledger_rows, imported.new_rows, replaced), t.checkpoint_rows,
               note="import latest export, replacing pending charges")
    return store.load()[0]
