"""Streaming jobs over landed table files.

Each job streams a table's Parquet file(s) from the data folder with an
available-now trigger, keeps its progress and results in a fresh folder under
the shared checkpoint folder, and returns the final result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwright.jobs._common import CUTOFF, tables
from tillwright.session import new_work_path
from tillwright.streaming import pipelines


def _source(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}::{table}.parquet"


def _work(spark: SparkSession, name: str):
    base = new_work_path(spark, name)
    return f"{base}/out", f"{base}/progress"


def stream_latest_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest balance per account, kept current as balance rows stream in."""
    out, progress = _work(spark, "stream_latest_balances")
    return pipelines.run_latest_balances(spark, _source(data_dir, "balance_rows"), out, progress)


def stream_discrepancy_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account discrepancies recomputed as balance rows stream in."""
    t = tables(spark, data_dir)
    out, progress = _work(spark, "stream_discrepancy_watch")
    return pipelines.run_discrepancy_watch(spark, _source(data_dir, "balance_rows"), t.ledger_rows,
                                           t.checkpoint_rows, out, progress)


def live_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account discrepancies while transaction exports and balance reports both stream in."""
    t = tables(spark, data_dir)
    out, progress = _work(spark, "live_discrepancies")
    return pipelines.run_live_discrepancies(spark, _source(data_dir, "export_rows"), _source(data_dir, "balance_rows"),
                                            t.ledger_rows, t.checkpoint_rows, out, progress, cutoff=CUTOFF)


def stream_export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid export rows of every landed file, with their reasons."""
    out, progress = _work(spark, "stream_export_quarantine")
    return pipelines.run_export_quarantine(spark, _source(data_dir, "export_rows"), out, progress)


def stream_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions no stored ledger row carries, with the first file time that carried them."""
    t = tables(spark, data_dir)
    out, progress = _work(spark, "stream_new_transactions")
    return pipelines.run_new_transactions(spark, _source(data_dir, "export_rows"), t.ledger_rows,
                                          out, progress, cutoff=CUTOFF)


def stream_import_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after importing every landed export in landing order."""
    t = tables(spark, data_dir)
    out, progress = _work(spark, "stream_import_exports")
    return pipelines.run_import_exports(spark, _source(data_dir, "export_rows"), out, progress,
                                        rules=t.rollup_rules, cutoff=CUTOFF,
                                        initial_ledger=t.ledger_rows, initial_checkpoints=t.checkpoint_rows)
