"""A whole reconciliation run and the review call that follows it.

``reconcile`` imports the latest export, rolls up sub-account balances, seeds
checkpoints, computes discrepancies, runs the staged search, settles what
needs no person (balanced and pending accounts) and reports every account.
``apply_review`` takes reviewers' decisions for the same inputs and settles the
accounts they chose.  Both return new ledger and checkpoint tables; saving
them is the caller's choice (see ``tillwright.sources.state``).

Per-account intermediate results (positions, outcomes) are written to the
run's work folder and read back, so later stages do not recompute the search
and a lost executor only repeats the stage it was running.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.lineage import cut
from tillwright.operators import balances as bal
from tillwright.operators import positions, reports, search, settle
from tillwright.plans.importing import ImportResult, import_snapshot
from tillwright.session import new_work_path
from tillwright.sources.state import is_committed, materialize, save_state

AUTO_SETTLED = ["balanced", "pending"]
STEPS = ["import", "seed", "positions", "search", "settle"]


class RunStopped(RuntimeError):
    """Raised when a run is asked to stop after a step (``stop_after``)."""


@dataclass
class RunInputs:
    export_rows: Optional[DataFrame]
    balances: DataFrame
    ledger: DataFrame
    checkpoints: DataFrame
    rules: Optional[DataFrame] = None
    manual_openings: Optional[DataFrame] = None
    rejections: Optional[DataFrame] = None
    cutoff: Optional[dt.date] = None
    search_overrides: Optional[DataFrame] = None  # searches over budget that reviewers asked for
    purge_expired: bool = False  # delete open rows dated before the cutoff
    stale_mode: str = "none"  # "all" deletes every stored row that the export no longer lists
    require_integrity: bool = False  # refuse to run, before anything is written, on broken stored rows


@dataclass
class RunResult:
    ledger: DataFrame
    unsettled: DataFrame  # the ledger after the import, before any account is settled
    checkpoints: DataFrame
    positions: DataFrame
    outcomes: DataFrame
    summary: DataFrame
    matches: DataFrame
    members: DataFrame  # rows (account, id) of pending accounts' matches, which stay open
    imported: Optional[ImportResult] = None

    @cached_property
    def details(self) -> DataFrame:
        """Open rows of accounts that automatic settlement leaves with a discrepancy; numbering them moves data."""
        left = self.outcomes.where(~F.col("status").isin(*AUTO_SETTLED)).select("account")
        return reports.unresolved_details(self.unsettled, self.positions.join(left, "account", "left_semi"))


def _step(df: DataFrame, work_path: str, name: str, stop_after: Optional[str]) -> DataFrame:
    out = materialize(df, f"{work_path}/{name}")
    if stop_after == name:
        raise RunStopped(f"stopped after step {name}")
    return out


def _prepare(inputs: RunInputs, work_path: Optional[str], stop_after: Optional[str] = None):
    if inputs.require_integrity:
        positions.require_integrity(inputs.ledger, inputs.checkpoints)
    if inputs.export_rows is not None:
        imported = import_snapshot(inputs.export_rows, inputs.ledger, inputs.rules, inputs.cutoff,
                                   purge=inputs.purge_expired, stale_mode=inputs.stale_mode,
                                   work_path=f"{work_path}/import_input")
        ledger = imported.ledger
    else:
        ledger, imported = inputs.ledger, None
    if inputs.stale_mode != "none":
        ledger = materialize(ledger, f"{work_path}/import")
    # Otherwise the ledger is the stored one and the added rows, which the import has written.
    if stop_after == "import":
        raise RunStopped("stopped after step import")
    rolled = inputs.balances
    if inputs.rules is not None:
        rolled = materialize(bal.rollup_balances(inputs.balances, inputs.rules), f"{work_path}/balances")
    checkpoints = bal.seed_checkpoints(inputs.checkpoints, ledger, rolled, inputs.manual_openings)
    checkpoints = _step(checkpoints, work_path, "seed", stop_after)
    pos = _step(positions.account_discrepancies(ledger, checkpoints, rolled), work_path, "positions", stop_after)
    if inputs.search_overrides is None:
        outcomes = _step(search.explain_discrepancies(ledger, pos, inputs.rejections), work_path, "search", stop_after)
        pending = outcomes.where(F.col("status") == "pending")
        single = search.stage_matches(ledger, pos, "recent", pending)
        matches = search.winning_matches(ledger, pos, outcomes.where(F.col("status") == "needs_review"))
    else:
        outcomes, matches = search.requested_searches(ledger, pos, inputs.search_overrides, inputs.rejections)
        found = materialize(matches, f"{work_path}/matches")
        outcomes = _step(outcomes, work_path, "search", stop_after)
        single, matches = (found.join(outcomes.where(F.col("status") == s).select("account"), "account", "left_semi")
                           for s in ("pending", "needs_review"))
    return ledger, checkpoints, pos, outcomes, single, matches, imported


def reconcile(inputs: RunInputs, work_path: Optional[str] = None, stop_after: Optional[str] = None) -> RunResult:
    """One run: settle balanced and pending accounts, list matches needing review, report all.

    With a ``work_path`` every step's result is written there before the next
    step reads it; calling again with the same ``work_path`` resumes after the
    last finished step.  ``stop_after`` names a step to stop after.  Without
    a ``work_path`` a fresh folder under the session's checkpoint folder is
    used: the search result feeds several later steps, and recomputing it
    for each of them would repeat the most expensive work of the run.
    """
    if work_path is None:
        work_path = new_work_path(inputs.balances.sparkSession, "reconcile")
    ledger, checkpoints, pos, outcomes, single, matches, imported = _prepare(inputs, work_path, stop_after)
    members = materialize(single.select("account", F.explode("ids").alias("id")), f"{work_path}/members")
    settled_ledger = settle.settle_automatically(ledger, pos, outcomes, members)
    settled = outcomes.where(F.col("status").isin(*AUTO_SETTLED))
    new_checkpoints = settle.advance_checkpoints(checkpoints, pos, settled)
    summary = reports.reconciliation_summary(pos, outcomes)
    return RunResult(settled_ledger, ledger, new_checkpoints, pos, outcomes, summary, matches, members, imported)


def apply_review(inputs: RunInputs, decisions: DataFrame, work_path: Optional[str] = None) -> RunResult:
    """The run's second call: settle automatically, then apply valid decisions of the other accounts."""
    if work_path is None:
        work_path = new_work_path(inputs.balances.sparkSession, "review")
    first = reconcile(inputs, work_path)
    reviewable = first.outcomes.where(~F.col("status").isin(*AUTO_SETTLED)).select("account")
    chosen = decisions.join(reviewable, "account", "left_semi")
    # No account is settled both ways, so one pass over the open rows does both.
    validation = cut(settle.decision_validation(chosen, first.unsettled, first.positions))
    decided = settle.decided_accounts(first.positions, validation)
    accounts = settle.balanced_accounts(first.positions).unionByName(settle.pending_accounts(first.positions, first.outcomes))
    members = settle.held_members(first.members).unionByName(settle.member_actions(chosen, decided))
    decided_ledger = settle.settle_accounts(first.unsettled, accounts.unionByName(decided), members)
    new_checkpoints = settle.advance_checkpoints(first.checkpoints, first.positions, decided)
    summary = first.summary.join(validation.select("account", "valid", "reason"), "account", "left")
    return replace(first, ledger=decided_ledger, checkpoints=new_checkpoints, summary=summary)


def finish(result: RunResult, state_path: str) -> str:
    """Save the run's ledger and checkpoints under ``state_path`` exactly once.

    A resumed run whose state is already committed leaves it as it is.
    """
    spark = result.ledger.sparkSession
    if not is_committed(spark, state_path):
        save_state(result.ledger, result.checkpoints, state_path, note="reconcile run")
    return state_path
