"""Reconcile a series of balance exports, each run starting from the state the last one wrote."""

from __future__ import annotations

from dataclasses import replace
from typing import Iterable, Tuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.plans.reconcile import RunInputs, reconcile
from tillwright.sources.state import StateStore


def reconcile_series(inputs: RunInputs, exports: Iterable[Tuple[str, DataFrame]], store: StateStore,
                     work_root: str) -> DataFrame:
    """Run once per (label, balances) in order; open rows and checkpoints carry forward.

    The transaction export, if any, is imported by the first run only.  Each
    run saves a new state version in ``store`` and the next run loads it.
    Returns per run and status the number of accounts.
    """
    summaries = []
    first = True
    for label, balances in exports:
        if first and store.latest_committed() is None:
            store.save(inputs.ledger, inputs.checkpoints, note="initial state")
        ledger, checkpoints = store.load()
        run = replace(inputs, balances=balances, ledger=ledger, checkpoints=checkpoints,
                      export_rows=inputs.export_rows if first else None)
        result = reconcile(run, f"{work_root}/{label}")
        store.save(result.ledger, result.checkpoints, note=f"run {label}")
        counts = result.summary.groupBy("status").agg(F.count(F.lit(1)).alias("accounts"))
        summaries.append(counts.select(F.lit(label).alias("run"), "status", "accounts"))
        first = False
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out
