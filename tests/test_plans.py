"""Plan checks: no cartesian products, no row-at-a-time Python, filters and columns pushed to the scan."""

import pytest

from tillwright.jobs import imports, ledger, search


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [ledger.account_discrepancies, imports.diff_snapshot, imports.import_counts,
                                 imports.new_transactions, ledger.running_balance, search.explain_discrepancies,
                                 search.subset_sum_matches, ledger.rollup_balances, imports.remap_subaccounts])
def test_no_cartesian_or_python_rows(spark, small_dir, job):
    plan = executed(job(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_renaming_subaccounts_leaves_the_transactions_in_place(spark, small_dir):
    plan = executed(imports.remap_subaccounts(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_open_rows_filter_reaches_the_scan(spark, small_dir):
    plan = executed(ledger.open_items(spark, small_dir))
    assert "PushedFilters: [IsNotNull(reconciled), Not(EqualTo(reconciled,true))]" in plan or \
           "reconciled" in plan.split("PushedFilters")[1].split("]")[0]
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "merchant" not in read_schema and "category" not in read_schema
