"""Jobs of the staged discrepancy search and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.lineage import cut
from tillwright.jobs._common import tables
from tillwright.operators import positions, reports, search
from tillwright.session import new_work_path


def _positions(spark: SparkSession, data_dir: str):
    t = tables(spark, data_dir)
    return t, cut(positions.account_discrepancies(t.ledger_rows, t.checkpoint_rows, t.balance_rows))


def recent_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates of the first search stage: open rows near the latest balance date."""
    t, pos = _positions(spark, data_dir)
    return search.recent_candidates(t.ledger_rows, pos)


def exact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open rows whose amount alone explains the discrepancy."""
    t, pos = _positions(spark, data_dir)
    return search.exact_matches(t.ledger_rows, pos)


def boundary_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open rows near either end of the reconciliation period."""
    t, pos = _positions(spark, data_dir)
    return search.boundary_candidates(t.ledger_rows, pos)


def search_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and stage, the combinations a search would try and the budget verdict."""
    t, pos = _positions(spark, data_dir)
    return search.search_space(t.ledger_rows, pos)


def subset_sum_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every combination of open rows that explains an account's discrepancy."""
    t, pos = _positions(spark, data_dir)
    return search.subset_sum_matches(t.ledger_rows, pos)


def match_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the recent stage finds no, one or several matches."""
    t, pos = _positions(spark, data_dir)
    return search.match_ambiguity(t.ledger_rows, pos)


def match_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, merchant and amount of every member of reviewers' chosen combinations."""
    t = tables(spark, data_dir)
    members = t.decisions.select("account", F.explode("ids").alias("id")).distinct()
    found = t.ledger_rows.select("id", "transaction_date", "merchant", "amount", F.lit(True).alias("found"))
    joined = members.join(found, "id", "left")
    hit = F.col("found").isNotNull()
    return joined.select("account", "id", hit.alias("found"),
                         F.when(hit, F.col("transaction_date")).alias("transaction_date"),
                         F.when(hit, F.col("merchant")).otherwise(F.lit("NOT FOUND")).alias("merchant"),
                         F.when(hit, F.col("amount")).alias("amount"))


def widening_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For accounts too large for a full search, the first size band with a match."""
    t, pos = _positions(spark, data_dir)
    return search.widening_search(t.ledger_rows, pos)


def smallest_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest set of open rows that explains each account's discrepancy, and whether it is the only one."""
    t, pos = _positions(spark, data_dir)
    return search.smallest_explanations(t.ledger_rows, pos)


def next_search_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next subset-size limits for over-budget accounts, with their combination counts."""
    _, pos = _positions(spark, data_dir)
    return search.next_search_limits(pos)


def override_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match of the searches reviewers asked for beyond the budget."""
    t, pos = _positions(spark, data_dir)
    return search.override_search(t.ledger_rows, pos, t.search_overrides)


def override_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override requests too large to list exactly, with their candidate count and the reason."""
    t, pos = _positions(spark, data_dir)
    return search.override_refusals(t.ledger_rows, pos, t.search_overrides)


def explain_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of the staged search for every account."""
    t, pos = _positions(spark, data_dir)
    return search.explain_discrepancies(t.ledger_rows, pos, t.rejections)


def requested_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each account ends once the over-budget searches that reviewers asked for are carried out.

    The combinations found are written beside it for review.
    """
    t, pos = _positions(spark, data_dir)
    outcomes, matches = search.requested_searches(t.ledger_rows, pos, t.search_overrides, t.rejections)
    matches.write.parquet(new_work_path(spark, "requested_searches"))
    return outcomes.select("account", "status", "stage")


def details_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV file per account that a run leaves with a discrepancy, and list the files."""
    t, pos = _positions(spark, data_dir)
    outcomes = search.explain_discrepancies(t.ledger_rows, pos, t.rejections)
    left = cut(pos.join(outcomes.where(F.col("status").isin("needs_review", "unresolved", "over_budget")),
                        "account", "left_semi"))
    details = cut(reports.unresolved_details(t.ledger_rows, left))
    return reports.export_details(details, left.select("account"), new_work_path(spark, "details_export"))


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per account with its figures and outcome."""
    t, pos = _positions(spark, data_dir)
    outcomes = search.explain_discrepancies(t.ledger_rows, pos, t.rejections)
    return reports.reconciliation_summary(pos, outcomes)


def unresolved_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open rows of unbalanced accounts with running balances; written as one CSV file per account."""
    t, pos = _positions(spark, data_dir)
    details = cut(reports.unresolved_details(t.ledger_rows, pos))
    reports.write_details(details, details.select("account").distinct(), new_work_path(spark, "unresolved_details"))
    return details


def ranked_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every combination a review is offered, numbered per account from the smallest.

    The members' dates, merchants and amounts are written beside it for the reviewer.
    """
    t, pos = _positions(spark, data_dir)
    outcomes = cut(search.explain_discrepancies(t.ledger_rows, pos, t.rejections)).where("status = 'needs_review'")
    matches = cut(search.winning_matches(t.ledger_rows, pos, outcomes))
    members = matches.select("account", "stage", "combo_no", F.explode("ids").alias("id")) \
        .join(t.ledger_rows.select("id", "transaction_date", "merchant", "amount"), "id")
    members.write.parquet(new_work_path(spark, "ranked_matches"))
    return matches.select("account", "stage", "combo_no", "size", "ids")
