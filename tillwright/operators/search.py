"""The staged search that explains an account's discrepancy.

Stages run in a fixed order and the first one with a match wins:

1. ``recent``   open rows dated on or after the balance date minus ``recent_days``
2. ``exact``    each open row whose amount alone equals the target
3. ``boundary`` the recent rows plus open rows within ``boundary_days`` of the checkpoint date
4. ``full``     all open rows

``recent``, ``boundary`` and ``full`` only search when the stage has at most
``BUDGET_ROWS`` candidates (2^20 - 1 = 1,048,575 combinations); a ``full``
stage over budget reports ``over_budget``.  All stages of all accounts are
searched in one distributed job rather than one account after another.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.combinatorics import binomial_sum_expr, subsets_expr
from tillwright.functions.lineage import cut
from tillwright.operators import subset_sum as ss
from tillwright.operators import sum_tables
from tillwright.operators.positions import CANDIDATE_COLUMNS, open_items, searched_accounts

STAGE_ORDER = ["recent", "exact", "boundary", "full"]
SEARCHED_STAGES = ["recent", "boundary", "full"]
REQUESTED_STAGES = ["forced", "limited"]  # searches of all open rows that reviewers ask for in place of "full"
RECENT_DAYS = 5
BOUNDARY_DAYS = 3
BUDGET_ROWS = 20
BUDGET_COMBINATIONS = (1 << BUDGET_ROWS) - 1


def _searched(positions: DataFrame) -> DataFrame:
    return searched_accounts(positions).select("account", "balance_date", "initial_date", "target")


def _is_recent(recent_days: int):
    return F.col("transaction_date") >= F.date_sub(F.col("balance_date"), recent_days)


def _is_boundary(recent_days: int, boundary_days: int):
    near_checkpoint = F.col("transaction_date").between(
        F.date_sub(F.col("initial_date"), boundary_days), F.date_add(F.col("initial_date"), boundary_days))
    return _is_recent(recent_days) | F.coalesce(near_checkpoint, F.lit(False))


def _open_rows_of_searched(ledger: DataFrame, positions: DataFrame, include_reconciled: bool = False) -> DataFrame:
    rows = ledger if include_reconciled else open_items(ledger)
    return rows.select(*CANDIDATE_COLUMNS).join(_searched(positions), "account")


def recent_candidates(ledger: DataFrame, positions: DataFrame, recent_days: int = RECENT_DAYS,
                      include_reconciled: bool = False) -> DataFrame:
    """Open rows of searched accounts dated on or after balance_date - recent_days (no upper bound)."""
    rows = _open_rows_of_searched(ledger, positions, include_reconciled)
    return rows.where(_is_recent(recent_days)).select(*CANDIDATE_COLUMNS)


def boundary_candidates(ledger: DataFrame, positions: DataFrame, recent_days: int = RECENT_DAYS,
                        boundary_days: int = BOUNDARY_DAYS) -> DataFrame:
    """Recent rows plus open rows within boundary_days of the checkpoint date, each once."""
    rows = _open_rows_of_searched(ledger, positions)
    return rows.where(_is_boundary(recent_days, boundary_days)).select(*CANDIDATE_COLUMNS)


def full_candidates(ledger: DataFrame, positions: DataFrame) -> DataFrame:
    return _open_rows_of_searched(ledger, positions).select(*CANDIDATE_COLUMNS)


def exact_matches(ledger: DataFrame, positions: DataFrame) -> DataFrame:
    """Open rows of any date whose amount equals the target; each is its own combination."""
    targets = searched_accounts(positions).select("account", F.col("target").alias("amount"))
    return open_items(ledger).select(*CANDIDATE_COLUMNS).join(targets, ["account", "amount"]) \
        .select(*CANDIDATE_COLUMNS)


def staged_candidates(ledger: DataFrame, positions: DataFrame, recent_days: int = RECENT_DAYS,
                      boundary_days: int = BOUNDARY_DAYS) -> DataFrame:
    """Open rows tagged with every searched stage they belong to, in one pass over the ledger.

    Columns: account, stage, id, cents.
    """
    rows = _open_rows_of_searched(ledger, positions)
    stages = F.array_compact(F.array(
        F.when(_is_recent(recent_days), F.lit("recent")),
        F.when(_is_boundary(recent_days, boundary_days), F.lit("boundary")),
        F.lit("full")))
    return rows.select("account", F.explode(stages).alias("stage"), "id",
                       ss.to_cents(F.col("amount")).alias("cents"))


def stage_targets(positions: DataFrame, stages=SEARCHED_STAGES) -> DataFrame:
    """(account, stage, target cents) for every searched account and stage."""
    return _searched(positions).select(
        "account", F.explode(F.array(*[F.lit(s) for s in stages])).alias("stage"),
        ss.to_cents(F.col("target")).alias("target"))


def search_space(ledger: DataFrame, positions: DataFrame, budget: int = BUDGET_COMBINATIONS,
                 recent_days: int = RECENT_DAYS, boundary_days: int = BOUNDARY_DAYS) -> DataFrame:
    """Per searched account and stage: candidate count n, 2^n - 1 combinations, and the budget verdict."""
    sizes = ss.group_sizes(staged_candidates(ledger, positions, recent_days, boundary_days), ["account", "stage"])
    grid = stage_targets(positions).select("account", "stage")
    out = grid.join(sizes, ["account", "stage"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    out = out.withColumn("combinations", subsets_expr("n"))
    return out.withColumn("within_budget",
                          F.coalesce(F.col("combinations") <= F.lit(budget), F.lit(False))) \
              .select("account", "stage", "n", "combinations", "within_budget")


def stage_match_counts(ledger: DataFrame, positions: DataFrame, max_rows: int = BUDGET_ROWS,
                       recent_days: int = RECENT_DAYS, boundary_days: int = BOUNDARY_DAYS) -> DataFrame:
    """Per searched account and stage: n, searched (within budget) and match_count.

    ``exact`` is always searched; the other stages only within the budget.
    """
    keys = ["account", "stage"]
    staged = staged_candidates(ledger, positions, recent_days, boundary_days)
    targets = stage_targets(positions)
    sizes = cut(ss.group_sizes(staged, keys))
    cands = cut(staged.join(sizes.where(F.col("n") <= max_rows), keys, "left_semi"))
    counts = ss.mitm_count(cands, targets, keys, max_rows) \
        .groupBy(*keys).agg(F.sum("match_count").alias("match_count"))
    searched = targets.select(*keys).join(sizes, keys, "left") \
        .withColumn("n", F.coalesce("n", F.lit(0)).cast("long")) \
        .join(counts, keys, "left") \
        .select(*keys, "n", (F.col("n") <= max_rows).alias("searched"),
                F.coalesce("match_count", F.lit(0)).cast("long").alias("match_count"))
    exact = exact_matches(ledger, positions).groupBy("account").agg(F.count(F.lit(1)).alias("match_count"))
    exact_rows = _searched(positions).select("account").join(exact, "account", "left").select(
        "account", F.lit("exact").alias("stage"), F.lit(None).cast("long").alias("n"),
        F.lit(True).alias("searched"), F.coalesce("match_count", F.lit(0)).cast("long").alias("match_count"))
    return searched.unionByName(exact_rows)


def explain_discrepancies(ledger: DataFrame, positions: DataFrame, rejections: Optional[DataFrame] = None,
                          max_rows: int = BUDGET_ROWS, recent_days: int = RECENT_DAYS,
                          boundary_days: int = BOUNDARY_DAYS) -> DataFrame:
    """Outcome per account: status, winning stage and its match count."""
    counts = stage_match_counts(ledger, positions, max_rows, recent_days, boundary_days)
    return _outcomes(positions, counts, rejections)


def _rejected(like: DataFrame, rejections: Optional[DataFrame]) -> DataFrame:
    """Distinct rejected (account, stage); who rejects the full search rejects what stands in for it."""
    if rejections is None:
        return like.select("account", "stage").limit(0)
    named = F.when(F.col("stage") == "full", F.array(F.lit("full"), F.lit("forced"), F.lit("limited"))) \
             .otherwise(F.array("stage"))
    return rejections.select("account", F.explode(named).alias("stage")).distinct()


def _outcomes(positions: DataFrame, counts: DataFrame, rejections: Optional[DataFrame]) -> DataFrame:
    """Status, winning stage and match count per account, from (account, stage, searched, match_count)."""
    rejected = _rejected(counts, rejections).withColumn("rejected", F.lit(True))
    counts = counts.join(rejected, ["account", "stage"], "left") \
        .withColumn("rejected", F.coalesce("rejected", F.lit(False)))
    order = F.array_position(F.array(*[F.lit(s) for s in STAGE_ORDER + REQUESTED_STAGES]), F.col("stage"))
    hit = ~F.col("rejected") & F.col("searched") & (F.col("match_count") > 0)
    per_account = counts.groupBy("account").agg(
        F.min(F.when(hit, F.struct(order.alias("o"), F.col("stage"), F.col("match_count")))).alias("win"),
        F.max(F.when((F.col("stage") == "full") & ~F.col("rejected") & ~F.col("searched"), True)).alias("over"))
    joined = positions.select("account", "initial_balance", "online_balance", "discrepancy") \
        .join(per_account, "account", "left")
    status = (F.when(F.col("initial_balance").isNull(), "needs_opening")
              .when(F.col("online_balance").isNull(), "no_balance")
              .when(F.col("discrepancy") == 0, "balanced")
              .when((F.col("win.stage") == "recent") & (F.col("win.match_count") == 1), "pending")
              .when(F.col("win").isNotNull(), "needs_review")
              .when(F.coalesce("over", F.lit(False)), "over_budget")
              .otherwise("unresolved"))
    won = F.col("win").isNotNull() & F.col("discrepancy").isNotNull() & (F.col("discrepancy") != 0)
    return joined.select("account", status.alias("status"),
                         F.when(won, F.col("win.stage")).alias("stage"),
                         F.when(won, F.col("win.match_count")).otherwise(F.lit(0)).cast("long").alias("match_count"))


def match_ambiguity(ledger: DataFrame, positions: DataFrame, max_rows: int = BUDGET_ROWS,
                    recent_days: int = RECENT_DAYS) -> DataFrame:
    """Recent-stage match count and verdict ('none', 'one', 'several') per searchable account."""
    cands = recent_candidates(ledger, positions, recent_days) \
        .select("account", "id", ss.to_cents(F.col("amount")).alias("cents"))
    targets = _searched(positions).select("account", ss.to_cents(F.col("target")).alias("target"))
    sizes = ss.group_sizes(cands, ["account"])
    counts = ss.mitm_count(cands, targets, ["account"], max_rows) \
        .groupBy("account").agg(F.sum("match_count").alias("match_count"))
    out = targets.select("account").join(sizes, "account", "left") \
        .withColumn("candidate_count", F.coalesce("n", F.lit(0)).cast("long")) \
        .where(F.col("candidate_count") <= max_rows) \
        .join(counts, "account", "left") \
        .withColumn("match_count", F.coalesce("match_count", F.lit(0)).cast("long"))
    verdict = F.when(F.col("match_count") == 0, "none").when(F.col("match_count") == 1, "one").otherwise("several")
    return out.select("account", "candidate_count", "match_count", verdict.alias("verdict"))


def rank_matches(matches: DataFrame, keys=("account",)) -> DataFrame:
    """Number each group's matches from 1: smallest first, then by ids element by element.

    A group's matches are bounded by the search budget, so the window is too.
    """
    w = Window.partitionBy(*keys).orderBy("size", "ids")
    return matches.withColumn("combo_no", F.row_number().over(w).cast("int"))


def subset_sum_matches(ledger: DataFrame, positions: DataFrame, max_rows: int = BUDGET_ROWS) -> DataFrame:
    """Every subset of a searched account's open rows that sums to its target (budgeted accounts)."""
    cands = full_candidates(ledger, positions).select("account", "id", ss.to_cents(F.col("amount")).alias("cents"))
    targets = _searched(positions).select("account", ss.to_cents(F.col("target")).alias("target"))
    matches = ss.mitm_list(cands, targets, ["account"], max_rows)
    return rank_matches(matches).select("account", "combo_no", "size", "ids")


def stage_matches(ledger: DataFrame, positions: DataFrame, stage: str, accounts: DataFrame,
                  max_rows: int = BUDGET_ROWS, recent_days: int = RECENT_DAYS,
                  boundary_days: int = BOUNDARY_DAYS) -> DataFrame:
    """Matches of one stage for the given accounts: (account, stage, combo_no, size, ids)."""
    if stage == "exact":
        rows = exact_matches(ledger, positions).join(accounts.select("account"), "account", "left_semi")
        listed = rows.select("account", F.lit(1).alias("size"), F.array("id").alias("ids"))
    else:
        cands = staged_candidates(ledger, positions, recent_days, boundary_days) \
            .where(F.col("stage") == stage).drop("stage") \
            .join(accounts.select("account"), "account", "left_semi")
        targets = _searched(positions).join(accounts.select("account"), "account", "left_semi") \
            .select("account", ss.to_cents(F.col("target")).alias("target"))
        listed = ss.mitm_list(cands, targets, ["account"], max_rows)
    return rank_matches(listed).select("account", F.lit(stage).alias("stage"), "combo_no", "size", "ids")


def winning_matches(ledger: DataFrame, positions: DataFrame, outcomes: DataFrame,
                    max_rows: int = BUDGET_ROWS) -> DataFrame:
    """The listed matches of each account's winning stage."""
    won = outcomes.where(F.col("stage").isNotNull())
    parts = [stage_matches(ledger, positions, s, won.where(F.col("stage") == s), max_rows) for s in STAGE_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def widening_search(ledger: DataFrame, positions: DataFrame, min_rows: int = BUDGET_ROWS) -> DataFrame:
    """For accounts with more than ``min_rows`` open rows: the first band (sizes 1-2, then 3) that matches."""
    searched = _searched(positions)
    big = cut(positions.where(F.col("open_count") > min_rows).select("account")
              .join(searched, "account", "left_semi"))
    cands = cut(full_candidates(ledger, positions).join(big, "account", "left_semi")
                .select("account", "id", ss.to_cents(F.col("amount")).alias("cents")))
    targets = cut(searched.join(big, "account", "left_semi")
                  .select("account", ss.to_cents(F.col("target")).alias("target")))
    band1 = cut(ss.bounded_count(cands, targets, ["account"], 2)
                .groupBy("account").agg(F.sum("match_count").alias("band1")))
    # Size three is only searched for accounts that found nothing at sizes one and two.
    rest = targets.join(band1, "account", "left_anti")
    band2 = ss.triples_count(cands.join(rest.select("account"), "account", "left_semi"), rest, ["account"]) \
        .select("account", F.col("match_count").alias("band2"))
    out = big.join(band1, "account", "left").join(band2, "account", "left")
    band = F.when(F.col("band1") > 0, 1).when(F.col("band2") > 0, 2)
    count = F.when(F.col("band1") > 0, F.col("band1")).when(F.col("band2") > 0, F.col("band2")).otherwise(0)
    return out.select("account", band.cast("int").alias("band"), count.cast("long").alias("match_count"))


def smallest_explanations(ledger: DataFrame, positions: DataFrame, first_limit: int = 4,
                          mitm_max: int = ss.MAX_MITM) -> DataFrame:
    """The smallest set of open rows that explains each discrepancy, for accounts of any size.

    Returns (account, size, match_count, ids, only_match): how many matches have that size (null above
    the 64-bit range), the first of them by ids, and whether no other set of any size matches.  Accounts
    of up to ``mitm_max`` open rows are searched in one step each.  Of the others, a search
    of any size tells those with no, one or several matches apart.  Those with several are searched
    up to a limit of rows that doubles until each has its smallest match.
    """
    targets = cut(_searched(positions).select("account", ss.to_cents(F.col("target")).alias("target")))
    cands = cut(full_candidates(ledger, positions).select("account", "id", ss.to_cents(F.col("amount")).alias("cents")))
    few = cut(ss.smallest_matches(cands, targets, ["account"], mitm_max))
    found, only = few.drop("only_match"), few.select("account", "only_match")
    large = cut(targets.join(ss.group_sizes(cands, ["account"]).where(F.col("n") > mitm_max), "account", "left_semi"))
    if not large.isEmpty():
        more, many_only = _smallest_of_large(cut(cands.join(large.select("account"), "account", "left_semi")), large, first_limit)
        found, only = found.unionByName(more), only.unionByName(many_only)
    missing = F.col("only_match").isNull()
    return targets.select("account").join(only, "account", "left").join(found, "account", "left").select(
        "account", F.size("ids").alias("size"), F.when(missing, 0).otherwise(F.col("match_count")).alias("match_count"),
        "ids", F.coalesce("only_match", F.lit(False)).alias("only_match"))


def _smallest_of_large(cands: DataFrame, targets: DataFrame, first_limit: int) -> tuple[DataFrame, DataFrame]:
    """Smallest matches (account, match_count, ids) from tables of sums, and (account, only_match)."""
    matched = sum_tables.find_matches(cands, targets.withColumn("most", F.lit(None).cast("long")), ["account"])
    found = matched.where("match_count = 1")
    left, limit = cut(targets.join(matched.where("match_count > 1").select("account"), "account", "left_semi")), first_limit
    while not left.isEmpty():
        best = sum_tables.find_matches(cands.join(left.select("account"), "account", "left_semi"),
                                       left.withColumn("most", F.lit(limit).cast("long")), ["account"], smallest=True)
        found = found.unionByName(best)
        left, limit = cut(left.join(best, "account", "left_anti")), 2 * limit
    return found, matched.select("account", (F.col("match_count") == 1).alias("only_match"))


def next_search_limits(positions: DataFrame, last_limit: int = 1, min_rows: int = BUDGET_ROWS) -> DataFrame:
    """Four next subset-size limits for over-budget accounts, each with its combination count from last_limit."""
    big = searched_accounts(positions).where(F.col("open_count") > min_rows) \
        .select("account", F.col("open_count").alias("n"), F.lit(last_limit).alias("L"))
    n, L = F.col("n"), F.col("L")
    options = F.array(
        F.struct(F.lit("small").alias("option"), (L + 1).alias("max_size")),
        F.struct(F.lit("medium").alias("option"), F.least(L + 2, n).alias("max_size")),
        F.struct(F.lit("high").alias("option"),
                 F.least(F.greatest(L + F.ceil((n - L) / 20), L + 4), n).alias("max_size")),
        F.struct(F.lit("all").alias("option"), n.alias("max_size")))
    rows = big.select("account", "n", "L", F.explode(options).alias("o")) \
        .select("account", "n", "L", "o.option", F.col("o.max_size").cast("int").alias("max_size"))
    return rows.withColumn("combinations", binomial_sum_expr("n", "L", "max_size")) \
               .select("account", "option", "max_size", "combinations")


def _override_requests(ledger: DataFrame, positions: DataFrame, overrides: DataFrame,
                       recent_days: int, boundary_days: int):
    keys = ["account", "stage", "limit_key"]
    reqs = overrides.select("account", "stage", "max_size").distinct() \
        .withColumn("limit_key", F.coalesce(F.col("max_size"), F.lit(-1))) \
        .join(_searched(positions), "account")
    cand_stage = F.when(F.col("stage").isin("full", "forced", "limited"), F.lit("full")) \
                  .when(F.col("stage").isin("recent", "boundary"), F.col("stage"))
    reqs = reqs.withColumn("cand_stage", cand_stage).where(F.col("cand_stage").isNotNull())
    staged = cut(staged_candidates(ledger, positions, recent_days, boundary_days)) \
        .withColumnRenamed("stage", "cand_stage")
    cands = staged.join(reqs.select("account", "cand_stage", "stage", "limit_key"), ["account", "cand_stage"]) \
        .select(*keys, "id", "cents")
    targets = reqs.select(*keys, "max_size", ss.to_cents(F.col("target")).alias("target"))
    sizes = targets.select(*keys, "max_size").join(ss.group_sizes(cands, keys), keys, "left") \
        .withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    return keys, cands, targets, sizes


def _feasible(mitm_max: int):
    return (F.col("n") <= mitm_max) | (F.col("max_size").isNotNull() & (F.col("max_size") <= ss.MAX_LISTED))


def override_search(ledger: DataFrame, positions: DataFrame, overrides: DataFrame,
                    recent_days: int = RECENT_DAYS, boundary_days: int = BOUNDARY_DAYS,
                    mitm_max: int = ss.MAX_MITM) -> DataFrame:
    """Searches reviewers asked for beyond the budget, listing every match up to their size limit.

    A request over at most ``mitm_max`` candidates runs as a meet-in-the-middle
    search of any size; a larger one runs when its size limit is at most six.
    Any other request cannot be listed (its subsets grow as 2^n) and is
    reported by ``override_refusals`` instead.
    """
    keys, cands, targets, sizes = _override_requests(ledger, positions, overrides, recent_days, boundary_days)
    return _list_requests(cands, targets, sizes, keys, mitm_max) \
        .join(targets.select(*keys, "max_size"), keys).select("account", "stage", "max_size", "size", "ids")


def _list_requests(cands: DataFrame, targets: DataFrame, sizes: DataFrame, keys: list, mitm_max: int) -> DataFrame:
    """Matches (keys, size, ids) of every request that can be listed; one job part per distinct size limit."""
    found = ss.mitm_list(cands, targets, keys, mitm_max, size_hi_col="max_size")
    large = sizes.where((F.col("n") > mitm_max) & _feasible(mitm_max)).select(*keys, "max_size")
    large_cands = cands.join(large.select(*keys), keys, "left_semi")
    for limit in sorted(r["max_size"] for r in large.where("max_size >= 1").select("max_size").distinct().collect()):
        part_targets = targets.join(large.where(F.col("max_size") == limit).select(*keys), keys, "left_semi")
        found = found.unionByName(ss.bounded_list(large_cands, part_targets, keys, limit))
    return found


def _answers(cands: DataFrame, targets: DataFrame, keys: list) -> DataFrame:
    """Per request with a match: (keys, match_count, ids), where a count of 2 means several and ids is one match.

    Matches of up to three rows are found by joins.  Only requests for more rows need tables of reachable sums, whose
    work grows with the range of an account's sums.
    """
    few, many = cut(targets.where("max_size <= 3")), cut(targets.where("max_size IS NULL OR max_size > 3"))
    few_cands = cut(cands.join(few.select(*keys), keys, "left_semi"))
    listed = [ss.singles_list(few_cands, few.where("max_size >= 1"), keys), ss.pairs_list(few_cands, few.where("max_size >= 2"), keys)]
    if not few.where("max_size = 3").isEmpty():
        listed.append(ss.triples_list(few_cands, few.where("max_size = 3"), keys))
    found = [part.groupBy(*keys).agg(F.count(F.lit(1)).alias("match_count"), F.min("ids").alias("ids")) for part in listed]
    if not many.isEmpty():
        found.append(sum_tables.find_matches(cands, many.select(*keys, "target", F.col("max_size").alias("most")), keys))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out.groupBy(*keys).agg(F.least(F.sum("match_count"), F.lit(2)).cast("long").alias("match_count"), F.min("ids").alias("ids"))


def requested_searches(ledger: DataFrame, positions: DataFrame, overrides: DataFrame,
                       rejections: Optional[DataFrame] = None, max_rows: int = BUDGET_ROWS,
                       recent_days: int = RECENT_DAYS, boundary_days: int = BOUNDARY_DAYS,
                       mitm_max: int = ss.MAX_MITM) -> tuple[DataFrame, DataFrame]:
    """The staged search with over-budget stages searched where reviewers asked for it.

    A request for ``recent`` or ``boundary`` searches that stage; ``full`` (or ``forced``) and then
    ``limited`` stand in for a full search over budget.  Requests for stages within budget change
    nothing.  Returns the outcomes and the matches of every winning stage: (account, stage, combo_no,
    size, ids).  Outcomes are exact for any request, and every winning stage has a match listed.  Of a request
    that ``override_refusals`` names, that is one match, and all others of up to three rows.  A requested
    stage's match count of 2 means several.
    """
    keys = ["account", "stage"]
    counts = cut(stage_match_counts(ledger, positions, max_rows, recent_days, boundary_days))
    stage = F.when(F.col("stage").isin("full", "forced"), "forced") \
             .when(F.col("stage").isin("recent", "boundary", "limited"), F.col("stage"))
    over = counts.where(~F.col("searched")).select("account", F.col("stage").alias("covers"), "n")
    requests = cut(overrides.select("account", stage.alias("stage"), "max_size").groupBy(*keys)
                   .agg(F.when(F.count_if(F.col("max_size").isNull()) == 0, F.max("max_size")).alias("max_size"))
                   .withColumn("covers", F.when(F.col("stage").isin(*REQUESTED_STAGES), "full").otherwise(F.col("stage")))
                   .join(over, ["account", "covers"]))
    run = requests.join(_rejected(requests, rejections), keys, "left_anti")
    cands = cut(staged_candidates(ledger, positions, recent_days, boundary_days).withColumnRenamed("stage", "covers")
                .join(run.select(*keys, "covers"), ["account", "covers"]).select(*keys, "id", "cents"))
    targets = cut(run.join(_searched(positions).select("account", "target"), "account")
                  .select(*keys, "n", "max_size", ss.to_cents(F.col("target")).alias("target")))
    found = cut(_answers(cands, targets, keys))
    answered = requests.select(*keys, F.lit(True).alias("searched")).join(found.drop("ids"), keys, "left") \
        .withColumn("match_count", F.coalesce("match_count", F.lit(0)))
    replaced = requests.select("account", F.col("covers").alias("stage")).distinct()
    merged = counts.join(replaced, keys, "left_anti").select(*answered.columns).unionByName(answered)
    outcomes = cut(_outcomes(positions, merged, rejections))

    listable = F.when(_feasible(mitm_max), F.col("max_size")).otherwise(3)
    won = targets.withColumn("max_size", listable).join(outcomes, keys, "left_semi")
    named = found.join(won.select(*keys), keys, "left_semi").select(*keys, F.size("ids").alias("size"), "ids")
    asked = _list_requests(cands, won, won.select(*keys, "n", "max_size"), keys, mitm_max)
    asked = rank_matches(asked.select(*named.columns).unionByName(named).distinct(), keys)
    matches = winning_matches(ledger, positions, outcomes.join(requests, keys, "left_anti"), max_rows)
    return outcomes, matches.unionByName(asked.select(*matches.columns))


def override_refusals(ledger: DataFrame, positions: DataFrame, overrides: DataFrame,
                      recent_days: int = RECENT_DAYS, boundary_days: int = BOUNDARY_DAYS,
                      mitm_max: int = ss.MAX_MITM) -> DataFrame:
    """Override requests too large to list: (account, stage, max_size, n, reason)."""
    _, _, _, sizes = _override_requests(ledger, positions, overrides, recent_days, boundary_days)
    return sizes.where(~_feasible(mitm_max)).select(
        "account", "stage", "max_size", "n",
        F.lit(f"more than {mitm_max} candidates need a size limit of at most {ss.MAX_LISTED}").alias("reason"))
