"""Import a transaction export into the stored ledger.

An export is a full snapshot of the bank's transactions.  Its rows are matched
to stored ledger rows on the import key (date, statement, amount, account);
unmatched export rows are new, unmatched stored rows are stale.  All operators
here are joins and aggregations keyed on the import key or on the account.
"""

from __future__ import annotations

import datetime as dt
from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions import parsing
from tillwright.functions.lineage import cut
from tillwright.functions.matching import contains_pairs
from tillwright.functions.ranking import row_number_within
from tillwright.schemas import LEDGER_COLUMNS, MONEY

IMPORT_KEY = ["transaction_date", "original_statement", "amount", "account"]
TRANSACTION_COLUMNS = ["line_no", "transaction_date", "merchant", "category", "account",
                       "original_statement", "amount"]


# --- files -----------------------------------------------------------------

def export_files(export_rows: DataFrame, name_prefix: Optional[str] = None,
                 name_suffix: Optional[str] = None) -> DataFrame:
    """Distinct landed files with their modification time and row count."""
    files = export_rows
    if name_prefix is not None:
        files = files.where(F.col("file_name").startswith(name_prefix))
    if name_suffix is not None:
        files = files.where(F.col("file_name").endswith(name_suffix))
    return files.groupBy("file_name").agg(F.max("file_time").alias("file_time"),
                                          F.count(F.lit(1)).alias("rows"))


def latest_file(export_rows: DataFrame, name_prefix: Optional[str] = None,
                name_suffix: Optional[str] = None) -> DataFrame:
    """One row: the file with the greatest modification time, ties to the greatest name."""
    files = export_files(export_rows, name_prefix, name_suffix)
    top = files.agg(F.max(F.struct("file_time", "file_name", "rows")).alias("f"))
    checked = F.when(F.col("f").isNull(), F.raise_error(F.lit("no transaction export file found"))) \
               .otherwise(F.col("f"))
    return top.select(checked.alias("f")).select("f.file_name", "f.file_time", "f.rows")


def rows_of_latest_file(export_rows: DataFrame) -> DataFrame:
    """Rows of the most recently modified export file only."""
    latest = latest_file(export_rows)
    # Scalar subqueries become filters of the scan, which then skips the older files' row groups.
    return export_rows.where((F.col("file_name") == latest.select("file_name").scalar())
                             & (F.col("file_time") == latest.select("file_time").scalar()))


# --- validation and typing --------------------------------------------------

def quarantine(export_rows: DataFrame) -> DataFrame:
    """Rows that cannot be imported, with the first reason that applies."""
    reason = parsing.invalid_reason(F.col("account"), F.col("date_text"), F.col("amount_text"))
    return export_rows.withColumn("reason", reason).where(F.col("reason").isNotNull())


def normalize(export_rows: DataFrame, cutoff: Optional[dt.date] = None,
              keep: tuple = ()) -> DataFrame:
    """Typed transactions from raw export rows; invalid rows and rows before ``cutoff`` are dropped."""
    typed = export_rows.select(
        "line_no",
        parsing.export_date(F.col("date_text")).alias("transaction_date"),
        "merchant", "category", "account",
        F.coalesce(F.col("original_statement"), F.lit("")).alias("original_statement"),
        parsing.export_amount(F.col("amount_text")).alias("amount"),
        *keep)
    typed = typed.where(F.col("account").isNotNull() & F.col("transaction_date").isNotNull()
                        & F.col("amount").isNotNull())
    return apply_cutoff(typed, cutoff)


def apply_cutoff(transactions: DataFrame, cutoff: Optional[dt.date]) -> DataFrame:
    if cutoff is None:
        return transactions
    return transactions.where(F.col("transaction_date") >= F.lit(cutoff))


def latest_transactions(export_rows: DataFrame, cutoff: Optional[dt.date] = None,
                        keep: tuple = ()) -> DataFrame:
    return normalize(rows_of_latest_file(export_rows), cutoff, keep)


def keyed_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger with a null statement read as '' so it compares like the export's."""
    return ledger.withColumn("original_statement", F.coalesce(F.col("original_statement"), F.lit("")))


def key_digest() -> Column:
    """The import key of a row in 16 bytes, so that comparing large tables moves no texts; a null statement reads as ''.

    Equal digests mean equal keys: they are half a SHA-256.  A key with a null part has none and equals no other.
    """
    account = F.col("account")
    text = F.concat(F.col("transaction_date").cast("string"), F.lit(" "), F.col("amount").cast(MONEY).cast("string"), F.lit(" "),
                    F.length(account).cast("string"), F.lit(" "), account, F.coalesce("original_statement", F.lit("")))
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


# --- sub-accounts -------------------------------------------------------------

def subaccount_map(names: DataFrame, rules: DataFrame, name_col: str = "account") -> DataFrame:
    """Map each name containing a rule's child pattern to the rule's parent name.

    The parent of a rule is the smallest name containing its parent pattern,
    case ignored; a rule with no parent does nothing.  When several rules apply
    to one name the smallest parent wins.  Columns: child, parent.
    """
    distinct_rules = rules.select("child_pattern", "parent_pattern").distinct()
    names = names.select(F.col(name_col).alias("name")).distinct()
    parents = contains_pairs(names, "name", distinct_rules, "parent_pattern") \
        .groupBy("child_pattern", "parent_pattern").agg(F.min("name").alias("parent"))
    children = contains_pairs(names, "name", distinct_rules, "child_pattern") \
        .select(F.col("name").alias("child"), "child_pattern", "parent_pattern")
    return children.join(parents, ["child_pattern", "parent_pattern"]) \
                   .groupBy("child").agg(F.min("parent").alias("parent"))


def remap_subaccounts(transactions: DataFrame, rules: DataFrame) -> DataFrame:
    """Rename sub-account rows to their parent account; adds ``mapped_account``.

    The map has one row per sub-account.  It is written first, so Catalyst sees how small it is and leaves the
    transactions where they are.
    """
    mapping = cut(subaccount_map(transactions.select("account"), rules))
    joined = transactions.join(mapping, transactions["account"] == mapping["child"], "left")
    return joined.withColumn("mapped_account", F.coalesce(F.col("parent"), transactions["account"])) \
                 .drop("child", "parent")


# --- the snapshot diff ---------------------------------------------------------

def diff_snapshot(transactions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Export and stored rows side by side by import key, tagged matched, new or stale.

    m export rows and n stored rows with one key give m*n matched rows.  Export rows are joined to
    the ledger, and stored rows without a counterpart are added, so a heavy key can be split at run time.
    """
    exp = transactions.select(*IMPORT_KEY, "line_no", F.col("merchant").alias("_exp_merchant"),
                              F.lit(True).alias("_in_export"))
    led = keyed_ledger(ledger).select(*IMPORT_KEY, "id", F.col("merchant").alias("_led_merchant"),
                                      F.lit(True).alias("_in_ledger"))
    stale = led.join(exp.select(*IMPORT_KEY), IMPORT_KEY, "left_anti")
    joined = exp.join(led, IMPORT_KEY, "left").unionByName(stale, allowMissingColumns=True)
    cls = (F.when(F.col("_in_export") & F.col("_in_ledger"), "matched")
           .when(F.col("_in_export"), "new").otherwise("stale"))
    return joined.select(cls.alias("class"), "line_no", "id", "transaction_date",
                         "original_statement", "amount", "account",
                         F.coalesce("_exp_merchant", "_led_merchant").alias("merchant"))


def key_counts(transactions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per import key, as its digest ``key``, export row count m and stored row count n (0 when absent)."""
    exp = transactions.groupBy(key_digest().alias("key")).agg(F.count(F.lit(1)).alias("m"))
    led = ledger.groupBy(key_digest().alias("key")).agg(F.count(F.lit(1)).alias("n"))
    return exp.join(led, "key", "full_outer") \
              .select("key", F.coalesce("m", F.lit(0)).alias("m"), F.coalesce("n", F.lit(0)).alias("n"))


def import_counts(transactions: DataFrame, ledger: DataFrame) -> DataFrame:
    """New rows, matched pairs and stale rows, counted from per-key totals (no pair is built)."""
    return counts_of_keys(key_counts(transactions, ledger))


def counts_of_keys(keys: DataFrame) -> DataFrame:
    """The same counts from the table that ``key_counts`` gives."""
    return keys.agg(
        F.coalesce(F.sum(F.when(F.col("n") == 0, F.col("m"))), F.lit(0)).cast("long").alias("new_rows"),
        F.coalesce(F.sum(F.col("m") * F.col("n")), F.lit(0)).cast("long").alias("matched_pairs"),
        F.coalesce(F.sum(F.when(F.col("m") == 0, F.col("n"))), F.lit(0)).cast("long").alias("stale_rows"))


def import_counts_multiset(transactions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Counts when each repeated identical row is its own occurrence."""
    k = key_counts(transactions, ledger).withColumn("_pairs", F.least("m", "n"))
    return k.agg(
        F.coalesce(F.sum(F.col("m") - F.col("_pairs")), F.lit(0)).cast("long").alias("new_rows"),
        F.coalesce(F.sum("_pairs"), F.lit(0)).cast("long").alias("matched_rows"),
        F.coalesce(F.sum(F.col("n") - F.col("_pairs")), F.lit(0)).cast("long").alias("stale_rows"))


def new_transactions(transactions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Export rows whose import key is not stored; repeats are all kept."""
    return rows_by_key(transactions, ledger, "left_anti")


def rows_by_key(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """``rows``, unchanged, chosen by whether ``others`` has their import key (left_semi) or not (left_anti)."""
    return rows_by_digest(rows, others.select(key_digest().alias("key")).distinct(), how)


def rows_by_digest(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """``rows``, unchanged, chosen by whether ``keys`` has the digest of their import key."""
    return rows.withColumn("_key", key_digest()).join(keys.select(F.col("key").alias("_key")), "_key", how).select(*rows.columns)


def stale_transactions(ledger: DataFrame, transactions: DataFrame) -> DataFrame:
    """Stored rows, open or reconciled, whose import key the export no longer carries."""
    return rows_by_key(ledger, transactions, "left_anti")


def matched_transactions(ledger: DataFrame, transactions: DataFrame) -> DataFrame:
    """Stored rows whose import key the export still carries, unchanged."""
    return rows_by_key(ledger, transactions, "left_semi")


def merchant_renames(transactions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Matched pairs whose export merchant is set and differs from the stored one."""
    exp = transactions.select(*IMPORT_KEY, "line_no", F.col("merchant").alias("export_merchant"))
    led = keyed_ledger(ledger).select(*IMPORT_KEY, "id", F.col("merchant").alias("stored_merchant"))
    pairs = exp.join(led, IMPORT_KEY)
    changed = F.col("export_merchant").isNotNull() & ~F.col("export_merchant").eqNullSafe(F.col("stored_merchant"))
    return pairs.where(changed).select("line_no", "id", "stored_merchant", "export_merchant")


def amount_changes(transactions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stale stored rows paired with new export rows of equal account, date and statement."""
    pair_key = ["account", "transaction_date", "original_statement"]
    stale = keyed_ledger(stale_transactions(ledger, transactions)) \
        .select(*pair_key, "id", F.col("amount").alias("old_amount"))
    new = new_transactions(transactions, ledger) \
        .select(*pair_key, "line_no", F.col("amount").alias("new_amount"))
    return stale.join(new, pair_key).select("id", "line_no", "old_amount", "new_amount")


def settled_period_changes(transactions: DataFrame, ledger: DataFrame, checkpoints: DataFrame,
                           cutoff: dt.date) -> DataFrame:
    """Per account, what an export changes on or before the checkpoint date.

    Added rows are export rows whose key is not stored, vanished rows are reconciled rows from ``cutoff`` on
    that the export no longer lists.  Either kind breaks a balance that was already settled.
    """
    added = new_transactions(transactions, ledger).select("account", "transaction_date", "amount", F.lit(1).alias("way"))
    gone = stale_transactions(ledger, transactions).where(F.col("reconciled") & (F.col("transaction_date") >= cutoff)) \
        .select("account", "transaction_date", "amount", F.lit(-1).alias("way"))
    settled = checkpoints.select("account", "last_reconciled_date")
    rows = added.unionByName(gone).join(settled, "account").where("transaction_date <= last_reconciled_date")

    def total(way: int):
        return F.coalesce(F.sum(F.when(F.col("way") == way, F.col("amount"))), F.lit(0)).cast(MONEY)

    return rows.groupBy("account", "last_reconciled_date").agg(
        F.count_if(F.col("way") == 1).alias("added_count"), total(1).alias("added_total"),
        F.count_if(F.col("way") == -1).alias("vanished_count"), total(-1).alias("vanished_total")) \
        .withColumn("net_change", (F.col("added_total") - F.col("vanished_total")).cast(MONEY))


def returning_deletions(before: DataFrame, after: DataFrame, transactions: DataFrame) -> DataFrame:
    """Rows of ``before`` missing from ``after`` that the next import of the export would bring back.

    ``copies`` is how many export rows carry the deleted row's key.  A key that is still stored is not
    imported again.
    """
    deleted = before.join(after.select("id"), "id", "left_anti") \
        .withColumn("_statement", F.coalesce("original_statement", F.lit("")))
    key = ["transaction_date", "_statement", "amount", "account"]
    kept = keyed_ledger(after).select(*IMPORT_KEY).distinct().withColumnRenamed("original_statement", "_statement")
    listed = transactions.groupBy(*IMPORT_KEY).agg(F.count(F.lit(1)).alias("copies")) \
        .withColumnRenamed("original_statement", "_statement")
    return deleted.join(kept, key, "left_anti").join(listed, key) \
        .select("id", "account", "transaction_date", "merchant", "amount", "copies")


# --- ledger updates --------------------------------------------------------------

def append_transactions(ledger: DataFrame, new: DataFrame,
                        import_date: Optional[dt.date] = None) -> DataFrame:
    """The ledger with ``new`` rows appended as ``numbered_transactions`` makes them."""
    return ledger.select(*LEDGER_COLUMNS).unionByName(numbered_transactions(ledger, new, import_date))


def numbered_transactions(ledger: DataFrame, new: DataFrame, import_date: Optional[dt.date] = None) -> DataFrame:
    """``new`` rows as open ledger rows with fresh ids.

    The k-th new row in (import key columns, line_no) order gets id
    max(stored id) + k.  ``ledger`` holds the stored ids, also those of rows about to be deleted, so
    no deleted row's id is given out again.  Numbering is a distributed global row number, so a
    large import is not funnelled through one task.
    """
    numbered = row_number_within(new, [], [*IMPORT_KEY, "line_no"], out="_k")
    max_id = ledger.select(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()
    return numbered.select(
        (max_id + F.col("_k")).cast("long").alias("id"),
        "transaction_date", "merchant", "category", "account", "original_statement", "amount",
        F.lit(False).alias("reconciled"),
        F.lit(import_date).cast("date").alias("import_date"),
        F.lit(None).cast("date").alias("reconcile_date"))


def expired_open_items(ledger: DataFrame, cutoff: dt.date) -> DataFrame:
    """Open rows dated strictly before the cutoff."""
    return ledger.where(~F.col("reconciled") & (F.col("transaction_date") < F.lit(cutoff)))


def purge_expired(ledger: DataFrame, cutoff: dt.date) -> DataFrame:
    """The ledger without open rows dated before the cutoff; old reconciled rows stay."""
    expired = ~F.col("reconciled") & (F.col("transaction_date") < F.lit(cutoff))
    return ledger.where(~expired)


def delete_stale(ledger: DataFrame, transactions: DataFrame, mode: str = "none",
                 selected_ids: Optional[DataFrame] = None) -> DataFrame:
    """Delete stale rows: ``all`` of them, ``none``, or the ``select``ed ids among them."""
    if mode == "none":
        return ledger
    if mode == "all":
        return matched_transactions(ledger, transactions).select(*LEDGER_COLUMNS)
    if mode == "select":
        if selected_ids is None:
            raise ValueError("mode 'select' needs selected_ids")
        stale_ids = stale_transactions(ledger, transactions).select("id")
        doomed = stale_ids.join(selected_ids.select("id").distinct(), "id", "left_semi")
        return ledger.join(doomed, "id", "left_anti").select(*LEDGER_COLUMNS)
    raise ValueError(f"unknown stale-row mode {mode!r}")


def snapshot_changes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Keys whose row count differs between two typed exports, over the older one's dates."""
    bounds = older.agg(F.min("transaction_date").alias("_lo"), F.max("transaction_date").alias("_hi"))
    key = ["account", "transaction_date", "original_statement", "amount"]

    def counts(df: DataFrame, name: str) -> DataFrame:
        # bounds is a single row, so the broadcast is bounded.
        within = df.join(F.broadcast(bounds), F.col("transaction_date").between(F.col("_lo"), F.col("_hi")))
        return within.groupBy(*key).agg(F.count(F.lit(1)).alias(name))

    joined = counts(older, "old_count").join(counts(newer, "new_count"), key, "full_outer")
    filled = joined.select(*key, F.coalesce("old_count", F.lit(0)).alias("old_count"),
                           F.coalesce("new_count", F.lit(0)).alias("new_count"))
    return filled.where(F.col("old_count") != F.col("new_count"))


def renamed_accounts(ledger: DataFrame, transactions: DataFrame) -> DataFrame:
    """Accounts whose vanished stored rows the export lists, otherwise equal, under another account's name.

    Rows without a statement never count.  ``still_listed`` is false where the stored name is gone from the
    export, which points to a rename.  Equal rows are counted before the join.
    """
    rest = ["transaction_date", "original_statement", "amount"]
    gone = keyed_ledger(stale_transactions(ledger, transactions)).where("original_statement != ''") \
        .groupBy(*rest, F.col("account").alias("stored_account")).agg(F.count(F.lit(1)).alias("rows"))
    new = new_transactions(transactions, ledger).select(*rest, F.col("account").alias("export_account")).distinct()
    moved = gone.join(new, rest).where("stored_account != export_account").groupBy("stored_account", "export_account").agg(
        F.sum("rows").alias("moved_count"), F.sum(F.col("amount") * F.col("rows")).cast(MONEY).alias("moved_total"))
    stored = ledger.groupBy(F.col("account").alias("stored_account")).agg(F.count(F.lit(1)).alias("stored_count"))
    listed = transactions.select(F.col("account").alias("stored_account"), F.lit(True).alias("listed")).distinct()
    return moved.join(stored, "stored_account").join(listed, "stored_account", "left").select(
        "stored_account", "export_account", "moved_count", "moved_total", "stored_count",
        F.coalesce("listed", F.lit(False)).alias("still_listed"))
