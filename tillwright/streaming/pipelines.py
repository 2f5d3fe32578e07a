"""Structured Streaming versions of the engine's incremental jobs.

Streams read landed Parquet files (a folder, a file or a glob) and keep their
progress in a checkpoint folder, so a restarted stream neither loses nor
repeats rows.  Keyed results are kept as a log under an output folder: each
micro-batch writes only the rows of the keys that it changed, as ``v<number>``.
Now and then they are merged to one table.  A replayed batch finds its own
version complete and leaves it, so writes are idempotent.  ``read_latest`` returns each
key's newest row.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable, Optional, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwright.functions.lineage import cut
from tillwright.operators import ingest, positions
from tillwright.schemas import BALANCES, EXPORT_ROWS, LEDGER_COLUMNS, MONEY
from tillwright.sources.state import StateStore, complete_attempt, list_children, materialize, path_exists

VERSION_PREFIX = "v"
MERGED_PREFIX = "merged"


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """Stream Parquet files landing in a folder.

    ``source`` is a folder, optionally followed by ``::`` and a file-name glob
    that selects which tables of the folder belong to the stream.  A table may be a
    single file or a folder of part files.
    """
    folder, _, name_glob = source.partition("::")
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a path pattern, the name matches a folder too, and the files in it are all read.
    return reader.load(f"{folder}/{name_glob[:-1]}[{name_glob[-1]}]" if name_glob else folder)


def _versions(spark: SparkSession, out: str, prefix: str = VERSION_PREFIX) -> list[int]:
    names = list_children(spark, out)
    found = [int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit()]
    return sorted(v for v in found if complete_attempt(spark, _version_path(out, v, prefix)))


def _version_path(out: str, version: int, prefix: str = VERSION_PREFIX) -> str:
    return f"{out}/{prefix}{version:09d}"


def read_latest(spark: SparkSession, out: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Each key's newest row in a keyed result table (empty when nothing was written)."""
    merged = _versions(spark, out, MERGED_PREFIX)[-1:]
    parts = [(v, MERGED_PREFIX) for v in merged]
    parts += [(v, VERSION_PREFIX) for v in _versions(spark, out) if not merged or v > merged[0]]
    rows = spark.createDataFrame([], schema).withColumn("_version", F.lit(0))
    for version, prefix in parts:
        path = complete_attempt(spark, _version_path(out, version, prefix))
        rows = rows.unionByName(spark.read.schema(schema).parquet(path).withColumn("_version", F.lit(version)))
    newest = F.max_by(F.struct(*schema.fieldNames()), "_version").alias("_row")
    return rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(newest).select("_row.*")


def write_version(df: DataFrame, out: str, version: int) -> None:
    """Write a version once; a batch that is run again finds it complete and leaves it."""
    materialize(df, _version_path(out, version))


def upsert_batches(out: str, keys: Sequence[str], schema: T.StructType,
                   transform: Optional[Callable[[DataFrame], DataFrame]] = None, merge_every: int = 20):
    """A ``foreachBatch`` function that upserts each batch's rows into a keyed result table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = transform(batch) if transform else batch
        write_version(changed.select(*schema.fieldNames()), out, batch_id + 1)
        if (batch_id + 1) % merge_every == 0:
            materialize(read_latest(batch.sparkSession, out, schema, keys), _version_path(out, batch_id + 1, MERGED_PREFIX))

    return handle


def _start(writer, checkpoint: str):
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _run(writer, checkpoint: str) -> None:
    _finish(_start(writer, checkpoint))


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- latest balances ------------------------------------------------------------

LATEST_BALANCE_SCHEMA = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("balance_date", T.DateType()),
    T.StructField("online_balance", BALANCES["balance"].dataType),
])


def latest_balances_stream(balance_rows: DataFrame) -> DataFrame:
    """Streaming aggregate: per account, the greatest (date, balance) seen so far, late rows included."""
    top = balance_rows.where(F.col("balance").isNotNull()) \
        .groupBy("account").agg(F.max(F.struct("balance_date", "balance")).alias("_top"))
    return top.select("account", F.col("_top.balance_date").alias("balance_date"),
                      F.col("_top.balance").alias("online_balance"))


def run_latest_balances(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files_per_trigger: Optional[int] = None) -> DataFrame:
    stream = latest_balances_stream(read_stream(spark, source, BALANCES, max_files_per_trigger))
    writer = stream.writeStream.outputMode("update") \
        .foreachBatch(upsert_batches(out, ["account"], LATEST_BALANCE_SCHEMA))
    _run(writer, checkpoint)
    return read_latest(spark, out, LATEST_BALANCE_SCHEMA, ["account"])


# --- discrepancies as balances arrive ----------------------------------------------

def run_discrepancy_watch(spark: SparkSession, source: str, ledger: DataFrame, checkpoints: DataFrame,
                          out: str, checkpoint: str, max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """Keep account discrepancies current while balance rows stream in.

    The ledger and checkpoints are fixed; only accounts whose latest balance
    changed in a micro-batch are recomputed and upserted.
    """
    empty_balances = spark.createDataFrame([], BALANCES)
    start = positions.account_discrepancies(ledger, checkpoints, empty_balances)
    schema = start.schema
    if not _versions(spark, out):
        write_version(start, out, 0)
    totals = positions.open_totals(ledger)
    cp = checkpoints.select("account", F.col("last_reconciled_balance").alias("initial_balance"),
                            F.col("last_reconciled_date").alias("initial_date"))

    def recompute(latest: DataFrame) -> DataFrame:
        joined = totals.join(latest, "account").join(cp, "account", "left")
        discrepancy = (F.col("online_balance") - F.col("initial_balance") - F.col("open_total"))
        return joined.select("account", "initial_balance", "initial_date", "online_balance", "balance_date",
                             "open_count", "open_total",
                             discrepancy.cast(schema["discrepancy"].dataType).alias("discrepancy"))

    stream = latest_balances_stream(read_stream(spark, source, BALANCES, max_files_per_trigger))
    writer = stream.writeStream.outputMode("update") \
        .foreachBatch(upsert_batches(out, ["account"], schema, recompute))
    _run(writer, checkpoint)
    return read_latest(spark, out, schema, ["account"])


# --- discrepancies as transactions and balances arrive -------------------------------

FILE_KEY = ["account", "transaction_date", "original_statement", "amount", "file_time", "file_name"]


def run_live_discrepancies(spark: SparkSession, exports: str, balances: str, ledger: DataFrame, checkpoints: DataFrame,
                           out: str, checkpoint: str, cutoff: Optional[dt.date] = None,
                           max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """Account discrepancies while exports and balance reports both keep arriving, in any order.

    One stream counts, per file, the export rows whose key the ledger lacks; another keeps the latest
    balances.  Both go on at once, each with its own progress.  The result joins what they have found so far.
    """
    typed = ingest.normalize(read_stream(spark, exports, EXPORT_ROWS, max_files_per_trigger), cutoff, keep=("file_time", "file_name"))
    stored = ingest.keyed_ledger(ledger).select(*NEW_KEY).distinct()
    counted = typed.join(stored, NEW_KEY, "left_anti").groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("copies"))
    schema = T.StructType([*(typed.schema[k] for k in FILE_KEY), T.StructField("copies", T.LongType())])
    latest = latest_balances_stream(read_stream(spark, balances, BALANCES, max_files_per_trigger))
    running = [_start(rows.writeStream.outputMode("update").foreachBatch(upsert_batches(f"{out}/{name}", keys, columns)),
                      f"{checkpoint}/{name}")
               for name, rows, keys, columns in (("charges", counted, FILE_KEY, schema),
                                                 ("balances", latest, ["account"], LATEST_BALANCE_SCHEMA))]
    for query in running:
        _finish(query)
    return live_discrepancies(ledger, checkpoints, read_latest(spark, f"{out}/charges", schema, FILE_KEY),
                              read_latest(spark, f"{out}/balances", LATEST_BALANCE_SCHEMA, ["account"]))


def live_discrepancies(ledger: DataFrame, checkpoints: DataFrame, charges: DataFrame, latest: DataFrame) -> DataFrame:
    """Discrepancies over the ledger and the counted new charges; of each key, the earliest file's copies count."""
    added = charges.groupBy(*NEW_KEY).agg(F.min_by("copies", F.struct("file_time", "file_name")).alias("copies")) \
        .groupBy("account").agg(F.sum("copies").alias("open_count"), F.sum(F.col("amount") * F.col("copies")).alias("open_total"))
    totals = positions.open_totals(ledger).select("account", "open_count", "open_total").unionByName(added) \
        .groupBy("account").agg(F.sum("open_count").alias("open_count"), F.sum("open_total").cast(MONEY).alias("open_total"))
    start = checkpoints.select("account", F.col("last_reconciled_balance").alias("initial_balance"),
                               F.col("last_reconciled_date").alias("initial_date"))
    discrepancy = (F.col("online_balance") - F.col("initial_balance") - F.col("open_total")).cast(MONEY)
    return totals.join(start, "account", "left").join(latest, "account", "left").select(
        "account", "initial_balance", "initial_date", "online_balance", "balance_date", "open_count", "open_total",
        discrepancy.alias("discrepancy"))


# --- export quarantine -------------------------------------------------------------

QUARANTINE_COLUMNS = ["file_name", "line_no", "reason", "date_text", "account", "amount_text"]


def run_export_quarantine(spark: SparkSession, source: str, out: str, checkpoint: str,
                          max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """Append every invalid export row, with its reason, to a Parquet table (exactly once)."""
    rows = read_stream(spark, source, EXPORT_ROWS, max_files_per_trigger)
    bad = ingest.quarantine(rows).select(*QUARANTINE_COLUMNS)
    writer = bad.writeStream.outputMode("append").format("parquet").option("path", out)
    _run(writer, checkpoint)
    if not path_exists(spark, out):  # nothing has landed yet
        return spark.createDataFrame([], bad.schema)
    return spark.read.schema(bad.schema).parquet(out)


# --- transactions not yet stored ---------------------------------------------------

NEW_KEY = ["account", "transaction_date", "original_statement", "amount"]


def run_new_transactions(spark: SparkSession, source: str, ledger: DataFrame, out: str, checkpoint: str,
                         cutoff: Optional[dt.date] = None,
                         max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """Distinct valid export keys that no ledger row carries, with the first file time that carried them."""
    rows = read_stream(spark, source, EXPORT_ROWS, max_files_per_trigger)
    typed = ingest.normalize(rows, cutoff, keep=("file_time",))
    stored = ingest.keyed_ledger(ledger).select(*NEW_KEY).distinct()
    unseen = typed.join(stored, NEW_KEY, "left_anti")
    first = unseen.groupBy(*NEW_KEY).agg(F.min("file_time").alias("first_seen"))
    schema = T.StructType([*(typed.schema[k] for k in NEW_KEY), T.StructField("first_seen", T.TimestampType())])

    writer = first.writeStream.outputMode("update") \
        .foreachBatch(upsert_batches(out, NEW_KEY, schema))
    _run(writer, checkpoint)
    return read_latest(spark, out, schema, NEW_KEY)


# --- importing exports as they land ----------------------------------------------------

def run_import_exports(spark: SparkSession, source: str, state_root: str, checkpoint: str,
                       rules: Optional[DataFrame] = None, cutoff: Optional[dt.date] = None,
                       initial_ledger: Optional[DataFrame] = None,
                       initial_checkpoints: Optional[DataFrame] = None,
                       max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """Import each landed export into the ledger in landing order, one state version per export.

    Each export is a full snapshot.  Within a micro-batch, exports are taken in
    (file_time, file_name) order; the list of file names is the only thing the
    driver sees.  Stale rows stay (they are listed by the import, not deleted)
    and ids continue from the largest stored id.

    An export may lie in many part files.  A micro-batch takes all that have landed, so the export is
    compared with the ledger as a whole and the ledger is written once for it.  Limit the files per
    trigger only where every export is a single file.
    """
    store = StateStore(spark, state_root)
    if store.latest_committed() is None and initial_ledger is not None:
        store.save(initial_ledger, initial_checkpoints, note="initial state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.groupBy("file_name").agg(F.max("file_time").alias("file_time")) \
            .orderBy("file_time", "file_name").collect()
        for f in files:
            ledger, checkpoints = store.load()
            export = batch.where(F.col("file_name") == f["file_name"])
            typed = cut(_remapped(export, rules, cutoff))
            imported = ingest.append_transactions(ledger, ingest.new_transactions(typed, ledger))
            store.save(imported.select(*LEDGER_COLUMNS), checkpoints,
                       note=f"import {f['file_name']} (batch {batch_id})")

    rows = read_stream(spark, source, EXPORT_ROWS, max_files_per_trigger)
    _run(rows.writeStream.foreachBatch(handle), checkpoint)
    return store.load()[0]


def _remapped(export: DataFrame, rules: Optional[DataFrame], cutoff: Optional[dt.date]) -> DataFrame:
    typed = ingest.normalize(export, cutoff)
    if rules is None:
        return typed
    return ingest.remap_subaccounts(typed, rules) \
        .withColumn("account", F.col("mapped_account")).drop("mapped_account")


__all__ = ["run_latest_balances", "run_discrepancy_watch", "run_export_quarantine",
           "run_live_discrepancies", "run_new_transactions", "run_import_exports", "read_latest"]
