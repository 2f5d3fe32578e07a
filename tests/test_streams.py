"""Streams end where the batch jobs end, and a restarted stream neither loses nor repeats rows."""

import datetime as dt
import os

from tests.helpers import money, multiset
from tests.test_added_jobs import ledger_row
from tillwright.operators import balances as bal
from tillwright.operators import ingest, positions
from tillwright.schemas import BALANCES, CHECKPOINTS, EXPORT_ROWS, LEDGER
from tillwright.sources.state import StateStore
from tillwright.sources.tables import read_table
from tillwright.streaming import pipelines


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, BALANCES).coalesce(1).write.parquet(os.path.join(folder, name))


def test_late_rows_still_count(spark, scratch):
    landing = os.path.join(scratch, "landing")
    # made-up balance files arriving out of date order
    land(spark, landing, "f1", [(dt.date(2024, 3, 31), "A", money(10)), (dt.date(2024, 3, 30), "B", money(5))])
    land(spark, landing, "f2", [(dt.date(2024, 3, 1), "A", money(99)), (dt.date(2024, 3, 31), "A", money(12)),
                                (dt.date(2024, 4, 1), "B", None)])
    out, progress = os.path.join(scratch, "out"), os.path.join(scratch, "progress")
    got = pipelines.run_latest_balances(spark, f"{landing}/*", out, progress, max_files_per_trigger=1)
    assert multiset(got.collect()) == multiset([("A", dt.date(2024, 3, 31), money(12)),
                                                ("B", dt.date(2024, 3, 30), money(5))])
    land(spark, landing, "f3", [(dt.date(2024, 4, 2), "B", money(7))])
    again = pipelines.run_latest_balances(spark, f"{landing}/*", out, progress, max_files_per_trigger=1)
    assert multiset(again.collect()) == multiset([("A", dt.date(2024, 3, 31), money(12)),
                                                  ("B", dt.date(2024, 4, 2), money(7))])


def test_quarantine_stream_restarts_without_repeats(spark, small_dir, scratch):
    source = f"{small_dir}::export_rows.parquet"
    out, progress = os.path.join(scratch, "q"), os.path.join(scratch, "qp")
    first = pipelines.run_export_quarantine(spark, source, out, progress).count()
    second = pipelines.run_export_quarantine(spark, source, out, progress).count()
    want = ingest.quarantine(read_table(spark, small_dir, "export_rows")).count()
    assert first == second == want


def test_discrepancy_watch_equals_batch(spark, small_dir, scratch):
    ledger = read_table(spark, small_dir, "ledger_rows")
    cps = read_table(spark, small_dir, "checkpoint_rows")
    balances = read_table(spark, small_dir, "balance_rows")
    got = pipelines.run_discrepancy_watch(spark, f"{small_dir}::balance_rows.parquet", ledger, cps,
                                          os.path.join(scratch, "w"), os.path.join(scratch, "wp"))
    want = positions.account_discrepancies(ledger, cps, balances)
    assert multiset(got.collect()) == multiset(want.collect())
    assert multiset(bal.latest_balance(balances).collect()) == multiset(
        pipelines.run_latest_balances(spark, f"{small_dir}::balance_rows.parquet", os.path.join(scratch, "l"),
                                      os.path.join(scratch, "lp")).collect())


def test_import_stream_is_idempotent(spark, small_dir, scratch):
    ledger = read_table(spark, small_dir, "ledger_rows")
    cps = read_table(spark, small_dir, "checkpoint_rows")
    rules = read_table(spark, small_dir, "rollup_rules")
    root, progress = os.path.join(scratch, "state"), os.path.join(scratch, "sp")
    source = f"{small_dir}::export_rows.parquet"
    first = pipelines.run_import_exports(spark, source, root, progress, rules=rules, cutoff=dt.date(2023, 1, 1),
                                         initial_ledger=ledger, initial_checkpoints=cps)
    n = first.count()
    assert first.select("id").distinct().count() == n
    second = pipelines.run_import_exports(spark, source, root, progress, rules=rules, cutoff=dt.date(2023, 1, 1))
    assert second.count() == n


def test_an_export_in_parts_is_imported_as_one(spark, scratch):
    """A made-up export lists one charge twice; its two lines lie in different part files."""
    line = ("e1.csv", dt.datetime(2024, 3, 9), "2024-03-02", "m", "c", "A", "s", "7")
    for part in range(2):
        spark.createDataFrame([(*line[:2], part, *line[2:])], EXPORT_ROWS).coalesce(1) \
            .write.mode("append").parquet(f"{scratch}/landing/export_rows.parquet")
    ledger = spark.createDataFrame([ledger_row(1, dt.date(2024, 3, 1), 5, "A")], LEDGER)
    checkpoints = spark.createDataFrame([("A", money(100), dt.date(2024, 2, 1))], CHECKPOINTS)
    got = pipelines.run_import_exports(spark, f"{scratch}/landing::export_rows.parquet", f"{scratch}/state", f"{scratch}/p",
                                       initial_ledger=ledger, initial_checkpoints=checkpoints)
    assert sorted((r.id, r.amount) for r in got.collect()) == [(1, money(5)), (2, money(7)), (3, money(7))]
    assert StateStore(spark, f"{scratch}/state").versions() == [1, 2]


def test_live_discrepancies_whatever_arrives_first(spark, scratch):
    """Made-up files: a charge listed twice in the earliest file and once later, landing in three orders."""
    ledger = spark.createDataFrame([ledger_row(1, dt.date(2024, 3, 1), 5, "A")], LEDGER)
    checkpoints = spark.createDataFrame([("A", money(100), dt.date(2024, 2, 1))], CHECKPOINTS)

    def lines(name, hour, *rows):
        return [(name, dt.datetime(2024, 3, 9, hour), i, "2024-03-02", "m", "c", a, "s", amount) for i, (a, amount) in enumerate(rows)]

    files = [("exports", lines("e1", 1, ("A", "7"), ("A", "7"), ("A", "x")), EXPORT_ROWS),
             ("exports", lines("e2", 2, ("A", "7"), ("A", "1.5"), ("B", "3")), EXPORT_ROWS),
             ("balances", [(dt.date(2024, 3, 2), "A", money(120))], BALANCES),
             ("balances", [(dt.date(2024, 3, 1), "A", money(1)), (dt.date(2024, 3, 3), "B", money(1))], BALANCES)]
    for attempt, order in enumerate([(0, 1, 2, 3), (3, 1, 2, 0), (1, 2, 0, 3)]):
        root = os.path.join(scratch, str(attempt))
        for number, at in enumerate(order):
            folder, rows, schema = files[at]
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{folder}/f{number}")
            if number and {files[i][0] for i in order[:number + 1]} == {"exports", "balances"}:  # stop and start again
                got = pipelines.run_live_discrepancies(spark, f"{root}/exports/*", f"{root}/balances/*", ledger, checkpoints,
                                                       f"{root}/out", f"{root}/progress", max_files_per_trigger=1)
        assert sorted((r.account, r.open_count, r.open_total, r.discrepancy) for r in got.collect()) == [
            ("A", 4, money(20.5), money(-0.5)), ("B", 1, money(3), None)]


def test_changes_are_merged_at_intervals(spark, scratch):
    schema = pipelines.LATEST_BALANCE_SCHEMA
    handle = pipelines.upsert_batches(f"{scratch}/log", ["account"], schema, merge_every=3)
    for batch in range(8):
        rows = [(f"a{batch % 3}", dt.date(2024, 3, 1 + batch), money(batch)), (None, dt.date(2024, 3, 1), money(batch))]
        handle(spark.createDataFrame(rows, schema), batch)
        handle(spark.createDataFrame(rows, schema), batch)  # as after a restart
    got = {r.account: r.online_balance for r in pipelines.read_latest(spark, f"{scratch}/log", schema, ["account"]).collect()}
    assert got == {"a0": money(6), "a1": money(7), "a2": money(5), None: money(7)}
    assert {n for n in os.listdir(f"{scratch}/log") if n.startswith("merged")} == {"merged000000003", "merged000000006"}


def test_a_quarantine_without_files_is_empty(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    assert pipelines.run_export_quarantine(spark, f"{scratch}/landing", f"{scratch}/q", f"{scratch}/p").isEmpty()
