"""State round trips, import idempotence and the multiset diff."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import money
from tillwright.operators import ingest
from tillwright.schemas import EXPORT_ROWS, LEDGER, LEDGER_COLUMNS
from tillwright.sources.state import IncompleteStateError, StateStore, load_state, save_state
from tillwright.sources.tables import read_table

CUTOFF = dt.date(2023, 1, 1)


def test_save_and_reload_keeps_every_value(spark, small_dir, scratch):
    ledger = read_table(spark, small_dir, "ledger_rows")
    checkpoints = read_table(spark, small_dir, "checkpoint_rows")
    path = os.path.join(scratch, "state")
    save_state(ledger, checkpoints, path)
    got_ledger, got_cps = load_state(spark, path)
    assert got_ledger.schema == LEDGER
    assert sorted(map(tuple, got_ledger.collect())) == sorted(map(tuple, ledger.collect()))
    assert sorted(map(tuple, got_cps.collect())) == sorted(map(tuple, checkpoints.collect()))


def test_incomplete_state_is_refused(spark, small_dir, scratch):
    ledger = read_table(spark, small_dir, "ledger_rows")
    path = os.path.join(scratch, "half")
    ledger.write.parquet(os.path.join(path, "ledger"))
    with pytest.raises(IncompleteStateError):
        load_state(spark, path)


def test_missing_state_is_empty(spark, scratch):
    ledger, checkpoints = load_state(spark, os.path.join(scratch, "never-written"))
    assert ledger.count() == 0 and checkpoints.count() == 0
    assert ledger.schema == LEDGER


def test_store_versions_never_overwrite(spark, small_dir, scratch):
    store = StateStore(spark, os.path.join(scratch, "store"))
    ledger = read_table(spark, small_dir, "ledger_rows")
    checkpoints = read_table(spark, small_dir, "checkpoint_rows")
    assert store.save(ledger, checkpoints) == 1
    assert store.save(ledger.limit(3), checkpoints) == 2
    assert store.load()[0].count() == 3
    assert store.latest_committed() == 2


def _export(spark, rows):
    # made up for the test: one export file of three lines
    data = [("transactions-x.csv", dt.datetime(2024, 1, 2), i, d, "m", "c", "A", s, a) for i, (d, s, a) in enumerate(rows)]
    return spark.createDataFrame(data, EXPORT_ROWS)


def _ledger(spark, rows):
    data = [(i, dt.date.fromisoformat(d), "m", "c", "A", s, money(a), False, None, None) for i, (d, s, a) in enumerate(rows, 1)]
    return spark.createDataFrame(data, LEDGER)


def test_duplicate_keys_and_multiset_counts(spark):
    export = ingest.latest_transactions(_export(spark, [("2024-01-01", "X", "-3"), ("2024-01-01", "X", "-3")]))
    ledger = _ledger(spark, [("2024-01-01", "X", -3)])
    plain = ingest.import_counts(export, ledger).collect()[0]
    multi = ingest.import_counts_multiset(export, ledger).collect()[0]
    assert (plain.new_rows, plain.matched_pairs, plain.stale_rows) == (0, 2, 0)
    assert (multi.new_rows, multi.matched_rows, multi.stale_rows) == (1, 1, 0)


def test_changed_amount_is_new_and_stale(spark):
    export = ingest.latest_transactions(_export(spark, [("2024-01-01", "X", "-12.00")]))
    ledger = _ledger(spark, [("2024-01-01", "X", -10)])
    counts = ingest.import_counts(export, ledger).collect()[0]
    assert (counts.new_rows, counts.matched_pairs, counts.stale_rows) == (1, 0, 1)
    pair = ingest.amount_changes(export, ledger).collect()[0]
    assert (pair.old_amount, pair.new_amount) == (money(-10), money(-12))


def test_new_ids_follow_key_order(spark):
    export = ingest.latest_transactions(_export(spark, [("2024-01-03", "B", "1"), ("2024-01-02", "Z", "2"),
                                                        ("2024-01-02", "A", "3")]))
    ledger = _ledger(spark, [("2023-12-01", "old", 1)])
    out = ingest.append_transactions(ledger, ingest.new_transactions(export, ledger))
    got = [(r.id, r.original_statement) for r in out.orderBy("id").collect()]
    assert got == [(1, "old"), (2, "A"), (3, "Z"), (4, "B")]
    assert out.columns == LEDGER_COLUMNS


def test_quarantine_reasons(spark):
    # made-up raw lines, some deliberately broken
    raw = _export(spark, [("06/31/2023", "X", "1"), ("2023-06-30 00:00:00", "X", "N/A"), ("6/5/2023", "X", "12.345")])
    reasons = {r.line_no: r.reason for r in ingest.quarantine(raw).collect()}
    assert reasons == {0: "date", 1: "amount"}
    typed = ingest.normalize(raw).collect()
    assert [(r.transaction_date, r.amount) for r in typed] == [(dt.date(2023, 6, 5), money("12.35"))]
