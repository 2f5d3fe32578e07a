"""Carry the ledger and checkpoint tables from run to run.

A saved state is a folder holding, in a folder of its own per attempt to save,
``ledger/`` and ``checkpoints/`` as Parquet and a ``_committed/`` marker that is
written only after both tables are complete.  Nothing is ever overwritten or
removed: a save that stopped part way stays beside the one that replaced it, and a
run can read one version while writing the next.  ``StateStore`` numbers the
versions under one root and loads the newest committed one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import Optional, Tuple

from pyspark.sql import DataFrame, SparkSession

from tillwright.schemas import CHECKPOINT_COLUMNS, CHECKPOINTS, LEDGER, LEDGER_COLUMNS

LEDGER_DIR = "ledger"
CHECKPOINTS_DIR = "checkpoints"
COMMIT_DIR = "_committed"


class IncompleteStateError(RuntimeError):
    """A saved state lacks a table or its commit marker."""


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER)


def empty_checkpoints(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], CHECKPOINTS)


def save_state(ledger: DataFrame, checkpoints: DataFrame, path: str,
               note: Optional[str] = None) -> str:
    """Write both tables under ``path``, then the commit marker.

    A committed state is never overwritten.  An incomplete save at ``path`` is left as it is and passed over.
    """
    spark = ledger.sparkSession
    if is_committed(spark, path):
        raise FileExistsError(f"a committed state already exists at {path}")
    attempt = f"{path}/{uuid.uuid4().hex}"
    ledger.select(*LEDGER_COLUMNS).write.parquet(f"{attempt}/{LEDGER_DIR}")
    checkpoints.select(*CHECKPOINT_COLUMNS).write.parquet(f"{attempt}/{CHECKPOINTS_DIR}")
    marker = spark.createDataFrame(
        [(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), note)], "saved_at timestamp, note string")
    marker.coalesce(1).write.json(f"{attempt}/{COMMIT_DIR}")
    return path


def complete_attempt(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> Optional[str]:
    """The folder under ``path`` of an attempt that finished, or None; the first by name if there are several."""
    for name in sorted(list_children(spark, path)):
        if path_exists(spark, f"{path}/{name}/{marker}"):
            return f"{path}/{name}"
    return None


def _committed_attempt(spark: SparkSession, path: str) -> Optional[str]:
    return complete_attempt(spark, path, f"{COMMIT_DIR}/_SUCCESS")


def is_committed(spark: SparkSession, path: str) -> bool:
    return _committed_attempt(spark, path) is not None


def load_state(spark: SparkSession, path: Optional[str]) -> Tuple[DataFrame, DataFrame]:
    """Load (ledger, checkpoints) saved under ``path``.

    With no path, or a path that was never written, the state is empty.  A
    folder that exists without a complete save raises ``IncompleteStateError``.
    """
    if path is None or not path_exists(spark, path):
        return empty_ledger(spark), empty_checkpoints(spark)
    saved = _committed_attempt(spark, path)
    if saved is None:
        raise IncompleteStateError(f"state under {path} is incomplete")
    ledger = spark.read.schema(LEDGER).parquet(f"{saved}/{LEDGER_DIR}")
    checkpoints = spark.read.schema(CHECKPOINTS).parquet(f"{saved}/{CHECKPOINTS_DIR}")
    return ledger, checkpoints


class StateStore:
    """Numbered state versions under one root folder: ``<root>/v000001``, ``v000002``, ..."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        found = []
        for name in list_children(self.spark, self.root):
            if name.startswith("v") and name[1:].isdigit():
                found.append(int(name[1:]))
        return sorted(found)

    def path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def latest_committed(self) -> Optional[int]:
        for version in reversed(self.versions()):
            if is_committed(self.spark, self.path(version)):
                return version
        return None

    def load(self) -> Tuple[DataFrame, DataFrame]:
        version = self.latest_committed()
        return load_state(self.spark, None if version is None else self.path(version))

    def save(self, ledger: DataFrame, checkpoints: DataFrame, note: Optional[str] = None) -> int:
        """Write a new version after every existing one (committed or not) and return its number."""
        existing = self.versions()
        version = (existing[-1] if existing else 0) + 1
        save_state(ledger, checkpoints, self.path(version), note)
        return version


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and read it back, cutting its lineage.

    When ``path`` already holds a complete write it is read as it is, so a run that stopped
    part way resumes after its last finished step.  Each attempt writes to a folder of its own.
    """
    spark = df.sparkSession
    done = complete_attempt(spark, path)
    if done is None:
        done = f"{path}/{uuid.uuid4().hex}"
        df.write.parquet(done)
    return spark.read.schema(df.schema).parquet(done)


__all__ = ["IncompleteStateError", "StateStore", "save_state", "load_state", "is_committed",
           "empty_ledger", "empty_checkpoints", "materialize", "path_exists"]
