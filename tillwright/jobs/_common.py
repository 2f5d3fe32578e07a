"""Shared settings for the table-bound jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tillwright.sources.tables import Tables

# Rows dated before this day are outside reconciliation: the export side drops
# them and they are offered for purging from the ledger.
CUTOFF = dt.date(2023, 1, 1)


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)
