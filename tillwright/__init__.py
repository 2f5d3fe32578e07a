"""Ledger reconciliation on Spark.

The package reconciles stored transaction ledgers against reported daily
balances for any number of accounts at once.  Every operator is a function
from DataFrames to DataFrames; the ``jobs`` modules bind them to tables in a
folder of Parquet files.
"""

__version__ = "0.1.0"
