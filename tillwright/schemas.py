"""Explicit schemas for every table the engine reads or writes."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SQL = "decimal(18,2)"

EXPORT_ROWS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("file_time", T.TimestampType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("original_statement", T.StringType()),
    T.StructField("amount_text", T.StringType()),
])

LEDGER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("original_statement", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("reconciled", T.BooleanType()),
    T.StructField("import_date", T.DateType()),
    T.StructField("reconcile_date", T.DateType()),
])

BALANCES = T.StructType([
    T.StructField("balance_date", T.DateType()),
    T.StructField("account", T.StringType()),
    T.StructField("balance", MONEY),
])

CHECKPOINTS = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("last_reconciled_balance", MONEY),
    T.StructField("last_reconciled_date", T.DateType()),
])

ROLLUP_RULES = T.StructType([
    T.StructField("child_pattern", T.StringType()),
    T.StructField("parent_pattern", T.StringType()),
])

MANUAL_OPENINGS = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("balance_date", T.DateType()),
    T.StructField("balance_text", T.StringType()),
])

DECISIONS = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("ids", T.ArrayType(T.LongType())),
    T.StructField("id", T.LongType()),
    T.StructField("action", T.StringType()),
])

REJECTIONS = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("stage", T.StringType()),
])

SEARCH_OVERRIDES = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("max_size", T.IntegerType()),
])

SAVED_CHECKPOINTS = T.StructType([
    T.StructField("state_name", T.StringType()),
    T.StructField("saved_at", T.TimestampType()),
    *CHECKPOINTS.fields,
])

TABLES = {
    "saved_checkpoints": SAVED_CHECKPOINTS,
    "export_rows": EXPORT_ROWS,
    "ledger_rows": LEDGER,
    "balance_rows": BALANCES,
    "checkpoint_rows": CHECKPOINTS,
    "rollup_rules": ROLLUP_RULES,
    "manual_openings": MANUAL_OPENINGS,
    "decisions": DECISIONS,
    "rejections": REJECTIONS,
    "search_overrides": SEARCH_OVERRIDES,
}

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]
CHECKPOINT_COLUMNS = [f.name for f in CHECKPOINTS.fields]
