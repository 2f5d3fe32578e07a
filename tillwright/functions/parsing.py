"""Column expressions that parse the text of landed exports and typed answers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.schemas import MONEY_SQL

# Accepted export date texts: ISO or US month/day/year, optionally followed by
# a space and a time of day, which is dropped.  Patterns end in \z, as $ also
# matches before a last line feed.
ISO_DATE = r"\d{4}-\d{2}-\d{2}"
US_DATE = r"\d{1,2}/\d{1,2}/\d{4}"
TIME_OF_DAY = r"( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?"
DATE_TEXT = rf"^({ISO_DATE}|{US_DATE}){TIME_OF_DAY}\z"

# A signed decimal amount: optional minus, digits, optional point with digits.
AMOUNT_TEXT = r"^-?\d+(\.\d+)?\z"

# A typed money value once '$', ',' and outer white space are removed:
# optional minus, digits and an optional point with one or two digits.
TYPED_MONEY = r"^-?\d+(\.\d{1,2})?\z"


def export_date(text: Column) -> Column:
    """The date named by an export date text, or null when it names none."""
    day_part = F.regexp_extract(text, DATE_TEXT, 1)  # empty where the text doesn't match
    return F.when(day_part.contains("-"), F.try_to_date(day_part, "yyyy-MM-dd")) \
        .when(day_part != "", F.try_to_date(day_part, "M/d/yyyy"))


def is_amount_text(text: Column) -> Column:
    return F.coalesce(text.rlike(AMOUNT_TEXT), F.lit(False))


def export_amount(text: Column) -> Column:
    """Amount text rounded half away from zero to cents; null when malformed."""
    return F.when(is_amount_text(text), text.try_cast(MONEY_SQL))


def invalid_reason(account: Column, date_text: Column, amount_text: Column) -> Column:
    """Why an export row cannot be imported: 'account', 'date', 'amount' or null."""
    return (F.when(account.isNull(), F.lit("account"))
            .when(export_date(date_text).isNull(), F.lit("date"))
            .when(export_amount(amount_text).isNull(), F.lit("amount")))


def typed_money(text: Column) -> Column:
    """Parse a reviewer-typed amount such as '$1,234.56'; null when unreadable."""
    cleaned = F.regexp_replace(F.translate(text, "$,", ""), r"^\s+|\s+$", "")
    return F.when(cleaned.rlike(TYPED_MONEY), cleaned.try_cast(MONEY_SQL))

