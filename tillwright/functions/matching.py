"""Case-insensitive substring matching between two tables without a cross join.

Sub-account rules say "an account whose name contains this text".  Testing
every account against every rule is a cross join.  Instead each rule is keyed
by the first ``GRAM`` characters of its lower-cased pattern (the whole pattern
when shorter), each name emits every substring of those keys' lengths once,
and the two sides meet in an equi-join on that key.  Every name that contains
a pattern also contains the pattern's key, so the join finds every true pair;
a final ``contains`` test removes the pairs that share only the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 8


def _name_grams(names: DataFrame, name_col: str, patterns: DataFrame) -> DataFrame:
    """Each name with its distinct substrings that are as long as the key of some pattern."""
    lengths = patterns.select(F.collect_set(F.length("_gram"))).scalar()
    low = names.select(name_col, F.lower(F.col(name_col)).alias("_low"), lengths.alias("_lengths"))
    starts = F.sequence(F.lit(1), F.length("_low") + 1)
    grams = F.flatten(F.transform("_lengths", lambda n: F.transform(starts, lambda at: F.col("_low").substr(at, n))))
    return low.select(name_col, "_low", F.explode(F.array_distinct(grams)).alias("_gram"))


def contains_pairs(names: DataFrame, name_col: str, patterns: DataFrame, pattern_col: str) -> DataFrame:
    """Every (name, pattern row) pair where the name contains the pattern, case ignored.

    ``names`` should hold distinct names; ``patterns`` keeps all its columns.
    """
    low_pat = F.lower(F.col(pattern_col))
    keyed = patterns.withColumn("_gram", F.substring(low_pat, 1, GRAM)) \
                    .withColumn("_low_pattern", low_pat)
    joined = _name_grams(names.select(name_col).distinct(), name_col, keyed).join(keyed, "_gram")
    return joined.where(F.col("_low").contains(F.col("_low_pattern"))) \
                 .drop("_gram", "_low", "_low_pattern")
