"""Null-safe joins, in which null join keys match each other."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on `keys`, keeping the key columns from `left`.

    Unless the join is broadcast, each side gets its own shuffle, even if already aggregated by the same
    keys. Adaptive query execution needs that shuffle to split a skewed key.
    """
    right_key_names = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key))
        for key, right_key in right_key_names.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_key_names), join_conditions, how
    ).drop(*right_key_names.values())
