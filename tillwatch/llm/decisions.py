"""Helpers for joining decisions computed on narrow tables back to an input DataFrame with any schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

from tillwatch.scratch import materialize


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def join_decisions(
    df: DataFrame,
    decisions_df: DataFrame,
    join_keys: Mapping[str, Column],
    how: str = "left",
) -> tuple[DataFrame, str]:
    """Join `decisions_df` to `df` as a single struct column, and return the result and that column's name.

    `join_keys` maps columns of `decisions_df` to expressions over `df`, compared with null-safe
    equality. The decisions are materialized first, so Spark knows their size and broadcasts them only
    if they are under the broadcast threshold; otherwise it shuffles both sides and splits skewed keys.
    """
    struct_name = unique_column_name(df, "decision")
    struct_df = materialize(decisions_df).select(struct("*").alias(struct_name))
    return (
        df.join(
            struct_df,
            [expr.eqNullSafe(col(struct_name)[key]) for key, expr in join_keys.items()],
            how,
        ),
        struct_name,
    )


def hash_128(value: Column | str) -> dict[str, Column]:
    """Return a 128-bit hash as the columns `hash_a` and `hash_b`. 64 bits would collide at a few billion values."""
    return {"hash_a": xxhash64(value), "hash_b": xxhash64(lit(1), value)}
