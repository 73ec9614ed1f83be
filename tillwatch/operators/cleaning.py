"""Clean raw bronze strings into typed silver values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.functions.text import strip_apostrophes, to_number
from tillwatch.functions.times import step_to_event_time
from tillwatch.schemas import REQUIRED_COLUMNS, SOURCE_FIELDS, require_columns

UNUSED_FIELDS = tuple(name for name in SOURCE_FIELDS if name not in REQUIRED_COLUMNS)

_QUOTED_FIELDS = ("customer", "gender", "merchant", "category")


def clean(bronze: DataFrame, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """Return one silver row per bronze row. Supports batch and streaming DataFrames.

    Strips apostrophes from the quoted fields, parses amount as a number (null if invalid), and drops source
    fields that detection doesn't use unless they are listed in `keep`. Other columns pass through unchanged.
    """
    drop_cols = [name for name in UNUSED_FIELDS if name not in keep]
    stripped_cols = {
        name: strip_apostrophes(name)
        for name in _QUOTED_FIELDS
        if name not in drop_cols
    }
    return (
        require_columns(bronze)
        .withColumns({**stripped_cols, "amount": to_number(col("amount"))})
        .drop(*drop_cols)
    )


def with_event_time(bronze: DataFrame) -> DataFrame:
    """Add an `event_time` column derived from `step`, dropping rows where it is null."""
    return bronze.withColumn("event_time", step_to_event_time(col("step"))).filter(
        col("event_time").isNotNull()
    )
