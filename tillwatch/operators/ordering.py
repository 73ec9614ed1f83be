"""Row numbering and running aggregates that avoid moving a whole table or key into a single partition."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from tillwatch.scratch import materialize

# Up to this many rows, sorting and numbering in a single task costs less than starting a shuffle.
SMALL_TABLE_ROWS = 200

# At 16 bytes per block, this caps the broadcast at 64 MB, enough for 500 TB of input in 128 MB splits.
_MAX_BROADCAST_BLOCKS = 4_000_000


@dataclass(frozen=True)
class NumberedRows:
    """Rows with a `row_no` from 0 to `total` - 1 that is stable across reads.

    `stored` has a `_block` column and a `_row_id` that is consecutive within each block. `blocks` has one
    row per `_block`: `_shift` is the offset from its row IDs to row numbers, and `_end` is its exclusive
    end row number. If `blocks` is None, the row IDs are the row numbers.
    """

    stored: DataFrame
    total: int
    blocks: pa.Table | None = None

    @property
    def rows(self) -> DataFrame:
        return _with_row_no(self.stored, self.blocks)

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the rows with `start` <= `row_no` < `stop`. The scan skips files outside that range."""
        stored, blocks = self.stored, self.blocks
        if blocks is not None and start < min(stop, self.total):
            block_ends = blocks["_end"].to_numpy()
            blocks = blocks[
                block_ends.searchsorted(start, "right") : block_ends.searchsorted(stop)
                + 1
            ]
            offsets = blocks["_shift"].to_numpy()
            stored = stored.filter(
                f"_row_id BETWEEN {start - offsets.max()} AND {stop - offsets.min()}"
            )
        return _with_row_no(stored, blocks).filter(
            f"row_no >= {start} AND row_no < {stop}"
        )


def _with_row_no(stored: DataFrame, blocks: pa.Table | None) -> DataFrame:
    if blocks is None:
        return stored.withColumnRenamed("_row_id", "row_no")
    if len(blocks) == 1:
        (block,) = blocks.to_pylist()
        with_offsets = stored.filter(col("_block") == block["_block"]).withColumn(
            "_shift", lit(block["_shift"])
        )
    else:
        offsets = stored.sparkSession.createDataFrame(blocks.drop_columns("_end"))
        with_offsets = stored.join(
            broadcast(offsets) if len(blocks) <= _MAX_BROADCAST_BLOCKS else offsets,
            "_block",
        )
    return with_offsets.withColumn("row_no", expr("_row_id + _shift")).drop(
        "_row_id", "_block", "_shift"
    )


def _number_blocks(stored: DataFrame, block_cols: Sequence[str]) -> NumberedRows:
    """Compute row offsets for the blocks identified and ordered by `block_cols`.

    Collects one row per block, roughly one per task, to the driver.
    """
    block_hash = xxhash64(*block_cols)
    block_sizes = stored.groupBy(*block_cols).agg(
        block_hash.alias("code"),
        F.max("_row_id").alias("last_id"),
        count("*").alias("size"),
    )
    blocks = block_sizes.toArrow().sort_by([(name, "ascending") for name in block_cols])
    if len(blocks["code"].unique()) < len(blocks):
        raise RuntimeError(
            "two blocks of rows have the same 64-bit hash; read the input in splits of another size"
        )
    block_ends = blocks["size"].to_numpy().cumsum()
    offsets = pa.table(
        {
            "_block": blocks["code"],
            "_end": block_ends,
            "_shift": block_ends - 1 - blocks["last_id"].to_numpy(),
        }
    )
    return NumberedRows(
        stored.withColumn("_block", block_hash).drop(*block_cols),
        int(block_ends.max(initial=0)),
        offsets,
    )


def number_rows(df: DataFrame) -> NumberedRows:
    """Materialize `df` and number its rows in their existing partition order, without shuffling them."""
    if "row_no" in map(str.lower, df.columns):
        raise ValueError("the rows have a column row_no of their own")
    position_cols = {
        "_order": spark_partition_id(),
        "_row_id": monotonically_increasing_id(),
    }
    return _number_blocks(materialize(df.withColumns(position_cols)), ["_order"])


def number_parquet_rows(parquet_df: DataFrame) -> NumberedRows:
    """Like `number_rows`, but for an unfiltered Parquet scan, which doesn't need to be materialized."""
    position_cols = {
        "_file": col("_metadata.file_path"),
        "_row_id": col("_metadata.row_index"),
    }
    return _number_blocks(parquet_df.withColumns(position_cols), ["_file"])


def number_sorted_rows(
    df: DataFrame, sort_cols: Sequence[str], known_total: int | None = None
) -> NumberedRows:
    """Number rows by `sort_cols`, ascending with nulls first. Ties are broken arbitrarily."""
    if known_total is not None and known_total <= SMALL_TABLE_ROWS:
        sorted_df = df.repartition(1).sortWithinPartitions(
            *dict.fromkeys([*sort_cols, *df.columns])
        )
        return NumberedRows(
            sorted_df.withColumn("_row_id", monotonically_increasing_id()), known_total
        )
    # Break ties by input partition ID so the sort can spread a skewed sort key across many tasks.
    return number_rows(
        df.withColumn("_tie", spark_partition_id())
        .orderBy(*sort_cols, "_tie")
        .drop("_tie")
    )


def with_running_aggregates(
    df: DataFrame,
    value_cols: Mapping[str, Column],
    *,
    keys: Sequence[str],
    position: Column,
    section: Column,
    aggregate: Callable[[str], Column] = F.sum,
    include_current: bool = True,
) -> DataFrame:
    """Add a running aggregate of each of `value_cols` over the key's rows up to the current `position`.

    Equivalent to a window partitioned by `keys` and ordered by `position`, but split into sections so that
    a skewed key is spread across many tasks. Each section starts with a carry row holding the aggregate of
    all earlier sections. `position` must be non-null and unique within a key, `section` must be
    non-decreasing in `position`, and `aggregate` must be able to merge its own partial results, as sum,
    min and max do.
    """
    df = df.withColumns({"_section": section, "_position": position, **value_cols})
    prior_sections_window = (
        Window.partitionBy(*keys)
        .orderBy("_section")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = (
        df.groupBy(*keys, "_section")
        .agg(*[aggregate(name).alias(name) for name in value_cols])
        .withColumns(
            {name: aggregate(name).over(prior_sections_window) for name in value_cols}
        )
        .filter(coalesce(*value_cols).isNotNull())
    )
    running_window = (
        Window.partitionBy(*keys, "_section")
        .orderBy(asc_nulls_first("_position"))
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        df.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(
            {name: aggregate(name).over(running_window) for name in value_cols}
        )
        .filter(col("_position").isNotNull())
        .drop("_section", "_position")
    )
