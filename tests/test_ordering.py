import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tests.helpers import collect_sorted_rows, settings, table
from tillwatch.operators.ordering import (
    number_rows,
    number_sorted_rows,
    number_parquet_rows,
    with_running_aggregates,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_row_numbers_follow_input_order_across_empty_partitions(spark):
    expected_ids = [number for number in range(1_000) if number < 130 or number > 700]
    numbered = number_rows(
        spark.range(1_000, numPartitions=10).filter("id < 130 OR id > 700")
    )
    assert numbered.total == len(expected_ids)
    assert collect_sorted_rows(numbered.rows.select("row_no", "id")) == list(
        enumerate(expected_ids)
    )


def test_between_returns_exactly_the_requested_range(spark):
    numbered = number_rows(spark.range(100, numPartitions=10))
    for start, stop in [
        (0, 1),
        (9, 11),
        (10, 20),
        (15, 85),
        (99, 500),
        (40, 40),
        (100, 110),
    ]:
        assert collect_sorted_rows(numbered.between(start, stop)) == [
            (n, n) for n in range(start, min(stop, 100))
        ]


def test_parquet_rows_are_numbered_in_file_order(spark, tmp_path):
    spark.range(100, numPartitions=4).write.parquet(str(tmp_path / "rows"))
    numbered = number_parquet_rows(spark.read.parquet(str(tmp_path / "rows")))
    assert collect_sorted_rows(numbered.rows) == [(n, n) for n in range(100)]
    assert collect_sorted_rows(numbered.between(20, 60)) == [
        (n, n) for n in range(20, 60)
    ]


def test_numbering_does_not_overwrite_input_columns(spark):
    assert collect_sorted_rows(number_rows(spark.range(5, 6).toDF("_id")).rows) == [
        (5, 0)
    ]
    with pytest.raises(ValueError, match="row_no"):
        number_rows(spark.range(1).toDF("Row_No"))


def test_numbering_handles_empty_input(spark):
    numbered = number_sorted_rows(spark.range(0), ["id"])
    assert (numbered.total, numbered.rows.count(), numbered.between(0, 5).count()) == (
        0,
        0,
        0,
    )


@pytest.mark.parametrize("known_total", [None, 150])
def test_sorted_numbering_orders_by_code_point_with_nulls_first(spark, known_total):
    sorted_values = [
        value for value in (None, "", "B", "a", "￮", "😀") for _ in range(25)
    ]
    unsorted_df = table(
        spark,
        [(value,) for value in random.Random(1).sample(sorted_values, 150)],
        "value string",
    )
    with settings(spark, NO_COALESCE_CONF):
        numbered = number_sorted_rows(unsorted_df, ["value"], known_total)
    assert collect_sorted_rows(numbered.rows.select("row_no", "value")) == list(
        enumerate(sorted_values)
    )


def test_skewed_sort_key_is_split_across_tasks(spark):
    with settings(spark, NO_COALESCE_CONF):
        numbered = number_sorted_rows(
            spark.range(16_000, numPartitions=16).selectExpr("id > 15000 AS value"),
            ["value"],
        )
    block_sizes = [
        size for _, size in numbered.stored.groupBy("_block").count().collect()
    ]
    assert max(block_sizes) <= 4_000
    assert numbered.rows.select("row_no").distinct().count() == numbered.total == 16_000


@pytest.mark.parametrize(
    ("aggregate", "include_current"), [(F.sum, True), (F.min, False)]
)
def test_running_aggregate_matches_window_function(spark, aggregate, include_current):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([None, "hot", "hot", "hot", str(pos)]),
            pos,
            rng.choice([None, None, rng.randint(-pos * pos, 9)]),
        )
        for pos in rng.sample(range(-400, 400), 500)
    ]
    df = table(spark, rows, "key string, at int, value bigint")
    window = (
        Window.partitionBy("key")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, include_current - 1)
    )
    actual_df = with_running_aggregates(
        df,
        {"so_far": col("value")},
        keys=["key"],
        position=col("at"),
        section=floor(col("at") / 7),
        aggregate=aggregate,
        include_current=include_current,
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        df.withColumn("so_far", aggregate("value").over(window))
    )
