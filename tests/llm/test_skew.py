"""Joins on a skewed key (a third of the rows) must be split across tasks when broadcast joins are disabled."""

import pytest

from tests.helpers import LARGE_TABLE_CONF, settings
from tests.llm.brute_force import get_executed_plan
from tillwatch.llm.embedding_dedup import near_duplicate_vectors
from tillwatch.llm.mixing import mix_sources
from tillwatch.llm.simhash import near_duplicate_groups
from tillwatch.llm.url_filter import classify_captures


def judged(rows):
    entries = rows.selectExpr(
        "'l' AS list_name",
        "url AS target",
        "'block' AS action",
        "fetched_at AS listed_at",
    )
    return classify_captures(rows, entries)


@pytest.mark.parametrize(
    "operator", [near_duplicate_groups, mix_sources, near_duplicate_vectors, judged]
)
def test_join_splits_skewed_partitions(spark, operator):
    skewed_df = spark.range(9_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS kind",
        "xxhash64(id) AS doc_id",
        "doc_id AS vec_id",
        "string(kind) AS text",
        "string(kind % 400) AS source",
        "transform(sequence(1, 24), at -> float(hash(kind, at))) AS embedding",
        "0 AS label",
        "concat('http://site', kind % 400, '.test/') AS url",
        "timestamp_seconds(0) AS fetched_at",
    )
    with settings(
        spark,
        {
            **LARGE_TABLE_CONF,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        },
    ):
        result = operator(skewed_df).drop("embedding")
        result.collect()
    assert "skew=true" in get_executed_plan(result)
