import random
from collections import Counter
from itertools import count, groupby

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from tests.helpers import collect_sorted_rows, table
from tests.llm.brute_force import get_executed_plan, with_conflicting_columns
from tillwatch.llm.mixing import MixTarget, choose_exponent, mix_sources, plan_mix
from tillwatch.llm.queries import source_mix

DOCS_SCHEMA = "doc_id long, text string, source string"
SIZES = np.array([1_000_000, 50_000, 2_000])
ONE_EACH = np.ones(3, int)


def spark_xxhash64(*values: bytes) -> int:
    """Reproduce Spark's `xxhash64`, which uses each value's hash as the seed for the next."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return (state + 2**63) % 2**64 - 2**63


def simulate_budgeted_read(
    source: str, token_counts: dict[int, int], n_blocks: int, budget: int
) -> list[tuple[int, int]]:
    """Return the (doc_id, epoch) pairs sampled by reading the permuted blocks in order until the budget runs out."""
    seed, sampled = bytes(4), []
    doc_hashes = {
        doc_id: spark_xxhash64(seed, doc_id.to_bytes(8, "little"))
        for doc_id in token_counts
    }
    for epoch in count():
        prefix = seed, source.encode(), epoch.to_bytes(8, "little")
        for block in sorted(
            range(n_blocks),
            key=lambda block: spark_xxhash64(*prefix, block.to_bytes(8, "little")),
        ):
            for doc_id in sorted(
                (
                    doc_id
                    for doc_id in token_counts
                    if doc_hashes[doc_id] % n_blocks == block
                ),
                key=doc_hashes.get,
            ):
                budget -= token_counts[doc_id]
                if budget < 0:
                    return sampled
                sampled.append((doc_id, epoch))


def compute_source_weights(target: MixTarget) -> np.ndarray:
    raw_weights = SIZES ** choose_exponent(SIZES, ONE_EACH, SIZES.sum(), target)
    return raw_weights / raw_weights.sum()


def test_exponent_meets_target_entropy():
    weights = compute_source_weights(MixTarget(entropy=0.6, max_epochs=1_000))
    assert -(weights * np.log(weights)).sum() / np.log(3) == pytest.approx(0.6)


def test_max_epochs_takes_precedence_over_target_entropy():
    assert (
        compute_source_weights(MixTarget(entropy=0.99, max_epochs=3))
        * SIZES.sum()
        / SIZES
    ).max() == pytest.approx(3)


def test_mix_above_target_entropy_is_unchanged():
    assert choose_exponent(SIZES, ONE_EACH, SIZES.sum(), MixTarget(entropy=0.1)) == 1


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="more than 2 epochs"):
        choose_exponent(SIZES, ONE_EACH, 3 * SIZES.sum(), MixTarget(max_epochs=2))


def test_sampling_matches_sequential_read_of_permuted_blocks(spark):
    rng = random.Random(3)
    sources = ["web"] * 900 + ["books"] * 150 + ["code"] * 40 + ["letters"] * 3
    docs = [
        (doc_id, "word " * rng.randrange(80), source)
        for doc_id, source in enumerate(sources)
    ]
    target = MixTarget(entropy=0.95, max_epochs=5, block_tokens=300)
    df = table(spark, docs, DOCS_SCHEMA)
    plan = plan_mix(df, target).collect()
    mixed_df = mix_sources(df.repartition(7), target)
    sampled_rows = mixed_df.collect()

    assert sum(row.weight for row in plan) == pytest.approx(1)
    assert max(row.budget / row.source_tokens for row in plan) == pytest.approx(
        5, abs=0.02
    )
    expected = []
    for row in plan:
        token_counts = {
            doc_id: len(text.split()) + 1
            for doc_id, text, source in docs
            if source == row.source
        }
        expected += simulate_budgeted_read(
            row.source, token_counts, row.blocks, row.budget
        )
    assert sorted((row.doc_id, row.epoch) for row in sampled_rows) == sorted(expected)

    blocks = [
        (row.source, row.epoch, row.block)
        for row in sorted(sampled_rows, key=lambda row: row.position)
    ]
    assert len(list(groupby(blocks))) == len(set(blocks))


def test_single_source_returns_each_document_once(spark):
    docs = [(doc_id, "a b c", "only") for doc_id in range(50)]
    mixed_df = mix_sources(table(spark, docs, DOCS_SCHEMA), tokens=col("doc_id"))
    assert collect_sorted_rows(mixed_df.select("doc_id", "text", "source")) == docs


def test_edge_case_documents(spark):
    docs = [(doc_id, "a b c d", "large") for doc_id in range(300)]
    docs += [
        (300, None, None),
        (301, "", None),
        (302, "x", "twins"),
        (302, "x", "twins"),
        (None, "y", ""),
    ]
    docs += [(303, "word " * 200_000, "giant")]
    df = with_conflicting_columns(
        table(spark, docs, DOCS_SCHEMA), "tokens", "epoch", "weight", "block", "left"
    )
    mixed_df = mix_sources(df, MixTarget(max_epochs=3))
    sample_counts = Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
    assert [sample_counts[doc_id] for doc_id in (300, 301, None)] == [3, 3, 3]
    assert sample_counts[302] in (4, 6) and sample_counts[303] == 0
    assert mixed_df.first().tokens == "extra"


def test_empty_table(spark):
    assert mix_sources(table(spark, [], DOCS_SCHEMA)).count() == 0


def test_query_does_not_shuffle_documents(spark, sample_dir):
    mixed_df = source_mix(spark, sample_dir)
    assert mixed_df.select("doc_id", "epoch").distinct().count() == mixed_df.count() > 0
    assert "Exchange hashpartitioning" not in get_executed_plan(mixed_df)
