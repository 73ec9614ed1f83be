"""Temperature-based source mixing, which keeps large sources from dominating small ones.

A source's weight is its token share raised to an exponent: 1 preserves the original mix, and 0 weights
all sources equally. The exponent is found by bisection. Each source is then hash-partitioned into blocks of
documents and sampled block by block, in a different order each epoch, until its token budget is exhausted.

Block assignment and ordering are derived from id hashes. Selecting documents therefore needs only one plan
row per source, which holds the sampling cutoff, and the texts never have to be sorted or numbered.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from tillwatch.llm.decisions import join_decisions
from tillwatch.operators.joins import null_safe_join
from tillwatch.operators.ordering import with_running_aggregates
from tillwatch.scratch import materialize

_BISECTION_ITERATIONS = 50

# Running totals over a source's blocks are computed in 1,024 sections, keyed by the top bits of the block rank.
_SECTION_SHIFT = 54


@dataclass(frozen=True)
class MixTarget:
    """Target distribution and limits for the source mix.

    The weights are flattened until their entropy reaches the fraction `entropy` of the uniform distribution's,
    or until any source would be read `max_epochs` times, whichever comes first. The mix contains at most
    `token_budget` tokens, which defaults to the corpus size. Blocks hold about `block_tokens` tokens each,
    and `seed` determines their contents and order.
    """

    entropy: float = 0.999
    max_epochs: float = 4.0
    token_budget: int | None = None
    block_tokens: int = 100_000
    seed: int = 0


def count_word_tokens() -> Column:
    """Count the whitespace-separated words in `text`, plus one end-of-document token."""
    return regexp_count(coalesce("text", lit("")), lit(r"\S+")) + 1


def _bisect(predicate: Callable[[float], bool], safe: float, wanted: float) -> float:
    """Return the value closest to `wanted` that satisfies `predicate`, assuming that `safe` satisfies it."""
    if predicate(wanted):
        return wanted
    for _ in range(_BISECTION_ITERATIONS):
        midpoint = (safe + wanted) / 2
        safe, wanted = (midpoint, wanted) if predicate(midpoint) else (safe, midpoint)
    return safe


def choose_exponent(
    sizes: np.ndarray, counts: np.ndarray, budget: int, target: MixTarget
) -> float:
    """Return the exponent that meets `target`, where `counts[i]` sources have `sizes[i]` tokens each."""
    if budget > target.max_epochs * (counts @ sizes):
        raise ValueError(
            f"a budget of {budget} tokens takes more than {target.max_epochs} epochs of the corpus"
        )

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (counts @ sizes**exponent)

    def meets_entropy_target(exponent: float) -> bool:
        return -counts @ (
            weights(exponent) * np.log(weights(exponent))
        ) >= target.entropy * math.log(counts.sum())

    def within_max_epochs(exponent: float) -> bool:
        return (weights(exponent) * budget / sizes).max() <= target.max_epochs

    return max(
        _bisect(meets_entropy_target, safe=0.0, wanted=1.0),
        _bisect(within_max_epochs, safe=1.0, wanted=0.0),
    )


def _compute_source_budgets(doc_sizes: DataFrame, target: MixTarget) -> DataFrame:
    """Compute the weight, token budget, block count and last epoch of each source.

    Only the distinct source sizes are collected to the driver. For N tokens there are at most sqrt(2N) of them.
    """
    totals = materialize(
        doc_sizes.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
    )
    histogram = (
        totals.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes, counts = (column.to_numpy() for column in histogram.columns)
    budget = int(counts @ sizes) if target.token_budget is None else target.token_budget
    exponent = choose_exponent(sizes, counts, budget, target) if len(sizes) else 1.0
    weight = F.pow("source_tokens", exponent) / float(counts @ sizes**exponent)
    return totals.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            # Add an epsilon so that floating-point error just below an integer doesn't lose a token.
            "budget": floor(weight * budget + 0.01),
            "blocks": ceil(col("source_tokens") / target.block_tokens),
        }
    ).withColumn("last_epoch", expr("budget div source_tokens"))


def _document_rank(target: MixTarget) -> Column:
    return xxhash64(lit(target.seed), "doc_id")


def _block_rank(target: MixTarget, epoch: Column, block: Column) -> Column:
    return xxhash64(lit(target.seed), "source", epoch, block)


def plan_mix(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Return one row per `source` with its `source_tokens`, `exponent`, `weight`, `budget` and sampling cutoff.

    Sampling stops in `last_epoch`, at the first document that exceeds the budget; `stop` holds its block rank and
    document rank. `tokens` is the per-document token count. It defaults to `count_word_tokens` and is at least 1.
    """
    n_tokens = greatest(count_word_tokens() if tokens is None else tokens, lit(1)).cast(
        "long"
    )
    sizes = materialize(
        docs.select(
            "source",
            _document_rank(target).alias("document_rank"),
            n_tokens.alias("tokens"),
        )
    )
    budgets = materialize(_compute_source_budgets(sizes, target))
    ranked = null_safe_join(sizes, budgets, ["source"]).withColumns(
        {
            "block_rank": _block_rank(
                target, col("last_epoch"), pmod("document_rank", "blocks")
            ),
            "left": col("budget") % col("source_tokens"),
        }
    )
    blocks = with_running_aggregates(
        materialize(
            ranked.groupBy("source", "left", "block_rank").agg(
                F.sum("tokens").alias("tokens")
            )
        ),
        {"spent": col("tokens")},
        keys=["source"],
        position=col("block_rank"),
        section=shiftright("block_rank", _SECTION_SHIFT),
    )
    crosses_budget = "spent > left AND spent - tokens <= left"
    cutoff_blocks = blocks.filter(crosses_budget).selectExpr(
        "source", "block_rank", "left - spent + tokens AS left"
    )
    cutoffs = (
        null_safe_join(
            ranked.drop("left"), materialize(cutoff_blocks), ["source", "block_rank"]
        )
        .groupBy("source", "left", "block_rank", "document_rank")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn(
            "spent",
            F.sum("tokens").over(Window.partitionBy("source").orderBy("document_rank")),
        )
        .filter(crosses_budget)
        .select("source", struct("block_rank", "document_rank").alias("stop"))
    )
    return null_safe_join(budgets, cutoffs, ["source"])


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Return a row each time a document is sampled, with the source `weight`, `epoch`, `block` and `position`.

    Sorting by `position` gives a training order: blocks stay contiguous, each epoch is shuffled differently, and
    sources are interleaved evenly. Each source falls short of its budget by less than one document.

    - A null source is treated like any other. Null or empty text counts as one token; long texts count in full.
    - Within a source, rows with the same id or a null id are sampled together, and each counts toward the budget.
    - Other columns pass through unless an output column overwrites them. Empty input gives empty output.
    """
    joined, plan_col = join_decisions(
        docs, plan_mix(docs, target, tokens), {"source": col("source")}, "inner"
    )
    plan, epoch = col(plan_col), col("epoch")
    block = pmod(_document_rank(target), plan.blocks)
    block_rank = _block_rank(target, epoch, block)
    sort_key = struct(
        block_rank.alias("block_rank"), _document_rank(target).alias("document_rank")
    )
    position = (epoch + block_rank / 2.0**64 + 0.5) * plan.source_tokens / plan.budget
    return (
        joined.withColumn("epoch", explode(sequence(lit(0), plan.last_epoch)))
        .filter((epoch < plan.last_epoch) | (sort_key < plan.stop))
        .withColumns({"weight": plan.weight, "block": block, "position": position})
        .drop(plan_col)
    )
