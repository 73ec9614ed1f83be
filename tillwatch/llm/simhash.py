"""Detect near-duplicate documents with SimHash (Charikar, 2002): similar texts' fingerprints differ in few bits."""

import re
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, xxhash64

from tillwatch.llm.components import with_component_id
from tillwatch.llm.decisions import join_decisions
from tillwatch.llm.hamming_join import HASH_BITS, MAX_NODE_VALUES, build_hamming_forest
from tillwatch.scratch import materialize

_HASH_SEED = 42

# Tokenize in chunks that end on word boundaries. Each chunk has too few shingles to overflow a 16-bit counter.
_TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,100000}\S*")


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for near-duplicate detection.

    Fingerprints are built from shingles of `shingle_words` words. Two texts are linked if the Hamming distance
    between their fingerprints is at most `max_distance`.
    """

    shingle_words: int = 4
    max_distance: int = 4
    node_values: int = MAX_NODE_VALUES


def _fingerprint_text(text: bytes, shingle_words: int) -> int:
    words, n_shingles, bit_counts = [], 0, np.zeros(HASH_BITS, np.int64)
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_words))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, HASH_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    if words and not n_shingles:
        return _fingerprint_text(b" ".join(words), len(words))
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def compute_fingerprint(text: Column, shingle_words: int) -> Column:
    """Return the SimHash of `text` as a long, with the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words`
    words is treated as a single shingle. Null texts and texts without words have fingerprint zero.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint_text(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash_udf(text.cast("binary"))


def _group_near_duplicates(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Assign rows to connected components, deduplicating fingerprints first so exact copies add no search cost."""
    fingerprint = compute_fingerprint(col("text"), settings.shingle_words).alias("node")
    fingerprints_df = materialize(
        docs.select("doc_id", xxhash64("text").alias("text_hash"), fingerprint)
    )
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    edges_df = build_hamming_forest(
        nodes_df, settings.max_distance, node_values=settings.node_values
    )
    return fingerprints_df.join(
        materialize(with_component_id(nodes_df, edges_df).drop("first_id")), "node"
    )


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    - Null, empty and blank texts have fingerprint zero and are linked like any other. Texts are never truncated.
    - Every row is grouped by its own text, including duplicate rows and rows with a null id. If all ids in a
      group are null, its `component_id` is null.
    - Columns other than `doc_id` and `text` are ignored. Empty input gives empty output.
    """
    return _group_near_duplicates(docs, settings).select(
        "doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest `doc_id`, unchanged, from each of the `near_duplicate_groups`.

    If several rows in a group share that id, or all its ids are null, only one of them is kept.
    """
    representatives = (
        _group_near_duplicates(docs, settings)
        .filter("doc_id <=> component_id")
        .groupBy("root", "doc_id")
    )
    representatives = materialize(
        representatives.agg(
            F.min("text_hash").alias("text_hash"), expr("count(*) > 1 AS is_repeated")
        )
    )
    join_keys = {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}
    unique_df, _ = join_decisions(
        docs, representatives.filter("NOT is_repeated"), join_keys, "left_semi"
    )
    if representatives.filter("is_repeated").isEmpty():
        return unique_df
    tied_df, _ = join_decisions(
        docs, representatives.filter("is_repeated"), join_keys, "left_semi"
    )
    return unique_df.union(tied_df.dropDuplicates(["doc_id", "text"]))
