"""Predefined corpus jobs over a directory of Parquet tables. Each takes `(spark, data_dir)` and returns a DataFrame.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url, html) and
`embeddings` (vec_id, embedding, label), each stored as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    format_string,
    sha2,
    size,
    transform,
)

from tillwatch.llm.embedding_dedup import near_duplicate_vectors
from tillwatch.llm.line_dedup import drop_duplicate_lines
from tillwatch.llm.mixing import mix_sources
from tillwatch.llm.neighbours import build_index
from tillwatch.llm.pieces import encode, load_vocabulary
from tillwatch.llm.pii import RECOGNISERS, detect_pii
from tillwatch.llm.quality import fit_quality_model
from tillwatch.llm.simhash import near_duplicate_groups
from tillwatch.llm.warc import read_pages, write_warc
from tillwatch.scratch import scratch_path
from tillwatch.sources.parquet import read_table

# DuckDB SQL equivalent of `deduplicated_lines`.
DEDUPLICATED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
), keyed AS (
    SELECT *, translate(
        trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents and return total and dropped line counts and the remaining text's SHA-256."""
    deduplicated_df = drop_duplicate_lines(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        expr("sha2(coalesce(text, ''), 256) AS kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a rebalanced source mix, with one row per sampled document occurrence and its place in training order."""
    sampled_df = mix_sources(read_table(spark, data_dir, "documents"))
    return sampled_df.select("doc_id", "source", "weight", "epoch", "block", "position")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's masked text and PII spans, plus counts and a SHA-256 for spans of conclusive kinds."""
    conclusive_kinds = [
        recogniser.kind for recogniser in RECOGNISERS if recogniser.conclusive
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in conclusive_kinds
        ),
        sha2(format_spans(filter_spans(*conclusive_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        "masked_text",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's record metadata."""
    warc_dir = scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    pages_df = read_pages(spark, warc_dir, payloads=False)
    return pages_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "error",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return build_index(embeddings_df, scratch_path(spark, "index")).search(
        embeddings_df.filter("vec_id % 20 = 0"), k=20
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links to near duplicates with the same label, its group, and whether to keep it."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    encoded_df = encode(read_table(spark, data_dir, "documents"), load_vocabulary())
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trip")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality classifier to the corpus and return each document's score and whether to keep it."""
    docs = read_table(spark, data_dir, "documents")
    return fit_quality_model(docs).score(docs).select("doc_id", "quality_score", "keep")
