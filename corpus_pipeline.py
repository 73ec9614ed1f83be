"""Turn raw documents into training tokens: filter by quality, deduplicate lines and documents, mix sources, tokenize.

Each stage takes `(spark, docs, sf_dir)`. All but the last return exactly the columns of `documents`, so extra columns
are dropped. See each stage's operator for how nulls, duplicate rows and empty tables are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tillwatch.llm.line_dedup import drop_duplicate_lines
from tillwatch.llm.mixing import mix_sources
from tillwatch.llm.pieces import encode, load_vocabulary
from tillwatch.llm.quality import fit_quality_model
from tillwatch.llm.simhash import drop_near_duplicates
from tillwatch.scratch import scratch_folder, scratch_scope
from tillwatch.session import build_session, workload_defaults
from tillwatch.sources.parquet import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents and return those it accepts."""
    return fit_quality_model(docs).score(docs).filter("keep").select(*DOCUMENT_COLUMNS)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document, recomputing `n_chars` for the documents that change."""
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("n_chars"))
    return (
        drop_duplicate_lines(docs)
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group. Documents emptied by line deduplication form one group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the documents to rebalance the sources. Documents from a small source may be repeated."""
    return mix_sources(docs).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece token IDs."""
    return encode(docs, load_vocabulary()).select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "round_trip"
    )


STAGES = [
    ("quality_classifier", drop_junk),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written as Parquet to the shared scratch directory and read back, so losing an executor
    recomputes only part of one stage. A stage's intermediate tables and input are deleted once its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        stage_output = scratch_folder(spark, name)
        with scratch_scope(), workload_defaults(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(stage_output.path)
        if previous_output is not None:
            previous_output.remove()
        docs = spark.read.schema(result.schema).parquet(stage_output.path)
        previous_output = stage_output
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
