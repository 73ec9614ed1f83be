from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from tests.helpers import collect_sorted_rows, table
from tests.llm.brute_force import with_conflicting_columns
from tillwatch.llm.pieces import decode, load_vocabulary
from tillwatch.scratch import materialize
from tillwatch.sources.parquet import read_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ORIGINAL, COPY, NEAR_COPY, QUOTING, JUNK, NULL_TEXT, REPEATED = range(10**9, 10**9 + 7)


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory) -> str:
    """Write the sample documents, with a third assigned to one source, plus synthetic cases for every stage."""
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    words = "the river runs to a sea and boats of oak lie in its mouth with nets for herring.".split()
    prose = " ".join(
        words[i**3 // 7 % 1009 % len(words)] + "abcdefg"[: i % 8] for i in range(1_500)
    )
    shared_line = "This notice is in two of the documents."
    cases = [
        (ORIGINAL, f"{prose}\n{shared_line}"),
        (COPY, f"{prose}\n{shared_line}"),
        (NEAR_COPY, f"{prose} again."),
        (QUOTING, f"{shared_line}\nThe rest of it is its own."),
        (JUNK, "WIN!! BIG!! NOW!! " * 40),
        (NULL_TEXT, None),
        (REPEATED, "This row is in the table twice."),
        (REPEATED, "This row is in the table twice."),
        (None, "This row has no id at all."),
    ]
    rows = [
        row | {"source": "hot"} if row["doc_id"] % 3 == 0 else row
        for row in docs.to_pylist()
    ]
    rows += [{"doc_id": doc_id, "text": text} for doc_id, text in cases]
    data_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.Table.from_pylist(rows, docs.schema), data_dir / "documents.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, corpus_dir) -> dict:
    docs = read_table(spark, corpus_dir, "documents")
    results = {}
    for name, stage in STAGES:
        input_df = with_conflicting_columns(
            docs, "keep", "n_dropped", "component_id", "epoch", "token_ids"
        )
        docs = results[name] = materialize(stage(spark, input_df, corpus_dir))
    return results


def get_test_case_ids(docs) -> list[int]:
    return [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            docs.filter(f"doc_id IS NULL OR doc_id >= {ORIGINAL}").select("doc_id")
        )
    ]


def test_intermediate_stages_return_documents_schema(spark, results):
    for name, _ in STAGES[:-1]:
        assert results[name].dtypes == table(spark, [], DOCUMENTS_SCHEMA).dtypes
        assert tuple(results[name].columns) == DOCUMENT_COLUMNS


def test_drops_low_quality_documents(results):
    assert get_test_case_ids(results["quality_classifier"]) == [
        None,
        ORIGINAL,
        COPY,
        NEAR_COPY,
        QUOTING,
        REPEATED,
        REPEATED,
    ]


def test_removes_duplicate_lines(results):
    assert results["line_dedup"].count() == results["quality_classifier"].count()
    shortened_df = results["line_dedup"].filter(f"doc_id IN ({COPY}, {QUOTING})")
    assert collect_sorted_rows(shortened_df.select("text", "n_chars")) == [
        ("", 0),
        ("The rest of it is its own.", 26),
    ]


def test_keeps_one_document_per_near_duplicate_group(results):
    assert get_test_case_ids(results["simhash_near_dedup"]) == [
        None,
        ORIGINAL,
        QUOTING,
        REPEATED,
    ]


def test_downsamples_dominant_source(results):
    def compute_hot_source_share(docs) -> float:
        source_counts = Counter(row.source for row in docs.select("source").collect())
        return source_counts["hot"] / source_counts.total()

    assert (
        compute_hot_source_share(results["source_mixing"])
        < compute_hot_source_share(results["simhash_near_dedup"]) - 0.05
    )
    assert results["source_mixing"].subtract(results["simhash_near_dedup"]).count() == 0


def test_run_output_decodes_to_mixed_documents(spark, corpus_dir, results):
    decoded_df = decode(corpus_pipeline.run(spark, corpus_dir), load_vocabulary())
    assert collect_sorted_rows(
        decoded_df.select("doc_id", "text")
    ) == collect_sorted_rows(results["source_mixing"].select("doc_id", "text"))


def test_empty_corpus(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
