import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.helpers import get_file_mtimes, collect_sorted_rows, settings, table
from tests.llm.brute_force import (
    get_executed_plan,
    uses_python_udf,
    with_conflicting_columns,
)
from tillwatch.llm.line_dedup import (
    SORTED_BUCKET_SCAN_CONF,
    LineIndex,
    drop_duplicate_lines,
    compute_line_hashes,
)
from tillwatch.llm.queries import DEDUPLICATED_LINES_SQL, deduplicated_lines

DOCS_SCHEMA = "doc_id long, text string"


def compute_expected_rows(docs: list[tuple]) -> list[tuple]:
    """Deduplicate lines in pure Python. The first document in `docs` that contains a line keeps it."""
    first_doc_ids, rows = {}, []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        kept_lines = [
            line
            for line, key in zip(lines, keys)
            if doc_id is None
            or len(key) < 10
            or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        rows.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        deduplicated_lines(spark, sample_dir).toArrow(),
        run_sql(DEDUPLICATED_LINES_SQL, sample_dir),
    )


def test_edge_case_documents(spark):
    many_lines = [f"line number {i}" for i in range(60_000)]
    docs = [
        (None, "a shared notice\nonly without an id"),
        (-(2**63), "A Shared Notice\nshort\nA shared notice"),
        (1, " \ta shared NOTICE\r\nshort\n\nonly without an id\n"),
        (2, "a shared notice \nÉÉÉÉÉÉÉÉÉÉ\n" + "😀" * 9),
        (3, "éééééééééé\nÉÉÉÉÉÉÉÉÉÉ\n" + "😀" * 9),
        (4, None),
        (5, ""),
        (6, "a shared notice\nheld by twin rows"),
        (6, "a shared notice\nheld by twin rows"),
        (6, "held by twin rows\n\x0ba shared notice\x0c"),
        (7, "\n".join(many_lines[::2])),
        (8, "\n".join(many_lines)),
        (2**63 - 1, "held by twin rows"),
    ]
    extra_columns = ("line", "lines", "line_no", "hash_a", "text_hash")
    result = drop_duplicate_lines(
        with_conflicting_columns(
            table(spark, docs, DOCS_SCHEMA), *extra_columns, "n_lines"
        )
    )
    assert collect_sorted_rows(
        result.select("doc_id", "text", "n_lines", "n_dropped")
    ) == compute_expected_rows(docs)
    assert set(result.select(*extra_columns, "decision").first()) == {"extra"}
    assert not uses_python_udf(result)


@pytest.mark.parametrize("docs", [[], [(1, "short"), (2, None)]])
def test_corpus_without_long_lines(spark, docs):
    assert collect_sorted_rows(
        drop_duplicate_lines(table(spark, docs, DOCS_SCHEMA))
    ) == compute_expected_rows(docs)


def test_bounded_number_of_runs_covers_all_earlier_batches(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), fan_in=3)
    for batch_no in range(200):
        runs = index.runs_before(batch_no)
        covered_batches = [
            batch
            for level, run_no in runs
            for batch in range(run_no * 3**level, (run_no + 1) * 3**level)
        ]
        assert covered_batches == list(range(batch_no))
        assert len(runs) <= 10


def test_index_across_restarts_compaction_and_replays(spark, tmp_path):
    rng = random.Random(1)
    docs = [
        (doc_id, "\n".join(f"notice number {rng.randrange(60)}" for _ in range(5)))
        for batch_no in (3, 0, 4, 1, 2)
        for doc_id in range(batch_no * 6, batch_no * 6 + 6)
    ]
    index_dir = tmp_path / "it's an index"
    results = []
    for batch_no in range(5):
        index = LineIndex(
            spark, str(index_dir), fan_in=2 + batch_no, buckets=3 + batch_no
        )
        batch_df = table(spark, docs[batch_no * 6 : batch_no * 6 + 6], DOCS_SCHEMA)
        results += collect_sorted_rows(index.deduplicate(batch_df, batch_no))
        for superseded_dir in index.superseded():
            shutil.rmtree(superseded_dir)
    assert sorted(results) == compute_expected_rows(docs)

    mtimes_before_replay = get_file_mtimes(index_dir)
    assert collect_sorted_rows(index.deduplicate(batch_df, 4)) == results[-6:]
    assert get_file_mtimes(index_dir) == mtimes_before_replay
    with pytest.raises(ValueError, match="batch 5 must be added"):
        index.deduplicate(batch_df, 6)

    compacted_files = list(Path(index_dir, "level=2", "run=0").glob("*.parquet"))
    assert len(compacted_files) == 3
    for file in compacted_files:
        hashes = pq.ParquetFile(file).read()["hash_a"].to_pylist()
        assert hashes == sorted(hashes)
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("line_run")
    ]

    with settings(spark, SORTED_BUCKET_SCAN_CONF):
        plan = get_executed_plan(index.unseen(compute_line_hashes(batch_df), 5))
    assert plan.count("SortMergeJoin") == plan.count("LeftAnti") == 2
    assert "Exchange" not in plan and "Sort [" not in plan
