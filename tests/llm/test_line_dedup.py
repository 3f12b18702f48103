"""Tests for removing lines that are duplicated across many documents."""

from collections import Counter

from tabkit.llm import expected_sql, jobs
from tabkit.llm.line_dedup import drop_common_lines
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    query_table,
)


def test_job_matches_reference_sql(spark, sample_dir):
    expected = query_table(sample_dir, "documents", expected_sql.LINE_DEDUP)
    assert any(expected["n_dropped"].to_pylist())
    assert_same_rows(jobs.line_dedup(spark, sample_dir), expected)


def test_counts_document_frequency_ignoring_surrounding_whitespace_and_ascii_case(
    spark, many_tasks
):
    rows = [
        (1, "Menu\nfirst\n\n MENU\t\r\ntwice\ntwice\ntwice"),
        (2, "second\n\x0bmenu\n\nÉtÉ A\ntwice"),
        (3, "menu"),
        (4, "\nÉTÉ a\nété a\nme nu"),
        (None, "ÉtÉ a\nnameless"),
        *[(5, "repeated row")] * 3,
    ]
    assert collect_multiset(drop_common_lines(documents(spark, rows), min_docs=3)) == {
        (1, 7, 2, "first\n\ntwice\ntwice\ntwice"): 1,
        (2, 5, 2, "second\n\ntwice"): 1,
        (3, 1, 1, ""): 1,
        (4, 4, 1, "\nété a\nme nu"): 1,
        (None, 2, 1, "nameless"): 1,
        (5, 1, 0, "repeated row"): 3,
    }


def test_preserves_edge_case_rows_without_common_lines(spark):
    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    expected = Counter(
        (doc_id, text.count("\n") + 1, 0, text) for doc_id, text in texts
    )
    assert (
        collect_multiset(drop_common_lines(documents(spark, make_edge_case_rows())))
        == expected
    )


def test_handles_document_with_many_lines(spark):
    unique_lines = [f"line {n}" for n in range(100_000)]
    rows = [(1, "\nfooter\n".join(unique_lines)), (2, "footer")]
    actual = collect_multiset(drop_common_lines(documents(spark, rows), min_docs=2))
    assert actual == {
        (1, 199_999, 99_999, "\n".join(unique_lines)): 1,
        (2, 1, 1, ""): 1,
    }


def test_handles_empty_input(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []
