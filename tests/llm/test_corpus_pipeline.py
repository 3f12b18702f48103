"""Tests for the corpus pipeline stages, individually and end to end."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tabkit.llm.corpus import TABLES, filter_kept_documents
from tabkit.llm.simhash import simhash
from tabkit.operators import lookup
from tabkit.runtime import create_small_df
from tests.llm.corpora import collect_multiset, documents, make_edge_case_rows, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NAMES, FUNCTIONS = zip(*corpus_pipeline.STAGES)


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, tmp_path):
    raw = table(sample_dir, "documents")
    # Add a text with no letters and an uppercased duplicate so that every stage has a row to drop.
    synthetic = {-1: "12345", 10**6: raw[0]["text"].encode().upper().decode()}
    raw += [
        raw[0] | {"doc_id": doc_id, "text": text} for doc_id, text in synthetic.items()
    ]
    pq.write_table(pa.Table.from_pylist(raw), tmp_path / "documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path))
    tables = [pq.read_table(tmp_path / name) for name in NAMES[:-1]]
    assert all(stage.column_names == list(TABLES["documents"]) for stage in tables)
    lang_filtered, exact_deduped, near_deduped, mixed = (
        stage.to_pylist() for stage in tables
    )
    stages = raw, lang_filtered, exact_deduped, near_deduped, mixed
    rows = [{tuple(doc.values()) for doc in docs} for docs in stages]
    assert rows[0] > rows[1] > rows[2] > rows[3] > rows[4] and len(
        lang_filtered
    ) > 0.99 * len(raw)

    def normalise_texts(docs) -> list[str]:
        return sorted(re.sub("[ \t-\r]", "", doc["text"]) for doc in docs)

    assert normalise_texts(exact_deduped) == sorted(set(normalise_texts(lang_filtered)))
    fingerprints = [simhash(doc["text"].encode(), 3) % 2**64 for doc in near_deduped]
    assert all(
        (a ^ b).bit_count() > 2
        for i, a in enumerate(fingerprints)
        for b in fingerprints[:i]
    )
    encoded = result.filter("sample_no = 0 AND round_trip").select("doc_id").collect()
    assert sorted(row.doc_id for row in encoded) == sorted(
        doc["doc_id"] for doc in mixed
    )


@pytest.mark.parametrize("stage", FUNCTIONS, ids=NAMES)
def test_stage_handles_edge_cases_and_empty_input(spark, stage):
    metadata = (None, None, None), ("aa", "web", 0)
    rows = [(*row, *metadata[n % 2]) for n, row in enumerate(make_edge_case_rows())]
    docs = documents(spark, rows, SCHEMA)
    actual = stage(spark, docs, "").collect()
    assert actual
    if stage is not FUNCTIONS[-1]:
        assert list(actual[0].asDict()) == docs.columns and set(actual) <= set(
            docs.collect()
        )
    assert stage(spark, documents(spark, [], SCHEMA), "").collect() == []


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, 0])
def test_filter_kept_documents_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (1, "a", True),
        (2, "a", False),
        (3, "b ", True),
        (3, "b", False),
        (None, "a", False),
    ]
    docs = create_small_df(spark, rows, "doc_id long, text string, kept boolean")
    assert collect_multiset(filter_kept_documents(docs, docs)) == {
        rows[0]: 1,
        rows[2]: 1,
        rows[4]: 1,
    }
