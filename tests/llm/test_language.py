"""Tests for compression-based language identification. Inline test data uses synthetic languages."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tabkit.llm import jobs
from tabkit.llm.language import detect_language, learn_dictionaries
from tests.llm.corpora import (
    documents,
    is_held_out,
    make_edge_case_rows,
    generate_text,
    table,
)

SYLLABLES = {"aa": "ka lo mi nu pe", "bb": "sch wur zt eng ob", "cc": "да ве ги жо лу"}
SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (n, generate_text(n, 200, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    rows += [
        (100, None, "dd"),
        (101, "123", "dd"),
        *((*row, None) for row in make_edge_case_rows()),
    ]
    return learn_dictionaries(
        documents(spark, rows, SCHEMA), sample_docs=10, dictionary_bytes=3000
    )


def verdicts(spark, texts, dictionaries) -> list:
    docs = documents(spark, enumerate(texts))
    predictions = docs.select("doc_id", detect_language(F.col("text"), dictionaries))
    return [prediction for _, prediction in sorted(predictions.collect())]


def test_dictionaries_are_size_bounded_and_skip_texts_without_letters(dictionaries):
    assert dictionaries.keys() == SYLLABLES.keys()
    assert all(2000 < len(content) < 3020 for content in dictionaries.values())


def test_detects_unambiguous_languages_using_full_text(spark, dictionaries):
    texts = [
        generate_text(500, 30, syllables).upper() for syllables in SYLLABLES.values()
    ]
    texts.append(
        generate_text(1, 100, SYLLABLES["aa"])
        + " "
        + generate_text(2, 50_000, SYLLABLES["bb"])
    )
    predictions = verdicts(spark, texts, dictionaries)
    assert [prediction.lang_pred for prediction in predictions] == [*SYLLABLES, "bb"]
    assert all(
        0.1 < prediction.score < 1 and not prediction.rejected
        for prediction in predictions
    )


def test_rejects_texts_without_letters_or_with_low_margin(spark, dictionaries):
    *non_alphabetic, unknown_lang = verdicts(
        spark, [None, "", " 12 !\U0001f600", "今天天气很好"], dictionaries
    )
    assert set(non_alphabetic) == {("und", 0.0, True)}
    assert unknown_lang == ("aa", 0.0, True)


def test_handles_one_or_zero_dictionaries(spark, dictionaries):
    texts = [generate_text(500, 30, SYLLABLES["aa"]), "今天天气很好", None]
    predictions = verdicts(spark, texts, {"aa": dictionaries["aa"]})
    assert [prediction.rejected for prediction in predictions] == [False, True, True]
    assert learn_dictionaries(documents(spark, [], SCHEMA)) == {}
    assert verdicts(spark, texts, {}) == [("und", 0.0, False)] * 2 + [
        ("und", 0.0, True)
    ]


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = table(sample_dir, "documents")
    predictions = {
        row.doc_id: row for row in jobs.language_id(spark, sample_dir).collect()
    }
    held_out = [doc for doc in docs if is_held_out(doc["doc_id"])]
    assert {doc["doc_id"] for doc in held_out} == {
        i for i, row in predictions.items() if row.held_out
    }
    n_correct = sum(
        predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    )
    assert n_correct / len(held_out) > 0.97
    assert sum(row.rejected for row in predictions.values()) < 0.01 * len(docs)

    for doc in held_out:
        doc["lang"] = "xx"
    pq.write_table(pa.Table.from_pylist(docs[::-1]), tmp_path / "documents.parquet")
    assert set(jobs.language_id(spark, str(tmp_path)).collect()) == set(
        predictions.values()
    )
