"""Tests for loan job outputs and for loan jobs with no SQL equivalent. CSV lines are synthetic."""

import csv
import io
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabkit import streaming
from tabkit.errors import ResultValidationError
from tabkit.models.classifiers import KINDS
from tabkit.operators.sampling import random_folds, random_split
from tabkit.plans import loans
from tabkit.plans.loans import approval_job, expected_sql
from tabkit.plans.loans.approval_model import ApprovalModel
from tabkit.plans.loans.columns import AMOUNT_COLUMNS, COLUMNS, read_applications
from tabkit.plans.loans.preparation import Preparation, get_training_examples
from tabkit.plans.loans.quality import check_filled
from tabkit.sources.output import Output
from tests import made_up
from tests.helpers import collect_tuples, assert_same_rows, read_report, run_sql


@pytest.fixture(scope="module")
def selected(sample_dir) -> list[dict]:
    return run_sql(sample_dir, expected_sql.LOAN_SELECTED_VECTORS).to_pylist()


def assert_near_quantile(value: float, ordered: list[float], q: float) -> None:
    first = bisect_left(ordered, value) + 1
    last = bisect_right(ordered, value)
    n = len(ordered)
    assert first <= last
    assert first <= math.ceil((q + 0.001) * n) and last >= math.floor((q - 0.001) * n)


def test_approximate_quartiles_are_within_rank_error(spark, data_dir):
    rows = read_applications(spark, data_dir).collect()
    result = loans.loan_quartiles_approx(spark, data_dir).collect()
    assert len(result) == 12
    for name, percent, n_values, estimate in result:
        values = sorted(row[name] for row in rows if row[name] is not None)
        assert n_values == len(values)
        assert_near_quantile(estimate, values, percent / 100)


def test_segment_outliers_are_counted_exactly(spark, data_dir):
    groups = defaultdict(list)
    for row in read_applications(spark, data_dir).collect():
        for name in (name for name in AMOUNT_COLUMNS if row[name] is not None):
            groups[row.property_area, row.education, name].append(row[name])
    result = loans.loan_segment_outliers_approx(spark, data_dir).collect()
    assert Counter(row[:3] for row in result) == Counter(groups.keys())
    for *key, n_values, q1, q3, n_outliers in result:
        values, margin = sorted(groups[tuple(key)]), 1.5 * (q3 - q1)
        assert_near_quantile(q1, values, 0.25)
        assert_near_quantile(q3, values, 0.75)
        assert n_values == len(values)
        assert n_outliers == sum(
            not q1 - margin <= value <= q3 + margin for value in values
        )


def test_imputation_reports_missing_values_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    imputed_df = loans.loan_impute(spark, awkward_dir, str(tmp_path))
    before, after = (
        {row["column_name"]: row["n_missing"] for row in read_report(tmp_path, name)}
        for name in ("missing_before", "missing_after")
    )
    assert before["loan_amount"] > 0 == after["loan_amount"]
    assert before["education"] == after["education"] > 0
    profile = [
        row.asDict() for row in loans.loan_null_profile(spark, awkward_dir).collect()
    ]
    assert read_report(tmp_path, "missing_before") == profile
    assert any(row["n_bad_number"] for row in profile)
    imputed_df.write.parquet(str(tmp_path / "loan_applications.parquet"))
    assert_same_rows(loans.loan_impute(spark, str(tmp_path)), imputed_df)


def test_null_in_imputed_column_fails_validation(spark, awkward_dir, tmp_path):
    raw_df = read_applications(spark, awkward_dir)
    with pytest.raises(ResultValidationError, match="gender"):
        check_filled(raw_df, {"gender": "Male"}, Output(spark, tmp_path))


def test_every_application_is_encoded_or_reported_as_excluded(
    spark, awkward_dir, tmp_path
):
    n_encoded = loans.loan_feature_vectors(spark, awkward_dir, str(tmp_path)).count()
    reasons = {
        row["reason"]: row["count"] for row in read_report(tmp_path, "set_aside")
    }
    assert reasons.keys() == {"undecided", "negative_number"}
    assert (
        n_encoded + sum(reasons.values())
        == read_applications(spark, awkward_dir).count()
    )


def test_saved_preparation_reproduces_training_table(spark, awkward_dir, tmp_path):
    expected = loans.loan_selected_vectors(spark, awkward_dir, str(tmp_path)).drop(
        "feature_nos"
    )
    reloaded = Preparation.load(spark, str(tmp_path / "preparation"))
    result = get_training_examples(
        reloaded.encode(read_applications(spark, awkward_dir))
    )
    assert_same_rows(
        result.select("loan_id", "loan_status", "label", reloaded.vector), expected
    )


def test_random_split_is_approximately_80_20(spark, data_dir, tmp_path):
    split = loans.loan_random_split(spark, data_dir, str(tmp_path)).collect()
    n_test = sum(row.split_name == "test" for row in split)
    assert len({row.loan_id for row in split}) == len(split)
    assert n_test == pytest.approx(0.2 * len(split), abs=2 * math.sqrt(len(split)))
    n_reported = sum(row["count"] for row in read_report(tmp_path, "split_sizes"))
    assert n_reported == sum(row.n_rows for row in split)
    assert n_reported == read_applications(spark, data_dir).count()


@pytest.mark.parametrize(
    "kind", ["logistic_regression", "decision_tree", "random_forest"]
)
def test_classifiers_predict_held_out_loans(
    spark, sample_dir, selected, tmp_path, kind
):
    rows = getattr(loans, f"loan_{kind}")(spark, sample_dir, str(tmp_path)).collect()
    by_id = {row.loan_id: row for row in rows}
    assert len(by_id) == len(rows) and by_id.keys() == {
        row["loan_id"] for row in selected
    }
    splits = dict(loans.loan_random_split(spark, sample_dir).drop("n_rows").collect())
    assert all(row.split_name == splits[row.loan_id] for row in rows)
    assert all(
        (row.predicted_status == "Y") == (row.approval_prob > 0.5) for row in rows
    )

    correct = [
        row.predicted_status == row.loan_status
        for row in rows
        if row.split_name == "test"
    ]
    assert np.mean(correct) >= 0.8
    test_rows = [
        by_id[row["loan_id"]] for row in selected if splits[row["loan_id"]] == "test"
    ]
    accuracy = np.mean([row.predicted_status == row.loan_status for row in test_rows])
    assert read_report(tmp_path, "test_accuracy")[0]["accuracy"] == pytest.approx(
        accuracy
    )

    train_rows = [row for row in selected if splits[row["loan_id"]] == "train"]
    probs = np.array([by_id[row["loan_id"]].approval_prob for row in train_rows])
    approved = np.array([row["loan_status"] == "Y" for row in train_rows])
    assert probs.mean() == pytest.approx(approved.mean(), abs=0.05)
    if kind == "logistic_regression":
        design_matrix = np.array([[*row["features"], 1] for row in train_rows])
        assert np.linalg.lstsq(design_matrix, np.log(probs / (1 - probs)))[1] < 1e-12
    if kind == "decision_tree":
        assert len(set(probs)) <= 32
        assert all(approved[probs == p].mean() == pytest.approx(p) for p in set(probs))


@pytest.mark.parametrize("kind", KINDS)
def test_classifiers_beat_baseline_on_edge_case_data(spark, awkward_dir, kind):
    result = getattr(loans, f"loan_{kind}")(spark, awkward_dir).collect()
    probs = {row.loan_id: row.approval_prob for row in result}
    by_features = defaultdict(set)
    for row in run_sql(awkward_dir, expected_sql.LOAN_SELECTED_VECTORS).to_pylist():
        by_features[tuple(row["features"])].add(probs[row["loan_id"]])
    assert len(probs) == len(result) and all(
        len(group) == 1 for group in by_features.values()
    )
    test_rows = [row for row in result if row.split_name == "test"]
    n_correct = sum(row.predicted_status == row.loan_status for row in test_rows)
    assert n_correct > sum(row.loan_status == "Y" for row in test_rows)


@pytest.mark.parametrize(
    "job",
    [loans.loan_approval_job, loans.loan_blind_comparison, loans.loan_cross_validation],
)
def test_comparison_jobs_learn_simple_rule_from_dirty_data(
    spark, tiny_dir, tmp_path, job
):
    rows = [
        (
            f"L{n}",
            f"g{n % 3}",
            "NA",
            "0",
            None,
            "No",
            n,
            0.0,
            " 5",
            "1e2",
            credit,
            "",
            status,
        )
        for n, (credit, status) in enumerate(["0N", "1Y"] * 100)
    ]
    rows += [
        rows[0],
        ("undecided", *[None] * 12),
        ("negative", *"abcde", -1, *[None] * 5, "Y"),
    ]
    texts = [
        ",".join("" if value is None else str(value) for value in row) for row in rows
    ]
    lines = [
        ("a.csv", *line)
        for line in enumerate([made_up.HEADER, "", 'L,"cut', *texts], 1)
    ]
    tables = made_up.write_tables(
        tmp_path, tiny_dir, loan_applications=rows, loan_csv_lines=lines
    )
    assert {(row.n_rows, row.accuracy) for row in job(spark, tables).collect()} == {
        (201, 1.0)
    }


def test_logistic_weights_match_newtons_method(spark, data_dir):
    rows = run_sql(data_dir, expected_sql.LOAN_FEATURE_VECTORS).to_pylist()
    x = np.array([[*row["features"], 1] for row in rows])
    y = np.array([row["loan_status"] == "Y" for row in rows])
    weights = np.zeros(12)
    l2_penalty = np.array([0.0001] * 11 + [0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x / len(x) + np.diag(l2_penalty)
        weights -= np.linalg.solve(
            hessian, x.T @ (p - y) / len(x) + l2_penalty * weights
        )
    result = (
        loans.loan_logistic_weights(spark, data_dir).orderBy("feature_no").collect()
    )
    assert result[-1].feature_name == "intercept"
    assert [row.weight for row in result] == pytest.approx(weights.tolist(), abs=1e-9)


def test_every_application_matches_exactly_one_rule(spark, data_dir):
    rules = loans.loan_tree_rules(spark, data_dir).collect()
    labels = defaultdict(list)
    for row in run_sql(data_dir, expected_sql.LOAN_SELECTED_VECTORS).to_pylist():
        (leaf,) = (
            i
            for i, rule in enumerate(rules)
            if all(
                value in allowed
                for value, allowed in zip(row["features"], rule.allowed)
            )
        )
        labels[leaf].append(row["loan_status"])
    assert 2 <= len(rules) <= 32
    for i, rule in enumerate(rules):
        assert (rule.n_rows, rule.n_approved) == (len(labels[i]), labels[i].count("Y"))
        assert 2 * labels[i].count(rule.predicted_status) >= rule.n_rows > 0
        assert [sorted(set(values)) for values in rule.allowed] == rule.allowed


def test_undecided_loan_predictions_match_credit_history(spark, sample_dir, tmp_path):
    imputed = run_sql(sample_dir, expected_sql.LOAN_IMPUTE).to_pylist()
    undecided = {
        row["loan_id"]: row for row in imputed if row["loan_status"] not in ("Y", "N")
    }
    result = loans.loan_score_undecided(spark, sample_dir, str(tmp_path)).collect()
    assert sorted(row.loan_id for row in result) == sorted(undecided)
    matches = []
    for loan_id, is_scored, prob, status in result:
        assert is_scored == all(
            undecided[loan_id][name] >= 0 for name in AMOUNT_COLUMNS
        )
        assert is_scored == (prob is not None) == (status is not None)
        matches += [
            status == "NY"[int(undecided[loan_id]["credit_history"])]
        ] * is_scored
    assert np.mean(matches) >= 0.9


@pytest.mark.parametrize("statuses", ["", "?", "Y?", "YNYY?"])
def test_classifiers_handle_empty_and_tiny_inputs(spark, tiny_dir, tmp_path, statuses):
    rows = [
        (
            f"L{n}",
            f"g{n}",
            "No",
            "0",
            None,
            "No",
            1,
            2.0,
            "3",
            "4",
            "1",
            f"a{n}",
            status,
        )
        for n, status in enumerate(statuses)
    ]
    data_dir = made_up.write_tables(tmp_path, tiny_dir, loan_applications=rows)
    n_decided = len(statuses.replace("?", ""))
    assert loans.loan_score_undecided(spark, data_dir).count() == statuses.count("?")
    assert loans.loan_logistic_regression(spark, data_dir).count() == n_decided
    assert (
        sum(row.n_rows for row in loans.loan_tree_rules(spark, data_dir).collect())
        == n_decided
    )
    assert loans.loan_logistic_weights(spark, data_dir).count() == (
        12 if "N" in statuses else 0
    )


def test_approval_job_row_counts_reconcile_with_input(spark, sample_dir, tmp_path):
    result = loans.loan_approval_job(spark, sample_dir, str(tmp_path)).collect()
    ((n_rows, n_train, n_test),) = {row[1:4] for row in result}
    assert n_train + n_test == n_rows and abs(n_test - 0.2 * n_rows) <= 2 * math.sqrt(
        n_rows
    )
    assert len(result) == 3 and all(
        r.accuracy == r.n_correct / n_test >= 0.78 for r in result
    )

    excluded = read_report(tmp_path, "quarantine") + read_report(tmp_path, "set_aside")
    n_lines = run_sql(sample_dir, expected_sql.LOAN_CSV_INGEST).num_rows
    assert n_rows + sum(row["count"] for row in excluded) == n_lines
    assert read_report(tmp_path, "table_shape")[0]["n_columns"] == 13
    assert len(read_report(tmp_path, "outliers")) == 4
    best = min(result, key=lambda row: (-row.accuracy, row.model_name))
    lines = (tmp_path / "accuracy_report.txt").read_text().splitlines()
    assert (
        len(lines) == 4
        and lines[1] == f"1. {best.model_name} Accuracy : {best.accuracy:.4%}"
    )


def test_blind_comparison_does_not_leak_test_data(spark, tiny_dir, tmp_path):
    splits_df = loans.loan_random_split(spark, tiny_dir)
    df = spark.read.parquet(f"{tiny_dir}/loan_applications.parquet").join(
        splits_df, "loan_id"
    )
    term = F.when(F.col("split_name") == "test", "9999").otherwise("360")
    path = str(tmp_path / "loan_applications.parquet")
    df.withColumn("loan_amount_term", term).write.parquet(path)

    result = loans.loan_blind_comparison(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()
    outliers = {
        row["column_name"]: row for row in read_report(tmp_path / "out", "outliers")
    }
    assert outliers["loan_amount_term"]["n_outliers"] == 0
    assert len(result) == 3 and all(row.accuracy >= 0.75 for row in result)


@pytest.mark.parametrize("folded", [False, True])
def test_held_out_labels_do_not_affect_features_or_models(
    spark, tiny_dir, tmp_path, monkeypatch, folded
):
    source_df = spark.read.parquet(f"{tiny_dir}/loan_applications.parquet")
    split_df = random_folds(random_split(source_df, "loan_id"), "loan_id", 2)
    is_held_out = F.expr("fold = 1" if folded else "split_name = 'test'")
    # The synthetic labels depend on two features that barely affect the original labels.
    synthetic_label = F.expr("if(gender = 'Male' AND self_employed = 'No', 'N', 'Y')")
    status = F.when(is_held_out, synthetic_label).otherwise(source_df.loan_status)
    relabeled_df = split_df.withColumn("loan_status", status)
    relabeled_df.write.parquet(str(tmp_path / "loan_applications.parquet"))

    def describe_model(model) -> str:
        if hasattr(model, "coefficients"):
            return str(model.coefficients.toArray().round(6))
        return model.toDebugString.partition("\n")[2]

    def fit_and_record(
        kinds, patterns, arities, config, fit=approval_job.fit_classifiers
    ):
        fitted = fit(kinds, patterns, arities, config)
        snapshots[-1].add(
            (*arities, *(describe_model(classifier.model) for classifier in fitted))
        )
        return fitted

    monkeypatch.setattr(approval_job, "fit_classifiers", fit_and_record)
    snapshots = []
    for tables in (tiny_dir, str(tmp_path)):
        snapshots.append(set())
        if folded:
            loans.loan_cross_validation(spark, tables, folds=2)
        else:
            loans.loan_blind_comparison(spark, tables)
    assert len(snapshots[0]) == 1 + folded and len(snapshots[0] & snapshots[1]) == 1


def test_tree_splits_categories_indexed_after_unlabeled_categories(
    spark, tiny_dir, tmp_path
):
    cases = [("good", "Y"), ("bad", "N")] * 200 + [
        ("a", None),
        ("b", None),
        ("c", None),
    ] * 300
    rows = [
        (f"L{n}", cat, *"abcd", 1, 2.0, *"341", "x", label)
        for n, (cat, label) in enumerate(cases)
    ]
    data_dir = made_up.write_tables(tmp_path, tiny_dir, loan_applications=rows)
    rules = loans.loan_tree_rules(spark, data_dir).collect()
    assert sorted((r.allowed[0], r.n_rows, r.n_approved) for r in rules) == [
        ([3.0], 200, 0),
        ([4.0], 200, 200),
    ]
    loans.loan_score_undecided(
        spark, data_dir, str(tmp_path / "out"), classifier="decision_tree"
    )
    reloaded = ApprovalModel.load(spark, str(tmp_path / "out" / "model"))
    scored_df = reloaded.score(read_applications(spark, data_dir))
    assert scored_df.filter(
        "approval_prob IS NULL OR predicted_status != loan_status"
    ).isEmpty()


def test_cutoff_counts_and_auc_match_classifier_predictions(spark, tiny_dir):
    expected = []
    for kind in KINDS:
        df = getattr(loans, f"loan_{kind}")(spark, tiny_dir).filter(
            "split_name = 'test'"
        )
        labels, probs = map(
            np.array, zip(*df.select("loan_status", "approval_prob").collect())
        )
        positives, negatives = probs[labels == "Y"], probs[labels == "N"]
        auc = pytest.approx(np.mean(np.sign(positives[:, None] - negatives) + 1) / 2)
        for percent in range(101):
            approved = [
                np.sum(scores >= percent / 100) for scores in (positives, negatives)
            ]
            rejected = len(positives) - approved[0], len(negatives) - approved[1]
            expected.append((kind, percent, *approved, *rejected, auc))
    assert sorted(collect_tuples(loans.loan_cutoff_job(spark, tiny_dir))) == sorted(
        expected
    )


def test_cutoff_job_handles_empty_input(spark, empty_dir):
    result = loans.loan_cutoff_job(spark, empty_dir).collect()
    assert Counter(row[2:] for row in result) == {(0, 0, 0, 0, None): 303}


def test_cross_validation_tests_every_row_once(spark, sample_dir, selected):
    result = loans.loan_cross_validation(spark, sample_dir, folds=3).collect()
    assert sorted(row[:2] for row in result) == [
        (n, k) for n in (1, 2, 3) for k in sorted(KINDS)
    ]
    assert sum(row.n_test for row in result) == len(KINDS) * len(selected)
    assert all(
        row.n_train + row.n_test == len(selected) and row.accuracy >= 0.8
        for row in result
    )


def test_forest_importance_captures_feature_interactions(spark, tiny_dir, tmp_path):
    rows = [
        (
            f"L{n}",
            f"g{n % 2}",
            f"m{n // 2 % 2}",
            *"012",
            1,
            2.0,
            *"341",
            None,
            "YNNY"[n % 4],
        )
        for n in range(400)
    ]
    rows += [("undecided", *[None] * 12), ("negative", *"abcde", -1, *[None] * 5, "Y")]
    data_dir = made_up.write_tables(tmp_path, tiny_dir, loan_applications=rows)
    result = loans.loan_forest_importance(spark, data_dir).collect()
    assert {row.feature_name for row in result if row.importance} == {
        "gender",
        "married",
    }
    assert sum(row.importance for row in result) == pytest.approx(1)
    assert sum(row.selected for row in result) == 8


def test_approval_job_handles_empty_input(spark, empty_dir):
    result = loans.loan_approval_job(spark, empty_dir).collect()
    assert sorted(map(tuple, result)) == [
        (kind, 0, 0, 0, 0, None) for kind in sorted(KINDS)
    ]


def test_accuracy_report_is_sorted_by_rank(spark, awkward_dir, tmp_path):
    ranked = (
        loans.loan_accuracy_report(spark, awkward_dir, str(tmp_path))
        .sort("place")
        .collect()
    )
    title, *lines = (tmp_path / "accuracy_report.txt").read_text().splitlines()
    assert title and lines == [row.report_line for row in ranked]
    n_predictions = run_sql(
        awkward_dir, "SELECT DISTINCT * FROM loan_predictions"
    ).num_rows
    n_unevaluated = n_predictions - sum(row.n_judged for row in ranked)
    assert read_report(tmp_path, "predictions") == [{"n_unjudged": n_unevaluated}]


def test_confusion_counts_match_expected_values(spark, tiny_dir, tmp_path):
    cases = ["YY"] * 3 + ["NY"] + ["NN"] * 4 + ["YN"] * 2 + ["Yy", "?Y"]
    tables = made_up.write_tables(
        tmp_path,
        tiny_dir,
        loan_applications=[
            (f"L{n}", *[None] * 11, case[0]) for n, case in enumerate(cases)
        ]
        * 2,
        loan_predictions=[(f"L{n}", "m", case[1]) for n, case in enumerate(cases)] * 3,
    )
    result = loans.loan_confusion_counts(spark, tables)
    assert collect_tuples(result) == [("m", 3, 1, 4, 2, 1, 0.75, 0.6)]


def test_incremental_ingest_reads_only_new_files(spark, tmp_path):
    inbox = tmp_path / "inbox"
    out = str(tmp_path / "out")
    inbox.mkdir()
    (inbox / "a.csv").write_text(f"{made_up.HEADER}\nA1{',1' * 12}\n\nNA{',1' * 12}\n")
    loans.loan_csv_folder_ingest(spark, str(inbox), out)
    (inbox / "a.csv").write_text("changed after loading\nand not read again\n")
    (inbox / "b [1]%.csv").write_text(f'{made_up.HEADER}\nB1{",x" * 12}\nB2,"cut off\n')

    result = loans.loan_csv_folder_ingest(spark, str(inbox), out)
    assert sorted(
        map(tuple, result.select("file_name", "outcome", "n_bad_numbers").collect())
    ) == [
        ("a.csv", "accepted", 0),
        ("a.csv", "malformed", 0),
        ("a.csv", "no_id", 0),
        ("b [1]%.csv", "accepted", 5),
        ("b [1]%.csv", "malformed", 0),
    ]
    (quarantined,) = spark.read.parquet(f"{out}/loads/batch=1/quarantine").collect()
    assert tuple(quarantined) == ("b [1]%.csv", 3, 'B2,"cut off', "malformed")


def test_csv_ingest_is_idempotent(spark, awkward_dir, tmp_path):
    first, second = (
        loans.loan_csv_ingest(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second, first)
    assert [path.name for path in (tmp_path / "loads").iterdir()] == ["batch=0"]


def test_upsert_handles_late_files_replays_and_uncommitted_batches(
    spark, awkward_dir, tmp_path
):
    newer_lines = [
        line for line in made_up.awkward()["loan_csv_lines"] if line[0] >= "b"
    ]
    partial_dir = made_up.write_tables(
        tmp_path / "early", awkward_dir, loan_csv_lines=newer_lines
    )
    out = tmp_path / "out"
    for data_dir in (partial_dir, awkward_dir):
        loans.loan_delivery_upsert(spark, data_dir, str(out))
    (out / "applications" / "batch=2" / "_COMMITTED").unlink()
    for data_dir in (awkward_dir, partial_dir):
        result = loans.loan_delivery_upsert(spark, data_dir, str(out))
    assert_same_rows(result, run_sql(awkward_dir, expected_sql.LOAN_DELIVERY_UPSERT))
    assert spark.read.parquet(str(out / "applications" / "batch=3" / "rows")).isEmpty()
    quarantine_df = spark.read.parquet(
        str(out / "applications" / "batch=*" / "quarantine")
    )
    outcomes = run_sql(awkward_dir, expected_sql.LOAN_CSV_INGEST)["outcome"].to_pylist()
    assert quarantine_df.count() == len(outcomes) - outcomes.count("accepted") > 0


def format_csv_line(fields: list[str], quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def test_special_characters_do_not_corrupt_current_or_next_line(
    spark, tiny_dir, tmp_path
):
    cases = ["a\uffffb", 'a\x00"b', 'a,\uffff"', "\x00", '""', "\x1b0\x1be"]
    genders = {
        f"X{n}": text
        for n, text in enumerate(g for text in cases for g in (text, "male"))
    }
    texts = [
        format_csv_line([*loan, *"abcd", *"12341", "area", "Y"])
        for loan in genders.items()
    ]
    lines = [("a.csv", *line) for line in enumerate([made_up.HEADER, *texts], start=1)]
    tables = made_up.write_tables(tmp_path, tiny_dir, loan_csv_lines=lines)
    for job in (
        loans.loan_csv_ingest,
        loans.loan_csv_header_load,
        loans.loan_delivery_upsert,
    ):
        result = job(spark, tables).filter(
            "property_area = 'area' AND loan_status = 'Y'"
        )
        assert dict(result.select("loan_id", "gender").collect()) == genders
    for job in (loans.loan_encode_deliveries, streaming.stream_loan_scoring):
        assert sorted(row.loan_id for row in job(spark, tables).collect()) == sorted(
            genders
        )
    for job in (loans.loan_csv_infer_schema, streaming.stream_loan_profile):
        assert {(row.n_rows, row.n_empty) for row in job(spark, tables).collect()} == {
            (12, 0)
        }


def test_header_load_matches_positional_load_for_default_column_order(spark, data_dir):
    by_position = run_sql(data_dir, expected_sql.LOAN_CSV_INGEST).drop_columns(
        "n_bad_numbers"
    )
    assert_same_rows(
        loans.loan_csv_header_load(spark, data_dir).drop("line_no"), by_position
    )


def test_reordered_columns_are_mapped_and_invalid_headers_rejected(
    spark, tiny_dir, tmp_path
):
    values = ["L1", "a,b", "NA", *"cde", "1", "2.5", "x", "", "1", "area", "Y"]
    raw_headers = [f" {name.title().replace('_', '')} " for name in COLUMNS]
    files = {
        "turned.csv": [
            "\ufeff" + format_csv_line([*raw_headers[::-1], "remark"], csv.QUOTE_ALL),
            format_csv_line([*values[::-1], "ignored"]),
            format_csv_line(values[::-1]),
            format_csv_line([*values[:0:-1], "NULL", "no id"]),
        ],
        "twice.csv": [
            format_csv_line([*COLUMNS[1:], "GENDER"]),
            format_csv_line(values),
        ],
        "broken.csv": [made_up.HEADER + '"', format_csv_line(values)],
    }
    lines = [
        (name, *line)
        for name, texts in files.items()
        for line in enumerate(texts, start=1)
    ]
    headerless_line = ("headless.csv", 2, format_csv_line(values))
    tables = made_up.write_tables(
        tmp_path, tiny_dir, loan_csv_lines=[*lines, headerless_line]
    )
    result = loans.loan_csv_header_load(spark, tables, str(tmp_path / "out")).collect()
    expected = ("L1", "a,b", None, *"cde", 1.0, 2.5, None, None, 1.0, "area", "Y")
    assert sorted(map(tuple, result)) == [
        ("broken.csv", 2, "bad_header", *[None] * 13),
        ("headless.csv", 2, "bad_header", *[None] * 13),
        ("turned.csv", 2, "accepted", *expected),
        ("turned.csv", 3, "malformed", *[None] * 13),
        ("turned.csv", 4, "no_id", *[None] * 13),
        ("twice.csv", 2, "bad_header", *[None] * 13),
    ]
    rejects = sorted(
        collect_tuples(spark.read.parquet(str(tmp_path / "out" / "refused_files")))
    )
    assert rejects[1:] == [
        ("headless.csv", [*COLUMNS], []),
        ("twice.csv", ["loan_id"], ["gender"]),
    ]

    (tmp_path / "inbox").mkdir()
    for name, texts in files.items():
        (tmp_path / "inbox" / name).write_text("\n".join(texts), encoding="utf-8")
    ingested_df = loans.loan_csv_folder_ingest(spark, str(tmp_path / "inbox"))
    assert collect_tuples(
        ingested_df.filter("outcome = 'accepted'").select(*COLUMNS)
    ) == [expected]
