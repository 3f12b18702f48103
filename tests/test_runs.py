"""Tests for the training-run jobs and their outputs, using hand-computed expected values."""

from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tabkit.plans import runs
from tabkit.sources.batches import KeyedTable
from tests import made_up
from tests.helpers import collect_tuples
from tests.made_up import INF, NAN, START


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory, tiny_dir) -> str:
    """Write four synthetic runs: finished, interrupted, logged per batch, and with no log."""

    def make_run(run_id: int, learning_rate: float, max_epochs: int) -> tuple:
        return (
            run_id,
            "mlp_wide",
            [8],
            learning_rate,
            None,
            None,
            64,
            max_epochs,
            START,
            None,
        )

    def make_logits(pred: int) -> list[float]:
        return [float(class_id == pred) for class_id in range(10)]

    return made_up.write_tables(
        tmp_path_factory.mktemp("worked"),
        tiny_dir,
        training_runs=[
            make_run(1, 0.1, 2),
            make_run(2, 0.1, 30),
            make_run(3, 0.5, 1),
            make_run(4, 0.5, 5),
        ],
        epoch_log=[
            (1, 1, 2.0, 0.5, 50.0, START),
            (1, 2, 9.0, 0.1, 99.0, START),
            (1, 2, 1.0, NAN, None, START + timedelta(hours=1)),
            *((2, epoch, None, 21.5 - epoch, None, START) for epoch in range(1, 21)),
        ],
        batch_log=[
            (3, 1, "train", 0, 60, 1.0, None, START),
            (3, 1, "train", 1, 20, 3.0, None, START),
            *[(3, 1, "val", 0, 30, 0.5, 24, START)] * 2,
            (3, 1, "val", 1, 10, 2.5, 6, START),
        ],
        garment_images=[(n, "test", n // 4, None) for n in range(5)]
        + [(5, "train", 0, None)],
        image_logits=[
            (1, n, make_logits(pred)) for n, pred in enumerate([0, 0, 0, 1, 1, 9])
        ],
    )


def test_run_overview_matches_expected_values(spark, worked_dir):
    assert sorted(collect_tuples(runs.run_overview(spark, worked_dir))) == [
        (1, "mlp_wide", "finished", 2, 1, 0.5, 2.0, 50.0),
        (2, "mlp_wide", "cut_short", 20, 20, 1.5, None, None),
        (3, "mlp_wide", "finished", 1, 1, 1.0, 2.0, 75.0),
        (4, "mlp_wide", "no_log", 0, None, None, None, None),
    ]


def test_epoch_lines_match_expected_format(spark, worked_dir):
    assert sorted(collect_tuples(runs.run_epoch_lines(spark, worked_dir)))[:2] == [
        (
            1,
            1,
            "Epoch [01/2] | Train Loss: 2.0000 | Val Loss: 0.5000 | Val Acc: 50.00%",
        ),
        (1, 2, "Epoch [02/2] | Train Loss: 1.0000 | Val Loss: nan | Val Acc: n/a"),
    ]


def test_loss_curves_match_expected_values(spark, worked_dir):
    assert sorted(collect_tuples(runs.run_loss_curves(spark, worked_dir))) == [
        (1, 1, "train_loss", 2.0, True),
        (1, 1, "val_acc", 50.0, True),
        (1, 1, "val_loss", 0.5, True),
        (1, 2, "train_loss", 1.0, True),
        *(
            (2, epoch, "val_loss", 21.5 - epoch, epoch % 2 == 1)
            for epoch in range(1, 21)
        ),
    ]


def test_config_comparison_matches_expected_values(spark, worked_dir):
    result = collect_tuples(runs.run_config_comparison(spark, worked_dir))
    assert result == [("mlp_wide", 1, [8], 0.1, None, 2, 1.0, 0.5, 1)]


def test_weighted_metrics_match_expected_values(spark, worked_dir):
    result = sorted(collect_tuples(runs.epoch_weighted_metrics(spark, worked_dir)))
    assert result == [(3, 1, "train", 80, 1.5, None), (3, 1, "val", 40, 1.0, 75.0)]


def test_confusion_matrix_matches_expected_values(spark, worked_dir):
    class_names = dict(
        spark.read.parquet(f"{worked_dir}/garment_classes.parquet").collect()
    )
    assert set(collect_tuples(runs.logit_confusion(spark, worked_dir))) == {
        (1, class_names[0], class_names[0], 3, 0.75),
        (1, class_names[0], class_names[1], 1, 0.25),
        (1, class_names[1], class_names[1], 1, 1.0),
    }


def test_early_stopping_handles_edge_case_loss_curves(spark, awkward_dir):
    by_run = {
        row[0]: row[1:] for row in runs.run_early_stop(spark, awkward_dir).collect()
    }
    assert by_run[1] == (16, 1, 1.0, 24), "a loss equal to the best is no improvement"
    assert by_run[2] == (15, None, None, 1), "an improvement after the stop is ignored"
    assert by_run[3] == (None, 4, -INF, 0)
    assert by_run[4] == (34, 19, 0.9, 0), "epochs without a loss do not count"
    assert by_run[6] == (None, 1, 1.0, 0), "fourteen bad epochs are not enough"
    assert 5 not in by_run and 28 not in by_run


def test_checkpoint_records_are_upserted_by_run_id(spark, awkward_dir, tmp_path):
    records = runs.run_checkpoint_record(spark, awkward_dir, tmp_path).collect()
    initial = {row.run_id: row for row in records}
    table = KeyedTable(spark, str(tmp_path / "records"), ["run_id"])
    n_predictions = table.attached("predictions").count()
    assert n_predictions == sum(row.n_test for row in initial.values()) > 0

    update_dir = made_up.write_tables(
        tmp_path / "later", awkward_dir, image_logits=[(1, 0, None)]
    )
    (replacement,) = runs.run_checkpoint_record(spark, update_dir, tmp_path).collect()
    assert (replacement.n_test, replacement.accuracy) == (0, None)
    assert {row.run_id: row for row in table.current().collect()} == initial | {
        1: replacement
    }
    assert table.attached("predictions").count() == n_predictions - initial[1].n_test
