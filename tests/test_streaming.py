"""Tests that streaming jobs produce the same tables regardless of input batching and restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tabkit import streaming
from tabkit.operators import lookup
from tabkit.plans import loans
from tabkit.plans.loans import expected_sql
from tabkit.plans.loans.approval_model import ApprovalModel
from tabkit.plans.loans.columns import typed
from tabkit.plans.loans.deliveries import parse_accepted_lines
from tabkit.sources.batches import BatchStore
from tabkit.sources.tables import read_table
from tabkit.streaming.expected_sql import STREAM_PRICE_LATEST_WINDOW
from tests import made_up
from tests.helpers import collect_tuples, assert_same_rows, run_sql

STREAMED_TABLES = {
    "stream_early_stop": "epoch_log",
    "stream_epoch_metrics": "batch_log",
    "stream_forecast_error": "price_forecasts",
    "stream_image_scoring": "garment_images",
    "stream_loan_profile": "loan_csv_lines",
    "stream_loan_scoring": "loan_csv_lines",
    "stream_price_latest_window": "price_bars",
}


def remove_last_commit(output_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between output write and commit."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_chunked_input_with_restarts_matches_single_run(
    spark, awkward_dir, tmp_path, name, table
):
    job = getattr(streaming, name)
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    shutil.copytree(
        awkward_dir, data_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    (data_dir / f"{table}.parquet").mkdir()
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
    for chunk in range(3):
        pq.write_table(
            rows[chunk::3], data_dir / f"{table}.parquet" / f"piece-{chunk}.parquet"
        )
        actual_df = job(spark, str(data_dir), str(output_dir))
        if chunk == 1:
            remove_last_commit(output_dir)
    assert_same_rows(actual_df, job(spark, awkward_dir, str(tmp_path / "whole")))
    if name.endswith("scoring"):
        quarantines = [
            spark.read.parquet(f"{tmp_path}/{d}/quarantine") for d in ("out", "whole")
        ]
        assert not quarantines[0].isEmpty()
        assert_same_rows(*quarantines)


def test_running_stream_ingests_new_files(spark, awkward_dir, tmp_path):
    source_dir = tmp_path / "price_bars.parquet"
    output_dir = str(tmp_path / "out")
    bars = pq.read_table(f"{awkward_dir}/price_bars.parquet")
    source_dir.mkdir()

    def write_chunk(chunk: int) -> None:
        pq.write_table(bars[chunk::2], tmp_path / "upload")
        (tmp_path / "upload").rename(source_dir / f"piece-{chunk}.parquet")

    def await_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while batch_id not in BatchStore(spark, f"{output_dir}/windows").committed():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    write_chunk(0)
    with ThreadPoolExecutor(1) as pool:
        job = streaming.stream_price_latest_window
        future = pool.submit(job, spark, str(tmp_path), output_dir, every="1 second")
        try:
            await_batch(0)
            write_chunk(1)
            await_batch(1)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(future.result(), run_sql(awkward_dir, STREAM_PRICE_LATEST_WINDOW))


def test_late_records_update_and_retract_early_stop(spark, awkward_dir, tmp_path):
    batches = [
        ({1: 1.0, 3: 2.0, 4: 2.0, 5: 2.0}, [(7, 5, 4, 1)]),
        ({2: 3.0}, [(7, 5, 3, 1)]),
        ({2: 0.5, 4: 0.1}, [(7, 5, None, 4)]),
        (dict.fromkeys(range(1, 6)), []),
    ]
    (tmp_path / "epoch_log.parquet").mkdir()
    for hour, (losses, expected) in enumerate(batches):
        logged_at = made_up.START + timedelta(hours=hour)
        rows = [
            (7, epoch, None, loss, None, logged_at) for epoch, loss in losses.items()
        ]
        staging_dir = made_up.write_tables(
            tmp_path / f"hour-{hour}", awkward_dir, epoch_log=rows
        )
        shutil.copy(
            f"{staging_dir}/epoch_log.parquet",
            tmp_path / f"epoch_log.parquet/{hour}.parquet",
        )
        actual_df = streaming.stream_early_stop(
            spark, str(tmp_path), str(tmp_path / "out"), patience=2
        )
        assert collect_tuples(actual_df) == expected


def test_early_stop_skips_history_of_unchanged_buckets(spark, awkward_dir, tmp_path):
    def ingest_epoch(epoch: int, run_ids: range) -> dict:
        rows = [(run_id, epoch, 1.0, 1.0, None, made_up.START) for run_id in run_ids]
        staging_dir = made_up.write_tables(
            tmp_path / f"epoch-{epoch}", awkward_dir, epoch_log=rows
        )
        shutil.copy(
            f"{staging_dir}/epoch_log.parquet",
            tmp_path / f"epoch_log.parquet/{epoch}.parquet",
        )
        actual_df = streaming.stream_early_stop(
            spark, str(tmp_path), str(tmp_path / "out"), patience=1
        )
        return {row.run_id: row.stop_epoch for row in actual_df.collect()}

    (tmp_path / "epoch_log.parquet").mkdir()
    ingest_epoch(1, range(20))
    history_files = (tmp_path / "out" / "verdicts_history").glob(
        "batch=0/rows/bucket=*/*.parquet"
    )
    unaffected_files = [
        path
        for path in history_files
        if 0 not in pq.read_table(path)["run_id"].to_pylist()
    ]
    for path in unaffected_files:
        # Corrupted on purpose: reading this file would fail the stream.
        path.write_bytes(b"not Parquet")
    assert unaffected_files and ingest_epoch(2, range(1)) == dict.fromkeys(
        range(20)
    ) | {0: 2}


def test_stream_loan_scoring_meets_accuracy_threshold(spark, sample_dir):
    sql = f"""WITH {expected_sql.LINES_CTE} SELECT file_name, line_no, loan_status, features
        FROM accepted JOIN ({expected_sql.LOAN_ENCODE_DELIVERIES}) USING (file_name, line_no)"""
    lines = {
        (r["file_name"], r["line_no"]): r for r in run_sql(sample_dir, sql).to_pylist()
    }
    predictions = streaming.stream_loan_scoring(spark, sample_dir).collect()
    assert sorted(row[:2] for row in predictions) == sorted(lines)
    label_matches = []
    for row in predictions:
        line = lines[row[:2]]
        assert (
            row.scored
            == (line["features"] is not None)
            == (row.approval_prob is not None)
        )
        if row.scored and line["loan_status"] in ("Y", "N"):
            label_matches.append(row.predicted_status == line["loan_status"])
    assert sum(label_matches) >= 0.8 * len(label_matches)


def test_saved_model_stream_scoring_matches_batch_scoring(
    spark, awkward_dir, tmp_path, monkeypatch
):
    loans.loan_score_undecided(spark, awkward_dir, str(tmp_path))
    model_dir = str(tmp_path / "model")
    applications_df = typed(
        parse_accepted_lines(read_table(spark, awkward_dir, "loan_csv_lines"))
    )
    expected_df = ApprovalModel.load(spark, model_dir).score(applications_df)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 400)
    monkeypatch.setattr(lookup, "HOT_KEYS", 2)
    actual_df = streaming.stream_loan_scoring(spark, awkward_dir, model_dir=model_dir)
    assert_same_rows(actual_df, expected_df.select(*actual_df.columns))


def test_stream_preserves_session_config_and_stops_queries(spark, awkward_dir):
    original_conf = spark.conf.getAll
    streaming.stream_epoch_metrics(spark, awkward_dir)
    assert spark.conf.getAll == original_conf and not spark.streams.active
