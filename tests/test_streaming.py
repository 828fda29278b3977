"""Test that streaming output matches the batch SQL despite redeliveries, restarts and a failed batch."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from kinelake.jobs.recognize import replies_table
from kinelake.models.registry import ModelRegistry
from kinelake.plans import streams_sql
from kinelake.schemas import RECOGNITION_REQUESTS
from kinelake.sources.tables import DATA_TABLES, get_table_path
from kinelake.storage.changes import COMPACTION_INTERVAL_SETTING, MergeOnReadTable
from kinelake.storage.derived import SessionTable
from kinelake.storage.table import AppendOnlyTable
from kinelake.storage.versions import VersionedDirectory
from kinelake.streaming.ingest import (
    firings_table,
    first_samples_table,
    start_first_samples,
    start_retrain_trigger,
)
from kinelake.streaming.recognition import (
    daily_errors_table,
    labels_table,
    start_error_tracking,
    start_recognition,
    start_replies,
)
from kinelake.streaming.runner import Intake
from kinelake.streaming.sessions import start_sessions
from tests.builders import (
    as_request,
    make_constant_model,
    write_parquet_atomically,
    readings,
    to_sorted_tuples,
    make_upload,
)
from tests.comparison import assert_same_rows, run_sql
from tests.faults import inject_failure_after
from tests.odd_data import build_edge_case_tables

ZERO_INTERVAL_OPTIONS = Intake(every="0 seconds")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def rough_ride(spark, tmp_path, configure):
    """Return a function that streams an edge-case table in three batches, restarting the job between them.

    The second batch fails at the injected fault and is retried. The third redelivers earlier rows.
    Change logs are compacted before every batch.
    """
    configure(COMPACTION_INTERVAL_SETTING, "1")

    def run_with_fault(table_name, start_job, fault, *, newest_first):
        schema = DATA_TABLES[table_name]
        rows = sorted(
            build_edge_case_tables()[table_name],
            key=lambda row: (row["received_at"], row[schema.names[0]]),
            reverse=newest_first,
        )
        first_split = len(rows) // 8
        second_split = len(rows) - 1
        for batch_index, batch_rows in enumerate(
            [
                rows[:first_split],
                rows[first_split:second_split],
                rows[second_split:] + rows[::2],
            ]
        ):
            source_dir = write_parquet_atomically(
                tmp_path / "inbox", batch_rows, schema
            )
            if batch_index == 1:
                with fault, pytest.raises(StreamingQueryException, match="outage"):
                    start_job(spark, source_dir).awaitTermination()
            start_job(spark, source_dir).awaitTermination()

    return run_with_fault


def test_each_request_body_gets_one_reply_despite_late_duplicates(
    spark, odd_dir, output, rough_ride
):
    model_path = get_table_path(odd_dir, "model_nodes")
    start_job = partial(
        start_replies, model_location=model_path, output_location=output
    )
    rough_ride(
        "request_bodies",
        start_job,
        inject_failure_after(AppendOnlyTable, "append"),
        newest_first=True,
    )
    replies_df = replies_table(spark, output).read().drop("received_at", "n_windows")
    assert_same_rows(
        replies_df, run_sql(odd_dir, streams_sql.STREAM_RECOGNIZE_REQUESTS)
    )


@pytest.mark.parametrize(
    ("step", "call"),
    [
        pytest.param((AppendOnlyTable, "append"), 1, id="after the entries"),
        pytest.param((AppendOnlyTable, "append"), 2, id="after the firings"),
        pytest.param((VersionedDirectory, "publish"), 2, id="after the counter"),
    ],
)
def test_retrain_trigger_events_are_written_exactly_once(
    spark, odd_dir, output, rough_ride, step, call
):
    start_job = partial(start_retrain_trigger, output_location=output)
    rough_ride(
        "uploads", start_job, inject_failure_after(*step, call=call), newest_first=False
    )
    expected = run_sql(odd_dir, streams_sql.STREAM_RETRAIN_TRIGGER)
    assert expected.num_rows > 1
    assert_same_rows(firings_table(spark, output).read().drop("received_at"), expected)


def test_keeps_earliest_reading_despite_out_of_order_delivery(
    spark, odd_dir, output, rough_ride
):
    start_job = partial(start_first_samples, output_location=output)
    rough_ride(
        "uploads",
        start_job,
        inject_failure_after(MergeOnReadTable, "apply"),
        newest_first=True,
    )
    samples_df = first_samples_table(spark, output).read().drop("received_at")
    assert_same_rows(samples_df, run_sql(odd_dir, streams_sql.STREAM_INSERT_SAMPLES))


@pytest.mark.parametrize("failing_write", [1, 2])
def test_sessions_count_distinct_timestamps(
    spark, odd_dir, output, rough_ride, failing_write
):
    fault = inject_failure_after(MergeOnReadTable, "apply", call=failing_write)
    rough_ride(
        "uploads",
        partial(start_sessions, output_location=output),
        fault,
        newest_first=True,
    )
    sessions_df = (
        SessionTable(spark, output).read().withColumnRenamed("n_samples", "n_times")
    )
    assert_same_rows(
        sessions_df, run_sql(odd_dir, streams_sql.STREAM_ACTIVITY_SESSIONS)
    )


def test_late_reading_merges_sessions_in_running_stream(spark, tmp_path, output):
    schema = DATA_TABLES["uploads"]
    source_dir = write_parquet_atomically(
        tmp_path / "inbox", [make_upload(1, readings([100, 200, 1000]))], schema
    )
    query = start_sessions(spark, source_dir, output, ZERO_INTERVAL_OPTIONS)

    def process_and_read_sessions():
        query.processAllAvailable()
        return to_sorted_tuples(
            SessionTable(spark, output).read().drop("imei", "activity")
        )

    try:
        assert process_and_read_sessions() == [(100, 200, 2), (1000, 1000, 1)]
        write_parquet_atomically(
            tmp_path / "inbox", [make_upload(2, readings([0, 200, 600]))], schema
        )
        assert process_and_read_sessions() == [(0, 1000, 5)]
    finally:
        query.stop()


def test_each_upload_is_scored_exactly_once(spark, odd_dir, output, rough_ride):
    model_path = get_table_path(odd_dir, "model_nodes")
    start_job = partial(
        start_error_tracking, model_location=model_path, output_location=output
    )
    rough_ride(
        "uploads",
        start_job,
        inject_failure_after(MergeOnReadTable, "apply", call=2),
        newest_first=True,
    )
    expected = run_sql(odd_dir, streams_sql.STREAM_MODEL_ERROR)
    assert_same_rows(daily_errors_table(spark, output).read(), expected)


def test_each_window_is_labelled_exactly_once(spark, odd_dir, output, rough_ride):
    model_path = get_table_path(odd_dir, "model_nodes")
    start_job = partial(
        start_recognition, model_location=model_path, output_location=output
    )
    rough_ride(
        "recognition_requests",
        start_job,
        inject_failure_after(AppendOnlyTable, "append"),
        newest_first=True,
    )
    labels_df = labels_table(spark, output).read().drop("received_at", "model_version")
    assert_same_rows(labels_df, run_sql(odd_dir, streams_sql.STREAM_RECOGNIZE))


def test_running_stream_loads_each_new_model_version(spark, tmp_path, output):
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    source_dir = write_parquet_atomically(tmp_path / "inbox", [], RECOGNITION_REQUESTS)
    query = start_recognition(
        spark, source_dir, registry.location, output, ZERO_INTERVAL_OPTIONS
    )
    snapshots = []
    try:
        for latest_id in range(3):
            request_rows = [
                as_request(make_upload(request_id, readings([0, 3000])))
                for request_id in range(latest_id + 1)
            ]
            write_parquet_atomically(
                tmp_path / "inbox", request_rows, RECOGNITION_REQUESTS
            )
            query.processAllAvailable()
            labels_df = labels_table(spark, output).read()
            snapshots.append(
                to_sorted_tuples(labels_df, "request_id", "model_version", "predicted")
            )
            registry.save(make_constant_model("forest", 2 - latest_id))
    finally:
        query.stop()
    assert snapshots == [
        [(0, None, None)],
        [(0, 1, 2), (1, 1, 2)],
        [(0, 1, 2), (1, 1, 2), (2, 2, 1)],
    ]
