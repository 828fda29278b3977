"""Queries that replay a request log through a streaming job and return its final table.

The job is restarted after each replayed batch, so any state it carries over must be recovered
from its checkpoint and its tables.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kinelake.jobs.recognize import replies_table
from kinelake.plans.inputs import create_registry, create_store
from kinelake.runtime import run_concurrently, new_temp_path
from kinelake.schemas import RECORD_KEY, RECORDS
from kinelake.sources.tables import read_table, get_table_path
from kinelake.storage.derived import SessionTable
from kinelake.streaming.ingest import (
    firings_table,
    first_samples_table,
    start_decoded_ingest,
    start_first_samples,
    start_ingest,
    start_retrain_trigger,
)
from kinelake.streaming.recognition import (
    daily_errors_table,
    labels_table,
    start_error_tracking,
    start_recognition,
    start_replies,
)
from kinelake.streaming.runner import replay
from kinelake.streaming.sessions import start_sessions


def stream_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON uploads as a stream, with retraining, and return the final feature table."""
    store = create_store(spark, data_dir, "samples", "features")
    models_path = create_registry(spark).location
    for (bodies_path,) in _replay_tables(spark, data_dir, "request_bodies"):
        start_ingest(spark, bodies_path, store.location, models_path).awaitTermination()

    initial_keys = read_table(spark, data_dir, "stored_features").select(*RECORD_KEY)
    flagged_keys = initial_keys.withColumn("was_stored", lit(True)).hint("merge")
    features_df = store.features.read().join(flagged_keys, list(RECORD_KEY), "left")
    return features_df.select(
        *RECORDS.names, col("was_stored").isNull().alias("is_new")
    )


def stream_recognize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each window of the streamed requests exactly once with the deployed forest."""
    models_path = get_table_path(data_dir, "model_nodes")
    output_path = new_temp_path(spark, "labels")
    for (requests_path,) in _replay_tables(spark, data_dir, "recognition_requests"):
        start_recognition(
            spark, requests_path, models_path, output_path
        ).awaitTermination()
    return (
        labels_table(spark, output_path)
        .read()
        .select("request_id", "window_start", "predicted")
    )


def stream_recognize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respond to each streamed JSON request exactly once with its predicted activities."""
    models_path = get_table_path(data_dir, "model_nodes")
    output_path = new_temp_path(spark, "replies")
    for (bodies_path,) in _replay_tables(spark, data_dir, "request_bodies"):
        start_replies(spark, bodies_path, models_path, output_path).awaitTermination()
    return replies_table(spark, output_path).read().drop("received_at", "n_windows")


def stream_recognize_while_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest and recognition concurrently, and report the model version used per window.

    Version 1 is the deployed forest, and each retraining increments the version.
    """
    store_path = create_store(spark, data_dir, "samples", "features").location
    models_path = create_registry(spark, data_dir).location
    output_path = new_temp_path(spark, "labels")
    for uploads_path, requests_path in _replay_tables(
        spark, data_dir, "uploads", "recognition_requests"
    ):
        queries = [
            start_recognition(spark, requests_path, models_path, output_path),
            start_decoded_ingest(spark, uploads_path, store_path, models_path),
        ]
        run_concurrently(spark, *(query.awaitTermination for query in queries))
    return labels_table(spark, output_path).read()


def stream_retrain_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a retrain event each time streamed uploads accumulate over 100 feature records."""
    output_path = new_temp_path(spark, "firings")
    for (uploads_path,) in _replay_tables(spark, data_dir, "uploads"):
        start_retrain_trigger(spark, uploads_path, output_path).awaitTermination()
    return firings_table(spark, output_path).read().drop("received_at")


def stream_insert_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated raw sample table from a stream with late and duplicate uploads."""
    output_path = new_temp_path(spark, "samples")
    for (uploads_path,) in _replay_tables(spark, data_dir, "uploads"):
        start_first_samples(spark, uploads_path, output_path).awaitTermination()
    return first_samples_table(spark, output_path).read().drop("received_at")


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed uploads, merging sessions when late readings close the gap."""
    output_path = new_temp_path(spark, "sessions")
    for (uploads_path,) in _replay_tables(spark, data_dir, "uploads"):
        start_sessions(spark, uploads_path, output_path).awaitTermination()
    return (
        SessionTable(spark, output_path)
        .read()
        .withColumnRenamed("n_samples", "n_times")
    )


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily error rate of the deployed models on a stream of labelled uploads."""
    models_path = get_table_path(data_dir, "model_nodes")
    output_path = new_temp_path(spark, "errors")
    for (uploads_path,) in _replay_tables(spark, data_dir, "uploads"):
        start_error_tracking(
            spark, uploads_path, models_path, output_path
        ).awaitTermination()
    return daily_errors_table(spark, output_path).read()


def _replay_tables(
    spark: SparkSession, data_dir: str, *logs: str
) -> Iterator[list[str]]:
    return replay([read_table(spark, data_dir, name) for name in logs])
