"""Streaming ingestion, and the stages of it that can run as standalone jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from kinelake.jobs.ingest import Ingestion
from kinelake.operators.counter import list_firings
from kinelake.operators.first_write import first_per_key, sort_optimized_key
from kinelake.operators.requests import explode_uploads, record_counts
from kinelake.runtime import materialize
from kinelake.schemas import (
    INT,
    LONG,
    READING_ORDER,
    SAMPLE_KEY,
    SAMPLES,
    TIMESTAMP,
    build_schema,
)
from kinelake.settings import RETRAIN_THRESHOLD, UPLOAD_ENDPOINT
from kinelake.storage.changes import MergeOnReadTable
from kinelake.storage.layout import TableSpec
from kinelake.storage.ledger import RetrainLedger
from kinelake.storage.table import AppendOnlyTable
from kinelake.streaming.runner import AVAILABLE_NOW, Intake

_DEDUPLICATED_SAMPLES_SPEC = TableSpec(
    build_schema(SAMPLES, received_at=TIMESTAMP, upload_id=LONG, pos=INT),
    SAMPLE_KEY,
    time="timestamp_ms",
)
_RETRAIN_EVENTS_SPEC = TableSpec(
    build_schema(
        firing_no=LONG,
        upload_id=LONG,
        received_at=TIMESTAMP,
        n_uploads=LONG,
        n_records=LONG,
    ),
    ["firing_no"],
    time="received_at",
)


def start_ingest(
    spark: SparkSession,
    input_location: str,
    store_location: str,
    model_location: str,
    intake: Intake = AVAILABLE_NOW,
) -> StreamingQuery:
    """Ingest a stream of raw JSON bodies, retraining after each batch that reaches the threshold.

    For duplicate keys, the earliest batch wins. Within a batch, the earliest arrival time wins.
    """
    ingestion = Ingestion(spark, store_location, model_location)
    bodies_df = intake.bodies(spark, input_location, UPLOAD_ENDPOINT)
    query_location = f"{ingestion.location}/bodies"
    return intake.start(
        bodies_df, lambda batch_df, _: ingestion.add_bodies(batch_df), query_location
    )


def start_decoded_ingest(
    spark: SparkSession,
    input_location: str,
    store_location: str,
    model_location: str,
    intake: Intake = AVAILABLE_NOW,
) -> StreamingQuery:
    """Like ``start_ingest``, but for a stream of already decoded uploads."""
    ingestion = Ingestion(spark, store_location, model_location)
    uploads_df = intake.uploads(spark, input_location)
    query_location = f"{ingestion.location}/uploads"
    return intake.start(
        uploads_df, lambda batch_df, _: ingestion.add_uploads(batch_df), query_location
    )


def first_samples_table(spark: SparkSession, location: str) -> MergeOnReadTable:
    """Open the output of ``start_first_samples``: samples with their upload and list position."""
    return MergeOnReadTable(spark, location, _DEDUPLICATED_SAMPLES_SPEC)


def start_first_samples(
    spark: SparkSession,
    input_location: str,
    output_location: str,
    intake: Intake = AVAILABLE_NOW,
) -> StreamingQuery:
    """Deduplicate readings by device and time, keeping the earliest received.

    The result does not depend on the order in which uploads are delivered.
    """
    table = first_samples_table(spark, output_location)
    rank = struct(*READING_ORDER)

    def upsert_earliest(batch_df: DataFrame, batch_id: int) -> None:
        table.fold_if_due(batch_id)
        readings_df = explode_uploads(batch_df)
        existing_df = table.near(readings_df, before=batch_id).select(
            *SAMPLE_KEY, rank.alias("held_rank")
        )
        upserts_df = (
            first_per_key(readings_df, SAMPLE_KEY, READING_ORDER)
            .join(existing_df.hint("merge"), sort_optimized_key(SAMPLE_KEY), "left")
            .filter(col("held_rank").isNull() | (rank < col("held_rank")))
        )
        table.apply(batch_id, materialize(upserts_df))

    return intake.start(
        intake.uploads(spark, input_location), upsert_earliest, output_location
    )


def firings_table(spark: SparkSession, location: str) -> AppendOnlyTable:
    """Open the output of ``start_retrain_trigger``: one row per retrain event."""
    return AppendOnlyTable(spark, location, _RETRAIN_EVENTS_SPEC)


def start_retrain_trigger(
    spark: SparkSession,
    input_location: str,
    output_location: str,
    intake: Intake = AVAILABLE_NOW,
    *,
    retrain_after: int = RETRAIN_THRESHOLD,
) -> StreamingQuery:
    """Write an event each time the record count of incoming uploads reaches ``retrain_after``."""
    events_table = firings_table(spark, output_location)
    ledger = RetrainLedger(spark, f"{output_location}/_counter", retrain_after)

    def count_records(batch_df: DataFrame, _: int) -> None:
        with ledger.counting(
            ledger.uncounted(materialize(record_counts(batch_df)))
        ) as counter_update:
            if counter_update.fired:
                events_table.insert_absent(
                    list_firings(counter_update.uploads, counter_update.before)
                )

    return intake.start(
        intake.uploads(spark, input_location), count_records, output_location
    )
