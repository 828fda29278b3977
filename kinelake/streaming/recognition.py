"""Streaming jobs for activity recognition and for monitoring the deployed models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from kinelake.jobs.recognize import (
    process_request_bodies,
    predict_windows,
    replies_table,
)
from kinelake.jobs.train import model_for_recognition
from kinelake.models.evaluation import error_counts
from kinelake.models.registry import ModelRegistry
from kinelake.operators.requests import request_features
from kinelake.runtime import materialize
from kinelake.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    UPLOAD_ORDER,
    build_schema,
)
from kinelake.settings import FOREST, CLASSIFIER_CONFIGS, RECOGNITION_ENDPOINT
from kinelake.storage.answers import ResponseTable
from kinelake.storage.changes import MergeOnReadTable
from kinelake.storage.layout import TableSpec
from kinelake.streaming.runner import AVAILABLE_NOW, Intake

_PREDICTIONS_SPEC = TableSpec(
    build_schema(
        request_id=LONG,
        received_at=TIMESTAMP,
        window_start=LONG,
        predicted=INT,
        model_version=LONG,
    ),
    ["request_id", "window_start"],
    time="received_at",
)
_DAILY_ERRORS_SPEC = TableSpec(
    build_schema(
        received_date=DATE,
        model_name=STRING,
        n_windows=LONG,
        n_wrong=LONG,
        error_rate=DOUBLE,
    ),
    ["model_name", "received_date"],
    time="received_date",
)
_SCORED_UPLOADS_SPEC = TableSpec(
    build_schema(upload_id=LONG, received_at=TIMESTAMP),
    ["upload_id"],
    time="received_at",
)


def labels_table(spark: SparkSession, location: str) -> ResponseTable:
    """Return the ``start_recognition`` output table: a prediction and model version per window."""
    return ResponseTable(spark, location, _PREDICTIONS_SPEC)


def start_recognition(
    spark: SparkSession,
    input_location: str,
    model_location: str,
    output_location: str,
    intake: Intake = AVAILABLE_NOW,
    *,
    store_location: str | None = None,
) -> StreamingQuery:
    """Predict each window of the decoded requests once, using the latest random forest.

    If ``store_location`` is set, a missing or unreadable model is trained from that store. With
    no model, predictions stay null until the request is redelivered after one is deployed.
    """
    registry = ModelRegistry(spark, model_location)
    output_table = labels_table(spark, output_location)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        forest = model_for_recognition(registry, FOREST, store_location)
        predictions_df = predict_windows(batch_df, "request_id", forest.model)
        versioned_df = predictions_df.withColumn(
            "model_version", lit(forest.version).cast("long")
        )
        pending_df = output_table.unanswered(
            materialize(versioned_df.select(*_PREDICTIONS_SPEC.schema.names))
        )
        output_table.record(pending_df, lit(True) if forest.model is None else None)

    requests_df = intake.recognition_requests(spark, input_location)
    return intake.start(requests_df, process_batch, output_location)


def start_replies(
    spark: SparkSession,
    input_location: str,
    model_location: str,
    output_location: str,
    intake: Intake = AVAILABLE_NOW,
    *,
    store_location: str | None = None,
) -> StreamingQuery:
    """Write one response per raw JSON request in the stream, listing its predicted activities.

    If ``store_location`` is set, a missing or unreadable model is trained from that store.
    """
    registry = ModelRegistry(spark, model_location)
    output_table = replies_table(spark, output_location)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        process_request_bodies(
            output_table,
            batch_df,
            model_for_recognition(registry, FOREST, store_location).model,
        )

    bodies_df = intake.bodies(spark, input_location, RECOGNITION_ENDPOINT)
    return intake.start(bodies_df, process_batch, output_location)


def daily_errors_table(spark: SparkSession, location: str) -> MergeOnReadTable:
    """Return the ``start_error_tracking`` output table: one row per model and arrival date."""
    return MergeOnReadTable(spark, location, _DAILY_ERRORS_SPEC)


def start_error_tracking(
    spark: SparkSession,
    input_location: str,
    model_location: str,
    output_location: str,
    intake: Intake = AVAILABLE_NOW,
) -> StreamingQuery:
    """Score labelled uploads with the deployed models and upsert the daily error rates."""
    registry = ModelRegistry(spark, model_location)
    daily_errors = daily_errors_table(spark, output_location)
    scored_uploads = MergeOnReadTable(
        spark, f"{output_location}/_scored", _SCORED_UPLOADS_SPEC
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_errors.fold_if_due(batch_id)
        scored_uploads.fold_if_due(batch_id)
        models = {
            config.name: registry.load(config.name) for config in CLASSIFIER_CONFIGS
        }
        upload_errors_df = error_counts(
            request_features(batch_df, "upload_id"), models, by=UPLOAD_ORDER
        )
        increments_df = (
            scored_uploads.first_seen(batch_id, materialize(upload_errors_df))
            .withColumn("received_date", col("received_at").cast("date"))
            .unpivot(
                ["received_date", "n_windows"],
                [col(f"{name}_wrong").alias(name) for name in models],
                "model_name",
                "n_wrong",
            )
            .filter(col("n_wrong").isNotNull())
        )
        totals_df = (
            increments_df.unionByName(
                daily_errors.near(increments_df, before=batch_id).drop("error_rate")
            )
            .groupBy("received_date", "model_name")
            .agg(
                F.sum("n_windows").alias("n_windows"), F.sum("n_wrong").alias("n_wrong")
            )
        )
        error_rate = col("n_wrong") / col("n_windows")
        daily_errors.apply(batch_id, totals_df.withColumn("error_rate", error_rate))

    return intake.start(
        intake.uploads(spark, input_location), process_batch, output_location
    )
