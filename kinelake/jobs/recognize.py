"""Score recognition requests with a deployed model. Recognition never modifies the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    count_if,
    first,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from kinelake.jobs.train import model_for_recognition
from kinelake.models.registry import ModelRegistry
from kinelake.models.trees import TreeModel, with_prediction
from kinelake.operators.features import features_per_window
from kinelake.operators.requests import request_features, windowed_readings
from kinelake.schemas import BOOLEAN, INT, LONG, SAMPLES, TIMESTAMP, build_schema
from kinelake.settings import FOREST, RECOGNITION_ENDPOINT, ClassifierConfig
from kinelake.sources.bodies import decode_bodies, read_bodies
from kinelake.storage.answers import ResponseTable
from kinelake.storage.layout import TableSpec

_REPLY_SCHEMA = build_schema(
    body_id=LONG,
    received_at=TIMESTAMP,
    accepted=BOOLEAN,
    n_windows=LONG,
    activities=ArrayType(INT),
)
_REPLIES_SPEC = TableSpec(_REPLY_SCHEMA, ["body_id"], time="received_at")


def recognize(
    spark: SparkSession,
    input_location: str,
    model_location: str,
    output_location: str,
    *,
    store_location: str | None = None,
    learner: ClassifierConfig = FOREST,
    source_format: str = "parquet",
) -> DataFrame:
    """Process each JSON request that has no final reply yet and return all replies.

    If ``store_location`` is set, a missing or unreadable model is first trained from that store
    and saved.
    """
    bodies = read_bodies(
        spark, input_location, RECOGNITION_ENDPOINT, source_format=source_format
    )
    deployed = model_for_recognition(
        ModelRegistry(spark, model_location), learner, store_location
    )
    output = replies_table(spark, output_location)
    process_request_bodies(output, bodies, deployed.model)
    return output.read()


def replies_table(spark: SparkSession, location: str) -> ResponseTable:
    """Return the output table for batch and streaming recognition, with one reply per request."""
    return ResponseTable(spark, location, _REPLIES_SPEC)


def process_request_bodies(
    output: ResponseTable, bodies: DataFrame, model: TreeModel | None
) -> None:
    """Write replies for unanswered request bodies, skipping the rest without decoding them.

    A reply that is null because no model was available is provisional. It is replaced when the
    body is reprocessed with a model.
    """
    is_provisional = col("accepted") if model is None else None
    output.record(replies(output.unanswered(bodies), model), is_provisional)


def predict_windows(
    requests: DataFrame, id_column: str, model: TreeModel | None
) -> DataFrame:
    """Return the features and ``predicted`` label for each retained window of decoded requests."""
    return with_prediction(request_features(requests, id_column), model)


def replies(bodies: DataFrame, model: TreeModel | None) -> DataFrame:
    """Return ``n_windows`` and the time-ordered predicted ``activities`` for each distinct body.

    ``activities`` is empty if the body is too short for a window, and null if the body was
    rejected or no model is available.
    """
    # A single null reading yields no retained window but keeps bodies without readings in the output.
    placeholder = array(lit(None).cast(SAMPLES))
    padded_readings = when(array_size("readings") > 0, col("readings")).otherwise(
        placeholder
    )
    readings = windowed_readings(
        decode_bodies(bodies).withColumn("readings", padded_readings),
        "body_id",
        carried=[col("reason").isNull().alias("accepted")],
        distinct=True,
    )
    metadata_aggs = [
        first(name).alias(name) for name in ("received_at", "accepted", "kept")
    ]
    windows = features_per_window(
        readings, ["window_start", "body_id"], extra=metadata_aggs
    )
    predictions = collect_list(when(col("kept"), struct("window_start", "predicted")))
    is_scored = col("accepted") & lit(model is not None)
    return (
        with_prediction(windows, model)
        .groupBy("body_id", "received_at", "accepted")
        .agg(
            count_if("kept").alias("n_windows"),
            when(is_scored, sort_array(predictions)["predicted"]).alias("activities"),
        )
    )
