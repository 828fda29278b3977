"""Sessionize a stream of uploads into recording sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kinelake.operators.requests import explode_uploads
from kinelake.runtime import materialize
from kinelake.schemas import INT, LONG, SERIES_KEY, build_schema
from kinelake.settings import SESSION_GAP_MS
from kinelake.storage.changes import MergeOnReadTable
from kinelake.storage.derived import SessionTable
from kinelake.storage.layout import TableSpec
from kinelake.streaming.runner import AVAILABLE_NOW, Intake

_SAMPLE_TIMES_SPEC = TableSpec(
    build_schema(imei=LONG, activity=INT, timestamp_ms=LONG),
    [*SERIES_KEY, "timestamp_ms"],
    time="timestamp_ms",
)


def start_sessions(
    spark: SparkSession,
    input_location: str,
    output_location: str,
    intake: Intake = AVAILABLE_NOW,
    *,
    gap_ms: int = SESSION_GAP_MS,
) -> StreamingQuery:
    """Incrementally sessionize decoded uploads, including arbitrarily late readings.

    The output is a ``SessionTable``. Sessions count distinct timestamps, so a state table tracks
    the timestamps already seen to deduplicate them across micro-batches.
    """
    sessions = SessionTable(spark, output_location, gap_ms=gap_ms)
    seen_timestamps = MergeOnReadTable(
        spark, f"{output_location}/_times", _SAMPLE_TIMES_SPEC
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sessions.fold_if_due(batch_id)
        seen_timestamps.fold_if_due(batch_id)
        timestamps_df = (
            explode_uploads(batch_df).select(*_SAMPLE_TIMES_SPEC.key).distinct()
        )
        sessions.add_samples(
            batch_id, seen_timestamps.first_seen(batch_id, materialize(timestamps_df))
        )

    return intake.start(
        intake.uploads(spark, input_location), process_batch, output_location
    )
