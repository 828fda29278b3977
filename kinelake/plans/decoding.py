"""Queries on raw text: JSON request bodies and CSV recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinelake.jobs.validate import validate
from kinelake.operators.features import features_per_recording
from kinelake.operators.requests import explode_readings
from kinelake.operators.sessions import session_window_count, sessionize
from kinelake.runtime import new_temp_path
from kinelake.settings import RECORDING_WINDOW_MS
from kinelake.sources.bodies import decode_bodies
from kinelake.sources.recordings import parse_recordings, parse_valid_lines
from kinelake.sources.tables import read_table


def decode_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every valid JSON body into typed readings, each with its position in the body."""
    decoded = decode_bodies(read_table(spark, data_dir, "request_bodies"))
    return explode_readings(decoded, "body_id").drop("received_at")


def validate_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every body, count the fields that will default to 0, and quarantine invalid bodies."""
    bodies = read_table(spark, data_dir, "request_bodies")
    return validate(bodies, new_temp_path(spark, "quarantine"))


def read_recording_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every non-empty line of the CSV recordings into typed columns, or flag it as invalid."""
    return parse_recordings(read_table(spark, data_dir, "recording_files"))


def recording_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eleven features over each whole recording, detecting peaks in its signal file."""
    lines = parse_valid_lines(
        _group_files_by_recording(spark, data_dir), "axes", "signal"
    )
    return features_per_recording(lines)


def recording_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each recording's timestamp file and count the half-second windows per session."""
    lines = parse_valid_lines(_group_files_by_recording(spark, data_dir), "times")
    timestamps = lines.select("recording_id", "timestamp_ms").distinct()
    return sessionize(timestamps, ["recording_id"]).select(
        "recording_id",
        "session_start",
        "session_end",
        col("n_samples").alias("n_times"),
        session_window_count(window_ms=RECORDING_WINDOW_MS).alias("n_windows"),
    )


def _group_files_by_recording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the raw files by recording, which is cheaper than shuffling their parsed lines."""
    return read_table(spark, data_dir, "recording_files").repartition("recording_id")
