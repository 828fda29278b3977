"""Queries on the raw sample history: series, sessions, windows and incremental updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinelake.functions.motion import magnitude
from kinelake.jobs.history import backfill_features
from kinelake.operators.first_write import first_per_key, exclude_existing_keys
from kinelake.operators.history import (
    CLIPPED_RULES,
    history_windows,
    count_mixed_samples,
)
from kinelake.operators.profiles import (
    estimate_daily_devices,
    describe_series,
    sampling_intervals,
)
from kinelake.operators.requests import explode_uploads
from kinelake.operators.sessions import (
    find_gaps,
    session_window_count,
    sessionize,
    with_steps,
)
from kinelake.plans.inputs import create_store
from kinelake.runtime import materialize, run_concurrently, new_temp_path
from kinelake.schemas import (
    HISTORY_WINDOWS,
    READING_ORDER,
    RECORD_KEY,
    RECORDS,
    SAMPLE_KEY,
    SAMPLES,
    SERIES_KEY,
    SESSIONS,
)
from kinelake.sources.tables import read_table
from kinelake.storage.derived import HistoryTables, SessionTable
from kinelake.storage.store import SAMPLES_SPEC


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each (device, activity) series with its time bounds and training eligibility."""
    return describe_series(_samples(spark, data_dir))


def sample_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's magnitude and time delta from the previous sample in its series."""
    id_cols = [*SERIES_KEY, "timestamp_ms"]
    magnitudes = _samples(spark, data_dir).select(
        *id_cols, magnitude().alias("magnitude")
    )
    return with_steps(magnitudes).select(*id_cols, "prev_ms", "delta_ms", "magnitude")


def sample_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the recording gaps per device and activity."""
    return find_gaps(_samples(spark, data_dir))


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the samples and count the five-second windows in each session."""
    return sessionize(_samples(spark, data_dir)).select(
        *SERIES_KEY,
        "session_no",
        "session_start",
        "session_end",
        "n_samples",
        session_window_count().alias("n_windows"),
    )


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute labelled feature windows over the full history, using the same logic as training."""
    return history_windows(_samples(spark, data_dir)).select(*HISTORY_WINDOWS.names)


def history_features_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features over full windows of each session's own samples, detecting peaks on y."""
    return history_windows(_samples(spark, data_dir), CLIPPED_RULES).select(
        *HISTORY_WINDOWS.names
    )


def history_window_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each window's samples from another label or session, or shared with other windows."""
    return count_mixed_samples(_samples(spark, data_dir))


def approx_sampling_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and worst-case sampling intervals per device to check the gap threshold."""
    return sampling_intervals(_samples(spark, data_dir))


def approx_daily_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct device counts per activity."""
    return estimate_daily_devices(_samples(spark, data_dir))


def backfill_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feature table from the history and read back the inserted records."""
    store = create_store(spark, data_dir, "features")
    inserted = backfill_features(store, _samples(spark, data_dir))
    stored = store.features.read().join(
        inserted.hint("merge"), list(RECORD_KEY), "left_semi"
    )
    return stored.select(*RECORDS.names)


def update_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a session table, merge the uploads into it, and return the new or changed sessions."""
    samples = _samples(spark, data_dir)
    sessions = SessionTable(spark, new_temp_path(spark, "sessions"))
    _, inserted = run_concurrently(
        spark,
        lambda: sessions.build(samples),
        lambda: _get_new_readings(spark, data_dir),
    )
    changed = sessions.add_samples(1, inserted).filter(col("change").isNotNull())
    return changed.select(*SESSIONS.names, "n_inserted", "n_old_sessions", "change")


def update_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history feature table, merge the uploads into it, and return the changed windows."""
    samples = _samples(spark, data_dir)
    tables = HistoryTables(spark, new_temp_path(spark, "history"))
    _, inserted = run_concurrently(
        spark, lambda: tables.build(samples), lambda: _get_new_readings(spark, data_dir)
    )
    return tables.add_samples(1, inserted, samples.unionByName(inserted))


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_samples")


def _get_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated upload readings whose keys are not already in the stored samples."""
    readings = explode_uploads(read_table(spark, data_dir, "uploads"))
    existing = SAMPLES_SPEC.narrow(_samples(spark, data_dir), readings)
    new_readings = exclude_existing_keys(
        first_per_key(readings, SAMPLE_KEY, READING_ORDER), existing, SAMPLE_KEY
    )
    return materialize(new_readings.select(*SAMPLES.names))
