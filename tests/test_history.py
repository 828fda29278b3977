"""Test windowing of the raw sample history and incremental updates of the derived tables."""

from __future__ import annotations

import pytest

from kinelake.functions.time import DAY_MS
from kinelake.jobs.history import backfill_features
from kinelake.operators.history import (
    CLIPPED_RULES,
    HistoryRules,
    history_windows,
    count_mixed_samples,
)
from kinelake.operators.sessions import sessionize
from kinelake.schemas import HISTORY_WINDOWS, SAMPLES, SESSIONS, UPLOADS
from kinelake.sources.tables import read_table
from kinelake.storage.derived import HistoryTables, SessionTable
from kinelake.storage.store import Store
from tests.builders import make_df, reading, readings, to_sorted_tuples
from tests.comparison import assert_same_rows

# The last window of the long session includes a sample with a different label.
WINDOW_OVERRUN_READINGS = [
    *readings([*range(0, 23_001, 200), 60_000]),
    reading(24_000, activity=1),
]


@pytest.mark.parametrize(("n_samples", "n_windows"), [(100, 0), (101, 4)])
def test_series_requires_more_than_100_samples(spark, n_samples, n_windows):
    samples_df = make_df(spark, readings(range(0, 200 * n_samples, 200)), SAMPLES)
    assert history_windows(samples_df).count() == n_windows


def test_window_includes_device_samples_of_any_activity(spark):
    counts_df = count_mixed_samples(make_df(spark, WINDOW_OVERRUN_READINGS, SAMPLES))
    assert to_sorted_tuples(
        counts_df, "activity", "window_start", "n_samples", "n_other_activity"
    ) == [
        *((0, start, 25, 0) for start in range(0, 20_000, 5000)),
        (0, 20_000, 17, 1),
    ]


def test_clipped_windows_stay_within_session_bounds(spark):
    samples_df = make_df(
        spark, [*WINDOW_OVERRUN_READINGS, reading(50, activity=1)], SAMPLES
    )
    windows_df = history_windows(samples_df, CLIPPED_RULES)
    assert to_sorted_tuples(windows_df, "window_start", "n_samples") == [
        (i * 5000, 25) for i in range(4)
    ]


def test_empty_windows_are_omitted_with_custom_rules(spark):
    rules = HistoryRules(window_ms=100, gap_ms=1000, sample_threshold=0)
    windows_df = history_windows(
        make_df(spark, readings([0, 10, 990, 1030, 1100]), SAMPLES), rules
    )
    assert to_sorted_tuples(windows_df, "window_start", "n_samples") == [
        (0, 2),
        (900, 1),
        (1000, 1),
    ]


def test_backfill_prefers_lowest_label_and_is_idempotent(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    rows = [
        *readings([0, *range(150, 20_000, 150)], activity=2, age=40),
        *readings([5000, *range(5001, 20_000, 100)], activity=1),
    ]
    store.load(samples=make_df(spark, rows, SAMPLES))

    assert backfill_features(store).count() == 3
    assert backfill_features(store).count() == 0
    assert to_sorted_tuples(
        store.features.read(), "timestamp_start", "activity", "age"
    ) == [
        (0, 2, 40),
        (5000, 1, 30),
        (10_000, 1, 30),
    ]


def test_incremental_update_finds_long_running_sessions_and_skips_distant_sessions(
    spark, tmp_path
):
    def make_session(start, end):
        return dict(zip(SESSIONS.names, (1, 0, start, end, 1)))

    midnight = 100 * DAY_MS
    nearby_sessions = [
        make_session(0, midnight - 300),
        make_session(midnight + 300, midnight + 300),
    ]
    distant_session = make_session(2 * midnight, 2 * midnight)
    table = SessionTable(spark, str(tmp_path))
    table.apply(0, make_df(spark, [*nearby_sessions, distant_session], SESSIONS))

    for batch_no, (time, change) in enumerate(
        [(midnight, "merged"), (midnight // 2, "grown")], 1
    ):
        updated_df = table.add_samples(
            batch_no, make_df(spark, [reading(time)], SAMPLES)
        )
        assert to_sorted_tuples(updated_df, "session_start", "change") == [(0, change)]
    assert to_sorted_tuples(table.read()) == [
        (1, 0, 0, midnight + 300, 4),
        tuple(distant_session.values()),
    ]


def assert_matches_full_recompute(derived_tables, store):
    derived_tables.catch_up()
    samples_df = store.samples.read()
    assert_same_rows(
        derived_tables.sessions.read(), sessionize(samples_df).select(*SESSIONS.names)
    )
    recomputed_df = history_windows(samples_df).select(*HISTORY_WINDOWS.names)
    assert_same_rows(derived_tables.windows.read(), recomputed_df)


def test_incremental_update_prunes_distant_partitions(spark, tmp_path):
    times = [
        day * DAY_MS + offset
        for day in (0, 200, 400)
        for offset in range(0, 30_000, 200)
    ]
    existing_df, new_df = (
        make_df(spark, readings(batch_times), SAMPLES)
        for batch_times in (times, [400 * DAY_MS + 1])
    )
    tables = HistoryTables(spark, str(tmp_path))
    tables.build(existing_df)
    # Deliberately corrupt the distant partitions so the update fails if it reads any of them.
    for name in ("sessions", "windows"):
        for period in (0, 6):
            for path in (tmp_path / name / f"period_32d={period}").iterdir():
                path.write_text("not a table")
    changes_df = tables.add_samples(1, new_df, existing_df.union(new_df))
    assert to_sorted_tuples(changes_df, "window_start", "change") == [
        (400 * DAY_MS, "changed")
    ]
