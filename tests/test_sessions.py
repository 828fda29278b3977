"""Test time deltas, gaps and sessionization against hand-computed results and a Python reference."""

from __future__ import annotations

from itertools import accumulate, pairwise

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from kinelake.operators.ordering import with_series_order
from kinelake.operators.sessions import (
    extend_sessions,
    find_gaps,
    session_window_count,
    sessionize,
    with_steps,
)
from kinelake.schemas import SAMPLES
from tests.builders import make_df, readings, to_sorted_tuples
from tests.odd_data import BLOCK_MS

# A recording with four gaps.
TIMESTAMPS_WITH_GAPS = [
    *(100, 300, 500, 700),
    *(1600, 1800, 2000),
    *(3000, 3200, 3400, 3700, 3800),
    *(4800, 5000),
    *(6000, 6200, 6300, 6400),
]

# Generate series that often cross block boundaries, with deltas above and below the gap threshold.
_TIME_DELTA_STRATEGY = st.sampled_from(
    [
        1,
        150,
        399,
        400,
        401,
        800,
        BLOCK_MS - 1200,
        BLOCK_MS - 400,
        BLOCK_MS,
        3 * BLOCK_MS,
    ]
)
_SERIES_STRATEGY = st.lists(_TIME_DELTA_STRATEGY, min_size=5, max_size=30).map(
    lambda deltas: list(accumulate(deltas, initial=-BLOCK_MS - 800))
)
SERIES_LIST_STRATEGY = st.lists(_SERIES_STRATEGY, min_size=10, max_size=20)
HYPOTHESIS_SETTINGS = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def make_samples_df(spark, *series):
    rows = [
        row for imei, times in enumerate(series) for row in readings(times, imei=imei)
    ]
    return make_df(spark, rows[::-1], SAMPLES)


def reference_sessions(times):
    sessions = []
    for time in sorted(times):
        if not sessions or time - sessions[-1][-1] > 400:
            sessions.append([])
        sessions[-1].append(time)
    return sessions


def test_computes_time_deltas_for_recording_with_gaps(spark):
    deltas = to_sorted_tuples(
        with_steps(make_samples_df(spark, TIMESTAMPS_WITH_GAPS)),
        "timestamp_ms",
        "prev_ms",
        "delta_ms",
    )
    assert len(deltas) == 17
    assert deltas[:3] == [(300, 100, 200), (500, 300, 200), (700, 500, 200)]


@pytest.mark.parametrize(
    ("times", "gaps"),
    [
        (TIMESTAMPS_WITH_GAPS, [(700, 1600), (2000, 3000), (3800, 4800), (5000, 6000)]),
        ([0, 400, 801], [(400, 801)]),
    ],
)
def test_finds_gaps_above_threshold(spark, times, gaps):
    assert (
        to_sorted_tuples(
            find_gaps(make_samples_df(spark, times)), "gap_start", "gap_end"
        )
        == gaps
    )


@pytest.mark.parametrize(
    ("times", "expected"),
    [
        (
            TIMESTAMPS_WITH_GAPS,
            [
                (100, 700, 1),
                (1600, 2000, 1),
                (3000, 3800, 2),
                (4800, 5000, 0),
                (6000, 6400, 1),
            ],
        ),
        pytest.param(
            [0, 400, 800], [(0, 800, 1)], id="an only session has whole windows"
        ),
        pytest.param(
            [0, 400, 800, 2000], [(0, 800, 2), (2000, 2000, 0)], id="others the nearest"
        ),
        pytest.param(
            [0, 250, 900, 1149], [(0, 250, 1), (900, 1149, 0)], id="a half goes up"
        ),
    ],
)
def test_session_bounds_and_window_counts(spark, times, expected):
    sessions_df = sessionize(make_samples_df(spark, times))
    window_counts_df = sessions_df.select(
        "session_start", "session_end", session_window_count(window_ms=500)
    )
    assert to_sorted_tuples(window_counts_df) == expected


def test_gap_threshold_can_exceed_block_size(spark):
    sessions_df = sessionize(
        make_samples_df(spark, [0, 3 * BLOCK_MS, 7 * BLOCK_MS]), gap_ms=3 * BLOCK_MS
    )
    assert to_sorted_tuples(sessions_df, "session_start", "n_samples") == [
        (0, 2),
        (7 * BLOCK_MS, 1),
    ]


def assert_order_matches_reference(spark, series):
    ordered_df = with_series_order(
        make_samples_df(spark, *series), ["imei"], "timestamp_ms"
    )
    assert to_sorted_tuples(
        ordered_df, "imei", "seq_no", "previous", "timestamp_ms"
    ) == [
        (imei, seq_no, *pair)
        for imei, times in enumerate(series)
        for seq_no, pair in enumerate(pairwise([None, *times]), 1)
    ]


def assert_sessions_match_reference(spark, series):
    columns = "imei session_no session_start session_end n_samples series_sessions series_samples"
    assert to_sorted_tuples(
        sessionize(make_samples_df(spark, *series)), *columns.split()
    ) == [
        (
            imei,
            session_no,
            session[0],
            session[-1],
            len(session),
            len(reference_sessions(times)),
            len(times),
        )
        for imei, times in enumerate(series)
        for session_no, session in enumerate(reference_sessions(times), 1)
    ]


@HYPOTHESIS_SETTINGS
@given(SERIES_LIST_STRATEGY)
def test_order_and_sessions_are_independent_of_block_boundaries(spark, series):
    assert_order_matches_reference(spark, series)
    assert_sessions_match_reference(spark, series)


def test_series_exceeding_block_limit_is_processed_hierarchically(spark, monkeypatch):
    monkeypatch.setattr("kinelake.operators.ordering.MAX_BLOCKS_PER_TASK", 4)
    boundaries = [
        -(BLOCK_MS**2),
        0,
        BLOCK_MS,
        BLOCK_MS**2,
        BLOCK_MS**2 + BLOCK_MS,
        5 * BLOCK_MS**2,
        BLOCK_MS**3,
    ]
    series = [
        [boundary + offset for boundary in boundaries for offset in offsets]
        for offsets in ([-900, -200, 200, 700], [-201, 200], [0])
    ]
    assert_order_matches_reference(spark, series)
    assert_sessions_match_reference(spark, series)


@HYPOTHESIS_SETTINGS
@given(SERIES_LIST_STRATEGY)
@example([list(range(-BLOCK_MS - 50, 2 * BLOCK_MS, 190))])
def test_incremental_sessionization_matches_full_recompute(spark, series):
    late_series = [set(times[1::3]) for times in series]
    initial_series = [
        set(times) - late_times for times, late_times in zip(series, late_series)
    ]
    extended_df = extend_sessions(
        sessionize(make_samples_df(spark, *initial_series)),
        make_samples_df(spark, *late_series),
    )

    columns = "imei session_start session_end n_samples n_inserted n_old_sessions"
    assert to_sorted_tuples(extended_df, *columns.split()) == [
        (
            imei,
            session[0],
            session[-1],
            len(session),
            len(late_series[imei].intersection(session)),
            len(reference_sessions(initial_series[imei].intersection(session))),
        )
        for imei, times in enumerate(series)
        for session in reference_sessions(times)
    ]
