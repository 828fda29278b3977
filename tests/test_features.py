"""Test the eleven features against hand-checked values and a pure Python reference."""

from __future__ import annotations

import math
import random
import statistics
from itertools import pairwise

import pytest

from kinelake.functions.motion import PEAKS_ON_TRUNCATED_X, PEAKS_ON_Y
from kinelake.operators.features import features_per_recording, features_per_window
from kinelake.schemas import AXES, FEATURE_GROUPS, FEATURES, RECORDING_FILES, SAMPLES
from kinelake.sources.recordings import parse_valid_lines
from tests.builders import make_df, reading, readings, to_sorted_tuples

# Ten readings from a phone at rest, and the signal recorded with them.
RESTING_X = [-5, -5, -5.4, -5.4, -5.3, -5.2, -5.1, -5.3, -5.3, -5.3]
RESTING_Y = [8, 8, 8.1, 8.1, 8.3, 8.2, 8.1, 8.1, 8.1, 8.1]
RESTING_Z = [1, 1.3, 1.3, 1.3, 1.1, 1.1, 1.2, 1.3, 1.3, 1.3]
RESTING_SIGNAL = [8, 8, 8.1, 8.1, 8.3, 8.2, 8.1, 8.1, 8.1, 4.1]


def compute_single_window(spark, rows, peaks=PEAKS_ON_TRUNCATED_X):
    (window,) = features_per_window(
        make_df(spark, rows, SAMPLES), ["imei"], peaks=peaks
    ).collect()
    return window


def test_features_of_phone_at_rest(spark):
    csv_by_layout = {
        "axes": "\n".join(
            f"{x},{y},{z}" for x, y, z in zip(RESTING_X, RESTING_Y, RESTING_Z)
        ),
        "signal": "\n".join(
            f"{time},{value}" for time, value in enumerate(RESTING_SIGNAL, 1)
        ),
    }
    files = [
        {"recording_id": 1, "layout": layout, "csv_text": text}
        for layout, text in csv_by_layout.items()
    ]
    lines_df = parse_valid_lines(
        make_df(spark, files, RECORDING_FILES), "axes", "signal"
    )
    (row,) = features_per_recording(lines_df).collect()

    def round_features(group, digits):
        return [round(row[name], digits) for name in FEATURE_GROUPS[group]]

    assert row.n_readings == 10
    assert round_features("mean", 2) == [-5.23, 8.11, 1.22]
    assert round_features("variance", 3) == [0.022, 0.008, 0.013]
    assert round_features("avg_abs_diff", 2) == [0.12, 0.06, 0.10]
    assert round_features("resultant", 2) == [9.73]
    assert row.avg_time_peak == 1.0


@pytest.mark.parametrize(
    ("times", "x", "y", "interval"),
    [
        pytest.param([0, 200, 600], 9.9, 10.0, 0.0, id="x loses its fraction"),
        pytest.param([0, 200, 600], 10.0, 10.0, 300.0, id="every reading is a peak"),
        pytest.param(
            [0, 200, 600], -8.9, -10.0, 300.0, id="negative x moves toward zero"
        ),
        pytest.param([1, 2, 2, 4], 10.0, 1.0, 1.5, id="a repeated time counts once"),
        pytest.param([1, 1, 2, 3], 10.0, 1.0, 1.0, id="so does a repeated first time"),
        pytest.param([5, 5], 10.0, 1.0, 0.0, id="one distinct time"),
        pytest.param([0, 7], 3e38, 1e38, 7.0, id="x beyond 64-bit integers"),
    ],
)
def test_time_between_peaks(spark, times, x, y, interval):
    assert (
        compute_single_window(spark, readings(times, x=x, y=y)).avg_time_peak
        == interval
    )


def test_timestamp_is_peak_if_any_reading_is_peak(spark):
    rows = [
        reading(time, x=x, y=1.0)
        for time, x in [(0, 0.0), (0, 5.0), (8, 5.0), (8, 0.0)]
    ]
    assert compute_single_window(spark, rows).avg_time_peak == 8.0


def test_peaks_on_y_ignore_x(spark):
    rows = [reading(time, x=50.0, y=y) for time, y in [(0, 9.5), (10, 9.0), (40, 10.0)]]
    assert compute_single_window(spark, rows, PEAKS_ON_Y).avg_time_peak == 40.0


def test_single_reading_has_zero_dispersion(spark):
    window = compute_single_window(spark, [reading(0, x=3.0, y=4.0, z=12.0)])
    assert [window[name] for name in FEATURES] == [3, 4, 12, 0, 0, 0, 0, 0, 0, 13, 0]


def test_axes_are_cast_to_double_before_arithmetic(spark):
    window = compute_single_window(spark, readings([0, 1], x=8.1, y=3e38, z=0.0))
    assert window.mean_x == 8.100000381469727
    assert window.resultant == pytest.approx(3e38)


def reference_features(rows):
    columns = [[row[axis] for row in rows] for axis in AXES]
    means = [statistics.fmean(values) for values in columns]
    peak_times = sorted(
        {row.timestamp_ms for row in rows if int(row.x) > 0.9 * max(columns[1])}
    )
    return [
        *means,
        *(statistics.variance(values) if len(rows) > 1 else 0 for values in columns),
        *(
            statistics.fmean(abs(v - mean) for v in values)
            for values, mean in zip(columns, means)
        ),
        statistics.fmean(math.hypot(row.x, row.y, row.z) for row in rows),
        statistics.fmean(
            [later - earlier for earlier, later in pairwise(peak_times)] or [0]
        ),
    ]


def test_random_windows_match_reference_and_are_independent_of_row_order(spark):
    rng = random.Random(1)
    rows = [
        reading(
            rng.randrange(60), imei=int(rng.expovariate(0.2)), x=rng.uniform(-9, 12)
        )
        for _ in range(500)
    ]
    samples_df = make_df(spark, rows, SAMPLES)
    actual = to_sorted_tuples(
        features_per_window(samples_df, ["imei"]), "imei", *FEATURES
    )
    sample_rows = samples_df.collect()
    for imei, *features in actual:
        assert features == pytest.approx(
            reference_features([r for r in sample_rows if r.imei == imei])
        )

    reordered_df = make_df(spark, rows[::-1], SAMPLES).repartition(5)
    assert (
        to_sorted_tuples(features_per_window(reordered_df, ["imei"]), "imei", *FEATURES)
        == actual
    )
