"""Column expressions and aggregates for the eleven motion features.

Features are computed in two passes over a window. The first computes the mean of each axis
(``centre_<axis>``) and ``max_y``. The second expects those statistics as columns on every reading.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, sqrt, var_samp, when

from kinelake.schemas import AXES
from kinelake.settings import PEAK_RATIO

# Doubles of this magnitude or greater have no fractional part.
_MIN_INTEGRAL_DOUBLE = 2.0**52


def magnitude() -> Column:
    """Return the Euclidean norm of a reading's ``x``, ``y`` and ``z`` in double precision."""
    x, y, z = (col(axis).cast("double") for axis in AXES)
    return sqrt(x * x + y * y + z * z)


def truncate_fraction(value: Column) -> Column:
    """Truncate ``value`` toward zero, returning a double so that large values cannot overflow."""
    return when(
        F.abs(value) < _MIN_INTEGRAL_DOUBLE, value.cast("long").cast("double")
    ).otherwise(value)


@dataclass(frozen=True)
class PeakRule:
    """A reading is a peak if its signal exceeds ``ratio`` times the window's maximum y."""

    column: str
    truncate: bool
    ratio: float = PEAK_RATIO

    def signal(self) -> Column:
        value = col(self.column).cast("double")
        return truncate_fraction(value) if self.truncate else value

    def threshold(self) -> Column:
        return self.ratio * col("max_y").cast("double")

    def is_peak(self) -> Column:
        return self.signal() > self.threshold()


# Used by the stored features and deployed models. Note that it compares x to a y-axis threshold.
PEAKS_ON_TRUNCATED_X = PeakRule("x", truncate=True)
# Uses the y axis for both the signal and the threshold.
PEAKS_ON_Y = PeakRule("y", truncate=False)


def first_pass_aggregates() -> dict[str, Column]:
    """Return the first-pass aggregates, keyed by output column name."""
    return {**{f"centre_{axis}": avg(axis) for axis in AXES}, "max_y": F.max("y")}


def sample_variance(column: str) -> Column:
    """Return the sample variance (n - 1 denominator), or 0 for a single row."""
    return coalesce(var_samp(column), lit(0.0))


def motion_aggregates() -> list[Column]:
    """Return aggregates for the ten features that depend only on the axis values."""
    deviations = {axis: F.abs(col(axis) - col(f"centre_{axis}")) for axis in AXES}
    return [
        *(avg(axis).alias(f"mean_{axis}") for axis in AXES),
        *(sample_variance(axis).alias(f"variance_{axis}") for axis in AXES),
        *(avg(deviations[axis]).alias(f"avg_abs_diff_{axis}") for axis in AXES),
        avg(magnitude()).alias("resultant"),
    ]


def mean_peak_interval(is_peak: Column) -> Column:
    """Return the ``avg_time_peak`` aggregate. At most one row per timestamp may be a peak."""
    peak_time = when(is_peak, col("timestamp_ms"))
    return peak_interval(F.min(peak_time), F.max(peak_time), count(peak_time))


def peak_interval(first: Column, last: Column, n_peaks: Column) -> Column:
    """Return the mean peak interval. Intervals sum to ``last - first``, so no sort is needed."""
    span = (last.cast("decimal(20,0)") - first.cast("decimal(20,0)")).cast("double")
    return when(n_peaks > 1, span / (n_peaks - 1)).otherwise(0.0).alias("avg_time_peak")
