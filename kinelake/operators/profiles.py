"""Summary statistics for the raw history and the feature table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from kinelake.functions.motion import sample_variance
from kinelake.functions.time import is_session_gap, utc_date
from kinelake.operators.sessions import with_steps
from kinelake.operators.skew import with_group_aggregates
from kinelake.runtime import materialize
from kinelake.schemas import FEATURES, SERIES_KEY
from kinelake.settings import FOREST, SESSION_GAP_MS, SAMPLE_THRESHOLD

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# HyperLogLog sketches have 2**14 registers, for a standard error of 0.8%.
_SKETCH_BITS = 14


def describe_series(
    samples: DataFrame, *, sample_threshold: int = SAMPLE_THRESHOLD
) -> DataFrame:
    """Return the sample count, time range and training eligibility per device and activity.

    ``device_activities`` counts the device's labels and ``activity_devices`` the label's devices.
    """
    series_stats = materialize(
        samples.groupBy(*SERIES_KEY).agg(
            count("*").alias("n_samples"),
            F.min("timestamp_ms").alias("first_ms"),
            F.max("timestamp_ms").alias("last_ms"),
            (count("*") > sample_threshold).alias("eligible"),
        )
    )
    device_aggs = {"device_activities": (F.sum, lit(1))}
    label_aggs = {"activity_devices": (F.sum, lit(1))}
    with_counts = with_group_aggregates(
        series_stats, ["imei"], device_aggs, spread_by="activity"
    )
    with_counts = with_group_aggregates(
        with_counts, ["activity"], label_aggs, spread_by="imei"
    )
    return with_counts.select(*series_stats.columns, *device_aggs, *label_aggs)


def sampling_intervals(
    samples: DataFrame, *, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return exact interval and gap counts and approximate interval quantiles per device."""
    percentiles = (50, 95, 99)
    intervals = with_steps(samples.select(*SERIES_KEY, "timestamp_ms"))
    quantiles = percentile_approx(
        "delta_ms", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return intervals.groupBy("imei").agg(
        count("*").alias("n_steps"),
        count_if(is_session_gap(col("prev_ms"), col("timestamp_ms"), gap_ms)).alias(
            "n_gaps"
        ),
        *(
            quantiles[index].alias(f"p{percent}_ms")
            for index, percent in enumerate(percentiles)
        ),
    )


def estimate_daily_devices(samples: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct device counts per UTC day and activity.

    The cumulative estimate merges one fixed-size HLL sketch per day instead of rescanning devices.
    """
    daily_keys = ["sample_date", "activity"]
    sketches = (
        samples.withColumn("sample_date", utc_date(col("timestamp_ms")))
        .groupBy(*daily_keys, "imei")
        .agg(count("*").alias("n_samples"))
        .groupBy(*daily_keys)
        .agg(
            F.sum("n_samples").alias("n_samples"),
            hll_sketch_agg("imei", _SKETCH_BITS).alias("devices"),
        )
    )
    cumulative_sketch = hll_union_agg("devices").over(
        Window.partitionBy("activity").orderBy("sample_date")
    )
    return sketches.select(
        *daily_keys,
        "n_samples",
        hll_sketch_estimate("devices").alias("approx_devices"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_devices_to_date"),
    )


def summarize_features(records: DataFrame) -> DataFrame:
    """Compute each feature's count, mean, variance and range per activity in one aggregation."""
    summaries = [
        struct(
            lit(name).alias("feature_name"),
            lit(index).alias("feature_index"),
            count("*").alias("n_windows"),
            avg(name).alias("mean_value"),
            sample_variance(name).alias("variance_value"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for index, name in enumerate(FEATURES)
    ]
    per_activity = records.groupBy("activity").agg(array(*summaries).alias("summaries"))
    return per_activity.select("activity", inline("summaries"))


def bin_edges(feature: str, n_bins: int, accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Return an aggregate for the approximate inner edges of ``n_bins`` equal-frequency bins."""
    quantiles = expr(
        f"array({', '.join(f'{i / n_bins!r}D' for i in range(1, n_bins))})"
    )
    return percentile_approx(feature, quantiles, accuracy)


def feature_bin_edges(
    examples: DataFrame, *, n_bins: int = FOREST.max_bins
) -> DataFrame:
    """Return one row per feature and inner bin edge, numbered from 1."""
    feature_edges = [
        struct(lit(name).alias("feature_name"), bin_edges(name, n_bins).alias("edges"))
        for name in FEATURES
    ]
    return (
        examples.agg(
            count("*").alias("n_examples"), array(*feature_edges).alias("features")
        )
        .select("n_examples", inline("features"))
        .select(
            "n_examples",
            "feature_name",
            posexplode("edges").alias("index", "edge_value"),
        )
        .select(
            "feature_name",
            (col("index") + 1).alias("edge_no"),
            "edge_value",
            "n_examples",
        )
    )
