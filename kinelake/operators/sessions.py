"""Split time series into recording sessions, and merge late samples into existing sessions.

One device can account for much of the history, even as a single session, so no series is ever
sorted as a whole. Each time block is first sessionized into *partial sessions*. One summary row per
block then determines which partial sessions continue across a block boundary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    count,
    greatest,
    lag,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    shiftleft,
    sort_array,
    try_subtract,
)

from kinelake.functions.time import is_session_gap, windows_in_span
from kinelake.operators.ordering import (
    BLOCK_BITS,
    block_id,
    explode_range,
    has_long_series,
    with_series_order,
    sum_preceding,
)
from kinelake.runtime import materialize
from kinelake.schemas import SERIES_KEY
from kinelake.settings import SESSION_GAP_MS, WINDOW_MS


def sessionize(
    samples: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    *,
    gap_ms: int = SESSION_GAP_MS,
) -> DataFrame:
    """Return one row per session, a maximal run of timestamps at most ``gap_ms`` apart.

    Timestamps must be unique within a series. The output has the keys, ``session_no``,
    ``session_start``, ``session_end`` and ``n_samples``, plus the series-level totals
    ``series_sessions`` and ``series_samples``.
    """
    return _merge_partial_sessions(
        _sessionize_blocks(samples, keys, gap_ms), keys, ["n_samples"], gap_ms
    )


def session_window_count(
    *, window_ms: int = WINDOW_MS, whole_only: bool = False
) -> Column:
    """Return the number of windows in a session.

    A trailing partial window that is at least half full counts only if the series has multiple
    sessions. With ``whole_only`` it never counts.
    """
    round_half_up = lit(False) if whole_only else col("series_sessions") > 1
    return windows_in_span(
        col("session_end") - col("session_start"), round_half_up, window_ms
    )


def with_steps(samples: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Add ``prev_ms`` and the interval ``delta_ms``, dropping the first sample of each series."""
    with_previous = with_series_order(samples, keys, "timestamp_ms").filter(
        col("previous").isNotNull()
    )
    return with_previous.select(
        *samples.columns,
        col("previous").alias("prev_ms"),
        try_subtract("timestamp_ms", "previous").alias("delta_ms"),
    )


def find_gaps(
    samples: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    *,
    gap_ms: int = SESSION_GAP_MS,
) -> DataFrame:
    """Return one row per gap between sessions, with ``gap_start``, ``gap_end`` and ``gap_ms``."""
    partial_sessions = with_series_order(
        materialize(_sessionize_blocks(samples, keys, gap_ms)), keys, "session_end"
    )
    prev_end = col("previous")
    next_start = col("session_start")
    return partial_sessions.filter(
        prev_end.isNotNull() & is_session_gap(prev_end, next_start, gap_ms)
    ).select(
        *keys,
        prev_end.alias("gap_start"),
        next_start.alias("gap_end"),
        try_subtract(next_start, prev_end).alias("gap_ms"),
    )


def extend_sessions(
    sessions: DataFrame,
    new_samples: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    *,
    gap_ms: int = SESSION_GAP_MS,
) -> DataFrame:
    """Incrementally merge ``new_samples`` into existing ``sessions``.

    The existing samples are not needed, but new timestamps must not duplicate theirs. The output
    matches ``sessionize``, plus ``n_inserted`` and ``n_old_sessions``: the number of new samples
    and existing sessions that each session contains.
    """
    new_segments = _sessionize_blocks(new_samples, keys, gap_ms).withColumns(
        {"n_inserted": col("n_samples"), "n_old_sessions": lit(0)}
    )
    segments = _split_at_block_boundaries(sessions, keys).unionByName(
        new_segments.drop("piece_no")
    )

    count_cols = ["n_samples", "n_inserted", "n_old_sessions"]
    block_spec = Window.partitionBy("block", *keys).orderBy("session_start")
    max_prev_end = F.max("session_end").over(
        block_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_sessions = (
        segments.withColumn(
            "opens",
            is_session_gap(max_prev_end, col("session_start"), gap_ms).cast("int"),
        )
        .withColumn("piece_no", F.sum("opens").over(block_spec))
        .groupBy("block", *keys, "piece_no")
        .agg(*_session_aggregates(count_cols))
    )
    return _merge_partial_sessions(partial_sessions, keys, count_cols, gap_ms)


def _sessionize_blocks(
    samples: DataFrame, keys: Sequence[str], gap_ms: int
) -> DataFrame:
    """Return the partial sessions within each block, numbered from 1 by ``piece_no``.

    Timestamps are collected into one array per block before the shuffle, which moves a fraction of
    the bytes that one row per sample would.
    """
    block_timestamps = samples.groupBy(
        block_id("timestamp_ms").alias("block"), *keys
    ).agg(sort_array(collect_list("timestamp_ms")).alias("times"))
    # A boundary (``cut``) lies between two adjacent timestamps, or at either end of the block.
    adjacent_pairs = arrays_zip(
        array_prepend("times", lit(None).cast("long")).alias("before"),
        col("times").alias("after"),
    )
    boundaries = block_timestamps.select(
        "block", *keys, posexplode(adjacent_pairs).alias("index", "cut")
    ).filter(
        col("cut.after").isNull()
        | is_session_gap(col("cut.before"), col("cut.after"), gap_ms)
    )
    block_spec = Window.partitionBy("block", *keys).orderBy("index")
    return boundaries.select(
        "block",
        *keys,
        row_number().over(block_spec).alias("piece_no"),
        col("cut.after").alias("session_start"),
        lead("cut.before").over(block_spec).alias("session_end"),
        (lead("index").over(block_spec) - col("index")).cast("long").alias("n_samples"),
    ).filter(col("session_start").isNotNull())


def _split_at_block_boundaries(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split sessions into contiguous segments, one per block. Only the first holds the counts."""
    first_block = block_id("session_start")
    segments = explode_range(sessions, first_block, block_id("session_end"), "block")
    block_start = shiftleft("block", BLOCK_BITS)
    is_first = (col("block") == first_block).cast("long")
    return segments.select(
        "block",
        *keys,
        greatest("session_start", block_start).alias("session_start"),
        least("session_end", block_start + (2**BLOCK_BITS - 1)).alias("session_end"),
        (is_first * col("n_samples")).alias("n_samples"),
        lit(0).alias("n_inserted"),
        is_first.alias("n_old_sessions"),
    )


def _merge_partial_sessions(
    partial_sessions: DataFrame,
    keys: Sequence[str],
    count_cols: Sequence[str],
    gap_ms: int,
) -> DataFrame:
    """Merge partial sessions, rolling up to coarser blocks while any series has too many blocks."""
    partial_sessions = materialize(partial_sessions)
    while has_long_series(partial_sessions.filter(col("piece_no") == 1), keys):
        with_coarse_blocks = partial_sessions.withColumn("coarse", block_id("block"))
        merged = _merge_across_blocks(
            with_coarse_blocks, [*keys, "coarse"], count_cols, gap_ms
        )
        renamed = merged.withColumnsRenamed(
            {"coarse": "block", "session_no": "piece_no"}
        )
        partial_sessions = materialize(renamed.select(*partial_sessions.columns))
    return _merge_across_blocks(partial_sessions, keys, count_cols, gap_ms)


def _merge_across_blocks(
    partial_sessions: DataFrame,
    keys: Sequence[str],
    count_cols: Sequence[str],
    gap_ms: int,
) -> DataFrame:
    """Assign a series-wide ``session_no`` to each partial session and aggregate by it."""
    series_spec = Window.partitionBy(*keys)
    ordered_spec = series_spec.orderBy("block")
    is_continuation = ~is_session_gap(
        lag("session_end").over(ordered_spec), col("session_start"), gap_ms
    )
    n_new_sessions = col("n_pieces") - col("continues")
    block_offsets = (
        partial_sessions.groupBy("block", *keys)
        .agg(count("*").alias("n_pieces"), *_session_aggregates(["n_samples"]))
        .withColumn("continues", is_continuation.cast("long"))
        .select(
            "block",
            *keys,
            (sum_preceding(n_new_sessions, ordered_spec) - col("continues")).alias(
                "offset"
            ),
            F.sum(n_new_sessions).over(series_spec).alias("series_sessions"),
            F.sum("n_samples").over(series_spec).alias("series_samples"),
        )
    )
    return (
        partial_sessions.join(block_offsets.hint("merge"), ["block", *keys])
        .withColumn("session_no", col("offset") + col("piece_no"))
        .groupBy(*keys, "session_no", "series_sessions", "series_samples")
        .agg(*_session_aggregates(count_cols))
    )


def _session_aggregates(count_cols: Sequence[str]) -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(F.sum(name).alias(name) for name in count_cols),
    ]
