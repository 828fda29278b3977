"""First-write-wins deduplication and an audit of the rejected rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, row_number, struct

from kinelake.operators.ordering import block_id
from kinelake.operators.skew import LookupTable, with_group_aggregates
from kinelake.schemas import AXES, PROFILE_COLUMNS, READING_ORDER, SAMPLE_KEY


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row according to ``order_by``.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles only one row per
    map task.
    """
    rank = row_number().over(
        Window.partitionBy(*sort_optimized_key(key)).orderBy(*order_by)
    )
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def exclude_existing_keys(
    df: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``. Both sides can be arbitrarily large."""
    existing_keys = existing.select(*key).hint("merge")
    return df.join(existing_keys, sort_optimized_key(key), "left_anti").select(
        *df.columns
    )


def sort_optimized_key(key: Sequence[str]) -> list[str]:
    """Reverse a key so its most selective column leads, enabling Spark's cheap sort-prefix comparison."""
    return list(reversed(key))


def find_rejected_readings(
    readings: DataFrame, stored: DataFrame, *, skew_threshold: int = 100_000
) -> DataFrame:
    """Return readings of distinct uploads rejected as duplicates, compared with the winning row.

    Normally all rows for a key are shuffled to one task. When a device has more than
    ``skew_threshold`` readings in one time block, this is avoided at the cost of a second shuffle.
    """
    block_key = ["imei", "block"]
    block = block_id("timestamp_ms")
    block_counts = readings.withColumn("block", block).groupBy(*block_key).count()
    skewed_blocks = LookupTable(
        block_counts.filter(col("count") > skew_threshold).select(*block_key), block_key
    )
    candidates = readings.unionByName(stored, allowMissingColumns=True).withColumn(
        "block", block
    )

    # Stored rows have a null arrival order and nulls sort first, so they win over incoming rows.
    key = sort_optimized_key(SAMPLE_KEY)
    record = struct(*READING_ORDER, "activity", *PROFILE_COLUMNS, *AXES)
    non_skewed = skewed_blocks.join(
        candidates, "left_anti", spread_by="upload_id"
    ).withColumn(
        "holder", first(record).over(Window.partitionBy(*key).orderBy(*READING_ORDER))
    )
    skewed = with_group_aggregates(
        skewed_blocks.join(candidates, "left_semi", spread_by="upload_id"),
        key,
        {"holder": (F.min, record)},
        spread_by="upload_id",
    )

    def matches_winner(*names: str) -> Column:
        return struct(*names) == struct(*(f"holder.{name}" for name in names))

    is_rejected = col("upload_id").isNotNull() & ~matches_winner("upload_id", "pos")
    return (
        non_skewed.unionByName(skewed)
        .filter(is_rejected)
        .select(
            "upload_id",
            "pos",
            *SAMPLE_KEY,
            col("holder.upload_id").alias("holder_upload_id"),
            matches_winner(*AXES).alias("same_axes"),
            matches_winner("activity").alias("same_label"),
            matches_winner(*PROFILE_COLUMNS).alias("same_profile"),
        )
    )
