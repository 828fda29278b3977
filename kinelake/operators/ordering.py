"""Order-dependent columns, computed without sorting a whole series or table in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
)

from kinelake.runtime import create_local_df, materialize
from kinelake.schemas import INT, LONG, build_schema

# A series is processed in blocks of 2**17 positions, just over two minutes in milliseconds.
BLOCK_BITS = 17
# Above this many blocks per series (about 200 days of continuous recording), blocks are nested.
MAX_BLOCKS_PER_TASK = 2**BLOCK_BITS


def block_id(column: str) -> Column:
    """Return the ID of the block containing an integer position, usually a timestamp."""
    return shiftright(column, BLOCK_BITS)


def sum_preceding(value: Column, window_spec: WindowSpec) -> Column:
    """Sum ``value`` over the preceding rows of an ordered window, returning 0 for the first row."""
    preceding_rows = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_rows), lit(0))


def has_long_series(blocks: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether any series has too many blocks to sort in one task, given one row per block."""
    block_counts = blocks.groupBy(*keys).count()
    return not block_counts.filter(col("count") > MAX_BLOCKS_PER_TASK).isEmpty()


def with_series_order(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Add ``seq_no``, the 1-based row number per series, and ``previous``, the lagged sort value.

    ``order_col`` must be an integer column that is unique within a series. Rows are sorted within
    each block, and one summary row per block supplies its offset and the preceding value.
    """
    with_offsets = _with_preceding(
        df, keys, order_col, size=lit(1), last=col(order_col)
    )
    return with_offsets.select(
        *df.columns, (col("_before") + 1).alias("seq_no"), "previous"
    )


def _with_preceding(
    df: DataFrame, keys: Sequence[str], order_col: str, *, size: Column, last: Column
) -> DataFrame:
    """Add ``_before``, the exclusive prefix sum of ``size``, and ``previous``, lagged ``last``."""
    blocks = materialize(
        df.select(
            *keys,
            block_id(order_col).alias("_no"),
            size.alias("_size"),
            last.alias("_last"),
        )
        .groupBy("_no", *keys)
        .agg(F.sum("_size").alias("_size"), F.max("_last").alias("_last"))
    )
    if has_long_series(blocks, keys):
        blocks = _with_preceding(
            blocks, keys, "_no", size=col("_size"), last=col("_last")
        )
    else:
        series_spec = Window.partitionBy(*keys).orderBy("_no")
        blocks = blocks.withColumns(
            {
                "_before": sum_preceding(col("_size"), series_spec),
                "previous": lag("_last").over(series_spec),
            }
        )
    block_offsets = blocks.select(
        col("_no").alias("_block"), *keys, "_before", "previous"
    )

    block_spec = Window.partitionBy("_block", *keys).orderBy(order_col)
    with_block_ids = df.withColumn("_block", block_id(order_col))
    return with_block_ids.join(
        block_offsets.hint("shuffle_hash"), ["_block", *keys]
    ).select(
        *df.columns,
        (col("_before") + sum_preceding(size, block_spec)).alias("_before"),
        coalesce(lag(last).over(block_spec), col("previous")).alias("previous"),
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column]
) -> tuple[DataFrame, int]:
    """Add ``seq_no``, a consecutive 1-based global row number. Also return the row count.

    Rows are numbered within each range partition. Partition sizes are collected to the driver and
    broadcast back as offsets.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_part").agg(F.min("_id"), count("*")).collect()
    )
    prefix_sums = [0, *accumulate(size for _, _, size in partition_stats)]
    offsets = create_local_df(
        df.sparkSession,
        [
            (partition_id, n_preceding + 1 - first_id)
            for (partition_id, first_id, _), n_preceding in zip(
                partition_stats, prefix_sums
            )
        ],
        build_schema(_part=INT, _offset=LONG),
    )
    numbered = partitioned.join(broadcast(offsets), "_part").select(
        *df.columns, (col("_id") + col("_offset")).alias("seq_no")
    )
    return numbered, prefix_sums[-1]


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every integer in ``[first, last]``. Requires ``first <= last``.

    Each range is split into chunks, which are repartitioned before being exploded, so a very long
    range neither builds a huge array nor runs in a single task.
    """
    chunk_size = 4096
    chunks = df.withColumn("_from", explode(sequence(first, last, lit(chunk_size))))
    values = sequence("_from", least(col("_from") + (chunk_size - 1), last))
    return (
        chunks.repartition(*chunks.columns)
        .withColumn(output_col, explode(values))
        .drop("_from")
    )
