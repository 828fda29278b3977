"""Skew-resistant joins and group aggregates for data with hot keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from kinelake.runtime import materialize

# Maximum row count for broadcasting a lookup table. Lookup tables have only a few fixed-width
# columns, so this also bounds their size in bytes.
BROADCAST_ROWS_CONF_KEY = "spark.kinelake.maxBroadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000

# Maximum number of salted partitions per key, even if one key holds every row.
_MAX_PARTITIONS = 4096
# Number of 64-bit words in the bitmap used by ``narrow``. Only non-zero words are broadcast.
_BITMAP_WORDS = 2**20


class LookupTable:
    """A narrow table with one row per key, materialized and counted once, for skewed joins.

    It is broadcast if its row count is within the limit. Otherwise a shuffle join is used, with
    hot keys salted to distribute their rows across many tasks.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.rows = materialize(df)
        self.keys = list(keys)
        broadcast_limit = df.sparkSession.conf.get(
            BROADCAST_ROWS_CONF_KEY, str(_DEFAULT_BROADCAST_ROWS)
        )
        self.count = self.rows.count()
        self._is_small = self.count <= int(broadcast_limit)

    @classmethod
    def of_keys(cls, df: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Build a lookup of the distinct keys in ``df``. Keys with nulls never match, so drop them."""
        return cls(df.select(*keys).dropna().distinct(), keys)

    def join(self, df: DataFrame, how: str = "inner", *, spread_by: str) -> DataFrame:
        """Join ``df`` to the lookup, salting by ``spread_by``, which should vary within a key."""
        if self._is_small:
            return df.join(broadcast(self.rows), self.keys, how)
        hot_keys = broadcast(_find_hot_keys(df, self.keys))
        n_partitions = coalesce("_n_parts", lit(1))

        def with_salt(side: DataFrame, salt: Column) -> DataFrame:
            with_partition_counts = side.join(hot_keys, self.keys, "left")
            return with_partition_counts.withColumn("_salt", salt).drop("_n_parts")

        replicated_lookup = with_salt(
            self.rows, explode(sequence(lit(0), n_partitions - 1))
        )
        salted = with_salt(df, _salt(spread_by, n_partitions))
        return salted.join(
            replicated_lookup.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")


def narrow(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefilter ``df`` to the keys in ``keys_df`` without shuffling it, allowing false positives.

    The keys are hashed into a fixed-size bitmap (a single-hash Bloom filter), so the broadcast size
    is bounded. The false positive rate is 1.5% for one million keys and 14% for ten million.
    """
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return df.join(broadcast(bitmap), is_set, "left_semi")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, tuple[Callable[[Column], Column], Column]],
    *,
    spread_by: str,
) -> DataFrame:
    """Add group aggregates to each row, like a window function, but salted to avoid skew.

    ``aggregates`` maps each output column to an aggregate function and its input. The function must
    be able to merge its own partial results, like ``sum``, ``min`` and ``max``. Keys must not be null.
    """
    salted = df.withColumn("_salt", _salt(spread_by, _MAX_PARTITIONS))
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    group_spec = Window.partitionBy(*keys)
    totals = partial_aggs.withColumns(
        {
            name: agg_func(col(name)).over(group_spec)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted.join(totals.hint("merge"), [*keys, "_salt"]).drop("_salt")


def _salt(column: str, n_partitions: int | Column) -> Column:
    """Return a salt in ``[0, n_partitions)``. It is deterministic, so task retries reproduce it."""
    return pmod(xxhash64(column), lit(n_partitions)).cast("int")


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that exceed the target partition size, with a partition count ``_n_parts``.

    Each has over ``1 / _MAX_PARTITIONS`` of the rows, so there are fewer than ``_MAX_PARTITIONS``.
    """
    key_counts = materialize(df.groupBy(*keys).agg(count("*").alias("size")))
    target_size = (key_counts.agg(F.sum("size")).first()[0] or 0) // _MAX_PARTITIONS + 1
    n_partitions = ceil(col("size") / target_size).cast("int")
    return key_counts.filter(col("size") > target_size).select(
        *keys, n_partitions.alias("_n_parts")
    )
