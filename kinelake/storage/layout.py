"""Partition layout and scan pruning for keyed Parquet tables."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from kinelake.functions.time import DAY_MS, floor_div
from kinelake.operators.skew import narrow
from kinelake.runtime import materialize
from kinelake.schemas import LONG

# These only apply to empty tables. Large stores should use one-day periods and many buckets.
PERIOD_DAYS_SETTING = "spark.kinelake.periodDays"
DEVICE_BUCKETS_SETTING = "spark.kinelake.deviceBuckets"
_DEFAULT_PERIOD_DAYS = 32
_DEFAULT_DEVICE_BUCKETS = 4
# Period numbers wrap around at this limit, so bad clocks can't create unbounded partitions.
_MAX_PERIODS = 4096
# A batch's days are aggregated into _DAY_GROUPS groups per partition and pushed down to the scan as
# at most _MAX_DAY_RANGES ranges. Both limits can only widen the scan, so no rows are missed.
_DAY_GROUPS = 32
_MAX_DAY_RANGES = 16


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, its key, and the time column that it is partitioned by.

    ``time`` holds epoch milliseconds, a date or a timestamp, and is the same in all rows of a key.
    The first key column is the *owner* of a row, such as its device or request.
    """

    schema: StructType
    key: Sequence[str]
    time: str

    @property
    def owner(self) -> str:
        return self.key[0]

    def day(self) -> Column:
        """Return the row's time as days since the Unix epoch."""
        if self.schema[self.time].dataType == LONG:
            return floor_div(col(self.time), DAY_MS)
        return unix_date(col(self.time).cast("date")).cast("long")

    def on_days(self, first_day: int, last_day: int) -> Column:
        """Build a time predicate for an inclusive day range that Spark can push down to a scan."""
        time_col = col(self.time)
        data_type = self.schema[self.time].dataType
        if data_type == LONG:
            return time_col.between(
                max(first_day * DAY_MS, -(2**63)),
                min((last_day + 1) * DAY_MS, 2**63) - 1,
            )
        start, stop = (
            date_from_unix_date(lit(day)).cast(data_type)
            for day in (first_day, last_day + 1)
        )
        return (time_col >= start) & (time_col < stop)

    def narrow(self, stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Prefilter stored rows by the owners and days in ``batch_df``, before any shuffle."""
        stored_df, batch_df = (
            df.withColumn("_day", self.day()) for df in (stored_df, batch_df)
        )
        return narrow(stored_df, batch_df, [self.owner, "_day"]).drop("_day")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and cast them to the schema's types."""
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning by period, then by hash bucket of the owner.

    Each partition is one directory, with the ID ``period * n_buckets + bucket``. Its files are
    sorted by day, owner and time. Directory names encode the period length and the bucket count,
    so a table is self-describing.
    """

    spec: TableSpec
    period_days: int
    n_buckets: int = 1

    @classmethod
    def configured(
        cls, spark: SparkSession, spec: TableSpec, *, bucketed: bool
    ) -> PartitionLayout:
        period_days = spark.conf.get(PERIOD_DAYS_SETTING, str(_DEFAULT_PERIOD_DAYS))
        n_buckets = spark.conf.get(DEVICE_BUCKETS_SETTING, str(_DEFAULT_DEVICE_BUCKETS))
        return cls(spec, int(period_days), int(n_buckets) if bucketed else 1)

    @classmethod
    def named(cls, spec: TableSpec, names: Iterable[str]) -> PartitionLayout | None:
        """Infer the layout from column or directory names. Return ``None`` if they encode none."""
        joined_names = " ".join(names)
        period_match = re.search(r"\bperiod_(\d+)d\b", joined_names)
        bucket_match = re.search(r"\bbucket_of_(\d+)\b", joined_names)
        return period_match and cls(
            spec, int(period_match[1]), int(bucket_match[1]) if bucket_match else 1
        )

    @property
    def columns(self) -> list[str]:
        bucket_cols = [f"bucket_of_{self.n_buckets}"] if self.n_buckets > 1 else []
        return [f"period_{self.period_days}d", *bucket_cols]

    def levels(self, partition_id: int) -> list[str]:
        """Return the ``column=value`` path segments of a partition, outermost first."""
        values = divmod(partition_id, self.n_buckets)
        return [f"{name}={value}" for name, value in zip(self.columns, values)]

    def in_partitions(self, partition_ids: Collection[int]) -> Column:
        """Build a predicate on the partition columns that lets Spark prune all other partitions."""
        partition_expr = f" * {self.n_buckets} + ".join(self.columns)
        return expr(
            f"{partition_expr} IN ({', '.join(map(str, partition_ids)) or 'NULL'})"
        )

    def bucket_of(self, owner: Column) -> Column:
        typed_owner = owner.cast(self.spec.schema[self.spec.owner].dataType)
        return pmod(xxhash64(typed_owner), lit(self.n_buckets)).cast("int")

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the sorted IDs of the partitions that the rows of ``df`` belong to."""
        return sorted(
            partition_id
            for (partition_id,) in df.select(self._partition()).distinct().collect()
        )

    def near(
        self, batch_df: DataFrame, read_fn: Callable[[set[int]], DataFrame]
    ) -> DataFrame:
        """Read a small superset of the stored rows that share an owner and a day with ``batch_df``.

        ``read_fn`` loads the given partitions. Directories are pruned by partition, row groups by
        time, and individual rows by a bitmap filter.
        """
        spec = self.spec
        by_owner_day = batch_df.dropna(subset=spec.time).groupBy(
            spec.owner, spec.day().alias("day")
        )
        owner_days_df = materialize(by_owner_day.agg(F.min(spec.time).alias(spec.time)))
        day_groups_df = owner_days_df.groupBy(
            self._period(), col("day") % _DAY_GROUPS
        ).agg(
            F.min("day").alias("first"),
            F.max("day").alias("last"),
            collect_set(self._partition()).alias("partitions"),
        )
        day_groups = day_groups_df.collect()
        day_ranges = _coalesce_ranges(
            [(group.first, group.last) for group in day_groups]
        )
        time_filter = reduce(
            or_, (spec.on_days(*bounds) for bounds in day_ranges), lit(False)
        )
        stored_df = read_fn(
            {partition_id for group in day_groups for partition_id in group.partitions}
        )
        return spec.narrow(stored_df.filter(time_filter), owner_days_df)

    def writer(self, df: DataFrame, *, shuffle: bool = True) -> DataFrameWriter:
        """Return a writer that range-partitions and sorts the rows for this layout.

        Range partitioning spreads skewed periods and owners across files and tasks. Rows that were
        just read from the same layout need no ``shuffle``.
        """
        partition_values = (self._period(), self.bucket_of(col(self.spec.owner)))
        output_df = self.spec.conform(df).withColumns(
            dict(zip(self.columns, partition_values))
        )
        sort_cols = [*self.columns, self.spec.day(), self.spec.owner, self.spec.time]
        partitioned_df = (
            output_df.repartitionByRange(*sort_cols) if shuffle else output_df
        )
        # With the default attempt ID, this write would also commit the completed task files left
        # behind by a crashed application, duplicating their rows.
        attempt_id = random.SystemRandom().randrange(1, 2**31)
        writer = partitioned_df.sortWithinPartitions(*sort_cols).write.partitionBy(
            *self.columns
        )
        return writer.option("mapreduce.job.application.attempt.id", attempt_id)

    def _period(self) -> Column:
        return pmod(
            floor_div(self.spec.day(), self.period_days), lit(_MAX_PERIODS)
        ).cast("int")

    def _partition(self) -> Column:
        return self._period() * self.n_buckets + self.bucket_of(col(self.spec.owner))


def _coalesce_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge inclusive ranges into at most ``_MAX_DAY_RANGES``, keeping only the widest gaps."""
    starts, ends = (sorted(bounds[side] for bounds in ranges) for side in (0, 1))
    gap_indices = [i for i in range(1, len(ranges)) if starts[i] > ends[i - 1] + 1]
    widest_gaps = sorted(gap_indices, key=lambda i: ends[i - 1] - starts[i])[
        : _MAX_DAY_RANGES - 1
    ]
    split_points = sorted({0, *widest_gaps, len(ranges)})
    return [(starts[lo], ends[hi - 1]) for lo, hi in pairwise(split_points)]
