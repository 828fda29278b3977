"""Keyed, time-partitioned Parquet tables with idempotent batch inserts."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from kinelake.operators.first_write import first_per_key, exclude_existing_keys
from kinelake.runtime import create_local_df, materialize
from kinelake.schemas import INT, build_schema
from kinelake.storage import files
from kinelake.storage.layout import PartitionLayout, TableSpec

_PERIOD_DIR_PATTERN = re.compile(r"period_\d+d=(\d+)")


class AppendOnlyTable:
    """An append-only table with first-write-wins semantics per key.

    A batch is compared only with the partitions, owners and days that it touches. Retrying an
    interrupted insert completes it. ``layout`` only applies while the table has no partition
    directories; after that, the layout is inferred from their names.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        layout: PartitionLayout | None = None,
    ):
        self.spark = spark
        self.location = location
        self.spec = spec
        self.layout = layout or PartitionLayout.configured(spark, spec, bucketed=False)
        for period_dir in self._period_folders(location).values():
            # A period directory emptied by a delete doesn't show whether the table is bucketed.
            entries = files.list_names(spark, f"{location}/{period_dir}")
            self.layout = PartitionLayout.named(
                spec, [period_dir, *(entries or self.layout.columns)]
            )
            if entries:
                break

    def periods(self) -> list[int]:
        """Return the periods that have a partition directory, in ascending order."""
        return sorted(self._period_folders(self.location))

    def read(self, partition_ids: Collection[int] | None = None) -> DataFrame:
        """Read the currently stored rows from all partitions, or only from the given ones."""
        if partition_ids is None:
            return self._scan().drop(*self.layout.columns)
        df = self._scan(
            {partition_id // self.layout.n_buckets for partition_id in partition_ids}
        )
        return df.filter(self.layout.in_partitions(partition_ids)).drop(
            *self.layout.columns
        )

    def is_empty(self) -> bool:
        return self.read().isEmpty()

    def near(self, batch_df: DataFrame) -> DataFrame:
        """Return a small superset of the stored rows sharing an owner and day with ``batch_df``."""
        return self.layout.near(batch_df, self.read) if self.periods() else self.read()

    def absent(self, incoming_df: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
        """Return the rows that an insert would accept, materialized, with all their columns.

        Rows are deduplicated by key, keeping the first by ``order_by``, which can be omitted if
        keys are unique. Rows with a null key column are dropped. ``incoming_df`` is read twice, so
        materialize it first if it is expensive to compute.
        """
        valid_df = incoming_df.dropna(subset=list(self.spec.key))
        deduplicated_df = (
            first_per_key(valid_df, self.spec.key, order_by) if order_by else valid_df
        )
        return materialize(
            exclude_existing_keys(deduplicated_df, self.near(valid_df), self.spec.key)
        )

    def insert_absent(
        self, incoming_df: DataFrame, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Insert the first row of each key that isn't stored yet, and return the inserted rows."""
        new_rows_df = self.absent(incoming_df, order_by)
        self.append(new_rows_df)
        return new_rows_df

    def append(self, df: DataFrame) -> None:
        """Append rows whose keys are known to be new."""
        self.layout.writer(df).mode("append").parquet(self.location)

    def _scan(self, periods: Collection[int] | None = None) -> DataFrame:
        return self._scan_folder(self.location, periods)

    def _scan_folder(
        self, base_path: str, periods: Collection[int] | None
    ) -> DataFrame:
        """Read rows with their partition columns, listing files only for the requested periods."""
        schema = build_schema(
            self.spec.schema, **dict.fromkeys(self.layout.columns, INT)
        )
        paths = [
            f"{base_path}/{period_dir}"
            for period, period_dir in self._period_folders(base_path).items()
            if periods is None or period in periods
        ]
        if not paths:
            return create_local_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )

    def _period_folders(self, base_path: str) -> dict[int, str]:
        matches = map(
            _PERIOD_DIR_PATTERN.fullmatch, files.list_names(self.spark, base_path)
        )
        return {int(match[1]): match[0] for match in matches if match}
