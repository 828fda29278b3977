"""The store: a namespace with the raw ``samples`` table and the ``features`` table."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import StructType

from kinelake.operators.skew import LookupTable
from kinelake.runtime import create_local_df, run_concurrently
from kinelake.schemas import RECORD_KEY, RECORDS, SAMPLE_KEY, SAMPLES
from kinelake.storage import files
from kinelake.storage.layout import PartitionLayout, TableSpec
from kinelake.storage.table import AppendOnlyTable
from kinelake.storage.versions import WriteAheadLog, Version, VersionedDirectory

SAMPLES_SPEC = TableSpec(SAMPLES, SAMPLE_KEY, time="timestamp_ms")
FEATURES_SPEC = TableSpec(RECORDS, RECORD_KEY, time="timestamp_start")


class DeviceTable(AppendOnlyTable):
    """A store table, registered in the Spark catalog so that SQL can query it by ``name``.

    Publishing a first version of ``journal`` enables change logging. Every change is then logged
    before it is applied: an insert as the device and time of each new row, and a delete as the
    device with a null time.
    """

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec, name: str):
        super().__init__(
            spark,
            location,
            spec,
            PartitionLayout.configured(spark, spec, bucketed=True),
        )
        self.name = name
        self.journal = VersionedDirectory(spark, f"{location}_journal")
        self._swaps = WriteAheadLog(spark, f"{location}_swaps", self._swap)
        if spark.catalog.tableExists(name):
            self._adopt_definition()
        else:
            self._define()

    def append(self, df: DataFrame) -> None:
        self.recover()
        self._announce(df.select("imei", self.spec.time))
        if partition_ids := self.layout.partitions_of(df):
            self._register(partition_ids)
            super().append(df)
            self.spark.catalog.refreshTable(self.name)

    def load(self, df: DataFrame) -> None:
        """Bulk load rows with unique keys, such as an export. The load is idempotent."""
        self.recover()
        if self.periods():
            self.insert_absent(df)
        else:
            self._announce(df.select("imei", self.spec.time))
            super().append(df)
        # For a bulk load, listing the directories is cheaper than another pass over the rows.
        self.spark.catalog.recoverPartitions(self.name)

    def of_device(self, imei: int) -> DataFrame:
        """Return one device's rows, scanning only its bucket."""
        bucket_df = self._in_buckets([self.layout.bucket_of(lit(imei))])
        return bucket_df.filter(col("imei") == imei)

    def of_devices(self, devices_df: DataFrame) -> DataFrame:
        """Return the rows whose ``imei`` is in ``devices_df``, scanning only their buckets."""
        return self._of(LookupTable.of_keys(devices_df, ["imei"]))

    def delete_devices(self, devices_df: DataFrame) -> None:
        """Delete the rows of the given devices by rewriting the affected partitions.

        The remaining rows of those partitions are staged first. If the swap is interrupted, reads
        use the staged rows, and the next write or startup completes it.
        """
        self.recover()
        delete_keys = LookupTable.of_keys(devices_df, ["imei"])
        if affected_partitions := self.layout.partitions_of(self._of(delete_keys)):
            self._announce(delete_keys.rows)
            retained_df = delete_keys.join(
                self.read(affected_partitions), "left_anti", spread_by=self.spec.time
            )
            writer = self.layout.writer(retained_df, shuffle=False)
            self._swaps.make(writer.parquet, affected=affected_partitions)

    def truncate(self) -> None:
        """Remove all rows and keep the table."""
        self.recover()
        self._announce(self.read().select("imei").distinct())
        self._overwrite_with_nothing(self.spark.table(self.name).schema)

    def recover(self) -> None:
        """Complete an interrupted delete, if there is one."""
        self._swaps.finish()

    def _announce(self, changes_df: DataFrame) -> None:
        if self.journal.latest() is not None:
            self.journal.publish(changes_df.write.parquet)

    def _of(self, device_lookup: LookupTable) -> DataFrame:
        buckets = (
            device_lookup.rows.select(self.layout.bucket_of(col("imei")))
            .distinct()
            .collect()
        )
        df = self._in_buckets([bucket for (bucket,) in buckets])
        return device_lookup.join(df, "left_semi", spread_by=self.spec.time).select(
            *df.columns
        )

    def _in_buckets(self, buckets: list[Column | int]) -> DataFrame:
        _, *bucket_cols = self.layout.columns
        bucket_filter = col(*bucket_cols).isin(buckets) if bucket_cols else lit(True)
        return self._scan().filter(bucket_filter).drop(*self.layout.columns)

    def _scan(self, periods: Collection[int] | None = None) -> DataFrame:
        df = super()._scan(periods)
        pending_swap = self._swaps.unfinished()
        if pending_swap is None:
            return df
        unaffected_df = df.filter(
            ~self.layout.in_partitions(pending_swap.note["affected"])
        )
        return unaffected_df.unionByName(
            self._scan_folder(pending_swap.folder, periods)
        )

    def _swap(self, swap: Version) -> None:
        self._register(swap.note["affected"])
        writer = self.layout.writer(self._scan_folder(swap.folder, None), shuffle=False)
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.location
        )
        # Dynamic partition overwrite skips partitions with no incoming rows, so clear those here.
        for partition_id in swap.note["affected"]:
            staged_path = "/".join([swap.folder, *self.layout.levels(partition_id)])
            if not files.exists(self.spark, staged_path):
                self._overwrite_with_nothing(
                    self.spec.schema, self._partition_clause(partition_id)
                )
        self.spark.catalog.refreshTable(self.name)

    def _register(self, partition_ids: Collection[int]) -> None:
        clauses = " ".join(map(self._partition_clause, partition_ids))
        self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")

    def _partition_clause(self, partition_id: int) -> str:
        return f"PARTITION ({', '.join(self.layout.levels(partition_id))})"

    def _overwrite_with_nothing(
        self, schema: StructType, partition_clause: str = ""
    ) -> None:
        statement = f"INSERT OVERWRITE TABLE {self.name} {partition_clause} SELECT * FROM {{nothing}}"
        self.spark.sql(statement, nothing=create_local_df(self.spark, [], schema))

    def _define(self) -> None:
        files.ensure_dir(self.spark, self.location)
        partition_ddl = ", ".join(f"{column} INT" for column in self.layout.columns)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.spec.schema.toDDL()}) USING parquet "
            "OPTIONS (partitionOverwriteMode 'static') "
            f"PARTITIONED BY ({partition_ddl}) LOCATION {_quote_sql_string(self.location)}"
        )
        if self.periods():
            self.spark.catalog.recoverPartitions(self.name)

    def _adopt_definition(self) -> None:
        """Validate the catalog table's location and columns, then use its partition layout."""
        table_info = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        location = {row.col_name: row.data_type for row in table_info}.get(
            "Location", "none"
        )
        columns = self.spark.table(self.name).columns
        layout = PartitionLayout.named(self.spec, columns)
        location_matches = files.qualify_path(self.spark, location) == self.location
        if not (
            location_matches
            and layout
            and columns == [*self.spec.schema.names, *layout.columns]
        ):
            raise ValueError(
                f"{self.name} exists, but is not the table at {self.location}."
            )
        self.layout = layout


class Store:
    """Open the store at ``location``, creating its namespace and tables if they are missing.

    The files are the source of truth, so a session with an empty catalog still finds all existing
    rows. The ``namespace`` is persisted with the store and defaults to a name derived from a hash
    of the location.
    """

    def __init__(
        self, spark: SparkSession, location: str, namespace: str | None = None
    ):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        stored_namespace = files.read_text(spark, f"{self.location}/_namespace")
        digest = hashlib.sha256(self.location.encode()).hexdigest()
        self.namespace = namespace or stored_namespace or f"kinelake_{digest[:16]}"
        if not re.fullmatch(r"\w+", self.namespace, re.ASCII):
            raise ValueError(f"Not a valid namespace: {self.namespace!r}")
        if stored_namespace not in (None, self.namespace):
            raise ValueError(
                f"The store at {self.location} is called {stored_namespace!r} already."
            )

        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` LOCATION {_quote_sql_string(self.location)}"
        )
        self.samples = self._table("samples", SAMPLES_SPEC)
        self.features = self._table("features", FEATURES_SPEC)
        if stored_namespace is None:
            files.write_text(spark, f"{self.location}/_namespace", self.namespace)

    @property
    def tables(self) -> dict[str, DeviceTable]:
        return {"samples": self.samples, "features": self.features}

    def namespace_exists(self) -> bool:
        return self.spark.catalog.databaseExists(f"`{self.namespace}`")

    def load(
        self, *, samples: DataFrame | None = None, features: DataFrame | None = None
    ) -> None:
        """Bulk load existing rows into either table or both."""
        table_inputs = [(self.samples, samples), (self.features, features)]
        run_concurrently(
            self.spark,
            *(partial(table.load, df) for table, df in table_inputs if df is not None),
        )

    def summary(self) -> DataFrame:
        """Return one row per table with its row count, device count and time range."""
        sample_stats_df, feature_stats_df = (
            table.read().agg(
                lit(name).alias("table_name"),
                lit(self.namespace_exists()).alias("namespace_exists"),
                count("*").alias("n_rows"),
                count_distinct("imei").alias("n_devices"),
                F.min(table.spec.time).alias("first_ms"),
                F.max(table.spec.time).alias("last_ms"),
                (count("*") == 0).alias("is_empty"),
            )
            for name, table in self.tables.items()
        )
        return sample_stats_df.unionByName(feature_stats_df)

    def _table(self, name: str, spec: TableSpec) -> DeviceTable:
        qualified_name = f"`{self.namespace}`.{name}"
        return DeviceTable(self.spark, f"{self.location}/{name}", spec, qualified_name)


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
