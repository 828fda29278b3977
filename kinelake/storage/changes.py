"""Merge-on-read Parquet tables that support upserts and deletes."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from kinelake.operators.first_write import first_per_key, exclude_existing_keys
from kinelake.operators.skew import LookupTable
from kinelake.runtime import create_local_df, materialize
from kinelake.schemas import BOOLEAN, LONG, build_schema
from kinelake.storage.layout import PartitionLayout, TableSpec
from kinelake.storage.table import AppendOnlyTable
from kinelake.storage.versions import VersionedDirectory

# Number of batches the change log may accumulate before ``fold_if_due`` compacts it.
COMPACTION_INTERVAL_SETTING = "spark.kinelake.foldEveryBatches"
_DEFAULT_COMPACTION_INTERVAL = 16


class MergeOnReadTable:
    """A snapshot per time partition plus a change log. Reads return the latest row per key.

    The cost of a batch is proportional to its changes, however late its data is, and no file is
    rewritten. Batch ``n`` reads the table as it was before ``n``. Retries are therefore
    idempotent: they log the same changes again, and reads deduplicate them.

    Compaction (``fold``) writes new snapshots for only the changed partitions and starts an empty
    log. Directories not referenced by the latest compaction are never read again.
    """

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.location = location
        self.spec = spec
        self._logged = replace(
            spec, schema=build_schema(spec.schema, _batch_no=LONG, _removed=BOOLEAN)
        )
        self._folds = VersionedDirectory(spark, f"{location}/_folds")
        self._open()

    def read(self) -> DataFrame:
        """Return the current rows. Only partitions with uncompacted changes are shuffled."""
        self._open()
        changed_periods = set(self._log.periods())
        unchanged_df = self._snapshots(self._homes.keys() - changed_periods).select(
            *self.spec.schema.names
        )
        return unchanged_df.unionByName(
            self._resolve(self._entries(changed_periods), None)
        )

    def near(self, df: DataFrame, *, before: int) -> DataFrame:
        """Like ``AppendOnlyTable.near``, but read the table as it was before batch ``before``."""
        if not self._homes:
            return self._resolve(self._log.near(df), before)
        return self._resolve(self._log.layout.near(df, self._entries), before)

    def apply(
        self, batch_no: int, upserts_df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``upserts_df`` and delete the keys in ``removed``. The keys must not overlap."""
        columns = self.spec.schema.names
        changes_df = upserts_df.select(*columns, lit(False).alias("_removed"))
        if removed is not None:
            changes_df = changes_df.unionByName(
                removed.select(*columns, lit(True).alias("_removed"))
            )
        self._log.append(changes_df.withColumn("_batch_no", lit(batch_no)))

    def first_seen(self, batch_no: int, df: DataFrame) -> DataFrame:
        """Insert and return rows with keys not seen in earlier batches. Keys must be unique."""
        new_df = materialize(
            exclude_existing_keys(df, self.near(df, before=batch_no), self.spec.key)
        )
        self.apply(batch_no, new_df)
        return new_df

    def remove_owners(self, batch_no: int, owners: LookupTable) -> None:
        """Delete all rows that belong to the given owners. This scans every partition."""
        entries_df = self._entries({*self._homes, *self._log.periods()})
        matched_df = owners.join(entries_df, "left_semi", spread_by=self.spec.time)
        self.apply(
            batch_no,
            matched_df.limit(0),
            removed=materialize(self._resolve(matched_df, batch_no)),
        )

    def fold(self, *, before: int) -> None:
        """Compact batches earlier than ``before`` into snapshots. Discard other logged changes."""
        changed_periods = self._log.periods()
        current_df = self._resolve(self._entries(changed_periods), before)
        snapshot_df = current_df.withColumns(
            {"_batch_no": lit(before - 1), "_removed": lit(False)}
        )
        self._folds.publish(
            self._log.layout.writer(snapshot_df).parquet,
            before=before,
            period_days=self._log.layout.period_days,
            older=[
                item for item in self._homes.items() if item[0] not in changed_periods
            ],
        )
        self._open()

    def fold_if_due(self, batch_no: int) -> None:
        """Compact the log if due. Call at the start of a batch, once all earlier ones are done."""
        interval = int(
            self.spark.conf.get(
                COMPACTION_INTERVAL_SETTING, str(_DEFAULT_COMPACTION_INTERVAL)
            )
        )
        if batch_no - self._folded_before >= interval:
            self.fold(before=batch_no)

    def _open(self) -> None:
        """Open the current log and map each partition to the version that holds its snapshot."""
        version = self._folds.latest()
        if version is None:
            self._log = AppendOnlyTable(self.spark, self.location, self._logged)
            self._homes, self._folded_before = {}, 0
        else:
            layout = PartitionLayout(self._logged, version.note["period_days"])
            self._log = AppendOnlyTable(
                self.spark, f"{version.folder}/_log", self._logged, layout
            )
            compacted_periods = AppendOnlyTable(
                self.spark, version.folder, self._logged, layout
            ).periods()
            self._homes = dict(version.note["older"]) | dict.fromkeys(
                compacted_periods, version.number
            )
            self._folded_before = version.note["before"]

    def _snapshots(self, periods: Collection[int]) -> DataFrame:
        paths = [
            "/".join([self._folds.folder(version_no), *self._log.layout.levels(period)])
            for period, version_no in self._homes.items()
            if period in periods
        ]
        if not paths:
            return create_local_df(self.spark, [], self._logged.schema)
        return self.spark.read.schema(self._logged.schema).parquet(*paths)

    def _entries(self, periods: Collection[int]) -> DataFrame:
        return self._snapshots(periods).unionByName(self._log.read(periods))

    def _resolve(self, entries_df: DataFrame, before: int | None) -> DataFrame:
        if before is not None:
            entries_df = entries_df.filter(col("_batch_no") < before)
        latest_df = first_per_key(entries_df, self.spec.key, [desc("_batch_no")])
        return latest_df.filter(~col("_removed")).select(*self.spec.schema.names)
