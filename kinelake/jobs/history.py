"""Jobs that backfill features and incrementally update derived tables from the raw history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kinelake.operators.history import STANDARD_RULES, HistoryRules, history_records
from kinelake.operators.skew import LookupTable
from kinelake.runtime import materialize
from kinelake.schemas import LONG, SAMPLE_KEY, build_schema
from kinelake.storage.derived import HistoryTables
from kinelake.storage.store import Store
from kinelake.storage.versions import Version, VersionedDirectory


def backfill_features(store: Store, samples: DataFrame | None = None) -> DataFrame:
    """Insert missing feature records for historical windows and return the inserted rows.

    Reads the store's samples table unless ``samples`` is provided. If windows with different
    labels share a key, the one with the lowest label is kept.
    """
    history = store.samples.read() if samples is None else samples
    return store.features.insert_absent(
        materialize(history_records(history)), ["activity"]
    )


class DerivedHistory(HistoryTables):
    """A store's session and window tables, updated incrementally from the samples journal."""

    def __init__(
        self, store: Store, location: str, rules: HistoryRules = STANDARD_RULES
    ):
        super().__init__(store.spark, location, rules)
        self._samples = store.samples
        self._progress = VersionedDirectory(store.spark, f"{location}/progress")

    def catch_up(self) -> None:
        """Build the tables on the first run, or apply all inserts and deletes since the last run.

        Like any writer, this must not run concurrently with writes to the store.
        """
        latest = self._progress.latest()
        state = (
            latest.note
            if latest
            else {"batch_no": 0, "position": None, "running": False}
        )
        batch_no = state["batch_no"]
        position = state["position"]
        journal = self._samples.journal
        if position is None:
            entries = [journal.latest() or journal.publish()]
        elif not (entries := journal.after(position)):
            return

        for table in self.all:
            # Discard changes logged by a failed attempt, since the store may have changed.
            if state["running"]:
                table.fold(before=batch_no)
            table.fold_if_due(batch_no)
        self._progress.publish(batch_no=batch_no, position=position, running=True)
        if position is None:
            self.build(self._samples.read(), batch_no)
        else:
            self._follow(entries, batch_no)
        self._progress.publish(
            batch_no=batch_no + 2, position=entries[-1].number, running=False
        )

    def _follow(self, entries: list[Version], batch_no: int) -> None:
        """Apply device deletions in one batch and sample inserts in the next.

        A journaled change may have failed, so the samples table is the source of truth.
        """
        reader = self.spark.read.schema(build_schema(imei=LONG, timestamp_ms=LONG))
        changes = reader.parquet(*(entry.folder for entry in entries))
        deleted = LookupTable.of_keys(
            changes.filter(col("timestamp_ms").isNull()), ["imei"]
        )
        keys = deleted.join(changes, "left_anti", spread_by="timestamp_ms")
        inserted = self._samples.near(keys).join(
            keys.hint("merge"), list(SAMPLE_KEY), "left_semi"
        )
        if deleted.count:
            for table in self.all:
                table.remove_owners(batch_no, deleted)
            inserted = inserted.unionByName(self._samples.of_devices(deleted.rows))
        inserted = materialize(inserted.select(*SAMPLE_KEY, "activity"))
        self.add_samples(batch_no + 1, inserted, self._samples)
