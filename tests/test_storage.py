"""Test the store and its underlying table types."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pytest

from kinelake.functions.time import DAY_MS
from kinelake.jobs.startup import start_up
from kinelake.schemas import RECORDS, SAMPLES, UPLOADS
from kinelake.storage.changes import MergeOnReadTable
from kinelake.storage.layout import DEVICE_BUCKETS_SETTING, PERIOD_DAYS_SETTING
from kinelake.storage.store import SAMPLES_SPEC, DeviceTable, Store
from kinelake.storage.table import AppendOnlyTable
from kinelake.storage.versions import VersionedDirectory
from tests.builders import (
    write_parquet_atomically,
    make_df,
    reading,
    readings,
    record,
    to_sorted_tuples,
)
from tests.comparison import assert_same_rows
from tests.faults import SimulatedCrash

YEAR_MS = 365 * DAY_MS


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "the team's store"))


def samples(spark, *rows):
    return make_df(spark, list(rows), SAMPLES)


def test_inserts_looks_up_and_deletes_sample(spark, store):
    assert (
        store.namespace_exists()
        and store.samples.is_empty()
        and store.features.is_empty()
    )
    user_fields = {
        "imei": 500,
        "height": 180,
        "weight": 70,
        "age": 22,
        "gender": 1,
        "activity": 2,
    }
    sample_df = samples(spark, reading(646871213, **user_fields, x=3.0, y=2.0, z=1.0))

    store.samples.insert_absent(sample_df)
    assert not store.samples.is_empty()
    assert_same_rows(store.samples.of_device(500), sample_df)
    assert_same_rows(store.samples.of_devices(sample_df), sample_df)
    assert store.samples.of_device(2**32 + 500).isEmpty()

    store.samples.delete_devices(sample_df)
    assert store.samples.is_empty() and spark.table(store.samples.name).isEmpty()


def test_delete_rewrites_only_partitions_containing_device(spark, store):
    retained_rows = [reading(0, imei=2), reading(2 * YEAR_MS, imei=2)]
    store.load(
        samples=samples(spark, *readings([0, YEAR_MS]), *retained_rows),
        features=make_df(spark, [record(0)], RECORDS),
    )
    unaffected_files = store.samples.near(samples(spark, retained_rows[1])).inputFiles()
    for _ in range(2):
        store.samples.delete_devices(samples(spark, reading(0), reading(0, imei=None)))
        on_disk_df = spark.read.parquet(store.samples.location)
        assert_same_rows(
            on_disk_df.select(*SAMPLES.names), samples(spark, *retained_rows)
        )
    assert set(unaffected_files) < set(store.samples.read().inputFiles())
    assert store.features.of_device(1).count() == 1


def test_delete_does_not_rewrite_other_device_buckets(spark, store):
    store.load(samples=samples(spark, *(reading(0, imei=imei) for imei in range(40))))
    files_before = set(Path(store.location.removeprefix("file:")).rglob("*.parquet"))
    store.samples.delete_devices(samples(spark, reading(0)))
    files_after = set(Path(store.location.removeprefix("file:")).rglob("*.parquet"))
    assert (
        len({path.parent for path in files_before})
        == store.samples.layout.n_buckets
        > 1
    )
    assert len({path.parent for path in files_before ^ files_after}) == 1
    assert store.samples.read().count() == 39


@pytest.mark.parametrize("next_step", ["delete again", "start up", "insert"])
def test_delete_crashing_during_partition_swap_preserves_other_rows(
    spark, store, next_step
):
    retained_df = samples(
        spark, *(reading(time, imei=imei) for imei in range(2, 20) for time in (0, 1))
    )
    to_delete_df = samples(spark, *readings([0, YEAR_MS]))
    store.load(samples=retained_df.union(to_delete_df))

    def delete_old_files_and_crash(table, swap):
        for partition in swap.note["affected"]:
            partition_dir = Path(
                table.location.removeprefix("file:"), *table.layout.levels(partition)
            )
            for path in partition_dir.iterdir():
                path.unlink()
        raise SimulatedCrash

    with patch.object(DeviceTable, "_swap", delete_old_files_and_crash), pytest.raises(
        SimulatedCrash
    ):
        Store(spark, store.location).samples.delete_devices(to_delete_df)
    assert_same_rows(store.samples.read(), retained_df)
    {
        "delete again": lambda: store.samples.delete_devices(to_delete_df),
        "start up": lambda: start_up(spark, store.location),
        "insert": lambda: store.samples.insert_absent(retained_df),
    }[next_step]()
    assert_same_rows(
        spark.table(store.samples.name).select(*SAMPLES.names), retained_df
    )


def test_bucket_layout_is_detected_despite_emptied_periods(spark, store):
    times = range(0, 5 * YEAR_MS, YEAR_MS)
    store.load(samples=samples(spark, *readings(times), reading(2 * YEAR_MS, imei=2)))
    store.samples.delete_devices(store.samples.of_device(1))
    assert (
        AppendOnlyTable(spark, store.samples.location, SAMPLES_SPEC).layout
        == store.samples.layout
    )


def test_unbucketed_table_keeps_its_layout(spark, tmp_path):
    samples_df = samples(spark, reading(0), reading(0, imei=2))
    AppendOnlyTable(spark, str(tmp_path / "samples"), SAMPLES_SPEC).append(samples_df)
    table = Store(spark, str(tmp_path)).samples
    table.delete_devices(table.of_device(1))
    assert table.layout.n_buckets == 1 and to_sorted_tuples(
        spark.table(table.name), "imei"
    ) == [(2,)]


def test_reopening_with_empty_catalog_recovers_rows_and_layout(
    spark, tmp_path, configure
):
    configure(PERIOD_DAYS_SETTING, "1")
    original_store = Store(spark, str(tmp_path), "reopened")
    original_store.load(samples=samples(spark, *readings([0, DAY_MS])))
    for table in original_store.tables.values():
        spark.sql(f"DROP TABLE {table.name}")

    configure(PERIOD_DAYS_SETTING, "90")
    configure(DEVICE_BUCKETS_SETTING, "7")
    reopened_store = Store(spark, str(tmp_path))
    reopened_store.load(samples=samples(spark, *readings([DAY_MS, 2 * DAY_MS])))
    assert reopened_store.samples.periods() == [0, 1, 2]
    assert spark.sql("SELECT * FROM reopened.samples").count() == 3


def test_rejects_conflicting_or_invalid_namespace(spark, tmp_path):
    Store(spark, str(tmp_path / "one"), "taken")
    with pytest.raises(ValueError, match="is not the table at"):
        Store(spark, str(tmp_path / "other"), "taken")
    with pytest.raises(ValueError, match="is called 'taken' already"):
        Store(spark, str(tmp_path / "one"), "renamed")
    with pytest.raises(ValueError, match="valid namespace"):
        Store(spark, str(tmp_path / "other"), "two words")


def test_restart_does_not_restore_deleted_rows(spark, tmp_path):
    seed_df = samples(spark, reading(0), reading(0, imei=2))
    start_up(spark, str(tmp_path), samples=seed_df).samples.delete_devices(
        seed_df.limit(1)
    )
    assert start_up(spark, str(tmp_path), samples=seed_df).samples.read().count() == 1


def test_batch_lookup_prunes_partitions_and_filters_by_device(
    spark, tmp_path, no_broadcasts
):
    table = AppendOnlyTable(spark, str(tmp_path), SAMPLES_SPEC)
    table.append(
        samples(spark, *readings([0, 1, YEAR_MS, 2 * YEAR_MS]), reading(2, imei=2))
    )
    pruned_df = table.near(samples(spark, reading(7)))
    assert len(pruned_df.inputFiles()) == 1
    assert to_sorted_tuples(pruned_df, "timestamp_ms") == [(0,), (1,)]


def test_batch_date_range_is_pushed_down_to_scan(spark, tmp_path, plan_of):
    table = AppendOnlyTable(spark, str(tmp_path), SAMPLES_SPEC)
    table.append(samples(spark, *readings(range(0, 90 * DAY_MS, DAY_MS))))
    plan = plan_of(table.near(samples(spark, reading(DAY_MS + 5))))
    assert f"GreaterThanOrEqual(timestamp_ms,{DAY_MS})" in plan
    assert f"LessThanOrEqual(timestamp_ms,{2 * DAY_MS - 1})" in plan

    sparse_batch_df = samples(spark, *readings(range(0, 90 * DAY_MS, 2 * DAY_MS)))
    assert_same_rows(table.near(sparse_batch_df), sparse_batch_df)


def test_task_files_from_crashed_application_are_not_committed(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), SAMPLES_SPEC)
    stale_task_dir = (
        tmp_path / "_temporary/0/task_1_0001_m_000000" / table.layout.levels(0)[0]
    )
    write_parquet_atomically(stale_task_dir, [reading(0)], SAMPLES)
    table.insert_absent(samples(spark, reading(0)))
    assert table.read().count() == 1


def test_upserts_and_deletes_are_applied_idempotently(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), SAMPLES_SPEC)
    initial_df = samples(spark, *readings([1, 2, 3], x=0.0))
    table.apply(0, initial_df)
    for _ in range(2):
        table.apply(
            1,
            samples(spark, reading(1, x=1.0)),
            removed=samples(spark, *readings([2, 3])),
        )
    table.apply(2, samples(spark, reading(3, x=2.0)))

    assert to_sorted_tuples(table.read(), "timestamp_ms", "x") == [(1, 1.0), (3, 2.0)]
    assert_same_rows(table.near(initial_df, before=1), initial_df)


def test_compaction_preserves_rows_and_rewrites_only_changed_periods(
    spark, tmp_path, plan_of
):
    table = MergeOnReadTable(spark, str(tmp_path), SAMPLES_SPEC)
    table.apply(0, samples(spark, *readings([1, YEAR_MS, 2 * YEAR_MS], x=0.0)))
    table.fold(before=1)
    initial_files = set(table.read().inputFiles())
    table.apply(
        1, samples(spark, reading(1, x=1.0)), removed=samples(spark, reading(YEAR_MS))
    )
    expected = [(1, 1.0), (2 * YEAR_MS, 0.0)]
    assert to_sorted_tuples(table.read(), "timestamp_ms", "x") == expected

    table.apply(2, samples(spark, reading(7)))
    table.fold(before=2)
    compacted_df = MergeOnReadTable(spark, str(tmp_path), SAMPLES_SPEC).read()
    assert to_sorted_tuples(compacted_df, "timestamp_ms", "x") == expected
    assert (
        "Exchange" not in plan_of(compacted_df)
        and len(initial_files & set(compacted_df.inputFiles())) == 1
    )


def test_latest_ignores_uncommitted_version(spark, tmp_path):
    versions = VersionedDirectory(spark, str(tmp_path / "versions"))
    assert versions.latest() is None
    versions.publish(colour="red")

    def write_and_crash(path):
        spark.range(1).write.parquet(path)
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        versions.publish(write_and_crash, colour="green")
    assert versions.latest().note == {"colour": "red"}
    assert versions.publish(spark.range(1).write.parquet) == versions.latest()
