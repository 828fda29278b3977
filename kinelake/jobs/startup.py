"""Store initialization and recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinelake.storage import files
from kinelake.storage.store import Store


def start_up(
    spark: SparkSession,
    store_location: str,
    *,
    namespace: str | None = None,
    samples: DataFrame | None = None,
    features: DataFrame | None = None,
) -> Store:
    """Create the store if it does not exist and import any pre-existing rows.

    The import runs once per table. Later calls complete an interrupted startup or deletion but
    are otherwise no-ops, so they cannot restore deleted rows.
    """
    store = Store(spark, store_location, namespace)
    for table in store.tables.values():
        table.recover()
    marker_paths = {
        name: f"{store.location}/_{name}_taken_over" for name in store.tables
    }
    pending_imports = {
        name: df
        for name, df in {"samples": samples, "features": features}.items()
        if df is not None and files.read_text(spark, marker_paths[name]) is None
    }
    store.load(**pending_imports)
    for name in pending_imports:
        files.write_text(spark, marker_paths[name], "")
    return store
