"""Shared helpers for loading query inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinelake.models.registry import ModelRegistry
from kinelake.models.trees import TreeModel, models_from_nodes
from kinelake.runtime import new_temp_path
from kinelake.settings import CLASSIFIER_CONFIGS
from kinelake.sources.tables import read_table
from kinelake.storage.store import Store


def create_store(spark: SparkSession, data_dir: str, *seed_tables: str) -> Store:
    """Create a temporary store, populating the tables in ``seed_tables`` from ``data_dir``."""
    store = Store(spark, new_temp_path(spark, "store"))
    store.load(
        **{name: read_table(spark, data_dir, f"stored_{name}") for name in seed_tables}
    )
    return store


def create_registry(spark: SparkSession, data_dir: str | None = None) -> ModelRegistry:
    """Create a temporary model registry, seeded with ``data_dir``'s deployed models if given."""
    registry = ModelRegistry(spark, new_temp_path(spark, "models"))
    if data_dir is not None:
        registry.save(*filter(None, load_deployed_models(spark, data_dir).values()))
    return registry


def load_deployed_models(
    spark: SparkSession, data_dir: str
) -> dict[str, TreeModel | None]:
    """Load the deployed forest and tree, keyed by name. A missing model maps to ``None``."""
    models = models_from_nodes(read_table(spark, data_dir, "model_nodes"))
    return {config.name: models.get(config.name) for config in CLASSIFIER_CONFIGS}


def read_store_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the store requests of the given kind, including duplicates."""
    return read_table(spark, data_dir, "store_requests").filter(col("kind") == kind)
