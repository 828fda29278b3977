"""Versioned registry of deployed models."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kinelake.models.trees import InvalidModelError, TreeModel, models_from_nodes
from kinelake.runtime import create_local_df, run_concurrently
from kinelake.schemas import MODEL_NODES
from kinelake.sources.tables import read_source
from kinelake.storage import files
from kinelake.storage.versions import VersionedDirectory


class UnreadableModelError(RuntimeError):
    """A saved model's files are missing or corrupt. Storage failures raise other exceptions."""


@dataclass(frozen=True)
class Deployment:
    """A deployed model and its version. Both are ``None`` if no model is deployed."""

    model: TreeModel | None = None
    version: int | None = None


class ModelRegistry:
    """Store models as node tables under ``<location>/<name>/<version>``.

    Saving publishes a new version, so inference can continue while a model is replaced. The
    location may also be an unversioned node table, which is read-only and treated as version 0.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._saved: dict[str, VersionedDirectory] = {}
        self._loaded: dict[str, Deployment] = {}

    def save(self, *models: TreeModel) -> None:
        """Publish each model as the latest version under its name."""
        if files.list_data_files(self.spark, self.location):
            raise ValueError(
                f"{self.location} is a plain node table. Save to a folder of its own."
            )

        def publish(model: TreeModel) -> None:
            nodes = model.to_frame(self.spark).coalesce(1)
            self._versions(model.name).publish(nodes.write.parquet)

        run_concurrently(self.spark, *(partial(publish, model) for model in models))

    def load(self, name: str) -> TreeModel | None:
        """Load the latest version of a model, or return ``None`` if it was never saved."""
        return self.deployment(name).model

    def deployment(self, name: str) -> Deployment:
        """Return the latest model and its version, reloading only when the version changes."""
        try:
            self._loaded[name] = self._refresh(
                name, self._loaded.get(name, Deployment())
            )
        except ValueError as error:
            raise UnreadableModelError(
                f"Can't load model {name!r} from {self.location}."
            ) from error
        return self._loaded[name]

    def nodes(self, name: str) -> DataFrame:
        """Return the node table of the latest saved version, or an empty table if there is none."""
        latest = self._versions(name).latest()
        if latest is None:
            return create_local_df(self.spark, [], MODEL_NODES)
        return read_source(self.spark, latest.folder, MODEL_NODES)

    def _refresh(self, name: str, cached: Deployment) -> Deployment:
        if files.list_data_files(self.spark, self.location):
            model = self._read(self.location).get(name)
            return Deployment(model, 0) if model else Deployment()
        latest = self._versions(name).latest()
        if latest is None:
            return Deployment()
        if latest.number == cached.version:
            return cached
        model = self._read(latest.folder).get(name)
        if model is None:
            raise InvalidModelError(f"{latest.folder} holds no nodes of that model.")
        return Deployment(model, latest.number)

    def _read(self, location: str) -> dict[str, TreeModel]:
        """Read files into memory before decoding, so an outage isn't mistaken for corruption."""
        paths = files.list_data_files(self.spark, location)
        contents = [files.read_bytes(self.spark, path) or b"" for path in paths]
        try:
            nodes = pa.concat_tables(
                pq.ParquetFile(pa.py_buffer(data)).read() for data in contents
            )
        except (OSError, pa.ArrowInvalid) as error:
            raise InvalidModelError(
                f"{location} holds no sound Parquet files."
            ) from error
        return models_from_nodes(nodes)

    def _versions(self, name: str) -> VersionedDirectory:
        return self._saved.setdefault(
            name, VersionedDirectory(self.spark, f"{self.location}/{name}")
        )
