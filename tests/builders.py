"""Test data builders. All devices, wearers and requests are synthetic."""

from __future__ import annotations

import json
import random
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinelake.models.trees import LEAF, Node, TreeModel
from kinelake.schemas import FEATURES, MODEL_NODES
from kinelake.sources.tables import DATA_TABLES, get_table_path

DEFAULT_WEARER = {
    "imei": 1,
    "height": 170,
    "weight": 65,
    "age": 30,
    "gender": 0,
    "activity": 0,
}


def arrival_time(minute: float) -> datetime:
    return datetime(2025, 3, 1) + timedelta(minutes=minute)


def reading(time: int | None, **overrides) -> dict:
    """Build a reading. Axis values default to random numbers seeded by the timestamp."""
    rng = random.Random(time or 0)
    axes = {"x": rng.uniform(-12, 12), "y": rng.uniform(-3, 9), "z": rng.uniform(-2, 2)}
    return {**DEFAULT_WEARER, "timestamp_ms": time, **axes, **overrides}


def readings(times: Iterable[int | None], **overrides) -> list[dict]:
    return [reading(time, **overrides) for time in times]


def make_upload(
    upload_id: int, payload: list[dict] | None, minute: float | None = None
) -> dict:
    """Build an upload row. By default, uploads arrive in ID order."""
    received_at = arrival_time(upload_id if minute is None else minute)
    return {"upload_id": upload_id, "received_at": received_at, "readings": payload}


def as_request(row: dict) -> dict:
    return {**row, "request_id": row["upload_id"]}


def body(body_id: int, text: str | None, endpoint: str = "/data") -> dict:
    return {
        "body_id": body_id,
        "received_at": arrival_time(body_id),
        "endpoint": endpoint,
        "body": text,
    }


def to_json_body(payload: list[dict] | None) -> str:
    return json.dumps(payload).replace("timestamp_ms", "timestamp")


def as_body(row: dict, endpoint: str = "/data", id_offset: int = 0) -> dict:
    body_row = body(
        row["upload_id"] + id_offset, to_json_body(row["readings"]), endpoint
    )
    return {**body_row, "received_at": row["received_at"]}


def record(start: int, **overrides) -> dict:
    """Build a feature record. Features default to 0."""
    timestamps = {"timestamp_start": start, "timestamp_stop": start + 5000}
    return {**DEFAULT_WEARER, **dict.fromkeys(FEATURES, 0.0), **timestamps, **overrides}


def make_separable_records(count: int, seed: int = 0) -> list[dict]:
    """Build records where each variance feature determines the label and the rest are noise."""
    rng = random.Random(seed)
    rows = []
    for index in range(count):
        label = rng.randrange(3)
        features = {
            name: (
                10.0 * label + rng.randrange(3) if "variance" in name else rng.random()
            )
            for name in FEATURES
        }
        rows.append(record(5000 * index, imei=index % 7, activity=label, **features))
    return rows


def make_constant_model(name: str, *labels: int) -> TreeModel:
    """Build a model with one single-leaf tree per label."""
    return TreeModel(
        name,
        {tree_no: {1: Node(LEAF, 0.0, label)} for tree_no, label in enumerate(labels)},
    )


def to_node_rows(*models: TreeModel) -> list[dict]:
    return [
        dict(zip(MODEL_NODES.names, (model.name, tree_no, node_no, *node)))
        for model in models
        for tree_no, tree in model.trees.items()
        for node_no, node in tree.items()
    ]


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_parquet_atomically(
    directory: Path, rows: list[dict], schema: StructType
) -> str:
    """Write a hidden Parquet file and then rename it, so streams never read a partial file."""
    directory.mkdir(parents=True, exist_ok=True)
    filename = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), directory / f".{filename}"
    )
    (directory / f".{filename}").rename(directory / filename)
    return str(directory)


def write_data_folder(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write each table as two files of randomly ordered rows. Omitted tables are written empty."""
    for name, schema in DATA_TABLES.items():
        rows = list(tables.get(name, []))
        random.Random(name).shuffle(rows)
        for part in (rows[::2], rows[1::2]):
            write_parquet_atomically(
                Path(get_table_path(str(data_dir), name)), part, schema
            )
    return str(data_dir)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
