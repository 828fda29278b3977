"""Shared helpers for corpus operators: input normalization, Arrow maps and staging tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinelake.llm.arrays import flatten_binary, row_slices
from kinelake.operators.ordering import explode_range
from kinelake.operators.skew import LookupTable
from kinelake.runtime import new_temp_path

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Process text in chunks of about this size, so that task memory doesn't grow with the input.
CHUNK_BYTES = 1 << 20
# Fixed overhead added to each row's text size, which caps the row count in chunks of short texts.
_ROW_OVERHEAD_BYTES = 256
# Keys with more rows than this are treated as skewed and salted across partitions.
_ROWS_PER_KEY = 16


def clean_text(col_name: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids. Neither output column contains nulls."""
    valid_docs = docs.where(col("doc_id").isNotNull())
    return valid_docs.select(col("doc_id").cast("long"), clean_text().alias("text"))


def binary_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, ignoring other values. Conflicts resolve to 1."""
    valid_labels = labels.where(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def exclude_doc_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or in ``excluded_ids``, preserving all columns."""
    packed_df = docs.select("doc_id", struct("*").alias("row")).where(
        col("doc_id").isNotNull()
    )
    filtered_df = LookupTable.of_keys(excluded_ids, ["doc_id"]).join(
        packed_df, "left_anti", spread_by="row.text"
    )
    return filtered_df.select("row.*")


def hash_partition_id(n_partitions: int | Column, *columns: str | Column) -> Column:
    """Hash ``columns`` to an id in ``[0, n_partitions)`` that is stable across task retries."""
    return pmod(xxhash64(*columns), lit(n_partitions)).cast("int")


def assign_partitions(
    df: DataFrame, n_partitions: int, *keys: str | Column
) -> DataFrame:
    """Return each row as a ``row`` struct with a ``part`` id that is stable across task retries.

    The partition id is a hash of ``keys``. Rows with a skewed key are instead hashed in full and
    salted with a copy number, so that even exact duplicates spread across all partitions.
    """
    keyed_df = df.select(xxhash64(*keys).alias("key"), struct("*").alias("row"))
    key_counts = keyed_df.groupBy("key").count()
    skewed_keys = LookupTable(
        key_counts.where(col("count") > _ROWS_PER_KEY).select("key"), ["key"]
    )
    if skewed_keys.count:
        row_counts = (
            skewed_keys.join(keyed_df, "left_semi", spread_by="row")
            .groupBy("row")
            .count()
        )
        copies = explode_range(row_counts, lit(1), col("count"), "copy")
        salted_df = copies.select(xxhash64("row", "copy").alias("key"), "row")
        keyed_df = skewed_keys.join(keyed_df, "left_anti", spread_by="row").union(
            salted_df
        )
    return keyed_df.select(
        pmod("key", lit(n_partitions)).cast("int").alias("part"), "row"
    )


def required_partitions(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(-(-(total_size or 0) // partition_size), 1)


def staged(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint directory and read it back."""
    path = new_temp_path(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows, each with about ``chunk_bytes`` of ``text``."""
    to_table = make_arrow_converter(df.sparkSession, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = flatten_binary(batch["text"])[1] + _ROW_OVERHEAD_BYTES * np.arange(
                len(batch) + 1
            )
            for start, end in row_slices(bounds, chunk_bytes):
                yield from to_table(func(batch.slice(start, end - start))).to_batches()
        # Later stages reuse this worker, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for bounding the group size."""
    to_table = make_arrow_converter(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(lambda group: to_table(func(group)), schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``func`` to each pair of groups. Either side can be empty."""
    to_table = make_arrow_converter(left_df.sparkSession, schema)
    cogrouped = left_df.groupBy(*keys).cogroup(right_df.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left, right: to_table(func(left, right)), schema
    )


def make_arrow_converter(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.Table]:
    """Return a function that tasks can use to convert columns to an Arrow table with ``schema``.

    An empty mapping converts to an empty table.
    """
    _configure_worker_pythonpath(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_table(columns: Columns) -> pa.Table:
        return (
            pa.Table.from_pydict(dict(columns), arrow_schema)
            if columns
            else arrow_schema.empty_table()
        )

    return to_table


def _configure_worker_pythonpath(spark: SparkSession) -> None:
    """Make this package importable by local Python workers from any working directory.

    Clusters are expected to have the package installed.
    """
    sc = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
