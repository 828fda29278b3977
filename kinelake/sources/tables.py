"""Read tables with explicit schemas, in batch or streaming mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kinelake import schemas

# The tables in a data directory. Each is a Parquet file or directory named ``<name>.parquet``.
DATA_TABLES = {
    "stored_samples": schemas.SAMPLES,
    "stored_features": schemas.RECORDS,
    "uploads": schemas.UPLOADS,
    "recognition_requests": schemas.RECOGNITION_REQUESTS,
    "request_bodies": schemas.REQUEST_BODIES,
    "recording_files": schemas.RECORDING_FILES,
    "store_requests": schemas.STORE_REQUESTS,
    "model_nodes": schemas.MODEL_NODES,
}


def read_source(
    spark: SparkSession,
    location: str,
    schema: StructType,
    *,
    source_format: str = "parquet",
    streaming: bool = False,
    **options: str,
) -> DataFrame:
    """Read ``location`` in any format that Spark supports, without schema inference."""
    reader = spark.readStream if streaming else spark.read
    return reader.format(source_format).schema(schema).options(**options).load(location)


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of ``table_name`` in a data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the ``DATA_TABLES`` from a data directory."""
    return read_source(
        spark, get_table_path(data_dir, table_name), DATA_TABLES[table_name]
    )
