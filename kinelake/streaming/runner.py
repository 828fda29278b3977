"""Run streaming jobs on a file source, and replay historical logs through them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kinelake.runtime import new_temp_path
from kinelake.schemas import RECOGNITION_REQUESTS, UPLOADS
from kinelake.settings import RECOGNITION_ENDPOINT, UPLOAD_ENDPOINT
from kinelake.sources.bodies import parse_bodies, read_bodies
from kinelake.sources.tables import read_source


@dataclass(frozen=True)
class Intake:
    """Source and trigger options for a streaming job.

    ``every`` is a trigger interval such as "1 minute". If unset, the job processes all available
    data and stops, and the next run resumes from the checkpoint. ``max_files`` limits the number
    of files per micro-batch.
    """

    every: str | None = None
    max_files: int | None = None
    source_format: str = "parquet"

    def uploads(self, spark: SparkSession, location: str) -> DataFrame:
        """Read a stream of decoded, labelled uploads from ``location``."""
        return self._decoded(spark, location, UPLOADS, UPLOAD_ENDPOINT)

    def recognition_requests(self, spark: SparkSession, location: str) -> DataFrame:
        """Read a stream of decoded recognition requests from ``location``."""
        return self._decoded(
            spark, location, RECOGNITION_REQUESTS, RECOGNITION_ENDPOINT
        )

    def bodies(self, spark: SparkSession, location: str, endpoint: str) -> DataFrame:
        """Read a stream of raw JSON request bodies for one endpoint from ``location``."""
        return read_bodies(spark, location, endpoint, **self._reader_options())

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        location: str,
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query with its checkpoint under ``location``."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{location}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def _decoded(
        self, spark: SparkSession, location: str, schema: StructType, endpoint: str
    ) -> DataFrame:
        """Read a decoded log, or parse JSON into its schema. Rejected bodies have no readings."""
        if self.source_format != "json":
            return read_source(spark, location, schema, **self._reader_options())
        parsed_df = parse_bodies(self.bodies(spark, location, endpoint))
        return parsed_df.select("body_id", "received_at", "readings").toDF(
            *schema.names
        )

    def _reader_options(self) -> dict:
        rate_limit = (
            {"maxFilesPerTrigger": str(self.max_files)} if self.max_files else {}
        )
        return {"source_format": self.source_format, "streaming": True, **rate_limit}


AVAILABLE_NOW = Intake()


def replay(log_dfs: Sequence[DataFrame], n_batches: int = 2) -> Iterator[list[str]]:
    """Replay historical request logs in arrival order, as when backfilling a streaming job.

    All logs are split at the same arrival times, and their rows are unchanged. After writing each
    batch, this yields one input directory per log so that the caller can run its jobs on them.
    """
    input_dirs = [new_temp_path(log_df.sparkSession, "inbox") for log_df in log_dfs]
    for arrival_filter in _build_arrival_filters(log_dfs[0], n_batches):
        for log_df, input_dir in zip(log_dfs, input_dirs):
            log_df.filter(arrival_filter).write.mode("append").parquet(input_dir)
        yield input_dirs


def _build_arrival_filters(log_df: DataFrame, n_batches: int) -> list[Column]:
    """Build ``received_at`` range filters that cover all times and split the log about evenly."""
    received_at = col("received_at")
    quantiles = percentile_approx(
        received_at, [i / n_batches for i in range(1, n_batches + 1)]
    )
    cutoffs = log_df.agg(quantiles.cast("array<string>")).first()[0] or []
    after_cutoff = [
        received_at > lit(cutoff).cast("timestamp_ntz")
        for cutoff in dict.fromkeys(cutoffs[:-1])
    ]
    return [
        lower & ~upper
        for lower, upper in zip([lit(True), *after_cutoff], [*after_cutoff, lit(False)])
    ]
