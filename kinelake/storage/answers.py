"""Storage for recognition responses, where a missing response can be backfilled later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from kinelake.operators.first_write import exclude_existing_keys
from kinelake.runtime import materialize
from kinelake.storage.layout import TableSpec
from kinelake.storage.table import AppendOnlyTable


class ResponseTable:
    """A table with one row per key: the first final response, or else a provisional one."""

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self._final = AppendOnlyTable(spark, location, spec)
        self._provisional = AppendOnlyTable(spark, f"{location}/_provisional", spec)

    def read(self) -> DataFrame:
        if not self._provisional.periods():
            return self._final.read()
        return self._final.read().unionByName(self.unanswered(self._provisional.read()))

    def unanswered(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` by key and drop keys that already have a final response."""
        key = self._final.spec.key
        return exclude_existing_keys(
            df.dropDuplicates(list(key)), self._final.near(df), key
        )

    def record(
        self, responses_df: DataFrame, is_provisional: Column | None = None
    ) -> None:
        """Write responses. The caller must pass only keys returned by ``unanswered``."""
        responses_df = materialize(responses_df)
        if is_provisional is not None:
            self._provisional.insert_absent(responses_df.filter(is_provisional))
            responses_df = responses_df.filter(~is_provisional)
        self._final.append(responses_df)
