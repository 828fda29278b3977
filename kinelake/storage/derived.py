"""Tables derived from the raw history, updated incrementally as late samples arrive."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    try_add,
    when,
    xxhash64,
)

from kinelake.functions.time import DAY_MS, floor_div
from kinelake.operators.first_write import exclude_existing_keys
from kinelake.operators.history import (
    STANDARD_RULES,
    HistoryRules,
    session_spans,
    span_features,
    span_windows,
    windows_to_spans,
)
from kinelake.operators.sessions import extend_sessions, sessionize
from kinelake.operators.skew import LookupTable, narrow
from kinelake.runtime import materialize, run_concurrently
from kinelake.schemas import (
    FEATURES,
    HISTORY_WINDOWS,
    SAMPLE_KEY,
    SERIES_KEY,
    SERIES_TOTALS,
    SESSION_KEY,
    SESSIONS,
    WINDOW_KEY,
)
from kinelake.settings import SESSION_GAP_MS
from kinelake.storage.changes import MergeOnReadTable
from kinelake.storage.layout import TableSpec
from kinelake.storage.table import AppendOnlyTable
from kinelake.storage.versions import VersionedDirectory

_SESSIONS_SPEC = TableSpec(SESSIONS, SESSION_KEY, time="session_start")
_WINDOWS_SPEC = TableSpec(HISTORY_WINDOWS, WINDOW_KEY, time="window_start")
# A series has no time column to partition by, so its device is hashed to a synthetic day (bucket).
_SERIES_TOTALS_SPEC = TableSpec(SERIES_TOTALS, SERIES_KEY, time="shelf")
_N_SERIES_BUCKETS = 256


class SessionTable(MergeOnReadTable):
    """Table of recording sessions. Updates need only the new samples, not the sample history."""

    def __init__(
        self, spark: SparkSession, location: str, *, gap_ms: int = SESSION_GAP_MS
    ):
        super().__init__(spark, location, _SESSIONS_SPEC)
        self.gap_ms = gap_ms
        self._longest = VersionedDirectory(spark, f"{location}/_longest")

    def build(self, samples_df: DataFrame, batch_id: int = 0) -> DataFrame:
        """Populate the empty table and return the sessions with their series totals."""
        sessions_df = materialize(sessionize(samples_df, gap_ms=self.gap_ms))
        self.apply(batch_id, sessions_df)
        return sessions_df

    def apply(
        self, batch_id: int, upserts_df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        span_days = floor_div(col("session_end"), DAY_MS) - self.spec.day()
        max_span_days = upserts_df.agg(F.max(span_days)).first()[0] or 0
        if max_span_days > self._longest_days():
            self._longest.publish(days=max_span_days)
        super().apply(batch_id, upserts_df, removed)

    def around(
        self, samples_df: DataFrame, *, before: int, margin_ms: int = 0
    ) -> DataFrame:
        """Return a small superset of the sessions within the gap or margin of ``samples_df``.

        Sessions are partitioned by start time, so the lookback covers the longest session seen.
        """
        margin_days = math.ceil(max(self.gap_ms, margin_ms) / DAY_MS)
        by_day = samples_df.groupBy("imei", floor_div(col("timestamp_ms"), DAY_MS))
        offsets = sequence(
            lit(-self._longest_days() - margin_days).cast("long"), lit(margin_days)
        )
        offsets_df = by_day.agg(F.min("timestamp_ms").alias("time")).withColumn(
            "by", explode(offsets)
        )
        shifted_time = try_add("time", col("by") * DAY_MS)
        overflow_bound = when(col("by") > 0, 2**63 - 1).otherwise(-(2**63))
        probes_df = offsets_df.withColumn(
            self.spec.time, coalesce(shifted_time, overflow_bound)
        )
        return self.near(probes_df, before=before)

    def add_samples(
        self, batch_id: int, inserted_df: DataFrame, old_df: DataFrame | None = None
    ) -> DataFrame:
        """Upsert the sessions that new samples extend, merge or start.

        Returns the output of ``extend_sessions`` for ``old_df``, which defaults to the sessions
        around the samples. Affected sessions have ``change`` set to 'new', 'grown' or 'merged'.
        """
        if old_df is None:
            old_df = materialize(self.around(inserted_df, before=batch_id))
        n_old = col("n_old_sessions")
        change_type = (
            when(n_old == 0, "new").when(n_old == 1, "grown").otherwise("merged")
        )
        sessions_df = materialize(
            extend_sessions(old_df, inserted_df, gap_ms=self.gap_ms).withColumn(
                "change", when(col("n_inserted") > 0, change_type)
            )
        )
        changed_df = sessions_df.filter(col("change").isNotNull())
        self.apply(
            batch_id,
            changed_df,
            removed=exclude_existing_keys(old_df, sessions_df, SESSION_KEY),
        )
        return sessions_df

    def _longest_days(self) -> int:
        version = self._longest.latest()
        return version.note["days"] if version else 0


class HistoryTables:
    """The ``sessions`` and feature ``windows`` tables of a history, maintained incrementally.

    An update only touches data near its samples. However, the windows that a session yields depend
    on whether its whole series has enough samples and more than one session, so per-series totals
    are stored too. While either condition can still change, the series has few sessions, and their
    start times are stored with the totals so that a later update can look them up.
    """

    def __init__(
        self, spark: SparkSession, location: str, rules: HistoryRules = STANDARD_RULES
    ):
        self.spark = spark
        self.rules = rules
        self.sessions = SessionTable(spark, f"{location}/sessions", gap_ms=rules.gap_ms)
        self.windows = MergeOnReadTable(spark, f"{location}/windows", _WINDOWS_SPEC)
        self._series = MergeOnReadTable(
            spark, f"{location}/series", _SERIES_TOTALS_SPEC
        )

    @property
    def all(self) -> tuple[MergeOnReadTable, ...]:
        return self.sessions, self.windows, self._series

    def build(self, samples_df: DataFrame, batch_id: int = 0) -> None:
        """Populate the empty tables."""
        sessions_df = self.sessions.build(samples_df, batch_id)
        windows_df = span_features(
            samples_df, session_spans(sessions_df, self.rules), self.rules
        )
        run_concurrently(
            self.spark,
            lambda: self.windows.apply(batch_id, materialize(windows_df)),
            lambda: self._save_totals(batch_id, sessions_df),
        )

    def add_samples(
        self,
        batch_id: int,
        inserted_df: DataFrame,
        history: AppendOnlyTable | DataFrame,
    ) -> DataFrame:
        """Update the tables and return the windows that were 'added', 'changed' or 'removed'.

        ``history`` holds all samples, including ``inserted_df``. The sessions alone determine which
        windows exist. Features are computed only for new windows and those near an inserted sample.
        """
        old_df, new_df = self._update_sessions(batch_id, inserted_df)
        candidates_df = materialize(self._suspects(old_df, new_df, inserted_df))
        planned_df = candidates_df.filter("planned")
        features_df = span_features(
            self._samples_near(history, planned_df),
            windows_to_spans(planned_df),
            self.rules,
        )
        old_count = col("old_n_samples")
        new_count = col("n_samples")
        existing_df = self.windows.near(candidates_df, before=batch_id).select(
            *WINDOW_KEY, new_count.alias("old_n_samples")
        )
        change_type = (
            when(old_count.isNull(), "added")
            .when(new_count.isNull(), "removed")
            .otherwise("changed")
        )
        changes_df = materialize(
            candidates_df.join(existing_df.hint("merge"), list(WINDOW_KEY), "left")
            .join(features_df.hint("merge"), list(WINDOW_KEY), "left")
            .filter(~old_count.eqNullSafe(new_count))
            .select(
                *WINDOW_KEY,
                change_type.alias("change"),
                old_count,
                new_count,
                *FEATURES,
            )
        )
        is_removal = new_count.isNull()
        self.windows.apply(
            batch_id,
            changes_df.filter(~is_removal),
            removed=changes_df.filter(is_removal),
        )
        return changes_df

    def _update_sessions(
        self, batch_id: int, inserted_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Update sessions and series totals.

        Returns the old and new state of the sessions whose windows may change, with their totals.
        """
        old_totals_df = materialize(
            self._series.near(_add_bucket_column(inserted_df), before=batch_id)
        )
        unsettled_df = old_totals_df.select(
            "imei", explode("unsettled_starts").alias("timestamp_ms")
        )
        probes_df = inserted_df.select(*SAMPLE_KEY).unionByName(unsettled_df)
        old_df = self.sessions.around(
            probes_df, before=batch_id, margin_ms=self.rules.window_ms
        )
        old_df = materialize(old_df)
        new_df = self.sessions.add_samples(batch_id, inserted_df, old_df)

        deltas = {
            "series_sessions": 1 - col("n_old_sessions"),
            "series_samples": "n_inserted",
        }
        combined_df = old_totals_df.unionByName(
            new_df.drop(*deltas), allowMissingColumns=True
        )
        totals_df = combined_df.groupBy(*SERIES_KEY).agg(
            struct(*(F.sum(name).alias(name) for name in deltas)).alias("before"),
            struct(
                *(_sum_total_and_delta(name, deltas[name]) for name in deltas)
            ).alias("after"),
        )
        totals_lookup = LookupTable(totals_df, SERIES_KEY)
        old_df, new_df = (
            totals_lookup.join(
                sessions_df.select(*SESSIONS.names), spread_by="session_start"
            ).select("*", f"{struct_col}.*")
            for struct_col, sessions_df in (("before", old_df), ("after", new_df))
        )
        self._save_totals(
            batch_id, new_df.filter(~col("before").eqNullSafe(col("after")))
        )
        return old_df, new_df

    def _save_totals(self, batch_id: int, sessions_df: DataFrame) -> None:
        is_small = col("series_samples") <= self.rules.sample_threshold
        unsettled_start = when(
            is_small | (col("series_sessions") == 1), col("session_start")
        )
        by_series = sessions_df.groupBy(
            *SERIES_KEY, "series_sessions", "series_samples"
        )
        totals_df = by_series.agg(
            collect_list(unsettled_start).alias("unsettled_starts")
        )
        self._series.apply(batch_id, _add_bucket_column(totals_df))

    def _suspects(
        self, old_df: DataFrame, new_df: DataFrame, inserted_df: DataFrame
    ) -> DataFrame:
        """Return windows that are obsolete, newly ``planned``, or in a cell with a new sample."""
        old_windows_df, new_windows_df = (
            span_windows(session_spans(df, self.rules), self.rules).withColumn(
                flag_col, lit(True)
            )
            for flag_col, df in (("was_planned", old_df), ("planned", new_df))
        )
        affected_cells_df = inserted_df.select(
            "imei",
            self.rules.cell_of("timestamp_ms").alias("cell"),
            lit(True).alias("busy"),
        ).distinct()
        return (
            self._with_probes(
                new_windows_df.join(old_windows_df, list(WINDOW_KEY), "full")
            )
            .join(affected_cells_df.hint("merge"), ["imei", "cell"], "left")
            .filter(col("planned").isNull() | col("was_planned").isNull() | col("busy"))
            .select(*WINDOW_KEY, "planned")
            .distinct()
        )

    def _samples_near(
        self, history: AppendOnlyTable | DataFrame, windows_df: DataFrame
    ) -> DataFrame:
        """Return a small superset of the windows' samples, using a pruned scan for a table."""
        probes_df = self._with_probes(windows_df)
        samples_df = (
            history.near(probes_df) if isinstance(history, AppendOnlyTable) else history
        )
        with_cell_df = samples_df.withColumn("cell", self.rules.cell_of("timestamp_ms"))
        return narrow(with_cell_df, probes_df, ["imei", "cell"]).drop("cell")

    def _with_probes(self, windows_df: DataFrame) -> DataFrame:
        """Explode each window to a ``timestamp_ms`` in every day and ``cell`` that it overlaps."""
        offsets = [*range(0, self.rules.window_ms, DAY_MS), self.rules.window_ms - 1]
        probe_times = array(
            *(try_add("window_start", lit(offset)) for offset in offsets)
        )
        exploded_df = windows_df.withColumn("timestamp_ms", explode(probe_times))
        return exploded_df.withColumn("cell", self.rules.cell_of("timestamp_ms"))


def _add_bucket_column(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "shelf", pmod(xxhash64("imei"), lit(_N_SERIES_BUCKETS)) * DAY_MS
    )


def _sum_total_and_delta(total_col: str, delta: Column | str) -> Column:
    """Sum over rows that each hold either a previous total or a delta to it."""
    return F.sum(coalesce(total_col, delta)).alias(total_col)
