"""Load exports incrementally using a high-water mark that persists across restarts."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    when,
)

from lotwatch.plans.load import is_eligible
from lotwatch.settings import LoadSettings
from lotwatch.sources.batches import BatchTable


def compute_high_water_marks(
    exports_df: DataFrame, settings: LoadSettings
) -> DataFrame:
    """Return the high-water mark before and after each export, along with its row count.

    The mark is a running maximum, so a backlog of exports is processed in a single pass. There is
    at most one export per day, which bounds the unpartitioned window and any broadcast of the
    result.
    """
    max_eligible_id = F.max(when(is_eligible(settings), col("inspection_number")))
    preceding_window = Window.orderBy("exported_on").rowsBetween(
        Window.unboundedPreceding, -1
    )
    mark_before = greatest(
        F.max("highest").over(preceding_window), lit(settings.high_water_mark)
    )
    return (
        exports_df.groupBy("exported_on")
        .agg(max_eligible_id.alias("highest"), count("*").alias("rows_read"))
        .select(
            "exported_on",
            mark_before.alias("mark_before"),
            greatest(mark_before, "highest").alias("mark_after"),
            "rows_read",
        )
    )


def _is_above_high_water_mark() -> Column:
    return col("inspection_number") > col("mark_before")


def _build_log_entries(exports_df: DataFrame, settings: LoadSettings) -> DataFrame:
    marks_df = compute_high_water_marks(exports_df, settings)
    eligible = is_eligible(settings)
    return (
        exports_df.distinct()
        .join(broadcast(marks_df), "exported_on")
        .groupBy(*marks_df.columns)
        .agg(
            count_if(eligible & _is_above_high_water_mark()).alias("rows_taken"),
            count_if(eligible & ~_is_above_high_water_mark()).alias("rows_skipped"),
        )
    )


class IncrementalLoad:
    """Incremental loader for export rows, backed by a write-ahead log of processed exports.

    Each run first logs the exports it is about to load, then appends their rows under the same
    batch id. If it fails in between, the next run detects that the log is ahead and completes the
    append.
    """

    def __init__(
        self, spark: SparkSession, output: str, settings: LoadSettings
    ) -> None:
        self.log = BatchTable(spark, f"{output}/load_log")
        self.taken = BatchTable(spark, f"{output}/taken_exports")
        self.settings = settings

    def run(self, exports_df: DataFrame, through: date | None = None) -> DataFrame:
        """Load exports after the last logged one, up to ``through``, and return the full log."""
        self._append_logged_rows(exports_df)
        pending_df = (
            exports_df
            if through is None
            else exports_df.filter(col("exported_on") <= through)
        )
        settings = self.settings
        if last_entry := self._last_entry():
            pending_df = pending_df.filter(col("exported_on") > last_entry.exported_on)
            settings = replace(settings, high_water_mark=last_entry.mark_after)
        if not self.log.exists() or not pending_df.isEmpty():
            self.log.commit(_build_log_entries(pending_df, settings))
            self._append_logged_rows(pending_df)
        return self.log.read()

    def _last_entry(self) -> Row | None:
        return (
            self.log.read().orderBy(desc("exported_on")).first()
            if self.log.exists()
            else None
        )

    def _append_logged_rows(self, exports_df: DataFrame) -> None:
        batch_id = self.log.last_batch()
        if batch_id > self.taken.last_batch():
            marks_df = self.log.read_batch(batch_id).select(
                "exported_on", "mark_before"
            )
            logged_df = exports_df.join(broadcast(marks_df), "exported_on")
            new_rows_df = logged_df.filter(
                is_eligible(self.settings) & _is_above_high_water_mark()
            )
            self.taken.commit(
                new_rows_df.select(*exports_df.columns).distinct(), batch_id
            )
