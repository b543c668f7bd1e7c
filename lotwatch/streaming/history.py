"""Streaming jobs that consume rows appended to the history table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, isnotnull, struct

from lotwatch.functions.codes import KNOWN_RESULTS
from lotwatch.functions.dates import age_days, days_between
from lotwatch.functions.text import strip
from lotwatch.plans.history import (
    VENDOR_ITEM_KEY,
    normalize_vendor_item,
    filter_dated_rows,
    duplicate_group,
    get_inspected_rows,
    first_by_dedup_order,
)
from lotwatch.settings import AuditSettings
from lotwatch.streaming.job import StreamJob


def _filter_activity(history_df: DataFrame) -> DataFrame:
    return filter_dated_rows(history_df).filter(col("results").isin(*KNOWN_RESULTS))


class HistoryDedupJob(StreamJob):
    """Deduplicate inspections, replacing a stored row when a higher-priority duplicate arrives."""

    name = "inspections"
    keys = ("duplicate_group",)
    stores_in_one_pass = True

    def changes(self, history_df: DataFrame) -> DataFrame:
        record = struct(
            "seq",
            "id",
            *VENDOR_ITEM_KEY,
            "inspection_date",
            "results",
            "reject_code",
            "path"
        )
        return (
            get_inspected_rows(history_df)
            .groupBy(duplicate_group().alias("duplicate_group"))
            .agg(first_by_dedup_order(record).alias("survivor"))
            .select(*self.keys, "survivor.*")
        )

    def result(self) -> DataFrame:
        return self.table.read().drop(*self.keys)


class StaleItemsJob(StreamJob):
    """Track each vendor-item pair's last activity date and report the stale pairs."""

    name = "last_seen"
    keys = VENDOR_ITEM_KEY

    def __init__(
        self, spark: SparkSession, output: str, settings: AuditSettings
    ) -> None:
        super().__init__(spark, output)
        self.settings = settings

    def changes(self, history_df: DataFrame) -> DataFrame:
        is_in_scope = isnotnull("item_number") & (
            col("inspection_date") <= self.settings.as_of
        )
        activity_df = normalize_vendor_item(
            _filter_activity(history_df).filter(is_in_scope)
        )
        return activity_df.groupBy(*VENDOR_ITEM_KEY).agg(
            F.max("inspection_date").alias("last_seen")
        )

    def result(self) -> DataFrame:
        stale_days = self.settings.stale_days
        return (
            self.table.read()
            .withColumn("days_silent", age_days("last_seen", self.settings.as_of))
            .filter(col("days_silent") > stale_days)
            .withColumn("stale_from", date_add("last_seen", stale_days + 1))
        )


class VendorSessionsJob(StreamJob):
    """Group each vendor's activity into sessions separated by inactivity gaps.

    Incoming dates are merged into the vendor's stored sessions. Late data can therefore merge two
    sessions at any time, whereas a session window allows this only until the watermark passes.
    """

    name = "vendor_spells"
    keys = ("vendor",)

    def __init__(
        self, spark: SparkSession, output: str, settings: AuditSettings
    ) -> None:
        super().__init__(spark, output)
        self.gap_days = settings.gap_days

    def changes(self, history_df: DataFrame) -> DataFrame:
        return _filter_activity(history_df).select(
            strip("vendor").alias("vendor"), "inspection_date"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        event_date = col("inspection_date")
        daily_groups = batch_df.groupBy(
            "vendor", event_date.alias("first_date"), event_date.alias("last_date")
        )
        self.table.merge(
            daily_groups.agg(count("*").alias("row_count")), self._join_up, batch_id
        )

    def _join_up(self, sessions_df: DataFrame) -> DataFrame:
        vendor_window = Window.partitionBy("vendor").orderBy("first_date", "last_date")
        prev_max_end = F.max("last_date").over(
            vendor_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions_df.withColumn(
                "after_gap", days_between(prev_max_end, "first_date") > self.gap_days
            )
            .withColumn("spell", count_if("after_gap").over(vendor_window))
            .groupBy("vendor", "spell")
            .agg(
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                F.sum("row_count").alias("row_count"),
            )
            .drop("spell")
        )
