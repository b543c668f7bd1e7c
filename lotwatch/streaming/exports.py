"""Streaming jobs that consume the inspection export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    trunc,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from lotwatch.functions import codes
from lotwatch.functions.dates import DateBuckets, days_between
from lotwatch.functions.text import normalize_key, pad_item
from lotwatch.operators.columns import union_by_name
from lotwatch.operators.joins import salted_join
from lotwatch.operators.ranking import top_n_per_key
from lotwatch.plans.load import (
    prepare_reports_for_join,
    convert_exports,
    is_increment,
    exclude_loaded_rows,
)
from lotwatch.scratch import cached, materialize
from lotwatch.settings import AuditSettings, LoadSettings
from lotwatch.sources.batches import BatchTable
from lotwatch.streaming.job import StreamJob, deduplicate_stream

_DAYS_PER_PARTITION = 64


def _filter_completed_inspections(exports_df: DataFrame) -> DataFrame:
    """Keep rows that have an inspection number, a date and a pass or fail result."""
    non_null_df = exports_df.dropna(subset=["inspection_number", "date"])
    return non_null_df.filter(col("result").isin(codes.PASSED, codes.FAILED))


def _is_failure() -> Column:
    return col("result") == codes.FAILED


class NewInspectionsJob(StreamJob):
    """Run the load as a stream, appending each new record exactly once.

    Reports and already loaded ids are read once, at construction. The ids are materialized in
    sorted order so each micro-batch can skip those outside its inspection number range.
    """

    name = "streamed_records"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        reports: DataFrame,
        loaded_ids_df: DataFrame,
        settings: LoadSettings,
    ) -> None:
        super().__init__(spark, output)
        self.quarantine = BatchTable(spark, f"{output}/streamed_quarantine")
        self.reports = materialize(prepare_reports_for_join(reports, settings))
        ids_above_mark_df = loaded_ids_df.filter(col("id") > settings.high_water_mark)
        self.loaded = materialize(ids_above_mark_df.orderBy("id"))
        self.settings = settings

    def changes(self, exports_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            exports_df.filter(is_increment(self.settings)).drop("exported_on")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        min_id, max_id = batch_df.agg(
            F.min("inspection_number"), F.max("inspection_number")
        ).first()
        ids_in_range_df = self.loaded.filter(col("id").between(min_id, max_id))
        with cached(exclude_loaded_rows(batch_df, ids_in_range_df)) as new_rows_df:
            converted = convert_exports(new_rows_df, self.reports, self.settings)
            self.quarantine.commit(converted.quarantine, batch_id)
            self.table.commit(converted.records, batch_id)


class PartStatusJob(StreamJob):
    """Maintain each supplier part's clearance status from its latest N inspections.

    An inspection that drops out of a part's latest N can never re-enter, so only those N are
    retained. They are stored in the table rather than in a stateful operator, which would shuffle
    all rows for a hot key to a single task.
    """

    name = "part_status"
    keys = ("supplier_number", "item_number")

    def __init__(
        self, spark: SparkSession, output: str, settings: AuditSettings
    ) -> None:
        super().__init__(spark, output)
        self.depth = settings.recent_n

    def changes(self, exports_df: DataFrame) -> DataFrame:
        inspections_df = _filter_completed_inspections(exports_df).filter(
            codes.is_first_inspection()
        )
        return inspections_df.select(
            "supplier_number",
            pad_item(normalize_key("part_number")).alias("item_number"),
            "date",
            "inspection_number",
            _is_failure().alias("failed"),
        ).dropna()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.exists():
            existing_df = self.table.read(among=batch_df).select(
                *self.keys, inline("recent")
            )
            batch_df = batch_df.unionByName(existing_df)
        inspection_key = ("date", "inspection_number")
        deduped_df = batch_df.groupBy(*self.keys, *inspection_key).agg(
            bool_or("failed").alias("failed")
        )
        status_df = (
            top_n_per_key(
                deduped_df, self.keys, list(map(desc, inspection_key)), self.depth
            )
            .groupBy(*self.keys)
            .agg(
                count("*").alias("inspections"),
                count_if(~col("failed")).alias("accepts"),
                F.max("date").alias("latest_date"),
                collect_list(struct(*inspection_key, "failed")).alias("recent"),
            )
            .withColumn("judge", codes.clearance_status(col("accepts"), self.depth))
        )
        self.table.commit(status_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("recent")


class WeeklyResultsJob(StreamJob):
    """Count passes and failures per division and week. Rows exported late go to ``late_rows``."""

    name = "weekly_results"
    keys = ("week_start", "division")

    def __init__(
        self, spark: SparkSession, output: str, max_delay_days: int = 28
    ) -> None:
        super().__init__(spark, output)
        self.max_delay_days = max_delay_days

    def _is_late(self) -> Column:
        return days_between("date", "exported_on") > self.max_delay_days

    def changes(self, exports_df: DataFrame) -> DataFrame:
        division = codes.division_number("division").alias("division")
        on_time_df = _filter_completed_inspections(exports_df).filter(~self._is_late())
        return deduplicate_stream(
            on_time_df.select("inspection_number", "date", division, "result")
        )

    def start(
        self, exports_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        late_writer = self._writer(
            _filter_completed_inspections(exports_df).filter(self._is_late()),
            "late_rows",
            every,
        )
        count_queries = super().start(exports_df, every=every)
        return [
            *count_queries,
            late_writer.format("parquet").start(f"{self.output}/late_rows"),
        ]

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        conditions = {"passes": ~_is_failure(), "failures": _is_failure()}
        increments_df = batch_df.select(
            trunc("date", "week").alias("week_start"),
            "division",
            *(
                condition.cast("bigint").alias(name)
                for name, condition in conditions.items()
            ),
        )
        sums = [F.sum(name).alias(name) for name in conditions]
        self.table.merge(
            increments_df, lambda df: df.groupBy(*self.keys).agg(*sums), batch_id
        )

    def result(self) -> DataFrame:
        failure_rate = col("failures") / (col("passes") + col("failures"))
        return self.table.read().withColumn("failure_rate", failure_rate)


class FailureBurstsJob(StreamJob):
    """Alert on suppliers that reach a failure threshold in sliding windows starting each Monday."""

    name = "failure_periods"
    keys = ("supplier_number", "period_start")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window_weeks: int = 4,
        alert_threshold: int = 3,
    ) -> None:
        super().__init__(spark, output)
        self.alerts = BatchTable(spark, f"{output}/failure_alerts", self.keys)
        self.weeks = window_weeks
        self.alert_at = alert_threshold

    def changes(self, exports_df: DataFrame) -> DataFrame:
        failed_exports_df = exports_df.filter(
            _is_failure() & codes.is_first_inspection()
        )
        failures_df = failed_exports_df.select(
            "supplier_number", "inspection_number", "date"
        ).dropna()
        return deduplicate_stream(failures_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        window_starts = (
            date_sub(trunc("date", "week"), 7 * offset) for offset in range(self.weeks)
        )
        windowed_df = batch_df.select(
            "supplier_number",
            explode(array(*window_starts)).alias("period_start"),
            lit(1).cast("bigint").alias("failures"),
            col("date").alias("first_date"),
            col("date").alias("last_date"),
        )
        self.table.merge(windowed_df, self._add_up, batch_id)
        updated_df = self.table.read_batch(batch_id)
        self.alerts.commit(
            updated_df.filter(col("failures") >= self.alert_at), batch_id
        )

    def _add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            F.sum("failures").alias("failures"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class ReportMatchingJob(StreamJob):
    """Join failures to defect reports opened up to ``within_days`` later, in any arrival order.

    A failure is written as unmatched immediately and updated when its report arrives. A
    stream-stream outer join would have to wait for a watermark and could not retract an unmatched
    row. Input rows are partitioned by date, so each micro-batch reads only the partitions that
    overlap its join range.
    """

    name = "report_matches"
    keys = ("inspection_number", "failed_on", "ncmr_number")
    _report = ("ncmr_number", "opened_on", "defect_code")

    def __init__(self, spark: SparkSession, output: str, within_days: int = 30) -> None:
        super().__init__(spark, output)
        partition_expr = floor(
            unix_date(coalesce("failed_on", "opened_on")) / _DAYS_PER_PARTITION
        )
        self.seen = BatchTable(
            spark, f"{output}/failures_and_reports", split_by=partition_expr
        )
        self.within_days = within_days

    def changes(self, exports_df: DataFrame, reports: DataFrame) -> DataFrame:
        failures_df = (
            _filter_completed_inspections(exports_df)
            .filter(_is_failure())
            .withColumnRenamed("date", "failed_on")
        )
        valid_reports_df = reports.dropna(subset=["ncmr_number", "opened_on"])
        return deduplicate_stream(
            union_by_name(
                [failures_df.select(*self.keys), valid_reports_df.select(*self._report)]
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.seen.commit(batch_df, batch_id)
        incoming_df = self.seen.read_batch(batch_id)
        range_start = coalesce(
            "failed_on", date_sub("opened_on", self.within_days)
        ).alias("first")
        range_dates = explode(sequence("first", date_add("first", self.within_days)))
        join_dates_df = (
            incoming_df.select(range_start)
            .distinct()
            .select(range_dates.alias("failed_on"))
        )
        candidates_df = self.seen.read(
            parts=self.seen.parts_of(join_dates_df.withColumn("opened_on", lit(None)))
        )
        is_report = isnotnull("opened_on")
        newly_reported_df = salted_join(
            candidates_df.filter(~is_report & isnotnull("ncmr_number")),
            incoming_df.filter(is_report).select("ncmr_number").distinct(),
            ["ncmr_number"],
            "left_semi",
            spread_by=self.keys,
        )
        failures_df = (
            incoming_df.filter(~is_report)
            .unionByName(newly_reported_df)
            .select(*self.keys)
        )
        self.table.commit(
            self._pair(failures_df.distinct(), candidates_df.filter(is_report)),
            batch_id,
        )

    def _pair(self, failures_df: DataFrame, reports: DataFrame) -> DataFrame:
        """Range join on date buckets so a hot NCMR number is not compared across all dates."""
        buckets = DateBuckets(before=self.within_days, after=0)
        return salted_join(
            failures_df.withColumn("bucket", buckets.of("failed_on")),
            reports.select(
                *self._report, explode(buckets.around("opened_on")).alias("bucket")
            ),
            ["ncmr_number", "bucket"],
            "left",
            spread_by=self.keys,
            also=days_between("failed_on", "opened_on").between(0, self.within_days),
        ).drop("bucket")
