"""Incrementally refresh item statuses from new history rows, without a full rebuild."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    log2,
    sort_array,
    struct,
    unix_date,
    when,
)

from lotwatch.functions.codes import is_accepted, clearance_status
from lotwatch.operators.joins import join_on, salted_join
from lotwatch.operators.ranking import top_n_per_key, first_per_key
from lotwatch.plans.history import (
    duplicate_group,
    inspections,
    newest_first,
    dedup_order,
)
from lotwatch.scratch import materialize, release
from lotwatch.settings import AuditSettings
from lotwatch.sources.batches import BatchTable

_DUPLICATE_GROUP_COLUMN = "duplicate_group"
_ENTRY_COLUMNS = ("inspection_date", "branch", "id", "seq", "results")


def _age_bucket() -> Column:
    """Bucket system groups by id magnitude and offline ones by date so new rows hit few buckets."""
    id_bucket = -1 - floor(4 * log2(col(f"{_DUPLICATE_GROUP_COLUMN}.id")))
    date_bucket = floor(unix_date(f"{_DUPLICATE_GROUP_COLUMN}.inspection_date") / 256)
    return coalesce(id_bucket, date_bucket, lit(0))


def _resolve_duplicates(contenders: DataFrame) -> DataFrame:
    """Keep either the stored or the incoming row of each group, recording both in ``touched``."""
    affected_rows = collect_set(struct("item_key", "seq")).over(
        Window.partitionBy(_DUPLICATE_GROUP_COLUMN)
    )
    return first_per_key(
        contenders.withColumn("touched", affected_rows),
        [_DUPLICATE_GROUP_COLUMN],
        dedup_order(),
    )


class ItemStatusTable:
    """Item statuses, stored with the deduplicated inspections they are computed from.

    An incoming row can replace a stored duplicate that has a different item key, so both keys are
    recomputed. Each status row caches twice as many inspections as it needs, so a key's older
    inspections are only scanned if more than half of the cached ones are replaced.

    Inspections are committed first, then statuses under the same batch number. If a refresh fails
    between the two commits, the next refresh completes it.
    """

    def __init__(
        self, spark: SparkSession, output: str, settings: AuditSettings
    ) -> None:
        self.survivors = BatchTable(
            spark,
            f"{output}/judged_inspections",
            [_DUPLICATE_GROUP_COLUMN],
            _age_bucket(),
        )
        self.verdicts = BatchTable(spark, f"{output}/item_status", ["item_key"])
        self.settings = settings

    def read(self) -> DataFrame:
        """Return current statuses, skipping tombstones (deleted keys with a null ``judge``)."""
        return self.verdicts.read().select("item_key", "judge").dropna()

    def refresh(self, history_batch: DataFrame) -> DataFrame:
        """Merge new or replayed history rows and return the current statuses."""
        self._judge_touched_keys()
        incoming = inspections(history_batch).select(
            duplicate_group().alias(_DUPLICATE_GROUP_COLUMN),
            "item_key",
            *_ENTRY_COLUMNS,
            array(struct("item_key", "seq")).alias("touched"),
        )
        if self.survivors.exists():
            incoming = materialize(incoming)
            self.survivors.merge(incoming, _resolve_duplicates)
            release(incoming)
        else:
            self.survivors.commit(incoming)
        self._judge_touched_keys()
        return self.read()

    def _judge_touched_keys(self) -> None:
        batch_id = self.survivors.last_batch()
        if batch_id <= self.verdicts.last_batch():
            return
        changed = self.survivors.read_batch(batch_id)
        entries = changed.select("item_key", *_ENTRY_COLUMNS)
        if not self.verdicts.exists():
            self.verdicts.commit(self._judge(entries), batch_id)
            return
        affected_rows = changed.select(inline("touched"))
        cached_entries = self.verdicts.read(among=affected_rows).select(
            "item_key", inline("recent")
        )
        unchanged = join_on(
            cached_entries,
            affected_rows,
            ["item_key", "seq"],
            "left_anti",
            isnotnull("results"),
        )
        statuses = first_pass = materialize(
            self._judge(entries.union(unchanged.drop("position")))
        )

        rescan_keys = statuses.filter(~col("is_sure")).select("item_key")
        if not rescan_keys.isEmpty():
            all_inspections = self.survivors.read()
            rescanned = salted_join(
                all_inspections,
                rescan_keys,
                ["item_key"],
                "left_semi",
                spread_by=["seq"],
            )
            statuses = statuses.filter("is_sure").unionByName(self._judge(rescanned))
        affected_keys = affected_rows.select("item_key").distinct()
        self.verdicts.commit(
            join_on(affected_keys, statuses, ["item_key"], "left"), batch_id
        )
        release(first_pass)

    def _judge(self, entries: DataFrame) -> DataFrame:
        """Compute each item key's status (``judge``) and collect its ``recent`` entries.

        An entry with null results is a truncation marker: entries from there on may be missing.
        """
        recent_n = self.settings.recent_n
        position = col("position")
        sort_order = [*newest_first(), asc_nulls_first("results")]
        marker_position = F.min(when(isnull("results"), position))
        sorted_entries = sort_array(collect_list(struct("position", *_ENTRY_COLUMNS)))
        accepted_count = count_if(is_accepted() & (position <= recent_n))
        return (
            top_n_per_key(entries, ["item_key"], sort_order, 2 * recent_n + 1)
            .withColumn("results", when(position <= 2 * recent_n, col("results")))
            .groupBy("item_key")
            .agg(
                when(
                    accepted_count > 0, clearance_status(accepted_count, recent_n)
                ).alias("judge"),
                F.slice(
                    sorted_entries, 1, coalesce(marker_position, count("*")).cast("int")
                ).alias("recent"),
                (marker_position.isNull() | (marker_position > recent_n)).alias(
                    "is_sure"
                ),
            )
        )


def diff_verdicts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two status snapshots, labelling each key inserted, deleted, updated or unchanged."""
    action = (
        when(isnull("judge_before"), "inserted")
        .when(isnull("judge_after"), "deleted")
        .when(col("judge_before") != col("judge_after"), "updated")
        .otherwise("unchanged")
    )
    return (
        before.withColumnRenamed("judge", "judge_before")
        .join(after.withColumnRenamed("judge", "judge_after"), "item_key", "full")
        .withColumn("action", action)
    )
