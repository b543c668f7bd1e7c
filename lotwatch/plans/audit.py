"""Audit job: builds six lists that tell the quality team what to inspect next."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, desc, first, lag, lit

from lotwatch import schemas
from lotwatch.functions.codes import is_accepted, clearance_status
from lotwatch.functions.dates import age_days, days_between
from lotwatch.functions.predicates import null_as_false, not_in
from lotwatch.functions.text import fill_null, vendor_key
from lotwatch.operators.columns import union_by_name
from lotwatch.operators.profile import profile
from lotwatch.operators.ranking import top_n_per_key, first_per_key
from lotwatch.plans.history import (
    EXEMPT_BRANCH,
    VENDOR_ITEM_KEY,
    filter_dated_rows,
    get_events_single_scan,
    newest_first,
    with_family,
)
from lotwatch.scratch import materialize
from lotwatch.settings import AuditSettings
from lotwatch.sources.tables import read_results, write_tables

_ENTRIES_SCHEMA = schemas.Schema(
    "audit_entries",
    {
        "list_name": "string",
        "entry": "string",
        "item_number": "string",
        "judge": "string",
        "days": "bigint",
        "events": "bigint",
    },
    required=("list_name", "entry"),
)

# Maps each published list name to the column renames applied in the summary table.
_ENTRY_COLUMNS = {
    "items": {"item_key": "entry"},
    "product_family": {"product_family_key": "entry"},
    "rek_key": {"item_key": "entry"},
    "overdue": {"vendor": "entry", "gap_days": "days", "count": "events"},
    "unNewItem": {"vendor": "entry", "size": "events"},
    "overdue_6month": {"vendor": "entry", "days_difference": "days"},
}


def recent_inspections(
    inspections: DataFrame, key: str, settings: AuditSettings
) -> DataFrame:
    """Return the latest ``recent_n`` inspections per key, ranked by ``position``."""
    return top_n_per_key(inspections, [key], newest_first(), settings.recent_n)


def compute_key_status(
    inspections: DataFrame, key: str, settings: AuditSettings
) -> DataFrame:
    """Compute each key's ``judge`` status: cleared if its last ``recent_n`` inspections all passed.

    Keys with no recent accepted inspection are omitted unless ``include_unaccepted`` is set.
    """
    recent = recent_inspections(inspections, key, settings)
    accept_counts = recent.groupBy(key).agg(count_if(is_accepted()).alias("accepts"))
    if not settings.include_unaccepted:
        accept_counts = accept_counts.filter(col("accepts") > 0)
    return accept_counts.select(
        key, clearance_status(col("accepts"), settings.recent_n).alias("judge")
    )


def functional_rejects(inspections: DataFrame, settings: AuditSettings) -> DataFrame:
    """Return non-exempt item keys with the watched code on a recent inspection of any result."""
    return (
        recent_inspections(inspections, "item_key", settings)
        .filter(col("reject_code") == settings.watched_code)
        .filter(not_in(col("item_key"), settings.exempt_item_keys))
        .select("item_key")
        .distinct()
    )


def overdue_vendors(events: DataFrame, settings: AuditSettings) -> DataFrame:
    """Return vendors that are inactive or have too few events since their last inactivity gap.

    ``count`` is the recency rank of the last event before the gap, so 1 means still inactive. Only
    the latest ``events_to_clear`` events affect the result, so older ones are dropped before gaps
    are computed.
    """
    event_dates = filter_dated_rows(events).select("vendor", "inspection_date")
    latest_events = top_n_per_key(
        event_dates, ["vendor"], [desc("inspection_date")], settings.events_to_clear
    )
    vendor_window = Window.partitionBy("vendor").orderBy("position")
    next_date = fill_null(lag("inspection_date").over(vendor_window), settings.as_of)
    gaps = latest_events.select(
        "vendor",
        days_between("inspection_date", next_date).alias("gap_days"),
        col("inspection_date").alias("gap_start_date"),
        first("inspection_date").over(vendor_window).alias("latest_date"),
        col("position").alias("count"),
    )
    return first_per_key(
        gaps.filter(col("gap_days") > settings.gap_days), ["vendor"], ["count"]
    )


def in_lookback(settings: AuditSettings) -> Column:
    """Return a predicate for rows less than ``lookback_days`` old, including future dates."""
    return col("inspection_date") > settings.as_of - timedelta(
        days=settings.lookback_days
    )


def find_established_items(
    inspections: DataFrame, settings: AuditSettings
) -> DataFrame:
    """Return vendor-item pairs with enough inspections in the lookback to no longer be new."""
    return (
        filter_dated_rows(inspections)
        .filter(in_lookback(settings))
        .groupBy(*VENDOR_ITEM_KEY)
        .agg(count("*").alias("size"))
        .filter(col("size") >= settings.min_inspections)
        .withColumn("item_key", vendor_key("item_number"))
    )


def is_stale(settings: AuditSettings) -> Column:
    """Return a predicate for rows more than ``stale_days`` old. Null dates evaluate to false."""
    return null_as_false(
        age_days("inspection_date", settings.as_of) > settings.stale_days
    )


def stale_items(events: DataFrame, settings: AuditSettings) -> DataFrame:
    """Return the latest event of each vendor-item pair, if that event is stale."""
    valid_events = filter_dated_rows(events).filter(col("item_number").isNotNull())
    age = age_days("inspection_date", settings.as_of)
    return (
        first_per_key(valid_events, VENDOR_ITEM_KEY, newest_first())
        .filter(is_stale(settings))
        .select(
            "id",
            *VENDOR_ITEM_KEY,
            "inspection_date",
            age.alias("days_difference"),
            lit(True).alias("overdue"),
            vendor_key("item_number").alias("key"),
        )
    )


def _is_inspection() -> Column:
    return col("branch") != EXEMPT_BRANCH


@dataclass(frozen=True)
class RankedHistory:
    """Deduplicated, ranked history that can be reused across audits.

    Attributes:
        events: All events.
        recent: The latest inspections and latest exemptions per vendor-item pair.
    """

    events: DataFrame
    recent: DataFrame

    @classmethod
    def of(
        cls, events: DataFrame, settings: AuditSettings, marks: Sequence[str] = ()
    ) -> "RankedHistory":
        """Rank the events and materialize both DataFrames to the shared scratch directory.

        ``marks`` names Boolean flag columns indicating which audits include an event. In ``recent``
        a flag stays true only for the latest events that have it set.
        """
        materialized = materialize(events)
        keys = [*VENDOR_ITEM_KEY, _is_inspection()]
        max_rank = max(settings.recent_n, settings.events_to_clear)
        candidates = top_n_per_key(
            materialized, [*keys, *marks], newest_first(), max_rank
        )
        key_window = Window.partitionBy(*keys).orderBy(*newest_first())
        running_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        recent_flags = {
            flag: col(flag) & (count_if(flag).over(running_window) <= max_rank)
            for flag in marks
        }
        return cls(materialized, materialize(candidates.withColumns(recent_flags)))

    def marked(self, flag_col: str) -> "RankedHistory":
        """Filter the history to rows where ``flag_col``, one of the ``marks`` columns, is true."""
        return RankedHistory(
            self.events.filter(col(flag_col)), self.recent.filter(col(flag_col))
        )


@dataclass(frozen=True)
class AuditInputs:
    """A snapshot of the history, reduced to the data the audit lists need.

    The latest events for an item key, family or vendor are a subset of the latest events for its
    vendor-item pairs. Five of the six lists read only those, so the full history is ranked once.

    Attributes:
        inspections: All inspections.
        recent_events: The latest inspections and latest exemptions per vendor-item pair.
        recent_inspections: The inspections in ``recent_events``, with ``item_key`` added.
        recent_with_family: ``recent_inspections`` with ``product_family_key`` added.
    """

    inspections: DataFrame
    recent_events: DataFrame
    recent_inspections: DataFrame
    recent_with_family: DataFrame

    def lists(self, settings: AuditSettings) -> dict[str, DataFrame]:
        """Return the six lists by name. ``settings`` must match those used to prepare the inputs."""
        latest_events = self.recent_events.filter(col("position") == 1)
        return {
            "items": compute_key_status(self.recent_inspections, "item_key", settings),
            "product_family": compute_key_status(
                self.recent_with_family, "product_family_key", settings
            ),
            "rek_key": functional_rejects(self.recent_inspections, settings),
            "overdue": overdue_vendors(self.recent_events, settings),
            "unNewItem": find_established_items(self.inspections, settings),
            "overdue_6month": stale_items(latest_events, settings),
        }


def prepare_audit_inputs(
    history: DataFrame | RankedHistory, family_map: DataFrame, settings: AuditSettings
) -> AuditInputs:
    """Deduplicate and rank the history if not already ranked, then look up product families."""
    family_map = schemas.FAMILY_MAP.conform(family_map)
    if not isinstance(history, RankedHistory):
        history = RankedHistory.of(
            get_events_single_scan(schemas.HISTORY.conform(history)), settings
        )
    inspections = history.events.filter(_is_inspection())
    with_item_key = history.recent.filter(_is_inspection()).withColumn(
        "item_key", vendor_key("item_number")
    )
    return AuditInputs(
        inspections,
        history.recent,
        with_item_key,
        with_family(with_item_key, family_map),
    )


def audit_lists(
    history: DataFrame | RankedHistory, family_map: DataFrame, settings: AuditSettings
) -> dict[str, DataFrame]:
    """Return the six lists by name, all built from the same history snapshot."""
    return prepare_audit_inputs(history, family_map, settings).lists(settings)


def run_audit(
    history: DataFrame,
    family_map: DataFrame,
    output_dir: str,
    settings: AuditSettings,
    history_profile: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Write the six lists and the ``history_profile``, and return the lists as written.

    Pass a precomputed ``history_profile`` to avoid an extra scan of the history.
    """
    lists = audit_lists(history, family_map, settings)
    if history_profile is None:
        history_profile = profile(history.select(*schemas.HISTORY.required))
    written = write_tables({**lists, "history_profile": history_profile}, output_dir)
    return {name: written[name] for name in lists}


def read_audit(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Read the six lists in ``output_dir``, all from one run even if the last was interrupted."""
    return read_results(spark, output_dir, _ENTRY_COLUMNS)


def audit_entries(lists: Mapping[str, DataFrame]) -> DataFrame:
    """Union the audit lists into one DataFrame, without deduplicating or ranking rows."""
    labelled_dfs = (
        df.withColumnsRenamed(_ENTRY_COLUMNS[name]).withColumn("list_name", lit(name))
        for name, df in lists.items()
    )
    return _ENTRIES_SCHEMA.conform(union_by_name(labelled_dfs)).select(
        *_ENTRIES_SCHEMA.columns
    )
