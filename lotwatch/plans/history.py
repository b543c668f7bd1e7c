"""Build inspections and events from stored history rows. Nearly every report depends on these.

An *inspection* is an accepted or rejected row, normalized and deduplicated. An *event* is an
inspection or a delivery that was exempted from inspection.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    bitwise_not,
    col,
    count,
    desc,
    desc_nulls_last,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    rank,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from lotwatch.functions.codes import (
    EXEMPT_RESULTS,
    INSPECTED_RESULTS,
    KNOWN_RESULTS,
    is_from_system,
)
from lotwatch.functions.predicates import null_as_false
from lotwatch.functions.text import normalize_key, strip, vendor_key
from lotwatch.operators.joins import salted_join
from lotwatch.operators.ranking import first_per_key
from lotwatch.schemas import AUDIT_COLUMNS

# Values of the ``branch`` column. On the same day a lower branch counts as newer.
SYSTEM_BRANCH = 0
OFFLINE_BRANCH = 1
EXEMPT_BRANCH = 2

# Placeholder values for a missing item and a missing material.
MISSING_ITEM = "NONE"
MISSING_MATERIAL = "NAN"

VENDOR_ITEM_KEY = ("vendor", "item_number")
# Identifies an offline inspection, because offline ids are unreliable.
BUSINESS_KEY = ("lot_number", "vendor", "item_number", "inspector", "inspection_date")
_EVENT_COLUMNS = (
    "seq",
    "id",
    *VENDOR_ITEM_KEY,
    "inspection_date",
    "results",
    "reject_code",
    "branch",
)


def newest_first() -> list[Column]:
    """Return a total ordering of events, newest first. Ids break ties for inspections only."""
    return [
        desc_nulls_last("inspection_date"),
        asc("branch"),
        when(col("branch") != EXEMPT_BRANCH, col("id")).desc_nulls_last(),
        asc("seq"),
    ]


def _normalized_vendor_item_columns() -> dict[str, Column]:
    return {
        "vendor": strip("vendor"),
        "item_number": normalize_key("item_number", MISSING_ITEM),
    }


def _source_branch() -> Column:
    return when(is_from_system(), SYSTEM_BRANCH).otherwise(OFFLINE_BRANCH)


def normalize_vendor_item(df: DataFrame) -> DataFrame:
    """Strip vendor and item, and upper-case the item."""
    return df.withColumns(_normalized_vendor_item_columns())


def get_inspected_rows(history: DataFrame) -> DataFrame:
    """Return normalized accepted and rejected rows with their branch, including duplicates."""
    inspected = history.filter(col("results").isin(*INSPECTED_RESULTS))
    return normalize_vendor_item(inspected).withColumn("branch", _source_branch())


def _dedup_key() -> list[Column]:
    is_system_branch = col("branch") == SYSTEM_BRANCH
    return [
        when(is_system_branch, col("id")),
        *(when(~is_system_branch, col(name)) for name in BUSINESS_KEY),
        col("branch"),
    ]


def duplicate_group() -> Column:
    """Return the dedup key as a struct: id for system rows, business key for offline rows."""
    fields = zip(_dedup_key(), ("id", *BUSINESS_KEY, "branch"), strict=True)
    return struct(*(value.alias(name) for value, name in fields))


def dedup_order() -> list[Column]:
    """Return the dedup sort order: earliest date, smallest id, then last stored. Nulls sort first.

    Duplicates share either the id or the date, so the same ordering works for both branches.
    """
    return [asc_nulls_first("inspection_date"), asc_nulls_first("id"), desc("seq")]


def first_by_dedup_order(value: Column) -> Column:
    """Return an aggregate that takes ``value`` from the first row in ``dedup_order``."""
    return min_by(value, struct("inspection_date", "id", bitwise_not("seq")))


def deduplicate_inspections(inspected: DataFrame) -> DataFrame:
    """Deduplicate the output of ``get_inspected_rows``, using one shuffle for both branches."""
    return first_per_key(inspected, _dedup_key(), dedup_order())


def inspections(history: DataFrame) -> DataFrame:
    """Return one row per inspection, with ``branch`` and ``item_key``."""
    return deduplicate_inspections(get_inspected_rows(history)).withColumn(
        "item_key", vendor_key("item_number")
    )


def get_system_inspections(history: DataFrame) -> DataFrame:
    """Return system inspections only, keeping the earliest row per id."""
    return first_per_key(
        get_inspected_rows(history.filter(is_from_system())), ["id"], dedup_order()
    )


def get_offline_inspections(history: DataFrame) -> DataFrame:
    """Return offline inspections only, keeping the row with the smallest id per business key."""
    offline = get_inspected_rows(history.filter(~is_from_system()))
    return first_per_key(offline, BUSINESS_KEY, dedup_order())


def get_exemptions(history: DataFrame) -> DataFrame:
    """Return exempted deliveries as stored, without normalization or deduplication."""
    exemptions = history.filter(col("results").isin(*EXEMPT_RESULTS))
    return exemptions.withColumn("branch", lit(EXEMPT_BRANCH))


def events(history: DataFrame) -> DataFrame:
    """Return all vendor activity: the union of inspections and exemptions."""
    exemptions = get_exemptions(history).select(*_EVENT_COLUMNS)
    return inspections(history).select(*_EVENT_COLUMNS).unionByName(exemptions)


def get_events_single_scan(history: DataFrame, runners_up: bool = False) -> DataFrame:
    """Compute ``events`` in one scan, for jobs that store all events and gain nothing from pruning.

    With ``runners_up``, also keep a dated duplicate ranked second behind an undated one, and add
    a ``survives`` column that is false for these extra rows.
    """
    is_inspected = col("results").isin(*INSPECTED_RESULTS)
    normalized = {
        name: when(is_inspected, expr).otherwise(col(name))
        for name, expr in _normalized_vendor_item_columns().items()
    }
    branch = when(is_inspected, _source_branch()).otherwise(EXEMPT_BRANCH)
    # Identical rows may share a derived seq. Exempt rows get no tiebreaker, so all of them are kept.
    tiebreaker = when(is_inspected, monotonically_increasing_id())
    group_window = Window.partitionBy(*_dedup_key(), when(~is_inspected, col("seq")))
    rank_window = group_window.orderBy(*dedup_order(), "copy")
    running_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rank_columns = {
        "place": rank().over(rank_window),
        "of_dated": count("inspection_date").over(running_window),
    }
    ranked = (
        history.filter(col("results").isin(*KNOWN_RESULTS))
        .withColumns({**normalized, "branch": branch, "copy": tiebreaker})
        .withColumns(rank_columns)
    )
    is_top_ranked = col("place") == 1
    if not runners_up:
        return ranked.filter(is_top_ranked).select(*_EVENT_COLUMNS)
    with_runners_up = ranked.filter(
        (col("place") <= 2) & (is_top_ranked | (col("of_dated") == 1))
    )
    return with_runners_up.select(*_EVENT_COLUMNS, is_top_ranked.alias("survives"))


def get_previous_and_current_events(history: DataFrame, since: date) -> DataFrame:
    """Return events from rows dated before ``since`` (flag ``then``) and from all rows (``now``).

    Duplicates either share a date or resolve to the earliest, so the date filter can be applied
    after deduplication. The exception is a system inspection with an undated duplicate, which
    ranks first in the current events but is absent from the previous ones.
    """
    history = history.select("seq", *AUDIT_COLUMNS)
    is_inspected = col("results").isin(*INSPECTED_RESULTS)
    is_undated = is_inspected & is_from_system() & isnull("inspection_date")
    # Keep one undated row per id, so only the top two rows per id need to be shuffled.
    deduped_undated = first_per_key(history.filter(is_undated), ["id"], dedup_order())
    candidates = history.filter(~null_as_false(is_undated)).unionByName(deduped_undated)
    return (
        get_events_single_scan(candidates, runners_up=True)
        .withColumn("then", null_as_false(col("inspection_date") < since))
        .withColumnRenamed("survives", "now")
    )


def filter_dated_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null vendor and inspection date."""
    return df.filter(col("vendor").isNotNull() & col("inspection_date").isNotNull())


def normalize_family_rows(df: DataFrame) -> DataFrame:
    """Strip and upper-case material and family. Materials are never zero-padded."""
    return df.withColumns(
        {
            "material_number": normalize_key("material_number", MISSING_MATERIAL),
            "product_family": normalize_key("product_family"),
        }
    )


def get_latest_family_entries(family_map: DataFrame) -> DataFrame:
    """Return the latest normalized entry for each material, even if its family is null."""
    latest_aggs = F.max("seq").alias("seq"), max_by("product_family", "seq").alias(
        "product_family"
    )
    entries = (
        normalize_family_rows(family_map).groupBy("material_number").agg(*latest_aggs)
    )
    return entries.select("seq", "material_number", "product_family")


def build_family_dimension(family_map: DataFrame) -> DataFrame:
    """Build the product family dimension, with one row per material."""
    return get_latest_family_entries(family_map).drop("seq")


def with_family(
    df: DataFrame, family_map: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Add ``product_family`` and its key. A vendor's unmapped items share one key."""
    families = build_family_dimension(family_map).withColumnRenamed(
        "material_number", "item_number"
    )
    joined = salted_join(
        df, families, ["item_number"], "left", spread_by=["seq"], census=census
    )
    return joined.withColumn("product_family_key", vendor_key("product_family"))


def inspections_with_family(history: DataFrame, family_map: DataFrame) -> DataFrame:
    return with_family(
        inspections(history), family_map, census=get_inspected_rows(history)
    )


def with_seq(history: DataFrame) -> DataFrame:
    """Add a ``seq`` column hashed from each row's values if the history has none.

    This makes tie-breaking deterministic. Identical rows share a value, which is fine for the audit
    but not for reports that use ``seq`` as a row id. The range leaves headroom for new rows.
    """
    if "seq" in history.columns:
        return history
    row_hash = shiftright(xxhash64(to_json(struct(*AUDIT_COLUMNS))), 1)
    return history.withColumn("seq", row_hash)
