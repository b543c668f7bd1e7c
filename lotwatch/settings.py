"""Settings for the load and audit jobs. Results never depend on the system clock."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from lotwatch.functions import codes


@dataclass(frozen=True)
class ReportRules:
    """Rules for filtering and classifying defect reports.

    Attributes:
        phases: Workflow phases whose reports are included.
        keywords: Mapping of defect code keywords to categories, most severe first.
        dispositions: Mapping of raw to normalized dispositions; unmapped values become unknown.
    """

    phases: tuple[str, ...] = codes.USABLE_PHASES
    keywords: Mapping[str, str] = field(default_factory=codes.DEFECT_KEYWORDS.copy)
    dispositions: Mapping[str, str] = field(default_factory=codes.DISPOSITIONS.copy)


@dataclass(frozen=True)
class LoadSettings:
    """Settings for the incremental load of inspection exports.

    Attributes:
        start_date: Inspections before this date are ignored.
        high_water_mark: Only inspections with a higher number are loaded.
        excluded_ids: IDs of records known to be invalid.
        excluded_inspectors: Regex matching visiting inspectors, whose inspections are excluded.
        item_width: All-digit item numbers are zero-padded to this length.
        match_unnumbered_reports: Whether an inspection without a defect report number is joined to
            every report that has no number.
        report_rules: Rules for filtering and classifying defect reports.
    """

    start_date: date
    high_water_mark: int = 0
    excluded_ids: tuple[int, ...] = ()
    excluded_inspectors: str | None = None
    item_width: int = 5
    match_unnumbered_reports: bool = True
    report_rules: ReportRules = field(default_factory=ReportRules)


@dataclass(frozen=True)
class AuditSettings:
    """Thresholds used to build the audit lists.

    Attributes:
        as_of: Reference date for computing ages and gaps.
        recent_n: Number of consecutive passes required to clear an item or a product family.
        watched_code: The reject code that puts an item on the watch list.
        exempt_item_keys: Item keys excluded from the watch list.
        gap_days: Vendor inactivity longer than this many days counts as a gap.
        events_to_clear: Number of events after a gap that remove a vendor from the overdue list.
        lookback_days: Length of the lookback window used to identify established items.
        min_inspections: Minimum inspections in the lookback window for an item to be established.
        stale_days: An item with no activity for more than this many days is stale.
        include_unaccepted: Whether keys with no recent pass are listed as open instead of omitted.
    """

    as_of: date
    recent_n: int = 5
    watched_code: str = "Functional"
    exempt_item_keys: tuple[str, ...] = ()
    gap_days: int = 90
    events_to_clear: int = 4
    lookback_days: int = 1825
    min_inspections: int = 5
    stale_days: int = 180
    include_unaccepted: bool = False

    def __post_init__(self) -> None:
        for name in ("recent_n", "events_to_clear", "min_inspections"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")


# Site defaults used by the built-in queries.
SITE_LOAD = LoadSettings(
    start_date=date(2022, 1, 1),
    high_water_mark=93995,
    excluded_ids=(1, 7923, 125824),
    excluded_inspectors="Quorvane|Teskally|Brimmoch",
)
SITE_AUDIT = AuditSettings(
    as_of=date(2024, 7, 1),
    exempt_item_keys=("HXA1012Ovrinthe Molding Ltd",),
)
SITE_PREVIOUS_AUDIT_DATE = date(2024, 4, 1)
# Maps column names to the headers of the site's history table, in that table's column order.
SITE_HEADERS = {
    header.lower().replace(" ", "_"): header
    for header in (
        "ID, PO Number, Lot Number, Vendor Code, Vendor, Factory, Division, Inspection Date, "
        "Inspector, Manufacture Date, Item Number, Qty EA, Results, Reject Code, "
        "Reject Description, Comments, Created, Created By, Modified, Modified By, Path, "
        "Shipping Destination, Current Phase"
    ).split(", ")
}
