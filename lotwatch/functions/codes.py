"""Codes and mappings for inspection results, sources, defects and dispositions."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    lower,
    split,
    transform,
    when,
)

from lotwatch.functions.predicates import null_as_false, not_in, starts_with
from lotwatch.functions.text import blank_to_null, remove_literal, strip

ACCEPTED = "A"
REJECTED = "R"
INSPECTED_RESULTS = (ACCEPTED, REJECTED)
EXEMPT_RESULTS = ("G", "W")
KNOWN_RESULTS = INSPECTED_RESULTS + EXEMPT_RESULTS

# Clearance status: a Y/N flag for whether inspection is still required.
OPEN = "Y"
CLEARED = "N"

# Path prefix of rows from the inspection system, and that system's result values.
SYSTEM_PATH = "QIM"
PASSED = "PASS"
FAILED = "FAIL"
EXPORT_RESULTS = {PASSED: ACCEPTED, FAILED: REJECTED}

# Only defect reports in these workflow phases are used.
USABLE_PHASES = (
    "Completed",
    "Functional Review",
    "Clinical Review",
    "Disposition",
    "Verification",
)

# Maps defect code keywords to categories, in descending order of severity.
DEFECT_KEYWORDS = {
    "Functional": "Functional",
    "Dimensional": "Dimensional",
    "Foreign Particulate": "Foreign Particulate",
    "Packaging/Labeling": "Labeling",
    "Visual": "Visual",
}

# Maps reported dispositions to their stored values.
DISPOSITIONS = {
    "Return to Supplier": "Return to Supplier",
    "Accept As Is": "Accept As Is",
    "Forward to QA": "Accept As Is",
}
UNKNOWN_DISPOSITION = "unknown"


def is_accepted() -> Column:
    return col("results") == ACCEPTED


def is_rejected() -> Column:
    return col("results") == REJECTED


def is_rejected_for(code: str) -> Column:
    return null_as_false(is_rejected() & (col("reject_code") == code))


def is_from_system() -> Column:
    """Check whether a history row came from the inspection system or one of its archives."""
    return starts_with(col("path"), SYSTEM_PATH)


def is_first_inspection() -> Column:
    """Check that an export row is not flagged as a re-inspection of a failed lot."""
    return not_in(col("re_inspection"), ["Yes"])


def is_usable_report(phases: Collection[str] = USABLE_PHASES) -> Column:
    return col("current_phase").isin(list(phases))


def clearance_status(accept_count: Column, min_accepts: int) -> Column:
    """Return ``OPEN`` if the recent accept count is below ``min_accepts``, else ``CLEARED``."""
    return when(accept_count < min_accepts, OPEN).otherwise(CLEARED)


def recode(
    value: Column, mapping: Mapping[str, str], default: str | None = None
) -> Column:
    """Map values by exact match, returning ``default`` for nulls and unmapped values."""
    return coalesce(
        *(when(value == old, new) for old, new in mapping.items()), lit(default)
    )


def recode_result(result: Column) -> Column:
    return recode(result, EXPORT_RESULTS)


def recode_disposition(
    disposition: Column, known: Mapping[str, str] = DISPOSITIONS
) -> Column:
    return recode(disposition, known, UNKNOWN_DISPOSITION)


def division_number(division: Column | str) -> Column:
    """Convert a division to the history table's format, e.g. ``Division 14`` to ``14``."""
    return remove_literal(division, "Division ")


def reject_code_unless_accepted(reject_code: Column, results: Column) -> Column:
    """Null out the reject code for accepted lots. Lots with no result keep their code."""
    return when(not_in(results, [ACCEPTED]), reject_code)


def defect_category(
    text: Column, keywords: Mapping[str, str] = DEFECT_KEYWORDS
) -> Column:
    """Return the most severe category with a case-sensitive keyword match, or null."""
    candidates = (
        when(text.contains(keyword), category) for keyword, category in keywords.items()
    )
    return coalesce(*candidates, lit(None))


def canonical_defect(
    code: Column | str, keywords: Mapping[str, str] = DEFECT_KEYWORDS
) -> Column:
    """Map each line of a defect code to its category, leaving unmatched lines unchanged."""
    lines = split(code, "\n")
    normalized = transform(
        lines, lambda line: coalesce(defect_category(line, keywords), line)
    )
    return array_join(normalized, "\n")


def normalize_reject_code(reject_code: Column | str) -> Column:
    """Trim and lowercase a reject code. Blank codes become null."""
    return blank_to_null(lower(strip(reject_code)))
