"""Load job: build new history records from the inspection export and the offline list."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lotwatch import schemas
from lotwatch.functions import codes
from lotwatch.functions.dates import is_invalid_year_month, month_start
from lotwatch.functions.predicates import matches, not_in
from lotwatch.functions.text import concat_strict, pad_item, strip
from lotwatch.operators.columns import column, drop_columns_strict, union_by_name
from lotwatch.operators.joins import salted_join
from lotwatch.scratch import materialize
from lotwatch.settings import LoadSettings, ReportRules
from lotwatch.sources import workbooks
from lotwatch.sources.tables import read_input, write_tables

# Maps export and defect report column names to history column names.
HISTORY_COLUMN_MAPPING = {
    "inspection_number": "id",
    "supplier_number": "vendor_code",
    "supplier_name": "vendor",
    "date": "inspection_date",
    "inspector_name": "inspector",
    "part_number": "item_number",
    "total_quantity_received": "qty_ea",
    "defect_code": "reject_code",
    "description": "reject_description",
}


@dataclass(frozen=True)
class LoadInputs:
    """The three input datasets, plus anything quarantined while reading them from workbooks."""

    exports: DataFrame
    reports: DataFrame
    offline: DataFrame
    workbook_quarantine: DataFrame | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "LoadInputs":
        input_schemas = (schemas.EXPORTS, schemas.REPORTS, schemas.OFFLINE)
        return cls(*(read_input(spark, data_dir, schema) for schema in input_schemas))

    @classmethod
    def from_workbooks(
        cls,
        files: DataFrame,
        compare_undeclared: bool = False,
        promoted_columns: Sequence[str] = (),
    ) -> "LoadInputs":
        """Parse the ``status``, ``ncmr`` and ``offline`` workbooks, decoding each file once.

        With ``compare_undeclared``, export rows are duplicates only if their undeclared cells also
        match. Offline records keep undeclared cells in ``extra_columns``, and those listed in
        ``promoted_columns`` become top-level columns.
        """
        sheets = workbooks.read_sheets(files, ("status", "ncmr", "offline"))
        dedup_columns = schemas.EXPORT_SHEET.columns
        if compare_undeclared:
            dedup_columns.append(
                workbooks.filled_cells("extra_columns").alias("extra_cells")
            )
        offline = sheets["offline"].rows.drop(*workbooks.ORIGIN_COLUMNS)
        return cls(
            exports=materialize(sheets["status"].rows.select(*dedup_columns)),
            reports=sheets["ncmr"].rows,
            offline=workbooks.promote_extras(offline, promoted_columns),
            workbook_quarantine=union_by_name(
                sheet.quarantine for sheet in sheets.values()
            ),
        )


@dataclass(frozen=True)
class LoadResult:
    """The new records, and the export rows quarantined for an invalid manufacturing date."""

    records: DataFrame
    quarantine: DataFrame


def is_eligible(settings: LoadSettings) -> Column:
    """Return whether an export row is a numbered first inspection within the load period."""
    has_number = col("inspection_number").isNotNull()
    return (
        has_number & codes.is_first_inspection() & (col("date") >= settings.start_date)
    )


def is_increment(settings: LoadSettings) -> Column:
    """Return whether an export row is eligible and above the high-water mark."""
    return is_eligible(settings) & (col("inspection_number") > settings.high_water_mark)


def has_invalid_manufacturing_date() -> Column:
    return is_invalid_year_month(col("manufacturing_year"), col("manufacturing_month"))


def is_excluded(record_id: Column, inspector: Column, settings: LoadSettings) -> Column:
    is_excluded_id = ~not_in(record_id, settings.excluded_ids)
    return is_excluded_id | matches(inspector, settings.excluded_inspectors)


def get_loaded_ids(history: DataFrame, settings: LoadSettings) -> DataFrame:
    """Return the ids added by previous loads, excluding inspection system archives."""
    path = col("path")
    # Databases ignore trailing spaces in "=" but not in LIKE, and both predicates are pushed down.
    is_from_load = (path == codes.SYSTEM_PATH) & path.endswith(codes.SYSTEM_PATH)
    is_in_period = col("inspection_date") >= settings.start_date
    return (
        history.filter(is_from_load & is_in_period & col("id").isNotNull())
        .select("id")
        .distinct()
    )


def clean_reports(reports: DataFrame, rules: ReportRules) -> DataFrame:
    """Filter to usable defect reports, standardize their codes and add the ``comments`` column."""
    usable_reports = schemas.REPORT_SHEET.conform(reports).filter(
        codes.is_usable_report(rules.phases)
    )
    disposition = codes.recode_disposition(col("disposition_type"), rules.dispositions)
    standardized = usable_reports.select(
        "ncmr_number",
        "description",
        codes.canonical_defect("defect_code", rules.keywords).alias("defect_code"),
        disposition.alias("disposition_type"),
        "current_phase",
    )
    comment = concat_strict(
        "ncmr_number", "disposition_type", "defect_code", separator=","
    )
    return standardized.withColumn("comments", comment)


def exclude_loaded_rows(
    exports: DataFrame, loaded_ids: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Return the export rows whose inspection number is not in ``loaded_ids``."""
    loaded_keys = loaded_ids.select(col("id").cast("bigint").alias("inspection_number"))
    salt_columns = list(map(column, exports.columns))
    return salted_join(
        exports,
        loaded_keys,
        loaded_keys.columns,
        "left_anti",
        spread_by=salt_columns,
        census=census,
    )


def prepare_reports_for_join(reports: DataFrame, settings: LoadSettings) -> DataFrame:
    """Clean the reports and drop null join keys, unless ``match_unnumbered_reports`` is set."""
    cleaned = clean_reports(reports, settings.report_rules)
    return (
        cleaned
        if settings.match_unnumbered_reports
        else cleaned.dropna(subset="ncmr_number")
    )


def join_reports(
    exports: DataFrame, prepared_reports: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Left join export rows to reports on ``ncmr_number``. Multiple matches produce multiple rows."""
    # Most inspections reference no report, so the join is heavily skewed on the null key.
    salt_columns = list(map(column, exports.columns))
    return salted_join(
        exports,
        prepared_reports,
        ["ncmr_number"],
        "left",
        spread_by=salt_columns,
        census=census,
    )


def convert_exports(
    new_exports: DataFrame, prepared_reports: DataFrame, settings: LoadSettings
) -> LoadResult:
    """Convert deduplicated export rows to records. ``new_exports`` is read more than once."""
    valid_exports = new_exports.filter(~has_invalid_manufacturing_date()).select(
        *schemas.EXPORT_SHEET.columns
    )
    records = to_history_records(join_reports(valid_exports, prepared_reports))
    return LoadResult(
        filter_and_clean_records(records, settings),
        new_exports.filter(has_invalid_manufacturing_date()),
    )


def to_history_records(exports_with_reports: DataFrame) -> DataFrame:
    """Map export rows joined with their reports to the history schema and codes."""
    manufacture_date = month_start(
        col("manufacturing_year"), col("manufacturing_month")
    )
    records = exports_with_reports.withColumnsRenamed(
        HISTORY_COLUMN_MAPPING
    ).withColumns(
        {
            "division": codes.division_number("division"),
            "manufacture_date": manufacture_date,
            "results": codes.recode_result(col("result")),
            "path": lit(codes.SYSTEM_PATH),
        }
    )
    return schemas.NEW_RECORDS.conform(records).select(*schemas.NEW_RECORDS.columns)


def filter_and_clean_records(records: DataFrame, settings: LoadSettings) -> DataFrame:
    """Apply the exclusions and cleaning shared by export and offline records."""
    return records.filter(
        ~is_excluded(col("id"), col("inspector"), settings)
    ).withColumns(
        {
            "po_number": strip("po_number"),
            "item_number": pad_item(strip("item_number"), settings.item_width),
            "reject_code": codes.reject_code_unless_accepted(
                col("reject_code"), col("results")
            ),
        }
    )


def plan_load(
    inputs: LoadInputs, loaded_ids: DataFrame, settings: LoadSettings
) -> LoadResult:
    """Build the records to add to the history, skipping export rows in ``loaded_ids``.

    Export rows are deduplicated across exports. Offline records bypass the high-water mark and
    ``loaded_ids``, so every load emits them again, including any extra columns.
    """
    increment = schemas.EXPORT_SHEET.conform(inputs.exports).filter(
        is_increment(settings)
    )
    offline = drop_columns_strict(
        schemas.OFFLINE.conform(inputs.offline),
        schemas.LIST_ONLY_COLUMNS,
        schemas.OFFLINE.name,
    )
    # Ids at or below the high-water mark cannot match, so avoid fetching them.
    ids_above_mark = loaded_ids.filter(col("id") > settings.high_water_mark)
    new_exports = exclude_loaded_rows(
        increment.drop("exported_on").distinct(), ids_above_mark, census=increment
    )
    prepared_reports = prepare_reports_for_join(inputs.reports, settings)
    export_result = convert_exports(
        materialize(new_exports), prepared_reports, settings
    )
    return LoadResult(
        union_by_name(
            [export_result.records, filter_and_clean_records(offline, settings)]
        ),
        export_result.quarantine,
    )


def run_load(
    inputs: LoadInputs, loaded_ids: DataFrame, output: str, settings: LoadSettings
) -> DataFrame:
    """Write ``new_inspections`` and the quarantine tables, and return the written records."""
    result = plan_load(inputs, loaded_ids, settings)
    tables = {
        schemas.NEW_RECORDS.name: result.records,
        "date_quarantine": result.quarantine,
    }
    if inputs.workbook_quarantine is not None:
        tables["workbook_quarantine"] = inputs.workbook_quarantine
    return write_tables(tables, output)[schemas.NEW_RECORDS.name]
