"""Predict a delivery's reject probability from historical inspection results."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, unix_date

from lotwatch.functions.codes import is_rejected
from lotwatch.functions.text import fill_null
from lotwatch.operators.columns import union_by_name
from lotwatch.operators.joins import salted_join
from lotwatch.plans.history import VENDOR_ITEM_KEY
from lotwatch.scratch import materialize
from lotwatch.sources.editions import publish

_DATE_COLUMN = "inspection_date"
# Maps grouping keys to {window name: lookback in days}. None means an unbounded lookback.
_HISTORY_WINDOWS = {
    ("vendor",): {"vendor": None, "vendor_lately": 120},
    VENDOR_ITEM_KEY: {"pair": None},
    ("inspector",): {"inspector": None},
}
_HISTORY_WINDOW_NAMES = [
    name for lookbacks in _HISTORY_WINDOWS.values() for name in lookbacks
]
_COUNT_COLUMNS = [
    f"{name}_{metric}"
    for name in _HISTORY_WINDOW_NAMES
    for metric in ("inspections", "rejects")
]
# Pseudo-count of inspections for smoothing a group's reject rate towards its parent group's rate.
_PRIOR_WEIGHT = 25


def with_history_counts(df: DataFrame) -> DataFrame:
    """Add prior inspection and reject counts by vendor, vendor-item and inspector to dated rows.

    ``df`` contains the inspections plus any deliveries to be scored, which have a null result. Only
    earlier days are counted, to prevent target leakage from same-day outcomes.
    """
    dated_rows = materialize(
        df.dropna(subset=_DATE_COLUMN).select(
            "seq", *VENDOR_ITEM_KEY, "inspector", _DATE_COLUMN, "results"
        )
    )
    joined = dated_rows
    for keys, lookbacks in _HISTORY_WINDOWS.items():
        daily_counts = _aggregate_daily_counts(dated_rows, keys, lookbacks)
        joined = salted_join(
            joined,
            daily_counts,
            [*keys, _DATE_COLUMN],
            "left",
            spread_by=["seq"],
            census=dated_rows,
        )
    return joined


def _aggregate_daily_counts(
    df: DataFrame, keys: Sequence[str], lookbacks: Mapping[str, int | None]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(unix_date(_DATE_COLUMN))
    counts = {"inspections": F.count("results"), "rejects": count_if(is_rejected())}
    totals = []
    for name, lookback_days in lookbacks.items():
        for metric, count in counts.items():
            running_total = F.sum(count).over(
                window.rangeBetween(Window.unboundedPreceding, -1)
            )
            if lookback_days:
                expired_window = window.rangeBetween(
                    Window.unboundedPreceding, -lookback_days - 1
                )
                running_total -= fill_null(F.sum(count).over(expired_window), 0)
            totals.append(fill_null(running_total, 0).alias(f"{name}_{metric}"))
    return df.groupBy(*keys, _DATE_COLUMN).agg(*totals)


def _build_feature_transformer(overall_rate: float) -> SQLTransformer:
    """Build the stage, saved with the model, that computes each rate's log odds vs. its prior."""

    def smoothed_rate(name: str, prior: str) -> str:
        weight = _PRIOR_WEIGHT
        return (
            f"(({name}_rejects + {weight} * {prior}) / ({name}_inspections + {weight}))"
        )

    def logit(value: str) -> str:
        return f"ln({value} / (1 - {value}))"

    overall_sql = f"{overall_rate!r}D"
    vendor_sql = smoothed_rate("vendor", overall_sql)
    priors = {
        "vendor": overall_sql,
        "vendor_lately": vendor_sql,
        "pair": vendor_sql,
        "inspector": overall_sql,
    }
    log_odds = (
        f"{logit(smoothed_rate(name, prior))} - {logit(prior)} AS {name}_odds"
        for name, prior in priors.items()
    )
    return SQLTransformer(statement=f"SELECT *, {', '.join(log_odds)} FROM __THIS__")


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on inspections that include the history count columns."""
    labelled = examples.select(
        is_rejected().cast("bigint").alias("label"), *_COUNT_COLUMNS
    )
    # Laplace smoothing: one pass and one reject with no history keep the fit finite and defined.
    smoothing_rows = examples.sparkSession.range(0, 2, numPartitions=1).toDF("label")
    training = union_by_name([labelled, smoothing_rows]).fillna(0, _COUNT_COLUMNS)
    stages = [
        _build_feature_transformer(training.agg(avg("label")).first()[0]),
        VectorAssembler(
            inputCols=[f"{name}_odds" for name in _HISTORY_WINDOW_NAMES],
            outputCol="features",
        ),
        LogisticRegression(regParam=1e-3),
    ]
    return Pipeline(stages=stages).fit(training)


def score(model: PipelineModel, deliveries: DataFrame) -> DataFrame:
    """Add ``risk`` to deliveries that include the history count columns."""
    risk = vector_to_array(col("probability"))[1]
    return model.transform(deliveries).select(*deliveries.columns, risk.alias("risk"))


def train_and_score(inspections: DataFrame, cutoff: date, output_dir: str) -> DataFrame:
    """Fit and save ``reject_risk_model`` on inspections before ``cutoff``; score those since."""
    examples = materialize(
        with_history_counts(inspections).select(
            "seq", _DATE_COLUMN, "results", *_COUNT_COLUMNS
        )
    )
    model = train(examples.filter(col(_DATE_COLUMN) < cutoff))
    publish(examples.sparkSession, output_dir, {"reject_risk_model": model.save})
    scored = score(model, examples.filter(col(_DATE_COLUMN) >= cutoff))
    return scored.select("seq", is_rejected().alias("rejected"), "risk")
