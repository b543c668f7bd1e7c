"""Predict a defect category from a report's description."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    NGram,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, isnotnull, lit

from lotwatch.functions.codes import defect_category
from lotwatch.functions.predicates import null_as_false
from lotwatch.functions.text import WORD
from lotwatch.scratch import materialize
from lotwatch.sources.editions import publish

# Unigrams and bigrams of the full text. Reports start with their main finding, so the leading
# n-grams are added again as separate, prefixed terms.
_TERMS_SQL = """
SELECT *, concat(
  words, pairs, transform(concat(slice(words, 1, 8), slice(pairs, 1, 8)), term -> '^' || term)
) AS terms FROM __THIS__
"""


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts ``label`` from the n-grams in ``description``."""
    label_indexer = StringIndexer(inputCol="label", outputCol="class").fit(examples)
    stages = [
        RegexTokenizer(
            inputCol="description", outputCol="words", pattern=WORD, gaps=False
        ),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement=_TERMS_SQL),
        # Binary term frequencies keep a long, repetitive report from dominating the fit.
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=2**14, binary=True
        ),
        LogisticRegression(labelCol="class", regParam=0.1, maxIter=20),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(examples))


def classify(model: PipelineModel, reports: DataFrame) -> DataFrame:
    """Add the ``predicted`` category and its probability as ``confidence``."""
    confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
    return model.transform(reports).select(*reports.columns, "predicted", confidence)


def train_and_classify(reports: DataFrame, cutoff: date, output_dir: str) -> DataFrame:
    """Fit and save ``defect_code_model`` on labelled rows before ``cutoff``; classify the rest."""
    label = defect_category(col("defect_code")).alias("label")
    labelled = reports.select("ncmr_number", "description", label, "opened_on")
    distinct_reports = materialize(labelled.filter(isnotnull("description")).distinct())
    is_training = isnotnull("label") & null_as_false(col("opened_on") < cutoff)
    training_reports = distinct_reports.filter(is_training)
    scoring_reports = distinct_reports.filter(~is_training)
    if training_reports.isEmpty():
        null_col = lit(None)
        return scoring_reports.withColumns(
            {
                "predicted": null_col.cast("string"),
                "confidence": null_col.cast("double"),
            }
        )
    model = train(training_reports)
    publish(
        training_reports.sparkSession, output_dir, {"defect_code_model": model.save}
    )
    return classify(model, scoring_reports)
