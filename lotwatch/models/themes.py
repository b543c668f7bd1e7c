"""Extract recurring failure themes from free-text reject descriptions.

A description mentions a part, a failure and its context. Part and context terms appear across all
reject codes, whereas failure terms are specific to one code. A theme is therefore a frequent n-gram
that predicts its reject code, such as "leaks under pressure". Each sentence is assigned the
highest-scoring theme it contains. No language-specific vocabulary is required.

Missing or constant codes carry no signal. In that case, themes are the maximal phrases that occur
in the first sentence of many descriptions and distinguish them from the rest. These fallback themes
rank below code-based themes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    ceil,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    sha1,
    size,
    split,
    struct,
    transform,
    trunc,
    try_divide,
    when,
)

from lotwatch.functions.codes import defect_category, normalize_reject_code, is_rejected
from lotwatch.functions.dates import month_number
from lotwatch.functions.text import WORD, fill_null
from lotwatch.operators.joins import salted_join
from lotwatch.plans.history import filter_dated_rows
from lotwatch.scratch import materialize

NO_THEME = "(none)"
_PHRASE_LENGTHS = range(2, 7)
# A description may list several failures but has one code, which usually refers to the first
# sentence. That sentence gets _OPENING_WEIGHT, and the others split _REST_WEIGHT evenly.
_OPENING_WEIGHT = 10_000
_REST_WEIGHT = 2_500
_VENDOR_QUARTER_KEYS = ("vendor", "quarter_start")


def _split_sentences(text_col: str) -> Column:
    """Split text into distinct sentences, each normalized to space-separated lowercase words."""

    def normalize_sentence(sentence: Column) -> Column:
        return array_join(regexp_extract_all(sentence, lit(WORD), 0), " ")

    sentences = transform(split(lower(text_col), r"[.!?;\n。]"), normalize_sentence)
    return array_remove(array_distinct(sentences), "").alias("sentences")


def _with_phrases(sentences: DataFrame) -> DataFrame:
    """Explode each sentence into one row per distinct word n-gram."""
    words = col("words")

    def build_ngrams(n: int) -> Column:
        start_words = F.slice(words, 1, greatest(size(words) - n + 1, lit(0)))
        return transform(
            start_words, lambda _, i: array_join(F.slice(words, i + 1, n), " ")
        )

    phrases = array_distinct(concat(*map(build_ngrams, _PHRASE_LENGTHS)))
    tokenized = sentences.withColumn("words", split("sentence", " "))
    return tokenized.withColumn("phrase", explode(phrases)).drop("words", "sentence")


def find_themes(texts: DataFrame, min_texts: int, min_purity: float) -> DataFrame:
    """Return frequent phrases that are specific to one ``defect`` or uncoded, with a ``strength``.

    Purity measures how far the share of a phrase's dominant defect exceeds that defect's base
    rate, scaled so that 0 is the base rate and 1 is a share of 100%.
    """
    non_opening_weight = ceil(_REST_WEIGHT / (col("length") - 1))
    weight = when(col("place") == 0, _OPENING_WEIGHT).otherwise(non_opening_weight)
    sentences = materialize(
        texts.withColumn("length", size("sentences"))
        .select("defect", "length", posexplode("sentences").alias("place", "sentence"))
        .groupBy("defect", "sentence")
        .agg(
            F.sum(when(isnotnull("defect"), weight).otherwise(0)).alias("weight"),
            count_if(col("place") == 0).alias("openings"),
        )
    )
    total_weight, total_openings = sentences.agg(
        F.sum("weight"), F.sum("openings")
    ).first()
    base_rates = sentences.groupBy("defect").agg(
        (F.sum("weight") / (total_weight or 1)).alias("usual")
    )
    has_min_weight = col("weight") >= min_texts * _OPENING_WEIGHT
    has_min_openings = col("openings") >= min_texts
    phrases = (
        _with_phrases(sentences)
        .groupBy("phrase", "defect")
        .agg(F.sum("weight").alias("weight"), F.sum("openings").alias("openings"))
        .groupBy("phrase")
        .agg(
            F.sum("weight").alias("support"),
            F.sum("openings").alias("openings"),
            F.max(struct("weight", "defect")).alias("main"),
        )
        .select("phrase", "support", "openings", "main.*")
        .filter(has_min_weight | has_min_openings)
    )
    share = try_divide("weight", "support")
    base_rate = col("usual")
    purity = try_divide(share - base_rate, 1 - base_rate)
    code_score = col("weight") * log(share / base_rate) * purity**2
    # A phrase scores the same as any sub-phrase that only occurs within it. The longer one wins.
    coverage = col("openings") / (total_openings or 1)
    codes_uninformative = (col("support") == 0) | (base_rate == 1)
    strength = when(has_min_weight & (purity >= min_purity), code_score).when(
        has_min_openings & codes_uninformative, coverage * (1 - coverage)
    )
    return (
        salted_join(
            phrases,
            base_rates,
            ["defect"],
            "left",
            spread_by=["phrase"],
            census=sentences,
        )
        .select("phrase", "defect", strength.alias("strength"))
        .filter(isnotnull("strength"))
    )


def _assign_sentence_themes(sentences: DataFrame, themes: DataFrame) -> DataFrame:
    """Return the highest-scoring theme of each distinct sentence as ``mention``.

    A generic fragment such as "has a" can outscore rare failure phrases even though it is outranked
    in most sentences that contain it. A first pass identifies and excludes these fragments.
    """
    phrases = _with_phrases(sentences)
    candidates = salted_join(
        phrases, themes, ["phrase"], "inner", spread_by=["sentence_id"]
    )
    candidates = materialize(candidates)
    top_theme = F.max(struct("strength", length("phrase"), "phrase", "defect")).alias(
        "mention"
    )
    first_pass = candidates.groupBy("sentence_id").agg(top_theme)
    fragments = (
        first_pass.groupBy("mention.phrase")
        .agg(count("*").alias("wins"))
        .join(candidates.groupBy("phrase").count(), "phrase")
        .filter(col("wins") < col("count") / 2)
    )
    filtered = salted_join(
        candidates, fragments, ["phrase"], "left_anti", spread_by=["sentence_id"]
    )
    return filtered.groupBy("sentence_id").agg(top_theme)


def _explode_theme_mentions(rejects: DataFrame, themes: DataFrame) -> DataFrame:
    """Return one row per reject and theme, or a single ``NO_THEME`` row if no theme matches."""
    exploded = rejects.withColumn("sentence", explode_outer("sentences"))
    exploded = exploded.withColumn("sentence_id", sha1("sentence"))
    # Boilerplate sentences are very common, so deduplicate before assigning themes.
    assignments = _assign_sentence_themes(
        exploded.select("sentence_id", "sentence").distinct(), themes
    )
    return (
        salted_join(exploded, assignments, ["sentence_id"], "left", spread_by=["seq"])
        .groupBy("seq", *_VENDOR_QUARTER_KEYS)
        .agg(explode_outer(collect_set("mention")).alias("mention"))
        .select(
            *_VENDOR_QUARTER_KEYS,
            fill_null("mention.phrase", NO_THEME).alias("theme"),
            "mention.defect",
        )
    )


def compute_theme_trends(
    inspections: DataFrame,
    reports: DataFrame,
    min_texts: int = 5,
    min_purity: float = 0.4,
) -> DataFrame:
    """Count rejects per vendor, quarter and theme, alongside the previous quarter's count.

    ``share`` is the theme's fraction of the vendor's rejects with a description in that quarter.
    Defect reports extend the corpus used to learn themes. Rejects that match no theme are counted
    under ``NO_THEME``.
    """
    rejects = materialize(
        filter_dated_rows(inspections)
        .filter(is_rejected() & isnotnull("reject_description"))
        .select(
            "seq",
            "vendor",
            trunc("inspection_date", "quarter").alias("quarter_start"),
            normalize_reject_code("reject_code").alias("defect"),
            _split_sentences("reject_description"),
        )
    )
    reported_defect = lower(defect_category(col("defect_code"))).alias("defect")
    report_texts = reports.select(reported_defect, _split_sentences("description"))
    texts = report_texts.unionByName(rejects.select(*report_texts.columns))
    counts = (
        _explode_theme_mentions(
            rejects, materialize(find_themes(texts, min_texts, min_purity))
        )
        .groupBy(*_VENDOR_QUARTER_KEYS, "theme", "defect")
        .agg(count("*").alias("rejects"))
    )

    theme_window = Window.partitionBy("vendor", "theme").orderBy(
        month_number("quarter_start")
    )
    previous_rejects = F.sum("rejects").over(theme_window.rangeBetween(-3, -3))
    totals = rejects.groupBy(*_VENDOR_QUARTER_KEYS).count()
    return salted_join(
        counts,
        totals,
        _VENDOR_QUARTER_KEYS,
        "left",
        spread_by=["theme"],
        census=rejects,
    ).select(
        *counts.columns,
        (col("rejects") / col("count")).alias("share"),
        fill_null(previous_rejects, 0).alias("previous_rejects"),
    )
