"""Which licence each file is under, with built-in functions only.

Passages that speak of licensing are compared with templates by the cosine of sparse TF-IDF vectors.
A file without a notice of its own inherits from the licence file of its nearest directory.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    explode_outer,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    lit,
    log,
    log1p,
    lower,
    max_by,
    md5,
    min_by,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from lotwatch.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from lotwatch.operators.joins import salted_join
from lotwatch.scratch import materialize, release

# The licence of a licence file that matches no template.
UNRECOGNISED = "NOASSERTION"
# A passage speaks of licensing if it has one of these, in any case.
LICENSE_KEYWORDS = (
    "licen",
    "rights",
    "permission",
    "redistribut",
    "public domain",
    "commons",
    "cc by",
    "cc0",
)
# The weight of a term that no template has, such as a product's name: that of a common one.
_UNKNOWN_TERM_WEIGHT = 2.0

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/.]*|\.lesser|\.lib)?(\.(txt|md|rst))?$"
)
_SENTENCE_END_PATTERN = r"[\r\n]+|(?<=[.!?])\s++(?=\p{Lu})"
# What a sentence says before "licensed under" and the like, which no template can foresee.
_SUBJECT_PATTERN = r"(?i)\A.*?(?=\b\p{L}++ under\b)"
# A line of nothing but white space and comment signs ends a paragraph.
_PARAGRAPH_END_PATTERN = r"\n[ \t\r#*/;-]*+\n"
_COMMENT_BLOCK_PATTERN = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;).*+\R?)++"
# Clauses are often set apart, so up to this many paragraphs in a row are also read as one passage.
_LONGEST_NOTICE = 4
_SPELLING_REPLACEMENTS = {
    "licenc": "licens",
    r"\.0\b": "",
    "gplv": "gpl ",
    r"\bv\.? ?(?=\d)": "version ",
}


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.62,
) -> DataFrame:
    """The licence of each file ``(doc_id, path, text)``, by ``templates`` of identifier and text.

    Returns ``doc_id``, ``path``, the ``own_license`` that stands anywhere in its text, and the
    ``license`` in effect with its ``similarity``. ``inherited_from`` is the directory that gave it,
    if any. Of several notices the fullest wins, then the first identifier; reserving all rights
    loses to any licence. An unrecognised licence file hides those further up.

    A null or empty text has no notice, and a null path inherits nothing; without a licence these
    columns are null. Long texts are read whole. Rows that share id and path are one file. Rows
    without an id and other columns are ignored, and no files give no rows.
    """
    files = files.select(col("doc_id").cast("bigint"), "path", "text").dropna(
        subset="doc_id"
    )
    passages = materialize(_extract_passages(files))
    matches = materialize(_match_templates(passages, templates, min_similarity))
    found = salted_join(
        passages.drop("text"), matches, ["passage"], "inner", spread_by=["doc_id"]
    )
    notices = materialize(
        found.groupBy("doc_id", "path").agg(F.min("notice").alias("notice"))
    )
    release(passages, matches)

    listed = files.select("doc_id", "path").unionByName(
        notices, allowMissingColumns=True
    )
    steps = F.filter(split("path", "/"), lambda step: ~step.isin("", "."))
    directory = array_join(F.slice(steps, 1, greatest(size(steps) - 1, lit(0))), "/")
    own = materialize(
        listed.groupBy("doc_id", "path")
        .agg(F.min("notice").alias("notice"))
        .withColumn("directory", directory)
    )
    inherited = materialize(_find_nearest_license_files(own))
    in_effect = coalesce("notice", "inherited")
    return salted_join(
        own, inherited, ["directory"], "left", spread_by=["doc_id"]
    ).select(
        "doc_id",
        "path",
        col("notice.license").alias("own_license"),
        in_effect["license"].alias("license"),
        in_effect["similarity"].alias("similarity"),
        when(isnull("notice"), col("ancestor")).alias("inherited_from"),
    )


def _has_license_keyword(text: Column) -> Column:
    def has_cue(lowered: Column) -> Column:
        return greatest(*(lowered.contains(cue) for cue in LICENSE_KEYWORDS))

    return exists(array(lower(text)), has_cue)


def _extract_passages(files: DataFrame) -> DataFrame:
    """The sentences, paragraphs and comment blocks with a cue, each with a hash as ``passage``."""

    def with_cue(pieces: Column) -> Column:
        return F.filter(pieces, _has_license_keyword)

    def with_clause(sentence: Column) -> Column:
        return array(sentence, regexp_replace(sentence, _SUBJECT_PATTERN, ""))

    def runs(paragraphs: Column) -> Column:
        def starting_at(_: Column, index: Column) -> Column:
            lengths = range(1, _LONGEST_NOTICE + 1)
            return array(
                [array_join(F.slice(paragraphs, index + 1, n), " ") for n in lengths]
            )

        return flatten(transform(paragraphs, starting_at))

    pieces = concat(
        flatten(transform(with_cue(split("text", _SENTENCE_END_PATTERN)), with_clause)),
        flatten(
            transform(array(with_cue(split("text", _PARAGRAPH_END_PATTERN))), runs)
        ),
        with_cue(regexp_extract_all("text", lit(_COMMENT_BLOCK_PATTERN), 0)),
    )
    return (
        files.filter(_has_license_keyword(col("text")))
        .select("doc_id", "path", explode_outer(array_distinct(pieces)).alias("text"))
        .withColumn("passage", unhex(md5("text")))
    )


def _extract_terms(text: str) -> Column:
    """The words and word pairs of a text, in their usual spellings."""
    plain = lower(text)
    for pattern, usual in _SPELLING_REPLACEMENTS.items():
        plain = regexp_replace(plain, pattern, usual)
    words = regexp_extract_all(plain, lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)

    def with_pairs(words: Column) -> Column:
        following = F.slice(words, 2, size(words))
        pairs = zip_with(words, following, lambda one, two: concat(one, lit(" "), two))
        return concat(words, array_compact(pairs))

    return flatten(transform(array(words), with_pairs))


def _match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """The ``notice`` of each distinct passage that is like a template. Better notices sort first.

    Terms are weighted by their rarity among the templates, so a verdict does not depend on the rest
    of the corpus.
    """
    rarest = 1 + math.log(len(templates) + 1)
    weight = (1 + log("count")) * col("rarity")
    unknown = (col("distinct") - count("*")) * _UNKNOWN_TERM_WEIGHT**2
    listed = [(number, *template) for number, template in enumerate(templates)]
    postings = materialize(
        passages.sparkSession.range(1)
        .select(inline(array([struct(*map(lit, template)) for template in listed])))
        .toDF("template", "license", "text")
        .select("template", "license", explode(_extract_terms("text")).alias("term"))
        .groupBy("template", "license", "term")
        .count()
        .withColumn(
            "rarity", rarest - log1p(count("*").over(Window.partitionBy("term")))
        )
        .withColumn("weight", weight)
        .withColumn("norm", sqrt(F.sum(weight**2).over(Window.partitionBy("template"))))
    )
    known = materialize(
        passages.dropDuplicates(["passage"])
        .select("passage", _extract_terms("text").alias("terms"))
        .select("passage", size(array_distinct("terms")).alias("distinct"), "terms")
        .select("passage", "distinct", explode_outer("terms").alias("term"))
        .join(broadcast(postings.select("term", "rarity").distinct()), "term")
        .groupBy("passage", "distinct", "term", "rarity")
        .count()
        .groupBy("passage", "distinct")
        .agg(
            collect_list(struct("term", weight.alias("own_weight"))).alias("vector"),
            sqrt(F.sum(weight**2) + unknown).alias("own_norm"),
            sqrt(F.sum(weight**2)).alias("known_norm"),
        )
        # Unknown terms add nothing to any product, which bounds the cosine.
        .filter(col("known_norm") >= min_similarity * col("own_norm"))
    )
    product = F.sum(col("own_weight") * col("weight"))
    similarity = F.round(product / col("own_norm") / col("norm"), 6)
    notice = struct(
        (col("license") == ALL_RIGHTS_RESERVED).alias("is_last_resort"),
        F.round(-col("similarity") ** 2 * col("norm"), 4).alias("doubt"),
        "license",
        "similarity",
    )
    return (
        known.select("passage", "own_norm", inline("vector"))
        .join(broadcast(postings), "term")
        .groupBy("passage", "own_norm", "template", "license", "norm")
        .agg(similarity.alias("similarity"))
        .filter(col("similarity") >= min_similarity)
        .groupBy("passage")
        .agg(min_by(notice, struct(-col("similarity"), notice)).alias("notice"))
    )


def _find_nearest_license_files(files: DataFrame) -> DataFrame:
    """For each ``directory``, the deepest ``ancestor`` with a licence file, and what it says."""
    unrecognised = struct(lit(True), lit(0.0), lit(UNRECOGNISED), lit(None))
    verdict = coalesce(
        F.min("notice"), unrecognised.cast(files.schema["notice"].dataType)
    )
    stated = (
        files.filter(col("path").rlike(_LICENSE_FILE_PATTERN))
        .groupBy(col("directory").alias("ancestor"))
        .agg(verdict.alias("inherited"))
    )
    depths = sequence(lit(0), regexp_count("directory", lit("[^/]+")))
    lineage = (
        files.select("directory")
        .distinct()
        .withColumn("depth", explode(depths))
        .withColumn("ancestor", expr("substring_index(directory, '/', depth)"))
    )
    return (
        salted_join(lineage, stated, ["ancestor"], "inner", spread_by=["directory"])
        .groupBy("directory")
        .agg(max_by(struct("ancestor", "inherited"), "depth").alias("nearest"))
        .select("directory", "nearest.*")
    )
