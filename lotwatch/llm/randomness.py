"""Telling generated keys from long words and identifiers, with built-in functions only.

A token's encoding is inferred from its characters. A battery then measures how far it is from a
uniform, independent draw from that alphabet. A key stays near whatever its length, while for text
the distance grows with every character. So a token's p-value is the chance that text of its length
looks as random, and a short token can never be strong evidence.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    cbrt,
    col,
    countDistinct,
    desc,
    exp,
    floor,
    greatest,
    instr,
    isnotnull,
    length,
    lit,
    log10,
    log2,
    regexp_count,
    replace,
    split,
    sqrt,
    transform,
    when,
    zip_with,
)

# A token is in the first encoding whose alphabet has all of its characters.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}
# Keys are too short to fill a cell for each symbol, so symbols are also pooled: into the letters
# that are frequent in text and those that are rare, in either case, and all others.
_CHAR_CLASS_PATTERNS = (
    "[acdehilnorstu]",
    "[bfgjkmpqvwxyz]",
    "[ACDEHILNORSTU]",
    "[BFGJKMPQVWXYZ]",
    "[^A-Za-z]",
)
# The least that a character of text is taken to add to the battery's statistic.
_TEXT_EFFECT = 1.0
# Random tokens exceed this statistic less than once in 10,000 times.
_NOT_RANDOM = 36.0
# P-values are counted in steps of a tenth of a power of ten, down to 10^-20.
_LEVELS_PER_DECADE = 10
_MAX_LEVEL = 200


def with_randomness_tests(tokens: DataFrame) -> DataFrame:
    """Add the ``encoding`` of each ``token``, the battery's statistics, and their ``p_value``.

    ``pooled`` is a chi-squared statistic; ``uniformity``, ``runs`` and ``serial`` are standard
    scores. All are null for a null token, a plain number, or one in no known encoding.
    """
    token = col("token")
    alphabet = col("alphabet")
    encoding = when(token.rlike(r"\A[0-9]*\z"), None)
    symbols = when(lit(False), None)
    for name, members in ENCODINGS.items():
        encoding = encoding.when(token.rlike(rf"\A[{members}]{{2,}}\z"), name)
        symbols = symbols.when(col("encoding") == name, members)

    n = length(token).cast("double")
    size = length(alphabet)
    centred = transform(split(token, ""), lambda c: instr(alphabet, c) - (size + 1) / 2)
    products = zip_with(
        F.slice("centred", 1, F.size("centred") - 1),
        F.slice("centred", 2, F.size("centred") - 1),
        lambda value, following: value * following,
    )
    counts = transform(split(alphabet, ""), lambda c: n - length(replace(token, c)))
    by_symbol = greatest(
        _total(transform(counts, lambda c: c * c)) * size / n - n, n * 0
    )
    # Wilson and Hilferty's cube root makes a chi-squared statistic nearly normal.
    variance = 2 / (9 * (size - 1))
    changes_of_side = F.size(F.filter("products", lambda product: product < 0))
    expected = [
        n * regexp_count(alphabet, lit(pool)) / size for pool in _CHAR_CLASS_PATTERNS
    ]
    misfits = [
        when(mean > 0, (regexp_count(token, lit(pool)) - mean) ** 2 / mean).otherwise(
            mean
        )
        for pool, mean in zip(_CHAR_CLASS_PATTERNS, expected, strict=True)
    ]
    tested = (
        tokens.withColumn("encoding", encoding)
        .withColumn("alphabet", symbols)
        .withColumn("centred", when(alphabet.isNotNull(), centred))
        .withColumn("products", products)
        .withColumns(
            {
                "pooled": sum(misfits),
                "pools": sum((mean > 0).cast("int") for mean in expected),
                "uniformity": (cbrt(by_symbol / (size - 1)) - 1 + variance)
                / sqrt(variance),
                "runs": when(size > 0, (2 * changes_of_side - (n - 1)) / sqrt(n - 1)),
                "serial": _total(col("products"))
                / ((size * size - 1) / 12 * sqrt(n - 1)),
            }
        )
    )
    scores = ["uniformity", "runs", "serial"]
    statistic = col("pooled") + sum(col(name) ** 2 for name in scores)
    freedom = col("pools") - 1 + len(scores)
    # The root of a non-central chi-squared statistic is nearly normal, with variance 1.
    shortfall = sqrt(_TEXT_EFFECT * n + freedom - 1) - sqrt(statistic)
    is_text = (statistic > _NOT_RANDOM) | (shortfall <= 0)
    p_value = when(is_text, 1.0).otherwise(_normal_tail(shortfall))
    return tested.select(
        *tokens.columns, "encoding", "pooled", *scores, p_value.alias("p_value")
    )


def apply_benjamini_hochberg(
    tested: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """The rows ``(token_hash, length, p_value)`` that the Benjamini-Hochberg procedure accepts.

    It runs separately in bands of similar length, since most short candidates are words and most
    long ones are not. A token counts once however often it is copied. P-values are rounded up to
    fixed levels, so the procedure needs a small histogram and no sort of the corpus.
    """
    decades = -log10(greatest("p_value", lit(10 ** (-_MAX_LEVEL / _LEVELS_PER_DECADE))))
    graded = tested.filter(isnotnull("p_value")).withColumns(
        {
            "band": floor(2 * log2("length")),
            "level": floor(decades * _LEVELS_PER_DECADE),
        }
    )
    band = Window.partitionBy("band")
    rank_share = F.sum("tokens").over(band.orderBy(desc("level"))) / F.sum(
        "tokens"
    ).over(band)
    cutoffs = (
        graded.groupBy("band", "level")
        .agg(countDistinct("token_hash").alias("tokens"))
        .withColumn("allowed", false_discovery_rate * rank_share)
        .filter(10 ** (-col("level") / _LEVELS_PER_DECADE) <= col("allowed"))
        .groupBy("band")
        .agg(F.min("level").alias("cutoff"))
    )
    accepted = graded.join(broadcast(cutoffs), "band").filter(
        col("level") >= col("cutoff")
    )
    return accepted.select(*tested.columns)


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _normal_tail(score: Column) -> Column:
    """The upper tail at a positive score, to 0.3% (Börjesson and Sundberg, 1979)."""
    density = exp(-(score**2) / 2) / math.sqrt(2 * math.pi)
    return density / (0.661 * score + 0.339 * sqrt(score**2 + 5.51))
