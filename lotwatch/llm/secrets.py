"""Secret detection and redaction using only built-in Spark functions.

Three regex patterns match common credential formats, and a suite of randomness tests detects keys
in other formats. Matches are processed map-side, so only offsets and hashes are shuffled or stored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lotwatch.llm.randomness import apply_benjamini_hochberg, with_randomness_tests
from lotwatch.llm.tables import text_hash, select_texts
from lotwatch.scratch import materialize

# Pattern for each kind of secret. The order breaks ties between secrets with the same start offset.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"[A-Za-z0-9+/_-]{20,}={0,2}",
}
MIN_ASSIGNED_CHARS = 6

# No encoding mixes "+" or "/" with "-" or "_". A match that does is split on each pair of
# separators, which keeps a key that uses the other pair intact, and also on all four.
_TOKEN_PATTERNS = [
    rf"[A-Za-z0-9{symbols}]{{20,}}={{0,2}}" for symbols in ("+/", "_-", "")
]

_DOC_KEYS = ["doc_id", "version"]


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return one row per secret with ``doc_id``, ``version`` (the text hash), ``kind`` and offsets.

    ``start`` and ``end`` are code point offsets, and ``start_byte`` and ``end_byte`` are UTF-8 byte
    offsets; ends are exclusive. Matches of each kind are leftmost and non-overlapping. An
    assignment spans its name and value, and is dropped if the value is too short. A ``random``
    token is reported if it passes the randomness tests at ``false_discovery_rate`` and no other
    match contains it. A match that mixes encodings, such as a URL path, is tested in segments, and
    overlapping accepted segments are merged.

    Null or empty texts have no secrets, and long texts are not truncated. Duplicate rows count
    once. Rows with a null id and extra columns are ignored. Empty input returns no rows.
    """
    matches = materialize(
        _with_match_offsets(_extract_matches_with_gaps(select_texts(docs)))
    )
    is_candidate = col("kind") == "random"
    accepted = _merge_overlapping_spans(
        apply_benjamini_hochberg(matches.filter(is_candidate), false_discovery_rate)
    )
    doc_window = Window.partitionBy(*_DOC_KEYS).orderBy("start")
    covered_end = F.max(when(~is_candidate, col("end")).otherwise(0)).over(doc_window)
    return (
        matches.filter(~is_candidate)
        .select(*accepted.columns)
        .unionByName(accepted)
        .withColumn("is_redundant", is_candidate & (col("end") <= covered_end))
        .filter(~col("is_redundant"))
        .select(*_DOC_KEYS, "kind", "start", "end", "start_byte", "end_byte")
    )


def group_secrets_by_document(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """Return a sorted ``secrets`` array of ``(start, kind, end)`` per row with a ``doc_id``."""
    rank = array_position(lit(list(PATTERNS)), col("kind")).alias("rank")
    sorted_secrets = sort_array(collect_list(struct("start", rank, "kind", "end")))
    doc_secrets = secrets.groupBy(*_DOC_KEYS).agg(
        transform(sorted_secrets, lambda secret: secret.dropFields("rank")).alias(
            "secrets"
        )
    )
    joined = (
        select_texts(docs)
        .select("doc_id", text_hash())
        .join(doc_secrets, _DOC_KEYS, "left")
    )
    return joined.select("doc_id", coalesce("secrets", array()).alias("secrets"))


def redact_secrets(
    docs: DataFrame, secrets: DataFrame, marker: str = "[SECRET]"
) -> DataFrame:
    """Replace each span of overlapping or adjacent secrets in ``docs`` with ``marker``.

    Rows with a null id are dropped. Null texts stay null, and other columns pass through unchanged.
    """
    doc_window = Window.partitionBy(*_DOC_KEYS).orderBy("start_byte", "end_byte")
    prev_end = F.max("end_byte").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = struct(
        coalesce("resume", lit(0)).alias("start"), col("start_byte").alias("end")
    )
    is_new_span = isnull("resume") | (col("resume") < col("start_byte"))
    redactions = materialize(
        secrets.withColumn("resume", prev_end)
        .groupBy(*_DOC_KEYS)
        .agg(
            sort_array(collect_list(when(is_new_span, gap))).alias("gaps"),
            F.max("end_byte").alias("rest"),
        )
    )

    def redact(encoded: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            return substring(encoded, start + 1, end - start).cast("string")

        parts = transform("gaps", lambda gap: decode_slice(gap["start"], gap["end"]))
        return array_join(
            array_append(parts, decode_slice(col("rest"), F.length(encoded))), marker
        )

    # Bytes can be sliced in constant time, unlike code points. The lambda encodes each text once.
    text = transform(array(col("row.text").cast("binary")), redact)[0]
    row = when(isnull("rest"), col("row")).otherwise(col("row").withField("text", text))
    rows = docs.select("doc_id", text_hash(), struct("*").alias("row")).dropna(
        subset="doc_id"
    )
    return rows.join(redactions, _DOC_KEYS, "left").select(inline(array(row)))


def _extract_matches_with_gaps(texts: DataFrame) -> DataFrame:
    """Extract each match and its segments, with the ``gap`` since the prior match of its kind."""

    def extract_matches(kind: str, pattern: str) -> Column:
        def build_match(gap: Column, match: Column) -> Column:
            gap_sizes = (
                F.length(gap).alias("gap"),
                octet_length(gap).alias("gap_bytes"),
            )
            return struct(lit(kind).alias("kind"), match.alias("match"), *gap_sizes)

        extracted = regexp_extract_all("text", lit(pattern), 0)
        match_structs = zip_with(split("text", pattern), extracted, build_match)
        return when(col("text").rlike(pattern), match_structs).otherwise(array())

    all_matches = concat(
        *(extract_matches(kind, pattern) for kind, pattern in PATTERNS.items())
    )
    value = regexp_extract("match", PATTERNS["assign"], 2)
    # With an inner explode, Spark would evaluate every pattern again to filter out empty arrays.
    matches = (
        texts.select("doc_id", text_hash(), "text")
        .select(*_DOC_KEYS, posexplode_outer(all_matches).alias("number", "found"))
        .select(*_DOC_KEYS, "number", "found.*")
        .filter(isnotnull("match"))
        .select(
            *_DOC_KEYS,
            "number",
            "kind",
            "gap",
            "gap_bytes",
            posexplode_outer(_split_match()),
        )
        .select(
            *_DOC_KEYS,
            "number",
            "kind",
            "gap",
            "gap_bytes",
            col("pos").alias("piece"),
            "col.*",
        )
        .filter(isnotnull("match"))
        .withColumn("token", when(col("kind") == "random", rtrim("match", lit("="))))
    )
    return with_randomness_tests(matches).select(
        *_DOC_KEYS,
        "number",
        "kind",
        "gap",
        "gap_bytes",
        "piece",
        "cut",
        "skipped",
        F.length("match").alias("length"),
        ((col("kind") != "assign") | (F.length(value) >= MIN_ASSIGNED_CHARS)).alias(
            "is_long"
        ),
        xxhash64("token").alias("token_hash"),
        "p_value",
    )


def _split_match() -> Column:
    """Return the full ``match`` plus, if it mixes encodings, its segments for each token pattern.

    ``cut`` is 0 for the full match, and otherwise the 1-based index of the pattern. ``skipped``
    counts the characters since that pattern's previous segment, or since the start of the match.
    """

    def build_segment(split_id: int, gap: Column, match: Column) -> Column:
        skipped = F.length(gap).alias("skipped")
        return struct(lit(split_id).alias("cut"), skipped, match.alias("match"))

    def extract_segments(split_id: int, pattern: str) -> Column:
        tokens = regexp_extract_all(text, lit(pattern), 0)
        return zip_with(
            split(text, pattern),
            tokens,
            lambda gap, match: build_segment(split_id, gap, match),
        )

    text = col("match")
    full_match = array(build_segment(0, lit(""), text))
    is_mixed = (col("kind") == "random") & text.rlike("[+/]") & text.rlike("[_-]")
    splits = (
        extract_segments(i, pattern) for i, pattern in enumerate(_TOKEN_PATTERNS, 1)
    )
    return when(is_mixed, concat(full_match, *splits)).otherwise(full_match)


def _with_match_offsets(matches: DataFrame) -> DataFrame:
    """Compute offsets from running totals of gap and match lengths.

    Matches are ASCII, so their byte and character lengths are equal.
    """
    kind_window = Window.partitionBy(*_DOC_KEYS, "kind").orderBy("number")
    split_window = Window.partitionBy(*_DOC_KEYS, "kind", "number", "cut").orderBy(
        "piece"
    )
    length = col("length")
    full_length = when(col("cut") == 0, length)
    match_length = F.max(full_length).over(
        Window.partitionBy(*_DOC_KEYS, "kind", "number")
    )
    remaining = match_length - F.sum(col("skipped") + length).over(split_window)
    end, end_byte = (
        F.sum(col(gap) + full_length).over(kind_window) - remaining
        for gap in ("gap", "gap_bytes")
    )
    return (
        matches.distinct()
        .withColumns({"end": end, "end_byte": end_byte})
        .withColumns(
            {"start": col("end") - length, "start_byte": col("end_byte") - length}
        )
        .filter("is_long")
        .drop("number", "gap", "gap_bytes", "piece", "cut", "skipped", "is_long")
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each group of overlapping spans into a single span."""
    doc_window = Window.partitionBy(*_DOC_KEYS).orderBy("start", "end")
    prev_end = F.max("end").over(doc_window.rowsBetween(Window.unboundedPreceding, -1))
    starts = [F.min(name).alias(name) for name in ("start", "start_byte")]
    ends = [F.max(name).alias(name) for name in ("end", "end_byte")]
    return (
        spans.withColumn("is_apart", prev_end <= col("start"))
        .withColumn("stretch", count_if("is_apart").over(doc_window))
        .groupBy(*_DOC_KEYS, "kind", "stretch")
        .agg(*starts, *ends)
        .drop("stretch")
    )
