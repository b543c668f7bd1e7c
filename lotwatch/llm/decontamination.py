"""Detect benchmark items in documents, including variants with different numbers, names and units.

Token windows from both canonical views are joined by hash. A bounded-size Bloom filter drops nearly
all corpus windows before the join, so shuffle size scales with matches rather than corpus size.
Boilerplate shared by many items is matched once, to avoid joining a document to each of them.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    bitwise_not,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    countDistinct,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    lit,
    max_by,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lotwatch.llm.arrays import list_array, concat_ranges, split_batches, window_hashes
from lotwatch.llm.tables import text_hash, select_texts
from lotwatch.llm.templates import Canonicaliser, TokenView
from lotwatch.operators.columns import union_by_name
from lotwatch.operators.joins import salted_join
from lotwatch.scratch import materialize, release

# Minimum non-placeholder words per window. Mostly-placeholder windows match any numeric table.
_MIN_PLAIN_WORDS = 3
# Shorter items are skipped because they also occur in uncontaminated text.
MIN_ITEM_WORDS = 5
_FILTER_BITS_PER_WINDOW = 256
# Cap the Bloom filter at 16 MB. Saturation only sends more false positives to the join.
_MAX_FILTER_BITS = 2**27

_WINDOW_SCHEMA = (
    "doc_id bigint, version bigint, view string, n_tokens bigint, place bigint, window bigint, "
    "slots array<bigint>"
)
_DOC_KEYS = ["doc_id", "version"]
_ITEM_COLUMNS = ["item_id", "item_version", "view", "item_tokens"]
_WINDOW_JOIN_KEYS = ["view", "window"]


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_share: float = 0.7,
    stock_from: int = 32,
) -> DataFrame:
    """Find the benchmark items ``(item_id, text)`` that each document fully or partly contains.

    Matching windows of ``window`` tokens must cover at least ``min_tokens`` tokens of an item, or a
    ``min_share`` fraction of it. Template matches also require consistent slot bindings: wherever
    the item repeats a value, the document must too. Items shorter than a window must match in full.

    Returns ``doc_id``, ``item_id``, ``matched_tokens``, their ``share`` of the item, and
    ``verbatim`` (false for template-only matches). Items that are identical in a view are reported
    under their smallest id. Windows shared by at least ``stock_from`` items, such as instructions,
    are treated as boilerplate. Boilerplate-only matches are flagged ``stock_only`` and reported
    under the shortest item with that boilerplate, so ``stock_from`` never causes a contaminated
    document to be missed.

    Null or empty texts and rows with a null id never match. Long texts are not truncated, rows
    with duplicate ids are each searched, and extra columns are ignored. The result is empty if
    either input is empty.
    """
    if window < MIN_ITEM_WORDS:
        raise ValueError(f"window must be at least {MIN_ITEM_WORDS}")
    items = select_texts(benchmark.select(col("item_id").alias("doc_id"), "text"))
    # Deduplicate to avoid join fan-out from questions generated by the same template.
    item_windows = materialize(_deduplicate_items(_build_item_windows(items, window)))
    item_counts = item_windows.groupBy(*_WINDOW_JOIN_KEYS).agg(
        countDistinct("item_id", "item_version").alias("n")
    )
    boilerplate_keys = materialize(item_counts.filter(col("n") >= stock_from).drop("n"))
    texts = select_texts(docs).withColumn("version", text_hash())
    doc_windows = materialize(_prefilter_doc_windows(texts, item_windows))
    matched_windows = _join_matching_windows(
        doc_windows, item_windows, boilerplate_keys
    )

    match_keys = [*_DOC_KEYS, *_ITEM_COLUMNS, "stock_only"]
    covered_positions = sequence(
        "item_place", col("item_place") + F.size("item_slots") - 1
    )
    bindings = F.filter(
        arrays_zip("item_slots", "slots"), lambda pair: pair["item_slots"] != 0
    )
    is_consistent = F.size("bindings") == F.size(array_distinct("bindings.item_slots"))
    matched_tokens = F.size("covered").cast("bigint")
    coverage = F.size("covered") / col("item_tokens")
    matches = materialize(
        matched_windows.groupBy(
            *match_keys, (col("place") - col("item_place")).alias("alignment")
        )
        .agg(
            _union_arrays(covered_positions).alias("covered"),
            _union_arrays(bindings).alias("bindings"),
        )
        .filter(is_consistent)
        .groupBy(*match_keys)
        .agg(_union_arrays(sort_array("covered")).alias("covered"))
        .filter((matched_tokens >= min_tokens) | (coverage >= min_share))
        .groupBy("doc_id", "item_id")
        .agg(
            F.max(matched_tokens).alias("matched_tokens"),
            F.max(coverage).alias("share"),
            bool_or(col("view") == "literal").alias("verbatim"),
            bool_and("stock_only").alias("stock_only"),
        )
    )
    release(item_windows, boilerplate_keys, doc_windows)
    return matches


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Report ``contaminated``, ``n_items`` and the best match for each row with a non-null id."""
    detail_columns = ["item_id", "matched_tokens", "share", "verbatim"]
    rank = struct("verbatim", "matched_tokens", bitwise_not("item_id"))
    match_summary = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"), max_by(struct(*detail_columns), rank).alias("best")
    )
    joined = select_texts(docs).join(match_summary, "doc_id", "left")
    return joined.select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.*",
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop rows of ``docs`` with a benchmark match or a null id, preserving all columns."""
    clean_docs = docs.join(matches, docs["doc_id"] == matches["doc_id"], "left_anti")
    return clean_docs.filter(isnotnull("doc_id"))


def _union_arrays(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _build_item_windows(items: DataFrame, window: int) -> DataFrame:
    def extract_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonicaliser = Canonicaliser()
        for batch in split_batches(batches):
            for name, view in canonicaliser.views(batch["text"]):
                lengths = np.diff(view.offsets)
                for width in range(MIN_ITEM_WORDS, window + 1):
                    counts = (lengths - width + 1) * (
                        np.minimum(lengths, window) == width
                    )
                    hashes = window_hashes(view.tokens, width)
                    starts = concat_ranges(view.offsets[:-1], counts)
                    yield _build_window_batch(batch, name, view, width, hashes, starts)

    windows = (
        items.distinct()
        .withColumn("version", text_hash())
        .mapInArrow(extract_windows, _WINDOW_SCHEMA)
    )
    return windows.toDF(*_ITEM_COLUMNS, "item_place", "window", "item_slots")


def _deduplicate_items(windows: DataFrame) -> DataFrame:
    """Deduplicate items by windows and slot pattern, keeping the shortest, then the smallest id."""
    sorted_windows = sort_array(
        collect_list(struct("item_place", "window", "item_slots"))
    )
    first_position = col("windows")[0]["item_place"]
    layout = transform(
        "windows", lambda w: struct(w["window"], w["item_place"] - first_position)
    )
    slot_pattern = transform("slots", lambda slot: array_position("values", slot))
    fingerprint = xxhash64(layout, when(F.size("values") > 1, slot_pattern))
    dedup_spec = Window.partitionBy("view", "form").orderBy(
        "item_tokens", "item_id", "item_version"
    )
    return (
        windows.groupBy(*_ITEM_COLUMNS)
        .agg(sorted_windows.alias("windows"))
        .withColumn("slots", flatten("windows.item_slots"))
        .withColumn("values", array_distinct("slots"))
        .withColumn("form", fingerprint)
        .withColumn("rank", row_number().over(dedup_spec))
        .filter(col("rank") == 1)
        .select(*_ITEM_COLUMNS, inline("windows"))
    )


def _join_matching_windows(
    seen: DataFrame, item_windows: DataFrame, boilerplate_keys: DataFrame
) -> DataFrame:
    """Join the document windows in ``seen`` to item windows on view and hash.

    An item's boilerplate windows are joined to documents that match one of its other windows.
    They are also matched against all documents, once per group of items with the same boilerplate.
    """

    def join_all_docs(windows: DataFrame, stock_only: bool) -> DataFrame:
        joined = salted_join(
            seen, windows, _WINDOW_JOIN_KEYS, "inner", spread_by=["doc_id", "place"]
        )
        return joined.withColumn("stock_only", lit(stock_only))

    if boilerplate_keys.isEmpty():
        return join_all_docs(item_windows, stock_only=False)
    boilerplate_windows, rare_windows = (
        salted_join(
            item_windows,
            boilerplate_keys,
            _WINDOW_JOIN_KEYS,
            how,
            spread_by=["item_id"],
        )
        for how in ("left_semi", "left_anti")
    )
    rare_matches = join_all_docs(rare_windows, stock_only=False)
    candidate_pairs = rare_matches.select(
        *_DOC_KEYS, *_ITEM_COLUMNS, "stock_only"
    ).distinct()
    candidate_windows = salted_join(
        candidate_pairs,
        boilerplate_windows,
        _ITEM_COLUMNS,
        "inner",
        spread_by=["doc_id"],
    )
    boilerplate_matches = candidate_windows.join(seen, [*_DOC_KEYS, *_WINDOW_JOIN_KEYS])
    return union_by_name(
        [
            rare_matches,
            boilerplate_matches,
            join_all_docs(_deduplicate_items(boilerplate_windows), stock_only=True),
        ]
    )


def _prefilter_doc_windows(texts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the document windows that pass a Bloom filter built from ``item_windows``."""
    counts_by_width = dict(item_windows.groupBy(F.size("item_slots")).count().collect())
    target_bits = _FILTER_BITS_PER_WINDOW * max(sum(counts_by_width.values()), 1)
    size = min(1 << target_bits.bit_length(), _MAX_FILTER_BITS)
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, size)
    )

    def extract_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonicaliser = Canonicaliser()
        for batch in split_batches(batches):
            for name, view in canonicaliser.views(batch["text"]):
                for width in counts_by_width:
                    hashes = window_hashes(view.tokens, width)
                    starts = np.flatnonzero(_is_bit_set(bloom_filter.value, hashes))
                    starts = starts[
                        _is_bit_set(bloom_filter.value, hashes[starts] >> np.uint64(32))
                    ]
                    yield _build_window_batch(batch, name, view, width, hashes, starts)

    return texts.mapInArrow(extract_windows, _WINDOW_SCHEMA).drop("n_tokens")


def _build_bloom_filter(item_windows: DataFrame, size: int) -> np.ndarray:
    """Build a Bloom filter of ``size`` bits, setting one bit for each half of a window hash."""
    hash_halves = explode(array("window", shiftrightunsigned("window", 32))).alias(
        "half"
    )
    bit_words = (
        item_windows.select(hash_halves)
        .groupBy(shiftright(col("half").bitwiseAND(size - 1), 6))
        .agg(expr("bit_or(shiftleft(1L, int(half & 63)))"))
        .toArrow()
    )
    bits = np.zeros(size // 64, "<i8")
    bits[bit_words[0].to_numpy()] = bit_words[1].to_numpy()
    return bits.view(np.uint8)


def _is_bit_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit_indices = hashes.view(np.int64) & (8 * len(bits) - 1)
    return (bits[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1).view(bool)


def _build_window_batch(
    batch: pa.RecordBatch,
    name: str,
    view: TokenView,
    width: int,
    hashes: np.ndarray,
    starts: np.ndarray,
) -> pa.RecordBatch:
    """Build a batch of the windows at ``starts`` that fit within one text and have enough words."""
    rows = np.searchsorted(view.offsets, starts, "right") - 1
    slots = view.slots.take(starts[:, None] + np.arange(width), mode="clip").view(
        np.int64
    )
    is_valid = (starts + width <= view.offsets[rows + 1]) & (
        (slots == 0).sum(1) >= _MIN_PLAIN_WORDS
    )
    rows, starts = rows[is_valid], starts[is_valid]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "version": batch["version"].take(rows),
            "view": pa.repeat(name, len(rows)),
            "n_tokens": np.diff(view.offsets)[rows],
            "place": starts - view.offsets[rows],
            "window": hashes[starts].view(np.int64),
            "slots": list_array(
                np.arange(len(rows) + 1) * width, slots[is_valid].ravel()
            ),
        }
    )
