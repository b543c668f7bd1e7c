"""Train a toxicity lexicon from labelled documents in any language."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    countDistinct,
    desc,
    flatten,
    inline,
    min_by,
    size,
)

from lotwatch.llm.arrays import (
    list_array,
    lengths_to_offsets,
    row_slices,
    split_batches,
)
from lotwatch.llm.lexicon import STEM_SUFFIX
from lotwatch.llm.lsh_forest import build_shingle_sets
from lotwatch.llm.tables import sample_labelled_examples
from lotwatch.llm.toxicity import (
    Evidence,
    ToxicityModel,
    features,
    build_word_normalizer,
)
from lotwatch.scratch import materialize, release

_TERM_COUNT_SCHEMA = "term string, toxic array<bigint>, clean bigint"
_STEM_LENGTHS = range(4, 9)
# Candidate term thresholds: the number of toxic matches, and their share of all matching examples.
_MIN_SUPPORT = 3
_MIN_PRECISION = 0.5
_CANDIDATES_PER_TERM = 10
# Multiplier applied to an example's weight each time a selected term covers it.
_COVERED_EXAMPLE_WEIGHT = 0.4
# Penalty per clean example that a term matches. Low, since one weak hit does not make a text toxic.
_CLEAN_EXAMPLE_PENALTY = 0.3
# A term found in this share of the toxic examples is selected even if they are already covered.
_COMMON_SHARE = 0.05
# The assumed share of abusive words that are misspelled.
_MISSPELLED_SHARE = 0.2
_ORDINARY_WORDS_PER_TERM = 100
# Strength of the L2 regularization towards the default coefficients during calibration.
_PRIOR_PRECISION = 0.1


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    max_examples: int = 40_000,
    max_terms: int = 500,
) -> ToxicityModel:
    """Fit a toxicity model on ``max_examples`` rows sampled from ``labels`` ``(doc_id, label)``.

    Selects up to ``max_terms`` words and stems that cover the toxic examples, then adds
    ``known_terms``. Clean examples are used to identify fuzzy matches that are ordinary words.
    Null labels are ignored and ids are deduplicated. If either class has no examples (e.g. the
    input is empty), only the known terms are used.
    """
    # Drop near-duplicates, which would make every word of a repeated toxic text look toxic.
    examples = materialize(
        sample_labelled_examples(docs, labels, max_examples)
        .withColumn("likeness", arrow_udf(_compute_minhash, "bigint")("text"))
        .groupBy("likeness", "label")
        .agg(F.min("doc_id").alias("doc_id"), min_by("text", "doc_id").alias("text"))
    )
    class_counts = dict(examples.groupBy("label").count().collect())
    model = ToxicityModel(dict.fromkeys(known_terms, Evidence()))
    if len(class_counts) == 2:
        candidates = _find_candidate_terms(examples, _CANDIDATES_PER_TERM * max_terms)
        learned_terms = {
            term: Evidence(
                _log_rate(n_toxic, class_counts[True])
                - _log_rate(n_clean, class_counts[False])
            )
            for term, n_toxic, n_clean in _greedy_set_cover(candidates, max_terms)
        }
        model = ToxicityModel({**model.terms, **learned_terms})
        model = _fit_misspelling_weights(
            model, examples.filter(~col("label")), class_counts[False]
        )
        model = _calibrate(model, examples)
    release(examples)
    return model


def _compute_minhash(texts: pa.Array) -> pa.Array:
    """Compute one MinHash value per text. Near-duplicates usually get the same value."""
    shingle_sets = (
        build_shingle_sets(texts[rows], width=3) for rows in row_slices(texts)
    )
    min_hashes = [
        np.pad(hashes, (0, 1))[offsets[:-1]] * (np.diff(offsets) > 0)
        for hashes, offsets in shingle_sets
    ]
    return pa.array(np.concatenate(min_hashes).view(np.int64))


def _log_rate(count: int, total: int) -> float:
    return math.log((count + 0.5) / (total + 1))


def _find_candidate_terms(examples: DataFrame, max_candidates: int) -> pa.Table:
    """Return the top terms with their ``toxic`` example ids and ``clean`` example count."""
    support = col("support")
    clean_count = col("clean")
    sort_order = [desc(support - clean_count), "term"]
    candidates = (
        examples.mapInArrow(_count_terms, _TERM_COUNT_SCHEMA)
        .groupBy("term")
        .agg(F.sum(size("toxic")).alias("support"), F.sum("clean").alias("clean"))
        .filter(
            (support >= _MIN_SUPPORT)
            & (support >= _MIN_PRECISION * (support + clean_count))
        )
        .orderBy(*sort_order)
        .limit(max_candidates)
    )
    # Rescan the toxic examples, since collecting id lists for every term takes far more memory.
    postings = (
        examples.filter("label")
        .mapInArrow(_count_terms, _TERM_COUNT_SCHEMA)
        .drop("clean")
    )
    return (
        postings.join(broadcast(candidates), "term")
        .groupBy(*candidates.columns)
        .agg(flatten(collect_list("toxic")).alias("toxic"))
        .orderBy(*sort_order)
        .toArrow()
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    normalizer = build_word_normalizer()
    for batch in split_batches(batches):
        words = normalizer.words(batch["text"])
        doc_ids, is_toxic = batch["doc_id"].to_numpy(), batch["label"].to_numpy(
            zero_copy_only=False
        )
        codes, rows = _distinct_term_row_pairs(words.codes, words.owners())
        vocabulary = words.vocabulary.cast(pa.string())
        word_lengths = pc.utf8_length(vocabulary).to_numpy()[codes]
        for stem_length in (0, *_STEM_LENGTHS):
            stems = pc.utf8_replace_slice(vocabulary, stem_length, 2**31, STEM_SUFFIX)
            terms = (stems if stem_length else vocabulary).dictionary_encode()
            length_mask = word_lengths >= stem_length
            term_codes, term_rows = _distinct_term_row_pairs(
                terms.indices.to_numpy()[codes[length_mask]], rows[length_mask]
            )
            toxic_counts, clean_counts = (
                np.bincount(
                    term_codes[is_toxic[term_rows] == label],
                    minlength=len(terms.dictionary),
                )
                for label in (True, False)
            )
            toxic_ids = list_array(
                lengths_to_offsets(toxic_counts),
                doc_ids[term_rows[is_toxic[term_rows]]],
            )
            counts = pa.record_batch(
                {"term": terms.dictionary, "toxic": toxic_ids, "clean": clean_counts}
            )
            yield counts.filter(toxic_counts + clean_counts > 0)


def _distinct_term_row_pairs(
    codes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(codes.astype(np.int64) << 32 | rows)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _greedy_set_cover(
    candidates: pa.Table, max_terms: int
) -> Iterator[tuple[str, int, int]]:
    """Select terms by greedy set cover, yielding each with its toxic and clean example counts.

    A word that appears in toxic examples by chance loses its gain once the actual toxic terms are
    selected. Among a word and its stems, the longest is preferred unless a shorter one covers more.
    """
    terms = candidates["term"].to_pylist()
    clean_counts = candidates["clean"].to_numpy()
    postings = candidates["toxic"].combine_chunks()
    support = postings.value_lengths().to_numpy()
    offsets = lengths_to_offsets(support)
    example_indices = np.unique(postings.flatten().to_numpy(), return_inverse=True)[1]
    _, example_indices = _distinct_term_row_pairs(
        np.repeat(np.arange(len(terms)), support), example_indices
    )
    weights = np.ones(example_indices.max(initial=0) + 1)
    preference = 1.01 ** np.array(
        [min(len(t), 12) - 1.5 * t.endswith(STEM_SUFFIX) for t in terms]
    )
    is_common = support - clean_counts >= max(
        2 * _MIN_SUPPORT, _COMMON_SHARE * len(weights)
    )
    min_gains = np.where(
        is_common, _MIN_SUPPORT + (support - clean_counts) / len(weights), 0
    )
    for _ in range(min(max_terms, len(terms))):
        coverage = np.add.reduceat(weights[example_indices], offsets[:-1])
        gains = np.maximum(coverage - _CLEAN_EXAMPLE_PENALTY * clean_counts, min_gains)
        best = int(np.argmax(gains * preference))
        if not preference[best] or gains[best] < _MIN_SUPPORT:
            return
        yield terms[best], int(support[best]), int(clean_counts[best])
        weights[
            example_indices[offsets[best] : offsets[best + 1]]
        ] *= _COVERED_EXAMPLE_WEIGHT
        preference[[_terms_overlap(terms[best], other) for other in terms]] = 0


def _terms_overlap(term: str, other: str) -> bool:
    """Return whether the two terms can match the same word."""
    return term == other or any(
        stem.endswith(STEM_SUFFIX) and longer.startswith(stem[:-1])
        for stem, longer in ((term, other), (other, term))
    )


def _fit_misspelling_weights(
    model: ToxicityModel, clean_examples: DataFrame, n_clean: int
) -> ToxicityModel:
    """Fit each term's misspelling weight from its fuzzy matches in clean text.

    Recurring matches are allowlisted as ordinary words. The rest estimate the false positive rate.
    """
    fuzzy_matches = materialize(
        clean_examples.select("doc_id", inline(model.assess("text")["hits"]))
        .filter(col("edits") > 0)
        .groupBy("term", "spelling")
        .agg(countDistinct("doc_id").alias("examples"))
    )
    recurring = fuzzy_matches.filter(col("examples") > 1).orderBy(
        desc("examples"), "spelling"
    )
    allowlist = recurring.limit(_ORDINARY_WORDS_PER_TERM * len(model.terms)).collect()
    false_positives = dict(fuzzy_matches.groupBy("term").sum("examples").collect())
    release(fuzzy_matches)
    for row in allowlist:
        false_positives[row.term] -= row.examples

    def build_evidence(term: str, exact_weight: float) -> Evidence:
        penalty = _log_rate(false_positives.get(term, 0), n_clean) - _log_rate(
            0, n_clean
        )
        return Evidence(
            exact_weight, max(exact_weight + math.log(_MISSPELLED_SHARE) - penalty, 0.0)
        )

    terms = {
        term: build_evidence(term, evidence.exact)
        for term, evidence in model.terms.items()
    }
    return ToxicityModel(terms, frozenset(row.spelling for row in allowlist))


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit a logistic regression by damped Newton steps, with the model's coefficients as prior."""
    assessed = examples.select("doc_id", "label", model.assess("text").alias("found"))
    table = assessed.select(
        "doc_id", "label", "found.evidence", "found.n_chars"
    ).toArrow()
    _, labels, *raw_features = (
        column.to_numpy() for column in table.sort_by("doc_id").columns
    )
    inputs = features(*raw_features)
    prior = np.array(model.coefficients)
    weights = prior.copy()
    for _ in range(100):
        probabilities = 0.5 + 0.5 * np.tanh(inputs @ weights / 2)
        gradient = inputs.T @ (probabilities - labels) + _PRIOR_PRECISION * (
            weights - prior
        )
        hessian = inputs.T * (probabilities * (1 - probabilities)) @ inputs
        step = np.linalg.solve(
            hessian + _PRIOR_PRECISION * np.eye(len(prior)), gradient
        )
        weights -= step / max(1.0, np.abs(step).max())
    return replace(model, coefficients=tuple(weights.tolist()))
