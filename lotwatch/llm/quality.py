"""Text quality classifier using logistic regression on hashed word n-grams.

The model is trained with follow-the-regularised-leader (FTRL) updates (McMahan et al., 2013). Each
task fits a bounded-size shard, and the weights are averaged across shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, octet_length, pmod

from lotwatch.llm.arrays import (
    CharNormalizer,
    Words,
    hash_strings,
    row_slices,
    mix_hashes,
    window_hashes,
)
from lotwatch.llm.tables import sample_labelled_examples
from lotwatch.scratch import materialize, release

_BIAS_INDEX = 0


class SparseRows(NamedTuple):
    """CSR matrix: row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters. N-grams up to ``longest_ngram`` are hashed into ``2 ** bits`` features."""

    bits: int = 20
    longest_ngram: int = 2
    epochs: int = 6
    learning_rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.001
    max_examples: int = 40_000
    shard_bytes: int = 2**23


class _FeatureHasher:
    """Hashes n-grams of lowercased words and of word shapes into sparse features.

    A word shape encodes the pattern of case, digits and symbols, and whether the word repeats the
    previous one. Shapes help the model generalize to words and languages unseen in training.
    """

    def __init__(self, settings: QualitySettings):
        self.settings = settings
        self.classes = CharNormalizer(_character_class)

    def rows(self, texts: pa.Array) -> SparseRows:
        """Return the square roots of relative n-gram frequencies, to normalize for text length."""
        bits, words = self.settings.bits, Words.of(texts)
        doc_indices = words.owners()
        is_repeat = np.zeros(len(doc_indices), np.uint64)
        is_repeat[1:] = (words.codes[1:] == words.codes[:-1]) & (
            doc_indices[1:] == doc_indices[:-1]
        )
        word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
        shape_hashes = self._shapes(words.vocabulary)[words.codes] + is_repeat

        keys = [np.arange(len(texts)) << bits | _BIAS_INDEX]
        for width in range(1, self.settings.longest_ngram + 1):
            starts = words.window_starts(width)
            for token_hashes in (word_hashes, shape_hashes):
                buckets = window_hashes(token_hashes, width)[starts] >> np.uint64(
                    64 - bits
                )
                keys.append(
                    doc_indices[starts] << bits
                    | np.maximum(buckets.view(np.int64), _BIAS_INDEX + 1)
                )
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        rows = keys >> bits
        features = keys & (2**bits - 1)
        values = np.sqrt(counts / np.maximum(words.counts(), 1)[rows])
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        values[offsets[:-1]] = 1.0
        return SparseRows(offsets, features, values)

    def _shapes(self, vocabulary: pa.Array) -> np.ndarray:
        classes, offsets = self.classes.code_points(vocabulary)
        transitions = np.flatnonzero(classes[1:] != classes[:-1])
        transitions = transitions[classes[transitions] != ord(" ")]
        hashes = mix_hashes(
            classes[transitions].astype(np.uint64) << np.uint64(16)
            | classes[transitions + 1]
        )
        prefix_sums = np.cumulative_sum(hashes, include_initial=True)
        return np.diff(prefix_sums[np.searchsorted(transitions, offsets)])


def _character_class(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "0" if character.isdigit() else character


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model that stores only the ``features`` with nonzero ``weights``."""

    settings: QualitySettings
    features: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is high quality. Long texts are not truncated.

        Null or empty texts use only the bias term. Identical texts always get the same score.
        """

        @arrow_udf("double")
        def score_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            hasher = _FeatureHasher(self.settings)
            weights = np.zeros(2**self.settings.bits)
            weights[self.features] = self.weights
            for texts in batches:
                matrices = (hasher.rows(texts[chunk]) for chunk in row_slices(texts))
                log_odds = [
                    np.add.reduceat(weights[features] * values, offsets[:-1])
                    for offsets, features, values in matrices
                ]
                yield pa.array(_sigmoid(np.concatenate(log_odds)))

        return score_quality(text)


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings | None = None
) -> QualityModel:
    """Fit a model on up to ``settings.max_examples`` rows of ``labels`` ``(doc_id, label)``.

    The result is independent of row order and partitioning. Null labels are ignored and duplicate
    ids count once. With no training examples, every text scores 0.5.
    """
    settings = settings or QualitySettings()
    examples = materialize(
        sample_labelled_examples(docs, labels, settings.max_examples)
    )
    n_examples, total_bytes = examples.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    n_shards = math.ceil((total_bytes or 1) / settings.shard_bytes)

    def fit_shard(shard: pa.Table) -> pa.Table:
        weights = _fit_ftrl(shard.sort_by("doc_id"), settings) * len(shard) / n_examples
        nonzero_indices = np.flatnonzero(weights)
        return pa.table(
            {"feature": nonzero_indices, "weight": weights[nonzero_indices]}
        )

    # Sum as decimals so the result does not depend on aggregation order.
    weight_sum = F.sum(col("weight").cast("decimal(28, 14)")).cast("double")
    avg_weights = (
        examples.groupBy(pmod(F.hash("doc_id"), lit(n_shards)).alias("shard"))
        .applyInArrow(fit_shard, "feature bigint, weight double")
        .groupBy("feature")
        .agg(weight_sum)
        .toArrow()
    )
    release(examples)
    return QualityModel(
        settings, *(column.to_numpy() for column in avg_weights.columns)
    )


def _fit_ftrl(shard: pa.Table, settings: QualitySettings) -> np.ndarray:
    """Fit with FTRL-Proximal, solving each weight in closed form from two gradient accumulators."""
    hasher = _FeatureHasher(settings)
    texts = shard["text"].combine_chunks()
    examples = [
        (features[start:stop], values[start:stop])
        for offsets, features, values in (
            hasher.rows(texts[chunk]) for chunk in row_slices(texts)
        )
        for start, stop in pairwise(offsets)
    ]
    labels = shard["label"].to_pylist()

    def compute_weights(z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -settings.l1, settings.l1)
        return -soft_thresholded / (
            (settings.smoothing + grad_norm) / settings.learning_rate + settings.l2
        )

    z_values, grad_norms = np.zeros((2, 2**settings.bits))
    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for index in rng.permutation(len(examples)):
            features, values = examples[index]
            z, grad_norm = z_values[features], grad_norms[features]
            weights = compute_weights(z, grad_norm)
            gradient = (_sigmoid(weights @ values) - labels[index]) * values
            grad_norms[features] = new_norm = np.sqrt(grad_norm**2 + gradient**2)
            z_values[features] = (
                z + gradient - (new_norm - grad_norm) / settings.learning_rate * weights
            )
    return compute_weights(z_values, grad_norms)
