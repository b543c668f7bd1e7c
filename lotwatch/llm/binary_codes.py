"""Binary codes for vectors, and an index that finds all codes within a Hamming radius.

Codes are learned by iterative quantization (Gong and Lazebnik, 2011) and searched by multi-index
hashing (Norouzi, Punjani and Fleet, 2012).
"""

from dataclasses import dataclass

import numpy as np

from lotwatch.llm.arrays import lengths_to_offsets, concat_ranges

SUBSTRING_BITS = 16
_ROTATION_STEPS = 20


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes L2-normalized vectors as one sign bit per hyperplane through ``centre``."""

    centre: np.ndarray
    planes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_bits: int) -> "BinaryCoder":
        """Learn a rotation of the principal components that minimizes quantization error.

        Multiple rotations are used when ``n_bits`` exceeds the number of dimensions.
        """
        unit_vectors = _l2_normalize(sample)
        centre = unit_vectors.mean(axis=0)
        centred = unit_vectors - centre
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -n_bits:]
        projected = centred @ components
        n_components = components.shape[1]
        rng, planes = np.random.default_rng(0), []
        for _ in range(0, n_bits, n_components):
            rotation = np.linalg.qr(rng.normal(size=(n_components, n_components))).Q
            for _ in range(_ROTATION_STEPS):
                u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
                rotation = u @ vt
            planes.append(components @ rotation)
        return cls(centre, np.hstack(planes)[:, :n_bits])

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of bits packed into 64-bit words."""
        sign_bits = (_l2_normalize(vectors) - self.centre) @ self.planes > 0
        return np.packbits(sign_bits, axis=1).view(np.uint64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def hamming_distance(codes: np.ndarray, other_codes: np.ndarray) -> np.ndarray:
    bit_counts = np.bitwise_count(codes ^ other_codes)
    return sum(
        bit_counts[..., word].astype(np.int32) for word in range(bit_counts.shape[-1])
    )


class MultiIndex:
    """Hamming search index with one hash table per 16-bit substring of the codes.

    By the pigeonhole principle, a code within radius ``r`` is within ``(r - j) // m`` in at least
    one substring ``j`` of ``m``; otherwise the substring distances would sum to more than ``r``.
    Probing each table to that radius therefore finds every match.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        substrings = codes.view(np.uint16).T
        self.rows = [np.argsort(values, kind="stable") for values in substrings]
        self.sizes = [
            np.bincount(values, minlength=2**SUBSTRING_BITS) for values in substrings
        ]
        self.filled = [sizes > 0 for sizes in self.sizes]
        self.starts = [lengths_to_offsets(sizes) for sizes in self.sizes]
        hamming_weights = np.bitwise_count(np.arange(2**SUBSTRING_BITS))
        self.flips = np.argsort(hamming_weights, kind="stable")
        self.flips_within = np.cumsum(np.bincount(hamming_weights))

    def within(self, query_code: np.ndarray, radius: int) -> np.ndarray:
        """Return the sorted row indices within Hamming distance ``radius`` of ``query_code``."""
        is_candidate = np.zeros(len(self.codes), bool)
        for table_idx, substring in enumerate(query_code.view(np.uint16)[: radius + 1]):
            probe_radius = min((radius - table_idx) // len(self.rows), SUBSTRING_BITS)
            probes = self.flips[: self.flips_within[probe_radius]] ^ substring
            probes = probes.compress(self.filled[table_idx][probes])
            entries = concat_ranges(
                self.starts[table_idx][probes], self.sizes[table_idx][probes]
            )
            is_candidate[self.rows[table_idx][entries]] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[
            hamming_distance(self.codes.take(candidates, axis=0), query_code) <= radius
        ]
