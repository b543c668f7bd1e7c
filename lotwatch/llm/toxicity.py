"""Toxicity scoring using fuzzy lexicon matching, with each hit weighted by its context."""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from lotwatch.llm.arrays import CharNormalizer, list_array, row_slices
from lotwatch.llm.lexicon import STEM_SUFFIX, LexiconAutomaton

# Digits and symbols commonly substituted for letters.
_LEETSPEAK_MAP = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}
# Symbols that mask a letter when they appear inside a word.
_MASK_CHARS = "*$"

# Number of context characters on each side of a hit.
CONTEXT_CHARS = 120
# Weight multipliers for hits that are quoted, in reported speech, or directed at the reader.
CONTEXT_FACTORS = {"quoted": 0.1, "reported": 0.25, "aimed": 1.5, "plain": 1.0}

_OPEN_QUOTE_PATTERN = re.compile(r'(?:(?<![^\s(\[:])"(?!\s)|[“„«])[^"“”„«»\n]*\Z')
_CLOSING_QUOTE_PATTERN = re.compile(r'[^"“”„«»\n]*["”“»]')
_QUOTED_LINE_PATTERN = re.compile(r"\n *>[^\n]*\Z")
_REPORTED_SPEECH_PATTERN = re.compile(
    r"\b(?:said|says|wrote|called (?:me|him|her|us|them|an?)|the (?:words?|terms?|slurs?)"
    r"|(?:words|insults|slurs) (?:like|such as)|sagte|nannte|das wort|le mot|traité de|dijo"
    r"|la palabra)\b(?:[^\w.!?\n]+\w+){0,4}[^\w.!?\n]+\Z",
    re.IGNORECASE,
)
_DIRECT_ADDRESS_PATTERN = re.compile(
    r"\b(?:you|your|du bist|ihr seid|tu es|vous êtes|tú eres)\b(?:[^\w.!?\n]+\w+){0,4}"
    r"[^\w.!?\n]+\Z",
    re.IGNORECASE,
)

_HIT_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "spelling": pa.string(),
        "term": pa.string(),
        "edits": pa.int32(),
        "context": pa.string(),
    }
)
_ASSESSMENT_SCHEMA = (
    "score double, evidence double, n_chars bigint, hits array<struct<start: bigint, end: bigint, "
    "spelling: string, term: string, edits: int, context: string>>"
)


class Evidence(NamedTuple):
    """Log-likelihood ratios for exact and misspelled matches of a term."""

    exact: float = 6.0
    misspelled: float = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity model based on a lexicon of words, phrases and stems (marked by a trailing hyphen).

    Runs of a repeated letter are collapsed to two, and word separators to a single space.
    ``ordinary`` words are never treated as misspellings. ``coefficients`` map the columns of
    ``features`` to log odds; by default, one exact hit in a plain context makes a text toxic.
    """

    terms: Mapping[str, Evidence] = field(default_factory=dict)
    ordinary: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = (-5.0, 2.8, 0.0)

    def assess(self, text: Column | str) -> Column:
        """Return a struct with the full text's ``score`` (0 to 1), ``evidence`` and ``hits``.

        Each hit has ``start`` and ``end`` code point offsets, its ``spelling``, the matched
        ``term``, the edit distance as ``edits``, and its ``context``. A null or empty text has no
        hits and a low score. Scores depend only on the text, not on any other column.
        """

        @arrow_udf(_ASSESSMENT_SCHEMA)
        def assess_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = _ToxicityScorer(self)
            for texts in batches:
                yield pa.concat_arrays(
                    [scorer.assess(texts[rows]) for rows in row_slices(texts)]
                )

        return assess_toxicity(text)


def features(evidence: np.ndarray, n_chars: np.ndarray) -> np.ndarray:
    """Build the feature matrix: intercept, log-scaled evidence and log-scaled text length.

    Length is included because long texts have more hits by chance.
    """
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(n_chars / 4000)]
    )


def build_word_normalizer() -> CharNormalizer:
    """Build a normalizer that lowercases, decodes leetspeak and maps word separators to spaces."""
    return CharNormalizer(_normalize_char, inner=_MASK_CHARS)


def _normalize_char(character: str) -> str:
    return _LEETSPEAK_MAP.get(character) or (
        character.lower()[0] if character.isalnum() else " "
    )


def _normalize_term(term: str) -> str:
    stem = term.removesuffix(STEM_SUFFIX)
    words = "".join(c if c in _MASK_CHARS else _normalize_char(c) for c in stem).split()
    return " ".join(words) + term[len(stem) :]


def classify_context(text: str, start: int, end: int) -> str:
    """Classify the context of ``text[start:end]`` as one of the keys of ``CONTEXT_FACTORS``."""
    prefix = (
        text[start - CONTEXT_CHARS : start]
        if start > CONTEXT_CHARS
        else f"\n{text[:start]}"
    )
    closing_quote = _CLOSING_QUOTE_PATTERN.match(text, end, end + CONTEXT_CHARS)
    if (
        closing_quote and _OPEN_QUOTE_PATTERN.search(prefix)
    ) or _QUOTED_LINE_PATTERN.search(prefix):
        return "quoted"
    if _REPORTED_SPEECH_PATTERN.search(prefix):
        return "reported"
    return "aimed" if _DIRECT_ADDRESS_PATTERN.search(prefix) else "plain"


class _ToxicityScorer:
    """Per-task scorer for a model. Its automata are built lazily as text is scanned."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.terms = sorted(
            model.terms, key=lambda term: (-model.terms[term].exact, term)
        )
        normalized = [_normalize_term(term) for term in self.terms]
        term_ids_by_word_count = defaultdict(list)
        for term_id, term in enumerate(normalized):
            term_ids_by_word_count[len(term.removesuffix(STEM_SUFFIX).split())].append(
                term_id
            )
        self.automata = [
            (
                LexiconAutomaton([normalized[i] for i in term_ids], n_words),
                np.array(term_ids),
            )
            for n_words, term_ids in term_ids_by_word_count.items()
            if n_words
        ]
        self.tripled = [
            ord(letter) for letter in re.findall(r"(.)\1\1", " ".join(normalized))
        ]
        self.folding = build_word_normalizer()

    def _matches(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[int, int, str, str, int]]:
        """Yield the start, end, spelling, lexicon term and edit distance of each match."""
        repeats = np.flatnonzero(code_points[1:] == code_points[:-1]) + 1
        is_elongated = (np.diff(repeats, prepend=-1) == 1) & ~np.isin(
            code_points[repeats], self.tripled
        )
        skipped = repeats[is_elongated | (code_points[repeats] == ord(" "))]
        collapsed = np.delete(code_points, skipped)
        skip_offsets = skipped - np.arange(len(skipped))
        for automaton, term_ids in self.automata:
            matches = automaton.find(collapsed)
            source_bounds = [
                pos + np.searchsorted(skip_offsets, pos, "right") for pos in matches[:2]
            ]
            columns = [
                *source_bounds,
                matches.start,
                matches.end,
                term_ids[matches.term],
                matches.edits,
            ]
            for *span, start, end, term_id, edits in np.column_stack(columns).tolist():
                spelling = collapsed[start:end].tobytes().decode("utf-16-le")
                yield *span, spelling, self.terms[term_id], edits

    def assess(self, texts: pa.Array) -> pa.StructArray:
        code_points, offsets = self.folding.code_points(texts)
        matches = sorted(self._matches(code_points))
        rows = np.searchsorted(offsets, [start for start, *_ in matches], "right") - 1
        raw_texts = texts.to_numpy(zero_copy_only=False)

        evidence = np.zeros(len(texts))
        hits = []
        hit_rows = []
        for row, (start, end, spelling, term, edits) in zip(
            rows.tolist(), matches, strict=True
        ):
            weight = self.model.terms[term][edits > 0] / max(edits, 1)
            is_within_row = end < offsets[row + 1]
            if (
                is_within_row
                and weight > 0
                and not (edits and spelling in self.model.ordinary)
            ):
                span = (start - offsets[row], end - offsets[row])
                context = classify_context(raw_texts[row], *span)
                evidence[row] += weight * CONTEXT_FACTORS[context]
                hits.append((*span, spelling, term, edits, context))
                hit_rows.append(row)

        n_chars = np.diff(offsets) - 1
        log_odds = (features(evidence, n_chars) * self.model.coefficients).sum(axis=1)
        hits_by_row = list_array(
            np.searchsorted(hit_rows, range(len(offsets))), pa.array(hits, _HIT_TYPE)
        )
        columns = [0.5 + 0.5 * np.tanh(log_odds / 2), evidence, n_chars, hits_by_row]
        return pa.StructArray.from_arrays(
            columns, ["score", "evidence", "n_chars", "hits"]
        )
