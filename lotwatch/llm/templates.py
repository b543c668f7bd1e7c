"""Two canonical views of a text for matching variants of a benchmark question.

The literal view ignores only case and punctuation. The template view also replaces each number,
name and unit with a typed placeholder, so that "Ann walks 3 miles" matches "Bo Li walks 4.5 km".
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotwatch.llm.arrays import CharNormalizer, hash_strings, lengths_to_offsets

# Spelled-out numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half
""".split()
# Units of length, mass, volume, time, currency, etc. Each also matches with a plural "s".
_UNITS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch
    inches ft foot feet yd yard mi mile mph kph mg g kg milligram gram kilogram ton tonne oz ounce
    lb pound ml l milliliter liter millilitre litre cup pint quart gallon sec second min minute hr
    hour day week month year cent dollar euro yen rupee usd eur gbp percent degree celsius
    fahrenheit watt volt calorie
""".split()
# Pronouns, which vary with the names they refer to.
_PRONOUNS = (
    "he she they him her them his hers their theirs himself herself themselves".split()
)
# Common sentence-initial words, which are not treated as names even when capitalized.
_SENTENCE_STARTERS = """
    a after an at before each every find for how i if in it on the then there these this what when
    where which who why
""".split()

_WORD, _NUMBER, _NAME, _UNIT, _PRONOUN = range(5)


class TokenView(NamedTuple):
    """Flattened tokens for a batch of texts, where text ``i`` is ``tokens[offsets[i]:offsets[i + 1]]``.

    ``slots`` holds a hash of each placeholder's original value, or 0 for pronouns and plain words.
    """

    offsets: np.ndarray
    tokens: np.ndarray
    slots: np.ndarray


class Canonicaliser:
    def __init__(self) -> None:
        self.folding = CharNormalizer(
            lambda character: character if character.isalnum() else " "
        )

    def views(self, texts: pa.Array) -> Iterator[tuple[str, TokenView]]:
        words = self.folding.words(texts)
        lowercased = pc.utf8_lower(words.vocabulary)
        hashes = hash_strings(lowercased)[words.codes]
        yield "literal", TokenView(words.offsets, hashes, np.zeros_like(hashes))

        token_types = _classify_tokens(words.vocabulary, lowercased)[words.codes]
        # Merge adjacent placeholders of the same type, as in "Bo Li" or "4.5", into a single slot.
        is_boundary = np.ones(len(token_types) + 1, bool)
        is_boundary[1:-1] = (token_types[1:] == _WORD) | (
            token_types[1:] != token_types[:-1]
        )
        is_boundary[words.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        token_types = token_types[bounds[:-1]]
        merged_hashes = np.diff(np.cumulative_sum(hashes, include_initial=True)[bounds])
        tokens = np.where(token_types == _WORD, merged_hashes, token_types)
        slots = merged_hashes * ((token_types != _WORD) & (token_types != _PRONOUN))
        yield "template", TokenView(
            lengths_to_offsets(is_boundary)[words.offsets], tokens, slots
        )


def _classify_tokens(vocabulary: pa.Array, lowercased: pa.Array) -> np.ndarray:
    def is_in(words: list[str]) -> pa.Array:
        return pc.is_in(lowercased, pa.array(words, lowercased.type))

    first_chars = pc.utf8_slice_codeunits(vocabulary, 0, 1)
    rules = {
        _NUMBER: pc.or_(pc.utf8_is_numeric(first_chars), is_in(_NUMBER_WORDS)),
        _UNIT: is_in([*_UNITS, *(f"{unit}s" for unit in _UNITS)]),
        _PRONOUN: is_in(_PRONOUNS),
        _NAME: pc.and_not(pc.utf8_is_upper(first_chars), is_in(_SENTENCE_STARTERS)),
    }
    masks = [rule.to_numpy(zero_copy_only=False) for rule in rules.values()]
    return np.select(masks, list(rules), _WORD).astype(np.uint8)
