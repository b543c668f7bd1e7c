"""Batch tokenization of text columns that encodes each distinct word only once."""

import string
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from lotwatch.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    string_array,
    utf8_bytes,
)

# Lead bytes of the UTF-8 sequences that can encode non-ASCII whitespace.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-Ωα-ωЀ-џ]+$"


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


class ColumnTokenizer:
    """Produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``, untruncated.

    Byte-level BPE never merges across the start of a word, or from a letter to punctuation. Texts
    are split at these boundaries and only the distinct segments are tokenized, which is several
    times faster. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        pre_tokenizer = tokenizer.pre_tokenizer
        reserved_chars = set("".join(token.content for token in added_tokens))
        self.can_cut = (
            isinstance(tokenizer.model, models.BPE)
            and tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and " " not in reserved_chars
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )
        self.is_letter = _build_byte_mask(string.ascii_letters.encode())
        self.is_mark = _build_byte_mask(
            "".join(set(string.punctuation) - reserved_chars).encode()
        )
        self.is_visible = ~_build_byte_mask(
            bytes(range(ord(" ") + 1)) + _UNICODE_SPACE_LEAD_BYTES
        )
        # The vocabulary maps printable bytes to themselves and the rest to code points 256, 257, ...
        is_printable = np.isin(
            range(256), [*map(ord, pre_tokenizers.ByteLevel.alphabet())]
        )
        self.spelling = np.where(
            is_printable, range(256), 255 + (~is_printable).cumsum()
        ).astype("<u2")

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, or an empty array for a null text."""
        data, offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.can_cut and len(data):
            is_boundary[:-2] = (data[:-1] == ord(" ")) & self.is_visible[data[1:]]
            is_boundary[1:-1] |= self.is_letter[data[:-1]] & self.is_mark[data[1:]]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)

        segments = string_array(bounds, data).dictionary_encode()
        ids, starts, lengths = self._encode_pieces(segments.dictionary)
        codes = segments.indices.to_numpy()
        codes_by_row = (
            codes[a:b] for a, b in pairwise(np.searchsorted(bounds, offsets))
        )
        return [
            ids[concat_ranges(starts[row_codes], lengths[row_codes])]
            for row_codes in codes_by_row
        ]

    def _encode_pieces(
        self, segments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids, with each segment's start offset and token count."""
        is_word = pc.match_substring_regex(segments, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_word = is_word & self.can_cut
        words = segments.filter(is_word)
        non_words = segments.filter(~is_word)
        ids, counts = array("i"), array("q")
        for token_ids in chain(
            self._encode_words(words), self._encode_texts(non_words)
        ):
            ids.extend(token_ids)
            counts.append(len(token_ids))
        indices = (
            np.where(is_word, is_word.cumsum(), len(words) + (~is_word).cumsum()) - 1
        )
        return (
            np.asarray(ids),
            lengths_to_offsets(counts)[indices],
            np.asarray(counts)[indices],
        )

    def _encode_words(self, words: pa.Array) -> Iterator[list[int]]:
        """Encode single words, skipping the pre-tokenization that dominates tokenizer runtime."""
        data, offsets = utf8_bytes(words)
        byte_level_text = self.spelling[data].tobytes().decode("utf-16-le")
        tokenize = self.tokenizer.model.tokenize
        for start, stop in pairwise(offsets.tolist()):
            yield [token.id for token in tokenize(byte_level_text[start:stop])]

    def _encode_texts(self, texts: pa.Array) -> Iterator[list[int]]:
        for text in texts.to_numpy(zero_copy_only=False):
            yield self.tokenizer.encode(text, add_special_tokens=False).ids
