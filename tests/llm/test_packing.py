import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotwatch.llm.packing import Piece, SumOfSquaresPacker, pack_documents
from lotwatch.llm.queries import TOKENIZER_FILE, packed_pieces
from lotwatch.llm.tokenizing import ColumnTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_sample_rows,
)

FRAGMENTS = [
    *" \n\t\xa0\u2003\u3000\x85\x1f.'!é×ßωя1漢😀as",
    "ll",
    "  ",
    "<|endoftext|>",
]


def get_tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def any_tokenizer(request) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(request.param))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_column_tokenization_matches_per_text_tokenization(any_tokenizer, texts):
    actual = ColumnTokenizer(any_tokenizer).encode(pa.array(texts, pa.string()))
    expected = [
        any_tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [ids.tolist() for ids in actual] == expected


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def compute_sum_of_squares(levels: list[int]) -> int:
        return sum(n * n for level, n in Counter(levels).items() if 0 < level < 12)

    packer = SumOfSquaresPacker(12)
    for length in lengths:
        levels = [0, *np.repeat(range(13), packer.at_level)]
        feasible_bins = (n for n, level in enumerate(levels) if level + length <= 12)
        placements = (
            [*levels[:n], levels[n] + length, *levels[n + 1 :]] for n in feasible_bins
        )
        list(packer.add(Piece(0, 0, np.zeros(length), length)))
        assert (packer.at_level**2).sum() == min(
            map(compute_sum_of_squares, placements)
        )


@pytest.mark.parametrize("open_windows", [2, 4096])
def test_documents_can_be_reconstructed_from_packed_sequences(
    spark, ids_of, open_windows
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, rng.randrange(60))) for _ in range(300)),
    ]
    docs = documents(spark, [*enumerate(texts), (None, "lost")], partitions=3)
    sequences = (
        pack_documents(docs, get_tokenizer_path(), 1, 100, open_windows)
        .toArrow()
        .to_pylist()
    )

    pieces = defaultdict(dict)
    for sequence in sequences:
        offset = 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset and piece["length"] > 0
            offset += piece["length"]
            ids = sequence["input_ids"][piece["offset"] : offset]
            pieces[piece["doc_id"]][piece["start"]] = ids
        assert offset == len(sequence["input_ids"]) <= 100
    reconstructed = {
        k: [i for _, ids in sorted(doc_pieces.items()) for i in ids]
        for k, doc_pieces in pieces.items()
    }
    assert reconstructed == dict(enumerate(map(ids_of, texts)))
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    assert sum(len(sequence["input_ids"]) < 100 for sequence in sequences) <= 3


def test_preserves_duplicate_rows_and_handles_empty_input(spark, ids_of):
    packed = pack_documents(
        documents(spark, [(1, "same")] * 2, partitions=1), get_tokenizer_path(), 1
    )
    assert [row.input_ids for row in packed.collect()] == [ids_of("same") * 2]
    assert pack_documents(documents(spark, []), get_tokenizer_path(), 1).count() == 0


def test_packing_is_deterministic_regardless_of_row_order(spark):
    rng = random.Random(0)
    rows = [
        (n % 40, " ".join(generate_words(rng, rng.randrange(30)))) for n in range(60)
    ]
    first_run, second_run = (
        pack_documents(
            documents(spark, input_rows, partitions=1), get_tokenizer_path(), 1, 100
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert first_run == second_run


def test_sample_piece_checksums_match_token_ids(spark, small_dir, ids_of):
    ids_by_doc = {
        doc_id: np.array(ids_of(text), "<u4")
        for doc_id, text in read_sample_rows(small_dir)
    }
    pieces = packed_pieces(spark, small_dir).collect()
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) == -(-total_tokens // 2048)
