"""All credentials here are made up for the tests, most of them by a seeded generator."""

import hashlib
import math
import random
import re
from itertools import pairwise
from operator import itemgetter

import pytest

from lotwatch.llm.queries import secret_report
from lotwatch.llm.randomness import (
    ENCODINGS,
    apply_benjamini_hochberg,
    with_randomness_tests,
)
from lotwatch.llm.secrets import find_secrets, redact_secrets, group_secrets_by_document
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    uses_python_worker,
    read_sample_rows,
)
from tests.support import values

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
NAME_PARTS = "get set user buffer stream reader config factory default handler index value".split()


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans_by_id(docs) -> dict[int, list[tuple]]:
    rows = collect_by_id(group_secrets_by_document(docs, find_secrets(docs)))
    get_span = itemgetter("kind", "start", "end")
    return {doc_id: list(map(get_span, row["secrets"])) for doc_id, row in rows.items()}


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "é",
        "😀",
        "AKIA",
    ]
    fragments += ["abc", "12345", "0123456789ab", "QWERTY12", "secret=", "0" * 11]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(500)),
    ]
    texts.append("é token=abcdef " * 5000)
    spans = collect_spans_by_id(documents(spark, enumerate(texts)))
    actual = {
        doc_id: [span for span in doc_spans if span[0] != "random"]
        for doc_id, doc_spans in spans.items()
    }
    assert actual == dict(enumerate(map(pattern_spans, texts)))


def test_randomness_statistics_match_reference_formulas(spark):
    token = "Zx8Qm2Lp0Vb7Kd3Rt9Yw1Hn5Gs4Jf6Aa"
    alphabet = ENCODINGS["base62"]
    stats = with_randomness_tests(
        spark.createDataFrame([(token,)], "token string")
    ).first()
    n = len(token)
    centred = [alphabet.index(symbol) - 30.5 for symbol in token]
    products = [a * b for a, b in pairwise(centred)]
    chi_squared = sum(
        (token.count(symbol) - n / 62) ** 2 / (n / 62) for symbol in alphabet
    )
    assert stats.encoding == "base62"
    assert stats.runs == pytest.approx(
        (2 * sum(p < 0 for p in products) - 31) / math.sqrt(31)
    )
    assert stats.serial == pytest.approx(sum(products) / 320.25 / math.sqrt(31))
    z_score = (math.cbrt(chi_squared / 61) - 547 / 549) / math.sqrt(2 / 549)
    assert stats.uniformity == pytest.approx(z_score)


def test_distinguishes_keys_from_identifiers_in_every_encoding(spark):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in ENCODINGS.values()
        for _ in range(25)
    ]
    name_parts = [rng.choices(NAME_PARTS, k=rng.randrange(4, 9)) for _ in range(300)]
    identifiers = [
        join(parts) for parts in name_parts for join in ("".join, "_".join, "/".join)
    ]
    identifiers += ["".join(map(str.title, parts)) for parts in name_parts]
    identifiers += [ENCODINGS["base62"], "Ab3" * 15, "9182736450918273645091", "-" * 40]
    spans = collect_spans_by_id(
        documents(spark, ((n, f"é {t} é") for n, t in enumerate(keys + identifiers)))
    )
    assert sum(
        spans[n][0][1:] == (2, 42) for n in range(len(keys)) if spans[n]
    ) >= 0.95 * len(keys)
    assert sum(bool(spans[n]) for n in range(len(keys), len(spans))) <= 0.05 * len(keys)
    assert not any(spans[n] for n in range(len(spans) - 4, len(spans)))


@pytest.mark.parametrize("encoding", ["base62", "base64", "base64url"])
def test_detects_complete_keys_in_mixed_encoding_strings(spark, encoding):
    # The keys and URLs are synthetic test data.
    rng = random.Random(0)
    candidates = [
        ("".join(rng.choices(ENCODINGS[encoding], k=40)),) for _ in range(100)
    ]
    # By chance, a few random keys look like text even when tested in isolation.
    tested_df = with_randomness_tests(spark.createDataFrame(candidates, "token string"))
    keys = values(tested_df.filter("p_value < 0.01"), "token")
    assert len(keys) >= 95
    texts = [
        f"é https://host/api/web-hooks/{a} 😀 a/b_/{b}/-/{a}_c"
        for a, b in pairwise(keys)
    ]
    paths = ["/".join(rng.choices(NAME_PARTS, k=8)) + "-user_index" for _ in range(20)]
    docs = documents(spark, enumerate(texts + paths))
    spans = collect_spans_by_id(docs)
    redacted = collect_by_id(redact_secrets(docs, find_secrets(docs)))
    for n, text in enumerate(texts):
        assert len(spans[n]) == 3
        for (kind, start, end), key_start in zip(
            spans[n][::-1], (120, 77, 29), strict=True
        ):
            assert (
                kind == "random"
                and 0 <= key_start - start <= 6
                and 40 <= end - key_start <= 42
            )
            text = f"{text[:start]}[SECRET]{text[end:]}"
        assert redacted[n]["text"] == text
    assert not any(spans[n] for n in range(len(texts), len(spans)))


def test_fdr_control_groups_by_length_and_deduplicates_tokens(spark):
    rows = [(1, 20, 0.004), (2, 40, 0.004), (3, 20, 0.0001)]
    rows += [(n, 20, 1.0) for n in range(10, 110)] + [(4, 40, 1.0)] * 100
    tested_df = spark.createDataFrame(
        rows, "token_hash long, length int, p_value double"
    )
    assert values(apply_benjamini_hochberg(tested_df, 0.05), "token_hash") == [2, 3]


def test_redaction_merges_overlaps_and_preserves_rows_and_schema(spark):
    secret = f'é😀 token = "{"ab12" * 10}" and AKIA{"A" * 16}'
    rows = [
        (1, secret),
        (1, secret),
        (1, "token=short"),
        (2, None),
        (3, "passwd:abcdef"),
    ]
    docs = documents(spark, [*rows, (None, secret)])
    redacted_df = redact_secrets(docs, find_secrets(docs))
    assert redacted_df.dtypes == docs.dtypes
    assert values(redacted_df, "doc_id", "text", "rest") == [
        (1, "token=short", "own rest"),
        *[(1, 'é😀 [SECRET]" and [SECRET]', "own rest")] * 2,
        (2, None, "own rest"),
        (3, "[SECRET]", "own rest"),
    ]


def test_handles_empty_input(spark):
    assert collect_spans_by_id(documents(spark, [])) == {}


def test_sample_report_matches_reference_without_python_workers(
    spark, sample_dir, monkeypatch
):
    report = collect_by_id(secret_report(spark, sample_dir))
    for doc_id, text in read_sample_rows(sample_dir):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in pattern_spans(text)
        )
        assert (
            report[doc_id]["base_sha256"]
            == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert report[doc_id]["n_hex"] == serialized_spans.count("hex")
    assert not uses_python_worker(
        spark, monkeypatch, lambda: secret_report(spark, sample_dir)
    )
