import base64
import random
import re
import string
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arrivalcast.llm import queries, secret_scan
from arrivalcast.llm.tokens import read_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, collect_rows

# All keys, tokens and passwords in this file are fake test values.
KEY = "q7Zr2Xv9LmK4pT8wYc3NbH6dJf1Gs5"
FRAGMENTS = [
    "Token",
    "API_key",
    "paſſword",
    "toKen",
    "passwd",
    *"\"' :=\n😀-",
    "abcde",
    "AKIA",
    "A1B2C3D4",
]


def compute_reference_matches(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    matches += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(matches, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner():
    return secret_scan.SecretScanner(
        read_vocabulary(None, "byte_bpe_50k.tiktoken"), 2.0
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "0123456789ab", "secret=", "token: '"]),
        max_size=30,
    ).map("".join)
)
def test_pattern_spans_match_brute_force(scanner, text):
    actual = [
        span[:3]
        for _, _, spans in scanner.scan(pa.array([text]))
        for span in spans
        if span.kind != "random"
    ]
    assert actual == compute_reference_matches(text)


def test_detects_random_strings_by_tokenization(scanner):
    rng = random.Random(0)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randrange(20, 60))
        )
        for _ in range(200)
    ]
    keys += [
        base64.b64encode(rng.randbytes(rng.randrange(18, 3000))).decode()
        for _ in range(100)
    ]
    detected = [
        scanner.spans(f"use {key}.") == [("random", 4, 4 + len(key), 4)] for key in keys
    ]
    assert sum(detected) >= 0.98 * len(keys)


@pytest.mark.parametrize(
    ("prefix", "alphabet"),
    [
        ("", string.ascii_lowercase),
        ("", string.ascii_uppercase),
        ("service-20481-", string.ascii_lowercase),
        ("", string.ascii_letters + string.digits + "!@#$%" * 3),
    ],
    ids=["lower case", "upper case", "separated", "symbols"],
)
def test_detects_random_strings_with_single_case_or_symbols(scanner, prefix, alphabet):
    rng = random.Random(0)
    keys = [prefix + "".join(rng.choices(alphabet, k=24)) for _ in range(300)]
    results = scanner.scan(pa.array([f"use {key}." for key in keys]))
    assert sum(
        spans == [("random", 4, 4 + len(keys[i]), 4)] for i, _, spans in results
    ) >= 0.9 * len(keys)


@pytest.mark.parametrize(
    "harmless",
    [
        "Donaudampfschifffahrtsgesellschaft",
        "INTERNATIONALIZATION",
        "DEFAULT_CONNECTION_TIMEOUT_SECONDS",
        "customer_service1984@example",
        "wiki/%E4%B8%AD%E6%96%87%E7%BB%B4",
        "items?123e4567-e89b-12d3-a456-426614174000",
        "AbstractSingletonProxyFactoryBean",
        "parseHTTPResponseHeadersV2",
        "usr/lib/x86_64-linux-gnu/libc",
        "2018-03-05_to_2019-03-04",
        "123e4567-e89b-12d3-a456-426614174000",
        "E3B0C44298FC1C149AFBF4C8996FB92427AE41E4",
        "sha256-" + base64.b64encode(sha256().digest()).decode(),
        "12345678901234567890123",
        "85192780976896427E+58",
        "2018-03-05T10-15-30Z_run7",
        "xn--knigsgchen-b4a3dun",
        "backup_20180305T101530Z",
        "-DCMAKE_INSTALL_PREFIX=",
        "GIT_SSL_NO_VERIFY_X509==",
        "-" * 5000 + "x",
        "ab_" * 5000 + "aB",
    ],
    ids=lambda text: text[:20],
)
def test_does_not_flag_words_identifiers_or_digests(scanner, harmless):
    assert scanner.spans(harmless) == []


def test_does_not_flag_path_containing_digest_as_random(scanner):
    assert scanner.spans(f"project/blob/{sha256().hexdigest()}/readme") == [
        ("hex", 13, 77, 13)
    ]


def test_secrets_are_located_by_code_point_offset_and_redacted(spark):
    long_text = generate_text(0, 30_000)
    rows = [
        (1, f"😀 Token = '{'ab12' * 6}' and {KEY}"),
        (2, f"{long_text} AKIA{'Z9' * 8}"),
        (3, f"secret:{KEY}"),
    ]
    docs_df = documents(spark, [*rows, *EDGE_CASE_ROWS])
    actual = [
        (n, [tuple(span.values()) for span in spans])
        for n, spans in collect_rows(secret_scan.find_secrets(docs_df))
    ]
    expected = [
        (1, [("assign", 2, 35, 11), ("hex", 11, 35, 11), ("random", 41, 71, 41)]),
        (2, [("access", len(long_text) + 1, len(long_text) + 21, len(long_text) + 1)]),
        (3, [("assign", 0, 37, 7)]),
    ]
    assert_same_rows(
        actual, [*expected, *((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS)]
    )

    redacted_df = secret_scan.redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected_redacted = [
        (1, "😀 Token = '[SECRET]' and [SECRET]"),
        (2, f"{long_text} [SECRET]"),
        (3, "secret:[SECRET]"),
    ]
    assert_same_rows(
        redacted_df.select("doc_id", "text"), [*expected_redacted, *EDGE_CASE_ROWS]
    )
    assert secret_scan.find_secrets(redacted_df).filter("size(spans) > 0").isEmpty()
    assert secret_scan.find_secrets(documents(spark, [])).isEmpty()


def test_sample_data_has_expected_pattern_spans_and_no_false_positives(
    spark, sample_dir
):
    expected = []
    for doc_id, text in collect_rows(
        queries.read_table(spark, sample_dir).select("doc_id", "text")
    ):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in compute_reference_matches(text)
        )
        counts = map(serialized_spans.count, secret_scan.PATTERN_KINDS)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(queries.secret_spans(spark, sample_dir), expected)
