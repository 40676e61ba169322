import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arrivalcast.llm.substrings import (
    find_duplicate_spans,
    find_long_factors,
    remove_duplicate_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    words,
)
from tests.support import assert_same_rows, collect_rows

TEXTS_WITH_DUPLICATES = [
    generate_text(0, 700),
    generate_text(0, 700).replace(" ", "\n"),
    generate_text(0, 700).upper(),
    replace_random_words(generate_text(0, 700), 1, 12),
    *(
        f"{generate_text(10 + n, 7 * n)} {generate_text(1, 55)} {generate_text(40 + n % 3, 30)}"
        for n in range(12)
    ),
    *(
        f"{generate_text(60 + n, 250)} {generate_text(2, 19 + n // 2)}"
        for n in range(4)
    ),
    "la " * 900,
    f"{generate_text(3, 7)} " * 50,
]


def compute_reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    first_seen = {}
    tokenized = [words(text) for _, text in rows]
    doc_ngrams = [
        [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]
        for tokens in tokenized
    ]
    for (doc_id, _), ngrams in zip(rows, doc_ngrams):
        for i, ngram in enumerate(ngrams if doc_id is not None else []):
            first_seen[ngram] = min(first_seen.get(ngram, (doc_id, i)), (doc_id, i))
    expected = []
    for (doc_id, text), ngrams in zip(rows, doc_ngrams):
        repeat_starts = [
            i
            for i, ngram in enumerate(ngrams)
            if doc_id is not None and first_seen[ngram] < (doc_id, i)
        ]
        removed = {
            start + offset for start in repeat_starts for offset in range(window)
        }
        expected.append(
            (
                doc_id,
                [word for i, word in enumerate(words(text)) if i not in removed],
                len(removed),
            )
        )
    return expected


@pytest.mark.parametrize(
    ("rows", "window", "block_words"),
    [
        (
            [
                *enumerate(TEXTS_WITH_DUPLICATES),
                *EDGE_CASE_ROWS,
                (None, generate_text(0, 50)),
                (906, f"late {generate_text(906, 30)}"),
            ],
            20,
            256,
        ),
        ([(-n, generate_text(n, n, vocabulary=3)) for n in range(90)], 7, 5),
    ],
    ids=["planted and odd rows", "tiny vocabulary and blocks"],
)
def test_remove_duplicate_spans_matches_brute_force(spark, rows, window, block_words):
    cleaned = collect_rows(
        remove_duplicate_spans(documents(spark, rows), window, block_words)
    )
    assert_same_rows(
        [(doc_id, words(text), n) for doc_id, text, n in cleaned],
        compute_reference_substring_dedup(rows, window),
    )


def test_spans_report_source_and_removal_preserves_other_whitespace(spark):
    docs = documents(spark, [(1, "x a b c d"), (2, " p\tq a  b\nc d \nr\n\ns ")])
    assert collect_rows(find_duplicate_spans(docs, window=3).drop("text_hash")) == [
        (2, 2, 4, 1, 1)
    ]
    assert_same_rows(
        remove_duplicate_spans(docs, window=3),
        [(1, "x a b c d", 0), (2, " p\tq r\n\ns ", 4)],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).isEmpty()


def test_finds_window_across_factor_boundary():
    assert list(find_long_factors("abcde", "abcd-cde", 3, same_block=False)) == [
        (0, 4, 0),
        (2, 3, 5),
    ]


@settings(deadline=None)
@given(
    st.text("ab", max_size=40),
    st.text("ab", max_size=40),
    st.integers(1, 6),
    st.booleans(),
)
def test_factors_are_longest_matches_and_cover_exactly_the_repeated_windows(
    target, other, window, same_block
):
    def has_match(start: int, length: int) -> bool:
        return target[start : start + length] in (
            target[: start + length - 1] if same_block else other
        )

    reference = target if same_block else other
    covered = set()
    for start, length, source in find_long_factors(
        target, reference, window, same_block
    ):
        assert target[start : start + length] == reference[source : source + length]
        assert start + length == len(target) or not has_match(start, length + 1)
        covered |= set(range(start, start + length - window + 1))
    assert covered == {
        start for start in range(len(target) - window + 1) if has_match(start, window)
    }
