from collections import Counter

import pytest

from arrivalcast.llm import rules
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import assert_same_rows, collect_rows

CLEAN_TEXT = generate_text(0, 40)
LINES = [generate_text(n, 5) for n in range(10)]
# Each text fails only the rule it is keyed by.
FAILING_TEXT_BY_RULE = {
    "too_few_words": generate_text(1, 19),
    "repeated_passages": f"{generate_text(2, 8)} {generate_text(3, 37)} {generate_text(2, 8)}",
    "symbol_heavy": CLEAN_TEXT + "#" * 11,
    "few_real_words": f"{generate_text(4, 23)} "
    + " ".join(str(1000 + n) for n in range(17)),
    "shouting": CLEAN_TEXT.replace("w", "ÉW"),
    "odd_word_length": CLEAN_TEXT.replace("w", "w" * 15),
    "repeated_lines": CLEAN_TEXT + "\nagain" * 6 + "\nmore" * 3,
    "bullet_list": "\n".join(f"- {line}" for line in LINES),
    "trailing_ellipses": "…\n".join(LINES),
}


def compute_reference_metrics(text: str | None) -> tuple:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(doc_words[i : i + 8]) for i in range(len(doc_words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    texts = [
        "a " * 8,
        "a " * 9,
        "x\n \n \nx\nx\r\n\n<#>😀",
        "la di " * 20_000,
        *(generate_text(n, n, 2) for n in range(80)),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = rules.evaluate_rules(documents(spark, rows))
    assert_same_rows(
        result_df[result_df.columns[:6]],
        [(doc_id, *compute_reference_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_sets_its_own_failure_bit(spark):
    borderline = [
        generate_text(1, 20),
        f"{generate_text(2, 9)} {generate_text(3, 42)} {generate_text(2, 9)}",
        CLEAN_TEXT + "#" * 10,
    ]
    result_df = rules.evaluate_rules(
        documents(
            spark,
            enumerate([*FAILING_TEXT_BY_RULE.values(), None, CLEAN_TEXT, *borderline]),
        )
    )
    failure_bits = [
        row[1]
        for row in sorted(collect_rows(result_df.select("doc_id", "failure_bits")))
    ]
    assert list(FAILING_TEXT_BY_RULE) == list(rules.RULES)
    assert failure_bits == [
        *(1 << bit for bit in range(len(FAILING_TEXT_BY_RULE))),
        1,
        0,
        0,
        0,
        0,
    ]


def test_policies_and_ablations_require_only_stored_rule_results(spark, tmp_path):
    texts = [
        CLEAN_TEXT,
        FAILING_TEXT_BY_RULE["too_few_words"],
        FAILING_TEXT_BY_RULE["symbol_heavy"],
        "short# and# loud#",
        FAILING_TEXT_BY_RULE["bullet_list"],
    ]
    rules.evaluate_rules(documents(spark, enumerate(texts)), str(tmp_path / "ledger"))
    rule_results_df = spark.read.parquet(str(tmp_path / "ledger"))

    decisions_df = rules.apply_policy(rule_results_df, rules.WORD_POLICY).select(
        "doc_id", "kept", "policy_version"
    )
    assert_same_rows(decisions_df, [(n, n in (0, 4), 2) for n in range(5)])
    assert_same_rows(
        rules.rule_ablation(rule_results_df, rules.WORD_POLICY).filter("failing > 0"),
        [
            ("too_few_words", True, 2, 1, 19),
            ("symbol_heavy", True, 2, 1, 40),
            ("bullet_list", False, 1, 1, 60),
        ],
    )
    assert_same_rows(
        rules.compare_policies(
            rule_results_df, rules.BASE_POLICY, rules.CURRENT_POLICY
        ),
        [(True, True, 1, 40), (True, False, 2, 100), (False, False, 2, 22)],
    )


def test_empty_input_returns_no_rows_and_unknown_rule_raises(spark):
    assert rules.rule_ablation(rules.evaluate_rules(documents(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="unknown"):
        rules.FilterPolicy(9, ("too_dull",))
