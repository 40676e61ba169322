"""Rule-based quality filtering with per-document failure bitmasks, using only DataFrame operations.

`evaluate_rules` scans the texts once and records each document's metrics and one bit per failed rule. A policy is a
mask over those bits, so applying another policy or running a rule ablation needs only the rule results.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bitwise_not,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from arrivalcast.llm.frames import bind_once
from arrivalcast.llm.text import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    select_id_and_text,
    extract_words,
)
from arrivalcast.operators.partitioning import with_columns_once
from arrivalcast.storage.scratch import write_table

REPEAT_WINDOW_WORDS = 8

# Failure condition for each rule. A rule's position is its bit index, so append new rules to keep stored results valid.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "100 * n_symbols > 25 * n_words",
    "few_real_words": "100 * n_lettered_words < 60 * n_words",
    "shouting": "100 * n_capital_runs > 60 * n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "repeated_lines": "n_lines >= 10 and 100 * n_dup_lines > 60 * n_lines",
    "bullet_list": "n_lines >= 5 and 100 * n_bullet_lines > 90 * n_lines",
    "trailing_ellipses": "n_lines >= 5 and 100 * n_ellipsis_lines > 30 * n_lines",
}


def rules_to_bitmask(rules: Iterable[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class FilterPolicy:
    """A versioned set of rules. A document that fails any of them is rejected."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - RULES.keys():
            raise ValueError(f"unknown rules: {sorted(unknown)}")

    def failures(self) -> Column:
        return col("failure_bits").bitwiseAND(rules_to_bitmask(self.rules))

    def keeps(self) -> Column:
        return self.failures() == 0


BASE_POLICY = FilterPolicy(1, ("too_few_words", "repeated_passages"))
WORD_POLICY = FilterPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "symbol_heavy",
        "few_real_words",
        "shouting",
        "odd_word_length",
    ),
)
CURRENT_POLICY = FilterPolicy(
    3, (*WORD_POLICY.rules, "repeated_lines", "bullet_list", "trailing_ellipses")
)


def evaluate_rules(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Compute metrics and evaluate every rule for each row without a shuffle. Write the results to ``path`` if given.

    Rows are evaluated independently, so null and duplicate ids are preserved. An empty text has 0 for every metric and
    fails only ``too_few_words``.

    Returns:
        ``doc_id``, ``failure_bits`` and the following metrics:

        * ``n_words`` and ``word_chars``: the number of words and their total length in code points;
        * ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
        * ``n_lines``: non-blank lines, including ``n_dup_lines`` (duplicates of an earlier line), ``n_bullet_lines``
          and ``n_ellipsis_lines``;
        * ``n_repeat_words``: words covered by an n-gram of `REPEAT_WINDOW_WORDS` words that repeats within the text;
        * ``n_lettered_words``: words containing a letter;
        * ``n_capital_runs``: runs of two or more uppercase letters.
    """
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = with_columns_once(
        select_id_and_text(docs), {"words": extract_words("text"), "lines": lines}
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_bullet_lines": size(
            F.filter("lines", lambda line: F.left(line, lit(2)).isin("- ", "* ", "• "))
        ),
        "n_ellipsis_lines": size(
            F.filter("lines", lambda line: line.endswith("...") | line.endswith("…"))
        ),
        "n_lettered_words": regexp_count(
            "text", lit(rf"\p{{L}}[^{WHITESPACE_CHARS}]*")
        ),
        "n_capital_runs": regexp_count("text", lit(r"\p{Lu}{2,}")),
    }
    with_metrics = with_columns_once(
        tokenized, {name: value.cast("long") for name, value in metrics.items()}
    )
    bitmask_sql = " | ".join(
        f"if({condition}, {rules_to_bitmask([rule])}L, 0L)"
        for rule, condition in RULES.items()
    )
    rule_results = with_metrics.select(
        "doc_id", *metrics, expr(bitmask_sql).alias("failure_bits")
    )
    return write_table(rule_results, path) if path else rule_results


def apply_policy(
    rule_results: DataFrame, policy: FilterPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add a ``kept`` flag indicating whether each document passes ``policy``, along with the ``policy_version``."""
    return rule_results.withColumns(
        {"kept": policy.keeps(), "policy_version": lit(policy.version)}
    )


def rule_ablation(
    rule_results: DataFrame, policy: FilterPolicy = CURRENT_POLICY
) -> DataFrame:
    """Measure each rule's marginal effect on ``policy``. Empty input yields no rows.

    Returns:
        One row per ``rule``: whether it is ``enforced``, the number of documents ``failing`` it, and the number of
        documents (``decided_docs``) and words (``decided_words``) whose outcome would change if only this rule were
        toggled.
    """
    rule_bits = array(
        *(
            struct(lit(rule).alias("rule"), lit(rules_to_bitmask([rule])).alias("bit"))
            for rule in RULES
        )
    )
    fails_rule = col("failure_bits").bitwiseAND(col("bit")) != 0
    is_only_failure = fails_rule & (
        policy.failures().bitwiseAND(bitwise_not("bit")) == 0
    )
    by_rule = _aggregate_by_failure_bits(rule_results).select("*", inline(rule_bits))
    return by_rule.groupBy(
        "rule", col("rule").isin(*policy.rules).alias("enforced")
    ).agg(
        _total("docs", fails_rule).alias("failing"),
        _total("docs", is_only_failure).alias("decided_docs"),
        _total("words", is_only_failure).alias("decided_words"),
    )


def compare_policies(
    rule_results: DataFrame, old_policy: FilterPolicy, new_policy: FilterPolicy
) -> DataFrame:
    """Count ``docs`` and ``words`` for each observed combination of ``kept_before`` and ``kept_after``."""
    by_outcome = _aggregate_by_failure_bits(rule_results).groupBy(
        old_policy.keeps().alias("kept_before"), new_policy.keeps().alias("kept_after")
    )
    return by_outcome.agg(F.sum("docs").alias("docs"), F.sum("words").alias("words"))


def _aggregate_by_failure_bits(rule_results: DataFrame) -> DataFrame:
    return rule_results.groupBy("failure_bits").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )


def _total(column: str, condition: Column) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have no repeats, which a cheap hash check confirms. The rest fall back to exact comparison.
    """
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW_WORDS + 1)

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW_WORDS)).alias("words"),
            start.alias("start"),
        )

    def find_duplicates(sorted_ngrams: Column) -> Column:
        def matches_at(ngram: Column, i: Column) -> Column:
            return ngram["words"] == get(sorted_ngrams, i)["words"]

        return F.filter(
            sorted_ngrams,
            lambda ngram, i: matches_at(ngram, i - 1) | matches_at(ngram, i + 1),
        )

    def count_covered_words(repeat_starts: Column) -> Column:
        deltas = transform(
            repeat_starts, lambda start, i: start - get(repeat_starts, i - 1)
        )
        return aggregate(
            deltas,
            lit(0),
            lambda acc, delta: acc + least(delta, lit(REPEAT_WINDOW_WORDS)),
        )

    repeated_ngrams = bind_once(
        sort_array(transform(starts, build_ngram)), find_duplicates
    )
    return (
        when(size(words) <= REPEAT_WINDOW_WORDS, 0)
        .when(
            size(array_distinct(_hash_ngrams(words, REPEAT_WINDOW_WORDS)))
            == size(words) - REPEAT_WINDOW_WORDS + 1,
            0,
        )
        .otherwise(bind_once(sort_array(repeated_ngrams["start"]), count_covered_words))
    )


def _hash_ngrams(words: Column, n: int) -> Column:
    """Hash every word n-gram by recursively combining the hashes of its two halves."""
    if n == 1:
        return transform(words, lambda word: xxhash64(word))
    shift = n // 2

    def combine_hashes(half_hashes: Column) -> Column:
        left_hashes, right_hashes = (
            F.slice(half_hashes, start, size(half_hashes) - shift)
            for start in (1, 1 + shift)
        )
        return zip_with(
            left_hashes,
            right_hashes,
            lambda left, right: left.bitwiseXOR(shiftleft(right, shift)),
        )

    return bind_once(_hash_ngrams(words, n - shift), combine_hashes)
