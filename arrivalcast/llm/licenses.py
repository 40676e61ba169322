"""License detection using the Dice coefficient of word bigrams, implemented with DataFrame operations only.

Texts are normalised to lower-case alphanumeric tokens. A license is usually a small part of a text, so templates are
compared with passages: any span of words between two boundaries. There is a boundary at each line break and
punctuation mark, before the first bigram of any template, and after the last bigram of any template.

    dice = 2 * distinct shared bigrams / (passage bigrams + template bigrams)

A passage can only reach a threshold ``t`` if it shares ``t / (2 - t)`` of the template's bigrams and has at most
``(2 - t) / t`` times as many. The first bound prunes almost every template at the document level, and the two
together leave few passages to score.

Related licenses differ by a word or two, which barely affects the coefficient. A template can therefore mark its name
and version as required, and is then only compared with passages that contain all the required bigrams.

An SPDX tag that combines licenses with ``OR`` or ``AND`` is normalised to one tag per license.
"""

import json
import math
from collections.abc import Sequence
from itertools import pairwise

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    coalesce,
    concat,
    concat_ws,
    exists,
    expr,
    forall,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from arrivalcast.llm.frames import bind_once
from arrivalcast.llm.license_templates import TEMPLATES
from arrivalcast.llm.text import doc_id, sanitized_text
from arrivalcast.operators.partitioning import with_columns_once

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_PASSAGE_DELIMITERS = "\n.,:;!?()"
_TEMPLATE_SCHEMA = "struct<license string, bigrams array<string>, required array<string>, least int, most int>"
_ROUNDING_TOLERANCE = 1e-9
_SPDX_TAG = "spdx-license-identifier:"
# An identifier, with any exception and brackets, that follows the tag or the previous match and precedes an operator.
_SPDX_OPERAND_PATTERN = rf"((?:{_SPDX_TAG}|\G(?!\A))[\h(]*+[\w.+:-]++(?:\h++with\h++[\w.+:-]++)?)[\h)]++(?:or|and)(?=[\h(])"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect the licenses declared in each row, without a shuffle.

    Each template is matched to its highest-scoring passage, the earliest on ties. Repeated bigrams count towards a
    passage's maximum length. Where matches overlap, the one with the highest score (shared bigrams times Dice) is
    kept, with ties broken by license identifier. Rows are scanned independently, so null and duplicate ids pass
    through. A text without a match, such as an empty one, has a null ``license``.

    Args:
        templates: pairs of a license identifier and a template text of at least two words. Required words are
            enclosed in square brackets.

    Returns:
        ``doc_id``, the highest-scoring ``license``, its ``dice`` and normalised ``passage``, and all the
        ``licenses`` found, sorted.
    """
    if not templates or not 0 < threshold <= 1:
        raise ValueError(
            "there must be a template, and threshold must be above 0 and at most 1"
        )
    prepared_templates = [
        _prepare_template(license_id, text, threshold) for license_id, text in templates
    ]

    lowercase_text = replace(lower(sanitized_text()), lit("licence"), lit("license"))
    df = with_columns_once(
        docs.select(doc_id().alias("doc_id"), "text"),
        {"normal": bind_once(lowercase_text, _split_spdx_expressions)},
    )
    df = with_columns_once(
        df, {"words": regexp_extract_all("normal", lit(_WORD_PATTERN), 0)}
    )
    df = with_columns_once(df, {"known": _known_bigrams(prepared_templates)})
    df = with_columns_once(df, {"candidates": _candidates(prepared_templates)})
    best_passages = bind_once(
        _passage_boundaries(prepared_templates),
        lambda boundaries: transform(
            "candidates", lambda template: _find_best_passage(template, boundaries)
        ),
    )
    matches = when(
        size("candidates") > 0,
        F.filter(
            best_passages,
            lambda match: match["dice"] >= threshold - _ROUNDING_TOLERANCE,
        ),
    )
    df = with_columns_once(
        df, {"matches": bind_once(sort_array(matches), _drop_dominated_matches)}
    )

    top_match = get("matches", 0)
    return df.select(
        "doc_id",
        top_match["license"].alias("license"),
        top_match["dice"].alias("dice"),
        array_join(
            F.slice(
                "words", top_match["start"] + 1, top_match["end"] - top_match["start"]
            ),
            " ",
        ).alias("passage"),
        coalesce(sort_array(array_distinct("matches.license")), array()).alias(
            "licenses"
        ),
    )


def _prepare_template(license_id: str, text: str, threshold: float) -> dict:
    bigrams = _extract_bigrams(text)
    min_overlap_ratio = threshold / (2 - threshold)
    if not bigrams:
        raise ValueError("each template needs two words or more")
    return {
        "license": license_id,
        "bigrams": sorted(set(bigrams)),
        "required": [
            bigram
            for required_phrase in regex.findall(r"\[[^\]]*\]", text)
            for bigram in _extract_bigrams(required_phrase)
        ],
        "least": math.ceil(len(set(bigrams)) * min_overlap_ratio - _ROUNDING_TOLERANCE),
        "most": math.floor(len(bigrams) / min_overlap_ratio + _ROUNDING_TOLERANCE),
        "opening": bigrams[0],
        "closing": bigrams[-1],
    }


def _extract_bigrams(text: str) -> list[str]:
    return list(
        map(
            " ".join,
            pairwise(
                regex.findall(_WORD_PATTERN, text.lower().replace("licence", "license"))
            ),
        )
    )


def _split_spdx_expressions(text: Column) -> Column:
    return when(
        text.contains(_SPDX_TAG),
        regexp_replace(text, _SPDX_OPERAND_PATTERN, f"$1\n{_SPDX_TAG}"),
    ).otherwise(text)


def _has_required_bigrams(template: Column, bigrams: Column) -> Column:
    return forall(template["required"], lambda bigram: array_contains(bigrams, bigram))


def _known_bigrams(prepared_templates: list[dict]) -> Column:
    """Map each word to the bigram it starts, or null if no template has it. Uses SQL because the IN lists are long."""
    bigrams = {
        bigram for template in prepared_templates for bigram in template["bigrams"]
    }
    first_words = {bigram.split()[0] for bigram in bigrams}
    first_words_sql, bigrams_sql = (
        "'" + "', '".join(sorted(values)) + "'" for values in (first_words, bigrams)
    )
    bigram = "concat(word, ' ', get(words, place + 1))"
    is_known = f"word in ({first_words_sql}) and {bigram} in ({bigrams_sql})"
    return expr(f"transform(words, (word, place) -> if({is_known}, {bigram}, null))")


def _candidates(prepared_templates: list[dict]) -> Column:
    """Return the templates that share enough bigrams with the whole text to be a possible match."""
    templates = from_json(
        lit(json.dumps(prepared_templates)), f"array<{_TEMPLATE_SCHEMA}>"
    )

    def filter_templates(doc_bigrams: Column) -> Column:
        eligible = F.filter(
            templates,
            lambda t: (t["least"] <= size(doc_bigrams))
            & _has_required_bigrams(t, doc_bigrams),
        )
        candidates = F.filter(
            eligible,
            lambda t: size(array_intersect(t["bigrams"], doc_bigrams)) >= t["least"],
        )
        return when(
            size(doc_bigrams)
            >= min(template["least"] for template in prepared_templates),
            candidates,
        )

    return bind_once(array_distinct(array_compact("known")), filter_templates)


def _passage_boundaries(prepared_templates: list[dict]) -> Column:
    """Return the word offsets at which a passage may start or end, in ascending order."""
    tokens = regexp_extract_all(
        "normal", lit(f"{_WORD_PATTERN}|[{_PASSAGE_DELIMITERS}]"), 0
    )
    delimiter_positions = array_compact(
        transform(
            tokens, lambda token, pos: when(token.isin(*_PASSAGE_DELIMITERS), pos)
        )
    )
    delimiter_offsets = transform(
        delimiter_positions,
        lambda pos, num_preceding_delimiters: pos - num_preceding_delimiters,
    )

    def find_template_boundaries(bigram_key: str, offset: int) -> Column:
        bigrams = sorted({template[bigram_key] for template in prepared_templates})
        return array_compact(
            transform(
                "known", lambda bigram, pos: when(bigram.isin(bigrams), pos + offset)
            )
        )

    text_bounds = array(lit(0), size("words"))
    return sort_array(
        array_distinct(
            concat(
                text_bounds,
                delimiter_offsets,
                find_template_boundaries("opening", 0),
                find_template_boundaries("closing", 2),
            )
        )
    )


def _find_best_passage(template: Column, boundaries: Column) -> Column:
    """Return the best match as a struct that sorts by descending score. Its ``dice`` is null if no passage fits."""

    def score_passage(start: Column, end: Column) -> Column:
        first_words, second_words = (
            F.slice("words", start + offset, end - start - 1) for offset in (1, 2)
        )
        bigrams = array_distinct(
            zip_with(
                first_words,
                second_words,
                lambda first, second: concat_ws(" ", first, second),
            )
        )

        def score_bigrams(passage_bigrams: Column) -> Column:
            total_bigrams = size(passage_bigrams) + size(template["bigrams"])
            dice = (
                2
                * size(array_intersect(passage_bigrams, template["bigrams"]))
                / total_bigrams
            )
            passage = struct(
                (-dice).alias("order"),
                start.alias("start"),
                end.alias("end"),
                total_bigrams.alias("sizes"),
            )
            return when(_has_required_bigrams(template, passage_bigrams), passage)

        return bind_once(bigrams, score_bigrams)

    def find_best_from_start(start: Column, boundary_index: Column) -> Column:
        next_boundaries = F.slice(boundaries, boundary_index + 2, template["most"] + 1)
        ends = F.filter(
            next_boundaries,
            lambda end: (end - start - 1).between(template["least"], template["most"]),
        )
        has_enough_bigrams = (
            size(array_compact(F.slice("known", start + 1, template["most"])))
            >= template["least"]
        )
        return when(
            has_enough_bigrams,
            array_min(transform(ends, lambda end: score_passage(start, end))),
        )

    def build_match(best_passage: Column) -> Column:
        dice = -best_passage["order"]
        score = F.round(dice * best_passage["sizes"] / 2) * dice
        span = best_passage["start"].alias("start"), best_passage["end"].alias("end")
        return struct(
            (-score).alias("order"),
            template["license"].alias("license"),
            *span,
            dice.alias("dice"),
        )

    return bind_once(
        array_min(transform(boundaries, find_best_from_start)), build_match
    )


def _drop_dominated_matches(ordered: Column) -> Column:
    def is_non_dominated(match: Column, index: Column) -> Column:
        higher_ranked = F.slice(ordered, 1, index)
        return ~exists(
            higher_ranked,
            lambda other: (other["start"] < match["end"])
            & (match["start"] < other["end"]),
        )

    return F.filter(ordered, is_non_dominated)
