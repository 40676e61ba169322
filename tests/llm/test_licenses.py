import random
import re
from itertools import combinations, pairwise

import pytest

from arrivalcast.llm import queries
from arrivalcast.llm.license_templates import STANDARD_TEXTS, TEMPLATES
from arrivalcast.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows

# Public license notices as they appear in source files and web pages. None is identical to a template.
REAL_WORLD_NOTICES = [
    (
        "# Example is free software: you can redistribute it and/or modify\n# it under the terms of the GNU Affero "
        "General Public License as\n# published by the Free Software Foundation, either version 3 of the\n# License, "
        "or (at your option) any later version.\n# See the GNU Affero General Public License for more details.",
        ["AGPL-3.0"],
    ),
    (
        " * This library is free software: you can redistribute it and/or modify it\n * under the terms of the GNU "
        "Lesser General Public License as published by\n * the Free Software Foundation, version 3 of the License.",
        ["LGPL-3.0"],
    ),
    (
        "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser "
        "General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or "
        "(at your option) any later version.",
        ["LGPL-2.1"],
    ),
    (
        "Example is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2, or (at your option) any later version",
        ["GPL-2.0"],
    ),
    (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 9 of the License.",
        ["LicenseRef-AGPL-Unversioned"],
    ),
    (
        "    GNU LESSER GENERAL PUBLIC LICENSE\n       Version 2.1, February 1999\n\nYou may opt to apply the terms of "
        "the ordinary GNU General Public\nLicense instead. It is licensed freely under the terms of this License.",
        ["LGPL-2.1"],
    ),
    (
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n  Statement of Purpose",
        ["CC0-1.0"],
    ),
    (
        "Permission is granted to copy, distribute and/or modify this manual\nunder the terms of the GNU Free "
        "Documentation License, Version 1.3 or any later version; with no Invariant Sections.",
        ["GFDL-1.3"],
    ),
    (
        "All text is available under the terms of the GNU Free Documentation Licence.",
        ["LicenseRef-GFDL-Unversioned"],
    ),
    (
        "Text is available under the Creative Commons Attribution-Share Alike 3.0 Unported license.",
        ["CC-BY-SA-3.0"],
    ),
    (
        "Photo: A. Person (CC BY-NC 3.0); map: B. Person, cc-by-nc-sa-2.5",
        ["CC-BY-NC-3.0", "CC-BY-NC-SA-2.5"],
    ),
    ("// SPDX-License-Identifier: MIT\npragma once", ["MIT"]),
    (
        "/* SPDX-License-Identifier: Apache-2.0 OR LGPL-2.1-or-later */",
        ["Apache-2.0", "LGPL-2.1"],
    ),
    (
        "They left MIT in 2.0 years, under the terms of the license to practise, and ran Apache 2.0.",
        [],
    ),
]


def compute_reference_license_match(text: str) -> tuple:
    """Score every template against every passage and return (best license, its Dice coefficient, all licenses)."""
    clauses = [
        re.findall(r"[^\W_]+", part)
        for part in re.split(r"[\n.,:;!?()]", text.lower().replace("nce", "nse"))
    ]
    doc_bigrams = list(pairwise(word for clause in clauses for word in clause))
    matches = []
    template_bigrams = [
        list(pairwise(re.findall(r"[^\W_]+", body.lower().replace("nce", "nse"))))
        for _, body in TEMPLATES
    ]
    boundaries = {sum(map(len, clauses[:n])) for n in range(len(clauses) + 1)}
    boundaries |= {
        i
        for i, bigram in enumerate(doc_bigrams)
        if any(bigram == bigrams[0] for bigrams in template_bigrams)
    }
    boundaries |= {
        i + 2
        for i, bigram in enumerate(doc_bigrams)
        if any(bigram == bigrams[-1] for bigrams in template_bigrams)
    }
    for (name, template), bigrams in zip(TEMPLATES, template_bigrams):
        required_phrases = re.findall(r"\[(.*?)\]", template.lower())
        required = {
            bigram
            for phrase in required_phrases
            for bigram in pairwise(re.findall(r"\w+", phrase))
        }
        scored = [
            (
                -2 * len(passage & set(bigrams)) / (len(passage) + len(set(bigrams))),
                start,
                end,
                passage & set(bigrams),
            )
            for start, end in combinations(sorted(boundaries), 2)
            if end - start - 1 <= 1.5 * len(bigrams)
            and required <= (passage := set(doc_bigrams[start : end - 1]))
        ]
        if scored and (best := min(scored))[0] <= -0.8:
            matches.append((best[0] * len(best[3]), name, best[1], best[2], -best[0]))
    matches.sort()
    selected = [
        a
        for n, a in enumerate(matches)
        if not any(b[2] < a[3] and a[2] < b[3] for b in matches[:n])
    ]
    return (
        (selected[0][1], selected[0][4], sorted({match[1] for match in selected}))
        if selected
        else (None, None, [])
    )


def test_distinguishes_similar_licenses_in_real_notices_and_matches_brute_force(spark):
    texts = [text for text, _ in REAL_WORLD_NOTICES]
    texts += [
        replace_random_words(text, seed, 2) for text in texts for seed in range(3)
    ] + list(map("\n".join, pairwise(texts)))
    actual = sorted(
        collect_rows(scan_licenses(documents(spark, enumerate(texts))).drop("passage"))
    )
    assert [row[3] for row in actual[: len(REAL_WORLD_NOTICES)]] == [
        names for _, names in REAL_WORLD_NOTICES
    ]
    assert_same_rows(
        actual,
        [(n, *compute_reference_license_match(text)) for n, text in enumerate(texts)],
    )


def test_detects_all_licenses_in_spdx_expression_and_ignores_surrounding_text(spark):
    tag = "SPDX-License-Identifier:"
    cases = [
        (f"// {tag} MIT OR Apache-2.0", ["Apache-2.0", "MIT"]),
        (
            f"/* {tag} ((GPL-2.0+ WITH Linux-syscall-note) OR MIT) */",
            ["GPL-2.0", "MIT"],
        ),
        (
            f"# {tag} LGPL-2.1-or-later AND(ISC or Zlib)\tAND 0BSD\r\n",
            ["0BSD", "ISC", "LGPL-2.1", "Zlib"],
        ),
        (
            f"{tag} LicenseRef-Example OR EPL-2.0\n{generate_text(0, 50)}\n{tag} Zlib OR ISC",
            ["EPL-2.0", "ISC", "Zlib"],
        ),
        (
            f"Caltech or MIT\n{tag} Zlib\nor ISC, said those at Caltech and MIT",
            ["Zlib"],
        ),
        (f"{tag} Zlib (written at Caltech and MIT)", ["Zlib"]),
        (f"{tag} {'(' * 5_000} {'LicenseRef-Example OR ' * 2_000} MIT", ["MIT"]),
        ("Study at Caltech OR MIT", []),
    ]
    result_df = scan_licenses(documents(spark, enumerate(text for text, _ in cases)))
    assert_same_rows(
        result_df.select("doc_id", "licenses"), enumerate(names for _, names in cases)
    )


def test_breaks_ties_by_first_passage_and_lowest_license_id(spark):
    docs_df = documents(spark, [(1, "a b c d e x. a b c d e y.")])
    result_df = scan_licenses(
        docs_df, [("Second", "a b c d e f"), ("First", "a b c d e g")]
    )
    assert collect_rows(result_df) == [(1, "First", 0.8, "a b c d e x", ["First"])]


def test_detects_every_template_embedded_in_other_text(spark):
    rows = [
        (n, f"{generate_text(n, 30)}. {text.upper()}\n{generate_text(n, 9)}")
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    result_df = scan_licenses(documents(spark, rows)).select(
        "doc_id", "license", "dice", "licenses"
    )
    assert_same_rows(
        result_df, [(n, name, 1.0, [name]) for n, (name, _) in enumerate(TEMPLATES)]
    )


def test_detects_reworded_commented_and_combined_notices(spark):
    reworded = (
        STANDARD_TEXTS["BSD-3-Clause"]
        .replace("the copyright holder", "Example Works")
        .replace("\n", "\n * ")
    )
    cases = [
        (
            f"/* Copyright 2020 Example Works. All rights reserved.{reworded} */",
            "BSD-3-Clause",
            2,
        ),
        (f"{generate_text(0, 30_000)}\nReleased under the MIT licence.", "MIT", 1),
        (
            "Licensed under CC BY-SA 4.0. The code is available under the ISC License.",
            "CC-BY-SA-4.0",
            2,
        ),
        ("Released under the Example License.", None, 0),
        (
            "Some rights of the copyright holder are reserved under the terms of the treaty.",
            None,
            0,
        ),
    ]
    rows = [*((n, text) for n, (text, _, _) in enumerate(cases)), *EDGE_CASE_ROWS]
    result_df = scan_licenses(documents(spark, rows)).selectExpr(
        "doc_id", "license", "size(licenses)"
    )
    assert_same_rows(
        result_df,
        [
            *((n, *case[1:]) for n, case in enumerate(cases)),
            *((n, None, 0) for n, _ in EDGE_CASE_ROWS),
        ],
    )


def test_pruning_does_not_drop_matching_passages(spark):
    rng, template = random.Random(0), "a b c d e f"
    texts = [
        " ".join(rng.choices(["a b", "c d", "e f", "b c", "x", ".", ",\n"], k=n % 25))
        for n in range(300)
    ]
    template_bigrams = set(zip(template.split(), template.split()[1:]))
    expected = []
    for n, text in enumerate(texts):
        parts = re.split(
            "[.,]", re.sub(r"e\W+f", r"\g<0>.", re.sub(r"a\W+b", r".\g<0>", text))
        )
        passages = [
            " ".join(parts[a:b]).split()
            for b in range(len(parts) + 1)
            for a in range(b)
        ]
        candidates = [
            set(zip(passage, passage[1:]))
            for passage in passages
            if (len(passage) - 1) * 0.6 <= 5 * 1.4
        ]
        best_dice = max(
            (
                2 * len(bigrams & template_bigrams) / (len(bigrams) + 5)
                for bigrams in candidates
            ),
            default=0,
        )
        expected.append((n, best_dice if best_dice >= 0.6 else None))
    result_df = scan_licenses(
        documents(spark, enumerate(texts)), [("Example", template)], threshold=0.6
    )
    assert 20 < sum(dice is not None for _, dice in expected) < 280
    assert_same_rows(result_df.select("doc_id", "dice"), expected)


def test_detects_license_in_exactly_the_sample_documents_with_a_notice(
    spark, sample_dir
):
    texts = collect_rows(queries.read_table(spark, sample_dir).select("doc_id", "text"))
    result_df = queries.license_matches(spark, sample_dir).selectExpr(
        "doc_id", "license is not null"
    )
    notice_pattern = re.compile(r"(?i)(licensed|released)\W+under|rights\W+reserved")
    assert_same_rows(
        result_df,
        [(doc_id, bool(notice_pattern.search(text))) for doc_id, text in texts],
    )


def test_empty_input_returns_no_rows_and_single_word_template_raises(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), [("Example", "word")])
