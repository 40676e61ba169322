import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, when

from arrivalcast.llm import classifier, queries
from arrivalcast.llm.boosting import GradientBoostedTrees, fit_boosted_trees
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import assert_same_rows, collect_rows

LABEL_SCHEMA = "doc_id long, quality int"


def compute_reference_tree_steps(
    features: np.ndarray, labels: np.ndarray, predicted: np.ndarray, depth: int
) -> np.ndarray:
    """Return each row's Newton step from a tree built by exhaustive split search at every node."""

    def newton_step(mask: np.ndarray) -> float:
        return (labels - predicted)[mask].sum() / (
            (predicted * (1 - predicted))[mask].sum() + 1
        )

    def score_node(mask: np.ndarray) -> float:
        return newton_step(mask) * (labels - predicted)[mask].sum()

    all_rows = np.ones(len(features), bool)
    splits = [
        values <= threshold for values in features.T for threshold in np.unique(values)
    ]
    splits = [left for left in splits if 3 <= left.sum() <= len(features) - 3]
    left = max(
        splits, key=lambda left: score_node(left) + score_node(~left), default=all_rows
    )
    steps = np.full(len(features), newton_step(all_rows))
    if depth and score_node(left) + score_node(~left) > score_node(all_rows) + 1e-9:
        for child in (left, ~left):
            steps[child] = compute_reference_tree_steps(
                features[child], labels[child], predicted[child], depth - 1
            )
    return steps


def statistics_by_hand(text: str) -> list[float]:
    def compute_repetition_ratios(items: list[str], n: int) -> list[float]:
        ngram_counts = Counter(
            tuple(items[i : i + n]) for i in range(len(items) - n + 1)
        )
        repeats = (
            ngram_counts.total() - len(ngram_counts),
            max(ngram_counts.values(), default=1) - 1,
        )
        return [count / max(len(items), 1) for count in repeats]

    tokens = words(text)
    lines = text.split("\n")
    encoded = text.encode()
    char_classes = [
        rb"a-z",
        rb"A-Z",
        rb"0-9",
        rb".,;:",
        rb"!?",
        rb"#*$%&|<>",
        rb" \t",
        rb"\n",
    ]
    word_metrics = (
        len,
        lambda word: len(word) <= 3,
        lambda word: len(word) >= 15,
        str.isalpha,
        str.isupper,
        str.istitle,
    )
    return [
        len(tokens),
        len(tokens) / len(lines),
        *(
            len(re.findall(b"[%s]" % char_class, encoded)) / max(len(encoded), 1)
            for char_class in [*char_classes, b"^" + b"".join(char_classes)]
        ),
        *(sum(map(metric, tokens)) / max(len(tokens), 1) for metric in word_metrics),
        *compute_repetition_ratios(lines, 1),
        *(ratio for n in (1, 2, 5) for ratio in compute_repetition_ratios(tokens, n)),
    ]


def compute_reference_score(model: GradientBoostedTrees, row: list[float]) -> float:
    margin = model.prior
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        margin += leaves[node - len(features)]
    return float(1 / (1 + np.exp(-margin)))


def test_histogram_splits_match_exhaustive_search():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 12, (600, 3)).astype(float)
    labels = (features[:, 0] * features[:, 1] + 8 * rng.normal(size=600) > 30).astype(
        float
    )
    margins = np.full(600, np.log((labels.sum() + 1) / (601 - labels.sum())))
    for _ in range(8):
        margins += 0.2 * compute_reference_tree_steps(
            features, labels, 1 / (1 + np.exp(-margins)), 3
        )
    assert np.allclose(
        fit_boosted_trees(features, labels, trees=8, depth=3).predict(features),
        1 / (1 + np.exp(-margins)),
    )


def test_split_ties_are_broken_by_first_feature_and_lowest_threshold():
    values = np.repeat([0.0, 1.0, 2.0, 3.0], 4)
    model = fit_boosted_trees(
        np.column_stack([0 * values, values, values]),
        np.isin(values, [1, 2]) * 1.0,
        trees=1,
        depth=1,
    )
    assert (model.features.item(), model.thresholds.item()) == (1, 0.5)


def test_text_features_match_reference(spark, sample_dir):
    sample = collect_rows(
        queries.read_table(spark, sample_dir).select("doc_id", "text")
    )
    texts = [text or "" for _, text in [*EDGE_CASE_ROWS, *sample]]
    assert np.allclose(
        classifier.extract_text_features(pa.array(texts)),
        list(map(statistics_by_hand, texts)),
    )


def test_trees_learn_feature_interaction_and_predictions_match_reference_traversal():
    features = np.random.default_rng(0).uniform(-1, 1, (3000, 4))
    labels = (features[:, 0] > 0.2) ^ (features[:, 2] > -0.3)
    model = fit_boosted_trees(features[:2000], labels[:2000].astype(float))
    assert np.mean((model.predict(features[2000:]) > 0.5) == labels[2000:]) > 0.97
    assert np.allclose(
        model.predict(features[:20]),
        [compute_reference_score(model, row) for row in features[:20]],
        rtol=1e-9,
        atol=0,
    )


def test_text_features_use_full_text_and_are_independent_of_batch():
    texts = [
        "a b a b a b\na b a b a b",
        *(text or "" for _, text in EDGE_CASE_ROWS),
        EDGE_CASE_ROWS[-1][1] + " ###",
    ]
    batch_features = classifier.extract_text_features(pa.array(texts))
    assert (
        np.isfinite(batch_features).all()
        and (batch_features[-1] != batch_features[-2]).any()
    )
    assert np.array_equal(
        batch_features,
        np.vstack(
            [classifier.extract_text_features(pa.array([text])) for text in texts]
        ),
    )
    assert batch_features[0, -8:].tolist() == [
        1 / 2,
        1 / 2,
        10 / 12,
        5 / 12,
        9 / 12,
        5 / 12,
        6 / 12,
        3 / 12,
    ]


def test_scoring_and_filtering_handle_edge_case_rows_and_labels(spark):
    # Simulate low-quality documents by inserting symbols into every other text.
    rows = [
        *(
            (n, generate_text(n, 30 + n).replace(" ", "### " if n % 2 else " "))
            for n in range(80)
        ),
        *EDGE_CASE_ROWS,
    ]
    labels = [
        *((n, 1 - n % 2) for n in range(60)),
        (0, 1),
        (2, 0),
        (None, 1),
        (70, None),
        (71, 7),
        (5000, 0),
        (905, 1),
    ]
    docs = documents(spark, rows)
    model = classifier.fit_quality_model(
        docs, documents(spark, labels, LABEL_SCHEMA), max_examples=50
    )

    scores = collect_rows(classifier.score_quality(docs, model))
    expected = [
        compute_reference_score(model, statistics_by_hand(text or ""))
        for _, text in rows
    ]
    assert_same_rows(
        scores,
        [(row[0], score, int(score >= 0.3)) for row, score in zip(rows, expected)],
    )
    assert [score >= 0.3 for score in expected[60:80]] == [True, False] * 10
    filtered_docs = classifier.filter_by_quality(docs, model)
    assert filtered_docs.columns == docs.columns
    assert_same_rows(
        filtered_docs.select("doc_id", "text"),
        [row for row, score in zip(rows, expected) if score >= 0.3],
    )


def test_score_defaults_to_one_half_without_training_data(spark):
    model = classifier.fit_quality_model(
        documents(spark, []), documents(spark, [], LABEL_SCHEMA)
    )
    assert collect_rows(
        classifier.score_quality(documents(spark, [(1, None)]), model)
    ) == [(1, 0.5, 1)]
    assert classifier.score_quality(documents(spark, []), model).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = queries.read_table(spark, sample_dir, "labels")
    scores = collect_rows(queries.quality_scores(spark, sample_dir))
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in scores
    )
    true_labels = dict(collect_rows(labels.select("doc_id", "quality")))
    held_out_predictions = {
        doc_id: predicted
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in true_labels
    }
    assert (
        np.mean(
            [
                predicted == true_labels[doc_id]
                for doc_id, predicted in held_out_predictions.items()
            ]
        )
        > 0.95
    )

    flipped = when(
        col("doc_id").isin(*held_out_predictions), 1 - col("quality")
    ).otherwise(col("quality"))
    labels.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    queries.read_table(spark, sample_dir).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scores)
