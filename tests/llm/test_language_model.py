import random
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from arrivalcast.llm import queries, sparse, word_classes
from arrivalcast.llm.language_model import (
    ClassBigramModel,
    fit_class_model,
    score_texts,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import assert_same_rows, collect_rows

PARTS_OF_SPEECH = (
    ["the", "a", "each"],
    ["cat", "dog", "hen", "owl"],
    ["sees", "hears", "likes"],
)


def generate_sentences(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(pos_words) for _ in range(20) for pos_words in PARTS_OF_SPEECH
    ).capitalize()


def tokens(text: str | None) -> list[str]:
    return [*words(text, lower=True), ""]


def get_unit_ids(model: ClassBigramModel, vocabulary: list[str]) -> list[int]:
    unit_by_word = dict(
        collect_rows(model.word_counts.where("unit is not null").select("word", "unit"))
    )
    return [
        unit_by_word.get(word, unit)
        for word, unit in zip(
            vocabulary, model.lexicon.look_up(pa.array(vocabulary))[0]
        )
    ]


def get_word_classes(model: ClassBigramModel, vocabulary: list[str]) -> list[int]:
    class_by_word = dict(
        collect_rows(
            model.word_counts.where("unit is not null").select("word", "word_class")
        )
    )
    lexicon_classes = model.unit_classes[
        model.lexicon.look_up(pa.array(vocabulary))[0]
    ].tolist()
    return [
        class_by_word.get(word, word_class)
        for word, word_class in zip(vocabulary, lexicon_classes)
    ]


@pytest.mark.parametrize("held_words", [0, 8, 10_000])
def test_scores_match_reference_for_any_in_memory_vocabulary_size(spark, held_words):
    train_rows = [*((n, generate_sentences(n)) for n in range(20)), *EDGE_CASE_ROWS]
    eval_rows = [*train_rows, (50, "the unseen Cat w17 w18")]
    model = fit_class_model(
        documents(spark, train_rows), classes=6, held_words=held_words, sweeps=2
    )

    vocabulary = sorted({token for _, text in eval_rows for token in tokens(text)})
    class_by_word = dict(zip(vocabulary, get_word_classes(model, vocabulary)))
    train_tokens = [token for _, text in train_rows for token in tokens(text)]
    counts = Counter(train_tokens)
    class_counts = Counter(class_by_word[token] for token in train_tokens)
    class_sizes = Counter(class_by_word[token] for token in counts)
    bigrams = Counter(
        (class_by_word[prev_token], class_by_word[token])
        for prev_token, token in zip(["", *train_tokens], train_tokens)
    )

    def log_probability(prev_token: str, token: str) -> float:
        source = class_by_word[prev_token]
        target = class_by_word[token]
        class_prior = (class_counts[target] + 1) / (len(train_tokens) + 6)
        emission = (
            (counts[token] + 1) / (class_counts[target] + class_sizes[target] + 1)
            if token
            else 1
        )
        return log10(
            (bigrams[source, target] + 6 * class_prior)
            / (class_counts[source] + 6)
            * emission
        )

    expected = []
    for doc_id, text in eval_rows:
        doc_tokens = tokens(text)
        score = sum(map(log_probability, ["", *doc_tokens], doc_tokens))
        unigram_score = sum(
            log10((counts[token] + 1) / (len(train_tokens) + len(counts) + 1))
            for token in doc_tokens
        )
        expected.append(
            (
                doc_id,
                len(doc_tokens),
                sum(t in counts for t in doc_tokens),
                score,
                10 ** (-score / len(doc_tokens)),
                unigram_score,
            )
        )
    assert (model.tokens, model.distinct) == (len(train_tokens), len(counts))
    assert_same_rows(score_texts(documents(spark, eval_rows), model), expected)
    assert np.allclose(model.transitions.sum(axis=1), 1)


def test_exchange_clustering_recovers_parts_of_speech(spark):
    model = fit_class_model(
        documents(spark, [(n, generate_sentences(n)) for n in range(60)]),
        classes=4,
        sweeps=8,
    )
    learned_classes = [
        set(model.unit_classes[model.lexicon.look_up(pa.array(pos_words))[0]])
        for pos_words in PARTS_OF_SPEECH
    ]
    assert sorted(map(tuple, learned_classes)) == [(1,), (2,), (3,)]
    scored_docs = score_texts(
        documents(spark, [(1, "the cat sees"), (2, "cat the sees")]), model
    )
    scores = dict(collect_rows(scored_docs.select("doc_id", "score")))
    assert scores[1] > scores[2] + 3


def test_large_vocabulary_words_are_clustered_individually_by_context(
    spark, monkeypatch
):
    # The synthetic words share a suffix, so only context distinguishes nouns from verbs.
    nouns, verbs = ([f"{prefix}{n}ing" for n in range(6000)] for prefix in "nv")
    texts = [
        *(f"the {noun}" for noun in nouns),
        *(f"{verb} it" for verb in verbs),
    ] * 8 + ["the scarceing"] * 7
    docs = documents(spark, list(enumerate(texts)))
    model = fit_class_model(docs, classes=8)
    assert len(set(get_unit_ids(model, [*nouns, *verbs]))) == 12_000
    assert len(set(get_unit_ids(model, ["scarceing", "unseening"]))) == 1
    assert not set(get_word_classes(model, nouns)) & set(get_word_classes(model, verbs))

    monkeypatch.setattr(word_classes, "_SHARD_TOKENS", 50_000)
    sharded_model = fit_class_model(docs, classes=8, held_words=100)
    assert get_unit_ids(sharded_model, [*nouns, *verbs]) == get_unit_ids(
        model, [*nouns, *verbs]
    )
    assert np.array_equal(
        sharded_model.unit_classes, model.unit_classes[: word_classes._LEADING_UNITS]
    )
    assert get_word_classes(sharded_model, [*nouns, *verbs]) == get_word_classes(
        model, [*nouns, *verbs]
    )
    assert np.array_equal(sharded_model.transitions, model.transitions)


def test_multi_hop_class_propagation_matches_broadcast(spark, monkeypatch):
    rows = [
        (
            n,
            f"{generate_sentences(n)} {generate_text(n, 300, vocabulary=900)} {generate_text(-n, 50, vocabulary=30)}",
        )
        for n in range(40)
    ]
    vocabulary = sorted({token for _, text in rows for token in tokens(text)})
    monkeypatch.setattr(word_classes, "_LEADING_UNITS", 1030)
    broadcast_model = fit_class_model(documents(spark, rows), classes=5, sweeps=2)

    monkeypatch.setattr(word_classes, "_SHARD_TOKENS", 2000)
    monkeypatch.setattr(sparse, "FAN_OUT", 3)
    monkeypatch.setattr(sparse, "_MERGE_CELLS", 500)
    sharded_model = fit_class_model(
        documents(spark, rows[::-1]), classes=5, held_words=20, sweeps=2
    )
    assert (
        len(sharded_model.unit_classes)
        <= 1045
        < 1800
        < len(broadcast_model.unit_classes)
    )
    assert get_word_classes(sharded_model, vocabulary) == get_word_classes(
        broadcast_model, vocabulary
    )
    assert_same_rows(
        score_texts(documents(spark, rows), sharded_model),
        collect_rows(score_texts(documents(spark, rows), broadcast_model)),
    )


def test_class_ties_are_broken_by_lowest_class_id():
    # With the unit removed, classes 2 and 3 tie, and both score higher than class 1.
    profile = np.array([4.0, 0, 0, 4])
    other_profile = np.array([0.0, 8, 8, 0])
    totals = np.array(
        [other_profile, other_profile + profile, 2 * profile, 2 * profile]
    )
    assert word_classes.exchange_units(
        np.array([other_profile, profile]), np.array([0, 1]), totals
    )[0].tolist() == [0, 2]
    assert word_classes.find_best_classes(
        profile[None], np.array([1]), totals
    ).tolist() == [2]


def test_batch_class_assignment_matches_single_unit_exchange():
    rng = np.random.default_rng(0)
    profiles = rng.poisson(rng.gamma(0.5, 8, (200, 12))).astype(float)
    assignments = rng.integers(1, 6, 200)
    totals = np.array(
        [profiles[assignments == class_id].sum(axis=0) for class_id in range(6)]
    )
    # The first unit is the end-of-text token, which is never reassigned.
    expected = [
        word_classes.exchange_units(profiles[[0, n]], assignments[[0, n]], totals)[0][1]
        for n in range(200)
    ]
    assert (
        word_classes.find_best_classes(profiles, assignments, totals).tolist()
        == expected
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir).toArrow().to_pandas()
    assert scores.held_out.tolist() == [
        crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores[~scores.held_out].n_tokens.sum()}
    held_out_scores = scores[scores.held_out]
    assert held_out_scores.n_known.sum() < held_out_scores.n_tokens.sum()
    assert (
        held_out_scores.score.sum() - held_out_scores.base_score.sum()
        > 0.1 * held_out_scores.n_tokens.sum()
    )


def test_scoring_works_without_training_data(spark):
    model = fit_class_model(documents(spark, []), classes=10)
    assert_same_rows(
        score_texts(documents(spark, [(1, "a b")]), model), [(1, 3, 0, -3.0, 10.0, 0.0)]
    )
    assert score_texts(documents(spark, []), model).isEmpty()
