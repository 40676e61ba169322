"""A document quality classifier using gradient-boosted trees, with whole-text statistics as its only features."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from arrivalcast.llm.boosting import GradientBoostedTrees, fit_boosted_trees
from arrivalcast.llm.text import (
    TokenizedTexts,
    get_bytes_and_offsets,
    iter_chunks,
    doc_id,
    select_id_and_text,
    split_words,
    sanitized_text,
)

QUALITY_THRESHOLD = 0.3

# The fraction of a text in each character class is a feature. All remaining bytes form one extra class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>",
    " \t",
    "\n",
)
_NGRAM_SIZES = (1, 2, 5)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> GradientBoostedTrees:
    """Train a model to predict ``labels.quality`` (0 or 1) from document text, joining on ``doc_id``.

    Null ids and other label values are ignored. Rows are deduplicated, and a document with both labels is an example
    of both classes. With no training examples, every score is 0.5.

    Args:
        max_examples: maximum number of labelled documents to train on, sampled by id hash. This limits the data
            broadcast and collected, and features are computed only for the sampled documents.
    """
    valid_labels_df = labels.select(
        doc_id().alias("doc_id"), col("quality").cast("double")
    ).filter("quality in (0, 1)")
    texts_df = select_id_and_text(docs)
    sort_keys = [xxhash64("doc_id"), "quality"]
    sampled_df = (
        valid_labels_df.join(texts_df, "doc_id", "left_semi")
        .distinct()
        .orderBy(*sort_keys)
        .limit(max_examples)
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            features = pa.array(list(extract_text_features(chunk["text"])))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "quality": chunk["quality"],
                    "statistics": features,
                }
            )

    schema = "doc_id long, quality double, statistics array<double>"
    features_df = texts_df.join(broadcast(sampled_df), "doc_id").mapInArrow(
        featurize, schema
    )
    examples = (
        features_df.distinct()
        .orderBy(*sort_keys, "statistics")
        .limit(max_examples)
        .toArrow()
    )
    num_features = extract_text_features(pa.array([""])).shape[1]
    samples = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    return fit_boosted_trees(samples, examples["quality"].to_numpy())


def score_quality(
    docs: DataFrame, model: GradientBoostedTrees, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` label (1 if ``score >= threshold``).

    Empty texts are scored like any other. Identical texts get the same score, and null or duplicate ids are preserved.
    """
    scored_df = docs.select(
        doc_id().alias("doc_id"), _score_column(model).alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: GradientBoostedTrees, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that `score_quality` classifies as positive. Preserves all columns and requires no shuffle."""
    return docs.filter(_score_column(model) >= threshold)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, covering length, character class ratios, word shape and repetition."""
    data, byte_offsets = get_bytes_and_offsets(texts)
    words = split_words(texts)
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    lines = TokenizedTexts(
        encoded.indices.to_numpy(), lines.offsets.to_numpy(), encoded.dictionary
    )
    word_counts = words.lengths()
    text_indices = np.repeat(np.arange(len(texts)), word_counts)

    def mean_over_words(vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        return np.bincount(
            text_indices, np.asarray(vocab_values, float)[words.ids], len(texts)
        ) / np.maximum(word_counts, 1)

    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    return np.column_stack(
        [
            word_counts,
            word_counts / lines.lengths(),
            _character_class_ratios(data, byte_offsets),
            mean_over_words(lengths),
            mean_over_words(lengths <= 3),
            mean_over_words(lengths >= 15),
            mean_over_words(pc.utf8_is_alpha(words.vocabulary)),
            mean_over_words(pc.utf8_is_upper(words.vocabulary)),
            mean_over_words(pc.utf8_is_title(words.vocabulary)),
            _ngram_repetition_ratios(lines, (1,)),
            _ngram_repetition_ratios(words, _NGRAM_SIZES),
        ]
    )


def _score_column(model: GradientBoostedTrees) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        model.predict(extract_text_features(chunk["text"]))
                        for chunk in chunks
                    ),
                ]
            )
        )

    return arrow_udf(score, "double")(sanitized_text())


def _character_class_ratios(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    byte_counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    class_counts = [
        byte_counts[:, list(char_class.encode())].sum(axis=1)
        for char_class in _CHARACTER_CLASSES
    ]
    sizes = np.diff(offsets)
    return (
        np.column_stack([*class_counts, sizes - sum(class_counts)])
        / np.maximum(sizes, 1)[:, None]
    )


def _ngram_repetition_ratios(
    tokens: TokenizedTexts, ngram_sizes: tuple[int, ...]
) -> np.ndarray:
    """For each text and n-gram size, return the repeats per token of all n-grams and of the most frequent one."""
    num_texts = len(tokens.bounds) - 1
    repeat_counts = []
    text_indices = np.repeat(np.arange(num_texts), tokens.lengths())
    remaining = tokens.bounds[1:][text_indices] - np.arange(len(text_indices))
    index_bits = num_texts.bit_length()
    ids = tokens.ids.astype(np.uint64)
    hashes = np.zeros(len(ids), np.uint64)
    for n in range(1, max(ngram_sizes) + 1):
        hashes = ((hashes ^ hashes >> np.uint64(29)) + np.roll(ids, 1 - n)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        if n in ngram_sizes:
            keys = text_indices.astype(np.uint64) << np.uint64(
                64 - index_bits
            ) | hashes >> np.uint64(index_bits)
            keys, counts = np.unique(keys[remaining >= n], return_counts=True)
            text_index = (keys[counts > 1] >> np.uint64(64 - index_bits)).astype(
                np.int64
            )
            repeats = counts[counts > 1] - 1
            max_repeats = np.zeros(num_texts, np.int64)
            np.maximum.at(max_repeats, text_index, repeats)
            repeat_counts += [np.bincount(text_index, repeats, num_texts), max_repeats]
    return np.column_stack(repeat_counts) / np.maximum(tokens.lengths(), 1)[:, None]
