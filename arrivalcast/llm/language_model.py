"""A class-based bigram language model (Brown et al., 1992) for scoring texts by likelihood and perplexity.

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

A text is tokenized into ASCII-lowercased words followed by an end token. Every word has its own count and emission
probability. Every word with at least eight occurrences is also its own clustering unit, regardless of vocabulary size.
Less frequent words have too few contexts for that, so they are grouped into units by suffix, which also gives
out-of-vocabulary words a class.

Every task receives a lexicon of the frequent words and resolves bigrams of two such words map-side. Only the
remaining *rare* words are emitted, each with its two neighbours, to be joined with the vocabulary in Spark. Texts are
never shuffled or reassembled, and the result does not depend on the lexicon size.
"""

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    inline,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arrivalcast.llm.frames import as_table, with_prefix_sum, working_tables
from arrivalcast.llm.sparse import PACKED_SCHEMA, Counts, CountCombiner
from arrivalcast.llm.text import (
    CHUNK_BYTES,
    TokenizedTexts,
    lengths_to_offsets,
    iter_chunks,
    select_id_and_text,
    split_words,
    sanitized_text,
)
from arrivalcast.llm.word_classes import END, Shards, cluster_units

_END_TOKEN = ""
_SUFFIX_LENGTH = 3
_SUFFIX_BUCKETS = 1024
_FIRST_WORD_UNIT = 1 + _SUFFIX_BUCKETS
# Words are bucketed by frequency level, floor(4 * log2(count)). Level 12 corresponds to eight occurrences.
_OWN_UNIT_LEVEL = 12
_SIEVE_BITS_PER_WORD, _MOST_SIEVE_BITS = 32, 2**26
# One occurrence of a rare word. A code is a unit id in training and a class id in scoring; see `_Bigrams`.
_RARE_OCCURRENCE_SCHEMA = (
    "struct<word string, code int, before int, after int, next_word string>"
)


class Lexicon(NamedTuple):
    """A lookup table of frequent words with their counts and units, sent to every task."""

    words: pa.Array
    counts: np.ndarray
    units: np.ndarray

    def look_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit and count. Words not in the lexicon get their suffix unit and a count of 0."""
        indices = (
            pc.index_in(vocabulary, value_set=self.words.cast(vocabulary.type))
            .fill_null(-1)
            .to_numpy()
        )
        in_lexicon = indices >= 0
        units, counts = np.zeros((2, len(indices)), np.int64)
        units[in_lexicon], counts[in_lexicon] = (
            self.units[indices[in_lexicon]],
            self.counts[indices[in_lexicon]],
        )
        units[~in_lexicon] = _get_suffix_units(vocabulary.filter(~in_lexicon))
        return units, counts


class ClassBigramModel(NamedTuple):
    """A fitted model. Only ``word_counts`` grows with the vocabulary, and it stays distributed in Spark.

    Attributes:
        word_counts: ``word`` and ``n`` for every training token. The end token is the empty string. ``unit`` and
            ``word_class`` are set for words that have their own unit but are not in the ``lexicon``.
        tokens, distinct: the total and distinct counts of training tokens.
        unit_classes: the class of each unit returned by the ``lexicon``.
        transitions: the probability of each class (column) given the previous class (row).
        emission_totals: the per-class denominators for add-one smoothing: P(word | class) = (count + 1) / total.
            Every class except the end token's reserves one pseudocount for an unseen word.
    """

    word_counts: DataFrame
    tokens: int
    distinct: int
    lexicon: Lexicon
    unit_classes: np.ndarray
    transitions: np.ndarray
    emission_totals: np.ndarray


class _Sieve(NamedTuple):
    """A size-capped, single-hash Bloom filter: no false negatives, and few false positives unless the set is huge."""

    bits: np.ndarray

    @classmethod
    def of(cls, words: DataFrame, n_words: int) -> "_Sieve":
        bits = np.zeros(
            1 + min(_SIEVE_BITS_PER_WORD * n_words, _MOST_SIEVE_BITS) // 64, np.int64
        )
        bit_indices = words.select(
            (F.crc32(col("word").cast("binary")) % (64 * len(bits))).alias("slot")
        )
        bitmasks = (
            bit_indices.groupBy(expr("slot div 64"))
            .agg(expr("bit_or(shiftleft(1L, int(slot % 64)))"))
            .toArrow()
        )
        bits[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
        return cls(bits)

    def passes(self, words: pa.Array) -> np.ndarray:
        encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        bit_indices = np.fromiter(map(crc32, encoded), np.int64, len(encoded)) % (
            64 * len(self.bits)
        )
        return ((self.bits[bit_indices // 64] >> (bit_indices % 64)) & 1) == 1


class _Bigrams(NamedTuple):
    """The bigrams of a batch of texts. Each is either resolved map-side or assigned to exactly one rare occurrence.

    Attributes:
        codes: the code of each token. A rare word uses its suffix code unless `_with_word_codes` later overrides it.
        settled: a mask of resolved bigrams, true where neither the token nor the previous token is rare.
        occurrences: for each text, one `_RARE_OCCURRENCE_SCHEMA` struct per rare token. It covers the bigram with the
            next code (``after``), and the bigram with the previous code (``before``) unless that token is also rare.
            ``next_word`` is set if the next token is rare.
    """

    codes: np.ndarray
    settled: np.ndarray
    occurrences: pa.ListArray

    @classmethod
    def of(
        cls, tokens: TokenizedTexts, word_codes: np.ndarray, is_rare_word: np.ndarray
    ) -> "_Bigrams":
        codes = word_codes.astype(np.int32)[tokens.ids]
        is_rare = (is_rare_word & (word_codes != END))[tokens.ids]
        positions = np.flatnonzero(is_rare)
        fields = {
            "word": tokens.vocabulary.take(tokens.ids[positions]),
            "code": codes[positions],
            "before": pa.array(codes[positions - 1], mask=is_rare[positions - 1]),
            "after": codes[positions + 1],
            "next_word": tokens.vocabulary.take(
                pa.array(tokens.ids[positions + 1], mask=~is_rare[positions + 1])
            ),
        }
        occurrences = pa.ListArray.from_arrays(
            lengths_to_offsets(is_rare)[tokens.bounds],
            pa.record_batch(fields).to_struct_array(),
        )
        return cls(codes, ~(is_rare | np.roll(is_rare, 1)), occurrences)


def fit_class_model(
    docs: DataFrame, classes: int = 64, held_words: int = 2**18, sweeps: int = 5
) -> ClassBigramModel:
    """Count the tokens and bigrams of ``docs`` and cluster the words. Duplicate rows all count, and ids are ignored.

    With no training rows, class probabilities are uniform. Tie-breaking is independent of row order: words with equal
    counts are processed in byte order, and the lowest class id is chosen among equally good classes.

    Args:
        held_words: the maximum size of the lexicon sent to every task. Other words are joined, with the same result.
    """
    if classes < 2 or held_words < 0:
        raise ValueError(
            "there must be two classes or more, and held_words must not be negative"
        )
    texts = docs.select(sanitized_text().alias("text"))
    counts = texts.mapInArrow(_count_words, "word string, ending int, n long")
    counts = counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))
    counts = as_table(counts.withColumn("level", floor(4 * log2("n"))), "word-counts")

    summary = counts.groupBy("level", "ending").agg(F.count("*"), F.sum("n")).toArrow()
    levels, suffix_units, n_words, n_tokens = (
        column.to_numpy() for column in summary.columns
    )
    cumulative_words = np.cumsum(np.bincount(levels, n_words)[::-1])[::-1]
    in_lexicon = (
        col("level") >= int(np.count_nonzero(cumulative_words > held_words))
    ) | (col("ending") == END)
    lexicon = _build_lexicon(counts.where(in_lexicon).toArrow())

    uses_suffix = levels < _OWN_UNIT_LEVEL
    needs_join = ~in_lexicon & (col("level") >= _OWN_UNIT_LEVEL)
    n_units = _FIRST_WORD_UNIT + int(
        n_words[~uses_suffix & (suffix_units != END)].sum()
    )
    n_lexicon_units = max(_FIRST_WORD_UNIT, int(lexicon.units.max(initial=0)) + 1)
    word_units = _with_units(counts.where(needs_join), n_lexicon_units)
    shards = Shards.for_corpus(n_units, int(n_tokens.sum()), n_lexicon_units)
    with working_tables(docs.sparkSession, "bigrams") as materialize:
        bigrams = materialize(
            _count_resolved_bigrams(
                texts, lexicon, _Sieve.of(word_units, n_units - n_lexicon_units), shards
            )
        )
        packed_counts = (
            bigrams.where("pack is not null")
            .select("pack.*")
            .union(materialize(_count_rare_bigrams(bigrams, word_units, shards)))
        )
        unit_classes, lexicon_classes, class_bigrams = cluster_units(
            packed_counts, shards, classes, sweeps
        )
    word_classes = as_table(word_units.join(unit_classes, "unit"), "word-classes")
    word_counts = (
        counts.where(~needs_join)
        .select("word", "n")
        .unionByName(word_classes, allowMissingColumns=True)
    )

    words_per_class = np.bincount(
        lexicon_classes[suffix_units[uses_suffix]], n_words[uses_suffix], classes
    )
    for word_class, count in (
        unit_classes.where(f"unit >= {_FIRST_WORD_UNIT}")
        .groupBy("word_class")
        .count()
        .collect()
    ):
        words_per_class[word_class] += count
    tokens_per_class = class_bigrams.sum(axis=0)
    emission_totals = tokens_per_class + words_per_class + 1
    emission_totals[END] = tokens_per_class[END] + 1
    # Smooth each row towards the class unigram distribution, with a prior weight of one token per class.
    smoothed = (
        class_bigrams + classes * (tokens_per_class + 1) / (tokens_per_class + 1).sum()
    )
    transitions = smoothed / smoothed.sum(axis=1, keepdims=True)
    totals = int(n_tokens.sum()), int(n_words.sum())
    return ClassBigramModel(
        word_counts, *totals, lexicon, lexicon_classes, transitions, emission_totals
    )


def score_texts(docs: DataFrame, model: ClassBigramModel) -> DataFrame:
    """Score each row independently, even if its id is null or duplicated. An empty text is a single end token.

    Returns:
        ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10 probability of the
        text), per-token ``perplexity``, and ``base_score`` from an add-one unigram baseline.
    """
    transition_scores = np.log10(model.transitions / model.emission_totals)
    resolved_scores = _score_resolved_tokens(
        select_id_and_text(docs), model.lexicon, model.unit_classes, transition_scores
    )
    resolved_scores = as_table(
        resolved_scores.withColumn("row", monotonically_increasing_id()), "scores"
    )
    rare_scores = _score_rare_tokens(
        resolved_scores.select("row", inline("rare")),
        model.word_counts,
        transition_scores,
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("n_tokens", "n_known", "count_score", "class_score")
    )
    partial_scores = resolved_scores.drop("rare").unionByName(
        rare_scores, allowMissingColumns=True
    )
    scored = partial_scores.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *sums)

    count_score = col("count_score")
    score = count_score + col("class_score")
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        (
            count_score
            - col("n_tokens") * log10(lit(model.tokens + model.distinct + 1))
        ).alias("base_score"),
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts and append an end token to each, which also serves as the start token of the next text."""
    ids, offsets, vocabulary = split_words(pc.ascii_lower(texts))
    full_vocabulary = pa.concat_arrays(
        [vocabulary, pa.array([_END_TOKEN], vocabulary.type)]
    )
    return TokenizedTexts(
        np.insert(ids, offsets[1:], len(vocabulary)),
        offsets + np.arange(len(offsets)),
        full_vocabulary,
    )


def _get_suffix_units(words: pa.Array) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH).dictionary_encode()
    distinct = suffixes.dictionary.to_numpy(zero_copy_only=False)
    units = [
        END if suffix == _END_TOKEN else 1 + crc32(suffix.encode()) % _SUFFIX_BUCKETS
        for suffix in distinct
    ]
    return np.array(units, np.int32)[suffixes.indices.to_numpy()]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, 3 * CHUNK_BYTES):
        ids, _, vocabulary = _tokenize(chunk["text"])
        yield pa.record_batch(
            {
                "word": vocabulary,
                "ending": _get_suffix_units(vocabulary),
                "n": np.bincount(ids),
            }
        )


def _build_lexicon(word_counts: pa.Table) -> Lexicon:
    word_counts = word_counts.sort_by([("n", "descending"), ("word", "ascending")])
    units = word_counts["ending"].to_numpy().astype(np.int64)
    has_own_unit = (word_counts["level"].to_numpy() >= _OWN_UNIT_LEVEL) & (units != END)
    units[has_own_unit] = _FIRST_WORD_UNIT + np.arange(np.count_nonzero(has_own_unit))
    return Lexicon(
        word_counts["word"].combine_chunks(), word_counts["n"].to_numpy(), units
    )


def _with_units(counts: DataFrame, first_unit: int) -> DataFrame:
    """Assign unit ids from ``first_unit`` in `_build_lexicon` order, so they do not depend on the lexicon size."""
    ranked = with_prefix_sum(
        counts.withColumn("rarity", -col("n")), "rank", lit(1), ["rarity", "word"]
    )
    return as_table(
        ranked.select(
            "word", "n", (col("rank") + first_unit).cast("int").alias("unit")
        ),
        "word-units",
    )


def _with_word_codes(occurrences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join occurrences with the ``vocabulary``, replacing suffix codes with word codes (``own``) where available.

    Words outside the lexicon each make up a small share of the training tokens, which limits join skew. Skew from a
    word that is frequent only in the scored texts is left to adaptive query execution.
    """
    next_codes = vocabulary.where("own is not null").select(
        col("word").alias("next_word"), "own"
    )
    with_next_word = occurrences.where("next_word is not null").join(
        next_codes, "next_word", "left"
    )
    with_next_word = with_next_word.withColumn("after", coalesce("own", "after")).drop(
        "own"
    )
    occurrences = (
        occurrences.where("next_word is null")
        .unionByName(with_next_word)
        .drop("next_word")
    )
    return occurrences.join(vocabulary, "word", "left").withColumn(
        "code", coalesce("own", "code")
    )


def _count_resolved_bigrams(
    texts: DataFrame, lexicon: Lexicon, bloom_filter: _Sieve, shards: Shards
) -> DataFrame:
    """Count resolved bigrams in one pass. Each row holds either packed counts (``pack``) or a text's ``rare`` words.

    A word in neither the lexicon nor the ``bloom_filter`` must use its suffix unit, so it is also resolved here.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        combiner = CountCombiner(shards.contexts())
        for chunk in iter_chunks(batches):
            tokens = _tokenize(chunk["text"])
            units, counts = lexicon.look_up(tokens.vocabulary)
            is_rare_word = counts == 0
            is_rare_word[counts == 0] = bloom_filter.passes(
                tokens.vocabulary.filter(counts == 0)
            )
            codes, is_resolved, occurrences = _Bigrams.of(tokens, units, is_rare_word)
            yield build_batch("rare", occurrences)
            for packed_counts in combiner.add(
                shards.count_bigrams(np.roll(codes, 1)[is_resolved], codes[is_resolved])
            ):
                yield build_batch("pack", packed_counts.to_struct_array())
        for packed_counts in combiner.finish():
            yield build_batch("pack", packed_counts.to_struct_array())

    def build_batch(column: str, values: pa.Array) -> pa.RecordBatch:
        return pa.record_batch(
            {field.name: pa.nulls(len(values), field.type) for field in arrow_schema}
            | {column: values}
        )

    schema = StructType.fromDDL(
        f"pack struct<{PACKED_SCHEMA}>, rare array<{_RARE_OCCURRENCE_SCHEMA}>"
    )
    arrow_schema = to_arrow_schema(schema)
    return texts.mapInArrow(count_partition, schema)


def _count_rare_bigrams(
    bigrams: DataFrame, word_units: DataFrame, shards: Shards
) -> DataFrame:
    """Return packed counts of the bigrams that `_count_resolved_bigrams` deferred as rare occurrences."""

    def count_batch(batch: pa.RecordBatch) -> Counts:
        before, code, after = (
            column.fill_null(-1).to_numpy() for column in batch.columns
        )
        return shards.count_bigrams(
            np.append(before[before >= 0], code), np.append(code[before >= 0], after)
        )

    occurrences = bigrams.select(inline("rare"))
    vocabulary = word_units.withColumnRenamed("unit", "own")
    units = _with_word_codes(occurrences, vocabulary).select("before", "code", "after")
    return units.mapInArrow(
        lambda batches: CountCombiner(shards.contexts()).send(
            map(count_batch, batches)
        ),
        PACKED_SCHEMA,
    )


def _score_resolved_tokens(
    texts: DataFrame,
    lexicon: Lexicon,
    unit_classes: np.ndarray,
    transition_scores: np.ndarray,
) -> DataFrame:
    """Return each text's partial scores computed from the lexicon alone, along with its ``rare`` occurrences."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            tokens = _tokenize(chunk["text"])
            (units, counts), starts = (
                lexicon.look_up(tokens.vocabulary),
                tokens.bounds[:-1],
            )
            classes, is_resolved, occurrences = _Bigrams.of(
                tokens, unit_classes[units], counts == 0
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": tokens.lengths(),
                    "n_known": np.add.reduceat(
                        (counts > 0)[tokens.ids], starts, dtype=np.int64
                    ),
                    "count_score": np.add.reduceat(
                        np.log10(counts + 1.0)[tokens.ids], starts
                    ),
                    "class_score": np.add.reduceat(
                        transition_scores[np.roll(classes, 1), classes] * is_resolved,
                        starts,
                    ),
                    "rare": occurrences,
                }
            )

    score_fields = "n_tokens long, n_known long, count_score double, class_score double"
    return texts.mapInArrow(
        score_partition,
        f"doc_id long, {score_fields}, rare array<{_RARE_OCCURRENCE_SCHEMA}>",
    )


def _score_rare_tokens(
    occurrences: DataFrame, word_counts: DataFrame, transition_scores: np.ndarray
) -> DataFrame:
    """Compute each rare occurrence's contribution to the scores of its ``row``."""
    sources, targets = np.indices(transition_scores.shape, np.int32).reshape(2, -1)
    # One row per ordered pair of classes.
    transitions = occurrences.sparkSession.createDataFrame(
        pa.table(
            {"source": sources, "target": targets, "step": transition_scores.ravel()}
        )
    )
    with_classes = _with_word_codes(
        occurrences, word_counts.select("word", "n", col("word_class").alias("own"))
    )
    with_incoming = with_classes.join(
        broadcast(transitions.toDF("before", "code", "entering")),
        ["before", "code"],
        "left",
    )
    return with_incoming.join(
        broadcast(transitions.toDF("code", "after", "leaving")),
        ["code", "after"],
        "left",
    ).select(
        "row",
        col("n").isNotNull().cast("long").alias("n_known"),
        log10(col("n") + 1).alias("count_score"),
        (zeroifnull("entering") + col("leaving")).alias("class_score"),
    )
