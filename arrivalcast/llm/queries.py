"""Corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` (doc_id, text, source), ``labels.parquet`` (doc_id, quality) and
``embeddings.parquet`` (vec_id, embedding, label). Large outputs, such as token ids and texts, are reported as digests.
"""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    count,
    crc32,
    floor,
    get,
    lit,
    lower,
    posexplode,
    sha2,
    size,
    struct,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    xxhash64,
    zip_with,
)

from arrivalcast.llm import (
    classifier,
    jaccard,
    language_model,
    licenses,
    lines,
    mixing,
    neighbours,
    packing,
    quantizer,
    rules,
    secret_scan,
    substrings,
    whitening,
)
from arrivalcast.llm.boosting import GradientBoostedTrees
from arrivalcast.llm.frames import as_table, join_salted
from arrivalcast.llm.text import sanitized_text, extract_words
from arrivalcast.llm.vectors import finite_vector
from arrivalcast.operators.partitioning import with_columns_once

# Source weights cycle through 3, 1 and 2. The total budget is 1.5x the corpus, with at most two copies of any source.
MIX_PARAMS = {"weights": (3, 1, 2), "budget": 1.5, "max_copies": 2}


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(spark: SparkSession, data_dir: str) -> GradientBoostedTrees:
    """Train the quality classifier on 80% of the labels, holding out the rest for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return classifier.fit_quality_model(read_table(spark, data_dir), train_labels)


def build_packing_layout(docs: DataFrame, output: str | None = None) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum in place of its token ids.

    Args:
        output: New directory to write the result of `packing.assemble_sequences` to. If omitted, the token ids are
            dropped before the shuffle.
    """
    pieces = packing.cut_pieces(docs).withColumn("ids_crc32", crc32("ids"))
    if output is None:
        return packing.pack_pieces(pieces.drop("ids"))
    packed = as_table(packing.pack_pieces(pieces), "placed")
    packing.assemble_sequences(packed).write.parquet(output)
    return packed.drop("ids")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_layout` on all documents, using 2,048-token sequences."""
    return build_packing_layout(read_table(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class-based bigram model, holding out one seventh of them from training."""
    docs = read_table(spark, data_dir)
    is_held_out = _in_fold(2, 7)
    model = language_model.fit_class_model(docs.filter(~is_held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard.jaccard_components(read_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under `MIX_PARAMS`."""
    return mixing.plan_mix(read_table(spark, data_dir), **MIX_PARAMS)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans, keeping the first occurrence, and return word counts and a digest per document."""
    deduplicated = substrings.remove_duplicate_spans(read_table(spark, data_dir))
    return with_columns_once(deduplicated, {"kept": extract_words("text")}).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, failure bitmask, and results under the base and current policies."""
    rule_results = as_table(rules.evaluate_rules(read_table(spark, data_dir)), "ledger")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    policy_results = rules.apply_policy(rule_results).withColumn(
        "base_failed", ~rules.BASE_POLICY.keeps()
    )
    return policy_results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failure_bits", "policy_version"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the model from `train_quality_model`, flagging those held out from training."""
    scores = classifier.score_quality(
        read_table(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each vector whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search_index(
        neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest of the pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return concat_ws(",", span_strings)

    return secret_scan.find_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared license, if any, and a comma-separated list of all licenses it mentions."""
    return licenses.scan_licenses(read_table(spark, data_dir)).withColumn(
        "licenses", concat_ws(",", "licenses")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's first 32 whitened components, one per row, with their explained variance ratios.

    Values are first scaled by 64, floored and offset by 1,000,000, so only mean-centred arithmetic retains precision.
    ``n`` is the vector count. ``deviation`` is ``n`` squared times a vector's squared distance from the mean, as an
    exact integer, or null on 64-bit overflow.
    """
    shifted_embedding = transform(
        finite_vector(), lambda value: floor(64 * value).cast("double") + 1_000_000
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", shifted_embedding.alias("embedding")
    )
    whitened, model, identity_error = whitening.whiten(vectors, components=32)

    n = lit(model.moments.weight).cast("long")
    sums = lit(model.moments.sums).try_cast("array<long>")
    int_embedding = col("embedding").try_cast("array<long>")
    diffs = zip_with(
        int_embedding,
        sums,
        lambda value, total: try_subtract(try_multiply(n, value), total),
    )
    deviation = aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    with_deviation = whitened.select("vec_id", deviation.alias("deviation"), "whitened")
    return with_deviation.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained), "place").alias("explained"),
        lit(identity_error).alias("identity_error"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents and return line counts and a digest per document.

    A long line that occurs in at least three documents is kept only in the one with the highest id.
    """
    deduplicated = lines.deduplicate_lines(read_table(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(sanitized_text(), 256).alias("kept_sha256"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's 16-byte code and quantization error, its label's total error, and a codebook digest."""
    vectors = read_table(spark, data_dir, "embeddings")
    model = quantizer.fit_quantizer(vectors)
    # Wrap the label in a struct to make the join key null-safe.
    encoded = quantizer.encode_vectors(vectors, model).withColumn(
        "kind", struct("label")
    )
    encoded = as_table(
        encoded.select("vec_id", "code", "error", "kind"), "codes"
    ).filter("code is not null")
    label_stats = encoded.groupBy("kind").agg(
        try_sum("error").alias("label_error"), count("*").alias("rows")
    )
    digest = sha256(",".join(map(str, model.codebooks.ravel())).encode()).hexdigest()
    return join_salted(
        encoded,
        as_table(label_stats, "labels"),
        "kind",
        "rows",
        xxhash64("vec_id"),
        "inner",
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by hashing only ``doc_id``, so folds match across tables. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
