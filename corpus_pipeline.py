"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: the session, the previous stage's output, and the directory containing
``documents.parquet`` and ``labels.parquet``. All stages except the last preserve their input columns, including any
extra ones. Null text is treated as empty, long text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from arrivalcast.llm import classifier, jaccard, mixing, queries, secret_scan
from arrivalcast.llm.frames import as_table, unique_column_name


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Scores depend only on the text, so duplicates are all kept or all dropped, regardless of id. The threshold is
    inclusive.
    """
    return classifier.filter_by_quality(
        docs, queries.train_quality_model(spark, sf_dir)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the smallest id in each group.

    Null ids sort last, and ties are broken by a hash of the text. Texts with no words never match another text.
    """
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for modified texts. No rows are dropped."""
    original_hash_col = unique_column_name(docs, "original")
    redacted = secret_scan.redact_secrets(
        docs.withColumn(original_hash_col, xxhash64("text"))
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        is_unchanged = col(original_hash_col) == xxhash64("text")
        redacted = redacted.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length)
        )
    return redacted.drop(original_hash_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target. Upsampled documents yield multiple rows with the same id."""
    return mixing.mix_sources(docs, **queries.MIX_PARAMS)


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Pack all rows, including duplicates and rows with null ids, into sequences of 2,048 tokens.

    Longer texts are split into chunks. Returns the position of each chunk and writes the sequences to ``output``,
    if given.
    """
    return queries.build_packing_layout(docs, output)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    Args:
        output: a new directory for the training data, written as one row of token ids per sequence.
    """
    docs = queries.read_table(spark, sf_dir)
    for name, stage in STAGES:
        options = {"output": output} if stage is pack_sequences else {}
        docs = as_table(stage(spark, docs, sf_dir, **options), name)
    return docs
