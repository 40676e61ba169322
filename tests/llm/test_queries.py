import re

import duckdb
import pytest
from pyspark.sql.functions import col, lit

from arrivalcast.llm import (
    classifier,
    packing,
    queries,
    queries_sql,
    rules,
    secret_scan,
)
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
        (queries.quality_rules, queries_sql.QUALITY_RULES),
        (queries.line_dedup, queries_sql.LINE_DEDUP),
        (queries.vector_codes, queries_sql.VECTOR_CODES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    expected = connection.execute(sql)
    result_df = query(spark, sample_dir)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df, expected.fetchall())


def test_per_document_scans_do_not_shuffle(spark, sample_dir, capsys):
    rules.evaluate_rules(queries.read_table(spark, sample_dir)).explain()
    queries.license_matches(spark, sample_dir).explain()
    assert not re.search("Exchange|Python|Arrow|Pandas", capsys.readouterr().out)
    queries.secret_spans(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("scan(") == 1


def test_invalid_utf8_bytes_are_read_as_replacement_characters(spark, sample_dir):
    invalid_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a \xff b").cast("string").alias("text")
    )
    sanitized_df = invalid_df.withColumn("text", lit("a � b"))
    model = queries.train_quality_model(spark, sample_dir)
    for transform in (
        packing.cut_pieces,
        secret_scan.find_secrets,
        lambda df: classifier.score_quality(df, model),
    ):
        assert collect_rows(transform(invalid_df)) == collect_rows(
            transform(sanitized_df)
        )
