"""Small synthetic corpora and helpers for computing expected test results."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "Size",
    "score",
    "copy",
    "copies",
    "words",
    "spans",
    "start",
    "length",
    "original",
    "a.b`c",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER) if lower else text or ""
    )


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced by new ones."""
    tokens, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"x{rng.randrange(10**9)}"
    return " ".join(tokens)


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "One"),
    (904, "  É é ß İ 😀 \x00 \x1c\x85 ONE\n"),
    (905, generate_text(905, 40)),
    (905, generate_text(905, 40)),
    (906, generate_text(906, 30)),
    (906, generate_text(907, 30)),
    (None, generate_text(908, 30)),
    (None, None),
    (-(2**62), generate_text(909, 25)),
    (2**62, generate_text(910, 30_000)),
]

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [9.0, None, 9.0],
    [9.0, float("nan"), 9.0],
    [9.0, -float("inf"), 9.0],
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns that test for name collisions."""
    return (
        spark.createDataFrame(list(rows), schema)
        .coalesce(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )
