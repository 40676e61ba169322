"""Save and load fitted whitening and quantizer models as Parquet tables.

Stored codes cannot be decoded without their codebooks, and new vectors are only comparable with whitened ones when
projected onto the same axes. Models round-trip exactly, including those fitted on empty input. Model size depends
only on the dimensions, not on the number of vectors.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from arrivalcast.llm.quantizer import Quantizer
from arrivalcast.llm.whitening import Moments, Whitening
from arrivalcast.storage.files import escape_glob
from arrivalcast.storage.tables import create_local_dataframe

_SCHEMA = "name string, shape array<int>, piece int, numbers array<double>"
# Arrays are chunked because a covariance matrix with a few thousand dimensions is too large for one row.
_NUMBERS_PER_PIECE = 2**16


def save_whitening(spark: SparkSession, model: Whitening, path: str) -> None:
    """Write ``model`` to a new directory at ``path``."""
    _save_arrays(
        spark,
        path,
        axes=model.axes,
        variances=model.variances,
        **model.moments._asdict(),
    )


def load_whitening(spark: SparkSession, path: str) -> Whitening:
    weight, sums, covariance, axes, variances = _load(
        spark, path, *Moments._fields, "axes", "variances"
    )
    return Whitening(Moments(int(weight), sums, covariance), axes, variances)


def save_quantizer(spark: SparkSession, model: Quantizer, path: str) -> None:
    """Write ``model`` to a new directory at ``path``. Its entries are below 2**32, so doubles store them exactly."""
    _save_arrays(spark, path, **model._asdict())


def load_quantizer(spark: SparkSession, path: str) -> Quantizer:
    codebooks, length, scale = _load(spark, path, *Quantizer._fields)
    return Quantizer(codebooks.astype(np.int64), int(length), float(scale))


def _save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    rows = []
    for name, array in arrays.items():
        chunks = np.array_split(
            np.ravel(array).astype(float), 1 + np.size(array) // _NUMBERS_PER_PIECE
        )
        rows += [
            (name, np.shape(array), index, chunk) for index, chunk in enumerate(chunks)
        ]
    create_local_dataframe(spark, rows, _SCHEMA).write.parquet(path)


def _load(spark: SparkSession, path: str, *names: str) -> list[np.ndarray]:
    table = (
        spark.read.schema(_SCHEMA)
        .parquet(escape_glob(path))
        .filter("name is not null")
        .toArrow()
        .sort_by("piece")
    )
    if set(table["name"].to_pylist()) != set(names):
        raise ValueError(f"{path} does not hold a model of this kind")
    return [_assemble_array(table.filter(pc.field("name") == name)) for name in names]


def _assemble_array(chunks: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(chunks["numbers"])
        .to_numpy()
        .reshape(chunks["shape"][0].as_py())
    )
