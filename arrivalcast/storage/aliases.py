"""Read files through aliases, including files that Spark treats as hidden.

Spark's readers skip files whose names start with ``_``. A Hadoop ViewFs mount table aliases these files for the
duration of one read. Spark's native scan then reads them in place, split by byte range and within the JVM, from any
storage backend and with the same credentials it uses for other files.
"""

from collections.abc import Mapping
from pathlib import PurePosixPath
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from arrivalcast.storage.scratch import session_settings

_VIEW_OPTIONS = {
    # Expose each alias as the file itself rather than as a symlink.
    "fs.viewfs.mount.links.as.symlinks": "false",
    # Every mount table would otherwise open its own connections to the storage backend.
    "fs.viewfs.enable.inner.cache": "false",
}
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_by_alias(
    spark: SparkSession, paths: Mapping[str, str], file_format: str = "text"
) -> DataFrame:
    """Read one or more files, adding each file's ``key`` and the start offset of each row's split as ``block``.

    Args:
        paths: a mapping from caller-defined key to fully qualified file path.
        file_format: the Spark data source format of the files.
    """
    mount_table = uuid4().hex
    links = {
        f"fs.viewfs.mounttable.{mount_table}.link./{_make_alias(*item)}": quote(
            item[1], "/:@"
        )
        for item in paths.items()
    }
    # Using SQL passes all options to the JVM in one call. None of them contains characters that need escaping.
    options = ", ".join(
        f"'{name}' = '{value}'" for name, value in (_VIEW_OPTIONS | links).items()
    )
    key_expr = "string(unhex(substring_index(_metadata.file_name, '.', 1)))"
    query = f"SELECT *, {key_expr} AS key, _metadata.file_block_start AS block FROM {file_format}.`viewfs://{mount_table}/*`"
    # Cap listing parallelism: Spark would otherwise run one task per file, each receiving the whole mount table.
    with session_settings(
        spark, {_LISTING_TASKS: str(spark.sparkContext.defaultParallelism)}
    ):
        return spark.sql(f"{query} WITH ({options})")


def _make_alias(key: str, path: str) -> str:
    """Hex-encode ``key`` as a file name, keeping the extension so Spark can detect the compression codec."""
    extension = PurePosixPath(path).suffix
    return key.encode().hex() + (
        extension if extension[1:].isalnum() and extension.isascii() else ""
    )
