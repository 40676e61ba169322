"""Quarantine registrations that would otherwise be silently dropped from the counts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from arrivalcast.operators.cleaning import with_reject_reason
from arrivalcast.settings import HistoryWindow
from arrivalcast.storage.files import FileSystem
from arrivalcast.storage.scratch import write_table

ACCEPTED, QUARANTINED = "accepted", "quarantined"


class QuarantineResult(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def validate_and_split_registrations(
    registrations: DataFrame, sites: Sequence[str], window: HistoryWindow, path: str
) -> QuarantineResult:
    """Write accepted and rejected rows, with all their columns, to two tables under the new directory ``path``.

    The tables are stored in ``outcome=accepted`` and ``outcome=quarantined``. Rejected rows include a ``reason``.
    Raises if their combined row count does not match the input.
    """
    if FileSystem(registrations.sparkSession, path).exists(path):
        raise AnalysisException(f"Path {path} already exists.")
    validated = with_reject_reason(registrations, sites, window)
    is_rejected = col("reason").isNotNull()
    # Write each table in its own pass, since partitioning the write by outcome would sort all rows in each task.
    accepted = write_table(validated.filter(~is_rejected), f"{path}/outcome={ACCEPTED}")
    quarantined = write_table(
        validated.filter(is_rejected), f"{path}/outcome={QUARANTINED}"
    )

    counts = {ACCEPTED: accepted.count(), QUARANTINED: quarantined.count()}
    if sum(counts.values()) != (expected := registrations.count()):
        raise RuntimeError(
            f"{expected} registrations went in, but {counts} were stored in {path}"
        )
    return QuarantineResult(accepted.drop("reason"), quarantined)
