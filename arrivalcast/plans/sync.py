"""Keep hourly counts in sync with an inbound folder as extracts are added, updated and deleted."""

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from arrivalcast.operators.cleaning import clean_registrations, filter_to_history_window
from arrivalcast.schemas import CELL_KEYS, CELL_SCHEMA
from arrivalcast.settings import ALL_TIME, HistoryWindow
from arrivalcast.sources.inbound import InboundFolder
from arrivalcast.storage.tables import KeyedTable, create_local_dataframe

_FILE_VERSION_KEYS = ["source_file", "version"]
_VERSION_SCHEMA = "source_file string, version string"


class VersionedCountStore:
    """Stores counts for every version of each extract under ``store``, with a manifest of the active versions.

    Counts are written first and become visible when a single commit updates the manifest. An interrupted sync leaves
    the previous totals intact, and retracting a file's counts requires neither its old content nor a rewrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbound: InboundFolder,
        store: str,
        sites: Sequence[str],
    ):
        self._spark = spark
        self._inbound = inbound
        self._sites = sites
        schema = f"{_VERSION_SCHEMA}, {CELL_SCHEMA}, n bigint"
        self._counts = KeyedTable(
            spark, f"{store}/counts", schema, [*_FILE_VERSION_KEYS, *CELL_KEYS]
        )
        self._in_force = KeyedTable(
            spark, f"{store}/files", _VERSION_SCHEMA, ["source_file"]
        )

    def sync(self, window: HistoryWindow) -> DataFrame:
        """Ingest new or changed extracts, retract deleted ones, and return the updated counts from `read`.

        Changes are detected by size and modification time. Changing the delimiter or site list reloads every extract.
        """
        extracts = self._inbound.extracts(self._spark)
        settings_hash = crc32(
            "\n".join([self._inbound.delimiter, *self._sites]).encode()
        )
        current = {
            extract.name: f"{extract.version}-{settings_hash}" for extract in extracts
        }
        # Safe to collect: one entry per file, like the directory listing.
        applied = dict(self._in_force.read().filter("version is not null").collect())
        changed_files = {
            name for name in current | applied if current.get(name) != applied.get(name)
        }
        versions = create_local_dataframe(
            self._spark,
            [(name, current.get(name)) for name in changed_files],
            _VERSION_SCHEMA,
        )

        if pending := [
            extract for extract in extracts if extract.name in changed_files
        ]:
            registrations = self._inbound.read(
                self._spark, pending, {}, by_path=len(pending) < len(extracts)
            )
            events = clean_registrations(registrations, self._sites, ALL_TIME).filter(
                "hour is not null"
            )
            counts = events.groupBy("source_file", *CELL_KEYS).agg(
                count("*").alias("n")
            )
            self._counts.upsert(counts.join(versions, "source_file"))
        if changed_files:
            self._in_force.upsert(versions)
        return self.read(window)

    def read(self, window: HistoryWindow) -> DataFrame:
        """Return arrival counts per hospital, date and hour. All dates are stored, so any ``window`` is complete."""
        active_counts = filter_to_history_window(self._counts.read(), window).join(
            self._in_force.read(), _FILE_VERSION_KEYS
        )
        return active_counts.groupBy(*CELL_KEYS).agg(F.sum("n").alias("n"))
