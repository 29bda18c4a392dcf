"""Locate and read a job's input tables."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64

from riskframe.errors import InputError
from riskframe.session import run_concurrently
from riskframe.sources import storage
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.schemas import (
    DISPUTES,
    EXPORT_RECORDS,
    ORDERS,
    PROVENANCE,
    PURCHASED_AT,
    RAW_TABLES,
    RECORD_KEY,
    TRANSACTIONS,
    TableSpec,
)
from riskframe.sources.tables import FORMATS, conform_to_schema, read_files
from riskframe.sources.versions import VersionStore

CATALOG_PREFIX = "table:"


def read_table(
    spark: SparkSession, location: str, declared_columns: Iterable[str] = ()
) -> DataFrame:
    """Read a catalog table (``table:<name>``), a table saved by a job, or plain files."""
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    if (version := VersionStore(spark, location).latest()) is None:
        return read_files(spark, location, declared_columns)
    if "key" in version.details:
        return KeyedTable(
            spark, location, version.details["key"], version.details["recency"]
        ).read()
    return version.read()


@dataclass(frozen=True)
class Inputs:
    """The input tables of a job.

    A table is resolved by name in ``locations``, falling back to a search of ``folder`` by
    name or export name: ``merchant_orders.parquet``, ``orders.csv``, ``orders/`` and so on.
    ``text_ids`` reads entity ids as strings instead of integers.
    """

    spark: SparkSession
    folder: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)
    text_ids: bool = False

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "Inputs":
        """Convert a job's ``source`` argument to an ``Inputs`` instance."""
        return (
            source if isinstance(source, Inputs) else cls(spark, source and str(source))
        )

    def find(self, spec: TableSpec) -> str | None:
        """Return the table's location, or None if it is not found."""
        if spec.name in self.locations or self.folder is None:
            return self.locations.get(spec.name)
        for name in filter(None, (spec.name, spec.export_name)):
            for file_name in (*(f"{name}.{suffix}" for suffix in FORMATS), name):
                candidate = storage.join_path(self.folder, file_name)
                if storage.exists(self.spark, candidate):
                    return candidate
        return None

    def location(self, spec: TableSpec) -> str:
        if location := self.find(spec):
            return location
        reason = (
            f"{self.folder} does not hold it" if self.folder else "no folder was given"
        )
        raise InputError(f"The table {spec.name} is needed, but {reason}.")

    def at_current_version(self, spec: TableSpec) -> tuple["Inputs", str | None]:
        """Return inputs with a saved table pinned to its latest version, and the version name."""
        location = self.location(spec)
        version = (
            not location.startswith(CATALOG_PREFIX)
            and VersionStore(self.spark, location).latest()
        )
        if not version or "key" in version.details:
            return self, None
        return (
            replace(self, locations={**self.locations, spec.name: version.location}),
            version.name,
        )

    def has_raw_drops(self) -> bool:
        """Return whether CSV drops come from files in the folder rather than ``export_records``."""
        return self.folder is not None and self.find(EXPORT_RECORDS) is None

    def declared(self, spec: TableSpec) -> TableSpec:
        """Return the table spec with the id type configured for these inputs."""
        return spec.with_text_ids() if self.text_ids else spec

    def signatures(self, *specs: TableSpec) -> list[str]:
        """Return table fingerprints, used to detect input changes when a job restarts."""
        return [self._signature(spec) for spec in specs]

    def read(
        self, spec: TableSpec, strict_timestamp_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Read the table with its declared types, dropping ingestion metadata from raw tables."""
        df = read_table(self.spark, self.location(spec), spec.types)
        if spec in RAW_TABLES and set(RECORD_KEY) <= set(df.columns):
            df = df.drop(*PROVENANCE)
        return conform_to_schema(df, self.declared(spec), strict_timestamp_columns)

    def transactions(self) -> DataFrame:
        return self.read(TRANSACTIONS)

    def orders(self, strict: bool = False) -> DataFrame:
        """Read the orders. Unparseable purchase timestamps become null, or raise if ``strict``."""
        return self.read(ORDERS, [PURCHASED_AT] if strict else [])

    def disputes(self) -> DataFrame:
        return self.read(DISPUTES)

    def raw_tables(self, strict: bool = False) -> list[DataFrame]:
        """Return transactions, orders and disputes, in the argument order the operators expect."""
        readers = self.transactions, lambda: self.orders(strict), self.disputes
        return run_concurrently(self.spark, *readers)

    def _signature(self, spec: TableSpec) -> str:
        location = self.location(spec)
        if location.startswith(CATALOG_PREFIX):
            # A catalog table may be a view or be modified in place, so checksum its contents.
            df = self.read(spec)
            checksum = F.sum(xxhash64(struct("*").cast("string")).cast("decimal(38)"))
            return (
                f"{location} {df.schema.simpleString()} {df.agg(checksum).first()[0]}"
            )
        return storage.location_fingerprint(self.spark, location)


# A job's source argument: a folder of tables or an explicit Inputs instance.
Source = str | Inputs | None
