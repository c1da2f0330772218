"""The output folder of a deployment and the layout of its tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace import storage
from millrace.mapping import IndexSpec
from millrace.sinks.index import Index
from millrace.sinks.layers import LayeredTable
from millrace.sources.topics import MESSAGE_SCHEMA

QUARANTINE_SCHEMA = f"""index_name string, {MESSAGE_SCHEMA}, doc_id string,
    status string, reason string, detail string, mapping_errors array<string>"""
COUNTERS_SCHEMA = """index_name string, partition_id bigint, next_offset bigint,
    received bigint, processed bigint, invalid_json bigint, invalid_schema bigint, unstorable bigint"""
DELIVERY_COUNTS_SCHEMA = "index_name string, bulk_success bigint, bulk_failures bigint"


@dataclass(frozen=True)
class Store:
    """A folder containing ``indices/<name>``, ``quarantine``, ``counters``, ``checkpoints/<job>`` and other tables."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Store:
        """Return the store at ``root``, or a new one in the session's shared folder if no root is given."""
        return cls(
            spark,
            (
                str(root).rstrip("/")
                if root
                else storage.new_run_folder(spark, "millrace")
            ),
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, job: str) -> str:
        return self.path(f"checkpoints/{_escape_folder_name(job)}")

    def index_path(self, name: str) -> str:
        return self.path(f"indices/{_escape_folder_name(name)}")

    def index(self, spec: IndexSpec) -> Index:
        return Index(self.spark, self.index_path(spec.name), spec)

    def table(
        self, name: str, schema: StructType | str, key: Sequence[str] = ()
    ) -> LayeredTable:
        return LayeredTable(self.spark, self.path(name), schema, key)

    def index_table(
        self, kind: str, owner: str, schema: StructType | str, key: Sequence[str] = ()
    ) -> LayeredTable:
        """Return a table scoped to the index or job named ``owner``."""
        return self.table(f"{kind}/{_escape_folder_name(owner)}", schema, key)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a plain Parquet table and read it back. The table must not already exist."""
        return storage.save(df, self.path(name))

    @property
    def quarantine(self) -> LayeredTable:
        """All rejected rows, with their original payloads preserved for reingestion."""
        return self.table("quarantine", QUARANTINE_SCHEMA)

    @property
    def counters(self) -> LayeredTable:
        """Message counts for each write, by index and partition. Sum them for running totals."""
        return self.table("counters", COUNTERS_SCHEMA)

    @property
    def delivery_counts(self) -> LayeredTable:
        """Counts of delivered and failed documents for each delivery to a bulk endpoint."""
        return self.table("delivery_counts", DELIVERY_COUNTS_SCHEMA)


def _escape_folder_name(name: str) -> str:
    """Escape ``name`` as a single path segment. Names can come from input data, so this prevents path traversal."""
    return quote(name, safe="").replace(".", "%2E") or "%"
