"""A Parquet-backed index with one current, typed document per ID."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from millrace import storage
from millrace.functions.quoting import identifier
from millrace.mapping import IndexSpec
from millrace.operators.frames import with_columns, union_all
from millrace.operators.versions import MESSAGE_ORDER, latest_per_id
from millrace.sinks.layers import LayeredTable

log = logging.getLogger(__name__)


class Index:
    """A merge-on-read index: each upsert appends a layer, and reads return the latest message per ID across layers.

    The cost of an upsert therefore depends only on its size, and late or duplicate messages cannot overwrite
    a newer document. A stream's layers are compacted as it runs, and :meth:`compact_into` produces a single layer.

    Besides its fields and metadata, each row has its message position, ``deliveries`` (the number of storable
    rows seen for its ID) and ``dropped_versions`` (the number of stored versions it has superseded).
    """

    def __init__(self, spark: SparkSession, path: str, spec: IndexSpec | None = None):
        """Open the index at ``path``, creating it from ``spec`` if absent. An existing index keeps its mapping.

        Allowed and required keys are not part of the mapping, and are taken from ``spec`` if the mappings match.
        """
        mapping_path = f"{path}/_mapping.json"
        if spec is None:
            self.spec = IndexSpec.from_json(storage.read_text(spark, mapping_path))
        else:
            self.spec = IndexSpec.from_json(
                storage.write_text_if_absent(spark, mapping_path, spec.to_json())
            )
            if replace(self.spec, allowed=spec.allowed, required=spec.required) == spec:
                self.spec = spec
            else:
                log.warning(
                    "The index at %s keeps the mapping that it was created with. Reindex to change it.",
                    path,
                )
        self.table = LayeredTable(spark, path, self.spec.table_schema, combine=_merge)

    def upsert(
        self,
        layer: str,
        rows: DataFrame,
        base: DataFrame | None = None,
        split_by: Sequence[str] = (),
        version: str = "",
    ) -> None:
        """Upsert the latest row for each ID in ``rows``.

        Args:
            layer: Layer name. Repeating a write with the same name and ``version`` is a no-op.
            rows: Storable messages, as returned by :func:`to_index_rows`.
            base: Rows to carry over from another index, unless superseded by a newer message.
            split_by: Additional columns of ``rows`` to partition by. Each partition is deduplicated separately.
            version: Layer version. An existing layer with the same name but a different version is replaced.
        """
        rows = with_columns(rows, dropped_versions="bigint(NULL)")
        if base is not None:
            rows = union_all([rows, self._as_stored(base)])
        self.table.write(layer, _merge(rows, split_by), split_by, version)

    def load(self, layer: str, rows: DataFrame, version: str = "") -> None:
        """Load rows with unique IDs without merging. Rows with no message position count as older than any message."""
        self.table.write(layer, self._as_stored(rows), version=version)

    def read(self) -> DataFrame:
        """Return the current documents. A single unpartitioned layer is read directly, allowing predicate pushdown."""
        folders = list(self.table.layers().values())
        rows = self.table.read_folders(folders)
        is_partitioned_layer = len(folders) == 1 and storage.glob(
            self.table.spark, folders[0], "*=*"
        )
        return _merge(rows) if is_partitioned_layer else rows

    def compact_into(self, path: str) -> Index:
        """Write the current documents as a single-layer index at ``path``. The source index stays readable throughout.

        Compacting to the same path again replaces that layer if the source index has changed.
        """
        compacted = Index(self.table.spark, path, self.spec)
        layers_hash = hashlib.sha256(repr(self.table.layers()).encode()).hexdigest()[
            :16
        ]
        compacted.load("compacted", self.read(), version=layers_hash)
        return compacted

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        missing_cols = (
            f"NULL AS {identifier(name)}"
            for name in self.table.schema.names
            if name not in rows.columns
        )
        conformed = rows.selectExpr("*", *missing_cols).to(self.table.schema)
        return with_columns(conformed, dropped_versions="coalesce(dropped_versions, 0)")


def to_index_rows(storable: DataFrame) -> DataFrame:
    """Project storable messages onto the index columns, including any batch metadata present."""
    metadata = [
        column
        for column in ("batch_id", "processed_time")
        if column in storable.columns
    ]
    return storable.selectExpr(
        "doc_id",
        "doc.*",
        "topic AS source_topic",
        *metadata,
        *MESSAGE_ORDER,
        "1L AS deliveries",
    )


def _merge(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep the latest row per ID and ``by``. Incoming rows (null ``dropped_versions``) jointly count as one version."""
    return latest_per_id(
        rows,
        key=("doc_id", *by),
        order=(*MESSAGE_ORDER, "processed_time", "batch_id"),
        deliveries="sum(deliveries)",
        dropped_versions="coalesce(sum(dropped_versions + 1), 0) - if(bool_or(dropped_versions IS NULL), 0, 1)",
    )
