"""Append-only Parquet tables that use named layers to make writes idempotent."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from os.path import commonprefix
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace import storage
from millrace.functions.quoting import identifier
from millrace.operators.frames import with_columns, estimate_size_bytes

COMPACTED_FILE_BYTES = 128 * 1024 * 1024

# Each row group is read by one task, so small row groups keep all cores busy even if a layer has a few skewed files.
ROW_GROUP_BYTES = 8 * 1024 * 1024

_NUMBERED_LAYER_PATTERN = re.compile(r"(?s)(?P<series>.+)-(?P<number>[0-9]{10})")

# The path segments that identify a layer.
LayerKey = tuple[str, ...]


def format_layer_name(series: str, number: int) -> str:
    """Return the name of a numbered layer. Layers in a series are written in ascending order."""
    return f"{series}-{number:010d}"


class LayeredTable:
    """A table stored as ``layer=<name>/attempt=<number>`` folders, each written by one Spark job.

    A layer resolves to its latest attempt with a Spark ``_SUCCESS`` marker. Readers never see partial
    writes, a micro-batch replayed after a crash skips its committed writes, and nothing is ever
    overwritten or renamed. These guarantees also hold on object stores.

    Numbered layers are stored in a prefix tree: layer 1234 is at ``<series>/4/1/2/3/4``, with the digit
    count first. Once a series has advanced past a subtree, that subtree's layers are *compacted* into
    one at its root, and readers do not descend further. Readers therefore list and open at most nine
    layers per digit, and a crash during compaction leaves only an uncommitted attempt.

    With a ``key``, rows are deduplicated and the latest layer wins. Alternatively, ``combine`` sets a custom merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._combine = (lambda df: _deduplicate_by_layer(df, key)) if key else combine

    def layers(self, name: str | None = None) -> dict[str, str]:
        """Return a mapping of layer name to folder, sorted by name, for the whole table or only the layer ``name``.

        A compacted layer is named after the highest layer number that it can contain.
        """
        if name is None:
            return dict(
                sorted(
                    (_format_layer_key(layer_key), folder)
                    for layer_key, folder in self._below(())
                )
            )
        markers = storage.glob(
            self.spark, self._folder(_parse_layer_key(name)), "attempt=*/_SUCCESS"
        )
        return {name: marker.removesuffix("/_SUCCESS") for marker in markers}

    def write(
        self, name: str, df: DataFrame, split_by: Sequence[str] = (), version: str = ""
    ) -> bool:
        """Write ``df`` as the layer ``name``, partitioned by ``split_by``.

        Skips the write and returns False if the layer already has this ``version``. Any other version is replaced.
        """
        attempt = 0
        for folder in self.layers(name).values():
            last_attempt, _, stored_version = folder.rpartition("/attempt=")[2].split(
                "-", 2
            )
            if unquote(stored_version) == version:
                return False
            attempt = int(last_attempt) + 1
        self._fold_before(_parse_layer_key(name))
        self._write(_parse_layer_key(name), df, split_by, attempt, version)
        return True

    def read(self, name: str | None = None) -> DataFrame:
        """Read the current table snapshot, or only the layer ``name``. A single layer is read without merging."""
        return self.read_folders(list(self.layers(name).values()))

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        df = reader.parquet(*map(storage.escape_glob, folders))
        return self._combine(df) if self._combine and len(folders) > 1 else df

    def _folder(self, layer_key: LayerKey) -> str:
        return "/".join(
            [self.path, *(f"layer={quote(segment, safe='')}" for segment in layer_key)]
        )

    def _below(self, layer_key: LayerKey) -> Iterator[tuple[LayerKey, str]]:
        """Yield the committed layers under ``layer_key`` in order, skipping those superseded by compaction."""
        markers = storage.glob(
            self.spark, self._folder(layer_key), "layer=*/attempt=*/_SUCCESS"
        )
        committed = {
            marker.split("/")[-3]: marker.removesuffix("/_SUCCESS")
            for marker in markers
        }
        for path in storage.glob(self.spark, self._folder(layer_key), "layer=*"):
            segment = path.rpartition("/")[2]
            child_key = (*layer_key, unquote(segment.removeprefix("layer=")))
            yield from (
                [(child_key, committed[segment])]
                if segment in committed
                else self._below(child_key)
            )

    def _fold_before(self, layer_key: LayerKey) -> None:
        """Compact every lower-numbered sibling subtree along the path to ``layer_key``."""

        def get_subtree_root(layer: tuple[LayerKey, str]) -> LayerKey:
            return layer[0][: len(commonprefix([layer[0], layer_key])) + 1]

        is_multi_digit = len(layer_key) > 3
        for root, layers in groupby(
            list(self._below(layer_key[:1])) if is_multi_digit else (), get_subtree_root
        ):
            subtree_keys, folders = zip(*layers)
            if root < layer_key and subtree_keys != (root,):
                df = self.read_folders(folders)
                num_files = estimate_size_bytes(df) // COMPACTED_FILE_BYTES + 1
                self._write(root, df if self._combine else df.coalesce(num_files))

    def _write(
        self,
        layer_key: LayerKey,
        df: DataFrame,
        split_by: Sequence[str] = (),
        attempt: int = 0,
        version: str = "",
    ) -> None:
        writer = df.selectExpr(
            *map(identifier, self.schema.names), *split_by
        ).write.partitionBy(*split_by)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer = writer.option("parquet.block.size", ROW_GROUP_BYTES)
        writer.parquet(
            f"{self._folder(layer_key)}/attempt={attempt:06d}-{uuid.uuid4().hex}-{quote(version, safe='')}"
        )


def _parse_layer_key(name: str) -> LayerKey:
    if not (match := _NUMBERED_LAYER_PATTERN.fullmatch(name)):
        return (name,)
    digits = str(int(match["number"]))
    return match["series"], f"{len(digits):x}", *digits


def _format_layer_key(layer_key: LayerKey) -> str:
    series, *parts = layer_key
    return (
        format_layer_name(series, int("".join(parts[1:]).ljust(int(parts[0], 16), "9")))
        if parts
        else series
    )


def _deduplicate_by_layer(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the row from the latest layer for each key.

    Unlike aggregating whole rows, ranking allows column pruning, so Spark reads and shuffles only the needed columns.
    """
    rank = f"row_number() OVER (PARTITION BY {', '.join(map(identifier, key))} ORDER BY _file DESC)"
    return (
        with_columns(with_columns(df, _file="_metadata.file_path"), _rank=rank)
        .where("_rank = 1")
        .select(*df.columns)
    )
