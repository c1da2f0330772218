"""Bulk request endpoints. An endpoint is a picklable configuration object; each task opens its own connection."""

from __future__ import annotations

import http.client
import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass, field
from decimal import ROUND_DOWN, Context, Decimal
from typing import NamedTuple, Protocol
from urllib.parse import quote, unquote, urlsplit

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, when

from millrace.mapping import IndexSpec
from millrace.operators.validation import MAX_ID_BYTES
from millrace.sinks.actions import UPDATE_START, extract_id_and_document, apply_upserts
from millrace.storage import escape_glob


class Request(NamedTuple):
    """One attempt to send a batch. ``body`` has an action line and a source line for each of its ``documents``."""

    batch_id: str
    first_offset: int
    documents: int
    body: str
    attempt: int = 1


# Returns each document's error, or None if it was stored. Raises OSError if the whole request fails.
Send = Callable[[Request], list[str | None]]


class Endpoint(Protocol):
    def create_index(self, spec: IndexSpec) -> None:
        """Create the index if it does not exist. An existing index is never altered."""

    def connect(self) -> AbstractContextManager[Send]:
        """Open a connection for a single task's requests."""


@dataclass(frozen=True)
class HttpEndpoint:
    """A search server that accepts newline-delimited JSON at ``<url>/_bulk``."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    connect_timeout_s: float = 5.0
    read_timeout_s: float = 60.0

    def create_index(self, spec: IndexSpec) -> None:
        name = quote(spec.name, safe="")
        with closing(self._connection()) as connection:
            if self._call(connection, "HEAD", name)[0] == 200:
                return
            status, response = self._call(
                connection, "PUT", name, json.dumps(spec.to_mapping())
            )
        if status != 200 and "resource_already_exists" not in response:
            raise ConnectionError(
                f"could not create the index {spec.name}: HTTP {status} {response}"
            )

    @contextmanager
    def connect(self) -> Iterator[Send]:
        with closing(self._connection()) as connection:
            yield lambda request: self._send(connection, request)

    def _send(
        self, connection: http.client.HTTPConnection, request: Request
    ) -> list[str | None]:
        status, response = self._call(
            connection, "POST", "_bulk", request.body, "application/x-ndjson"
        )
        if status != 200:
            raise ConnectionError(f"HTTP {status} {response}")
        try:
            return [
                _get_item_error(item.get("update") or item["index"])
                for item in json.loads(response)["items"]
            ]
        except (ValueError, LookupError, TypeError, AttributeError) as error:
            raise ConnectionError(f"not a bulk response: {response}") from error

    def _connection(self) -> http.client.HTTPConnection:
        parsed_url = urlsplit(self.url)
        connection_cls = (
            http.client.HTTPSConnection
            if parsed_url.scheme == "https"
            else http.client.HTTPConnection
        )
        return connection_cls(
            parsed_url.hostname, parsed_url.port, timeout=self.connect_timeout_s
        )

    def _call(
        self,
        connection: http.client.HTTPConnection,
        method: str,
        resource: str,
        body: str = "",
        content_type: str = "application/json",
    ) -> tuple[int, str]:
        path = f"{urlsplit(self.url).path.rstrip('/')}/{resource}"
        try:
            if connection.sock is None:
                connection.connect()
                connection.sock.settimeout(self.read_timeout_s)
            connection.request(
                method,
                path,
                body.encode() or None,
                {"Content-Type": content_type, **self.headers},
            )
            response = connection.getresponse()
            return response.status, response.read().decode(errors="replace")
        except (OSError, http.client.HTTPException) as error:
            # Close the connection so that the next attempt uses a new socket.
            connection.close()
            raise ConnectionError(f"{method} {path} failed: {error!r}") from error


def _get_item_error(result: dict) -> str | None:
    """Return a bulk item's error, if any. A version conflict counts as success: the server has a newer version."""
    error = result.get("error")
    if error is None or error.get("type") == "version_conflict_engine_exception":
        return None
    return f"{error.get('type')}: {error.get('reason')}"


@dataclass(frozen=True)
class FolderEndpoint:
    """Accepts every request and writes the bodies to the shared folder ``uri``, one file per task."""

    uri: str

    def create_index(self, spec: IndexSpec) -> None:
        file_system, folder = self._folder()
        path = f"{folder}/_{quote(spec.name, safe='')}.mapping.json"
        if file_system.get_file_info(path).type == fs.FileType.NotFound:
            with file_system.open_output_stream(path) as mapping_file:
                mapping_file.write(json.dumps(spec.to_mapping()).encode())

    @contextmanager
    def connect(self) -> Iterator[Send]:
        file_system, folder = self._folder()
        with file_system.open_output_stream(
            f"{folder}/{uuid.uuid4().hex}.ndjson"
        ) as output_file:

            def send(request: Request) -> list[str | None]:
                output_file.write(request.body.encode())
                return [None] * request.documents

            yield send

    def documents(self, spark: SparkSession) -> DataFrame:
        """Return the latest document per ID by applying the keep-latest actions received so far, as a server would."""
        updates = spark.read.option("lineSep", f"\n{UPDATE_START}").text(
            escape_glob(unquote(self.uri))
        )
        # The line separator consumes the prefix of every action except the first in each file.
        stripped = when(
            col("value").startswith(UPDATE_START),
            substr("value", lit(len(UPDATE_START) + 1)),
        )
        return apply_upserts(
            updates.withColumn("value", stripped.otherwise(col("value")))
        )

    def _folder(self) -> tuple[fs.FileSystem, str]:
        file_system, folder = fs.FileSystem.from_uri(
            self.uri.replace("s3a://", "s3://", 1)
        )
        file_system.create_dir(folder)
        return file_system, folder


@dataclass(frozen=True)
class FaultInjectingEndpoint:
    """Simulates a server with deterministic faults for dry runs.

    A batch whose first offset is 1, 2 or 3 modulo ``outage_cycle`` gets a connection error for that
    many attempts. Items with an invalid ID length ('bad_id') or a ``long_fields`` value that
    overflows 64 bits ('bad_value') are rejected; the rest are forwarded to ``target``.
    """

    target: Endpoint
    long_fields: Sequence[str] = ()
    outage_cycle: int = 50
    longest_outage: int = 3

    def create_index(self, spec: IndexSpec) -> None:
        self.target.create_index(spec)

    @contextmanager
    def connect(self) -> Iterator[Send]:
        to_decimal = Context(rounding=ROUND_DOWN, traps=[]).create_decimal
        parse = json.JSONDecoder(parse_int=to_decimal, parse_float=to_decimal).decode
        with self.target.connect() as forward:

            def send(request: Request) -> list[str | None]:
                if (
                    request.attempt
                    <= request.first_offset % self.outage_cycle
                    <= self.longest_outage
                ):
                    raise ConnectionError("planned outage")
                lines = request.body.split("\n")
                items = list(zip(lines[0::2], lines[1::2]))
                errors = [
                    self._refusal(*extract_id_and_document(*map(parse, item)))
                    for item in items
                ]
                valid = [
                    f"{action}\n{document}\n"
                    for (action, document), error in zip(items, errors)
                    if error is None
                ]
                outcomes = iter(
                    forward(request._replace(documents=len(valid), body="".join(valid)))
                    if valid
                    else ()
                )
                return [error or next(outcomes) for error in errors]

            yield send

    def _refusal(self, doc_id: str, document: dict) -> str | None:
        if not 1 <= len(doc_id.encode()) <= MAX_ID_BYTES:
            return "bad_id"
        numbers = (
            value
            for value in map(document.get, self.long_fields)
            if isinstance(value, Decimal)
        )
        return (
            None
            if all(-(2**63) - 1 < number < 2**63 for number in numbers)
            else "bad_value"
        )
