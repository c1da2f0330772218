"""Index definitions: allowed document fields, their types, and the document ID field."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SCALAR_TYPES: dict[str, DataType] = {
    "text": StringType(),
    "keyword": StringType(),
    "integer": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "date": TimestampType(),
}
STRING_TYPES = ("text", "keyword")
NUMERIC_TYPES = ("integer", "long", "float", "double")
OBJECT_TYPES = ("object", "nested")
FIELD_TYPES = (*SCALAR_TYPES, *OBJECT_TYPES)

# JSON keys added to every document during ingestion. Allowed in a mapping, but not in an incoming message.
METADATA_KEYS = ("_source_topic", "batch_id", "processed_time")

# Metadata columns that follow the document fields in an index table.
METADATA_SCHEMA = StructType(
    [
        StructField("source_topic", StringType()),
        StructField("batch_id", StringType()),
        StructField("processed_time", LongType()),
        StructField("msg_ts", TimestampType()),
        StructField("partition_id", LongType()),
        StructField("msg_offset", LongType()),
        StructField("deliveries", LongType()),
        StructField("dropped_versions", LongType()),
    ]
)


class MappingError(ValueError):
    """Raised when a mapping is unreadable, declares no fields, uses an unknown type, or has invalid settings."""


@dataclass(frozen=True)
class Field:
    """A field declared in an index mapping.

    Attributes:
        name: The JSON key, matched exactly.
        type: One of ``FIELD_TYPES``.
        fields: The child fields of an ``object`` or ``nested`` field. If empty, the field
            accepts any JSON object and stores it as JSON text.
        sub_fields: Multi-fields that index the same value under other names, such as ``capital.keyword``.
        repeated: Whether a scalar field holds a list of values.
        lenient: Whether a string field accepts any JSON value, converting non-strings to null.
        column: The Spark column name. It differs from ``name`` only where that would be ambiguous.
    """

    name: str
    type: str = "keyword"
    fields: tuple[Field, ...] = ()
    sub_fields: tuple[Field, ...] = ()
    repeated: bool = False
    lenient: bool = False
    column: str = ""

    def __post_init__(self) -> None:
        if self.type not in FIELD_TYPES:
            raise MappingError(
                f"field {self.name!r} has the unsupported type {self.type!r}"
            )
        object.__setattr__(self, "fields", _assign_column_names(self.fields))
        object.__setattr__(self, "sub_fields", tuple(self.sub_fields))

    @property
    def is_list(self) -> bool:
        return self.repeated or self.type == "nested"

    @property
    def is_container(self) -> bool:
        """Whether the field is a list or has declared child fields."""
        return self.is_list or bool(self.fields)

    @property
    def data_type(self) -> DataType:
        element_type = (
            struct_type(self.fields)
            if self.fields
            else SCALAR_TYPES.get(self.type, StringType())
        )
        return ArrayType(element_type) if self.is_list else element_type


@dataclass(frozen=True)
class IndexSpec:
    """The schema and message validation rules for an index.

    The top-level fields also serve as the allow-list, unless ``allowed`` overrides it. The ID field must
    always be a JSON string; each of ``required`` must be a JSON number if it is declared numeric and
    a JSON string otherwise.
    """

    name: str
    id_field: str
    fields: tuple[Field, ...]
    required: tuple[str, ...] = ()
    allowed: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "name", self.name.lower())
        doc_fields = (field for field in self.fields if field.name not in METADATA_KEYS)
        object.__setattr__(
            self,
            "fields",
            _assign_column_names(
                doc_fields, reserved=("doc_id", *METADATA_SCHEMA.names)
            ),
        )
        object.__setattr__(self, "required", tuple(self.required))
        if self.allowed is not None:
            doc_keys = (key for key in self.allowed if key not in METADATA_KEYS)
            object.__setattr__(self, "allowed", tuple(dict.fromkeys(doc_keys)))

    @property
    def allowed_keys(self) -> list[str]:
        return (
            [field.name for field in self.fields]
            if self.allowed is None
            else list(self.allowed)
        )

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def is_flat(self) -> bool:
        is_scalar = (
            field.type in SCALAR_TYPES and not field.repeated for field in self.fields
        )
        return bool(self.allowed_keys) and all(is_scalar)

    @property
    def requirements(self) -> list[tuple[str, str]]:
        """The (key, JSON type) pairs that a message must satisfy, in the order they are checked."""
        numeric_keys = {
            field.name for field in self.fields if field.type in NUMERIC_TYPES
        }
        checks = [
            (key, "number" if key in numeric_keys else "string")
            for key in self.required
        ]
        return list(dict.fromkeys([(self.id_field, "string"), *checks]))

    @property
    def table_schema(self) -> StructType:
        return StructType(
            [
                StructField("doc_id", StringType()),
                *struct_type(self.fields),
                *METADATA_SCHEMA,
            ]
        )

    def with_fields(self, *overrides: Field, name: str | None = None) -> IndexSpec:
        """Return a copy with the given fields, replacing existing fields by name and appending new ones."""
        fields = {field.name: field for field in (*self.fields, *overrides)}
        return replace(self, name=name or self.name, fields=tuple(fields.values()))

    def only(self, *names: str) -> IndexSpec:
        """Return a copy with only the named top-level fields, for casting a subset of a document."""
        return replace(
            self, fields=tuple(field for field in self.fields if field.name in names)
        )

    def to_mapping(self) -> dict[str, Any]:
        """Return the mapping, including metadata fields, as the body of a create-index request."""
        metadata = map(Field, METADATA_KEYS, ("keyword", "keyword", "long"))
        return {
            "mappings": {"properties": _serialize_fields([*self.fields, *metadata])}
        }

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> IndexSpec:
        return json.loads(
            text,
            object_hook=lambda node: (
                cls(**node) if "id_field" in node else Field(**node)
            ),
        )

    @classmethod
    def from_mapping(
        cls,
        name: str,
        mapping_json: str | None,
        id_field: str | None = None,
        required: Sequence[str | None] = (),
        list_fields: Collection[str] = (),
    ) -> IndexSpec:
        """Parse a JSON mapping with ``properties`` at the root or under ``mappings``.

        If ``id_field`` is omitted, the field marked ``"id_field": true`` is used, falling back to
        the ``name`` field. The mapping format has no array type, so
        ``list_fields`` names the top-level keyword fields that hold multiple values.
        """
        properties = _root_properties(mapping_json)
        fields = [
            replace(
                field, repeated=field.type == "keyword" and field.name in list_fields
            )
            for field in _parse_fields(properties)
        ]
        if id_field is None:
            id_field = next(
                (
                    key
                    for key, declaration in properties.items()
                    if declaration.get("id_field")
                ),
                "name",
            )
        return cls(
            name,
            id_field,
            tuple(fields),
            tuple(key for key in required if key is not None),
        )


def struct_type(fields: Iterable[Field]) -> StructType:
    return StructType([StructField(field.column, field.data_type) for field in fields])


def _assign_column_names(
    fields: Iterable[Field], reserved: Iterable[str] = ()
) -> tuple[Field, ...]:
    """Assign unique column names, adding a suffix on collision. Unlike JSON keys, Spark names are case-insensitive."""
    used_names = {"", *reserved}
    named_fields = []
    for field in fields:
        column = field.name
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        named_fields.append(
            field if field.column == column else replace(field, column=column)
        )
    return tuple(named_fields)


def _root_properties(mapping_json: str | None) -> dict[str, Any]:
    try:
        root, _ = json.JSONDecoder().raw_decode((mapping_json or "").lstrip())
    except json.JSONDecodeError as error:
        raise MappingError(f"the mapping is not JSON: {error}") from error
    if not isinstance(root, dict):
        raise MappingError("the mapping is not a JSON object")
    for node in (root, root.get("mappings")):
        if isinstance(node, dict) and node.get("properties"):
            return node["properties"]
    raise MappingError("the mapping has no properties")


def _parse_fields(declarations: Any) -> tuple[Field, ...]:
    if declarations is None:
        return ()
    if not isinstance(declarations, dict) or not all(
        isinstance(entry, dict) for entry in declarations.values()
    ):
        raise MappingError("fields must be declared as an object of objects")
    return tuple(_parse_field(name, entry) for name, entry in declarations.items())


def _parse_field(name: str, entry: dict[str, Any]) -> Field:
    field_type = entry.get("type")
    children = _parse_fields(entry.get("properties"))
    sub_fields = _parse_fields(entry.get("fields"))
    return (
        Field(name, field_type, fields=children)
        if field_type in OBJECT_TYPES
        else Field(name, field_type, sub_fields=sub_fields)
    )


def _serialize_fields(fields: Iterable[Field]) -> dict[str, Any]:
    declarations: dict[str, Any] = {}
    for field in fields:
        declarations[field.name] = {"type": field.type}
        if field.fields:
            declarations[field.name]["properties"] = _serialize_fields(field.fields)
        if field.sub_fields:
            declarations[field.name]["fields"] = _serialize_fields(field.sub_fields)
    return declarations
