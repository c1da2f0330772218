"""Per-job ingest settings that a mapping file cannot express, read from a TOML file."""

from __future__ import annotations

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, fields, replace

from pyspark.sql import SparkSession

from millrace import storage
from millrace.catalog import find_mapping
from millrace.mapping import SCALAR_TYPES, IndexSpec, MappingError
from millrace.operators.batching import BATCH_SIZE, FLUSH_TIMEOUT_MS
from millrace.sinks.bulk import RetryPolicy
from millrace.sinks.endpoints import HttpEndpoint

SETTINGS_FILE_SUFFIX = "_settings.toml"


@dataclass(frozen=True)
class Settings:
    """Ingest job settings, with one attribute per TOML key. The first four default to the mapping's values.

    Attributes:
        id_field: The top-level field whose lowercased value is the document id.
        allowed_fields: The top-level keys that a message may have. Unmapped ones are accepted but left untyped.
        required_fields: The keys that a message must have. Each must be a number if mapped as one, else a string.
        list_fields: The mapped top-level fields of a scalar type that hold lists.
    """

    id_field: str | None = None
    allowed_fields: Sequence[str] | None = None
    required_fields: Sequence[str] | None = None
    list_fields: Sequence[str] | None = None
    batch_size: int = BATCH_SIZE
    flush_timeout_ms: int = FLUSH_TIMEOUT_MS
    max_attempts: int = RetryPolicy.max_attempts
    retry_delay_ms: int = RetryPolicy.delay_ms
    connect_timeout_ms: int = int(1000 * HttpEndpoint.connect_timeout_s)
    read_timeout_ms: int = int(1000 * HttpEndpoint.read_timeout_s)

    def __post_init__(self) -> None:
        for key, value in vars(self).items():
            if key == "id_field":
                expected = "a name"
                is_valid = isinstance(value, str | None)
            elif key.endswith("_fields"):
                is_string_list = isinstance(value, list | tuple) and all(
                    isinstance(name, str) for name in value
                )
                expected = "a list of names"
                is_valid = is_string_list or value is None
            else:
                min_value = 0 if key == "retry_delay_ms" else 1
                expected = f"a whole number of at least {min_value}"
                is_valid = type(value) is int and value >= min_value
            if not is_valid:
                raise MappingError(
                    f"the setting {key} must be {expected}, not {value!r}"
                )

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        try:
            config = tomllib.loads(text)
        except tomllib.TOMLDecodeError as error:
            raise MappingError(f"the settings are not TOML: {error}") from error
        if unknown_keys := config.keys() - {field.name for field in fields(cls)}:
            raise MappingError(f"unknown settings: {', '.join(sorted(unknown_keys))}")
        return cls(**config)

    @property
    def retry(self) -> RetryPolicy:
        return RetryPolicy(self.max_attempts, self.retry_delay_ms)

    def apply(self, spec: IndexSpec) -> IndexSpec:
        """Return ``spec`` with these settings applied. Raises ``MappingError`` if no message could satisfy them."""
        overrides = {
            "id_field": self.id_field,
            "allowed": self.allowed_fields,
            "required": self.required_fields,
        }
        overrides = {
            key: value for key, value in overrides.items() if value is not None
        }
        if self.list_fields is not None:
            if invalid_fields := set(self.list_fields) - {
                field.name for field in spec.fields if field.type in SCALAR_TYPES
            }:
                raise MappingError(
                    f"list fields must be mapped with a scalar type: {', '.join(sorted(invalid_fields))}"
                )
            overrides["fields"] = tuple(
                replace(field, repeated=field.name in self.list_fields)
                for field in spec.fields
            )
        spec = replace(spec, **overrides)
        if disallowed_keys := [
            key for key, _ in spec.requirements if key not in spec.allowed_keys
        ]:
            raise MappingError(
                f"these fields are required but not allowed: {', '.join(disallowed_keys)}"
            )
        return spec


def load_job_config(
    spark: SparkSession, name: str, mapping_dir: str | None = None, **overrides: object
) -> tuple[IndexSpec, Settings]:
    """Load the mapping ``name`` and apply ``<name>_settings.toml`` from the same directory, if it exists."""
    spec = find_mapping(spark, name, mapping_dir)
    settings_path = f"{mapping_dir}/{name}{SETTINGS_FILE_SUFFIX}"
    has_file = mapping_dir is not None and storage.exists(spark, settings_path)
    settings = replace(
        Settings.from_toml(storage.read_text(spark, settings_path) if has_file else ""),
        **overrides,
    )
    return settings.apply(spec), settings
