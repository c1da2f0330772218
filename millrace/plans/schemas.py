"""Schema jobs: applying a mapping, profiling a topic against it, and inferring field types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.catalog import INVENTORY, ORDERS, SINGERS
from millrace.functions import tokens
from millrace.mapping import Field, IndexSpec
from millrace.operators import inference, profiling
from millrace.operators.conformance import conform_to_mapping
from millrace.operators.frames import aggregate
from millrace.operators.parsing import parse_json_objects, parse_messages
from millrace.plans.inputs import (
    union_across_indices,
    read_current_documents,
    read_messages,
    get_topic,
)


def conform_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast five scalar fields of each inventory object to typed columns and list the fields with type mismatches."""
    widened_spec = INVENTORY.with_fields(
        Field("quantity", "long"), Field("price", "double")
    )
    fields = ("product_id", "name", "quantity", "price", "last_updated")
    return _select_typed_fields(
        read_messages(spark, data_dir, INVENTORY), widened_spec, *fields
    )


def conform_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each singer object's ``activeYears`` to a typed struct, keeping ``socialMedia`` as schemaless JSON text."""
    spec = SINGERS.with_fields(Field("socialMedia", "object"))
    typed = _select_typed_fields(
        read_messages(spark, data_dir, SINGERS), spec, "activeYears", "socialMedia"
    )
    keys_expr = (
        f"sort_array(map_keys({tokens.members(tokens.encode_tokens('socialMedia'))}))"
    )
    return typed.selectExpr(
        "* EXCEPT (mapping_errors)", f"{keys_expr} AS social_keys", "mapping_errors"
    )


def conform_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each order object's items and addresses to typed arrays and list the paths with type mismatches."""
    return _select_typed_fields(
        read_messages(spark, data_dir, ORDERS), ORDERS, "items", "shipping_address"
    )


def conform_multi_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each exact term in the keyword sub-fields of each current singer."""
    spec = SINGERS.only("name", "stageName", "albums")
    terms = profiling.explode_string_values(
        read_current_documents(spark, data_dir, SINGERS, *spec.columns),
        spec,
        sub_fields=True,
    )
    return aggregate(terms, "doc_id", "field_path", "term", occurrences="count(*)")


def infer_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each field path's type per topic from its first value and count the messages that conflict with it."""
    messages = union_across_indices(
        spark, lambda spec: get_topic(data_dir, spec).read(spark)
    )
    return inference.infer_field_types(parse_messages(messages))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each mapping, counting missing, null, mismatched and valid values for every top-level field."""
    profile = union_across_indices(
        spark,
        lambda spec: profiling.field_profile(
            read_messages(spark, data_dir, spec), spec
        ),
    )
    return profile.selectExpr("index_name", "* EXCEPT (index_name)")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload keys, at any depth, that the mapping does not declare, and when they were seen."""
    undeclared_keys = union_across_indices(
        spark,
        lambda spec: profiling.find_undeclared_keys(
            read_messages(spark, data_dir, spec), spec
        ),
    )
    return profiling.summarize_drift(undeclared_keys, by=["index_name"])


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each text and keyword field to help choose between the two types."""
    values = union_across_indices(
        spark,
        lambda spec: profiling.explode_string_values(
            read_current_documents(spark, data_dir, spec), spec
        ),
    )
    return profiling.estimate_cardinality(values, by=["index_name"])


def _select_typed_fields(
    messages: DataFrame, spec: IndexSpec, *fields: str
) -> DataFrame:
    typed = conform_to_mapping(parse_json_objects(messages), spec.only(*fields))
    return typed.selectExpr(
        "partition_id",
        "msg_offset",
        *(f"doc.{field}" for field in fields),
        "mapping_errors",
    )
