"""Topic profiling: mapping conformance, schema drift, and sketches of ids, values and sizes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions import tokens
from millrace.functions.clock import utc_day
from millrace.functions.fields import DocumentFields
from millrace.functions.quoting import constant, literal, named_struct, string_array
from millrace.mapping import STRING_TYPES, Field, IndexSpec
from millrace.operators.conformance import conform_to_mapping
from millrace.operators.frames import aggregate, with_columns, union_all
from millrace.operators.parsing import parse_json_objects
from millrace.operators.validation import validate_ids

# HyperLogLog with 2**14 registers: 16 KiB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 20_000
# The frequent-items sketch tracks this many ids, which keeps its error below HOT_ID_ERROR times the row count.
MAX_TRACKED_IDS = 10_000
HOT_ID_ERROR = 0.0005

_FIELD_STATES = ("missing", "null", "misfit", "fit")


def field_profile(messages: DataFrame, spec: IndexSpec) -> DataFrame:
    """Count the JSON objects in which each top-level field is missing, null, nonconforming or conforming."""

    def field_state_expr(field: Field) -> str:
        name = literal(field.name)
        return f"""CASE
            WHEN NOT map_contains_key(json, {name}) THEN '0'
            WHEN json[{name}] IS NULL THEN '1'
            WHEN exists(mapping_errors, path -> startswith(path || '.', {name} || '.')) THEN '2' ELSE '3' END"""

    # Encode the states as one digit per field, so deduplication shuffles one short row per message.
    states_expr = f"concat({', '.join(map(field_state_expr, spec.fields))}) AS states"
    deduped_df = (
        conform_to_mapping(parse_json_objects(messages, spec), spec)
        .selectExpr("partition_id", "msg_offset", states_expr)
        .distinct()
    )
    zero_count_df = messages.sparkSession.sql("SELECT 0L AS messages")
    state_counts_df = union_all(
        [aggregate(deduped_df, "states", messages="count(*)"), zero_count_df]
    )
    per_field_df = state_counts_df.selectExpr(
        "*", f"posexplode({string_array(spec.allowed_keys)}) AS (place, field_name)"
    )
    count_exprs = {
        f"{name}_count": f"sum(if(substring(states, place + 1, 1) = '{digit}', messages, 0))"
        for digit, name in enumerate(_FIELD_STATES)
    }
    return aggregate(per_field_df, "field_name", **count_exprs)


def find_undeclared_keys(messages: DataFrame, spec: IndexSpec) -> DataFrame:
    """Return one row per message, undeclared ``field_path`` and ``json_type``. Only declared objects are traversed."""
    undeclared_expr = f"inline(array_distinct({_undeclared_keys_expr(spec.fields, 'json', prefix='')}))"
    return parse_json_objects(messages, spec).selectExpr(
        "partition_id", "msg_offset", "msg_ts", undeclared_expr
    )


def summarize_drift(undeclared_keys_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize message count, first and last occurrence, and JSON types per path from :func:`find_undeclared_keys`."""
    return aggregate(
        undeclared_keys_df,
        *by,
        "field_path",
        messages="count(DISTINCT partition_id, msg_offset)",
        first_seen="min(msg_ts)",
        last_seen="max(msg_ts)",
        json_types="sort_array(collect_set(json_type))",
    )


def _undeclared_keys_expr(fields: Sequence[Field], members: str, prefix: str) -> str:
    """Return SQL for the undeclared keys in an object's ``members``, recursing into declared nested objects."""
    key_struct = named_struct(
        {
            "field_path": f"{literal(prefix)} || e.key",
            "json_type": tokens.json_type("e.value"),
        }
    )
    declared_keys = string_array(field.name for field in fields)
    array_exprs = [
        f"transform(filter(map_entries({members}), e -> NOT array_contains({declared_keys}, e.key)), e -> {key_struct})"
    ]
    for field in fields:
        if field.fields:
            token = f"{members}[{literal(field.name)}]"
            elements = (
                tokens.extract_elements(token) if field.is_list else f"array({token})"
            )
            objects = f"transform(filter({elements}, v -> {tokens.is_object('v')}), v -> {tokens.members('v')})"
            nested_expr = _undeclared_keys_expr(
                field.fields, "m", f"{prefix}{field.name}."
            )
            array_exprs.append(f"flatten(transform({objects}, m -> {nested_expr}))")
    return f"concat({', '.join(array_exprs)})"


def extract_doc_ids(messages: DataFrame, spec: IndexSpec) -> DataFrame:
    """Return ``doc_id`` and ``msg_ts`` for every JSON object, valid or not, whose id field is a string."""
    return (
        validate_ids(messages, spec)
        .where("doc_id IS NOT NULL")
        .select("doc_id", "msg_ts")
    )


def estimate_distinct_ids_per_day(
    ids_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows and estimate distinct ids per UTC day, merging the daily sketches for the period 'all'."""
    daily_df = aggregate(
        with_columns(ids_df, day=utc_day("msg_ts")),
        *by,
        "day",
        deliveries="count(*)",
        sketch=_sketch_agg_expr("doc_id"),
    )
    periods_df = with_columns(daily_df, period="explode(array(string(day), 'all'))")
    return aggregate(
        periods_df,
        *by,
        "period",
        deliveries="sum(deliveries)",
        approx_ids="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def explode_string_values(
    documents: DataFrame, spec: IndexSpec, sub_fields: bool = False
) -> DataFrame:
    """Explode string fields, or their sub-fields, into one row of ``doc_id``, ``field_path`` and ``term`` per value."""
    term_exprs = [
        f"transform({values.present}, term -> {named_struct({'field_path': literal(path), 'term': 'term'})})"
        for path, values in DocumentFields(spec.fields).paths.items()
        if values.field.type in STRING_TYPES and values.is_sub_field == sub_fields
    ]
    empty_array = "CAST(array() AS array<struct<field_path: string, term: string>>)"
    return documents.selectExpr(
        "doc_id", f"inline(concat({', '.join(term_exprs or [empty_array])}))"
    )


def estimate_cardinality(values_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the exact value count and approximate distinct count per path from :func:`explode_string_values`."""
    estimate_expr = f"hll_sketch_estimate({_sketch_agg_expr('term')})"
    return aggregate(
        values_df,
        *by,
        "field_path",
        value_count="count(*)",
        approx_distinct=estimate_expr,
    )


def estimate_size_quantiles(
    messages: DataFrame, per_mille: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return approximate payload size quantiles, with the exact payload count and maximum size."""
    probabilities = ", ".join(f"{level} / 1000" for level in per_mille)
    stats_df = aggregate(
        messages.where("payload IS NOT NULL"),
        *by,
        payloads="count(*)",
        sizes=f"percentile_approx(bigint(length(payload)), array({probabilities}), {QUANTILE_ACCURACY})",
        max_bytes="bigint(max(length(payload)))",
    )
    quantiles_expr = f"inline(arrays_zip(array({', '.join(map(str, per_mille))}), sizes)) AS (per_mille, size_bytes)"
    return stats_df.selectExpr("*", quantiles_expr).select(
        *by, "per_mille", "payloads", "size_bytes", "max_bytes"
    )


def find_hot_ids(writes: DataFrame, min_fraction: float) -> DataFrame:
    """Find all ids with at least ``min_fraction`` of the rows, and possibly some just below. Shuffles only sketches."""
    if min_fraction <= 2 * HOT_ID_ERROR:
        raise ValueError(
            f"the sketch cannot tell shares of {2 * HOT_ID_ERROR} or less from nothing"
        )
    max_hot_ids = min(math.ceil(1 / (min_fraction - 2 * HOT_ID_ERROR)), MAX_TRACKED_IDS)
    top_k_df = aggregate(
        writes,
        total_writes="count(*)",
        top=f"approx_top_k(doc_id, {max_hot_ids}, {MAX_TRACKED_IDS})",
    )
    counts_df = top_k_df.selectExpr(
        "inline(top) AS (doc_id, approx_writes)", "total_writes"
    )
    return counts_df.where(
        f"approx_writes >= total_writes * {constant(min_fraction - HOT_ID_ERROR)}"
    )


def _sketch_agg_expr(column: str) -> str:
    """Return SQL for an HLL sketch of ``column``. Values are hashed first because the sketch skips empty strings."""
    return f"hll_sketch_agg(xxhash64({column}), {SKETCH_BITS})"
