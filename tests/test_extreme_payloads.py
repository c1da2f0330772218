"""Tests for synthetic payloads that exceed the limits of Spark's JSON reader."""

import json
import time

import pytest

from millrace.catalog import COUNTRIES, INVENTORY
from millrace.operators.frames import with_columns
from millrace.operators.inference import infer_field_types
from millrace.operators.parsing import parse_messages
from millrace.operators.validation import classify
from millrace.plans import checking
from tests.support import assert_rows, numbered, publish, records, make_topic_df

LONG_KEY = "k" * 50_001


def make_nested_array(depth, inner="1"):
    return "[" * depth + inner + "]" * depth


@pytest.fixture
def folder_with(tmp_path):
    def write_messages(payloads):
        publish(tmp_path / "country_messages.parquet", numbered(payloads))
        return str(tmp_path)

    return write_messages


def test_parsing_and_inference_agree_at_any_depth_and_key_length(spark, folder_with):
    deep_object = '{"a":' * 1001 + "true" + "}" * 1001
    cases = {
        deep_object: ("object", "object", 1),
        f'{{"top": 1.5, "deep": {make_nested_array(50_000)}, "top": "last"}} trailing ]': (
            "object",
            "object",
            2,
        ),
        f'{{"{LONG_KEY}": {{"{LONG_KEY}": "2025-01-01"}}}}': ("object", "object", 1),
        make_nested_array(50_000): ("not_object", "array", None),
        f'{{"lost": 1, "deep": {make_nested_array(50_000, "1,")}}}': (
            "malformed",
            None,
            None,
        ),
        f'{{"lost": 1, "deep": {make_nested_array(1001, "{]")}}}': (
            "malformed",
            None,
            None,
        ),
        deep_object[:-1]: ("malformed", None, None),
    }
    parsed_df = checking.parse_objects(spark, folder_with(cases)).drop("partition_id")
    assert_rows(
        parsed_df, [(offset, *outcome) for offset, outcome in enumerate(cases.values())]
    )

    expected_types = {
        ".".join("a" * depth): "object" if depth < 1001 else "boolean"
        for depth in range(1, 1002)
    }
    expected_types |= {
        "top": "text",
        "deep": "long",
        LONG_KEY: "object",
        f"{LONG_KEY}.{LONG_KEY}": "date",
    }
    inferred_df = infer_field_types(
        with_columns(
            parse_messages(make_topic_df(spark, numbered(cases))), index_name="'test'"
        )
    )
    assert_rows(
        inferred_df.select("field_path", "inferred_type"), expected_types.items()
    )


def test_normalizes_long_numbers_and_overwritten_nested_values(spark, folder_with):
    long_number = "1." + "0" * 1100
    payloads = [
        f'{{"name": "A", "capital": "B", "population": {long_number}}}',
        f'{{"name": {make_nested_array(50_000)}, "capital": "B", "population": 1, "name": "A"}}',
    ]
    normalized_df = checking.normalize_json(spark, folder_with(payloads)).drop(
        "partition_id", "msg_offset", "key_order"
    )
    documents = [
        f'{{"name":"A","capital":"B","population":{value}}}'
        for value in (long_number, 1)
    ]
    assert_rows(normalized_df, [(document, "A", "B", 1.0) for document in documents])


def test_oversized_values_inside_declared_fields(spark):
    payloads = [
        f'{{"product_id": "a", "metadata": {{"x": {make_nested_array(5000)}, "{LONG_KEY}": 1, "created_by": "me"}}}}',
        f'{{"product_id": "b", "tags": {make_nested_array(5000)}}}',
    ]
    classified_df = classify(make_topic_df(spark, numbered(payloads)), INVENTORY)
    result_df = classified_df.select("doc_id", "doc.metadata.created_by", "detail")
    assert_rows(result_df, [("a", "me", None), ("b", None, "tags")])


def test_parses_wide_object_with_duplicate_key_within_time_limit(spark):
    payload = (
        json.dumps({f"key{i}": i for i in range(100_000)})[:-1] + ', "key0": "last"}'
    )
    parsed_df = parse_messages(make_topic_df(spark, numbered([payload]))).selectExpr(
        "size(json)", "map_entries(json)[0]"
    )
    start_time = time.monotonic()
    assert_rows(parsed_df, [(100_000, ("key0", "|last"))])
    assert time.monotonic() - start_time < 30


def test_unpaired_surrogate_decodes_to_replacement_character(spark):
    cases = {
        r"a\ud800": "a\ufffd",
        "a?": "a?",
        r"\udc00\ud83d\ude00\uD83D": "\ufffd😀\ufffd",
        r"\\ud800": r"\ud800",
    }
    payloads = [
        f'{{"name": "{name}", "capital": "B", "population": 1}}' for name in cases
    ]
    rows = records(
        classify(make_topic_df(spark, numbered(payloads)), COUNTRIES).select("doc_id")
    )
    assert [row["doc_id"] for row in rows] == list(cases.values())
