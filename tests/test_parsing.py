import json
import random

from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from millrace.functions import oversized, tokens
from millrace.mapping import FIELD_TYPES, Field, IndexSpec
from millrace.operators.conformance import conform_to_mapping
from millrace.operators.documents import normalize, stamp, append_metadata_expr
from millrace.operators.frames import with_columns
from millrace.operators.parsing import (
    decode,
    parse_json_objects,
    parse_messages,
    with_parse_outcome,
)
from tests import model
from tests.awkward import EDGE_CASE_VALUES
from tests.support import assert_rows, country, numbered, records, make_topic_df

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(st.text(), children, max_size=4),
    max_leaves=12,
)


@examples(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.dictionaries(st.text(), JSON_VALUES, max_size=5), min_size=5),
    st.booleans(),
    st.sampled_from([None, 1]),
)
def test_json_objects_round_trip_through_parsing_and_normalization(
    spark, objects, ensure_ascii, indent
):
    payloads = [
        json.dumps(value, ensure_ascii=ensure_ascii, indent=indent) for value in objects
    ]
    normalized_rows = records(
        normalize(parse_json_objects(make_topic_df(spark, numbered(payloads)))).select(
            "document"
        )
    )
    assert [repr(model.parse(row["document"])) for row in normalized_rows] == [
        repr(model.parse(payload)) for payload in payloads
    ]


def generate_mutated_texts(valid_text, count=6000):
    """Generate fuzz inputs by randomly mutating a few characters in each copy of ``valid_text``."""
    rng = random.Random(1)
    texts = []
    for _ in range(count):
        chars = list(valid_text)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(3)] = rng.choice(
                ["", *'{}[]":,\\|$-+.e01 \t\n\f\x1f']
            )
        texts.append("".join(chars))
    return texts


def test_regex_fast_path_for_flat_objects_matches_json_parser(spark):
    document = dict.fromkeys("abcd", 0) | {"e.(f)": "some text", "é $1": -2.5e30}
    spec = IndexSpec("flat", "a", tuple(map(Field, document)))
    messages_df = make_topic_df(
        spark,
        numbered(
            [None, *generate_mutated_texts(json.dumps(document, ensure_ascii=False))]
        ),
    )

    uses_fast_path = f"{tokens.extract_plain_values('message_text', spec.allowed_keys)} != message_text"
    assert decode(messages_df).where(uses_fast_path).count() > 100
    assert records(parse_messages(messages_df, spec).select("json")) == records(
        parse_messages(messages_df).select("json")
    )


def test_token_encoding_preserves_parse_outcome_of_mutated_json(spark):
    payloads = generate_mutated_texts(
        '{"a": [1, -2.5e3, "x\\"y", {"b": null}], "c1": true, "d": "", "e": 0}'
    )
    outcomes = records(
        with_parse_outcome(
            normalize(parse_messages(make_topic_df(spark, numbered(payloads))))
        )
    )
    for payload, row in zip(payloads, outcomes, strict=True):
        assert row["root_type"] == model.json_type(model.parse(payload)), payload
        assert row["root_type"] != "object" or model.parse(
            row["document"]
        ) == model.parse(payload), payload


def test_oversized_payload_fallback_matches_json_parser(spark):
    payloads = generate_mutated_texts(
        '{"a": [1, [], "x\\"]:", {"b": null, "{": {}}], "c\\n": true, "d": {"e": [-2.5e3]}} ]'
    )
    encoded_df = with_columns(
        decode(make_topic_df(spark, numbered(payloads))),
        marked=tokens.encode_tokens("message_text"),
    )
    fallback_expr = tokens.read(oversized.top_level_list("marked"), "array<string>")
    map_expr = tokens.read("marked", "map<string, string>")
    entries_expr = (
        f"flatten(transform(map_entries({map_expr}), e -> array(e.key, e.value)))"
    )
    comparison_df = encoded_df.where("startswith(message_text, '{')").selectExpr(
        f"{fallback_expr} AS listed", f"{entries_expr} AS entries"
    )
    assert_rows(
        comparison_df.selectExpr(
            "count(listed) > 300", "count_if(NOT listed <=> entries)"
        ),
        [(True, 0)],
    )


def test_each_invalid_utf8_sequence_decodes_to_one_replacement_character(spark):
    rng = random.Random(2)
    boundary_bytes = (
        b"A\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xdf\xe0\xe1\xed\xef\xf0\xf1\xf4\xf5\xff"
    )
    payloads = [
        bytes(rng.choices(boundary_bytes, k=rng.randrange(7))) for _ in range(3000)
    ]
    decoded_rows = records(decode(make_topic_df(spark, numbered(payloads))))
    assert [row["message_text"] for row in decoded_rows] == [
        payload.decode(errors="replace") for payload in payloads
    ]


def test_large_strings_arrays_and_numbers_are_not_truncated(spark):
    document = {
        "text": 'a"\\é' * 300_000,
        "list": [True, None, 7, {}] * 30_000,
        "number": 10**3000,
    }
    (row,) = records(
        normalize(
            parse_json_objects(make_topic_df(spark, numbered([document])))
        ).select("document")
    )
    assert json.loads(row["document"]) == document


def test_casts_match_reference_model_for_every_field_type(spark):
    child_fields = (
        Field("a", "long"),
        Field("A"),
        Field("b", "object", (Field("c", "nested", (Field("d", "date"),)),)),
    )
    fields = (
        *(
            Field(
                field_type,
                field_type,
                child_fields if field_type in ("object", "nested") else (),
            )
            for field_type in FIELD_TYPES
        ),
        Field("words", repeated=True),
        Field("numbers", "long", repeated=True),
        Field("anything", lenient=True),
    )
    spec = IndexSpec("types", "keyword", fields)
    payloads = [
        "{" + ",".join(f'"{key}": {value}' for key in spec.allowed_keys) + "}"
        for value in EDGE_CASE_VALUES
    ]

    typed_rows = records(
        conform_to_mapping(
            parse_messages(make_topic_df(spark, numbered(payloads))), spec
        ).select("doc", "mapping_errors")
    )
    for value, payload, row in zip(EDGE_CASE_VALUES, payloads, typed_rows, strict=True):
        errors = set()
        assert row["doc"] == model.cast_members(
            model.parse(payload), spec.fields, errors
        ), value
        assert row["mapping_errors"] == sorted(errors), value


def test_metadata_fast_path_matches_general_path_for_valid_documents(spark):
    objects_df = parse_json_objects(
        make_topic_df(spark, numbered([country("é}"), country('"', 1.5, "𐐀")]))
    )
    batched_df = with_columns(objects_df, batch_id="'b\"1'", processed_time="5L")
    assert_rows(
        normalize(batched_df).selectExpr(append_metadata_expr("document")),
        records(stamp(batched_df).select("document")),
    )
