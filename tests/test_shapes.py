"""Tests that shape normalization groups similar messages and preserves each value's inferred and compatible types."""

import json
from itertools import product

from millrace.functions import tokens
from millrace.operators import shapes
from millrace.operators.frames import with_columns
from millrace.operators.parsing import member_expr, parse_messages
from tests.support import assert_rows, numbered, records, make_topic_df


def generate_boundary_values():
    """Generate JSON values on both sides of every boundary that shape normalization relies on."""
    integers = [
        "0",
        "7",
        "9" * 13,
        "9" * 14,
        "9" * 15,
        str(2**63 - 1),
        str(2**63),
        "9" * 40,
    ]
    numbers = [
        "".join(parts)
        for parts in product(["", "-"], integers, ["", ".0", ".50", "e2", ".5E40"])
    ]
    days = [
        f"{year}-{month_day}"
        for year in ("0001", "1000", "1582", "2024", "2025", "8999", "9999")
        for month_day in (
            "01-01",
            "02-28",
            "02-29",
            "04-30",
            "04-31",
            "10-10",
            "12-31",
            "13-01",
        )
    ]
    times = [
        "",
        "T23:59:59",
        "T24:00:00",
        "T00:00:60Z",
        "T00:00:00.1234567891Z",
        "T00:00:00+17:59",
        "T23:00:00-18:01",
    ]
    strings = [
        *numbers,
        *map("".join, product(days, times)),
        "",
        "00",
        "007",
        "0" * 20,
        "-01",
        "1.",
        "1 x",
        "+1",
        "-",
    ]
    strings += [
        "true",
        "false",
        "truer",
        "null",
        "|",
        "5|",
        "é",
        '"',
        "\\",
        '":',
        "\x02\x03",
        "1\n",
    ]
    escaped = [r'"1"', r'"12"', r'"true"', r'"2024-01-01"', r'"\ud800"']
    return [*numbers, *map(json.dumps, strings), *escaped, "true", "false"]


def test_shape_preserves_inferred_and_compatible_types(spark):
    values = generate_boundary_values()
    parsed_df = parse_messages(
        make_topic_df(spark, numbered(f'{{"a-1" : {value}}} 2 "x' for value in values))
    )
    values_df = with_columns(parsed_df, v=member_expr("a-1")).where("v IS NOT NULL")
    expected = records(
        values_df.selectExpr(
            "msg_offset",
            shapes._inferred_type_expr("v"),
            f"shiftright({shapes._compatible_types_expr('v')}, 3)",
        )
    )
    entries_df = shapes.explode_shapes(
        shapes.with_shape(parsed_df).select("msg_offset", "shape"), with_fits=True
    )
    assert len(expected) == len(values)
    assert_rows(entries_df.select("msg_offset", "type", "fits"), expected)


def test_similar_messages_share_shape_id_without_casting_values(spark):
    payloads = [
        {"id": f"n{n}", "at": f"2024-03-{n:02d}", "items": [{"n": n, "price": n / 4}]}
        for n in range(1, 32)
    ]
    objects_df = with_columns(
        make_topic_df(spark, numbered(payloads)),
        message_text=tokens.decode("payload"),
        json="map()",
    )
    shapes_df = shapes.with_shape(objects_df)
    assert shapes_df.select("shape_id").distinct().count() == 1
    assert "lambdafunction" not in shapes_df._jdf.queryExecution().analyzed().toString()
