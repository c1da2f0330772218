"""Generators for small edge-case test tables. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from millrace.catalog import INDICES, MESSAGE_TABLES
from tests.support import MESSAGE_ARROW_SCHEMA, START, TIMESTAMP

# Boundary values for each data type, as raw JSON text.
EDGE_CASE_VALUES = (
    *"null true false 0 -0 -1 1.0 1.50 -1.9 0.5 -0.5 1e3 1E+2 12e-1 0e99 1e-400 1e39 1e400 -1e400".split(),
    *"2147483647 2147483648 -2147483648.9 -2147483649 3.4028235e38 3.5e38 200000000.7 49999999.9".split(),
    *"9223372036854775807 9223372036854775807.9 9223372036854775808 -9223372036854775808".split(),
    *"9.223372036854775807e18 0.99999999999999999999999 9007199254740993.0 0.00000000000000000000012e23".split(),
    *"253402300799999 253402300800000 -62135596800000 -62135596800001 1741000000000.0".split(),
    "1" + "0" * 60,
    *"[] [null] [1] [[1]] {} [{}] [[]]".split(),
    '[1,null,"e",true,{"a":1},["f"],2.50]',
    '{"b":{"c":[1.0,{"d":"2025-01-01"}]},"a":1,"a":"x","b.c":true,"":0}',
    *map(
        json.dumps,
        (
            "",
            " ",
            "12",
            " 12",
            "12 ",
            "12\n",
            "+12",
            "012",
            "-7",
            "1.",
            ".5",
            "1e2",
            "0x1F",
            "1d",
            "١٢",
        ),
    ),
    *map(
        json.dumps,
        (
            "NaN",
            "Infinity",
            "true",
            "null",
            "{}",
            '{"a":1}',
            "[1]",
            "|",
            "|12",
            "12|",
            "|x|",
            "$1\\",
        ),
    ),
    *map(
        json.dumps,
        (
            "d",
            "g",
            "ga",
            "D",
            'a": 1, "b',
            "tab\there",
            "\x00\x1f\x7f\u2028",
            "𐐀😀",
            "\uffff",
        ),
    ),
    *map(
        json.dumps,
        (
            "2025-02-28",
            "2025-02-29",
            "2024-02-29",
            "2025-13-01",
            "0001-01-01",
            "0000-12-31",
            "1582-10-10",
        ),
    ),
    *map(
        json.dumps,
        (
            "2025-02-28T23:59:59.9999999999Z",
            "2025-03-01T05:29:59+05:30",
            "2025-01-31T16:00:00-08:00",
        ),
    ),
    *map(
        json.dumps,
        (
            "1969-12-31T23:59:59.9995",
            "9999-12-31T23:59:59-01:00",
            "0001-01-01T00:00:00+01:00",
            "2025",
        ),
    ),
    *map(
        json.dumps,
        (
            "2025-02-01 10:00:00",
            "2025-02-01T10:00",
            "2025-02-01T25:00:00",
            "2025-02-01T23:59:60Z",
        ),
    ),
    *map(
        json.dumps,
        (
            "2025-02-01Z",
            "2025-2-1",
            "2025-02-01T10:00:00+0530",
            "2025-02-01T10:00:00.Z",
        ),
    ),
    '"\\u0032025-02-10"',
    '"a\\/b"',
)

EDGE_CASE_PAYLOADS = (
    None,
    *(
        b"",
        b" \r\n",
        b"{}",
        b"[]",
        b"null",
        b"true, more",
        b"42, more",
        b"12:30",
        b"-",
        b"007",
        b"1e5",
        b"nope",
    ),
    *(
        b'"text"',
        b'"a": 1',
        b'"{\\"a\\": 1}"',
        b'[{"a": 1}]',
        b"[1,]",
        b"[1 2]",
        b'{"a": 1,}',
        b"{'a': 1}",
        b"{a: 1}",
    ),
    *(
        b"{1: 2}",
        b'{"a" 1}',
        b'{"a": 01}',
        b'{"a": 1.}',
        b'{"a": .5}',
        b'{"a": +1}',
        b'{"a": NaN}',
        b'{"a": -Infinity}',
    ),
    *(
        b'{"a": "x\ny"}',
        b'{"a": "\\q"}',
        b'{"a": 1 /* c */}',
        b'{"a": [1}',
        b'{"a": 1"b"}',
        b'\x0c{"a": 1}',
    ),
    *(
        b'\xef\xbb\xbf{"a": 1}',
        b"\xed\xa0\x80\xf0\x90\x80\xc0\xaf",
        b'{"": 1}',
        b'{"batch_id": 1, "x": 2.50, "batch_id": [3]}',
    ),
    b'{"a": ' * 40 + b"1" + b"}" * 40,
)

_IDS = (
    *("Hot", "HOT") * 7,
    *(f"Id-{number}" for number in range(16)),
    *(
        "",
        " ",
        "Hot ",
        " hot",
        "a b",
        "a\u00a0 b",
        "a\x1cb",
        "\u00e9",
        "e\u0301",
        "ΟΔΟΣ",
        "İl",
        "𐐀",
        "\uffff",
    ),
    *("x" * 512, "x" * 513, "İ" * 171),
)
_TYPICAL_VALUES = {
    "integer": ("1", "300", "600", "601", '"450"'),
    "long": ("5", "50000000", "125000000", "200000000", "200000001"),
    "float": ("0.1", "50", "199.99", '"200"', "200.00002"),
    "date": (
        '"2025-02-01"',
        "1739000000000",
        '"2015-06-01T12:00:00Z"',
        '"2025-03-01T00:00:00Z"',
    ),
}
_EXTRA_KEYS = (
    "continent",
    "currency",
    "continent",
    "Name",
    "name ",
    "batch_id",
    "metadata.rev",
    "rev",
    "é",
)

_SCHEMAS = {
    "country_index": {
        **dict.fromkeys(("doc_id", "name", "capital"), pa.string()),
        "population": pa.int64(),
        **dict.fromkeys(("source_topic", "batch_id"), pa.string()),
        "processed_time": pa.int64(),
    },
    "bulk_responses": {
        "batch_id": pa.string(),
        "attempt": pa.int32(),
        "index_name": pa.string(),
        "sent_at": TIMESTAMP,
        "request_bytes": pa.int64(),
        "http_status": pa.int32(),
        "took_ms": pa.int64(),
        "entries": pa.list_(
            pa.struct(
                {
                    "doc_id": pa.string(),
                    "status": pa.int32(),
                    "error_type": pa.string(),
                    "reason": pa.string(),
                }
            )
        ),
    },
    "offset_commits": {
        "commit_id": pa.int64(),
        "group_name": pa.string(),
        **dict.fromkeys(("partition_id", "next_offset"), pa.int64()),
        "committed_at": TIMESTAMP,
    },
    "saved_searches": {
        **dict.fromkeys(("search_id", "min_population", "max_population"), pa.int64()),
        **dict.fromkeys(("sort_field", "sort_order"), pa.string()),
        "page_size": pa.int32(),
    },
    "index_mappings": {
        **dict.fromkeys(("mapping_type", "topic", "id_field"), pa.string()),
        "required_fields": pa.list_(pa.string()),
        "mapping_json": pa.string(),
    },
    **dict.fromkeys(MESSAGE_TABLES.values(), MESSAGE_ARROW_SCHEMA),
}


def write_empty_tables(folder):
    for name, schema in _SCHEMAS.items():
        pq.write_table(pa.schema(schema).empty_table(), folder / f"{name}.parquet")


def write_awkward_tables(folder, recorded=None, seed=7):
    """Write each edge-case table as two shuffled Parquet files, adding rows from directory ``recorded`` if given."""
    rng = random.Random(seed)
    tables = {MESSAGE_TABLES[spec.name]: _generate_topic(rng, spec) for spec in INDICES}
    tables |= {
        "country_index": _index(rng),
        "bulk_responses": _generate_responses(rng),
        "offset_commits": _generate_commits(rng, tables["country_messages"]),
        "saved_searches": _generate_searches(rng),
        "index_mappings": _generate_mappings(),
    }
    for name, rows in tables.items():
        if recorded:
            rows += [
                tuple(row.values())
                for row in pq.read_table(recorded / f"{name}.parquet").to_pylist()
            ]
            if name in ("country_index", "index_mappings"):
                rows = list({row[0]: row for row in rows}.values())
        rng.shuffle(rows)
        schema = pa.schema(_SCHEMAS[name])
        (folder / f"{name}.parquet").mkdir()
        for part in (0, 1):
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows[part::2]], schema
            )
            pq.write_table(table, folder / f"{name}.parquet" / f"part-{part}.parquet")


def _generate_topic(rng, spec):
    """Generate messages with edge-case offsets and timestamps.

    Offsets cross block boundaries and include negative and very large 64-bit values.
    Timestamps include ties, late arrivals and large forward jumps.
    """
    payloads = [
        _generate_payload(rng, spec)
        for _ in range(900 if spec.name == "countries" else 250)
    ] + list(EDGE_CASE_PAYLOADS)
    offsets = {900: 65_500, 901: -40, 902: 2**62, 903: 0}
    partition_times = dict.fromkeys(offsets, START)
    rows = []
    for payload in payloads:
        partition = rng.choice((900, 900, 900, 901, 902, 903))
        offsets[partition] += rng.choice((1,) * 12 + (2, 9, 65_536, 10**9))
        partition_times[partition] += timedelta(
            milliseconds=rng.choice((0, 0, 0.4, 1, 5, 90, 700, 1500, 2999, 3000, 9000))
        )
        partition_times[partition] += timedelta(hours=9 * (rng.random() < 0.04))
        event_time = partition_times[partition] - timedelta(
            hours=30 * (rng.random() < 0.05)
        )
        if partition == 903 and rng.random() < 0.03:
            event_time = datetime(
                rng.choice((1969, 2400)), 12, 31, 23, 59, 59, 999_500, timezone.utc
            )
        topic = f"feed.{spec.name}" if rng.random() < 0.95 else "feed.mixed"
        row = (
            offsets[partition],
            partition,
            topic,
            event_time,
            rng.choice((None, "key")),
            payload,
        )
        rows += [row] * rng.choice((1,) * 15 + (2, 2, 9))
    return rows


def _generate_payload(rng, spec):
    json_text = _generate_object(
        rng, spec.fields, oddness=rng.choice((0, 0, 0.03, 0.4)), id_field=spec.id_field
    )
    suffix = rng.choice(("",) * 6 + ("\r\n", ' {"a": 1}', ', "x'))
    payload = (rng.choice(("", "", " \n")) + json_text + suffix).encode()
    corruption_draw = rng.random()
    if corruption_draw < 0.03:
        return payload[: rng.randrange(len(payload))]
    return (
        payload.replace(b"Id-1", b"Id-\xe2\x82") if corruption_draw < 0.1 else payload
    )


def _generate_object(rng, fields, oddness, id_field=None):
    members = [
        (f.name, _generate_value(rng, f, oddness / (4 if f.name == id_field else 1)))
        for f in fields
    ]
    members = [member for member in members if rng.random() > 0.03]
    rng.shuffle(members)
    while rng.random() < 0.1:
        key = rng.choice((*_EXTRA_KEYS, *(f.name for f in fields)))
        members.insert(
            rng.randint(0, len(members)), (key, rng.choice(EDGE_CASE_VALUES))
        )
    colon, comma = rng.choice(((":", ","), (": ", ", "), ("\t:\n", " , ")))
    return (
        "{"
        + comma.join(
            f"{_generate_key(rng, key)}{colon}{value}" for key, value in members
        )
        + "}"
    )


def _generate_key(rng, key):
    return json.dumps(key, ensure_ascii=False).replace(
        "a", "\\u0061" if rng.random() < 0.05 else "a"
    )


def _generate_value(rng, field, oddness, in_list=False):
    if rng.random() < oddness:
        return rng.choice(EDGE_CASE_VALUES)
    if rng.random() < 0.02:
        return "null"
    if field.is_list and not in_list and rng.random() < 0.85:
        return (
            "["
            + ",".join(
                _generate_value(rng, field, oddness, True)
                for _ in range(rng.randrange(4))
            )
            + "]"
        )
    if field.fields:
        return _generate_object(rng, field.fields, oddness)
    if field.type in _TYPICAL_VALUES:
        return rng.choice(_TYPICAL_VALUES[field.type])
    candidates = (
        ("d", "f", "g", "ga", "D")
        if field.repeated
        else (*_IDS, *(f"Rare-{rng.randrange(60)}",) * 8)
    )
    return json.dumps(rng.choice(candidates), ensure_ascii=rng.random() < 0.5)


_POPULATIONS = (
    None,
    -(2**63),
    -17,
    -16,
    -1,
    0,
    1,
    15,
    16,
    255,
    256,
    4096,
    50_000_000,
    125_000_000,
    2**60,
    2**63 - 1,
)


def _index(rng):
    doc_ids = dict.fromkeys(
        [
            *(name.lower() for name in _IDS[::2]),
            *(f"old-{number}" for number in range(90)),
        ]
    )
    text_values = (None, "", "Hot", "hot", "Zed", "É", "𐐀", "\uffff")
    metadata = (
        (None, None, None),
        ("feed.countries", "earlier", 1),
        ("feed.countries", "later", 2**50),
    )
    return [
        (
            doc_id,
            rng.choice(text_values),
            rng.choice(text_values),
            rng.choice(_POPULATIONS),
            *rng.choice(metadata),
        )
        for doc_id in doc_ids
    ]


def _generate_searches(rng):
    return [
        (
            search_id,
            rng.choice((None, None, *_POPULATIONS)),
            rng.choice((None, None, *_POPULATIONS)),
            rng.choice(
                (None, "", "capital", "capital.keyword", "name.keyword", "population")
            ),
            rng.choice((None, "asc", "desc", "desc", "DESC")),
            rng.choice((None, -1, 0, 1, 3, 7, 1000)),
        )
        for search_id in range(-150, 0)
    ]


def _generate_responses(rng):
    rows = []
    for batch_no in range(120):
        for attempt in rng.sample((1, 2, 3, 4), rng.randint(1, 3)):
            entries = [
                (
                    {
                        "doc_id": rng.choice((None, *(name.lower() for name in _IDS))),
                        "status": rng.choice((None, 200, 400)),
                        "error_type": rng.choice((None,) * 6 + ("refused", "")),
                        "reason": rng.choice((None, "because")),
                    }
                    if rng.random() < 0.95
                    else None
                )
                for _ in range(rng.randrange(5))
            ]
            request_bytes = rng.randrange(2000)
            row = (
                *(
                    f"batch-{batch_no}",
                    attempt,
                    rng.choice(("countries", "countries", "orders")),
                ),
                START + timedelta(days=rng.randrange(8)),
                rng.choice((None, *(request_bytes,) * 8)),
                rng.choice((None, 503, 200, 200, 200)),
                rng.choice(
                    (
                        None,
                        *(
                            3
                            + 2 * len(entries)
                            + request_bytes // 100
                            + rng.randrange(4),
                        )
                        * 8,
                    )
                ),
                rng.choice((None, *(entries,) * 8)),
            )
            rows += [row] * rng.choice((1, 1, 1, 3))
    return rows


def _generate_commits(rng, messages):
    """Generate offset commits. One consumer group skips partition 902; another commits only on an empty partition."""
    rows = [(-999, "stray", 999, 5, START)]
    for commit_id, (offset, partition, *_) in enumerate(rng.sample(messages, 80), 1):
        group_name = (
            "archiver"
            if partition == 902
            else rng.choice(("indexer", "indexer", "archiver"))
        )
        rows.append(
            (
                -commit_id,
                group_name,
                partition,
                offset + rng.randrange(2),
                START + timedelta(days=rng.randrange(6)),
            )
        )
    return rows


def _generate_mappings():
    def build_mapping(**properties):
        field_mappings = {
            key: {"type": value} if isinstance(value, str) else value
            for key, value in properties.items()
        }
        return json.dumps({"properties": field_mappings})

    alternate_mapping = build_mapping(
        name="keyword",
        Name="text",
        capital="text",
        population="double",
        doc_id="long",
        rev="nested",
    )
    return [
        *(
            (
                s.name,
                f"feed.{s.name}",
                s.id_field,
                list(s.required),
                json.dumps(s.to_mapping()),
            )
            for s in INDICES[::4]
        ),
        ("COUNTRIES", "feed.mixed", "capital", ["population"], alternate_mapping),
        (
            "../It's `odd`",
            "feed.silent",
            "undeclared",
            [],
            build_mapping(**{"a.b `c'": "date", "batch_id": "keyword"}),
        ),
        ("missing", "feed.orders", "order_id", [], None),
        ("cut", "feed.orders", "order_id", [], '{"properties": {'),
        ("list", "feed.orders", "order_id", [], "[]"),
        ("bare", "feed.orders", "order_id", [], '{"mappings": {}}'),
        (
            "deep",
            "feed.orders",
            "order_id",
            [],
            build_mapping(a={"type": "object", "properties": {"b": {"type": "shape"}}}),
        ),
    ]
