"""Strict JSON parsing that preserves JSON types and the exact digits of numbers.

Spark's JSON parser reads ``12`` and ``"12"`` as the same string and converts decimals through a
double. To avoid this, every string and number is rewritten before parsing as a string with a leading or
trailing pipe marker. Any value read as ``string`` is then a *token* that retains its original type and text::

    JSON      "12"   12.50    true   {"a": 1}     [1]      null
    token     |12    12.50|   true   {"a":"1|"}   ["1|"]   NULL

Keys are not encoded, and malformed JSON stays malformed. An escaped lone surrogate is not a valid
character and is replaced with U+FFFD, like an invalid byte.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from millrace.functions import oversized
from millrace.functions.quoting import bind, literal

# RFC 8259 grammar. Atomic and possessive groups keep matching linear and avoid stack overflows.
NUMBER = r"(?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"
_STRING_BODY = r'(?>[^"\\]*)(?:\\.[^"\\]*)*+'
_WHITESPACE = r"[ \t\r\n]*"

# Each match skips punctuation and keys (group 1), then consumes one string or number.
_NEXT_VALUE = (
    rf'\G((?:[^"\d-]+|"{_STRING_BODY}"\s*:)*+)(?:"({_STRING_BODY})"|({NUMBER})(?!\s*:))'
)
_NEXT_TOKEN = (
    rf'\G((?:[^"]+|"{_STRING_BODY}":)*+)(?:(")\|({_STRING_BODY}")|"({NUMBER})\|")'
)
_NEXT_SCALAR = (
    rf'\G((?:[^"tfn]+|"{_STRING_BODY}":)*+)("{_STRING_BODY}"|true|false|null)'
)

_HIGH_HALF = r"\\u[dD][89abAB]\p{XDigit}{2}"
_LOW_HALF = r"\\u[dD][c-fC-F]\p{XDigit}{2}"
_SURROGATE = f"(?:{_HIGH_HALF}|{_LOW_HALF})"
_NEXT_LONE_SURROGATE = (
    rf"\G((?:[^\\]++|{_HIGH_HALF}{_LOW_HALF}|(?!{_SURROGATE})\\.)*+){_SURROGATE}"
)

_MAX_KEY_LENGTH = 50_000
_LONG_KEY = rf'"(?:[^"\\]|\\.){{{_MAX_KEY_LENGTH // 2}}}+{_STRING_BODY}":'
_NEXT_LONG_KEY = rf'\G((?:[^"]++|(?!{_LONG_KEY})"{_STRING_BODY}")*+)"{_STRING_BODY}"'

SEPARATOR = "\x1f"

_SCALAR_ROOTS = {
    "string": oversized.STRICT_STRING,
    "number": rf"{NUMBER}(?!\d)",
    "boolean": "true|false",
    "null": "null",
}

_UNLIMITED_JSON_OPTIONS = ", ".join(
    f"'{limit}', '{2**31 - 1}'"
    for limit in ("maxStringLen", "maxNumLen", "maxNestingDepth")
)
_STRICT_JSON_OPTIONS = f"map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', {_UNLIMITED_JSON_OPTIONS})"


def decode(payload: str) -> str:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return f"make_valid_utf8(CAST({payload} AS string))"


def encode_tokens(text: str) -> str:
    """Encode the strings and numbers in JSON text as tokens."""
    repaired = f"regexp_replace({text}, {literal(_NEXT_LONE_SURROGATE)}, {literal(r'$1\\ufffd')})"
    sanitized = f"if(contains({text}, {literal(r'\u')}), {repaired}, {text})"
    return f"""regexp_replace({sanitized}, {literal(_NEXT_VALUE)}, '$1"$3|$2"')"""


def decode_tokens(token: str) -> str:
    """Decode an object or array token to compact JSON text."""
    return f"regexp_replace({token}, {literal(_NEXT_TOKEN)}, '$1$2$3$4')"


def read(encoded_json: str, schema: str) -> str:
    """Parse the first value of token-encoded JSON using a schema with ``string`` leaves. Trailing text is ignored."""
    return f"from_json({encoded_json}, {literal(schema)}, {_STRICT_JSON_OPTIONS})"


def read_struct(token: str, schema: str) -> str:
    """Parse a struct with :func:`read`. Keys too long for the parser are masked, since no mapping declares them."""
    masked = f"""regexp_replace({token}, {literal(_NEXT_LONG_KEY)}, {literal(r'$1"\\u001f"')})"""
    return read(
        f"if(octet_length({token}) > {_MAX_KEY_LENGTH}, {masked}, {token})", schema
    )


def members(encoded_json: str) -> str:
    """Parse an object into a key-to-token map in input order. Return null for non-objects and malformed JSON.

    A duplicate key keeps its first position and its last value. There is no limit on depth or length.
    """
    keys_and_values = read(oversized.top_level_list("marked"), "array<string>")
    keys, values = (
        f"filter(listed, (part, i) -> i % 2 = {parity})" for parity in (0, 1)
    )
    pairs = bind(
        f"zip_with({keys}, {values}, (key, value) -> struct(key, value))",
        listed=keys_and_values,
    )
    may_be_oversized = f"octet_length(marked) > {oversized.MIN_CHARS} AND marked RLIKE {literal(f'^{_WHITESPACE}[{{]')}"
    entries = f"CASE WHEN sent IS NOT NULL THEN map_entries(sent) WHEN {may_be_oversized} THEN {pairs} END"
    has_distinct_keys = (
        "array_size(array_distinct(map_keys(sent))) = array_size(map_keys(sent))"
    )
    return bind(
        f"if({has_distinct_keys}, sent, {_deduplicate_keys(entries)})",
        marked=encoded_json,
        sent=read("marked", "map<string, string>"),
    )


def _deduplicate_keys(entries: str) -> str:
    """Build a map from entries that may have duplicate keys. Sorting by key and position makes duplicates adjacent."""
    firsts, lasts = (
        f"filter(by_key, (e, i) -> NOT (e.key <=> get(by_key, i {step}).key))"
        for step in ("- 1", "+ 1")
    )
    merged = f"zip_with({firsts}, {lasts}, (head, tail) -> struct(head.i, struct(head.key, tail.value) AS entry))"
    sorted_entries = (
        f"sort_array(transform({entries}, (e, i) -> struct(e.key, i, e.value)))"
    )
    return bind(f"map_from_entries(sort_array({merged}).entry)", by_key=sorted_entries)


def object_token(token_map: str) -> str:
    """Serialize a key-to-token map as an object token."""
    is_scalar = "startswith(e.value, '|') OR endswith(e.value, '|')"
    pair = f"concat({json_string('e.key')}, ':', if({is_scalar}, {json_string('e.value')}, coalesce(e.value, 'null')))"
    return f"concat('{{', array_join(transform(map_entries({token_map}), e -> {pair}), ','), '}}')"


def extract_scalars(token: str) -> str:
    """Extract all string, number, boolean and null tokens at any depth of a container token, in order."""
    scalars = f"regexp_extract_all({token}, {literal(_NEXT_SCALAR)}, 2)"
    return read(f"concat('[', array_join({scalars}, ','), ']')", "array<string>")


def extract_skeleton(token: str) -> str:
    """Replace each scalar in a container token with ``0`` (see :func:`extract_scalars`)."""
    return f"regexp_replace({token}, {literal(_NEXT_SCALAR)}, {literal(r'$1\0')})"


def extract_plain_values(text: str, keys: Sequence[str]) -> str:
    """Extract tokens from an object with exactly ``keys``, in order, whose values are numbers or escape-free strings.

    The tokens are joined by ``SEPARATOR``, which none of them can contain. Other input is returned unchanged.
    """
    value = rf'(?:"([^"\\\x00-\x1f]*)"|({NUMBER}))'
    pairs = (
        _WHITESPACE.join(
            ["", re.escape(json.dumps(key, ensure_ascii=False)), ":", value, ""]
        )
        for key in keys
    )
    pattern = rf"(?s)^\{{{','.join(pairs)}\}}.*"
    replacement = SEPARATOR.join(
        f"${2 * position}|${2 * position - 1}" for position in range(1, len(keys) + 1)
    )
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def extract_elements(token: str) -> str:
    """Extract the tokens of an array's non-null elements, treating a non-array value as a single-element array.

    An array with an element nested too deeply for the parser is itself the only element, and fails every coercion.
    """
    elements = f"if(startswith({token}, '['), {read(token, 'array<string>')}, NULL)"
    return f"array_compact(coalesce({elements}, array({token})))"


def non_object_root_type(text: str) -> str:
    """Return the JSON type of the first value in non-object input, or null if the input is malformed."""

    def starts_with(pattern: str) -> str:
        return f"{text} RLIKE {literal(f'^{_WHITESPACE}(?:{pattern})')}"

    scalar_cases = " ".join(
        f"WHEN {starts_with(pattern)} THEN '{name}'"
        for name, pattern in _SCALAR_ROOTS.items()
    )
    is_array = f"{starts_with(re.escape('['))} AND {oversized.top_level_list(encode_tokens(text))} IS NOT NULL"
    return f"CASE {scalar_cases} WHEN {is_array} THEN 'array' END"


def json_type(token: str) -> str:
    return f"""CASE
        WHEN startswith({token}, '|') THEN 'string' WHEN endswith({token}, '|') THEN 'number'
        WHEN {is_object(token)} THEN 'object' WHEN startswith({token}, '[') THEN 'array'
        WHEN {token} IS NULL THEN 'null' ELSE 'boolean' END"""


def is_object(token: str) -> str:
    return f"startswith({token}, '{{')"


def string_value(token: str) -> str:
    """Return the value of a string token, or null for any other type."""
    return f"if(startswith({token}, '|'), substring({token}, 2), NULL)"


def strip_markers(token: str) -> str:
    """Remove the pipe markers from a token. The value itself must not contain pipes."""
    return f"replace({token}, '|')"


def json_text(token: str, escape: bool = True) -> str:
    """Serialize any token as compact JSON. See :func:`json_string` for ``escape``."""
    return f"""CASE
        WHEN startswith({token}, '|') THEN {json_string(f"substring({token}, 2)", escape)}
        WHEN endswith({token}, '|') THEN {strip_markers(token)}
        ELSE coalesce({decode_tokens(token)}, 'null') END"""


def json_string(text: str, escape: bool = True) -> str:
    """Quote ``text`` as a JSON string, escaping only quotes, backslashes and control characters.

    ``escape=False`` is much faster, but the text must not contain any of those characters.
    """
    return (
        f"btrim(to_json(array({text})), '[]')"
        if escape
        else f"""concat('"', {text}, '"')"""
    )


def string_token(text: str) -> str:
    return f"concat('|', {text})"


def number_token(number: str) -> str:
    return f"concat(CAST({number} AS string), '|')"


def matches(token: str, string_pattern: str, number_pattern: str | None = None) -> str:
    """Check whether a token is a string matching ``string_pattern`` or a number matching ``number_pattern``."""
    alternatives = rf"\|(?:{string_pattern})" + (
        rf"|(?:{number_pattern})\|" if number_pattern else ""
    )
    anchored_pattern = rf"^(?:{alternatives})\z"
    return f"{token} RLIKE {literal(anchored_pattern)}"
