"""Shape signatures: a JSON object's text with each ordinary value replaced by a type placeholder.

Values that share a placeholder have the same type and can be coerced to the same types. Edge cases, such as
a number near a type's limit or February 29, are kept verbatim. Objects with the same signature therefore
have the same shape, and can be identified in a single pass over the text.
"""

from __future__ import annotations

from millrace.functions.quoting import literal
from millrace.functions.tokens import NUMBER

# Valid JSON contains no control characters other than whitespace, so these two are safe value delimiters.
_OPEN, _CLOSE = "\x02", "\x03"

# An example value for each placeholder. Plain text reduces to an empty JSON string, which is its own example.
_EXAMPLE_VALUES = {
    "": "1",
    ".": "1.5",
    '"': '"1"',
    '".': '"1.5"',
    '"0': '"01"',
    '"-': '"2000-01-01"',
}

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'

# Up to 13 digits are within the range of every numeric type, and of dates as epoch milliseconds.
_UNSIGNED_INTEGER = r"(?:0|[1-9]\d{0,12}+)"
_MONTH_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_TIME = (
    r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?(?:Z|[+-](?:0\d|1[0-7]):[0-5]\d)?"
)

# Text that cannot be parsed as a number, date or boolean and has no Unicode-escaped printable ASCII characters.
_PLAIN_STRING_BODY = (
    r'(?!(?:true|false)")(?:[-\d][-+.:\deETZ]*+)?+(?:[^"\\]++|\\(?!u00[2-7]).)++'
)

# Each match skips punctuation and keys (group 1), then consumes a value. Other groups hold its placeholder or raw text.
_NEXT_VALUE = (
    rf'\G((?:[^"0123456789-]++|{_STRING}\s*+:)*+)'
    rf'(?:(")(?:{_PLAIN_STRING_BODY}(")|[1-8]\d{{3}}(?=-(?:{_MONTH_DAY})(?:{_TIME})?")(-)[^"]++"'
    rf'|{_UNSIGNED_INTEGER}"|{_UNSIGNED_INTEGER}(?=\.\d++")(\.)\d++"|(?=0\d{{1,12}}+")(0)\d++")'
    rf"|-?{_UNSIGNED_INTEGER}(?![.\deE])|-?{_UNSIGNED_INTEGER}(?=\.\d++(?![eE]))(\.)\d++|({_STRING}|{NUMBER}))"
)


def shape_signature(text: str) -> str:
    """Compute the shape signature of text that starts with a well-formed JSON object."""
    return f"regexp_replace({text}, {literal(_NEXT_VALUE)}, {literal(f'$1{_OPEN}$2$3$4$5$6$7$8{_CLOSE}')})"


def build_example_json(signature: str) -> str:
    """Build example JSON with the same shape as every object that has this signature."""
    for placeholder, value in _EXAMPLE_VALUES.items():
        signature = f"replace({signature}, {literal(_OPEN + placeholder + _CLOSE)}, {literal(value)})"
    return f"replace(replace({signature}, {literal(_OPEN)}), {literal(_CLOSE)})"
