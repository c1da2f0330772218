"""Fallback for JSON that exceeds Spark's parser limits of 1,000 nesting levels or 50,000 characters per key.

Such input is rare, and only its top level needs parsing. It is rewritten as a flat array of strings that
Spark can parse, with each nested object or array serialized as one string. The input is already
token-encoded (see :mod:`millrace.functions.tokens`), so it contains no unquoted numbers.
"""

from __future__ import annotations

from millrace.functions.quoting import bind, literal

# Shorter input cannot exceed either limit.
MIN_CHARS = 2_000

_ANY_STRING = r'"(?>[^"\\]*)(?:\\.[^"\\]*)*+"'
STRICT_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_WHITESPACE = r"[ \t\r\n]*+"

# A segment ends at the next bracket outside a string literal.
_BRACKET_SEGMENT = rf'\G(?:[^"\[\]{{}}]++|{_ANY_STRING})*+[\[\]{{}}]'

# RFC 8259 grammar for a sequence of containers, with each nested container reduced to its opening bracket.
_VALUE = rf"{_WHITESPACE}(?:{STRICT_STRING}|true|false|null|[\[{{]){_WHITESPACE}"
_KEY_VALUE_PAIR = rf"{_WHITESPACE}{STRICT_STRING}{_WHITESPACE}:{_VALUE}"
_FLAT_CONTAINER = rf"^{_WHITESPACE}[\[{{](?:(?:{_VALUE}(?:,{_VALUE})*+|{_WHITESPACE})\]|(?:{_KEY_VALUE_PAIR}(?:,{_KEY_VALUE_PAIR})*+|{_WHITESPACE})\}})*+\z"


def top_level_list(encoded_json: str) -> str:
    """Return the top-level keys and values of the leading container as a flat JSON array.

    Return null if the container is malformed at any depth.
    """
    segments = f"regexp_extract_all({encoded_json}, {literal(_BRACKET_SEGMENT)}, 0)"
    indexed_segments = f"transform({segments}, (piece, i) -> struct(i, right(piece, 1) IN ('[', '{{') AS opens, piece))"
    # Level counts the brackets open before a segment's own, derived from its rank among opening or closing segments.
    struct_fields = "p.i, p.opens, p.piece"
    opening = f"transform(filter(places, p -> p.opens), (p, k) -> struct(2 * k - p.i AS level, {struct_fields}))"
    closing = f"transform(filter(places, p -> NOT p.opens), (p, k) -> struct(p.i - 2 * k AS level, {struct_fields}))"
    end_index = "array_min(filter(levelled, p -> p.level <= 1 AND NOT p.opens).i)"

    def join_brackets(predicate: str) -> str:
        return f"array_join(transform(filter(by_level, p -> {predicate}), p -> right(p.piece, 1)), '')"

    # When sorted by nesting level, containers close in the order they were opened.
    brackets_match = f"translate({join_brackets('p.opens')}, '[{{', ']}}') = {join_brackets('NOT p.opens')}"
    is_well_formed = f"{brackets_match} AND array_join(by_level.piece, '') RLIKE {literal(_FLAT_CONTAINER)}"
    flat_json = f"array_join(sort_array(transform(by_level, p -> struct(p.i, {_rewrite_segment('p')} AS text))).text, '')"
    return bind(
        f"if({is_well_formed}, {flat_json}, NULL)",
        places=indexed_segments,
        levelled=f"concat({opening}, {closing})",
        last=end_index,
        by_level="sort_array(filter(levelled, p -> p.i <= last))",
    )


def _rewrite_segment(segment: str) -> str:
    def replace_outside_strings(text: str, characters: str, replacement: str) -> str:
        pattern = rf'\G((?:[^"{characters}]++|{_ANY_STRING})*+)[{characters}]'
        return f"regexp_replace({text}, {literal(pattern)}, '$1{replacement}')"

    compact = replace_outside_strings(f"{segment}.piece", r" \t\r\n", "")
    escaped = f"""regexp_replace({compact}, {literal(r'["\\]')}, {literal(r"\\$0")})"""
    top_level = replace_outside_strings(
        f"left({segment}.piece, length({segment}.piece) - 1)", ":", ","
    )
    return f"""CASE {segment}.level
        WHEN 0 THEN '['
        WHEN 1 THEN {top_level} || if({segment}.opens, '"' || right({segment}.piece, 1), ']')
        ELSE {escaped} || if({segment}.level = 2 AND NOT {segment}.opens, '"', '') END"""
