"""Type coercion for JSON tokens. Each conversion returns null if the value is invalid for the target type."""

from __future__ import annotations

from millrace.functions import tokens

# Epoch milliseconds of 0001-01-01T00:00:00.000Z and 9999-12-31T23:59:59.999Z.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999

_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d(?:T\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?"
_INTEGER = r"-?(?:0|[1-9]\d*)"


def coerce(token: str, field_type: str) -> str:
    """Coerce ``token`` to a mapping field type. Object types return the object's JSON text."""
    match field_type:
        case "text" | "keyword":
            return to_text(token)
        case "integer" | "long":
            return to_integral(token, field_type)
        case "float" | "double":
            return to_floating_point(token, field_type)
        case "date":
            return to_timestamp(token)
        case "object" | "nested":
            return f"if({tokens.is_object(token)}, {tokens.decode_tokens(token)}, NULL)"
    raise ValueError(f"unknown field type {field_type!r}")


def to_text(token: str) -> str:
    """Return a string's value, or the original text of a number or boolean."""
    return f"coalesce({tokens.string_value(token)}, if(left({token}, 1) IN ('{{', '['), NULL, {tokens.strip_markers(token)}))"


def to_integral(token: str, sql_type: str) -> str:
    """Cast a number or numeric string to ``sql_type``, truncating toward zero. Return null on overflow."""
    number = tokens.strip_markers(token)
    return f"""try_cast(CASE
        WHEN {tokens.matches(token, _INTEGER, _INTEGER)} THEN {number}
        WHEN {tokens.matches(token, tokens.NUMBER, tokens.NUMBER)} THEN {_integer_part(number)} END AS {sql_type})"""


def to_floating_point(token: str, sql_type: str) -> str:
    """Cast a number or numeric string to ``sql_type``. Return null if the result is not finite."""
    value = f"CAST({tokens.strip_markers(token)} AS {sql_type})"
    return f"""CASE WHEN {tokens.matches(token, tokens.NUMBER, tokens.NUMBER)}
        THEN if(abs({value}) < double('Infinity'), {value}, NULL) END"""


def to_timestamp(token: str) -> str:
    """Parse an ISO string or integer epoch milliseconds within the years 1 to 9999, truncating to milliseconds."""
    is_epoch = tokens.matches(token, r"\d+", _INTEGER)
    millis = f"coalesce({iso_to_epoch_millis(token)}, if({is_epoch}, try_cast({tokens.strip_markers(token)} AS bigint), NULL))"
    in_range = (
        f"filter(array({millis}), ms -> ms >= {MIN_EPOCH_MS} AND ms <= {MAX_EPOCH_MS})"
    )
    return f"timestamp_millis(get({in_range}, 0))"


def iso_to_epoch_millis(token: str) -> str:
    """Convert a valid ISO date or timestamp to epoch milliseconds. The zone defaults to UTC, not the session's."""
    text = tokens.strip_markers(token)
    utc_suffix = f"""CASE
        WHEN NOT contains({token}, 'T') THEN 'T00:00:00Z'
        WHEN endswith({token}, 'Z') OR substring({token}, -6, 1) IN ('+', '-') THEN ''
        ELSE 'Z' END"""
    timestamp = f"try_cast(concat({text}, {utc_suffix}) AS timestamp_ltz)"
    return f"if({tokens.matches(token, _ISO_DATE)}, unix_millis({timestamp}), NULL)"


def _integer_part(number: str) -> str:
    """Return the sign and the digits before the decimal point, after applying the exponent.

    String operations stay exact at the 64-bit limit, where a double loses precision. The shift is
    clamped, since twenty extra digits are enough to overflow any integer type.
    """
    digits = f"regexp_replace({number}, '[.]|[eE].*', '')"
    decimal_pos = f"regexp_instr({number}, '[.eE]') - 1"
    exponent = f"coalesce(double(get(split({number}, '[eE]'), 1)), 0)"
    width = (
        f"int(greatest(0, least({decimal_pos} + {exponent}, length({number}) + 20)))"
    )
    return f"regexp_replace(rpad({digits}, {width}, '0'), '^-?$', '0')"
