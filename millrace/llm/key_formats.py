"""Structural detection of key material, by validating nested lengths and the fields each format requires."""

from __future__ import annotations

import base64
import binascii
import json
import re

# DER tags: INTEGER 02, BIT STRING 03, OCTET STRING 04, OBJECT IDENTIFIER 06, SEQUENCE 30, optional fields 81, a0, a1.
# Each private key format is a sequence with these fields (RFC 8017, RFC 5958, RFC 5915).
DER_LAYOUTS = {
    "rsa_private_key": re.compile(rb"\x02{9}\x30?"),
    "dsa_private_key": re.compile(rb"\x02{6}"),
    "ec_private_key": re.compile(rb"\x02\x04\xa0?\xa1?"),
    "pkcs8_private_key": re.compile(rb"\x02\x30\x04\xa0?[\x81\xa1]?"),
    "encrypted_private_key": re.compile(rb"\x30\x04"),
}
INTEGER = 0x02
OBJECT_IDENTIFIER = 0x06
SEQUENCE = 0x30

# Password-based encryption OIDs start with 1.2.840.113549.1.5 or 1.2.840.113549.1.12.
PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid JWT signature lengths in bytes, by algorithm (RFC 7518, RFC 8037).
SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{family}{bits}": range(128, 1025)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with optional padding. Return empty bytes for invalid base64."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded.replace("-", "+").replace("_", "/") + "=" * (-len(unpadded) % 4),
            validate=True,
        )
    except binascii.Error:
        return b""


def from_hex(text: str) -> bytes:
    """Decode pairs of hexadecimal digits. Return empty bytes for invalid input."""
    try:
        return bytes.fromhex(text.removeprefix("0x"))
    except ValueError:
        return b""


def detect_private_key_format(data: bytes) -> str | None:
    """Return the private key format matching all of ``data``, or None. Public keys and certificates do not match."""
    if data.startswith(OPENSSH_MAGIC):
        return (
            "openssh_private_key"
            if _is_openssh_key(data[len(OPENSSH_MAGIC) :])
            else None
        )
    match _parse_der_fields(data) if data.startswith(bytes([SEQUENCE])) else []:
        case [(_, body)] if (fields := _parse_der_fields(body)) and _has_key_header(
            fields
        ):
            tags = bytes(tag for tag, _ in fields)
            return next(
                (
                    name
                    for name, layout in DER_LAYOUTS.items()
                    if layout.fullmatch(tags)
                ),
                None,
            )
    jwk = _parse_json_object(data) or {}
    return "json_web_key" if "kty" in jwk and jwk.keys() & {"d", "k"} else None


def detect_token_format(token: str) -> str | None:
    """Return ``signed_token`` if the JWT's signature length matches its algorithm and its claims are a JSON object."""
    header, claims, signature = map(from_base64, token.split("."))
    algorithm = (_parse_json_object(header) or {}).get("alg")
    has_valid_length = isinstance(algorithm, str) and len(
        signature
    ) in SIGNATURE_BYTES.get(algorithm, ())
    return (
        "signed_token"
        if has_valid_length and _parse_json_object(claims) is not None
        else None
    )


def _parse_json_object(data: bytes) -> dict | None:
    try:
        return json.loads(data.decode()) if data.startswith(b"{") else None
    except (ValueError, RecursionError):
        return None


def _parse_der_fields(data: bytes) -> list[tuple[int, bytes]]:
    """Parse ``data`` into (tag, content) pairs. Return an empty list unless the fields span it exactly."""
    fields, position = [], 0
    while position + 2 <= len(data):
        tag = data[position]
        length = data[position + 1]
        position = position + 2
        if length >= 0x80:
            length_octets = length - 0x80
            length = int.from_bytes(data[position : position + length_octets])
            position = position + length_octets
        fields.append((tag, data[position : position + length]))
        position += length
    return fields if position == len(data) else []


def _has_key_header(fields: list[tuple[int, bytes]]) -> bool:
    """Check that the fields start with version 0 or 1 and an optional algorithm, or with an encryption scheme."""
    (first_tag, first), (second_tag, second) = (fields * 2)[:2]
    if first_tag == INTEGER:
        return first in (b"\0", b"\1") and (
            second_tag != SEQUENCE or bool(_get_algorithm_oid(second))
        )
    return first_tag == SEQUENCE and _get_algorithm_oid(first).startswith(
        PASSWORD_SCHEMES
    )


def _get_algorithm_oid(sequence: bytes) -> bytes:
    return next(
        (
            content
            for tag, content in _parse_der_fields(sequence)[:1]
            if tag == OBJECT_IDENTIFIER
        ),
        b"",
    )


def _is_openssh_key(data: bytes) -> bool:
    """Check for three cipher and KDF strings, a key count of 1, then the public and private key strings."""
    position = 0
    for is_string in (True, True, True, False, True, True):
        value = int.from_bytes(data[position : position + 4])
        position = position + 4
        if is_string:
            position += value
        elif value != 1:
            return False
    return position == len(data)
