"""Secret detection and redaction: three base regex patterns, plus candidates validated by decoding them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from millrace.llm.frames import Columns, map_column, sanitize_text
from millrace.llm.key_formats import (
    from_base64,
    from_hex,
    detect_private_key_format,
    detect_token_format,
)

# Findings with the same start offset are sorted in this order. The base kinds need only a pattern match.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "pem", "token", "basic", "encoded")

ASSIGNMENT = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
MIN_VALUE_CHARS = 8
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")

# Candidate patterns. A match is reported only if its decoded content passes validation.
PEM_BLOCK = re.compile(
    r"-----BEGIN [A-Z0-9 ]+-----([A-Za-z0-9+/=\s\\]+)(?:-----END [A-Z0-9 ]+-----)?"
)
PEM_LINE_BREAK = re.compile(r"\s|\\[rn]")
TOKEN = re.compile(r"(?a)(?<![\w-])e[wy][\w-]{8,}+\.[\w-]++\.[\w-]++")
BASIC_AUTH = re.compile(r"Basic ([A-Za-z0-9+/]{8,}={0,2})")
USER_AND_PASSWORD = re.compile(rb"[!-9;-~]+:[ -~]+")
ENCODED_RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
PLAIN_TEXT = re.compile(rb"[\t\n\r -~]+")

# Every finding contains a match for this pattern, so one linear-time regex pass lets most texts skip the full scan.
PREFILTER_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA|-----BEGIN |Basic |[A-Za-z0-9+/_-]{20}"""

FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int, structure: string>>"


class Finding(NamedTuple):
    """A detected secret's span in code points, end exclusive. ``structure`` is the validated format, if any."""

    kind: str
    start: int
    end: int
    structure: str | None = None


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``findings`` (sorted by start, then kind) for each row, in one pass without a shuffle.

    Findings of the same kind never overlap; those of different kinds may. A null or empty text has no
    findings, and long texts are not truncated. Null ids and duplicate rows pass through, an empty table
    gives an empty result, and other columns are ignored.
    """
    return map_column(
        docs.select("doc_id", sanitize_text()),
        lambda texts: [_scan_batch(texts)],
        f"findings {FINDINGS_SCHEMA}",
    )


def redact_secrets(docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Replace each run of findings in ``text`` with ``mask``, keeping all rows and columns. A null text stays null."""

    def redact(texts: pa.Array) -> Columns:
        return [
            [
                _mask_findings(text, findings, mask) if findings else text
                for text, findings in zip(texts.to_pylist(), _scan_batch(texts))
            ]
        ]

    sanitized = docs.withColumn("text", make_valid_utf8("text"))
    return map_column(sanitized, redact, "text string").to(
        sanitized.schema.toNullable()
    )


def find_secrets(text: str) -> list[Finding]:
    """Return the base and validated findings in ``text``, sorted by start and then kind."""
    return sorted(
        [*_find_base_secrets(text), *_find_validated_secrets(text)],
        key=lambda finding: (finding.start, KINDS.index(finding.kind)),
    )


def _scan_batch(texts: pa.Array) -> list[list[Finding]]:
    prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        find_secrets(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, prefilter_mask)
    ]


def _find_base_secrets(text: str) -> Iterator[Finding]:
    for match in ASSIGNMENT.finditer(text):
        if len(match[2]) >= MIN_VALUE_CHARS:
            yield Finding("assign", *match.span())
    for kind, pattern in (("access", ACCESS_KEY), ("hex", HEX_RUN)):
        for match in pattern.finditer(text):
            yield Finding(kind, *match.span())


def _find_validated_secrets(text: str) -> Iterator[Finding]:
    checks = (
        (
            "pem",
            PEM_BLOCK,
            lambda match: detect_private_key_format(
                from_base64(PEM_LINE_BREAK.sub("", match[1]))
            ),
        ),
        ("token", TOKEN, lambda match: detect_token_format(match[0])),
        (
            "basic",
            BASIC_AUTH,
            lambda match: USER_AND_PASSWORD.fullmatch(from_base64(match[1]))
            and "login",
        ),
        (
            "encoded",
            ENCODED_RUN,
            lambda match: _detect_decoded_format(
                from_hex(match[0]) or from_base64(match[0])
            ),
        ),
    )
    for kind, pattern, validate in checks:
        for match in pattern.finditer(text):
            if structure := validate(match):
                yield Finding(kind, *match.span(), structure)


def _detect_decoded_format(data: bytes) -> str | None:
    """Detect a private key or a nested secret in decoded bytes. Decoding shortens the input, so recursion terminates."""
    if structure := detect_private_key_format(data):
        return structure
    nested_findings = find_secrets(data.decode()) if PLAIN_TEXT.fullmatch(data) else []
    return next(
        (finding.structure or finding.kind for finding in nested_findings), None
    )


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str:
    parts, position = [], 0
    for finding in findings:
        if finding.start > position or not parts:
            parts += [text[position : finding.start], mask]
        position = max(position, finding.end)
    return "".join([*parts, text[position:]])
