"""Tests for secret scanning and redaction. All keys, tokens and passwords are synthetic."""

import base64
import hashlib
import json
import random
import textwrap

import pytest

from millrace.llm import jobs
from millrace.llm.secret_scan import (
    BASE_KINDS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.llm import brute_force
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, numbered, read_rows
from tests.support import assert_rows, records


def encode_der(tag, *parts):
    body = b"".join(parts)
    return (
        bytes(
            [tag, len(body)] if len(body) < 128 else [tag, 0x82, *len(body).to_bytes(2)]
        )
        + body
    )


def random_bytes(size):
    return random.Random(size).randbytes(size)


def b64(data):
    return base64.b64encode(data).decode()


def encode_pem(label, data, line_break="\n"):
    return line_break.join(
        [
            f"-----BEGIN {label}-----",
            *textwrap.wrap(b64(data), 64),
            f"-----END {label}-----",
        ]
    )


def make_jwt(header, signature_size):
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_size),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_ssh_strings(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


ALGORITHM = encode_der(0x30, encode_der(0x06, bytes.fromhex("2b6570")))
RSA_KEY = encode_der(
    0x30, encode_der(0x02, b"\0"), *[encode_der(0x02, random_bytes(64))] * 8
)
PKCS8_KEY = encode_der(
    0x30, encode_der(0x02, b"\0"), ALGORITHM, encode_der(0x04, random_bytes(34))
)
EC_KEY = encode_der(
    0x30,
    encode_der(0x02, b"\1"),
    encode_der(0x04, random_bytes(32)),
    encode_der(0xA0, encode_der(0x06, random_bytes(8))),
)
ENCRYPTED_KEY = encode_der(
    0x30,
    encode_der(0x30, encode_der(0x06, bytes.fromhex("2a864886f70d01050d"))),
    encode_der(0x04, random_bytes(64)),
)
PUBLIC_KEY = encode_der(0x30, ALGORITHM, encode_der(0x03, random_bytes(33)))
SSH_KEY = (
    b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(random_bytes(51), random_bytes(136))
)

CONFIRMED_SECRETS = [
    (encode_pem("RSA PRIVATE KEY", RSA_KEY), "pem", "rsa_private_key"),
    (
        encode_pem("ENCRYPTED PRIVATE KEY", ENCRYPTED_KEY, "\\n"),
        "pem",
        "encrypted_private_key",
    ),
    (encode_pem("OPENSSH PRIVATE KEY", SSH_KEY, "\r\n"), "pem", "openssh_private_key"),
    (b64(PKCS8_KEY), "encoded", "pkcs8_private_key"),
    (EC_KEY.hex().upper(), "encoded", "ec_private_key"),
    (
        b64(encode_pem("RSA PRIVATE KEY", RSA_KEY).encode()),
        "encoded",
        "rsa_private_key",
    ),
    (b64(b64(b"password=made-up-value").encode()), "encoded", "assign"),
    (b64(b'{"kty":"oct","k":"bWFkZS11cA"}'), "encoded", "json_web_key"),
    (make_jwt({"alg": "HS256", "typ": "JWT"}, 32), "token", "signed_token"),
    (make_jwt({"alg": "RS256"}, 256), "token", "signed_token"),
    ("Basic " + b64(b"user:made-up"), "basic", "login"),
]

FALSE_POSITIVES = [
    encode_pem("PUBLIC KEY", PUBLIC_KEY),
    encode_pem("RSA PRIVATE KEY", RSA_KEY[:-3]),
    encode_pem("RSA PRIVATE KEY", RSA_KEY + b"\0"),
    encode_pem("OPENSSH PRIVATE KEY", SSH_KEY[:-1]),
    encode_pem("PRIVATE KEY", b"put your key here"),
    b64(random_bytes(300)),
    b64(b"nothing but a harmless sentence"),
    b64(encode_der(0x30)) * 10,
    make_jwt({"alg": "HS256"}, 31),
    make_jwt({"alg": "none"}, 32),
    make_jwt({"alg": ["HS256"]}, 32),
    "Basic understanding",
]


@pytest.mark.parametrize(
    ("secret", "kind", "structure"),
    CONFIRMED_SECRETS,
    ids=range(len(CONFIRMED_SECRETS)),
)
def test_reports_structurally_valid_secrets(secret, kind, structure):
    assert find_secrets(f"😀 see {secret} here") == [
        (kind, 6, 6 + len(secret), structure)
    ]


@pytest.mark.parametrize("text", FALSE_POSITIVES, ids=range(len(FALSE_POSITIVES)))
def test_ignores_candidates_that_fail_structural_validation(text):
    assert find_secrets(text) == []


def test_prefilter_has_no_false_negatives(spark):
    rng = random.Random(7)
    fragments = [
        *"\"' :=é\n",
        "Token",
        "API_KEY",
        "apikey",
        "paſsword",
        "secret=",
        "AKIA",
        "ABC123",
        "0f" * 8,
        "x.y",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(3000)]
    texts += [secret for secret, *_ in CONFIRMED_SECRETS] + [
        f"{LONG_TEXT} token=12345678"
    ]
    rows = numbered(texts, start=1000) + EDGE_CASE_ROWS

    expected = [(doc_id, find_secrets(text or "")) for doc_id, text, *_ in rows]
    assert_rows(scan_secrets(documents(spark, rows)), expected)
    for (_, text, *_), (_, findings) in zip(rows, expected):
        assert [
            finding[:3] for finding in findings if finding.kind in BASE_KINDS
        ] == brute_force.find_base_secrets(text)


def test_redaction_merges_overlapping_findings_and_preserves_other_data(spark):
    texts_with_secrets = [
        f'token = "{"ab" * 20}" and AKIA{"X" * 16}.',
        f"é {CONFIRMED_SECRETS[0][0]} end",
    ]
    docs_df = documents(spark, numbered(texts_with_secrets) + EDGE_CASE_ROWS)
    expected_df = documents(
        spark,
        numbered(['[REDACTED]" and [REDACTED].', "é [REDACTED] end"]) + EDGE_CASE_ROWS,
    )
    assert_rows(redact_secrets(docs_df), records(expected_df))


def test_handles_empty_input(spark):
    assert (
        scan_secrets(documents(spark, [])).isEmpty()
        and redact_secrets(documents(spark, [])).isEmpty()
    )


def test_find_secret_spans(spark, data_dir):
    expected = []
    for row in read_rows(data_dir):
        findings = brute_force.find_base_secrets(row["text"])
        spans = ",".join(":".join(map(str, finding)) for finding in findings)
        counts = (
            sum(finding[0] == kind for finding in findings) for kind in BASE_KINDS
        )
        expected.append(
            (row["doc_id"], *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    result_df = jobs.find_secret_spans(spark, data_dir)
    counts = [(name, "bigint") for name in ("doc_id", "n_assign", "n_access", "n_hex")]
    assert result_df.dtypes == [*counts, ("base_sha256", "string"), ("spans", "string")]
    assert_rows(result_df, expected)
