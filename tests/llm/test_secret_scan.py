"""Tests for secret scanning. All credentials, keys and tokens in this file are fake."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest

from sectionminer.llm import queries
from sectionminer.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm.corpus import read_sample_texts, create_texts_df

RANDOM_BYTES = random.Random(1).randbytes(600)


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length = len(content).to_bytes((len(content).bit_length() + 7) // 8 or 1)
    return (
        bytes([tag])
        + (b"" if len(content) < 128 else bytes([128 + len(length)]))
        + length
        + content
    )


def encode_der_integers(*numbers: int) -> list[bytes]:
    return [
        encode_der(0x02, number.to_bytes(number.bit_length() // 8 + 1))
        for number in numbers
    ]


def rsa_key(modulus_error: int = 0) -> bytes:
    p, q = 2**127 - 1, 2**521 - 1
    return encode_der(
        0x30,
        *encode_der_integers(
            0, p * q + modulus_error, 65537, q - p, p, q, p - 2, q - 2, p // 3
        ),
    )


def encode_ssh_strings(*strings: bytes) -> bytes:
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def pgp_key(header: int = 0x95, bits_error: int = 0) -> bytes:
    """Build a version 4 OpenPGP key packet with an RSA modulus, an exponent and unencrypted secret key material."""
    mpis = [
        (n.bit_length() + bits_error).to_bytes(2) + n.to_bytes(-(-n.bit_length() // 8))
        for n in (3**300, 65537)
    ]
    body = (
        b"\x04"
        + RANDOM_BYTES[:4]
        + b"\x01"
        + b"".join(mpis)
        + b"\x00"
        + RANDOM_BYTES[:150]
    )
    return bytes([header]) + len(body).to_bytes(2) + body


def encode_algorithm_identifier(oid_hex: str) -> bytes:
    return encode_der(0x30, encode_der(0x06, bytes.fromhex(oid_hex)))


def encode_wrapped_base64(data: bytes, line_break: str = "\n") -> str:
    return line_break.join(textwrap.wrap(base64.b64encode(data).decode(), 64))


def make_jwt(header: dict | list, signature_size: int) -> str:
    parts = [
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        RANDOM_BYTES[:signature_size],
    ]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def find_validated_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in find_secrets(text)
        if kind not in PATTERN_KINDS
    ]


def spelled_spans(text: str, group: int = 2) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span(group))
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


KEYS = {
    "rsa_key": rsa_key(),
    "dsa_key": encode_der(
        0x30, *encode_der_integers(0, *(3**n for n in range(90, 95)))
    ),
    "ec_key": encode_der(
        0x30,
        *encode_der_integers(1),
        encode_der(0x04, RANDOM_BYTES[:32]),
        encode_der(0xA0, encode_der(0x06, bytes.fromhex("2b8104000a"))),
    ),
    "pkcs8_key": encode_der(
        0x30,
        *encode_der_integers(0),
        encode_algorithm_identifier("2b6570"),
        encode_der(0x04, encode_der(0x04, RANDOM_BYTES[:32])),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_algorithm_identifier("2a864886f70d01050d"),
        encode_der(0x04, RANDOM_BYTES[:160]),
    ),
    "pkcs12_store": encode_der(
        0x30,
        *encode_der_integers(3),
        encode_algorithm_identifier("2a864886f70d010701"),
        encode_der(0x30, encode_der(0x04, RANDOM_BYTES[:40])),
    ),
    "pgp_key": pgp_key(),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(
        encode_ssh_strings(b"ssh-ed25519", RANDOM_BYTES[:32]), RANDOM_BYTES[:136]
    ),
}


@pytest.mark.parametrize("kind", KEYS)
def test_detects_exact_key_span_in_every_encoding(kind):
    key = KEYS[kind]
    encodings = [
        encode_wrapped_base64(key, line_break)
        for line_break in ("\n", "\r\n", "\n    ", "\\n", "")
    ]
    for encoded in [
        *encodings,
        key.hex(),
        key.hex().upper(),
        base64.urlsafe_b64encode(key).decode().rstrip("="),
    ]:
        assert find_validated_secrets(
            f"😀 -----BEGIN KEY-----\n{encoded}\n-----END KEY-----"
        ) == [(kind, encoded)]
        assert find_validated_secrets(f"key: \\n{encoded}\nmore words") == [
            (kind, encoded)
        ]


@pytest.mark.parametrize(
    "line_break",
    ["", " ", "<br>", "<br />\n", "\n> ", "\n// ", "\n# ", '\\n" +\n  "', "',\n'"],
)
def test_detects_keys_with_stripped_or_replaced_line_breaks(line_break):
    for kind, key in KEYS.items():
        encoded = encode_wrapped_base64(key, line_break)
        assert find_validated_secrets(
            line_break.join(["-----BEGIN KEY-----", encoded, "-----END KEY-----"])
        ) == [(kind, encoded)]


def test_pgp_key_span_includes_user_ids_and_subkeys():
    ecc_body = (
        b"\x04"
        + RANDOM_BYTES[:4]
        + b"\x16\x03\x2b\x65\x70\x01\x07\x40"
        + RANDOM_BYTES[:32]
        + b"\xfe"
        + RANDOM_BYTES[:60]
    )
    v6_body = (
        b"\x06"
        + RANDOM_BYTES[:4]
        + b"\x1b"
        + (32).to_bytes(4)
        + RANDOM_BYTES[:32]
        + b"\x00"
        + RANDOM_BYTES[:32]
    )
    trailing_packets = (
        b"\xcd\x06nobody"
        + b"\xc2\xc0\x08"
        + RANDOM_BYTES[:200]
        + b"\xc7\xff"
        + (300).to_bytes(4)
        + RANDOM_BYTES[:300]
    )
    for body in (ecc_body, v6_body):
        encoded = encode_wrapped_base64(
            bytes([0xC5, len(body)]) + body + trailing_packets
        )
        assert find_validated_secrets(f"Version: 1\n\n{encoded}\n=AAAA") == [
            ("pgp_key", encoded)
        ]


@pytest.mark.parametrize(
    "data",
    [
        RANDOM_BYTES,
        b"\x30" + RANDOM_BYTES,
        rsa_key(modulus_error=2),
        pgp_key(header=0x99),
        pgp_key(bits_error=1),
        encode_der(0x30, *encode_der_integers(3**300, 65537)),
        encode_der(
            0x30,
            encode_algorithm_identifier("2b6570"),
            encode_der(0x03, RANDOM_BYTES[:33]),
        ),
        encode_der(
            0x30,
            *encode_der_integers(0),
            encode_der(0x30, b"\x06\x09abc"),
            encode_der(0x04, encode_der(0x04, RANDOM_BYTES[:32])),
        ),
        json.dumps({"sha1": RANDOM_BYTES[:20].hex()}).encode(),
        *(key[:-3] for key in KEYS.values()),
    ],
    ids=lambda data: str(len(data)),
)
def test_random_bytes_public_keys_and_malformed_keys_fail_validation(data):
    assert (
        find_validated_secrets(f"see {encode_wrapped_base64(data)} and {data.hex()}.")
        == []
    )


def test_jwt_requires_signing_algorithm_and_matching_signature_size():
    for header, size in [
        ({"alg": "HS256", "typ": "JWT"}, 32),
        ({"alg": "RS256"}, 256),
        ({"alg": "ES512"}, 132),
    ]:
        assert find_validated_secrets(f"Bearer {make_jwt(header, size)}.") == [
            ("signed_token", make_jwt(header, size))
        ]
    for header, size in [
        ({"alg": "HS256"}, 33),
        ({"alg": "none"}, 32),
        ({"alg": ["HS256"]}, 32),
        (["alg"] * 3, 32),
    ]:
        assert find_validated_secrets(make_jwt(header, size)) == []


def test_detects_encoded_file_containing_secret():
    key_file = (
        f"-----BEGIN KEY-----\n{encode_wrapped_base64(rsa_key())}\n-----END KEY-----\n"
    )
    large_env_file = "CITY=Köln\n" * 20_000 + "DB_PASSWORD=made-up\n"
    for plaintext in (key_file, '{"user": "a", "password": "made-up"}', large_env_file):
        for encoded in (
            encode_wrapped_base64(plaintext.encode(), ""),
            encode_wrapped_base64(plaintext.encode()),
            plaintext.encode().hex(),
        ):
            assert find_validated_secrets(f"client-data: {encoded} end") == [
                ("encoded_secret", encoded)
            ]


def test_ignores_benign_encoded_text_and_detects_following_key():
    benign = encode_wrapped_base64(b"Nothing to see here. " * 30_000)
    key = encode_wrapped_base64(rsa_key())
    assert find_validated_secrets(f"{benign}\n{key}") == [("rsa_key", key)]


def test_pattern_secrets_match_reference_regexes_on_random_texts(spark):
    rng = random.Random(2)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
    ]
    fragments += ["AKIA", "ABCDEFGH", "0123abcd", "é😀", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    actual = (
        scan_secrets(create_texts_df(spark, texts).coalesce(1))
        .select("doc_id", "secrets")
        .collect()
    )
    assert {doc_id: list(map(tuple, spans)) for doc_id, spans in actual} == dict(
        enumerate(map(spelled_spans, texts))
    )


def test_report_contains_counts_and_digest_of_pattern_secrets(spark, medium_data):
    expected = []
    for doc_id, text in read_sample_texts(medium_data).items():
        spans = spelled_spans(text, group=0)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.secret_report(spark, medium_data), expected)


def test_report_assignment_span_includes_name_but_min_length_applies_to_value(
    spark, tmp_path
):
    texts = [
        f'😀 Token = "{"ab" * 12}"',
        "password: short",
        f"API_KEY=AKIA{'X' * 16}",
        None,
    ]
    create_df(spark, enumerate(texts), "doc_id bigint, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected_findings = [
        (1, 0, 1, "assign:2:35,hex:11:35"),
        (0, 0, 0, ""),
        (1, 1, 0, "assign:0:28,access:8:28"),
        (0, 0, 0, ""),
    ]
    expected = [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (*counts, spans) in enumerate(expected_findings)
    ]
    assert_same_rows(queries.secret_report(spark, str(tmp_path)), expected)


def test_redaction_merges_overlapping_spans_and_preserves_clean_rows(spark):
    records = [
        (1, f'é token = "{"ab" * 20}" and {encode_wrapped_base64(rsa_key())}\nend', 0),
        (2, "AKIA" + "X" * 16, None),
        (3, "token: short", 99),
        (4, None, None),
    ]
    redacted = redact_secrets(
        create_df(spark, records, "doc_id bigint, text string, n_chars bigint")
    )
    expected_redacted = [
        (1, 'é token = "[SECRET]" and [SECRET]\nend', 37),
        (2, "[SECRET]", 8),
    ]
    assert sorted(collect_rows(redacted)) == expected_redacted + records[2:]
