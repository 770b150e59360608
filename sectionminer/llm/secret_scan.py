"""Detect and redact secrets.

Three kinds are detected by regex alone: values assigned to a name such as ``password`` (``assign``), cloud access key
IDs (``access``) and long hex strings (``hex``). The other kinds look like arbitrary encoded data, so candidates are
decoded and reported only if the bytes parse: base64- or hex-encoded private keys, signed JWTs, and encoded text that
itself contains a secret.
"""

import math
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sectionminer.llm.batches import with_computed_columns
from sectionminer.llm.documents import (
    temp_column_name,
    sanitize_text,
    apply_text_changes,
)
from sectionminer.llm.key_formats import (
    KEY_PREFIX_PATTERN,
    decode_base64,
    is_signed_jwt,
    detect_private_key,
)

# Maps each kind to (regex, capture group containing the secret, minimum secret length).
_SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.I | re.A,
        ),
        2,
        6,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}
PATTERN_KINDS = tuple(_SECRET_PATTERNS)

# Matches every text that contains a secret of any kind. Non-matching texts skip the Python scan.
_PREFILTER_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA|[A-Za-z0-9+/_-]{24}"""

# The lookahead allows overlapping matches, so every dot-separated segment is tried as the header.
_JWT_PATTERN = re.compile(r"(?<![\w-])(?=(([\w-]{16,})\.[\w-]*\.([\w-]{40,})))", re.A)

# Encoded keys are wrapped with literal newlines or, inside string literals, with escaped ones.
_LINE_BREAK = re.compile(r"(?:\r?\n|(?:\\r)?\\n)[ \t]*")
# PEM, OpenSSH and MIME line widths. After a full-width line, also accept breaks reformatted by web pages, quoted email
# or source code: whitespace, an HTML tag, a comment or quote marker, or string literal concatenation.
_LINE_WIDTHS = (64, 70, 76)
_REFORMATTED_LINE_BREAK = re.compile(
    r"""(?:["']\s*\+\s*["']|\\[rn]|<br ?/?>|//\s|[\s"',>#*\\])++"""
)
_PADDING = re.compile("={0,2}")
_PREFIX_DIGITS = 32
_DIGITS_PER_BLOCK = 4
# A 16,384-bit RSA key takes under 19,000 hex digits.
_MAX_KEY_CHARS = 65_536
_PRINTABLE = re.compile(rb"[\t\r\n -~\x80-\xff]*")


class Secret(NamedTuple):
    """A secret's kind and span in the text, as code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class _Encoding(NamedTuple):
    digit: str
    bits_per_digit: int
    decode: Callable[[str], bytes]


_ENCODINGS = (
    _Encoding("[A-Za-z0-9+/_-]", 6, decode_base64),
    _Encoding(
        "[0-9A-Fa-f]", 4, lambda digits: bytes.fromhex(digits[: len(digits) // 2 * 2])
    ),
)


def scan_secrets(docs: DataFrame, with_names: bool = False) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each secret in the full ``text``.

    Secrets are sorted by start offset, with ``PATTERN_KINDS`` first on ties. Spans of different kinds may overlap.
    Null or empty text yields an empty array. Rows are scanned independently, so duplicate rows and null IDs are
    preserved, and empty input gives empty output. An existing ``secrets`` column is overwritten.

    An ``assign`` span covers the assigned value. ``with_names`` extends it to the start of the name.
    """

    def scan_batch(texts: pa.Array) -> list:
        return [
            [
                find_secrets(text, with_names) if text else []
                for text in _prefilter_texts(texts)
            ]
        ]

    return with_computed_columns(
        docs,
        scan_batch,
        [sanitize_text()],
        "secrets array<struct<kind: string, start: int, end: int>>",
    )


def redact_secrets(docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``text`` with the placeholder, merging overlapping spans.

    All rows and columns are preserved, and ``n_chars`` is updated if present. Null texts and texts without secrets
    are unchanged.
    """

    def redact_batch(texts: pa.Array) -> list:
        return [
            [
                _redact_text(text, placeholder) if text else None
                for text in _prefilter_texts(texts)
            ]
        ]

    redacted_col = temp_column_name()
    return apply_text_changes(
        with_computed_columns(
            docs, redact_batch, [sanitize_text()], f"{redacted_col} string"
        ),
        redacted_col,
    )


def find_secrets(text: str, with_names: bool = False) -> list[Secret]:
    """Return the secrets in a single text, ordered as in ``scan_secrets``."""
    secrets = [*_find_pattern_secrets(text, with_names), *_find_signed_jwts(text)]
    # Mask the dashes around BEGIN and END: if a key has lost its line breaks, they would be read as base64 digits.
    masked_text = text.replace("-----", "~~~~~")
    for encoding in _ENCODINGS:
        secrets += [
            *_find_private_keys(encoding, masked_text),
            *_find_encoded_secrets(encoding, masked_text),
        ]
    return sorted(secrets, key=lambda secret: secret.start)


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    matches = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [texts[i].as_py() if matched else None for i, matched in enumerate(matches)]


def _redact_text(text: str, placeholder: str) -> str | None:
    segments, position = [], 0
    for secret in find_secrets(text):
        if secret.start >= position:
            segments.append(text[position : secret.start])
        position = max(position, secret.end)
    return placeholder.join([*segments, text[position:]]) if segments else None


def _find_pattern_secrets(text: str, with_names: bool) -> Iterator[Secret]:
    for kind, (pattern, group, min_length) in _SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                yield Secret(kind, *match.span(0 if with_names else group))


def _find_signed_jwts(text: str) -> Iterator[Secret]:
    for match in _JWT_PATTERN.finditer(text):
        if is_signed_jwt(header=match[2], signature=match[3]):
            yield Secret("signed_token", *match.span(1))


def _find_private_keys(encoding: _Encoding, text: str) -> Iterator[Secret]:
    """Yield private keys, trying each long digit run as a first line. The parsed structure determines the end."""
    end = 0
    for start, prefix in _iter_decoded_prefixes(encoding, text):
        if start < end or not KEY_PREFIX_PATTERN.match(prefix):
            continue
        digits = "".join(
            line[0]
            for line in _iter_encoded_lines(
                encoding, text, start, start + _MAX_KEY_CHARS
            )
        )
        if key_info := detect_private_key(encoding.decode(digits)):
            kind, n_bytes = key_info
            end = _find_encoded_end(encoding, text, start, n_bytes)
            yield Secret(kind, start, end)


def _find_encoded_secrets(encoding: _Encoding, text: str) -> Iterator[Secret]:
    """Yield encoded text of any length that contains a secret, ignoring ``hex`` matches, which may just be digests."""
    end = 0
    for start, prefix in _iter_decoded_prefixes(encoding, text):
        if start < end or not _PRINTABLE.fullmatch(prefix):
            continue
        decoded = _decode_printable_prefix(
            encoding, _iter_encoded_lines(encoding, text, start, len(text))
        )
        end = _find_encoded_end(encoding, text, start, len(decoded))
        if any(
            secret.kind != "hex"
            for secret in find_secrets(decoded.decode(errors="replace"))
        ):
            yield Secret("encoded_secret", start, end)


def _iter_decoded_prefixes(
    encoding: _Encoding, text: str
) -> Iterator[tuple[int, bytes]]:
    """Yield the start offset and decoded prefix of each long digit run."""
    for run in re.finditer(rf"(?<!\\){encoding.digit}{{{_PREFIX_DIGITS},}}", text):
        yield run.start(), encoding.decode(run[0][:_PREFIX_DIGITS])


def _iter_encoded_lines(
    encoding: _Encoding, text: str, start: int, max_start: int
) -> Iterator[re.Match]:
    """Yield the digit run at ``start``, followed by its continuation lines."""
    digits_pattern = re.compile(f"{encoding.digit}+")
    line = digits_pattern.match(text, start)
    while line and line.start() <= max_start:
        yield line
        separator = (
            _REFORMATTED_LINE_BREAK if len(line[0]) in _LINE_WIDTHS else _LINE_BREAK
        ).match(text, line.end())
        line = separator and digits_pattern.match(text, separator.end())


def _decode_printable_prefix(encoding: _Encoding, lines: Iterator[re.Match]) -> bytes:
    """Decode up to the first control character, without consuming further lines."""
    chunks, digits = [], ""
    for line in lines:
        digits += line[0]
        aligned_length = len(digits) - len(digits) % _DIGITS_PER_BLOCK
        chunks.append(encoding.decode(digits[:aligned_length]))
        digits = digits[aligned_length:]
        if not _PRINTABLE.fullmatch(chunks[-1]):
            break
    return _PRINTABLE.match(b"".join(chunks) + encoding.decode(digits))[0]


def _find_encoded_end(encoding: _Encoding, text: str, start: int, n_bytes: int) -> int:
    """Return the end offset of ``n_bytes`` of encoded data, including line breaks and trailing padding."""
    n_digits = math.ceil(n_bytes * 8 / encoding.bits_per_digit)
    for line in _iter_encoded_lines(encoding, text, start, len(text)):
        if n_digits <= len(line[0]):
            break
        n_digits -= len(line[0])
    return _PADDING.match(text, line.start() + n_digits).end()
