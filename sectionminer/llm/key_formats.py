"""Detect private keys and signed tokens by validating their structure."""

import base64
import json
import re
from contextlib import suppress

# DER tags (ITU-T X.690).
_INTEGER = 0x02
_OCTET_STRING = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_NESTING = 16

# OID prefixes of the PKCS #5 and PKCS #12 encryption schemes and of the PKCS #7 content types.
_ENCRYPTION_OIDS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_CONTENT_TYPE_OID = bytes.fromhex("2a864886f70d0107")

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# OpenPGP (RFC 9580) packet types: the secret key, and the signatures, subkeys and user ids that follow it.
_PGP_SECRET_KEY = 5
_PGP_KEY_PARTS = (2, 7, 12, 13, 14, 17)
# Public key layout by algorithm id: a number of multiprecision integers, a curve OID and point, or a fixed byte length.
_PGP_INTEGERS = {1: 2, 2: 2, 3: 2, 16: 3, 17: 4}
_PGP_CURVES = (19, 22)
_PGP_BYTES = {27: 32, 28: 57}
# Values of the S2K usage octet that starts the secret part: unencrypted, or one of three protection modes.
_PGP_PROTECTIONS = (0, 253, 254, 255)

# Signature sizes in bytes (RFC 7518 and RFC 8037). An RSA signature is as long as its modulus.
_SIGNATURE_BYTES = {
    "HS256": {32},
    "HS384": {48},
    "HS512": {64},
    "ES256": {64},
    "ES256K": {64},
    "ES384": {96},
    "ES512": {132},
    "EdDSA": {64, 114},
}
_RSA_ALGORITHM = re.compile("[RP]S(256|384|512)")
_RSA_SIGNATURE_BYTES = range(128, 2049, 8)

# Matches the leading bytes of a private key: a DER sequence whose first element is a version or another sequence,
# an OpenPGP secret-key packet of version 4 or 6, or the OpenSSH magic bytes.
KEY_PREFIX_PATTERN = re.compile(
    rb"\x30(?:[\x00-\x7f]|\x81.|\x82..|\x83...)(?:\x02\x01|\x30)"
    rb"|(?:\x94.|\x95..|\x96....|\xc5(?:[\x00-\xbf]|[\xc0-\xdf].|\xff....))[\x04\x06]"
    rb"|" + re.escape(_OPENSSH_MAGIC),
    re.S,
)


def decode_base64(digits: str) -> bytes:
    """Decode unpadded standard or URL-safe Base64, ignoring a trailing character that does not complete a byte."""
    usable_length = len(digits) - (len(digits) % 4 == 1)
    return base64.b64decode(
        digits[:usable_length].replace("-", "+").replace("_", "/") + "=="
    )


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the type and byte length of the private key at the start of ``data``, or None if there is none.

    Public keys and certificates do not match.
    """
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return "openssh_key", _openssh_length(data)
        if not data.startswith(bytes([_SEQUENCE])):
            return "pgp_key", _pgp_length(data)
        _, content, end = _read_der_element(data, 0)
        key_type = _classify_der_key(_parse_der_elements(content))
    except ValueError:
        return None
    return (key_type, end) if key_type else None


def is_signed_jwt(header: str, signature: str) -> bool:
    """Check that a JWT header specifies a signing algorithm and that the signature length is valid for it."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    if not isinstance(algorithm, str):
        return False
    valid_sizes = (
        _RSA_SIGNATURE_BYTES
        if _RSA_ALGORITHM.fullmatch(algorithm)
        else _SIGNATURE_BYTES.get(algorithm, ())
    )
    return len(decode_base64(signature)) in valid_sizes


def _read_bytes(data: bytes, start: int, length: int) -> bytes:
    if start + length > len(data):
        raise ValueError("A length reaches beyond what encloses it.")
    return data[start : start + length]


def _read_der_element(data: bytes, start: int) -> tuple[int, bytes, int]:
    """Return the tag, content and end offset of the DER element at ``start``."""
    tag, length = _read_bytes(data, start, 2)
    start += 2
    if length >= 0x80:
        n_bytes = length - 0x80
        length = int.from_bytes(_read_bytes(data, start, n_bytes))
        start = start + n_bytes
        if length < 0x80:
            raise ValueError(
                "DER states every length, and a short one in a single byte."
            )
    return tag, _read_bytes(data, start, length), start + length


def _parse_der_elements(data: bytes, depth: int = 0) -> list[tuple[int, bytes]]:
    """Parse all of ``data`` into top-level (tag, content) pairs, validating nested elements recursively."""
    if depth > _MAX_NESTING:
        raise ValueError("No key is nested this deeply.")
    elements, offset = [], 0
    while offset < len(data):
        tag, content, offset = _read_der_element(data, offset)
        if tag & _CONSTRUCTED:
            _parse_der_elements(content, depth + 1)
        elements.append((tag, content))
    return elements


def _classify_der_key(elements: list[tuple[int, bytes]]) -> str | None:
    tags = [tag for tag, _ in elements]
    contents = [content for _, content in elements]
    version = int.from_bytes(contents[0]) if tags[:1] == [_INTEGER] else None
    if version == 0 and tags == [_INTEGER] * 9:
        _, modulus, _, _, prime_p, prime_q, *_ = map(int.from_bytes, contents)
        return "rsa_key" if modulus == prime_p * prime_q else None
    if version == 0 and tags == [_INTEGER] * 6:
        return "dsa_key"
    if (
        version == 1
        and tags[1:2] == [_OCTET_STRING]
        and all(tag in (0xA0, 0xA1) for tag in tags[2:])
    ):
        return "ec_key"
    if version in (0, 1) and tags[1:3] == [_SEQUENCE, _OCTET_STRING]:
        return (
            "pkcs8_key"
            if _leading_oid(contents[1]) and _parse_der_elements(contents[2])
            else None
        )
    if (
        version == 3
        and tags[1:2] == [_SEQUENCE]
        and _leading_oid(contents[1]).startswith(_CONTENT_TYPE_OID)
    ):
        return "pkcs12_store"
    if tags == [_SEQUENCE, _OCTET_STRING] and _leading_oid(contents[0]).startswith(
        _ENCRYPTION_OIDS
    ):
        return "encrypted_key"
    return None


def _leading_oid(sequence: bytes) -> bytes:
    tag, content, _ = _read_der_element(sequence, 0)
    return content if tag == _OBJECT_ID else b""


def _read_ssh_string(data: bytes, start: int) -> tuple[bytes, int]:
    length = int.from_bytes(_read_bytes(data, start, 4))
    return _read_bytes(data, start + 4, length), start + 4 + length


def _openssh_length(data: bytes) -> int:
    """Return the key's byte length by parsing its cipher, KDF, KDF options, key count, public key and private part."""
    offset = len(_OPENSSH_MAGIC)
    for _ in range(3):
        _, offset = _read_ssh_string(data, offset)
    n_keys = int.from_bytes(_read_bytes(data, offset, 4))
    public_key, offset = _read_ssh_string(data, offset + 4)
    key_type, _ = _read_ssh_string(public_key, 0)
    private_part, offset = _read_ssh_string(data, offset)
    if n_keys != 1 or not key_type or not private_part or len(private_part) % 8:
        raise ValueError(
            "The file does not hold one key that is padded to whole cipher blocks."
        )
    return offset


def _read_pgp_packet(data: bytes, start: int) -> tuple[int, bytes, int]:
    """Return the type, body and end offset of the packet at ``start``. Supports legacy and current header formats."""
    header, length_octet = _read_bytes(data, start, 2)
    if header < 0x80:
        raise ValueError("A packet begins with its highest bit set.")
    if header < 0xC0:
        packet_type = header >> 2 & 0x0F
        n_bytes = 1 << (header & 3)
        length = int.from_bytes(_read_bytes(data, start + 1, n_bytes))
    elif length_octet < 192:
        packet_type = header & 0x3F
        n_bytes = 1
        length = length_octet
    elif length_octet < 224:
        packet_type = header & 0x3F
        n_bytes = 2
        length = int.from_bytes(_read_bytes(data, start + 1, 2)) - 0xC000 + 192
    else:
        packet_type = header & 0x3F
        n_bytes = 5
        length = int.from_bytes(_read_bytes(data, start + 2, 4))
    start += 1 + n_bytes
    return packet_type, _read_bytes(data, start, length), start + length


def _pgp_public_length(body: bytes) -> int:
    """Return the byte length of a key's public fields: version, creation time, algorithm and key material."""
    version, *_, algorithm = _read_bytes(body, 0, 6)
    if version == 6:
        return 10 + int.from_bytes(_read_bytes(body, 6, 4))
    if version != 4 or algorithm not in (*_PGP_INTEGERS, *_PGP_CURVES, *_PGP_BYTES):
        raise ValueError("No primary key has this version and algorithm.")
    if algorithm in _PGP_BYTES:
        return 6 + _PGP_BYTES[algorithm]
    offset = 7 + _read_bytes(body, 6, 1)[0] if algorithm in _PGP_CURVES else 6
    for _ in range(_PGP_INTEGERS.get(algorithm, 1)):
        n_bits = int.from_bytes(_read_bytes(body, offset, 2))
        mpi = _read_bytes(body, offset + 2, (n_bits + 7) // 8)
        if int.from_bytes(mpi).bit_length() != n_bits:
            raise ValueError("An integer has not the bits that it states.")
        offset += 2 + len(mpi)
    return offset


def _pgp_length(data: bytes) -> int:
    """Validate the secret-key packet and return its byte length, including the related packets that follow it."""
    packet_type, body, end = _read_pgp_packet(data, 0)
    if (
        packet_type != _PGP_SECRET_KEY
        or _read_bytes(body, _pgp_public_length(body), 1)[0] not in _PGP_PROTECTIONS
    ):
        raise ValueError("The packet holds no secret key.")
    with suppress(ValueError):
        while (packet := _read_pgp_packet(data, end))[0] in _PGP_KEY_PARTS:
            end = packet[2]
    return end
