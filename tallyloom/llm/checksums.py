"""Checksum and format validators that filter out false positives in credential detection."""

import base64
import binascii
import hashlib
import json
import string
import zlib

# Alphabet of each encoding, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Generator constants for the Bech32 checksum.
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: str) -> bool:
    """Return whether ``<prefix>_<body><six digits>`` ends in the Base62 CRC-32 of its body."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62)


def passes_luhn(number: str) -> bool:
    """Return whether a string of digits ends in a valid Luhn check digit."""
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[0::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_base58check(encoded: str) -> bool:
    """Return whether the last four decoded bytes match the payload's double SHA-256 prefix."""
    number = _decode_base_n(encoded, BASE58)
    raw = number.to_bytes((number.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def passes_bech32(encoded: str) -> bool:
    """Return whether a Bech32 string has a valid checksum."""
    prefix, _, data = encoded.lower().rpartition("1")
    prefix_bytes = prefix.encode()
    values = [
        *(byte >> 5 for byte in prefix_bytes),
        0,
        *(byte & 31 for byte in prefix_bytes),
    ]
    remainder = 1
    for value in [*values, *map(BECH32.index, data)]:
        overflow = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def has_signature_header(token: str) -> bool:
    """Return whether a JWT's header decodes to a JSON object with an ``alg`` field."""
    try:
        header = json.loads(base64.urlsafe_b64decode(token.partition(".")[0] + "=="))
    except (binascii.Error, ValueError, RecursionError):
        return False
    return isinstance(header, dict) and "alg" in header


def _decode_base_n(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value
