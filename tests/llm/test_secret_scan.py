"""Tests for secret scanning against a plain regex reference. All credentials are fake."""

import base64
import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import checksums, secret_scan
from tallyloom.llm.queries import secret_findings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support import rows, write_table

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]
FRAGMENTS = """
    password PassWd secret TOKEN api_key apikey toKen = : " ' AKIA akia ABCDEFGH ABCDEF
    0123456789ab deadbeef x é 😀 - .
""".split()
SCANNER = secret_scan.SecretScanner(secret_scan.DEFAULT_RULES)


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number, alphabet, length):
    base = len(alphabet)
    return "".join(
        alphabet[number // base**power % base] for power in reversed(range(length))
    )


def make_fake_service_token():
    body = "MadeUpForThisTest0123456789XYZ"
    return f"ghp_{body}{encode_base_n(zlib.crc32(body.encode()), checksums.BASE62, 6)}"


def make_fake_wallet_key():
    raw = bytes.fromhex("0488ade4") + bytes(74)
    raw += hashlib.sha256(hashlib.sha256(raw).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(raw, "big"), checksums.BASE58, 111)


def make_fake_jwt():
    return (
        base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode() + ".bWFkZS11cA.bWFkZS11cA"
    )


# The key is the byte 0x42 repeated 32 times.
FAKE_AGE_KEY = (
    "AGE-SECRET-KEY-1GFPYYSJZGFPYYSJZGFPYYSJZGFPYYSJZGFPYYSJZGFPYYSJZGFPQ4EGAEX"
)


@settings(max_examples=1_000, deadline=None, database=None)
@given(st.lists(st.sampled_from([*FRAGMENTS, " ", "\n"]), max_size=25).map("".join))
def test_prefilter_has_no_false_negatives(text):
    generic_scanner = secret_scan.SecretScanner(secret_scan.GENERIC_RULES)
    assert [
        finding[:3] for finding in generic_scanner.scan(text)
    ] == find_reference_spans(text)


def test_spans_match_hand_computed_offsets():
    text = (
        "😀 Token = '"
        + "ab" * 12
        + "' secret:short AKIA"
        + "Z" * 16
        + " AKIA"
        + "Z" * 15
    )
    assert SCANNER.scan(text) == [
        ("assign", 2, 35, 11, 35),
        ("hex", 11, 35, 11, 35),
        ("access", 50, 70, 50, 70),
    ]


def test_match_below_min_length_still_consumes_input():
    assert SCANNER.scan("secret=token: long-enough") == []


@pytest.mark.parametrize(
    ("kind", "secret", "changed_at"),
    [
        ("service_token", make_fake_service_token(), 10),
        ("age_key", FAKE_AGE_KEY, 20),
        ("wallet_key", make_fake_wallet_key(), 50),
        ("card", "4111111111111111", 5),
        ("web_token", make_fake_jwt(), 4),
    ],
)
def test_validators_accept_valid_secrets_and_reject_corrupted_ones(
    kind, secret, changed_at
):
    assert [finding[:3] for finding in SCANNER.scan(f"é {secret}.")] == [
        (kind, 2, 2 + len(secret))
    ]
    assert secret[changed_at] != "7"
    assert SCANNER.scan(f"{secret[:changed_at]}7{secret[changed_at + 1 :]}") == []


def test_scans_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "f" * 500_000,
        "F" * 100_000,
        generate_text(1, 200_000) + " passwd=hunter22",
    ] * 2
    actual = collect_by_id(
        secret_scan.find_secrets(
            with_conflicting_columns(make_documents(spark, texts), ["secrets"])
        )
    )
    for doc_id, text in enumerate(texts):
        spans = [
            (finding["kind"], finding["start"], finding["end"])
            for finding in actual[doc_id]["secrets"]
        ]
        assert spans == find_reference_spans(text)


def test_redaction_replaces_only_the_secrets(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f'é token = "{"ab" * 20}" and {make_fake_service_token()}',
    ]
    redacted_df = secret_scan.redact_secrets(make_documents(spark, texts))
    expected = [*EDGE_CASE_TEXTS, 'é token = "[SECRET]" and [SECRET]']
    assert rows(redacted_df) == list(enumerate(expected))
    assert (
        secret_scan.find_secrets(redacted_df).filter("size(secrets) > 0").count() == 0
    )


def test_empty_table(spark, tmp_path):
    assert rows(secret_findings(spark, write_table(tmp_path, "documents", []))) == []
    assert rows(secret_scan.redact_secrets(make_documents(spark, []))) == []


def test_sample_table_digests(spark, data_dir):
    actual = collect_by_id(secret_findings(spark, data_dir))
    for doc in read_sample_documents(data_dir):
        row, spans = actual.pop(doc["doc_id"]), find_reference_spans(doc["text"])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row["spans"].split(","))
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
    assert not actual
