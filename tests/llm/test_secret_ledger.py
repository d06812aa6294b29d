"""Test secret scanning against a per-document reference scan. All credentials here are fake test data."""

import hashlib
import re
from dataclasses import replace

import pytest

from platewise.llm import queries
from platewise.llm.secret_ledger import BASE_RULES, SecretLedger
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.awkward import frame
from tests.support.compare import assert_same_rows

HEX_SECRET = "0123456789abcdef" * 2
VERSIONS_SCHEMA = "path STRING, revision BIGINT, text STRING"
TEXTS = [
    f"🌶 é TOKEN = \"{HEX_SECRET}\" and Api_Key:abcd1234, apikey':  'abc",
    "token=token: swallowed1 password=short passwd=exactly8",
    "to\N{KELVIN SIGN}en=notascii1 \N{LATIN SMALL LETTER LONG S}ecret=notascii2 secret\t=tabbed123",
    f"AKIA{'A' * 11} AKIA{'B' * 12} akia{'C' * 16} xAKIA{'1' * 32}",
    f"{HEX_SECRET[:31]} {HEX_SECRET}{HEX_SECRET}G{HEX_SECRET.upper()} secret=AKIA{'Z' * 16}",
    f"{generate_text('filler', 50_000)} secret: at-the-very-end",
]


def reference_scan(doc_id, text):
    rules = [
        (
            "assign",
            r"""(?ai:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans = ",".join(span for *_, span in findings)
    return (
        doc_id,
        *(spans.count(rule[0]) for rule in rules),
        hashlib.sha256(spans.encode()).hexdigest(),
        spans,
    )


@pytest.mark.parametrize("session", ["spark", "as_if_huge"])
def test_findings_match_reference_scan(request, session, corpus):
    rows = [
        *enumerate(TEXTS * 2),
        (None, TEXTS[0]),
        (0, TEXTS[0]),
        *make_edge_case_rows(),
    ]
    actual = queries.secret_scan(
        request.getfixturevalue(session), corpus(documents=rows)
    ).collect()
    assert_same_rows(actual, [reference_scan(*row[:2]) for row in rows])


def test_extended_rules_detect_secrets(spark, tmp_path):
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
        "web_token": "eyJtYWRlIjoxfQ.eyJ1cCI6Mn0x.bm90IHJlYWw",
        "bearer": "madeup" * 6,
        "url_password": "made-up",
        "service_token": "xoxb-" + "made-up-" * 2 + "token",
    }
    templates = {
        "bearer": "Authorization: Bearer {}",
        "url_password": "ftp://cook:{}@example.org",
    }
    versions_df = frame(
        spark,
        VERSIONS_SCHEMA,
        [(k, 1, templates.get(k, "see {} here").format(v)) for k, v in secrets.items()],
    )
    for row in SecretLedger(spark, tmp_path).with_findings(versions_df).collect():
        assert [(f.kind, row.text[f.start : f.end]) for f in row.findings] == [
            (row.path, secrets[row.path])
        ]


def test_findings_span_entire_keys_and_tokens(spark, tmp_path):
    body = "bWFkZS91cA+/\n" * 30
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"

    def make_pem_block(kind, content):
        return f"-----BEGIN {kind}-----\n{content}-----END {kind}-----"

    secrets = [
        make_pem_block("RSA PRIVATE KEY", headers + body),
        make_pem_block("PRIVATE KEY", body).replace("\n", "\\n").replace("/", "\\/"),
        make_pem_block("ENCRYPTED PRIVATE KEY", body).replace("\n", '" +\n    "'),
        make_pem_block(
            "PGP PRIVATE KEY BLOCK", f"Comment: made up (for a test)\n\n{body}=AbCd\n"
        ),
        f"-----BEGIN EC PRIVATE KEY-----\n{headers}{body}".replace("\n", "\\n"),
        f"eyJ{'bWFkZQ' * 2_000}.eyJ1cCI6Mn0x.bm90IHJlYWw",
    ]
    # These partial matches would take hours if the regex scanned from each one to the end of the text.
    partial_matches = "-eyJ" * 200_000
    versions_df = frame(
        spark,
        VERSIONS_SCHEMA,
        [
            ("file", n, f'{partial_matches} "key": "{secret}", more')
            for n, secret in enumerate(secrets)
        ],
    )
    for row in SecretLedger(spark, tmp_path).with_findings(versions_df).collect():
        assert [row.text[f.start : f.end] for f in row.findings] == [
            secrets[row.revision]
        ]


def test_scan_is_incremental_and_findings_propagate_to_all_paths(spark, tmp_path):
    history = [
        ("a.env", 1, "token=12345678"),
        ("a.env", 2, "clean"),
        ("copy.env", 1, "token=12345678"),
    ]
    ledger = SecretLedger(spark, tmp_path, BASE_RULES)
    assert [ledger.scan(frame(spark, VERSIONS_SCHEMA, history)) for _ in range(2)] == [
        2 * 3,
        0,
    ]

    versions_df = with_conflicting_columns(
        frame(
            spark,
            VERSIONS_SCHEMA,
            [*history, (None, None, f"token=123456789 {HEX_SECRET}")],
        )
    )
    strict_ledger = SecretLedger(
        spark, tmp_path, [replace(BASE_RULES[0], min_length=9), *BASE_RULES[1:]]
    )
    assert strict_ledger.scan(versions_df) == 2 * 1 + 1 * 3

    def get_finding_kinds(secret_ledger):
        rows = secret_ledger.with_findings(versions_df).collect()
        return {
            (row.path, row.revision): [finding.kind for finding in row.findings]
            for row in rows
            if row.findings
        }

    assert get_finding_kinds(strict_ledger) == {(None, None): ["assign", "hex"]}
    assert get_finding_kinds(ledger) == {
        ("a.env", 1): ["assign"],
        ("copy.env", 1): ["assign"],
        (None, None): ["assign", "hex"],
    }
    assert "12345678" not in str(ledger.entries().collect())


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert queries.secret_scan(spark, corpus()).collect() == []


def test_finding_spans_full_assignment_but_min_length_applies_to_value(spark, corpus):
    rows = [(1, "é token = 'abcdefgh' password=1234567")]
    [actual] = queries.secret_scan(spark, corpus(documents=rows)).collect()
    assert tuple(actual) == (
        1,
        1,
        0,
        0,
        hashlib.sha256(b"assign:2:19").hexdigest(),
        "assign:2:19",
    )
