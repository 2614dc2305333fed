import hashlib
import random
import re
from collections import Counter

import pytest

from stewardlens.llm import credentials, plans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    with_conflicting_columns,
    table,
)

# All credentials in this file are fake test values.
ACCESS_ID = "AKIA" + "MADEUP0123456789"
RANDOM_KEY = "m4De/uPq7Zr2+Xw9Lk5Tb8Nc3Vy6Hs1Jf0Ga4Ro7"
HEX_KEY = "0123456789abcdef" * 2


def find_secret_kinds(text: str) -> list[str]:
    return [finding.rule.kind for finding in credentials.find_secrets(text)]


def find_high_confidence_spans(text: str) -> list[str]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    findings = [
        (match, "assign")
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    findings += [
        (match, "access")
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    findings += [
        (match, "hex")
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for match, kind in sorted(findings, key=lambda finding: finding[0].start())
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (RANDOM_KEY, []),
        ("user=alice at https://db.example/home", []),
        ("pwd=hunter", []),
        (f"https://files.example/{RANDOM_KEY}", []),
        (f"{ACCESS_ID} {RANDOM_KEY}", ["access", "random"]),
        (f"{ACCESS_ID} {'Aa1' * 12}", ["access"]),
        (f"{ACCESS_ID}\n\n{RANDOM_KEY}", ["access"]),
        (f"{ACCESS_ID}{' ' * 200}{RANDOM_KEY}", ["access", "random"]),
        (f"{ACCESS_ID}{' ' * 201}{RANDOM_KEY}", ["access"]),
        (f"{RANDOM_KEY}{' ' * 200}{ACCESS_ID}", ["random", "access"]),
        (f"{RANDOM_KEY}{' ' * 201}{ACCESS_ID}", ["access"]),
        ("host=db.example\nuser=alice\npwd=hunter", ["endpoint", "login", "phrase"]),
        ("postgres://alice:hunter@db.example/sales", ["endpoint", "userinfo"]),
        (f"client_id: demo-app, token: {HEX_KEY}", ["login", "assign", "hex"]),
        (f"{HEX_KEY} pwd=hunter", ["hex"]),
    ],
)
def test_low_confidence_matches_require_nearby_complementary_match(text, expected):
    assert find_secret_kinds(text) == expected


def test_report_matches_reference_regexes(spark, tmp_path):
    parts = [
        "ToKen",
        "toKen",
        "api_key",
        "passwd",
        "=",
        " : ",
        '"',
        "short",
        "longenough",
        " ",
        "\n",
        "é😀",
        "AKIA",
    ]
    parts += [
        ACCESS_ID[:15],
        ACCESS_ID,
        HEX_KEY[:31],
        HEX_KEY,
        RANDOM_KEY,
        "user=alice",
    ]
    rng = random.Random(0)
    rows = EDGE_CASE_ROWS + [
        (i, "".join(rng.choices(parts, k=12))) for i in range(100, 2000)
    ]
    rows.append((50, "é" * 500_000 + HEX_KEY))
    table(spark, rows, "doc_id long, text string").write.parquet(
        str(tmp_path / "documents")
    )
    expected = Counter()
    for doc_id, text in rows:
        spans = find_high_confidence_spans(text or "")
        counts = (
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )
        all_spans = ",".join(
            f"{rule.kind}:{start}:{end}"
            for start, end, rule in credentials.find_secrets(text or "")
        )
        expected[
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
            all_spans,
        ] += 1
    assert to_multiset(plans.secret_findings(spark, str(tmp_path))) == expected


def test_redaction_changes_only_rows_with_findings(spark):
    clean_rows = [
        (doc_id, text, 5) for doc_id, text in [*EDGE_CASE_ROWS, (30, "pwd=hunter")]
    ]
    row_with_secrets = (
        None,
        f'é token = "{HEX_KEY}" and {ACCESS_ID} {RANDOM_KEY}.',
        None,
    )
    docs_df = with_conflicting_columns(
        table(
            spark,
            [*clean_rows, row_with_secrets, row_with_secrets],
            "doc_id long, text string, n_chars long",
        )
    )
    redacted_df = credentials.redact_secrets(docs_df)
    expected_text = 'é [REDACTED]" and [REDACTED] [REDACTED].'
    assert redacted_df.dtypes == docs_df.dtypes
    assert to_multiset(redacted_df, "doc_id", "text", "n_chars") == Counter(
        clean_rows + 2 * [(None, expected_text, len(expected_text))]
    )
    assert credentials.scan_secrets(redacted_df).filter("size(findings) > 0").isEmpty()


def test_empty_input_returns_no_rows(no_documents):
    assert (
        credentials.scan_secrets(no_documents).isEmpty()
        and credentials.redact_secrets(no_documents).isEmpty()
    )
