"""All credentials in this file are fake test values."""

import hashlib
import random
import re

from ledgerlight.llm import queries
from ledgerlight.llm.credentials import find_credentials
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, read_document_texts
from tests.support import get_data_dir

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_KEY_BODY = "MadeUp1/" * 5
BASE_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def find_credentials_brute_force(text, group=1):
    findings = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def test_weak_matches_require_nearby_complementary_match(spark):
    expected = {
        f"😀 {FAKE_ACCESS_KEY} {FAKE_KEY_BODY}": [
            ("access", FAKE_ACCESS_KEY, True),
            ("key_body", FAKE_KEY_BODY, True),
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_KEY_BODY}": [
            ("access", FAKE_ACCESS_KEY, True),
            ("key_body", FAKE_KEY_BODY, True),
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_KEY_BODY}": [
            ("access", FAKE_ACCESS_KEY, False)
        ],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_KEY_BODY}": [("access", FAKE_ACCESS_KEY, False)],
        FAKE_KEY_BODY: [],
        "user=ann host=db.example": [],
        f"see https://example.com and {FAKE_KEY_BODY}": [],
        "pwd: a!c": [],
        "user=ann pwd: a!c": [("login", "ann", True), ("password", "a!c", True)],
        "pg://ann:x9@db.example:54/a": [
            ("login", "ann", True),
            ("url_password", "x9", True),
            ("endpoint", "db.example:54", True),
        ],
        "host = db.example\npassword = made-up": [
            ("endpoint", "db.example", True),
            ("assign", "made-up", True),
        ],
        f"{FAKE_KEY_BODY} uid=ann server=db": [
            ("key_body", FAKE_KEY_BODY, True),
            ("login", "ann", True),
            ("endpoint", "db", True),
        ],
    }
    texts = list(expected)
    actual = {
        texts[doc_id]: [
            (finding.kind, texts[doc_id][finding.start : finding.end], finding.linked)
            for finding in findings
        ]
        for doc_id, findings in find_credentials(
            documents(spark, enumerate(texts))
        ).collect()
    }
    assert actual == expected


def test_base_rules_match_brute_force_on_adversarial_and_edge_cases(spark):
    rng = random.Random(1)
    fragments = [
        "ToKen",
        "api_key",
        "paſſword",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "😀",
        "abc",
        "0" * 12,
    ]
    fragments += [FAKE_ACCESS_KEY, "user="]
    rows = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(200)]
    rows += [
        *EDGE_CASE_ROWS,
        (None, FAKE_ACCESS_KEY),
        (7, FAKE_ACCESS_KEY),
        (7, FAKE_ACCESS_KEY),
        (999, "token=made-up user=ann " * 5000),
    ]
    actual = [
        (
            doc_id,
            [
                (finding.kind, finding.start, finding.end)
                for finding in findings
                if finding.kind in BASE_RULES
            ],
        )
        for doc_id, findings in find_credentials(documents(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_credentials_brute_force(text)) for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert find_credentials(documents(spark, [])).collect() == []


def test_secret_scan_matches_brute_force(spark):
    def summarize_findings(text):
        findings = find_credentials_brute_force(text, group=0)
        spans = ",".join(":".join(map(str, finding)) for finding in findings)
        counts = (
            sum(finding[0] == kind for finding in findings) for kind in BASE_RULES
        )
        return *counts, hashlib.sha256(spans.encode()).hexdigest()

    actual = queries.secret_scan(spark, get_data_dir("sf0.01")).drop("spans").collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *summarize_findings(text))
        for doc_id, text in read_document_texts("sf0.01")
    )


def test_secret_scan_assignment_span_starts_at_keyword(spark, tmp_path):
    rows = [
        (1, f"😀 Token = '{FAKE_ACCESS_KEY}'"),
        (2, "0" * 23 + "api_key=made-up"),
        (3, "token=short"),
        (4, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = ["assign:2:31,access:11:31", "hex:0:24,assign:23:38", "", ""]
    actual = (
        queries.secret_scan(spark, str(tmp_path))
        .orderBy("doc_id")
        .select("spans", "base_sha256")
        .collect()
    )
    assert actual == [
        (spans, hashlib.sha256(spans.encode()).hexdigest()) for spans in expected
    ]
