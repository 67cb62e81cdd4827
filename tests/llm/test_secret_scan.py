"""Test secret detection against reference regexes, and classification by ownership. All credentials here are fake."""

from __future__ import annotations

import random
import re

from pyspark.sql.functions import col, inline, lit

from shoptrail.llm.secret_scan import scan_secrets
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns

SOURCE_SCHEMA = "doc_id bigint, text string, repo string, owner string"
REFERENCE_RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
TEXT_FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "AKIA",
    "0123456789",
    "abcdef",
    "Q7",
    "😀",
    "\n",
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes(strained):
    rows = [
        (seed, "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=200)))
        for seed in range(200)
    ]
    rows += [
        *EDGE_CASE_TEXTS,
        (300, "token=token:abcdefgh"),
        (301, "é token=abc123 " * 20_000),
        rows[0],
    ]
    scanned = scan_secrets(
        with_conflicting_columns(table(strained, rows)),
        lit(None).cast("string"),
        col("doc_id") % 5,
    )
    actual = [
        (doc_id, [s[:3] for s in secrets if s.kind in REFERENCE_RULES])
        for doc_id, secrets in scanned.collect()
    ]
    assert {kind for _, spans in actual for kind, *_ in spans} == set(REFERENCE_RULES)
    assert_rows_equal(
        actual, [(doc_id, find_reference_spans(text)) for doc_id, text in rows]
    )


def test_classifies_secrets_by_owner_count(spark):
    opaque_token = "madeUp7Qx2Lk9Zr4Tw8Bn5Vc3"
    example_token = "fromTheManual4Hj8Kd2Ls6Pq"
    rows = [
        *(
            (doc_id, f"token=k8Hq2vX9 {example_token}", "docs", owner)
            for doc_id, owner in enumerate(["a", "b", "c", "c"])
        ),
        (4, "secret: 'z7Tm4wQ1'", "web", "a"),
        (5, f"passwd=z7Tm4wQ1 and {opaque_token}", "app", "a"),
        (6, "api_key=p3Rn8sL5", "web", "b"),
        (7, "api_key=p3Rn8sL5", None, None),
        (8, "password=changeme1", "web", "b"),
        (9, f"db://me:v6Yd1gK8@db.example token={opaque_token}x", "web", "b"),
    ]
    scanned = scan_secrets(table(spark, rows, SOURCE_SCHEMA), col("repo"), col("owner"))
    assert_rows_equal(
        scanned.select("doc_id", inline("secrets")).select(
            "doc_id", "kind", "repositories", "owners", "verdict"
        ),
        [
            *((doc_id, "assign", 3, 3, "example") for doc_id in range(4)),
            (4, "assign", 2, 1, "live"),
            (5, "assign", 2, 1, "live"),
            (5, "opaque", 1, 1, "live"),
            (6, "assign", 2, 2, "shared"),
            (7, "assign", 2, 2, "shared"),
            (8, "assign", 1, 1, "placeholder"),
            (9, "login", 1, 1, "live"),
            (9, "assign", 1, 1, "live"),
        ],
    )


def test_empty_input_produces_no_secrets(spark):
    assert scan_secrets(
        table(spark, [], SOURCE_SCHEMA), col("repo"), col("owner")
    ).isEmpty()
