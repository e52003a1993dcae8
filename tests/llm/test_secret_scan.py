"""Tests for secret scanning against a Python regex reference. All credentials are fake."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

import regex

from panelspark.llm.queries import secret_findings
from panelspark.llm.secret_scan import (
    STRONG_PATTERN_NAMES,
    BOUNDARY,
    SECRET_PATTERNS,
    SECRET,
    find_secrets,
    redact_secrets,
)
from panelspark.workspace import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support.tables import get_physical_plan
from tests.test_scale import get_shuffle_row_counts

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
ACCESS_KEY = "MadeUp/Key" * 4
HEX = "0123456789abcdef" * 2

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def reference_secret_spans(
    text: str | None, group: int = 2
) -> list[tuple[str, int, int]]:
    text = text or ""
    spans = [
        ("assign", *match.span(group))
        for match in SECRET_ASSIGNMENT_PATTERN.finditer(text)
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


def test_sample_findings_match_reference_without_python_udfs(
    spark, sample_dir, sample_docs
):
    expected = []
    for row in sample_docs:
        spans = reference_secret_spans(row["text"], group=0)
        counts = [
            sum(span[0] == kind for span in spans) for kind in STRONG_PATTERN_NAMES
        ]
        serialised = ",".join("{}:{}:{}".format(*span) for span in spans)
        expected.append(
            (row["doc_id"], *counts, sha256(serialised.encode()).hexdigest())
        )
    findings = secret_findings(spark, sample_dir)
    rows = collect_sorted_tuples(findings)
    assert [row[:5] for row in rows] == sorted(expected)
    assert all(bool(row[5]) == any(row[1:4]) for row in rows)
    assert not any(
        keyword in get_physical_plan(findings)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # Fake credentials. In the second text, the access key ID overlaps the assignment's key name.
    texts = [
        f'😀 token = "{HEX}"',
        f"{FAKE_ACCESS_KEY_ID}TOKEN: abcdef",
        "user=bob pwd=abc",
    ]
    make_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    base_spans = ["assign:2:43,hex:11:43", "access:0:25,assign:20:33", ""]
    actual = sorted(secret_findings(spark, str(tmp_path)).collect())
    assert [row.base_sha256 for row in actual] == [
        sha256(spans.encode()).hexdigest() for spans in base_spans
    ]
    assert [row.spans for row in actual] == [*base_spans[:2], "user:5:8,pass:13:16"]


def test_strong_findings_match_reference_on_edge_cases(spark):
    rng = random.Random(6)
    fragments = ["token", "PassWord", "api_key", "ſecret", "=", ": ", '"', " ", "\n"]
    fragments += ["😀", "abcde", "f", HEX[:23], FAKE_ACCESS_KEY_ID[:19], "7"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token: token: abcdefg",
        f"é {HEX} " * 5000,
        "f" * 200_000,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
        (None, texts[2]),
    ]
    actual = find_secrets(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        strong_spans = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind in STRONG_PATTERN_NAMES
        ]
        assert strong_spans == reference_secret_spans(row.text)


def test_weak_matches_require_nearby_counterpart_in_same_scope(spark):
    expected = {
        f"{FAKE_ACCESS_KEY_ID} {ACCESS_KEY}": [
            ("access", ["secret"]),
            ("key", ["identifier"]),
        ],
        "user=bob pwd=abc host=db.example": [
            ("user", ["secret"]),
            ("pass", ["endpoint", "identifier"]),
            ("host", ["secret"]),
        ],
        "db://bob:abc@db.example": [
            ("address", ["secret"]),
            ("url_pass", ["endpoint"]),
        ],
        "token=abc"
        + " " * 20
        + "192.0.2.1": [("phrase", ["endpoint"]), ("address", ["secret"])],
        "token=abc" + " " * 21 + "192.0.2.1": [],
        f"{FAKE_ACCESS_KEY_ID}\n \n{ACCESS_KEY}": [("access", [])],
        "user=bob\n[other]\npwd=abc": [],
        "user=bob host=db.example": [],
        f"pwd=abc {ACCESS_KEY}": [],
    }
    actual = find_secrets(
        make_documents(spark, enumerate(expected)), max_gap=20
    ).collect()
    assert {
        row.text: [(span.kind, span.linked_to) for span in row.spans] for row in actual
    } == expected


def test_pattern_prefilters_have_no_false_negatives(spark):
    rng = random.Random(7)
    fragments = [
        "PassWord",
        "passwd",
        "secret",
        "TOKEN",
        "apikey",
        "api_key",
        "pwd",
        "passphrase",
        "Pass",
        "=",
        ":",
    ]
    fragments += [
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "x",
        HEX[:24],
        FAKE_ACCESS_KEY_ID,
        ACCESS_KEY,
        "://bob:abc@",
    ]
    docs = make_documents(
        spark, enumerate("".join(rng.choices(fragments, k=5)) for _ in range(20_000))
    )
    prefiltered_rules = [rule for rule in SECRET_PATTERNS if rule.sign]
    checks = [
        F.bool_and(F.when(docs.text.rlike(rule.pattern), docs.text.rlike(rule.sign)))
        for rule in prefiltered_rules
    ]
    assert list(docs.agg(*checks).first()) == [True] * len(prefiltered_rules)


def test_redaction_replaces_only_matched_values(spark):
    expected = {
        f'é😀 token = "{HEX}" and {FAKE_ACCESS_KEY_ID}': 'é😀 token = "#" and #',
        f"{HEX} end": "# end",
        "user=zoë password=abcdef@ü!": "user=# password=#",
        "user=bob alone": "user=bob alone",
        "": "",
        None: None,
    }
    docs = with_conflicting_columns(make_documents(spark, enumerate(expected)))
    redacted = redact_secrets(docs, "#")
    assert redacted.columns == docs.columns
    assert collect_sorted_tuples(redacted) == [
        (n, expected[text], *rest) for n, text, *rest in collect_sorted_tuples(docs)
    ]


def test_redaction_shuffles_only_candidate_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = [(n, f"note {n}: {HEX if n < 7 else 'nothing'}") for n in range(500)]
    redacted = redact_secrets(stage(make_documents(session, rows), "documents"), "#")
    assert get_shuffle_row_counts(redacted) == [7, 7]
    assert collect_sorted_tuples(redacted) == [
        (n, text.replace(HEX, "#")) for n, text in rows
    ]


def test_redaction_handles_empty_input(spark):
    assert redact_secrets(make_documents(spark, [])).collect() == []


def test_redacts_long_password_in_url(spark):
    # Fake credentials.
    url_template = "postgres://" + "User" * 40 + ":{}@db.example/x"
    redacted = (
        redact_secrets(make_documents(spark, [(1, url_template.format("Zq!" * 200))]))
        .first()
        .text
    )
    assert "Zq!" not in redacted


def test_linking_matches_all_pairs_reference(spark):
    def reference_linked_spans(text: str, max_gap: int) -> list[tuple]:
        matches = [
            (match.start(1), rule_index, rule, match.end(1))
            for rule_index, rule in enumerate(SECRET_PATTERNS)
            for match in regex.finditer(f"{rule.lead}({rule.value})", text, regex.ASCII)
            if regex.search(rule.must_have, match[1])
        ]
        boundaries = [start for start, _, rule, _ in matches if rule.role == BOUNDARY]
        candidates = [
            (*hit, sum(pos <= hit[0] for pos in boundaries))
            for hit in sorted(matches)
            if hit[2].role != BOUNDARY
        ]
        spans = []
        for start, _, rule, end, scope in candidates:
            gaps = [
                (max(low - end, start - high), other.role)
                for low, _, other, high, other_scope in candidates
                if other_scope == scope
            ]
            nearby_roles = [role for gap, role in gaps if gap <= max_gap]
            linked_roles = sorted(
                {
                    role
                    for role in nearby_roles
                    if (role == SECRET) != (rule.role == SECRET)
                }
            )
            spans += (
                [(rule.name, start, end, linked_roles)]
                if rule.is_strong or linked_roles
                else []
            )
        return spans

    # Fake settings and credentials.
    fragments = [
        "user=ann",
        "pwd: x!",
        "host=db1",
        "token=abc",
        "secret=abcdefgh",
        "AKIA" + "Q" * 16,
        "10.0.0.1:80",
    ]
    fragments += [
        "ftp://bob:hunter2@example.org",
        "\n\n",
        "\n[other]\n",
        "plain words " * 3,
        "." * 70,
    ]
    rng = random.Random(7)
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(300)]
    actual = sorted(
        find_secrets(make_documents(spark, enumerate(texts)), max_gap=40).collect()
    )
    assert [
        [(span.kind, span.start, span.end, span.linked_to) for span in row.spans]
        for row in actual
    ] == [reference_linked_spans(text, 40) for text in texts]
