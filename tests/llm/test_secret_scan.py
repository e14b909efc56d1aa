"""All credentials in these tests are fake."""

import random
import re
import string
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from apronlake.llm.queries import read_table, secret_findings
from apronlake.llm.randomness import fit_randomness_model, generate_labelled_samples
from apronlake.llm.secret_scan import PATTERN_KINDS, redact, scan_for_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_udf,
    read_sample_rows,
    table,
)
from tests.support import collect_rows

PATTERNS = [
    (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        12,
    ),
    ("(AKIA[A-Z0-9]+)", 18),
    ("([0-9a-f]+)", 16),
]


def find_pattern_spans(text: str | None, group: int = 1) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in zip(PATTERN_KINDS, PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_randomness_model(
        generate_labelled_samples(read_table(spark, sample_dir, "documents"))
    )


def run_secret_scan(spark, model, texts) -> list[list[tuple]]:
    scanned_df = scan_for_secrets(documents(spark, texts), model)
    assert not uses_python_udf(scanned_df)
    rows = sorted(collect_rows(scanned_df, "doc_id", "secrets"))
    return [[tuple(span.values()) for span in spans] for _, spans in rows]


def test_pattern_spans_match_python_regex(spark, model):
    rng = random.Random(3)
    parts = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "😀",
        "\n",
        "AKIA",
        "0a1b2c3d",
        "Z9",
    ]
    texts = ["".join(rng.choices(parts, [1] * 10 + [3, 4], k=60)) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "token=token: " + "x" * 12, "passwd: " + "x" * 11]
    texts.append("é0123456789abcdef" * 900)
    for text, spans in zip(texts, run_secret_scan(spark, model, texts), strict=True):
        assert [span for span in spans if span[0] != "random"] == find_pattern_spans(
            text
        )


def test_model_detects_random_strings_missed_by_patterns(spark, model):
    rng = random.Random(5)
    alphabets = [
        string.ascii_letters + "+/",
        string.ascii_uppercase,
        string.ascii_lowercase,
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets) + string.digits, k=32))
        for _ in range(200)
    ]
    findings = run_secret_scan(
        spark, model, [f"Sign with {key}, please." for key in keys]
    )
    assert sum(("random", 10, 42) in spans for spans in findings) >= 195


def test_model_detects_short_keys_and_ignores_short_identifiers(spark, model):
    rng = random.Random(7)
    # The keys and the phone number are fake test data.
    alphabet = string.ascii_letters + string.digits
    keys = [
        "".join(rng.choices(alphabet, k=length)) for length in [*range(12, 20)] * 25
    ]
    non_secrets = [
        "getElementById",
        "MAX_RETRY_COUNT",
        "configuration",
        "utf8_decoder",
        "555-123-4567",
    ]
    non_secrets += ["2026-04-15T10:05Z", "x86_64-linux-gnu"]
    findings = run_secret_scan(
        spark, model, [f"Bearer {token}" for token in non_secrets + keys]
    )
    assert findings[: len(non_secrets)] == [[]] * len(non_secrets)
    hits = [
        spans == [("random", 7, 7 + len(key))]
        for key, spans in zip(keys, findings[len(non_secrets) :])
    ]
    assert sum(hits) >= 195


def test_model_ignores_identifiers_and_long_words(spark, model):
    non_secrets = [
        "AbstractSingletonProxyFactoryBean",
        "MAXIMUM_RETRY_ATTEMPTS_PER_HOUR",
        "calculate_monthly_invoice_totals",
        "docs/getting-started/installation",
        "Donaudampfschifffahrtsgesellschaft",
        "internationalization",
        "onBeforeUnloadEventHandler2",
        "-" * 40,
    ]
    assert run_secret_scan(spark, model, non_secrets) == [[]] * len(non_secrets)


def test_model_learns_from_labels_and_scores_zero_when_untrained(spark):
    schema = "value string, is_random boolean"
    samples = [("abab", True), ("aabb", False), (None, True), ("", False), ("zz", None)]
    trained, untrained = (
        fit_randomness_model(table(spark, rows, schema)) for rows in (samples, [])
    )
    scores = (
        trained.score(lit("ababab")),
        trained.score(lit("aaabbb")),
        untrained.score(lit("ab")),
    )
    ((random_score, non_random_score, untrained_score),) = collect_rows(
        spark.range(1).select(*scores).toDF("a", "b", "c")
    )
    assert random_score > untrained_score == 0 > non_random_score


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    key = "0123456789abcdef"
    expected = {
        f'😀 token = "xx{key}yy{key}" end': '😀 token = "[SECRET]" end',
        f"{key}\n{key}": "[SECRET]\n[SECRET]",
        "nothing here": "nothing here",
        None: None,
    }
    scanned_df = scan_for_secrets(documents(spark, expected), model)
    redacted_df = scanned_df.select(
        "text", redact(col("text"), col("secrets")).alias("redacted")
    )
    assert dict(collect_rows(redacted_df)) == expected


def test_secret_findings_counts_patterns_without_flagging_prose(spark, sample_dir):
    def build_expected_row(doc):
        spans = find_pattern_spans(doc["text"], group=0)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        return (
            doc["doc_id"],
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    actual = sorted(collect_rows(secret_findings(spark, sample_dir)))
    assert actual == sorted(
        map(build_expected_row, read_sample_rows(sample_dir, "documents"))
    )


def test_secret_findings_assignment_span_covers_name_and_value(spark, tmp_path):
    # The keys are fake test data.
    expected = {
        '😀 Token = "0123456789abcdef"': "assign:2:27,hex:11:27",
        "passwd: short, 'API_KEY':AKIA0123456789ABCD": "assign:16:43,access:25:43",
        "secret: q7Zp2XvK9mWb4RtY": "assign:0:24",
        "secret=q7Zp2XvK9mWb4RtYc8NhJ3Ld": "assign:0:31",
        "password = abcdefghijk": "",
    }
    documents(spark, expected).write.parquet(str(tmp_path / "documents.parquet"))
    findings_df = secret_findings(spark, str(tmp_path)).orderBy("doc_id")
    assert collect_rows(findings_df, "spans", "base_sha256") == [
        (spans, sha256(spans.encode()).hexdigest()) for spans in expected.values()
    ]
