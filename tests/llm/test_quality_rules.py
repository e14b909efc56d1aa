"""The low-quality text in these tests is synthetic."""

import random
import re
from collections import Counter

from apronlake.llm.quality_rules import apply_quality_rules
from apronlake.llm.queries import document_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    read_sample_rows,
    split_words,
)
from tests.support import collect_dicts, collect_rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def make_sentence(seed: int, num_words: int) -> str:
    return " ".join(generate_random_words(random.Random(seed), num_words)) + "."


def test_metrics_match_reference_for_edge_cases_and_thresholds(spark):
    dup_lines = f"{make_sentence(1, 15)}\n{make_sentence(1, 15)}\n"
    boundary_texts = [
        make_sentence(0, 19),
        make_sentence(0, 20),
        dup_lines + make_sentence(2, 69),
        dup_lines + make_sentence(2, 70),
    ]
    texts = [
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        "a " * 9,
        "a\n\n \n \na\r\na",
        "<b> & 5% " * 100_000,
    ]
    actual = sorted(
        collect_rows(
            apply_quality_rules(documents(spark, texts)),
            "doc_id",
            *METRIC_COLUMNS,
            "kept",
        )
    )
    assert [row[1:-1] for row in actual] == list(map(plain_measures, texts))
    assert [row[0] for row in actual if row[-1]] == [1, 3]


def test_removes_failing_lines_and_rejects_mostly_removed_documents(spark):
    bad_lines = [
        "Home | News | Sport | Weather",
        "Skip to main content",
        "We use cookies to improve this site.",
        "BUY!! NOW!! AND!! SAVE!!",
        "Posted in general",
        "Cheap cheap cheap cheap cheap flights flights flights flights.",
    ]
    good_lines = [
        make_sentence(1, 40),
        "",
        f"Our privacy policy is mentioned in passing, {make_sentence(2, 30)}",
    ]
    texts = [
        "\n".join([*bad_lines[:2], *good_lines, *bad_lines[2:], bad_lines[0]]),
        "\n".join([*bad_lines, make_sentence(3, 9)]),
    ]
    cleaned, rejected = collect_dicts(
        apply_quality_rules(documents(spark, texts)).orderBy("doc_id")
    )
    assert cleaned["kept"] and cleaned["clean_text"] == "\n".join(good_lines)
    expected_counts = {
        "boilerplate": 1,
        "navigation": 2,
        "punctuation": 2,
        "repeated": 1,
        "stutter": 1,
    }
    assert dict(cleaned["removed_lines"]) == expected_counts
    assert (
        rejected["lost_share"] > 0.5
        and not rejected["base_failed"]
        and not rejected["kept"]
    )


def test_document_quality_matches_reference_metrics_and_labels(spark, sample_dir):
    rows_by_id = {
        row["doc_id"]: row for row in collect_dicts(document_quality(spark, sample_dir))
    }
    for doc in read_sample_rows(sample_dir, "documents"):
        assert tuple(
            rows_by_id[doc["doc_id"]][name] for name in METRIC_COLUMNS
        ) == plain_measures(doc["text"])
    labelled_rows = [
        (rows_by_id[row["doc_id"]], row["quality"])
        for row in read_sample_rows(sample_dir, "labels")
    ]
    matches = [
        row["kept"] == label for row, label in labelled_rows if not row["base_failed"]
    ]
    assert sum(matches) > 0.99 * len(matches)
