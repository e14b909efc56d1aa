import random
from collections import Counter

import duckdb
import pytest

from apronlake.llm.queries import repeated_passages, get_reference_sql
from apronlake.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    table,
    split_words,
)
from tests.support import collect_rows


def dedup_brute_force(records, window_words: int) -> Counter:
    def iter_windows(text):
        words = split_words(text)
        return enumerate(
            tuple(words[i : i + window_words])
            for i in range(len(words) - window_words + 1)
        )

    first_doc_ids = {}
    for doc_id, text in sorted(
        (r for r in records if r[0] is not None), key=lambda r: r[0]
    ):
        for _, window in iter_windows(text):
            first_doc_ids.setdefault(window, doc_id)

    results = Counter()
    for doc_id, text in records:
        duplicate_starts = [
            i
            for i, window in iter_windows(text)
            if doc_id is not None and first_doc_ids[window] < doc_id
        ]
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(window_words)
        }
        remaining_words = [
            word
            for i, word in enumerate(split_words(text))
            if i not in removed_positions
        ]
        results[
            doc_id,
            len(split_words(text)),
            len(removed_positions),
            " ".join(remaining_words),
        ] += 1
    return results


def dedup_seed_and_extend(spark, records, window_words: int) -> Counter:
    docs_df = table(spark, records, "doc_id long, text string")
    rows = collect_rows(remove_repeated_passages(docs_df, window_words=window_words))
    return Counter(
        (doc_id, *counts, " ".join(split_words(text))) for doc_id, text, *counts in rows
    )


@pytest.mark.parametrize(
    ("size", "alphabet"), [(1, range(900)), (6, "abc"), (12, "ab")]
)
def test_matches_brute_force_on_dense_repeats_with_duplicate_and_null_ids(
    spark, size, alphabet
):
    rng = random.Random(size)
    texts = [
        " ".join(map(str, rng.choices(alphabet, k=rng.randint(0, 60))))
        for _ in range(80)
    ]
    texts += [f"{text} " * 3 for text in texts[:15]]
    records = [
        (rng.choice([None, *range(-5, 60)]), text)
        for text in texts + EDGE_CASE_TEXTS * 2
    ]
    records += records[:10]
    assert dedup_seed_and_extend(spark, records, size) == dedup_brute_force(
        records, size
    )


def test_deduplicates_passages_at_threshold_or_shared_only_by_later_documents(spark):
    rng = random.Random(2)
    passage = generate_random_words(rng, 70)
    long_passage = generate_random_words(rng, 5000)
    edited = [
        "edit" if i % 997 in (0, 50) else word for i, word in enumerate(long_passage)
    ]
    parts = [
        passage[10:59],
        passage[:49],
        passage[5:55],
        passage[5:55],
        passage,
        long_passage,
        edited,
    ]
    parts += [["again"] * 3000, ["again"] * 200, long_passage[100:160] * 5]
    texts = [
        " ".join(generate_random_words(rng, 30) + part + generate_random_words(rng, 9))
        for part in parts
    ]
    records = list(enumerate(texts))
    expected = dedup_brute_force(records, 50)
    assert [n_removed for _, _, n_removed, _ in sorted(expected)][:5] == [
        0,
        0,
        0,
        50,
        50,
    ]
    assert dedup_seed_and_extend(spark, records, 50) == expected


def test_handles_very_long_repetitive_texts(spark):
    texts = ["a b " * 100_000, "b a " * 50_000 + "c " + "a b " * 50_000, "c " * 200_000]
    actual = collect_rows(
        remove_repeated_passages(documents(spark, texts)), "doc_id", "n_removed"
    )
    assert sorted(actual) == [(0, 0), (1, 200_000), (2, 0)]


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [" a b c\n", "x\ty\na b\nc é\n\nz ", "a  b c", "a b c d", "w\na b c", None]
    result_df = remove_repeated_passages(documents(spark, texts), window_words=3)
    actual = [text for _, text in sorted(collect_rows(result_df, "doc_id", "text"))]
    assert actual == [" a b c\n", "x\ty\né\n\nz ", "", "d", "w", None]


def test_repeated_passages_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(get_reference_sql("repeated_passages")).fetchall()
    assert sorted(collect_rows(repeated_passages(spark, sample_dir))) == sorted(
        expected
    )
