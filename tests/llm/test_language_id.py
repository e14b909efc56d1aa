import random
import string
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from apronlake.llm.language_id import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
    filter_known_languages,
)
from apronlake.llm.queries import document_languages, read_table
from tests.llm.support import documents, read_sample_rows, table, write_table
from tests.support import collect_rows


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_sample_rows(sample_dir, "documents")
    held_out = {
        d["doc_id"]: d["lang"] for d in docs if crc32(b"%d" % d["doc_id"]) % 3 == 1
    }
    actual = sorted(collect_rows(document_languages(spark, sample_dir)))
    assert {doc_id for doc_id, is_held_out, *_ in actual if is_held_out} == set(
        held_out
    )
    assert (
        np.mean(
            [
                lang == held_out[doc_id]
                for doc_id, is_held_out, lang, _ in actual
                if is_held_out
            ]
        )
        > 0.98
    )
    assert all(0 <= score <= 1 for *_, score in actual)

    relabelled = [
        doc | {"lang": "xx"} if doc["doc_id"] in held_out else doc for doc in docs
    ]
    schema = pq.read_schema(f"{sample_dir}/documents.parquet")
    write_table(tmp_path, "documents", relabelled, schema)
    assert sorted(collect_rows(document_languages(spark, str(tmp_path)))) == actual


def test_handles_more_than_eight_languages_with_class_imbalance(spark):
    rng = random.Random(0)

    def make_text(lang_index: int, num_words: int = 40) -> str:
        letters = [chr(0x4E00 + 4 * lang_index + i) for i in range(6)]
        return " ".join("".join(rng.choices(letters, k=3)) for _ in range(num_words))

    labelled = [(make_text(n), f"l{n}") for n in [*range(11), *[0] * 300]]
    train_df = table(
        spark, [*labelled, (None, "l1"), ("abc", None)], "text string, lang string"
    )
    filters = fit_language_filters(train_df, documents_per_language=5)
    docs_df = documents(
        spark,
        [
            *map(make_text, range(10)),
            make_text(10, num_words=40_000),
            None,
            "",
            "1 + 2 ²",
        ],
    )
    actual = sorted(
        collect_rows(
            identify_languages(docs_df, filters), "doc_id", "lang_pred", "score"
        )
    )
    assert [lang for _, lang, _ in actual[:11]] == [f"l{n}" for n in range(11)]
    assert [row[1:] for row in actual[11:]] == [("und", 0.0)] * 3


def test_scores_correct_for_bloom_filter_false_positive_rate(spark):
    text = "the quick brown fox jumps over the lazy dog while seven wizards quietly box"
    train_df = table(spark, [(text[:35], "en")], "text string, lang string")
    sparse_filters = fit_language_filters(train_df)
    noise = np.random.default_rng(0).random(sparse_filters.planes.shape) < 0.85
    planes = sparse_filters.planes | noise.astype(np.uint8) << 1
    for fp_rates, expected in (([0, 0], "noise"), ([0, 0.85**2], "en")):
        assert (
            LanguageFilters(["en", "noise"], planes, np.array(fp_rates)).identify(text)[
                0
            ]
            == expected
        )


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = table(spark, [("some text", None)], "text string, lang string")
    assert collect_rows(
        identify_languages(docs_df, fit_language_filters(docs_df)), "lang_pred"
    ) == [("und",)]


def test_filter_keeps_corpus_and_rejects_unknown_scripts_and_noise(spark, sample_dir):
    corpus_df = read_table(spark, sample_dir, "documents")
    filters = fit_language_filters(corpus_df)
    assert filter_known_languages(corpus_df, filters).count() == corpus_df.count()
    noise = "".join(random.Random(0).choices(string.ascii_lowercase + " ", k=500))
    unknown_df = documents(spark, ["Это совсем другой язык.", noise, "404", None])
    assert collect_rows(filter_known_languages(unknown_df, filters)) == []


@pytest.mark.parametrize("left_out", ["es", "de"])
def test_filter_drops_unknown_language_and_keeps_short_documents(
    spark, sample_dir, left_out
):
    corpus_df = read_table(spark, sample_dir, "documents")
    filters = fit_language_filters(
        corpus_df.filter(f"lang != '{left_out}' AND doc_id % 3 != 1")
    )
    unknown_df = corpus_df.filter(f"lang = '{left_out}'").select("text")
    assert (
        filter_known_languages(unknown_df, filters).count() <= 0.02 * unknown_df.count()
    )

    held_out_df = corpus_df.filter(f"lang != '{left_out}' AND doc_id % 3 = 1")
    prefixes_df = held_out_df.selectExpr("substring_index(text, ' ', 4) AS text")
    short_df = prefixes_df.filter(prefixes_df["text"].rlike(r"^[\p{L} ,.]+$"))
    assert filter_known_languages(short_df, filters).count() == short_df.count() > 200
