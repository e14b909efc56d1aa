import random
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql.functions import col, lit

from apronlake.llm.byte_bpe import Vocabulary, encode
from apronlake.llm.queries import (
    MULTILINGUAL_RANKS,
    token_round_trip,
    get_tokenizer_path,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_sample_rows
from tests.support import collect_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_rank_file(get_tokenizer_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "ranks",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


@pytest.mark.parametrize("common_words", [0, 1000])
def test_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, library, common_words
):
    rng = random.Random(4)
    tokens = [token.decode(errors="ignore") for token in vocabulary.ranks]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(tokens, k=40)) for _ in range(100)),
        *("".join(rng.choices("aab .\n0", k=80)) for _ in range(50)),
        *("".join(chr(rng.randrange(0xD800)) for _ in range(30)) for _ in range(50)),
        " ".join("o" * length for length in range(40)),
        "a" * 100_001,
        "ab" * 20_000,
    ]
    encoded = encode(documents(spark, texts), vocabulary, common_words=common_words)
    actual = collect_rows(encoded.withColumn("decoded", vocabulary.decode(col("ids"))))
    assert len(actual) == len(texts)
    for _, text, ids, decoded in actual:
        assert ids == library(text or "")
        assert decoded == (text or "").encode()


def test_decode_skips_unknown_ids(spark, vocabulary):
    ids = lit([vocabulary.ranks[b"\xe6"], None, -1, 10**6]).cast("array<int>")
    assert collect_rows(
        spark.range(1).select(vocabulary.decode(ids).alias("text"))
    ) == [(b"\xe6",)]


def test_rejects_ranks_with_invalid_merge_order():
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="abc"):
        Vocabulary(single_bytes | {b"abc": 256, b"ab": 257})


def test_round_trip_report_contains_id_and_text_digests(spark, data_root, library):
    def build_expected_row(doc):
        ids = library(doc["text"])
        hash_inputs = ",".join(map(str, ids)), doc["text"]
        return (
            doc["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in hash_inputs),
        )

    folder = str(data_root / "sf0.001")
    actual = sorted(collect_rows(token_round_trip(spark, folder)))
    assert actual == sorted(
        map(build_expected_row, read_sample_rows(folder, "documents"))
    )
