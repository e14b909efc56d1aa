import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from xxhash import xxh64_intdigest

from apronlake.llm import simhash
from apronlake.llm.golay import WORD_BITS, nearby_codewords
from apronlake.llm.queries import near_duplicate_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    read_sample_rows,
    table,
    split_words,
)
from tests.support import collect_rows


def plain_fingerprint(text: str | None) -> int:
    words = [
        "".join(c.lower() if c.isascii() else c for c in word)
        for word in split_words(text)
    ]
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def cluster_brute_force(fingerprints: dict[int, int]) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return reference_connected_components(fingerprints, edges)


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "A b C d e", "a b " * 70_000]
    result_df = documents(spark, texts).select(
        "doc_id", simhash.fingerprint(col("text"))
    )
    assert [value % 2**64 for _, value in sorted(collect_rows(result_df))] == [
        *map(plain_fingerprint, texts)
    ]


def test_words_one_bit_apart_list_each_others_nearest_codeword(spark):
    word = pmod(xxhash64("id"), lit(2**WORD_BITS))
    flipped = word.bitwiseXOR(F.pow(2, col("id") % WORD_BITS).cast("long"))
    codewords_df = (
        spark.range(20_000)
        .select(*map(nearby_codewords, (word, flipped)))
        .toDF("a", "b")
    )
    assert all(
        len(a) in (1, 6) and a[0] in b and b[0] in a
        for a, b in collect_rows(codewords_df)
    )


def test_groups_match_brute_force_when_dense_cluster_spans_many_tiles(
    spark, monkeypatch
):
    rng = random.Random(7)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    base_hashes = [rng.getrandbits(64) for _ in range(700)]
    neighbours = [
        flip_bits(value, rng.choice([3, 4, 4, 4, 4, 5])) for value in base_hashes
    ]
    dense_cluster = [flip_bits(base_hashes[0], rng.randint(2, 5)) for _ in range(500)]
    fingerprints = base_hashes + neighbours + dense_cluster
    monkeypatch.setattr(
        simhash, "fingerprint", lambda text, _shingle_size: text.cast("long")
    )
    texts = [str(value - 2**64 * (value >= 2**63)) for value in fingerprints]
    groups_df = simhash.find_near_duplicate_groups(
        documents(spark, texts), tile_rows=100
    )
    assert dict(
        collect_rows(groups_df, "doc_id", "component_id")
    ) == cluster_brute_force(dict(enumerate(fingerprints)))


def test_keeps_one_document_per_near_duplicate_group(spark):
    records = [(3, "a b c"), (1, "A  B c"), (1, "A  B c"), (5, None), (4, "")]
    records += [(None, "x"), (6, "y")]
    docs_df = table(spark, records, "doc_id long, text string").withColumn(
        "copy_id", lit(3)
    )
    actual = collect_rows(simhash.drop_near_duplicates(docs_df))
    assert sorted(actual, key=str) == [
        (1, "A  B c", 3),
        (4, "", 3),
        (6, "y", 3),
        (None, "x", 3),
    ]


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="up to 4 bits"):
        simhash.find_near_duplicate_groups(documents(spark, []), max_distance=5)


def test_near_duplicate_documents_matches_brute_force(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents")
    fingerprints = {doc["doc_id"]: plain_fingerprint(doc["text"]) for doc in docs}
    groups = cluster_brute_force(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    ]
    assert sorted(collect_rows(near_duplicate_documents(spark, sample_dir))) == sorted(
        expected
    )
