import random
from collections import Counter, defaultdict
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from apronlake.llm import packing
from apronlake.llm.queries import (
    PACKING_TOKENIZER,
    build_document_pieces,
    sequence_layout,
    get_tokenizer_path,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_sample_rows, table
from tests.support import collect_dicts, collect_rows


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def get_contiguous_lengths(
    pieces: list[dict], group_col: str, offset_col: str
) -> dict[int, int]:
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == end_offsets[piece[group_col]]
        end_offsets[piece[group_col]] += piece["length"]
    return end_offsets


def assert_holds_every_token_once(
    pieces: list[dict], tokens_by_doc: dict[int, list[int]]
) -> None:
    assert get_contiguous_lengths(pieces, "doc_id", "start") == {
        doc_id: len(tokens_by_doc[doc_id]) for doc_id in tokens_by_doc
    }
    for piece in pieces:
        doc_token_ids = np.array(tokens_by_doc[piece["doc_id"]], "<u4")
        assert piece["doc_tokens"] == len(doc_token_ids)
        assert piece["ids_crc32"] == crc32(
            doc_token_ids[piece["start"] :][: piece["length"]]
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=9))
def test_best_fill_is_optimal_among_subsets_with_longest_piece(lengths):
    *others, longest = sorted(lengths)
    subset_sums = {
        sum(subset)
        for count in range(len(lengths))
        for subset in combinations(others, count)
    }
    best_fill = packing.find_best_fill(Counter(lengths), 30)
    assert best_fill <= Counter(lengths)
    assert sum(best_fill.elements()) == longest + max(
        total for total in subset_sums if longest + total <= 30
    )


def test_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randrange(1, 10**12) for length in range(1, 513)}
    plan = list(packing.plan_sequences(histogram, 512))
    planned_counts = Counter()
    for pattern, repeats in plan:
        planned_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert planned_counts == histogram
    assert len(plan) < 3 * 512


def test_packs_skewed_lengths_and_duplicate_rows_without_gaps(spark, many_partitions):
    rng = random.Random(1)
    records = [
        (rng.randrange(50), rng.choice([4, 4, rng.randint(1, 16)]), "x")
        for _ in range(400)
    ]
    pieces_df = table(spark, records, "rank long, length int, offset string")
    packed_rows = collect_dicts(packing.pack(pieces_df, capacity=16, lane_pieces=20))
    assert Counter((row["rank"], row["length"], "x") for row in packed_rows) == Counter(
        records
    )
    seq_lengths = get_contiguous_lengths(packed_rows, "sequence_id", "offset")
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) == 16
    )
    repacked_df = packing.pack(pieces_df.repartition(3), capacity=16, lane_pieces=20)
    assert sorted(collect_rows(repacked_df)) == sorted(
        tuple(row.values()) for row in packed_rows
    )


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 16"):
        packing.pack(table(spark, [(length,)], "length int"), capacity=16)


def test_packs_edge_case_and_long_texts_into_padded_sequences(spark, token_ids):
    texts = [*EDGE_CASE_TEXTS, " word" * 2047, " word" * 2048, "a b " * 30_000]
    tokens_by_doc = dict(enumerate(map(token_ids, texts)))
    packed_df = packing.pack(build_document_pieces(documents(spark, texts)))
    assert_holds_every_token_once(collect_dicts(packed_df), tokens_by_doc)
    sequences = dict(
        collect_rows(
            packing.assemble_sequences(packed_df, pad_id=7), "sequence_id", "ids"
        )
    )
    assert {len(sequence) for sequence in sequences.values()} == {4 * 2048}
    for sequence_id, offset, piece in collect_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(piece)


def test_long_whitespace_encoding_matches_tokenizers_library(token_ids):
    tokenizer = packing.load_tokenizer(get_tokenizer_path(PACKING_TOKENIZER))
    texts = [
        "\n" * length + suffix
        for length in range(254, 260)
        for suffix in ("", "a", " a")
    ]
    for text in [*texts, "\n" * 1_100_000 + "a"]:
        assert [*tokenizer.encode(text), 1] == token_ids(text)


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    pieces = [(0, 0, 4, bytes(16)), (1, 0, 5, bytes(20))]
    packed_df = table(
        spark, pieces, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = sorted(
        collect_rows(packing.assemble_sequences(packed_df, pad_id=7, capacity=8))
    )
    tokens = [list(np.frombuffer(ids, "<u4")) for *_, ids in sequences]
    assert tokens == [[0] * 4, [0] * 5 + [7] * 3]


def test_sequence_layout_packs_sample_with_little_padding(spark, sample_dir, token_ids):
    tokens_by_doc = {
        doc["doc_id"]: token_ids(doc["text"])
        for doc in read_sample_rows(sample_dir, "documents")
    }
    pieces = collect_dicts(sequence_layout(spark, sample_dir))
    assert_holds_every_token_once(pieces, tokens_by_doc)
    seq_lengths = get_contiguous_lengths(pieces, "sequence_id", "offset").values()
    assert max(seq_lengths) <= 2048 and sum(seq_lengths) > 0.995 * 2048 * len(
        seq_lengths
    )
