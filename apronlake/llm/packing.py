"""Tokenise documents and pack them into training sequences using minimum bin slack.

Documents are split into full-length pieces and one remainder. The packing plan is computed from
the histogram of piece lengths, which has at most one entry per length regardless of corpus size.
Pieces are then ranked within each length and assigned to the slots planned for that length.
"""

import json
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    inline,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from apronlake.llm.batches import apply_row_udf
from apronlake.llm.columns import large_literal, text_or_empty
from apronlake.llm.splitting import SPLIT_PATTERN
from apronlake.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

# Token ids are serialised as little-endian unsigned integers of this many bytes.
ID_BYTES = 4

# Pieces of the same length are hashed into buckets of about this size and ranked in parallel.
PIECES_PER_BUCKET = 2000

# Equivalent to SPLIT_PATTERN, but matches long whitespace runs in chunks to avoid a stack overflow.
_SPLIT_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)", r"(?:\s{256}(?=\s\s))*\s+(?!\S)")

_PIECES_SCHEMA = (
    "array<struct<start: long, length: long, doc_tokens: long, ids: binary>>"
)
_PLACEMENT_COLUMNS = [
    "size",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def load_tokenizer(path: str) -> tiktoken.Encoding:
    """Load a ``tokenizers`` byte-level BPE file as an equivalent but faster tiktoken encoder.

    Special-token strings in the input are encoded as ordinary text.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
    )
    if config["normalizer"] or not is_plain_byte_level:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # Byte-level BPE maps printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    byte_decoder = {256 + index: byte for index, byte in enumerate(remapped_bytes)}
    special_ids = {token["id"] for token in config["added_tokens"]}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
        if rank not in special_ids
    }
    return tiktoken.Encoding(
        path, pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: tiktoken.Encoding,
    eos_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Return a row per piece: document id, ``start``, ``length``, ``doc_tokens``, binary ``ids``.

    ``eos_id`` is appended to every document, including duplicates, so an empty text yields a
    one-token piece.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    bytes_per_piece = capacity * ID_BYTES

    def split_document(text: str) -> list[tuple]:
        tokens = broadcast_tokenizer.value.encode_to_numpy(text, disallowed_special=())
        ids = tokens.astype("<u4").tobytes() + eos_bytes
        num_tokens = len(tokens) + 1
        return [
            (
                start,
                min(capacity, num_tokens - start),
                num_tokens,
                ids[offset : offset + bytes_per_piece],
            )
            for start, offset in zip(
                range(0, num_tokens, capacity), range(0, len(ids), bytes_per_piece)
            )
        ]

    return docs.select(
        id_column,
        inline(
            apply_row_udf(split_document, _PIECES_SCHEMA, text_or_empty(text_column))
        ),
    )


def find_best_fill(histogram: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the piece lengths that best fill a sequence, always including the longest piece.

    Solves subset sum with a bitset: bit ``n`` of ``reachable`` is set if the lengths seen so far
    can sum to ``n``. Lengths are tried longest first, and backtracking uses as few short pieces as
    possible so that they can fill gaps in later sequences.
    """
    max_length = max(histogram)
    slack = capacity - max_length
    reachable = 1
    slack_mask = (2 << slack) - 1
    history = []
    for length in sorted(
        (length for length in histogram if length <= slack), reverse=True
    ):
        history.append((length, reachable))
        for _ in range(
            min(histogram[length] - (length == max_length), slack // length)
        ):
            reachable |= reachable << length & slack_mask
        if reachable >> slack:
            break

    pattern = Counter([max_length])
    target_sum = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> target_sum & 1:
            pattern[length] += 1
            target_sum -= length
    return pattern


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern with the number of sequences that use it.

    A pattern repeats until one of its lengths has too few pieces left. Fewer than
    ``capacity / length`` then remain, and each further shortage halves that count, so the number
    of patterns is less than ``3 * capacity``.
    """
    remaining = dict(histogram)
    while remaining:
        pattern = find_best_fill(remaining, capacity)
        num_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        yield pattern, num_sequences
        for length, count in pattern.items():
            remaining[length] -= count * num_sequences
            if not remaining[length]:
                del remaining[length]


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    lane_pieces: int = PIECES_PER_BUCKET,
) -> DataFrame:
    """Pack pieces by ``length``, adding a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length are
    ordered by row hash, so the result does not depend on partitioning.
    """
    materialized = materialize(pieces, "pieces")
    histogram = dict(
        materialized.groupBy("length").agg(F.count("*")).limit(capacity + 1).collect()
    )
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    placements = pieces.sparkSession.createDataFrame(_places(histogram, capacity))
    relative_rank = col("rank") - col("first_rank")
    assigned = (
        _rank_within_size(materialized, histogram, lane_pieces)
        .join(broadcast(placements), "size")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    position = struct(
        (col("first_sequence") + floor(relative_rank / col("per_sequence"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + relative_rank % col("per_sequence") * col("size")).alias(
            "offset"
        ),
    )
    piece = col("piece")
    for name in ("sequence_id", "offset"):
        piece = piece.withField(name, position[name])
    return assigned.select(piece.alias("piece")).select("piece.*")


def _places(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Map piece rank ranges to sequence positions, with one row per pattern and length."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_sequences in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            rank_range = next_rank[length], next_rank[length] + count * num_sequences
            rows.append(
                dict(
                    zip(
                        _PLACEMENT_COLUMNS,
                        (length, *rank_range, count, sequence_id, offset),
                    )
                )
            )
            next_rank[length] += count * num_sequences
            offset += count * length
        sequence_id += num_sequences
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64()))
    )


def _rank_within_size(
    pieces: DataFrame, histogram: Mapping[int, int], lane_pieces: int
) -> DataFrame:
    """Return each ``piece`` with its ``size`` and zero-based ``rank`` among pieces of that size."""
    sizes = range(max(histogram, default=0) + 1)
    buckets_per_size = large_literal(
        [histogram.get(size, 0) // lane_pieces + 1 for size in sizes], "array<long>"
    )
    hash_columns = [
        name
        for name, dtype in pieces.dtypes
        if dtype != "binary" and "map<" not in dtype
    ]
    row_hash = xxhash64(*hash_columns)
    bucketed = pieces.select(
        struct("*").alias("piece"),
        col("length").alias("size"),
        pmod(row_hash, buckets_per_size[col("length")]).alias("lane"),
        row_hash.alias("draw"),
    )
    rank_offset = F.sum("count").over(Window.partitionBy("size").orderBy("lane")) - col(
        "count"
    )
    bucket_offsets = (
        bucketed.groupBy("size", "lane")
        .count()
        .select("size", "lane", rank_offset.alias("before"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("size", "lane").orderBy("draw")) - 1
    )
    ranked = bucketed.withColumn("in_lane", rank_in_bucket).join(
        bucket_offsets, ["size", "lane"]
    )
    return ranked.select(
        "piece", "size", (col("before") + col("in_lane")).alias("rank")
    )


def padded_length(num_tokens: Column, capacity: int = SEQUENCE_TOKENS) -> Column:
    """Return the padded length: ``num_tokens`` if it is a power of two, otherwise ``capacity``."""
    return when(bit_count(num_tokens) == 1, num_tokens).otherwise(capacity)


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens`` and padded binary ``ids``."""
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids")))["ids"].alias("parts"),
    )
    ids = aggregate("parts", lit(b""), lambda acc, part: concat(acc, part))
    num_bytes = (padded_length(col("n_tokens"), capacity) * ID_BYTES).cast("int")
    padded_ids = rpad(ids, num_bytes, lit(pad_id.to_bytes(ID_BYTES, "little")))
    return sequences.select("sequence_id", "n_tokens", padded_ids.alias("ids"))
