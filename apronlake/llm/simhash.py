"""SimHash near-duplicate detection, using Golay-code join keys that give no false negatives.

A fingerprint is split into three segments. If two fingerprints differ in at most four bits, then
either one segment is equal, or two segments differ in exactly one bit each. In the second case the
first of the two decodes to a shared Golay codeword, and one half of the second is equal. The join
keys are therefore each segment itself, plus each of its nearby codewords combined with each half of
the next segment. Candidate pairs that share a key are then verified by Hamming distance.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    flatten,
    inline,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from apronlake.llm.batches import apply_row_udf
from apronlake.llm.columns import text_or_empty, unique_column_name
from apronlake.llm.golay import nearby_codewords
from apronlake.llm.linking import (
    TILE_ROWS,
    compare_in_tiles,
    label_components,
    with_component_ids,
)
from apronlake.operators.frames import evaluate_once, join_lookup
from apronlake.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_VOTE_BLOCK_SIZE = 2**16 - 1

# The (bit offset, width) of each segment, and the width of a segment's lower half.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_HALF_BITS = 11

# Slightly above the average probe count, so that a cell usually fits in one tile.
_PROBES_PER_FINGERPRINT = 26

# Spark would size key generation tasks by their input, but each fingerprint expands to 30 keys.
_FINGERPRINTS_PER_TASK = 200_000


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text's ASCII-lowercased word shingles, as a signed long.

    Text shorter than a shingle is treated as a single shingle. Text with no words hashes to zero.
    """
    return apply_row_udf(
        partial(_compute_fingerprint, shingle_words), "long", text.cast("binary")
    )


def _compute_fingerprint(shingle_words: int, text: bytes | None) -> int:
    words = (text or b"").lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.array([xxh64_intdigest(shingle, _SEED) for shingle in shingles], "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BLOCK_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _VOTE_BLOCK_SIZE].view(np.uint8), bitorder="little"
        )
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is labelled with its minimum id. Texts with no words all share a component.
    Null ids are ignored when labelling, so a component with only null ids has a null label.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys cover distances of up to {MAX_DISTANCE} bits")
    node = fingerprint(text_or_empty(text_column), shingle_words).alias("node")
    fingerprints = materialize(
        docs.select(col(id_column).alias("id"), node), "fingerprints"
    )
    nodes = fingerprints.groupBy("node").agg(F.min("id").alias("least_id"))

    num_docs = fingerprints.count()
    num_partitions = max(
        num_docs // _FINGERPRINTS_PER_TASK,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    cell = pmod(
        xxhash64("key"), lit(num_docs * _PROBES_PER_FINGERPRINT // tile_rows + 1)
    )
    keys = _build_join_keys(nodes.repartition(num_partitions)).withColumn("cell", cell)
    verify = partial(_verify_candidate_pairs, max_distance)
    edges = compare_in_tiles(keys, verify, "node long, other long", tile_rows)
    return join_lookup(fingerprints, with_component_ids(nodes, edges), ["node"]).select(
        col("id").alias(id_column), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum id in each group and drop exact duplicates of it.

    Rows that share an id are kept or dropped together. Rows with a null id are kept.
    """
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    groups = find_near_duplicate_groups(
        texts, "id", "text", shingle_words, max_distance
    )
    duplicate_id_column = unique_column_name(docs, "copy_id")
    duplicates = (
        groups.groupBy(col("id").alias(duplicate_id_column))
        .agg(F.max("component_id").alias("component_id"))
        .filter(col("component_id") < col(duplicate_id_column))
        .select(duplicate_id_column)
    )
    deduped = docs.join(
        duplicates, col(id_column) == col(duplicate_id_column), "left_anti"
    )
    return deduped.dropDuplicates([id_column, text_column])


def _build_join_keys(nodes: DataFrame) -> DataFrame:
    """Build ``(node, key, stored)`` rows, indexing fingerprints by their nearest codewords only.

    Matching is symmetric, so only the fingerprint with the smaller codeword probes for the other.
    """
    values = [
        shiftrightunsigned("node", offset).bitwiseAND(2**width - 1)
        for offset, width in _SEGMENTS
    ]
    segment_pairs = [
        struct(value.alias("segment"), next_value.alias("following"))
        for value, next_value in zip(values, values[1:] + values[:1])
    ]
    segments = nodes.select("node", posexplode(array(*segment_pairs))).select(
        "*", "col.*"
    )
    decoded = evaluate_once(segments, codewords=nearby_codewords(col("segment")))
    halves = col("following") % 2**_HALF_BITS, shiftright("following", _HALF_BITS)

    def encode_key(kind: int, value: Column) -> Column:
        return (value * len(_SEGMENTS) + col("pos")) * 3 + kind

    def build_codeword_keys(codeword: Column) -> Column:
        high_bits = shiftleft(codeword, _HALF_BITS)
        return array(
            *(encode_key(kind, high_bits + half) for kind, half in enumerate(halves, 1))
        )

    def make_join_side(codewords: Column, stored: bool) -> Column:
        exact_key = array(encode_key(0, col("segment")))
        keys = concat(exact_key, flatten(transform(codewords, build_codeword_keys)))
        return struct(keys.alias("keys"), lit(stored).alias("stored"))

    nearest = col("codewords")[0]
    probes = F.filter("codewords", lambda codeword: codeword >= nearest)
    sides = inline(
        array(make_join_side(array(nearest), True), make_join_side(probes, False))
    )
    return decoded.select("node", sides).select(
        "node", "stored", explode("keys").alias("key")
    )


def _verify_candidate_pairs(
    max_distance: int, stored: pa.Table, probes: pa.Table
) -> list[np.ndarray]:
    """Join a tile on its keys and filter the candidate pairs by Hamming distance.

    Returns one edge per matched fingerprint rather than every matching pair.
    """
    stored = stored.sort_by("key")
    stored_keys = stored["key"].to_numpy()
    probe_keys = probes["key"].to_numpy()
    ends = np.searchsorted(stored_keys, probe_keys, side="right")
    counts = ends - np.searchsorted(stored_keys, probe_keys)
    indices = np.repeat(ends - counts.cumsum(), counts) + np.arange(counts.sum())
    pairs = np.stack(
        [stored["node"].to_numpy()[indices], probes["node"].to_numpy().repeat(counts)]
    )

    distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
    edges = pairs[:, (distances > 0) & (distances <= max_distance)]
    nodes, node_indices = np.unique(edges, return_inverse=True)
    return [nodes, nodes[label_components(len(nodes), *node_indices.reshape(2, -1))]]
