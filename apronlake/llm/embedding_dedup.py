"""Find near-duplicate embeddings by blockwise comparison within spherical k-means cells.

Exact duplicates are counted and collapsed first. Each distinct vector is indexed in the cell of
its nearest centroid and probes every cell that could contain a match, so no matches are missed.
Cells only select candidate pairs; every link is verified by double-precision cosine similarity.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil, isqrt, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    desc,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
    xxhash64,
)

from apronlake.llm.batches import apply_batch_udf
from apronlake.llm.linking import compare_in_tiles, label_components, with_component_ids
from apronlake.llm.sampling import sample_by_hash
from apronlake.operators.frames import join_lookup, union_all
from apronlake.sources.scratch import IterationStore, materialize

MIN_COSINE_SIMILARITY = 0.9

# Approximate number of vectors sampled per cell to fit the centroids.
SAMPLE_PER_CELL = 40

# Use sqrt(n) cells for n vectors, capped so the broadcast centroids fit within this size.
MAX_CENTROID_BYTES = 64 * 2**20

# Small cells are grouped into regions of about this many vectors, so a vector is shuffled once per
# probed region rather than once per probed cell. Larger regions are split into tiles of this size.
TILE_ROWS = 4096

# A vector is replicated to each region it probes. Regions are compared in batches, so executor
# disks hold about this many shuffled replicas per vector at a time.
REPLICAS_PER_BATCH = 2

# Stop k-means when the mean cosine similarity to the nearest centroid improves by less than this.
_TOLERANCE = 0.005

_SCORING_BATCH_ROWS = 256


def find_near_duplicate_vectors(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    min_cosine: float = MIN_COSINE_SIMILARITY,
    sample_per_cell: int = SAMPLE_PER_CELL,
    tile_rows: int = TILE_ROWS,
    copies_per_wave: int = REPLICAS_PER_BATCH,
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` flag for each input row.

    ``n_links`` counts all other rows with similarity at least ``min_cosine``, including duplicates.
    Each connected component is labeled with its minimum id, and the row with that id is kept.
    Vectors of different lengths never match. Null, empty and zero vectors, and vectors containing
    null, infinite or NaN values, have no links. ``tile_rows`` and ``copies_per_wave`` (replicas per
    vector per batch) bound memory and disk usage without affecting the result.
    """
    vector = col(vector_column)
    vectors = df.select(col(id_column), when(_is_valid_vector(vector), vector)).toDF(
        "id", "vector"
    )
    store = IterationStore(df.sparkSession, "vectors")
    distinct_df = store.save(
        vectors.filter("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.min("id").alias("least_id"), F.count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    centroids = df.sparkSession.sparkContext.broadcast(
        _fit_centroids(distinct_df, sample_per_cell)
    )
    num_regions = min(len(centroids.value), ceil(distinct_df.count() / tile_rows))
    probe_regions = apply_batch_udf(
        lambda batch: _get_probe_regions(
            batch, centroids.value, num_regions, min_cosine
        ),
        "array<int>",
        "vector",
    )
    nodes = store.save(
        distinct_df.withColumns(
            {"regions": probe_regions, "digest": _hash_vector("vector")}
        )
    )

    (mean_probes,) = nodes.agg(avg(size("regions"))).first()
    num_batches = ceil((1 + (mean_probes or 0)) / copies_per_wave)
    edges = _compare_in_batches(nodes, num_batches, min_cosine, tile_rows)
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    labeled_nodes = with_component_ids(nodes, edges.select("node", "other")).join(
        link_counts, "node", "left"
    )

    component = coalesce("component_id", "id")
    n_links = coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1
    digests = vectors.select("id", _hash_vector("vector").alias("digest"))
    return join_lookup(digests, labeled_nodes, ["digest"], "left").select(
        col("id").alias(id_column),
        n_links.alias("n_links"),
        component.alias("component_id"),
        col("id").eqNullSafe(component).alias("kept"),
    )


def _compare_in_batches(
    nodes: DataFrame, num_batches: int, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Run ``_links`` on all regions, materializing each batch to release its shuffle files."""
    exploded_regions = posexplode(concat(F.slice("regions", 1, 1), "regions")).alias(
        "visit", "cell"
    )
    replicas = nodes.select(
        "node", "vector", "copies", col("regions")[0].alias("home"), exploded_regions
    )
    members = replicas.withColumn("stored", col("visit") == 0).drop("visit")
    compare = partial(_links, min_cosine)
    result_schema = "node long, other long, links long"

    def compare_batch(batch_id: int) -> DataFrame:
        batch_df = members.filter(col("cell") % num_batches == batch_id)
        return materialize(
            compare_in_tiles(batch_df, compare, result_schema, tile_rows),
            "vector-links",
        )

    return union_all(map(compare_batch, range(num_batches)))


def _hash_vector(vector_column: str) -> Column:
    """Hash a vector to a 128-bit join key, so results join back without shuffling the vectors."""
    return array(*(xxhash64(lit(seed), vector_column) for seed in range(2)))


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & exists(vector, lambda x: x != 0)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to near 1 by a power of two, which is exact and avoids overflow on squaring."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _normalize_vectors(
    vectors: Sequence[Sequence[float]], dimensions: int
) -> np.ndarray:
    """Truncate or zero-pad vectors to ``dimensions``, then L2-normalize them."""
    matrix = np.zeros((len(vectors), dimensions))
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector[:dimensions]
    matrix = _rescale_rows(matrix)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return (matrix / np.where(norms > 0, norms, 1)).astype(np.float32)


def _get_probe_regions(
    vectors: list[list[float]],
    centroids: np.ndarray,
    num_regions: int,
    min_cosine: float,
) -> list[np.ndarray]:
    """Return each vector's home region, then all lower-numbered regions that may contain a match.

    All vectors in another cell lie beyond the hyperplane midway between its centroid and the
    nearest one. A cell is pruned only if the angle to that hyperplane exceeds the maximum angle of
    a match. Matches in higher-numbered regions are found by the other vector in the pair.
    """
    dimensions = centroids.shape[1]
    cosines = _normalize_vectors(vectors, dimensions) @ centroids.T
    nearest = cosines.argmax(axis=1)
    epsilon = 8 * (dimensions + 2) * np.finfo(np.float32).eps
    centroid_dists = np.sqrt(2 - 2 * centroids[nearest] @ centroids.T + epsilon)
    max_sine = sqrt(1 - np.clip(min_cosine, 0, 1) ** 2)
    probe_masks = (
        cosines.max(axis=1, keepdims=True) - cosines
        <= max_sine * centroid_dists + epsilon
    )

    cell_to_region = np.arange(len(centroids), dtype=np.int32) % num_regions
    # Truncation changes a vector's angles, so assign all longer vectors to region 0.
    home_regions = np.where(
        [len(vector) > dimensions for vector in vectors], 0, cell_to_region[nearest]
    )
    return [
        np.append(
            home_region,
            np.unique(cell_to_region[mask & (cell_to_region < home_region)]),
        )
        for home_region, mask in zip(home_regions, probe_masks)
    ]


def _fit_centroids(distinct_df: DataFrame, sample_per_cell: int) -> np.ndarray:
    """Fit spherical k-means on a sample of the vectors with the most common length."""
    length_counts = distinct_df.groupBy(size("vector").alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return np.ones((1, 1), np.float32)
    dimensions, count = most_common
    num_cells = max(1, min(isqrt(count), MAX_CENTROID_BYTES // (4 * dimensions)))
    eligible_df = distinct_df.filter(size("vector") == dimensions).select("vector")
    sample = materialize(
        sample_by_hash(eligible_df, num_cells * sample_per_cell), "vector-sample"
    )

    seeds = (
        sample.orderBy(F.hash("vector"), "vector").limit(num_cells).toArrow()["vector"]
    )
    centroids = _normalize_vectors(seeds.to_numpy(), dimensions)
    prev_score = -1.0
    while True:
        centroids, score = _update_centroids(sample, centroids)
        if score - prev_score < _TOLERANCE:
            return centroids
        prev_score = score


def _update_centroids(
    sample: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run one spherical k-means iteration; return the new centroids and mean cosine similarity."""
    centroids_bc = sample.sparkSession.sparkContext.broadcast(centroids)

    def sum_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the nonzero entries of a matrix whose rows hold each cell's vector sum and count."""
        num_cells, dimensions = centroids_bc.value.shape
        sums = np.zeros((num_cells, dimensions + 1))
        for batch in batches:
            vectors = batch["vector"].to_numpy(zero_copy_only=False)
            for start in range(0, len(vectors), _SCORING_BATCH_ROWS):
                points = _normalize_vectors(
                    vectors[start : start + _SCORING_BATCH_ROWS], dimensions
                )
                nearest = (points @ centroids_bc.value.T).argmax(axis=1)
                np.add.at(
                    sums, nearest, np.column_stack([points, np.ones(len(points))])
                )
        entries = np.flatnonzero(sums)
        yield pa.record_batch({"entry": entries, "value": sums.flat[entries]})

    partial_sums = sample.mapInArrow(sum_by_cell, "entry long, value double")
    totals = partial_sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    centroids_bc.unpersist()
    sums = np.zeros((len(centroids), centroids.shape[1] + 1))
    sums.flat[totals["entry"].to_numpy()] = totals["value"].to_numpy()
    norms = np.linalg.norm(sums[:, :-1], axis=1, keepdims=True)
    new_centroids = np.divide(
        sums[:, :-1], norms, out=centroids.astype(float), where=norms > 0
    )
    return new_centroids.astype(np.float32), norms.sum() / sums[:, -1].sum()


def _to_padded_matrix(table: pa.Table, width: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < _get_vector_lengths(table)[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return _rescale_rows(matrix)


def _get_vector_lengths(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().value_lengths().to_numpy()


def _links(min_cosine: float, stored: pa.Table, probes: pa.Table) -> list[np.ndarray]:
    """Return each linked node in a tile, its local component's minimum node, and its link count.

    A link counts toward both endpoints. Vectors with the same home region are compared twice, once
    in each role, so such a pair is only counted when the lower node id is on the ``stored`` side.
    """
    left_lengths = _get_vector_lengths(stored)
    right_lengths = _get_vector_lengths(probes)
    width = max(left_lengths.max(), right_lengths.max())
    left = _to_padded_matrix(stored, width)
    right = _to_padded_matrix(probes, width)
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    nodes, local_ids = np.unique(
        np.append(stored["node"], probes["node"]), return_inverse=True
    )
    stored_ids, probe_ids = np.split(local_ids, [len(stored)])
    copies = np.zeros(len(nodes), np.int64)
    copies[local_ids] = np.append(stored["copies"], probes["copies"])
    is_cross_region = probes["home"].to_numpy() != probes["cell"].to_numpy()

    link_counts, labels = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    for start in range(0, len(probes), _SCORING_BATCH_ROWS):
        block = slice(start, start + _SCORING_BATCH_ROWS)
        cosines = right[block] @ left.T
        cosines /= np.outer(right_norms[block], left_norms)
        probe_rows, stored_rows = np.divmod(
            np.flatnonzero(cosines >= min_cosine), len(stored)
        )
        probe_rows += start
        pair_mask = is_cross_region[probe_rows] | (
            stored_ids[stored_rows] < probe_ids[probe_rows]
        )
        pair_mask &= left_lengths[stored_rows] == right_lengths[probe_rows]
        src = stored_ids[stored_rows[pair_mask]]
        dst = probe_ids[probe_rows[pair_mask]]
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        labels = label_components(len(nodes), labels[src], labels[dst])[labels]
    return [values[link_counts > 0] for values in (nodes, nodes[labels], link_counts)]
