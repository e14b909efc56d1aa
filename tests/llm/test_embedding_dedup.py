from collections import Counter

import numpy as np
import pytest

from apronlake.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.support import reference_connected_components, table
from tests.support import collect_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def run_dedup(spark, vectors: np.ndarray, **settings) -> list[tuple]:
    embeddings = table(spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA)
    return sorted(collect_rows(find_near_duplicate_vectors(embeddings, **settings)))


def count_neighbors_brute_force(
    vectors: np.ndarray, min_cosine: float = 0.9
) -> list[int]:
    unit_vectors = l2_normalize(vectors)
    blocks = np.array_split(unit_vectors, 60)
    return [
        n - 1
        for block in blocks
        for n in (block @ unit_vectors.T >= min_cosine).sum(axis=1)
    ]


def test_high_recall_just_above_threshold_and_no_matches_below(spark):
    rng = np.random.default_rng(0)
    anchors = l2_normalize(rng.normal(size=(2500, 64)))
    above = make_vectors_at_cosine(anchors[:2000], 0.9001, rng)
    below = make_vectors_at_cosine(anchors[2000:], 0.8999, rng)
    neighbor_counts = np.array(
        [row[1] for row in run_dedup(spark, np.vstack([anchors, above, below]))]
    )
    assert np.array_equal(neighbor_counts[:2500], neighbor_counts[2500:])
    assert (
        neighbor_counts.max() == 1
        and neighbor_counts[:2000].mean() > 0.95
        and not neighbor_counts[2000:2500].any()
    )


@pytest.mark.parametrize("copies_per_wave", [2, 100])
def test_tiled_cluster_with_duplicates_and_chain_matches_brute_force(
    spark, copies_per_wave
):
    rng = np.random.default_rng(1)
    background = l2_normalize(rng.normal(size=(150, 32)))
    cluster = make_vectors_at_cosine(background[[0] * 120], 0.95, rng)
    angles = np.arange(0, 2, 0.3)
    chain = np.column_stack(
        [np.cos(angles), np.sin(angles), np.zeros((len(angles), 30))]
    )
    vectors = rng.permutation(
        np.vstack([background, cluster, cluster[:9], 3 * cluster[:5], chain])
    )

    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in components.items()
    ]
    assert (
        run_dedup(spark, vectors, tile_rows=40, copies_per_wave=copies_per_wave)
        == expected
    )


def test_finds_all_neighbors_in_cluster_spanning_many_cells(spark):
    rng = np.random.default_rng(2)
    background = l2_normalize(rng.normal(size=(20_000, 64)))
    vectors = np.vstack(
        [make_vectors_at_cosine(background[[0] * 10_000], 0.99, rng), background]
    )
    _, neighbor_counts, components, _ = zip(*run_dedup(spark, vectors))
    expected = count_neighbors_brute_force(vectors)
    assert sum(neighbor_counts) == sum(expected)
    assert np.array_equal(neighbor_counts, expected) and set(components[:10_000]) == {0}


@pytest.mark.parametrize("min_cosine", [-0.5, 0.9, 0.99])
def test_finds_all_neighbors_at_cell_boundaries_and_with_mixed_dimensions(
    spark, min_cosine
):
    rng = np.random.default_rng(3)
    vectors_by_dim = [
        rng.normal(size=shape) for shape in ((900, 3), (100, 2), (200, 4))
    ]
    vectors_by_dim[-1][:, -1] = 30
    records = list(
        enumerate(vector for vectors in vectors_by_dim for vector in vectors.tolist())
    )
    actual = find_near_duplicate_vectors(
        table(spark, records, EMBEDDING_SCHEMA),
        min_cosine=min_cosine,
        tile_rows=60,
        copies_per_wave=100,
    )
    expected = [
        n
        for vectors in vectors_by_dim
        for n in count_neighbors_brute_force(vectors, min_cosine)
    ]
    assert np.array_equal([row[1] for row in sorted(collect_rows(actual))], expected)


def test_vectors_differing_only_by_signed_zero_are_duplicates(spark):
    vectors = np.array([[-0.0, 1.0], [0.0, 1.0], [1.0, -0.0]])
    assert run_dedup(spark, vectors) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]


def test_invalid_vectors_have_no_neighbors_even_when_duplicated(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    invalid_rows = list(enumerate(invalid_vectors * 2))
    rows_2d = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [5.0, 1.0]),
    ]
    rows_3d = [(30, [1.0, 0.0, 0.0]), (31, [2.0, 0.0, 0.1])]
    actual = collect_rows(
        find_near_duplicate_vectors(
            table(spark, invalid_rows + rows_2d + rows_3d, EMBEDDING_SCHEMA)
        )
    )
    assert Counter(actual) == Counter(
        [(vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows]
        + [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in rows_2d]
        + [(30, 1, 30, True), (31, 1, 30, False)]
    )
