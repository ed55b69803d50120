from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from slot_planner.llm import embedding_dedup, queries
from slot_planner.llm.embedding_dedup import (
    SortedNeighbourhoodConfig,
    find_embedding_duplicates,
)
from tests.helpers import make_arrow_table, row_multiset, table
from tests.llm.corpus import reference_components, with_clashing_columns

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force_dedup(vectors, labels):
    unit_vectors = vectors.astype(np.float64) / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    components = reference_components(len(labels), zip(*np.nonzero(adjacency)))
    return Counter(
        (vec_id, adjacency[vec_id].sum(), min(component), vec_id == min(component))
        for vec_id, component in enumerate(components)
    )


def make_embedding_rows(vectors, labels):
    return list(zip(range(len(labels)), vectors.tolist(), labels.tolist()))


def make_cluster_with_near_duplicates(size, mutual_cosine, pairs):
    """Generate synthetic vectors around one centroid, plus ``pairs`` near-duplicates at cosine similarity 0.982."""
    rng = np.random.default_rng(2)

    def rotate_randomly(unit_vectors, cosine):
        orthogonal = rng.standard_normal(unit_vectors.shape)
        orthogonal -= (orthogonal * unit_vectors).sum(
            axis=1, keepdims=True
        ) * unit_vectors
        return cosine * unit_vectors + np.sqrt(
            1 - cosine**2
        ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)

    cluster = rotate_randomly(np.full((size, 64), 1 / 8), np.sqrt(mutual_cosine))
    return np.vstack([cluster, rotate_randomly(cluster[:pairs], 0.982)]).astype(
        np.float32
    )


def brute_force_dedup_in_blocks(vectors):
    unit_vectors = vectors.astype(np.float64) / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    block_starts = range(0, len(unit_vectors), 500)
    edges = np.vstack(
        [
            start
            + np.argwhere(
                unit_vectors[start : start + 500] @ unit_vectors[start:].T >= 0.98
            )
            for start in block_starts
        ]
    )
    edges = edges[edges[:, 0] < edges[:, 1]]
    degrees = np.bincount(edges.ravel(), minlength=len(unit_vectors))
    components = reference_components(len(unit_vectors), edges.tolist())
    return Counter(
        (vec_id, degrees[vec_id], min(component), vec_id == min(component))
        for vec_id, component in enumerate(components)
    )


def test_query_finds_near_threshold_pairs_among_random_vectors(spark, tmp_path):
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((3000, 64))
    vectors = np.vstack(
        [base_vectors, base_vectors[:400] + 0.2 * rng.standard_normal((400, 64))]
    ).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    pq.write_table(
        make_arrow_table(make_embedding_rows(vectors, labels), SCHEMA),
        tmp_path / "embeddings.parquet",
    )
    expected = brute_force_dedup(vectors, labels)
    assert 100 < sum(not is_kept for *_, is_kept in expected) < 300
    assert row_multiset(queries.embedding_dedup(spark, str(tmp_path))) == expected


def test_finds_all_pairs_in_clusters_larger_than_window_and_tile(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 25)
    rng = np.random.default_rng(1)
    tight_centroid, loose_centroid, repeated_vector = rng.standard_normal((3, 16))
    angles = np.arange(20) * 0.15
    vector_groups = [
        tight_centroid + 0.01 * rng.standard_normal((100, 16)),
        loose_centroid + 0.12 * rng.standard_normal((150, 16)),
        np.tile([loose_centroid, repeated_vector], (20, 1)),
        np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 14)]),
    ]
    vectors = rng.permutation(np.vstack(vector_groups)).astype(np.float32)
    labels = np.zeros(len(vectors), int)
    result_df = find_embedding_duplicates(
        table(spark, make_embedding_rows(vectors, labels), SCHEMA),
        passes=SortedNeighbourhoodConfig(window=16),
    )
    assert row_multiset(result_df) == brute_force_dedup(vectors, labels)


@pytest.mark.parametrize(
    ("size", "mutual_cosine", "passes"),
    [
        (30_000, 0.94, SortedNeighbourhoodConfig()),
        (4000, 0.6, SortedNeighbourhoodConfig(window=1)),
    ],
    ids=["saturated windows", "too loose to saturate"],
)
def test_finds_all_pairs_in_large_cluster_of_non_duplicates(
    spark, size, mutual_cosine, passes
):
    vectors = make_cluster_with_near_duplicates(size, mutual_cosine, pairs=500)
    result_df = find_embedding_duplicates(
        table(spark, make_embedding_rows(vectors, np.zeros(len(vectors), int)), SCHEMA),
        passes=passes,
    )
    actual = row_multiset(result_df)
    expected = brute_force_dedup_in_blocks(vectors)
    assert ((expected - actual).total(), (actual - expected).total()) == (0, 0)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    unmatched_rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(invalid_vectors * 2, start=100)
    ]
    unmatched_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    unmatched_rows += [(24, [-1.0, -2.0], 1)]
    duplicate_rows = [
        (3, [1.0, 2.0], 1),
        (3, [1.0, 2.0], 1),
        (4, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    vectors_df = with_clashing_columns(
        table(spark, unmatched_rows + duplicate_rows, SCHEMA.replace("float", "double"))
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in unmatched_rows] + [
        (row[0], 3, 3, row[0] == 3) for row in duplicate_rows
    ]
    assert row_multiset(
        find_embedding_duplicates(vectors_df, within="label")
    ) == Counter(expected)


def test_handles_empty_input(spark):
    assert find_embedding_duplicates(table(spark, [], SCHEMA), within="label").isEmpty()
