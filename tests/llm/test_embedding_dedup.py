from __future__ import annotations

import math

import numpy as np

from tests.llm.helpers import find_component_roots
from tillhouse.llm import queries
from tillhouse.llm.collisions import CollisionSearch, l2_normalize
from tillhouse.llm.embedding_dedup import group_similar_vectors

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def expected_groups(rows) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*sorted(rows)))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = ids[
        find_component_roots(range(len(ids)), lambda i, j: adjacency[i, j])
    ]
    return list(
        zip(ids, adjacency.sum(axis=1) - 1, component_ids, ids == component_ids)
    )


def test_collision_search_meets_recall_at_threshold_and_prunes_dissimilar_pairs():
    rng = np.random.default_rng(0)
    search = CollisionSearch(recall=0.99)
    vectors = l2_normalize(rng.normal(size=(3000, 64)))
    noise = rng.normal(size=(3000, 64))
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    neighbors = 0.93 * vectors + math.sqrt(1 - 0.93**2) * orthogonal
    is_candidate = search.candidates(vectors, neighbors)
    shares_cell = (search.cells(vectors, 8) == search.cells(neighbors, 8)).any(axis=1)
    assert (is_candidate.diagonal() & shares_cell).mean() >= 0.985
    assert is_candidate.mean() < 0.001


def test_matches_brute_force_across_many_cells_and_tiles(frame, as_if_large):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(150, 24))[[0] * 250 + [*range(150)] * 3]
    vectors = (centroids + 0.25 * rng.normal(size=centroids.shape)).tolist()
    rows = [(n, vector, n % 7 // 6) for n, vector in enumerate(vectors + vectors[:40])]
    search = CollisionSearch(recall=1 - 1e-7)
    result = group_similar_vectors(frame(rows, VECTOR_SCHEMA), search, cell_vectors=100)
    assert sorted(result.drop("embedding", "label").collect()) == expected_groups(rows)


def test_edge_cases(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    cases = [
        (1, [1.0, 0.0], 0, 4, 1, True),
        (2, [1e300, 1e299], 0, 4, 1, False),
        (3, [1e-300, 0.0], 0, 4, 1, False),
        (3, [1e-300, 0.0], 0, 4, 1, False),
        (None, [1.0, 0.0], 0, 4, 1, False),
        (None, [-1.0, 0.0], 0, 0, None, False),
        (4, [1.0, 0.0], 1, 0, 4, True),
        (5, [1.0, 0.0], None, 0, 5, True),
        (6, [1.0, 0.0], None, 0, 6, True),
        (7, [1.0], 0, 0, 7, True),
        *[
            (n, vector, 0, 0, n, True)
            for n, vector in enumerate(invalid_vectors * 2, 10)
        ],
    ]
    rows = [(*case[:3], n, "x") for n, case in enumerate(cases)]
    result = group_similar_vectors(
        frame(rows, f"{VECTOR_SCHEMA}, key int, kept string")
    ).orderBy("key")
    assert result.select("n_links", "component_id", "kept").collect() == [
        c[3:] for c in cases
    ]


def test_empty_input(frame):
    assert group_similar_vectors(frame([], VECTOR_SCHEMA)).count() == 0


def test_query_matches_brute_force(spark, generated_dir):
    rows = queries.read_table(spark, generated_dir, "embeddings").collect()
    result = queries.similar_vector_groups(spark, generated_dir)
    assert sorted(result.collect()) == expected_groups(rows)
