"""Test near-duplicate vector detection against a brute-force reference, and E8 lattice properties."""

import math
from itertools import combinations

import numpy as np
import pytest

from parcelclock.llm.lattice import (
    LatticeHash,
    LatticeTables,
    e8_neighbours,
    find_near_duplicate_vectors,
    nearest_e8,
)
from parcelclock.llm.queries import embedding_groups
from tests.llm import corpus
from tests.support.compare import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        orthogonal - (orthogonal * vectors).sum(-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(rows):
    valid_vectors = {
        i: (label, normalize(np.array(vector) / np.abs(vector).max()))
        for i, (_, vector, label) in enumerate(rows)
        if label is not None and vector and None not in vector
        if np.isfinite(vector).all() and any(vector)
    }
    edges = [
        (i, j)
        for (i, (label_a, a)), (j, (label_b, b)) in combinations(
            valid_vectors.items(), 2
        )
        if label_a == label_b and len(a) == len(b) and a @ b >= 0.98
    ]
    for i, group in enumerate(corpus.find_components(len(rows), edges)):
        component = corpus.min_non_null(rows[j][0] for j in group)
        yield rows[i][0], sum(i in edge for edge in edges), component, rows[i][
            0
        ] == component


def test_dense_clusters_chains_and_edge_cases_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(0)
    centre, chain_start, threshold_base, isolated = normalize(rng.normal(size=(4, 48)))
    vectors = [
        rotate_to_cosine(centre, rng.uniform(0.97, 0.999), rng) for _ in range(150)
    ]
    vectors += [centre] * 40 + [
        3 * centre,
        1e200 * centre,
        1e-200 * centre,
        -centre,
        chain_start,
    ]
    for _ in range(20):
        vectors.append(rotate_to_cosine(vectors[-1], 0.985, rng))
    vectors += [
        threshold_base,
        rotate_to_cosine(threshold_base, 0.980001, rng),
        rotate_to_cosine(threshold_base, 0.979999, rng),
    ]
    rows = [(n, vector.tolist(), 1) for n, vector in enumerate(vectors)]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, 2.0],
        [5.0],
    ]
    rows += [(500 + n, vector, 1) for n, vector in enumerate(edge_cases * 2)]
    rows += [
        (600, centre.tolist(), 2),
        (601, centre.tolist(), None),
        (602, centre.tolist(), None),
    ]
    rows += [(None, isolated.tolist(), 1), (None, chain_start.tolist(), 1), rows[3]]
    vectors_df = corpus.with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    assert_same_rows(
        find_near_duplicate_vectors(vectors_df, LatticeHash(block_vectors=30)),
        brute_force_dedup(rows),
    )


def test_empty_input(spark):
    assert find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nearest_e8_returns_closest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_e8(points)
    neighbour_offsets = e8_neighbours()
    assert len(neighbour_offsets) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ neighbour_offsets.T <= 1 + 1e-9).all()


@pytest.mark.parametrize("rows", [10**4, 10**7, 10**10])
def test_pairs_at_threshold_collide_for_any_row_count(rows):
    rng = np.random.default_rng(2)
    vectors = normalize(rng.normal(size=(400, 64)))
    tables = LatticeTables(64, LatticeHash.sized_for(rows))

    def compute_collision_rate(other_vectors):
        a = tables.cells(vectors)
        b = tables.cells(other_vectors)
        return ((a[..., :1] == b) | (b[..., :1] == a)).any(axis=(1, 2)).mean()

    assert compute_collision_rate(rotate_to_cosine(vectors, 0.98, rng)) >= 0.997
    assert compute_collision_rate(rotate_to_cosine(vectors, 0.0, rng)) == 0


def test_embedding_groups_on_sample_data(spark, sample_data):
    data_dir = sample_data("sf0.01")
    corpus.assert_matches_statement(
        embedding_groups(spark, data_dir), "embedding_groups", data_dir
    )
