import math

import numpy as np
import pytest

from revisit.llm import queries
from revisit.llm.collisions import CosineLSH
from revisit.llm.embedding_dedup import find_near_vectors
from tests.llm.corpora import row_counts, make_df, connected_components, read_table_rows

SCHEMA = "vec_id long, embedding array<double>"


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, return a random unit vector with exactly this cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency = normalize(vectors) @ normalize(vectors).T >= 0.9
    roots = connected_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [(n, adjacency[n].sum() - 1, root, root == n) for n, root in roots.items()]


def test_matches_brute_force_including_dense_regions(spark, any_limits):
    rng = np.random.default_rng(0)
    base = normalize(rng.normal(size=(200, 24)))
    chain = [base[:1]]
    for _ in range(10):
        chain.append(rotate_to_cosine(chain[-1], 0.93, rng))
    cluster = np.repeat(base[1:2], 120, axis=0)
    duplicates = np.repeat(base[1:3], 40, axis=0)
    borderline = [
        rotate_to_cosine(base[10:20], 0.9001, rng),
        rotate_to_cosine(base[20:30], 0.8999, rng),
    ]
    groups = [
        base,
        *chain,
        rotate_to_cosine(cluster, 0.96, rng),
        duplicates,
        7 * base[30:35],
        *borderline,
    ]
    vectors = rng.permutation(np.concatenate(groups))
    df = make_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result_df = find_near_vectors(df, region_rows=64, tile_rows=48)
    assert sorted(result_df.collect()) == brute_force_dedup(vectors)


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_lsh_meets_recall_at_threshold_with_few_false_positives(recall):
    rng = np.random.default_rng(1)
    hits = []
    false_positive_rates = []
    for seed in range(30):
        lsh = CosineLSH.calibrated(0.9, recall, projections=48, depth=12, seed=seed)
        left = normalize(rng.normal(size=(300, 64)))
        right = rotate_to_cosine(left, 0.9, rng)
        collisions = lsh.colliding(left, right)
        shares_region = (lsh.regions(left) == lsh.regions(right)).any(axis=1)
        hits.append(shares_region & collisions.diagonal())
        false_positive_rates.append(np.triu(collisions, 1).mean() * 2)
    sampling_error = math.sqrt(recall * (1 - recall) / np.size(hits))
    assert np.mean(hits) >= recall - 2 * sampling_error
    assert np.mean(false_positive_rates) < 0.001


def test_handles_edge_case_vectors_and_ids(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid = [(20, [1e300, 0.0]), (21, [1e-300, -0.0]), (22, [1.0, 0.0, 0.0])]
    duplicates = [(30, [0.0, 1.0]), (30, [0.0, 1.0]), (None, [0.0, 1.0])]
    result_df = find_near_vectors(
        make_df(spark, [*enumerate(invalid), *valid, *duplicates], SCHEMA)
    )
    assert row_counts(result_df) == {
        (n, 0, n, True): 1 for n in range(len(invalid))
    } | {
        (20, 1, 20, True): 1,
        (21, 1, 20, False): 1,
        (22, 0, 22, True): 1,
        (30, 1, 30, True): 2,
        (None, 0, None, True): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_vectors(make_df(spark, [(1, [1.0])], SCHEMA).limit(0)).collect() == []
    )


def test_query_matches_brute_force(spark, folders):
    rows = sorted(
        read_table_rows(folders["sample"], "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_dedup(np.array([row["embedding"] for row in rows]))
    assert sorted(queries.near_vectors(spark, folders["sample"]).collect()) == expected
