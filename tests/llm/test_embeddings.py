"""Tests comparing embedding deduplication and nearest-neighbour search with brute force."""

import math

import numpy as np
import pytest

from faregauge.llm import queries
from faregauge.llm.cap_filters import CapFilters
from faregauge.llm.embedding_dedup import cluster_embeddings
from faregauge.llm.multi_index import Grid
from faregauge.llm.neighbours import VectorIndex
from tests.llm.corpus import EMBEDDINGS, sample_dir, smallest_reachable, table
from tests.support.compare import (
    group_rows,
    read_input_rows,
    collect_rows,
    collect_sorted_values,
)

DEGENERATE_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
]


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def cosine_similarity_matrix(vectors):
    unit_vectors = l2_normalize(np.array(vectors, np.float32).astype(float))
    return np.einsum("ik,jk->ij", unit_vectors, unit_vectors)


def brute_force_neighbors(similarity, query_id, count):
    candidates = (vec_id for vec_id in range(len(similarity)) if vec_id != query_id)
    return sorted(
        candidates, key=lambda vec_id: (-similarity[query_id, vec_id], vec_id)
    )[:count]


def test_list_decoding_returns_exactly_the_filters_above_threshold():
    filters = CapFilters.sized_for(300, 64, 0.98)
    vectors = l2_normalize(np.random.default_rng(1).normal(size=(40, 64)))
    first_codes, second_codes = filters.codes
    directions = (first_codes[:, None] + second_codes[None, :]).reshape(-1, 64)
    offsets, filter_ids = filters.passed(vectors)
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1)
    for i, projections in enumerate(vectors @ directions.T):
        expected = np.flatnonzero(
            projections >= min(filters.height, projections.max() - filters.margin)
        )
        assert filter_ids[offsets[i] : offsets[i + 1]].tolist() == expected.tolist()


@pytest.mark.parametrize("corpus_size", [10**3, 10**5, 10**9])
def test_pairs_at_similarity_threshold_share_a_filter(corpus_size):
    rng = np.random.default_rng(2)
    filters = CapFilters.sized_for(corpus_size, 64, 0.98)
    vectors = l2_normalize(rng.normal(size=(3000, 64)))
    noise = rng.normal(size=(3000, 64))
    orthogonal = l2_normalize(
        noise - vectors * np.sum(noise * vectors, axis=1, keepdims=True)
    )
    filter_sets = []
    for side in (vectors, 0.98 * vectors + math.sqrt(1 - 0.98**2) * orthogonal):
        offsets, filter_ids = filters.passed(side)
        filter_sets.append(map(set, np.split(filter_ids, offsets[1:-1])))
    assert sum(left.isdisjoint(right) for left, right in zip(*filter_sets)) <= 3


def test_edges_are_counted_once_across_filters_tiles_and_duplicates(spark):
    rng = np.random.default_rng(3)
    cluster = l2_normalize(rng.normal(size=48)) + rng.normal(size=(90, 48)) * 0.02
    chain = [
        [math.cos(0.15 * step), math.sin(0.15 * step), *[0] * 46] for step in range(9)
    ]
    vectors = np.vstack(
        [cluster, cluster[:5], cluster[:5], chain, rng.normal(size=(60, 48))]
    )
    labels = [0, 1, None, *[0] * (len(vectors) - 3)]
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels))
    degenerate_rows = [
        (1000 + i, vector, 0) for i, vector in enumerate(DEGENERATE_VECTORS * 2)
    ]
    df = table(
        spark, EMBEDDINGS, [*rows, *degenerate_rows, rows[7], (None, rows[7][1], 0)]
    )

    result_df = cluster_embeddings(df, part_rows=16)

    edges = [
        (src, dst)
        for src, dst in np.argwhere(cosine_similarity_matrix(vectors) >= 0.98).tolist()
        if src != dst and labels[src] is not None and labels[src] == labels[dst]
    ]
    components = smallest_reachable([row[0] for row in rows + degenerate_rows], edges)
    assert collect_sorted_values(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == [
        (vec_id, sum(edge[0] == vec_id for edge in edges), root, vec_id == root)
        for vec_id, root in components.items()
    ]


def test_near_dedup_on_sample_returns_one_row_per_vector(spark):
    rows = read_input_rows(sample_dir(), "embeddings")
    same_label = np.equal.outer(*[[row["label"] for row in rows]] * 2)
    edge_counts = (
        same_label
        & (cosine_similarity_matrix([row["embedding"] for row in rows]) >= 0.98)
    ).sum(axis=1) - 1
    actual = collect_sorted_values(
        queries.embedding_near_dedup(spark, sample_dir()), "vec_id", "n_links"
    )
    assert actual == sorted(zip((row["vec_id"] for row in rows), edge_counts.tolist()))


def test_grid_traversal_visits_every_cell_once_in_distance_order():
    rng = np.random.default_rng(4)
    grid = Grid.fit(rng.normal(size=(200, 7)), 9)
    query = rng.normal(size=7)
    centroids = np.array(
        [[*left, *right] for left in grid.first for right in grid.second]
    )
    order = list(grid.traverse(query))
    assert order == np.argsort(np.linalg.norm(centroids - query, axis=1)).tolist()
    assert grid.cells(query[None]).tolist() == order[:1]
    assert grid.visits_to_reach(query, order[30]) == 31


def test_search_on_sample_meets_recall_target_with_exact_scores(spark):
    input_dir = sample_dir("sf0.1")
    rows = sorted(
        read_input_rows(input_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    similarity = cosine_similarity_matrix([row["embedding"] for row in rows])
    matches_by_query = group_rows(
        collect_rows(queries.nearest_neighbours(spark, input_dir)), "query_id"
    )

    assert sorted(query_id for (query_id,) in matches_by_query) == list(
        range(0, len(rows), 50)
    )
    hits = 0
    for (query_id,), matches in matches_by_query.items():
        matches.sort(key=lambda row: -row["score"])
        assert [row["rank"] for row in matches] == [1, 2, 3, 4, 5]
        for row in matches:
            assert row["score"] == pytest.approx(
                similarity[query_id, row["vec_id"]], abs=1e-12
            )
        hits += len(
            {row["vec_id"] for row in matches}
            & set(brute_force_neighbors(similarity, query_id, 5))
        )
    assert hits >= 0.95 * 5 * len(matches_by_query)


def test_search_breaks_ties_by_smallest_id_when_skewed_cell_spans_shards(spark):
    vectors = np.random.default_rng(5).normal(size=(240, 9))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = VectorIndex.build(table(spark, EMBEDDINGS, rows), sample_vectors=100)

    result_df = index.search(
        table(spark, EMBEDDINGS, rows[:30]), 4, index.grid.size(), 25, 7
    )

    similarity = cosine_similarity_matrix(vectors)
    assert collect_sorted_values(result_df, "query_id", "rank", "vec_id") == [
        (query_id, rank, match_id)
        for query_id in range(30)
        for rank, match_id in enumerate(
            brute_force_neighbors(similarity, query_id, 4), start=1
        )
    ]


def test_search_skips_degenerate_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    valid_rows = [
        (0, [1.0, 0.0, 0.0]),
        (1, [3e38, 3e38]),
        (1, [3e38, 3e38]),
        (2, [-1e-40]),
    ]
    df = table(
        spark,
        EMBEDDINGS,
        [*valid_rows, (None, [1.0]), *enumerate(DEGENERATE_VECTORS, 3)],
    )
    actual = collect_sorted_values(
        VectorIndex.build(df).search(df, 5, 1), "query_id", "rank", "vec_id"
    )
    assert actual == [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 1), (2, 2, 0)]


def test_empty_input_produces_empty_output(spark):
    empty_df = table(spark, EMBEDDINGS, [])
    index = VectorIndex.build(empty_df)
    assert index.search(empty_df, 5, index.cells_for_recall(empty_df, 5)).isEmpty()
    assert cluster_embeddings(empty_df).isEmpty()
