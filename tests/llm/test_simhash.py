"""Tests for SimHash clustering against brute-force fingerprints and Hamming distances."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from faregauge.llm import queries
from faregauge.llm.simhash import (
    build_bucket_masks,
    find_pairs_within_radius,
    drop_near_duplicates,
    cluster_by_simhash,
)
from tests.llm.corpus import (
    DOCUMENTS,
    documents,
    sample_dir,
    smallest_reachable,
    table,
    words,
)
from tests.support.compare import read_input_rows, collect_sorted_values


def reference_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = (
        [tokens[pos : pos + 4] for pos in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def reference_groups(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    components = smallest_reachable(fingerprints, edges)
    return [
        (doc_id, fingerprints[doc_id], components[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_sample_clusters_match_all_pairs_comparison(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(sample_dir(), "documents")
    }
    clusters_df = queries.simhash_near_dedup(spark, sample_dir())
    assert collect_sorted_values(
        clusters_df, "doc_id", "fingerprint", "component_id"
    ) == [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in reference_groups(texts)
    ]


def test_clusters_edge_cases_and_many_near_duplicates_with_small_tiles(spark):
    rng = Random(2)
    base_words = words(rng, 300)
    near_duplicates = [
        " ".join([*base_words[:pos], "edit", *base_words[pos + 1 :]])
        for pos in range(0, 300, 2)
    ]
    edge_cases = [
        None,
        "",
        " \n",
        "One",
        "one",
        "É",
        "é",
        "a\xa0b c d e",
        "a b\tc\x0bd",
        "a b c d",
    ]
    texts = [
        *edge_cases,
        *near_duplicates,
        " ".join(words(rng, 40_000)),
        "tie on every bit here",
    ]

    clusters_df = cluster_by_simhash(documents(spark, texts), part_rows=8)

    rows = collect_sorted_values(clusters_df, "doc_id", "fingerprint", "component_id")
    assert [
        (doc_id, value % 2**64, component) for doc_id, value, component in rows
    ] == reference_groups(dict(enumerate(texts)))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20])
def test_bit_sliced_counters_find_exactly_the_pairs_within_the_radius(radius):
    rng = Random(radius)
    centre = rng.getrandbits(64)
    fingerprints = [
        centre
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1)))
        for _ in range(150)
    ]
    probes = np.arange(139)
    pair_batches = find_pairs_within_radius(
        np.array(fingerprints, np.uint64), probes, probes + 1, np.full(139, 140), radius
    )
    assert sorted(
        pair for left, right in pair_batches for pair in zip(left, right)
    ) == [
        (i, j)
        for i, j in combinations(range(140), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    ("fingerprints", "tables"), [(10**5, 5), (10**9, 15), (10**10, 35)]
)
def test_pairs_at_hamming_distance_four_share_a_bucket_at_every_corpus_size(
    fingerprints, tables
):
    masks = build_bucket_masks(fingerprints, 4, 1024)
    rng = Random(3)
    assert len(masks) == tables
    for _ in range(3000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (7, "a b c d e"),
        (3, "A B C D E"),
        (3, "A B C D E"),
        (None, "x"),
        (9, "other words"),
    ]
    docs_df = table(spark, DOCUMENTS, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_values(deduplicated_df, "doc_id", "fingerprint") == [
        (3, "extra"),
        (9, "extra"),
    ]
