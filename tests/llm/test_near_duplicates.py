"""Test near-duplicate grouping of texts and embeddings against brute-force pairwise comparison."""

import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pumphouse.llm.components import find_connected_components
from pumphouse.llm.embedding_duplicates import StableHashing, group_duplicate_embeddings
from pumphouse.llm.near_duplicates import (
    OddSketches,
    drop_near_duplicates,
    group_near_duplicates,
)
from pumphouse.llm.words import mix64, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    reference_connected_components,
    random_text,
    shingle_set,
    split,
    with_colliding_columns,
    words,
)
from tests.support import make_df, rows

TRIGRAM_SKETCHES = OddSketches(shingle_words=3, threshold=0.85)


def make_embeddings(records):
    return with_colliding_columns(
        make_df("vec_id bigint, embedding array<double>, label int", records)
    )


def test_word_hashes_are_equal_iff_words_are_equal():
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "Abc",
        "aBC É é",
        random_text(3000, 1),
        "a\0 a a\0\0",
    ]
    reference_words = [word for text in texts for word in split(text)]
    hashes = split_words(pa.array(texts)).values.tolist()
    assert (
        len(set(zip(reference_words, hashes, strict=True)))
        == len(set(reference_words))
        == len(set(hashes))
    )


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    hash_pools = [
        mix64(np.arange(1000, dtype=np.uint64) + 1000 * n) for n in range(200)
    ]
    _, left_sketches = TRIGRAM_SKETCHES.sign([pool[:925] for pool in hash_pools])
    _, right_sketches = TRIGRAM_SKETCHES.sign([pool[75:] for pool in hash_pools])
    estimates = TRIGRAM_SKETCHES.estimate(left_sketches, right_sketches)
    assert abs(estimates.mean() - 0.85) < 0.005 and estimates.std() < 0.022
    assert estimates.min() > TRIGRAM_SKETCHES.lowest_plausible > 0.75


@pytest.mark.parametrize("block_size", [512, 6])
def test_text_groups_match_brute_force(block_size):
    base = words(200, "base")
    chain = [words(150, "chain")]
    for step in range(30):
        chain.append(replace_random_words(chain[-1], 3, step))
    boundary_cases = [
        words(22, "tie"),
        words(22, "tie")[:19],
        words(23, "no"),
        words(23, "no")[:19],
    ]
    variants = [replace_random_words(base, 1 + n % 7, n) for n in range(60)]
    long_sequence = words(30_000, "long")
    sequences = [
        *reversed(chain),
        *variants,
        base,
        base,
        *boundary_cases,
        long_sequence,
        replace_random_words(long_sequence, 99, 1),
    ]
    texts = [
        *map(" ".join, sequences),
        *EDGE_CASE_TEXTS * 2,
        "Two Words",
        "two\twords",
        "words two",
    ]

    shingle_sets = [shingle_set(split(text), 3) for text in texts]
    pairs = combinations([n for n, shingles in enumerate(shingle_sets) if shingles], 2)
    overlaps = ((a, b, len(shingle_sets[a] & shingle_sets[b])) for a, b in pairs)
    similar_pairs = (
        (a, b)
        for a, b, n in overlaps
        if 100 * n >= 85 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    )
    component_ids = reference_connected_components(range(len(texts)), similar_pairs)
    documents_df = make_corpus(texts, (0, texts[0]), (None, texts[0]))
    assert rows(
        group_near_duplicates(
            documents_df, replace(TRIGRAM_SKETCHES, block_size=block_size)
        )
    ) == [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


def test_keeps_one_document_per_group_and_preserves_columns():
    text = random_text(300, 1)
    documents_df = make_corpus(
        [text, None, None, text + " more", text], (0, text), (None, text)
    )
    assert rows(drop_near_duplicates(documents_df)) == rows(
        make_corpus([text, None, None], (None, text))
    )


def test_connected_components_merge_across_partitions():
    node_ids = np.random.default_rng(0).permutation(60).tolist()
    edges_df = make_df(
        "one bigint, other bigint", [*zip(node_ids, node_ids[1:]), (70, 70), (-2, -1)]
    )
    components_df = find_connected_components(edges_df, links_per_task=10)
    assert rows(components_df) == [(-1, -2), *[(n, 0) for n in range(1, 60)]]


@pytest.mark.parametrize("block_size", [512, 7])
def test_embedding_groups_match_brute_force(block_size):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 16))[rng.geometric(0.3, 150) % 12]
    vectors = centres + 0.25 * rng.standard_normal((150, 16))
    dense_cluster = vectors[0] + 0.1 * rng.standard_normal((60, 16))
    # Points along an arc produce many anchors with adjacent groups.
    angles = rng.uniform(0, 3, 200)
    arc = np.pad(np.stack([np.cos(angles), np.sin(angles)], axis=1), ((0, 0), (0, 14)))
    vectors = np.vstack([vectors, dense_cluster, arc, vectors[:20], 3 * vectors[:10]])
    labels = np.arange(len(vectors)) % 2
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    embeddings_df = make_embeddings(
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    )
    groups_df = group_duplicate_embeddings(
        embeddings_df, StableHashing(recall=1 - 1e-6, block_size=block_size)
    )
    assert rows(groups_df) == [
        (n, adjacency[n].sum() - 1, component_id, component_id == n)
        for n, component_id in component_ids.items()
    ]


def test_vector_too_far_from_anchor_stays_in_own_group():
    near, far = [1.0, 0.01], [1.0, 0.3]
    pairs = {
        "id": [2, 3],
        "anchor": [1, 2],
        "embedding": [[1.0, 0.0], near],
        "copies": [1, 1],
    }
    batch = pa.record_batch(pairs | {"centre": [far, [1.0, 0.0]]})
    ((_, groups, _),) = StableHashing().join_anchors([batch])
    assert groups.tolist() == [2, 2]


def test_lsh_meets_target_recall_at_similarity_threshold():
    lsh = StableHashing()
    rng = np.random.default_rng(2)
    base, orthogonal = np.linalg.qr(rng.standard_normal((3000, 64, 2))).Q.transpose(
        2, 0, 1
    )
    similar = 0.93 * base + math.sqrt(1 - 0.93**2) * orthogonal
    scopes = np.zeros(3000, np.int64)
    assert (lsh.buckets(base, scopes) == lsh.buckets(similar, scopes)).any(
        1
    ).mean() > 0.98
    assert (lsh.buckets(base, scopes) == lsh.buckets(orthogonal, scopes)).any(
        1
    ).mean() < 0.01
    scaled_lsh = lsh.sized_for(10**5)
    assert scaled_lsh.projections > lsh.projections
    assert (
        scaled_lsh.buckets(base, scopes) == scaled_lsh.buckets(similar, scopes)
    ).any(1).mean() > 0.98


def test_invalid_vectors_and_labels_form_singleton_groups():
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    records = [(vector, 1) for vector in invalid_vectors * 2] + [([1.0, 2.0], None)] * 2
    records += [
        ([1.0, 2.0, 0.0], 1),
        ([1.0, 2.0], 2),
        ([1.0, 2.0], 1),
        ([1e200, 2e200], 1),
    ]
    records_with_ids = [(n, *row) for n, row in enumerate(records)]
    groups_df = group_duplicate_embeddings(
        make_embeddings(
            [*records_with_ids, records_with_ids[16], (None, [1.0, 2.0], 1)]
        )
    )
    singletons = [(n, 0, n, True) for n in range(16)]
    assert rows(groups_df) == [*singletons, (16, 1, 16, True), (17, 1, 16, False)]


def test_empty_input_returns_no_rows():
    assert rows(group_near_duplicates(make_corpus([]))) == []
    assert rows(group_duplicate_embeddings(make_embeddings([]))) == []
