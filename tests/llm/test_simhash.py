"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison of fingerprints."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortline.llm import simhash
from cohortline.llm.components import find_connected_components
from cohortline.llm.queries import simhash_groups
from cohortline.operators.frames import create_local_frame
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_document_texts,
    words_of,
)


def reference_fingerprint(text):
    words = words_of(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups_of(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def group_by_hamming_distance(fingerprints, max_bits=4):
    pairs = combinations(set(fingerprints), 2)
    return groups_of(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_bits],
    )


def reference_result(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = group_by_hamming_distance(fingerprints)
    docs_with_id = [
        (i, value) for (i, _), value in zip(rows, fingerprints) if i is not None
    ]
    min_ids = {
        value: min(
            (i for i, other in docs_with_id if other in groups[value]), default=None
        )
        for value in fingerprints
    }
    return [(i, value, min_ids[value]) for (i, _), value in zip(rows, fingerprints)]


def make_clustered_fingerprints(n_fingerprints):
    """Generate fingerprints, most within a small Hamming distance of an earlier one."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < n_fingerprints:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 4, 4, 5, 30]))
        )
        fingerprints.append(
            rng.choice(fingerprints[:3] + fingerprints[-3:]) ^ flip_mask
        )
    return np.array(fingerprints, np.uint64).view(np.int64)


@pytest.mark.parametrize("max_bits", [0, 4, 7])
def test_pivot_pruning_keeps_all_close_pairs(max_bits):
    fingerprints = make_clustered_fingerprints(400)
    tiles = np.arange(400) % 2
    actual = [
        tuple(sorted(pair))
        for batch in simhash.find_close_pairs(tiles, fingerprints, max_bits)
        for pair in zip(*batch)
    ]
    is_close = (
        np.bitwise_count((fingerprints ^ fingerprints[:, None]).view(np.uint64))
        <= max_bits
    ) & (tiles == tiles[:, None])
    assert sorted(actual) == list(zip(*np.nonzero(np.triu(is_close, 1))))


@pytest.mark.parametrize("n_fingerprints", [0, 10**7, 10**11])
def test_close_fingerprints_share_bucket_at_any_corpus_size(n_fingerprints):
    masks = simhash.build_bucket_masks(n_fingerprints, 4)
    rng = random.Random(0)
    for flip_mask in (
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2000)
    ):
        assert any(mask & flip_mask == 0 for mask in masks)
    assert (
        n_fingerprints / 2 ** min((mask % 2**64).bit_count() for mask in masks)
        <= 4 * simhash.BUCKET_ROWS
    )


def test_slicing_skewed_buckets_preserves_groups(spark):
    fingerprints = make_clustered_fingerprints(600).tolist()
    edges = simhash.build_fingerprint_edges(
        create_local_frame(spark, zip(fingerprints), "value long"), slice_rows=8
    ).collect()
    assert groups_of(fingerprints, edges) == group_by_hamming_distance(fingerprints)


def make_same_bucket_fingerprints(n_fingerprints, max_bits):
    """Generate distinct fingerprints sharing a bucket under the first mask: half random, half their near neighbours."""
    rng = random.Random(0)
    mask = simhash.build_bucket_masks(n_fingerprints, max_bits)[0]
    unmasked_bits = [bit for bit in range(63) if not mask >> bit & 1]
    fingerprints = set()
    while len(fingerprints) < n_fingerprints:
        base = rng.getrandbits(63) & ~mask
        fingerprints |= {
            base,
            base
            ^ sum(
                1 << bit
                for bit in rng.sample(unmasked_bits, rng.randint(1, max_bits + 1))
            ),
        }
    return sorted(fingerprints)


@pytest.mark.parametrize("max_bits", [1, 2])
def test_hamming_balls_preserve_groups_in_buckets_too_dense_to_slice(spark, max_bits):
    fingerprints = (
        make_same_bucket_fingerprints(300, max_bits)
        + make_clustered_fingerprints(300).tolist()
    )
    edges = simhash.build_fingerprint_edges(
        create_local_frame(spark, zip(fingerprints), "value long"),
        max_bits,
        slice_rows=2,
    ).collect()
    assert groups_of(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, max_bits
    )


@pytest.mark.parametrize("n_prints", [2200, 4400])
def test_replication_factor_is_constant_for_dense_buckets(spark, n_prints):
    fingerprints_df = create_local_frame(
        spark, zip(make_same_bucket_fingerprints(n_prints, 4)), "fingerprint long"
    )
    tiles_df = simhash.assign_comparison_tiles(
        fingerprints_df,
        simhash.build_bucket_masks(n_prints, 4)[:1],
        max_bits=4,
        slice_rows=1,
    )
    assert tiles_df.count() == n_prints * (1 + 64 + 64 * 63 // 2)


def test_connected_components_handle_long_chains_and_large_star_graphs(spark):
    chain = random.Random(0).sample(range(-100, 100), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(5000, leaf) for leaf in range(1000, 3000)],
        (7000, 7000),
        (1000, 5000),
    ]
    components = groups_of({node for edge in edges for node in edge}, edges)
    roots_df = find_connected_components(
        create_local_frame(spark, edges, "a long, b long")
    )
    assert_rows_equal(
        roots_df,
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )


def test_groups_edge_case_rows_and_duplicates_and_keeps_one_row_per_group(spark):
    original = generate_text(3000, seed=1)
    rows = (
        make_edge_case_rows()
        + [(100 + n, f"{original} {n % 7}") for n in range(30)]
        + [(None, original.upper())]
    )
    documents_df = make_documents_df(spark, rows)
    expected = reference_result(rows)
    expected_signed = [
        (i, value - (value >> 63 << 64), min_id) for i, value, min_id in expected
    ]
    assert_rows_equal(simhash.find_near_duplicate_groups(documents_df), expected_signed)
    assert {min_id for i, _, min_id in expected[-31:]} == {100}

    deduplicated_df = simhash.drop_near_duplicates(
        documents_df.withColumn("tags", F.create_map(F.lit("k"), "doc_id"))
    )
    assert deduplicated_df.columns == [*documents_df.columns, "tags"]
    groups = group_by_hamming_distance([value for _, value, _ in expected])
    min_id_by_group = {min(groups[value]): min_id for _, value, min_id in expected}
    actual = [
        (min(groups[reference_fingerprint(row.text)]), row.doc_id)
        for row in deduplicated_df.collect()
    ]
    assert sorted(actual) == sorted(min_id_by_group.items())


def test_drop_near_duplicates_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_simhash_groups_match_brute_force_on_stored_corpus(spark, small_dir):
    expected = [
        (i, f"{value:016x}", min_id)
        for i, value, min_id in reference_result(
            list(read_document_texts(small_dir).items())
        )
    ]
    assert any(i != min_id for i, _, min_id in expected)
    assert_rows_equal(simhash_groups(spark, small_dir), expected)
