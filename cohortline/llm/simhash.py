"""SimHash near-duplicate detection: documents match when their 64-bit fingerprints have a small Hamming distance.

Candidate pairs are pruned using each fingerprint's Hamming distances to a fixed set of pivots. By the
triangle inequality, the largest difference between two fingerprints' pivot distances is a lower bound
on their distance, so only pairs with a small lower bound are verified.

Fingerprints can only be compared within a task. To co-locate candidates, the bits are split into
blocks: close fingerprints match on all but a few blocks, so they share a bucket (the ``cell`` column)
under at least one of a few masks. Skewed buckets are split further. No step introduces false negatives.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortline.llm.components import find_connected_components, salt
from cohortline.llm.rows import row_key, join_source_rows
from cohortline.llm.workers import map_texts, ship_library
from cohortline.runtime import (
    materialize,
    materialize_with_count,
    materialize_result,
    observe_metrics,
    get_shuffle_partitions,
)

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42
BUCKET_ROWS = 128
SLICE_ROWS = 1024
ROWS_PER_BATCH = 8192
PIVOTS = np.random.default_rng(0).integers(0, 2**64, 32, np.uint64)

# Match chunks that end on word boundaries, so a very long text is never materialized as one list of words.
_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.int64:
    """Compute a text's SimHash: the bits set in more than half of its XXH64 shingle hashes, counting duplicates.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words is hashed as a single shingle. A text with no words has fingerprint 0.
    """
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _CHUNK_PATTERN.finditer(text)
    )
    shingles = zip(
        *[
            islice(word_iter, offset, None)
            for offset, word_iter in enumerate(tee(words, shingle_words))
        ]
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    if not len(hashes) and (normalized_text := b" ".join(text.lower().split())):
        hashes = np.array([xxh64_intdigest(normalized_text, HASH_SEED)], "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 2**15):
        bit_counts += (
            np.unpackbits(hashes[start : start + 2**15].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        np.array(
            [compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            np.int64,
        )
    )


def build_bucket_masks(n_fingerprints: int, max_bits: int) -> list[int]:
    """Build bit masks such that fingerprints within ``max_bits`` of each other match under at least one.

    The masks are sized for a target of ``BUCKET_ROWS`` rows per bucket.
    """
    required_bits = math.log2(max(n_fingerprints / BUCKET_ROWS, 1))
    n_blocks = next(
        (
            n
            for n in range(max_bits + 1, 64)
            if 64 * (n - max_bits) / n >= required_bits
        ),
        64,
    )
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - max_bits)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _tile_by_slice_pairs(bucketed_df: DataFrame) -> DataFrame:
    """Assign one tile per pair of slices in a bucket, or a single tile if ``n_slices`` is 1."""
    slice_id = F.pmod(F.xxhash64("fingerprint"), "n_slices")
    exploded_df = bucketed_df.select(
        "*",
        slice_id.alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1)).alias("other"),
    )
    exploded_df = exploded_df.filter(
        (F.col("own") != F.col("other")) | (F.col("n_slices") == 1)
    )
    tile = F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    return exploded_df.select(tile.alias("tile"), "fingerprint")


def _tile_by_hamming_ball(bucketed_df: DataFrame, radius: int) -> DataFrame:
    """Assign one tile per value within ``radius`` bits of a fingerprint, so pairs within ``2 * radius`` share a tile."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(radius + 1)
        for bits in combinations(range(64), n)
    ]
    distinct_df = (
        bucketed_df.select("fingerprint")
        .repartition(get_shuffle_partitions(bucketed_df.sparkSession), "fingerprint")
        .distinct()
    )
    exploded_df = distinct_df.withColumn(
        "flip", F.explode(F.lit(np.array(flip_masks, np.uint64).view(np.int64)))
    )
    return exploded_df.select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("tile"), "fingerprint"
    )


def assign_comparison_tiles(
    distinct_df: DataFrame, masks: list[int], max_bits: int, slice_rows: int
) -> DataFrame:
    """Assign fingerprints to small comparison groups (``tile``) so that every close pair shares at least one.

    Skewed buckets are split into slices, which replicates each fingerprint once per slice. If the slice
    count exceeds the size of a Hamming ball, the bucket is tiled by Hamming ball instead. That has a fixed
    replication factor, so the cost of a large near-duplicate cluster stops growing quadratically.
    """
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucketed_df = distinct_df.select(
        "fingerprint", F.explode(F.array(*bucket_keys)).alias("cell")
    )
    slice_counts_df = bucketed_df.groupBy("cell").agg(
        F.ceil(F.count("*") / slice_rows).alias("n_slices")
    )
    radius = math.ceil(max_bits / 2)
    is_dense = F.col("n_slices") > float(
        sum(math.comb(64, n) for n in range(radius + 1))
    )
    skewed_df, observation = observe_metrics(
        slice_counts_df.filter(F.col("n_slices") > 2), {"n_dense": F.count_if(is_dense)}
    )
    bucketed_df = bucketed_df.join(materialize(skewed_df), "cell", "left").fillna(
        1, "n_slices"
    )
    if not observation.get["n_dense"]:
        return _tile_by_slice_pairs(bucketed_df)
    return _tile_by_slice_pairs(bucketed_df.filter(~is_dense)).unionByName(
        _tile_by_hamming_ball(bucketed_df.filter(is_dense), radius)
    )


def find_close_pairs(
    tiles: np.ndarray, fingerprints: np.ndarray, max_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs for fingerprints that share a tile and differ in at most ``max_bits`` bits."""
    fingerprints = fingerprints.view(np.uint64)
    tiles = np.unique(tiles, return_inverse=True)[1]
    # Sort by tile, then by distance to the first pivot, so each row's candidates immediately follow it.
    sort_keys = 256 * tiles + np.bitwise_count(fingerprints ^ PIVOTS[0])
    indices = np.argsort(sort_keys)
    window_sizes = np.searchsorted(
        sort_keys[indices], sort_keys[indices] + max_bits, "right"
    ) - np.arange(len(indices))
    for step in range(1, window_sizes.max(initial=0)):
        if step.bit_count() == 1:
            is_active = np.isin(tiles[indices], tiles[indices[window_sizes > step]])
            indices = indices[is_active]
            window_sizes = window_sizes[is_active]
            sorted_fingerprints = fingerprints[indices]
            pivot_distances = np.bitwise_count(
                sorted_fingerprints ^ PIVOTS[:, None]
            ).view(np.int8)
        lower_bounds = np.abs(
            pivot_distances[:, step:] - pivot_distances[:, :-step]
        ).max(axis=0)
        left = np.flatnonzero(
            (lower_bounds <= max_bits) & (window_sizes[:-step] > step)
        )
        left = left[
            np.bitwise_count(
                sorted_fingerprints[left] ^ sorted_fingerprints[left + step]
            )
            <= max_bits
        ]
        yield indices[left], indices[left + step]


def _build_spanning_edges(batch: pa.RecordBatch, max_bits: int) -> pa.RecordBatch:
    """Reduce close pairs to at most one edge per fingerprint using union-find, preserving connected components."""
    fingerprints = batch["fingerprint"].to_numpy()
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    root = np.arange(len(nodes))
    for left, right in find_close_pairs(
        batch["tile"].to_numpy(), fingerprints, max_bits
    ):
        edges = np.stack([node_indices[left], node_indices[right]])
        while (edges := root[edges[:, root[edges[0]] != root[edges[1]]]]).size:
            np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
    has_parent = nodes[root] != nodes
    return pa.record_batch(
        {"fingerprint": nodes[has_parent], "partner": nodes[root[has_parent]]}
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_bits: int = MAX_HAMMING_DISTANCE,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Build (``fingerprint``, ``partner``) edges from a single ``long`` column of fingerprints.

    The edges form the same connected components as the full set of pairs within ``max_bits``.
    """
    if not 0 <= max_bits < 64:
        raise ValueError("max_bits must be from 0 to 63")
    ship_library(fingerprints.sparkSession)
    distinct_df, n_distinct = materialize_with_count(
        fingerprints.toDF("fingerprint").distinct()
    )

    def build_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            if len(buffer) >= ROWS_PER_BATCH:
                tiles = buffer["tile"].to_numpy()
                last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
                yield _build_spanning_edges(buffer[:last_tile_start], max_bits)
                buffer = buffer[last_tile_start:]
        if buffer is not None:
            yield _build_spanning_edges(buffer, max_bits)

    tiles_df = assign_comparison_tiles(
        distinct_df, build_bucket_masks(n_distinct, max_bits), max_bits, slice_rows
    )
    return (
        tiles_df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(build_partition_edges, "fingerprint long, partner long")
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, signed ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Null, empty and blank texts all have fingerprint 0 and are grouped together. Duplicate rows are
    preserved. ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    Texts are read once and never shuffled, and fingerprints are deduplicated before the search.
    """
    spark = documents.sparkSession
    fingerprint_col = map_texts(
        spark,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        text_column,
        "long",
    )
    fingerprints_df = materialize(
        documents.select(
            F.col(id_column).alias("doc_id"), fingerprint_col.alias("fingerprint")
        )
    )
    roots_df = materialize_result(
        spark,
        lambda: find_connected_components(
            build_fingerprint_edges(fingerprints_df.drop("doc_id"), max_bits)
        ),
    )

    salted_df = fingerprints_df.withColumn("salt", salt(fingerprints_df, "doc_id"))
    join_keys = ["fingerprint", "salt"]
    min_ids_df = salted_df.groupBy(join_keys).agg(F.min("doc_id").alias("least"))
    min_ids_df = min_ids_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    min_ids_df = min_ids_df.withColumn("root", F.coalesce("root", "fingerprint"))
    components_df = min_ids_df.groupBy("root", "salt").agg(
        F.min("least").alias("least")
    )
    components_df = components_df.select(
        "root",
        "salt",
        F.min("least").over(Window.partitionBy("root")).alias("component_id"),
    )
    return salted_df.join(
        min_ids_df.join(components_df, ["root", "salt"]), join_keys
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate documents to exactly one row per group from :func:`find_near_duplicate_groups`.

    Keeps the row with the smallest id, with all of its columns.
    """
    keyed_df = documents.select(
        row_key(documents, id_column).alias("doc_id"), F.col(text_column).alias("text")
    )
    canonical_keys_df = find_near_duplicate_groups(
        keyed_df, shingle_words, max_bits
    ).select(F.col("component_id").alias("row_key"))
    return join_source_rows(canonical_keys_df.distinct(), documents, id_column).select(
        "row.*"
    )
