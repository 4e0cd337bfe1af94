"""A k-nearest-neighbour join that uses spatial partitioning to compare each row only with nearby candidates.

1. Partition the space into a few cells per shuffle partition. The split points come from a sample,
   which affects only performance.
2. Search each query's own cell. The k-th distance in that cell is an upper bound on its search radius.
3. Route the query to only those cells whose bounding box lies within that radius.
4. Merge the matches from all cells.

Each task splits its cell into leaves and prunes them in the same way, so the cost per query barely grows
with cell size. A few thousand candidates fit in a single cell and need only the second step.

A task never holds more than one block of candidates and one shard of queries: duplicates of a point
beyond the first k are dropped because they can never be selected, a cell with many candidates is split
into slices, and a cell with many queries is replicated across several shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.arithmetic import constant_array
from cohortline.functions.draws import random_fraction, random_index
from cohortline.operators.frames import to_schema_string
from cohortline.operators.geometry import KdTree, DistanceMetric, search_block
from cohortline.runtime import materialize, get_shuffle_partitions

NEIGHBOURS = 5

# Fraction of the exact search radius that an approximate search covers.
APPROXIMATE_REACH = 0.7

MIN_CELL_ROWS = 8_192
BLOCK_ROWS = 2**19
MIN_SHARD_ROWS = 16_384
MIN_SHARDS = 4
MIN_CELLS, MAX_CELLS = 8, 65_536
SAMPLE_PER_CELL = 48

_BLOCK_KEY = ("cell", "slice")

SearchFunction = Callable[[pa.Table, pa.Table], pa.Table]


def _assign_cell(tree: KdTree, point: Column) -> Column:
    @F.arrow_udf("int")
    def get_cell_ids(points: pa.Array) -> pa.Array:
        return pa.array(
            tree.cells(points.flatten().to_numpy().reshape(len(points), -1))
        )

    return get_cell_ids(point)


def _lookup_by_cell(values: np.ndarray) -> Column:
    """Look up the value for the row's cell in a literal array. The number of cells is small and bounded."""
    return constant_array(values.tolist(), "int")[F.col("cell")]


def _run_sharded_search(
    queries: DataFrame,
    sites: DataFrame,
    block: Sequence[str],
    n_shards: Column,
    search_fn: SearchFunction,
    output_types: Mapping,
) -> DataFrame:
    """Shard each block's queries, replicate the block to every shard, and run ``search_fn`` per shard."""
    queries = queries.withColumn(
        "shard", random_index(F.col("row_id"), n_shards, 0, "shard").cast("int")
    )
    replicas = sites.filter(n_shards > 0).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), n_shards - 1))
    )
    # The rows are small but the search is CPU-heavy, so shuffle partitions must not be coalesced by size.
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    group_keys = (*block, "shard")
    queries, replicas = (
        df.repartition(n_partitions, *group_keys).groupBy(*group_keys)
        for df in (queries, replicas)
    )
    return queries.cogroup(replicas).applyInArrow(
        search_fn, to_schema_string(output_types)
    )


@dataclass(frozen=True)
class _CandidateIndex:
    """Spatial index of candidate rows (``site``, ``neighbour``), in blocks keyed by ``cell`` and ``slice``."""

    sites: DataFrame
    tree: KdTree
    slices: np.ndarray
    shard_rows: int

    @classmethod
    def build(
        cls, sites: DataFrame, n_sites: int, metric: DistanceMetric, k: int
    ) -> _CandidateIndex:
        # Derive the cells from the data alone, so that approximate results are reproducible across sessions.
        cells_for_balance = min(n_sites // MIN_CELL_ROWS, math.isqrt(n_sites) // 16)
        cells_for_memory = math.ceil(2 * n_sites / BLOCK_ROWS)
        n_cells = min(max(cells_for_balance, cells_for_memory, MIN_CELLS), MAX_CELLS)
        sample_size = n_cells * max(SAMPLE_PER_CELL, 4 * k)
        site_id = F.col("neighbour.neighbour_id")
        axes = range(len(metric.columns))
        sampled_sites = sites.filter(
            random_fraction(site_id, 0, "cells") < sample_size / n_sites
        ).limit(2 * sample_size)
        sample = (
            sampled_sites.select("site")
            .toArrow()["site"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(axes))
        )
        sample = np.unique(sample, axis=0)
        tree = KdTree.fit(
            sample, metric, max_points=1.5 * len(sample) / n_cells, min_points=k
        )

        # Spark also applies the rank limit before the shuffle, so a heavily duplicated point cannot skew one task.
        duplicate_rank = F.row_number().over(
            Window.partitionBy(F.xxhash64("site"), "site").orderBy(site_id)
        )
        pruned_sites = (
            sites.withColumn("copy_no", duplicate_rank)
            .filter(F.col("copy_no") <= k)
            .drop("copy_no")
        )
        sites_with_cell = materialize(
            pruned_sites.withColumn("cell", _assign_cell(tree, F.col("site")))
        )
        box_corners = [
            F.array(*[agg_fn(F.col("site")[axis]) for axis in axes])
            for agg_fn in (F.min, F.max)
        ]
        cell_stats = (
            sites_with_cell.groupBy("cell").agg(F.count("*"), *box_corners).collect()
        )
        cells, sizes, low, high = map(np.array, zip(*cell_stats, strict=True))
        slice_counts = np.ones(len(tree.child), dtype=int)
        slice_counts[cells] = np.ceil(sizes / BLOCK_ROWS)
        blocks = sites_with_cell.withColumn(
            "slice",
            random_index(site_id, _lookup_by_cell(slice_counts), 0, "slice").cast(
                "int"
            ),
        )
        # Each shard needs a replica of its block, so a shard should be at least as large as the block.
        shard_rows = max(MIN_SHARD_ROWS, 2 * min(int(sizes.mean()), BLOCK_ROWS))
        return cls(blocks, tree.with_boxes(cells, low, high), slice_counts, shard_rows)

    def visit(
        self,
        queries: DataFrame,
        search_fn: SearchFunction,
        output_types: Mapping[str, str],
    ) -> DataFrame:
        """Run ``search_fn`` on each block's queries, scaling the number of shards with the cell's query count."""
        shard_counts = np.zeros(len(self.slices), dtype=int)
        for cell, n_queries in queries.groupBy("cell").count().collect():
            shard_counts[cell] = math.ceil(
                n_queries / (self.slices[cell] * self.shard_rows)
            )
        return _run_sharded_search(
            queries,
            self.sites,
            _BLOCK_KEY,
            _lookup_by_cell(shard_counts),
            search_fn,
            output_types,
        )


def _build_search_functions(
    metric: DistanceMetric, k: int, tree: KdTree | None = None, reach: float = 1.0
) -> tuple[SearchFunction, SearchFunction]:
    """Build the search functions for a query's own block and for the other blocks it is routed to.

    The first appends the matches to each query and, given a ``tree``, also the resulting ``bound``
    and the ``cells`` to search next. The second returns one row per match within a query's bound.
    """

    def to_matrix(coordinates: pa.ChunkedArray) -> np.ndarray:
        return (
            coordinates.combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(metric.columns))
        )

    def find_neighbours(
        points: np.ndarray, block: pa.Table, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        neighbours = block["neighbour"].combine_chunks()
        id_order = np.argsort(neighbours.field("neighbour_id").to_numpy())
        query_idx, site_idx, squared_distances = search_block(
            points, to_matrix(block["site"])[id_order], metric, k, bounds, reach
        )
        return query_idx, squared_distances, neighbours.take(id_order[site_idx])

    def append_list_columns(
        queries: pa.Table, query_idx: np.ndarray, **columns: np.ndarray | pa.Array
    ) -> pa.Table:
        offsets = pa.array(
            np.searchsorted(query_idx, np.arange(len(queries) + 1)), pa.int32()
        )
        for name, values in columns.items():
            queries = queries.append_column(
                name, pa.ListArray.from_arrays(offsets, values)
            )
        return queries

    def search_own_block(queries: pa.Table, block: pa.Table) -> pa.Table:
        if not len(queries):
            return pa.table({})
        points = to_matrix(queries["point"])
        bounds = np.full(len(queries), np.inf)
        query_idx, squared_distances, neighbours = find_neighbours(
            points, block, bounds
        )
        result = append_list_columns(
            queries.drop_columns("shard"),
            query_idx,
            squared_distance=squared_distances,
            neighbour=neighbours,
        )
        if tree is None:
            return result
        if len(block) >= k:
            bounds = squared_distances[k - 1 :: k]
        query_idx, cells = tree.cells_within(points, bounds * reach**2, metric)
        return append_list_columns(
            result.append_column("bound", pa.array(bounds)),
            query_idx,
            cells=cells.astype(np.int32),
        )

    def search_other_block(queries: pa.Table, block: pa.Table) -> pa.Table:
        query_idx, squared_distances, neighbours = find_neighbours(
            to_matrix(queries["point"]), block, queries["bound"].to_numpy()
        )
        field_names = ["squared_distance", *neighbours.type.names]
        matches = pa.StructArray.from_arrays(
            [squared_distances, *neighbours.flatten()], field_names
        )
        return pa.table({"row_id": queries["row_id"].take(query_idx), "find": matches})

    return search_own_block, search_other_block


def _neighbour_structs(fields: Sequence[str]) -> Column:
    """Return a row's block search results as an array of structs that sort by distance, then id."""
    return F.zip_with(
        "squared_distance",
        "neighbour",
        lambda squared_distance, neighbour: F.struct(
            squared_distance.alias("squared_distance"),
            *[neighbour[n].alias(n) for n in fields],
        ),
    )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    metric: DistanceMetric,
    k: int = NEIGHBOURS,
    carry: Sequence[str] = (),
    reach: float = 1.0,
) -> DataFrame:
    """Add a ``neighbours`` column with each query's ``k`` nearest candidates, or all if there are fewer.

    Both inputs need a unique ``row_id`` and finite values in the metric's columns. Each neighbour is a
    struct of ``squared_distance``, ``neighbour_id`` and the candidate's ``carry`` columns, sorted by
    ascending distance, then id. With ``reach`` 1 the result is exact. A smaller reach skips cells beyond
    that fraction of the search radius; distances remain exact, but a neighbour may be missed.
    """
    point = F.array(*[F.col(name).cast("double") for name in metric.columns])
    neighbour = F.struct(F.col("row_id").alias("neighbour_id"), *carry)
    sites = candidates.select(point.alias("site"), neighbour.alias("neighbour"))
    neighbour_type = sites.schema["neighbour"].dataType
    matches = _neighbour_structs(neighbour_type.names)
    match_types = {
        "squared_distance": "array<double>",
        "neighbour": f"array<{neighbour_type.simpleString()}>",
    }
    n_sites = candidates.count()
    query_points = queries.withColumn("point", point)
    if n_sites <= MIN_CELL_ROWS:
        n_shards = F.lit(max(math.ceil(queries.count() / MIN_SHARD_ROWS), MIN_SHARDS))
        result = _run_sharded_search(
            query_points,
            sites,
            [],
            n_shards,
            _build_search_functions(metric, k)[0],
            dict(query_points.dtypes) | match_types,
        )
        return result.select(*queries.columns, matches.alias("neighbours"))

    index = _CandidateIndex.build(sites, n_sites, metric, k)
    search_own_block, search_other_block = _build_search_functions(
        metric, k, index.tree, reach
    )
    query_points = query_points.withColumn(
        "cell", _assign_cell(index.tree, F.col("point"))
    )
    query_points = query_points.withColumn(
        "slice",
        random_index(F.col("row_id"), _lookup_by_cell(index.slices), 0, "home").cast(
            "int"
        ),
    )
    routing_types = {"bound": "double", "cells": "array<int>"}
    first_pass = materialize(
        index.visit(
            query_points,
            search_own_block,
            dict(query_points.dtypes) | match_types | routing_types,
        )
    )

    routed_queries = (
        first_pass.select(
            "row_id",
            "point",
            "bound",
            F.struct(*_BLOCK_KEY).alias("home"),
            F.explode("cells").alias("cell"),
        )
        .withColumn(
            "slice", F.explode(F.sequence(F.lit(0), _lookup_by_cell(index.slices) - 1))
        )
        .filter(F.struct(*_BLOCK_KEY) != F.col("home"))
        .drop("home")
    )
    distance_window = Window.partitionBy("row_id").orderBy(
        "find.squared_distance", "find.neighbour_id"
    )
    second_pass = (
        index.visit(
            routed_queries,
            search_other_block,
            dict(first_pass.select("row_id", matches[0].alias("find")).dtypes),
        )
        .withColumn("place", F.row_number().over(distance_window))
        .filter(F.col("place") <= k)
        .groupBy("row_id")
        .agg(F.collect_list("find").alias("closer"))
    )
    top_k = F.slice(
        F.sort_array(F.concat(matches, F.coalesce("closer", F.array()))), 1, k
    )
    return first_pass.join(second_pass, "row_id", "left").select(
        *queries.columns, top_k.alias("neighbours")
    )


def nearest_others(
    df: DataFrame,
    metric: DistanceMetric,
    k: int = NEIGHBOURS,
    carry: Sequence[str] = (),
    reach: float = 1.0,
) -> DataFrame:
    """Run :func:`nearest_neighbours` as a self-join, excluding each row itself but not its duplicates."""
    neighbours_df = nearest_neighbours(df, df, metric, k + 1, carry, reach)
    other_neighbours = F.filter(
        "neighbours", lambda neighbour: neighbour["neighbour_id"] != F.col("row_id")
    )
    return neighbours_df.withColumn("neighbours", F.slice(other_neighbours, 1, k))


def neighbour_pairs(neighbours_df: DataFrame) -> DataFrame:
    """Return one row per query-neighbour pair, with its 1-based rank (``place``) and ``distance``."""
    return neighbours_df.select(
        "row_id", F.posexplode("neighbours").alias("position", "neighbour")
    ).select(
        "row_id",
        (F.col("position") + 1).alias("place"),
        "neighbour.neighbour_id",
        F.sqrt("neighbour.squared_distance").alias("distance"),
    )
