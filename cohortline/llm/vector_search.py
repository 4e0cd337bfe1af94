"""Shared infrastructure for exact and approximate vector search: sharding, query batching and top-k tracking.

Candidates are hash-partitioned into shards of bounded size, and each shard is indexed once. A tile pairs
a group of shards (``rack``) with a partition of the queries (``band``) and is searched by one task, one
query block at a time. Shards are processed in waves of increasing size. Each query's k-th best score
is used as a threshold to prune candidates in the next shard of the rack and in the next wave.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cohortline.llm.workers import ship_library
from cohortline.operators.frames import create_local_frame
from cohortline.runtime import materialize, observe_metrics, get_shuffle_partitions

SHARD_ROWS = 16_384
BLOCK_ROWS = 4_096
TILE_BYTES = 64 << 20
MIN_TILES = 64
WAVE_GROWTH = 8
SHARDS_PER_TASK = 16
TASKS_PER_PARTITION = 16

_NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Vectors:
    """A materialized DataFrame of ``id`` and ``vector``, with its row count and maximum vector length."""

    rows: DataFrame
    count: int
    width: int

    @classmethod
    def of(
        cls, df: DataFrame, id_column: str, vector_column: str, keep_zero: bool
    ) -> Vectors:
        """Filter to rows with a non-null id and a finite vector, and deduplicate by id, keeping the smallest vector."""
        vectors_df = df.select(
            F.col(id_column).cast("long"), F.col(vector_column).cast("array<double>")
        )
        vectors_df = vectors_df.toDF("id", "vector").filter(F.col("id").isNotNull())
        vectors_df = vectors_df.filter(
            F.forall("vector", lambda x: F.abs(x) < math.inf)
        )
        if not keep_zero:
            vectors_df = vectors_df.filter(F.exists("vector", lambda x: x != 0))
        vectors_df = vectors_df.groupBy("id").agg(F.min("vector").alias("vector"))
        vectors_df, observation = observe_metrics(
            vectors_df, {"count": F.count("*"), "width": F.max(F.size("vector"))}
        )
        return cls(
            materialize(vectors_df),
            observation.get["count"],
            observation.get["width"] or 1,
        )


class TopKBuffer:
    """The running top-k (score, id) pairs for each query, ordered by score descending, then id ascending.

    All k slots are initialized with the query's threshold, the pair that a result must outrank.
    """

    def __init__(
        self,
        k: int,
        query_ids: np.ndarray,
        threshold_scores: np.ndarray,
        threshold_ids: np.ndarray,
    ):
        self.k = k
        self._query_ids = query_ids
        self._floor = (threshold_scores[:, None], threshold_ids[:, None])
        self.scores, self.ids = (np.repeat(values, k, axis=1) for values in self._floor)

    def would_enter(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        kth_scores = self.scores[query_idx, -1]
        return (scores > kth_scores) | (scores == kth_scores) & (
            ids < self.ids[query_idx, -1]
        )

    def offer(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge new results into the top k of the queries at ``query_idx``, skipping self-matches."""
        accepted = self.would_enter(query_idx, scores, ids) & (
            ids != self._query_ids[query_idx]
        )
        updated_idx = np.unique(query_idx[accepted])
        query_idx = np.concatenate(
            [query_idx[accepted], np.repeat(updated_idx, self.k)]
        )
        scores = np.concatenate([scores[accepted], self.scores[updated_idx].ravel()])
        ids = np.concatenate([ids[accepted], self.ids[updated_idx].ravel()])
        order = np.lexsort((~ids, scores, query_idx))
        top_k_idx = order[
            np.searchsorted(query_idx[order], updated_idx, "right")[:, None]
            - 1
            - np.arange(self.k)
        ]
        self.scores[updated_idx], self.ids[updated_idx] = (
            scores[top_k_idx],
            ids[top_k_idx],
        )

    def found(self) -> pa.Table:
        is_result = (self.scores != self._floor[0]) | (self.ids != self._floor[1])
        query_ids = np.repeat(self._query_ids, is_result.sum(axis=1))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self.ids[is_result],
                "score": self.scores[is_result],
            }
        )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _repartition_and_group(df: DataFrame, n_tasks: int, *keys: str) -> GroupedData:
    """Group by ``keys`` with an explicit partition count, as groups need far more compute than their size suggests."""
    return df.repartition(n_tasks, *keys).groupBy(*keys)


def _iter_shard_waves(n_shards: int) -> Iterator[range]:
    wave = range(min(1, n_shards))
    while wave:
        yield wave
        wave = range(wave.stop, min(WAVE_GROWTH * wave.stop, n_shards))


@dataclass(frozen=True)
class ShardedSearch:
    """Distributed top-k search with a pluggable per-shard index.

    ``build`` creates an index from ids and vectors. The index must have only array attributes, from which
    ``restore`` reconstructs it. Its ``search`` method takes query vectors and a :class:`TopKBuffer` for the results.
    """

    build: Callable[[np.ndarray, np.ndarray], Any]
    restore: Callable[..., Any]
    score_type: str
    k: int
    shard_rows: int
    block_rows: int

    def run(self, queries: Vectors, candidates: Vectors) -> DataFrame:
        if self.k < 1:
            raise ValueError("k must be 1 or more")
        spark = queries.rows.sparkSession
        width = max(queries.width, candidates.width)
        ship_library(spark)
        top_k_df = create_local_frame(
            spark, [], f"query_id long, rank int, vec_id long, score {self.score_type}"
        )
        if not candidates.count or not queries.count:
            return top_k_df
        n_shards = math.ceil(candidates.count / self.rows_per_shard(width))
        indexes_df = materialize(self._indexes(candidates.rows, n_shards, width))
        for wave in _iter_shard_waves(n_shards):
            n_bands, n_racks = self.tiling(queries.count, len(wave), width)
            thresholds_df = top_k_df.filter(F.col("rank") == self.k).select(
                F.col("query_id").alias("id"), "vec_id", "score"
            )
            queries_df = queries.rows.join(thresholds_df, "id", "left").withColumn(
                "band", _hash_partition_id(n_bands)
            )
            queries_df = queries_df.withColumn("rack", _explode_partition_ids(n_racks))
            shards_df = indexes_df.filter(F.col("shard").between(wave[0], wave[-1]))
            shards_df = shards_df.withColumn(
                "rack", F.col("shard") % n_racks
            ).withColumn("band", _explode_partition_ids(n_bands))
            results_df = self._search_tiles(
                queries_df, shards_df, n_bands * n_racks, width
            )
            rank = F.row_number().over(
                Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
            )
            ranked_df = (
                top_k_df.drop("rank")
                .unionByName(results_df)
                .select("query_id", rank.alias("rank"), "vec_id", "score")
            )
            top_k_df = materialize(ranked_df.filter(F.col("rank") <= self.k))
        return top_k_df

    def rows_per_shard(self, width: int) -> int:
        """Return ``shard_rows``, capped so that a shard of vectors of this width fits in ``TILE_BYTES``."""
        return max(1, min(self.shard_rows, TILE_BYTES // (8 * width)))

    def tiling(self, n_queries: int, n_shards: int, width: int) -> tuple[int, int]:
        """Return the number of bands and racks. Both depend only on the data, which keeps results reproducible.

        Every band is replicated to every rack and vice versa, so both are as large as ``TILE_BYTES`` allows.
        Small searches are split further, towards ``MIN_TILES`` tiles, so they still parallelize across executors.
        """
        n_bands = math.ceil(n_queries * 8 * (width + 3 * self.k) / TILE_BYTES)
        shards_per_rack = max(1, TILE_BYTES // (8 * width * self.rows_per_shard(width)))
        n_racks = min(
            n_shards, math.ceil(max(n_shards / shards_per_rack, MIN_TILES / n_bands))
        )
        return (
            max(
                n_bands,
                math.ceil(min(MIN_TILES / n_racks, n_queries / self.block_rows)),
            ),
            n_racks,
        )

    def _indexes(self, df: DataFrame, n_shards: int, width: int) -> DataFrame:
        def index_shard(shard: pa.Table) -> pa.Table:
            shard, buffer = shard.sort_by("id"), io.BytesIO()
            np.savez(
                buffer,
                **vars(
                    self.build(
                        shard["id"].to_numpy(), _to_matrix(shard["vector"], width)
                    )
                ),
            )
            return pa.table({"shard": shard["shard"][:1], "index": [buffer.getvalue()]})

        n_tasks = max(
            min(n_shards, get_shuffle_partitions(df.sparkSession)),
            n_shards // SHARDS_PER_TASK,
        )
        shards = _repartition_and_group(
            df.withColumn("shard", _hash_partition_id(n_shards)), n_tasks, "shard"
        )
        return shards.applyInArrow(index_shard, "shard int, index binary")

    def _search_block(
        self, block: pa.Table, indexes: list[Any], width: int
    ) -> pa.Table:
        min_score = -math.inf if self.score_type == "double" else ~_NO_ID
        thresholds = (
            block["score"].fill_null(min_score).to_numpy(),
            block["vec_id"].fill_null(_NO_ID).to_numpy(),
        )
        top_k = TopKBuffer(self.k, block["id"].to_numpy(), *thresholds)
        vectors = _to_matrix(block["vector"], width)
        for index in indexes:
            index.search(vectors, top_k)
        return top_k.found()

    def _search_tiles(
        self, queries_df: DataFrame, shards_df: DataFrame, n_tiles: int, width: int
    ) -> DataFrame:
        def search_tile(queries: pa.Table, shards: pa.Table) -> pa.Table:
            indexes = [
                self.restore(**np.load(io.BytesIO(blob.as_py())))
                for blob in shards.sort_by("shard")["index"]
            ]
            queries, starts = queries.sort_by("id"), range(
                0, max(len(queries), 1), self.block_rows
            )
            results = [
                self._search_block(
                    queries.slice(start, self.block_rows), indexes, width
                )
                for start in starts
            ]
            return pa.concat_tables(results)

        n_tasks = min(
            n_tiles,
            TASKS_PER_PARTITION * get_shuffle_partitions(queries_df.sparkSession),
        )
        query_groups, shard_groups = (
            _repartition_and_group(df, n_tasks, "rack", "band")
            for df in (queries_df, shards_df)
        )
        return query_groups.cogroup(shard_groups).applyInArrow(
            search_tile, f"query_id long, vec_id long, score {self.score_type}"
        )
