"""Skew-resistant equi-joins for cases where a few hot keys dominate the input or the output.

Adaptive query execution can split a skewed partition only when a join reads two shuffles directly,
and it considers input size alone. It cannot help chained joins on one key, a join to an aggregate, a
stream, or a key whose few thousand rows per side fan out into millions. This module therefore detects
hot keys in a sample of the join key columns and salts only those. Sampling affects performance only:
without hot keys, every join here falls back to a plain join.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.errors import UnusableInputError
from cohortline.functions.cells import quoted
from cohortline.operators.frames import union_by_name
from cohortline.runtime import (
    estimate_size_bytes,
    materialize_with_count,
    get_shuffle_partitions,
)

MAX_HOT_KEYS = 1_024
MIN_SLICE_ROWS = 10_000
SLICES_PER_PARTITION = 2
MAX_CELLS_PER_PARTITION = 8
MIN_SAMPLE_SHARE = 1e-2
MIN_SAMPLED_ROWS = 8
SAMPLE_BYTES = 2**18
MAX_BROADCAST_ROWS = 10_000

# Maps the hash of each hot key to its number of salt buckets (slices).
HotKeys = Mapping[int, int]

_LEFT_SLICE = "_left_slice"
_RIGHT_SLICE = "_right_slice"
_REAL = "_real"


def _salt_grid_shape(sizes: Sequence[float], n_cells: float) -> list[int]:
    """Return salt counts per side for at least ``n_cells`` cells, splitting the largest buckets to minimise replication."""
    salt_counts = [1] * len(sizes)
    while math.prod(salt_counts) < n_cells:
        salt_counts[
            max(range(len(sizes)), key=lambda side: sizes[side] / salt_counts[side])
        ] += 1
    return salt_counts


def find_hot_keys(
    dfs: Sequence[DataFrame], keys: Sequence[str], how: str = "inner"
) -> list[HotKeys]:
    """Return each table's salt counts for the join keys whose output exceeds half an average partition.

    A key's output size is the product of its row counts in all tables. Where sampling may have missed
    rows the estimate is biased high, since extra salts only replicate a few rows. Keys containing nulls
    count only in the first table of a ``left`` join, as those rows are dropped from the other tables.
    """
    fractions = []
    samples = []
    side_cols = [f"side_{side}" for side in range(len(dfs))]
    for side, df in enumerate(dfs):
        df = df.select(*keys)
        fractions.append(
            min(
                1.0, max(MIN_SAMPLE_SHARE, SAMPLE_BYTES / (estimate_size_bytes(df) + 1))
            )
        )
        sample_df = df.sample(fractions[side], seed=side)
        if side or how != "left":
            sample_df = sample_df.dropna()
        samples.append(
            sample_df.select(
                F.xxhash64(*keys).alias("digest"), F.lit(1).alias(side_cols[side])
            )
        )
    counts_df = (
        union_by_name(samples)
        .rollup("digest")
        .agg(*[F.count(side).alias(side) for side in side_cols])
    )
    sizes = [
        F.greatest((F.col(side) + 1 - frac) / frac, F.lit(1.0))
        for side, frac in zip(side_cols, fractions)
    ]
    output_size = reduce(operator.mul, sizes)
    frequent_df = counts_df.filter(
        (sum(map(F.col, side_cols)) >= min(MIN_SAMPLED_ROWS, MIN_SLICE_ROWS))
        & (output_size > MIN_SLICE_ROWS)
    )
    # The rollup's grand total row sorts first.
    top_keys = (
        frequent_df.orderBy(output_size.desc(), "digest")
        .select("digest", *sizes)
        .limit(MAX_HOT_KEYS + 1)
        .collect()
    )
    max_table_rows = max(top_keys.pop(0)[1:]) if top_keys else 0

    n_partitions = get_shuffle_partitions(counts_df.sparkSession)
    hot_keys: list[dict[int, int]] = [{} for _ in dfs]
    rows_per_cell = max(
        MIN_SLICE_ROWS, max_table_rows / (SLICES_PER_PARTITION * n_partitions)
    )
    for key_hash, *row_counts in top_keys:
        n_cells = min(
            math.prod(row_counts) / rows_per_cell,
            MAX_CELLS_PER_PARTITION * n_partitions,
        )
        for table_hot_keys, n_salts in zip(
            hot_keys, _salt_grid_shape(row_counts, n_cells)
        ):
            if n_salts > 1:
                table_hot_keys[key_hash] = n_salts
    return hot_keys


def _salt_count(keys: Sequence[str], hot_keys: HotKeys) -> Column:
    """Return the number of salt buckets for the row's key, or null if it is not a hot key."""
    hash_expr = f"xxhash64({', '.join(map(quoted, keys))})"
    entries = ", ".join(
        f"{key_hash}L, {n_salts}" for key_hash, n_salts in hot_keys.items()
    )
    return F.expr(
        f"if({hash_expr} IN ({', '.join(map(str, hot_keys))}), map({entries})[{hash_expr}], NULL)"
    )


def _assign_salt(
    df: DataFrame, name: str, keys: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Distribute each hot key's rows over its salt buckets, deterministically across task retries."""
    if not hot_keys:
        return df
    n_salts = _salt_count(keys, hot_keys)
    hashable_cols = [
        quoted(column) for column, dtype in df.dtypes if "map<" not in dtype
    ]
    salt = F.xxhash64(F.spark_partition_id(), *hashable_cols)
    if not df.isStreaming:
        # Sort by content so that row positions are independent of input order, even with duplicate rows.
        df = df.sortWithinPartitions(
            F.when(n_salts.isNotNull(), F.xxhash64(*hashable_cols))
        )
        salt = F.xxhash64(F.monotonically_increasing_id())
    return df.withColumn(name, salt).withColumn(
        name, F.coalesce(F.pmod(name, n_salts), F.lit(0)).cast("int")
    )


def _explode_salts(
    df: DataFrame, name: str, keys: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    if not hot_keys:
        return df
    salts = F.sequence(F.lit(0), _salt_count(keys, hot_keys) - 1)
    return df.withColumn(name, F.explode(F.coalesce(salts, F.array(F.lit(0)))))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_hot: HotKeys,
    right_hot: HotKeys,
) -> DataFrame:
    """Run an ``inner`` or ``left`` join, salting each hot key to spread it over a grid of tasks.

    Each row is assigned one salt on its own side and replicated for every salt of the other side. Each
    pair of rows therefore matches in exactly one grid cell, so the hot keys affect performance only.
    """
    keys = list(keys)
    if not left_hot and not right_hot:
        return left.join(right, keys, how)
    if left.select(keys).dtypes != right.select(keys).dtypes:
        raise UnusableInputError(
            f"the join keys {', '.join(keys)} must have the same types on both sides"
        )
    salted_keys = keys + [
        name
        for name, hot_keys in ((_LEFT_SLICE, left_hot), (_RIGHT_SLICE, right_hot))
        if hot_keys
    ]
    left_salted = _explode_salts(
        _assign_salt(left, _LEFT_SLICE, keys, left_hot), _RIGHT_SLICE, keys, right_hot
    )
    right_salted = _assign_salt(right, _RIGHT_SLICE, keys, right_hot).withColumn(
        _REAL, F.lit(True)
    )
    needs_placeholders = how == "left" and bool(right_hot)
    if needs_placeholders:
        # A replica in an empty salt bucket must not be treated as unmatched, so add a placeholder to every
        # bucket of each hot key present on the right. Only one replica of a truly unmatched row is kept.
        hot_df = right.filter(_salt_count(keys, right_hot).isNotNull())
        placeholders_df = hot_df.select(*keys, F.lit(False).alias(_REAL)).distinct()
        right_salted = union_by_name(
            [
                right_salted,
                _explode_salts(placeholders_df, _RIGHT_SLICE, keys, right_hot),
            ]
        )
    right_salted = _explode_salts(right_salted, _LEFT_SLICE, keys, left_hot)
    if not left.isStreaming:
        # Small inputs can fan out into many rows, so partitions must not be coalesced by input size.
        n_partitions = get_shuffle_partitions(left.sparkSession)
        left_salted, right_salted = (
            df.repartition(n_partitions, *salted_keys)
            for df in (left_salted, right_salted)
        )
    # Force a sort-merge join: broadcasting a small side would leave one task producing all pairs of a hot key.
    joined_df = left_salted.join(right_salted.hint("merge"), salted_keys, how)
    if needs_placeholders:
        joined_df = joined_df.filter(F.coalesce(_REAL, F.col(_RIGHT_SLICE) == 0))
    return joined_df.drop(_LEFT_SLICE, _RIGHT_SLICE, _REAL)


def join_tables(
    base: DataFrame,
    others: Sequence[DataFrame],
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: Sequence[HotKeys] | None = None,
) -> DataFrame:
    """Join each of ``others`` to ``base`` in order, using an ``inner`` or ``left`` join.

    Duplicate keys multiply rows and null keys never match. Overlapping non-key columns come from the
    first table that has them. Pass ``hot_keys`` for all tables if they are cheaper to compute elsewhere,
    such as on the stored tables that these were filtered from.
    """
    base_hot, *others_hot = hot_keys or find_hot_keys([base, *others], keys, how)
    if how == "inner":
        base = base.dropna(subset=list(keys))
    for other, other_hot in zip(others, others_hot, strict=True):
        duplicate_cols = [
            name for name in other.columns if name in base.columns and name not in keys
        ]
        base = salted_join(
            base,
            other.drop(*duplicate_cols).dropna(subset=list(keys)),
            keys,
            how,
            base_hot,
            other_hot,
        )
        base_hot = {
            key_hash: base_hot.get(key_hash, 1) * other_hot.get(key_hash, 1)
            for key_hash in {*base_hot, *other_hot}
        }
    return base


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table with unique keys, detecting hot keys only in ``df``, or in its ``source`` if given."""
    (hot_keys,) = find_hot_keys([df if source is None else source], keys, how)
    return salted_join(df, lookup_df, keys, how, hot_keys, {})


def join_group_summary(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    n_groups: int | None = None,
) -> DataFrame:
    """Join each row to its group's single summary row. Groups are typically few and large.

    The summary is materialised and counted unless ``n_groups`` is given. A small summary is
    broadcast to avoid shuffling ``df``; a larger one uses a salted join.
    """
    if n_groups is None:
        summary_df, n_groups = materialize_with_count(summary_df)
    if n_groups <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(summary_df), list(keys))
    return look_up(df, summary_df, keys)


def require_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise ``UnusableInputError`` with an example if any key is duplicated."""
    duplicate = df.groupBy(*keys).count().filter(F.col("count") > 1).first()
    if duplicate:
        raise UnusableInputError(
            f"{table_name} has a repeated key: {duplicate.asDict()}"
        )
