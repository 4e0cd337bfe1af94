"""Shadow features: copies of columns whose values are shuffled over the whole table.

Ranking all rows once per column would take a global sort and a join each. Instead one shuffle deals
the rows into small blocks at random and puts each block in random order. A shadow then takes its
value from a fixed number of places further round the block, a different number for every column.
Any other row of the table is equally likely to stand there, and every value is used exactly once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.catalog import SEED
from cohortline.functions.draws import random_bits, random_index
from cohortline.operators.frames import BatchStep
from cohortline.runtime import get_shuffle_partitions

BLOCK_ROWS = 256


def shadow_name(feature: str) -> str:
    return f"shadow_{feature}"


def with_shadows(
    rows: DataFrame,
    features: Sequence[str],
    round_no: int = 1,
    seed: int = SEED,
    n_rows: int | None = None,
    partitions: int | None = None,
    then: BatchStep | None = None,
) -> DataFrame:
    """Add a ``shadow_<feature>`` column per feature to rows with a unique ``row_id``.

    The permutations depend only on the ids, the seed and ``round_no``; so does the order of the
    result within a given number of ``partitions``. Passing ``n_rows`` saves counting the rows.
    With ``then``, the result is what that step makes of the shadowed rows; the columns that it adds
    may depend on a row's position, but not on its values.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    n_blocks = max(1, math.ceil(n_rows / max(BLOCK_ROWS, 4 * len(features))))
    columns, row_id = rows.columns, F.col("row_id")
    dealt = rows.select(
        random_index(row_id, n_blocks, seed, f"shadow block {round_no}").alias(
            "block_no"
        ),
        F.struct(
            random_bits(row_id, seed, f"shadow order {round_no}").alias("_draw"),
            *columns,
        ).alias("member"),
    )
    schema = rows.select(
        "*", *[F.col(name).alias(shadow_name(name)) for name in features]
    ).schema.toNullable()
    names = [*schema.names, *(then.added if then else ())]

    def shadowed(blocks: pa.Table) -> pa.RecordBatch:
        _, starts, sizes = np.unique(
            blocks["block_no"].to_numpy(), return_index=True, return_counts=True
        )
        start = starts.repeat(sizes)
        size = sizes.repeat(sizes)
        members = blocks["member"].combine_chunks()
        source, shadows = np.arange(len(members)), []
        following = start + (source - start + 1) % size
        for name in features:
            source = following.take(source)
            shadows.append(members.field(name).take(source))
        passed_on = [column.combine_chunks() for column in blocks.columns[2:]]
        return pa.record_batch([*members.flatten()[1:], *shadows, *passed_on], names)

    def in_whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            blocks = pa.Table.from_batches([*waiting, batch])
            block_nos = blocks["block_no"].to_numpy()
            # The last block may go on in the next batch.
            if n_whole := int(block_nos.searchsorted(block_nos[-1])):
                yield shadowed(blocks[:n_whole])
            waiting = blocks[n_whole:].to_batches()
        if waiting:
            yield shadowed(pa.Table.from_batches(waiting))

    dealt = dealt.repartition(
        partitions or get_shuffle_partitions(rows.sparkSession), "block_no"
    )
    # A sort compares whole rows only where its first key ties, so that key also holds the draw's leading bits.
    rough_place = F.shiftleft("block_no", 24) + F.shiftright("member._draw", 40)
    ordered = dealt.sortWithinPartitions(rough_place, "member")
    return (
        then.apply(ordered, in_whole_blocks)
        if then
        else ordered.mapInArrow(in_whole_blocks, schema)
    )
