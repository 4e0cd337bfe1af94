"""Mix the sources of a corpus to target weights, using only built-in DataFrame functions.

1. Each source's documents are concatenated in pseudorandom order and split into blocks of words.
2. A source is sampled for every slot of every output shard. The counts are multinomial, conditioned on
   each source's total so that sampling can neither miss a target nor exceed the epoch limit.
3. A source's n-th draw selects the n-th block of a pseudorandom permutation, with a new permutation
   for each epoch. Blocks are therefore sampled without replacement within an epoch.
4. The blocks are joined to the slots on source and block index.

Only sizes and offsets are shuffled until texts are requested, and all randomness comes from seeded hashes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortline.errors import UnusableInputError
from cohortline.llm.rows import row_key, join_source_rows
from cohortline.runtime import (
    materialize,
    materialize_with_count,
    get_shuffle_partitions,
)

BLOCK_WORDS = 1024
SHARD_BLOCKS = 1024
MAX_EPOCHS = 3
MAX_SOURCES = 1_000_000
BUCKET_ROWS = 100_000
SHUFFLE_ROUNDS = 48

WORD = r"[^\x20\x09-\x0D]+"
_WORD_WITH_SPACE = WORD + r"[\x20\x09-\x0D]*"


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map an index through a pseudorandom permutation of 0 to ``size - 1``, determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no sort and works for any size.
    """

    def swap_or_not(position: Column, round_num: Column) -> Column:
        partner = F.pmod(
            F.shiftrightunsigned(F.xxhash64(key, round_num), 1) - position, size
        )
        return F.when(
            F.xxhash64(key, round_num, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Build a ``weight`` expression for :func:`mix_sources`. Unlisted sources get weight 0."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(0.0))


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return _int_div(dividend + (divisor - 1), divisor)


def _explode_range(start: Column, count: Column) -> Column:
    return F.explode(F.when(count > 0, F.sequence(start, start + count - 1)))


def _exclusive_cumsum(value: Column, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def _allocate_word_targets(
    sources: DataFrame, weight: Column, fraction: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's limit to the others.

    Sources saturate in order of their limit-to-weight ratio. The words per unit weight of the unsaturated
    sources are the maximum of remaining words over remaining weight across all cutoffs in that order,
    so no iteration is needed.
    """
    sources = sources.withColumn(
        "weight", F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    )
    weight = F.col("weight")
    limit = max_epochs * F.col("source_size")
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        F.try_divide(limit, weight).asc_nulls_last(), "origin"
    )
    remaining_words = fraction * F.sum("source_size").over(
        global_window
    ) - _exclusive_cumsum(limit, saturation_window)
    remaining_weight = F.sum(weight).over(global_window) - _exclusive_cumsum(
        weight, saturation_window
    )
    sources = sources.withColumn(
        "level", F.when(weight > 0, F.try_divide(remaining_words, remaining_weight))
    )
    target = F.least(
        limit, weight * F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    )
    return sources.select("origin", "source", "source_size", target.alias("target"))


@dataclass(frozen=True)
class Mix:
    """A corpus packed for mixing, returned by :func:`mix_sources`.

    ``sources`` holds each source's size and target. ``packed`` holds each document's ``size`` and its
    ``start`` word offset within its source. ``origin`` is a non-null join key derived from the source.
    """

    documents: DataFrame
    id_column: str
    text_column: str
    sources: DataFrame
    packed: DataFrame
    block_words: int
    shard_blocks: int
    seed: int

    def shard_counts(self) -> DataFrame:
        """Return the slot count, ``n_slots``, per ``shard`` and ``source``.

        Each block draw gets a global index, ``ticket``, which is permuted to assign its output slot.
        """
        quota = F.round("target").cast("long")
        size = F.col("source_size")
        full_epoch_blocks = _int_div(quota, size) * _ceil_div(size, self.block_words)
        sources = self.sources.filter(size > 0).withColumns(
            {
                "quota": quota,
                "n_tickets": full_epoch_blocks
                + _ceil_div(quota % size, self.block_words),
            }
        )
        n_draws = F.col("n_tickets")
        source_columns = ["origin", "source", "source_size", "quota"]
        sources = sources.select(
            *source_columns,
            n_draws,
            _exclusive_cumsum(n_draws, Window.orderBy("origin")).alias("first_ticket"),
            F.sum(n_draws).over(Window.partitionBy()).alias("all_tickets"),
        )
        # Explode the draws in batches, so that a large source is not expanded by a single task.
        batches = sources.withColumn(
            "book", _explode_range(F.lit(0), _ceil_div(n_draws, self.shard_blocks))
        )
        batches = batches.repartition(
            get_shuffle_partitions(batches.sparkSession), "origin", "book"
        )
        offset = F.col("book") * self.shard_blocks
        draw_idx = _explode_range(
            F.col("first_ticket") + offset,
            F.least(n_draws - offset, F.lit(self.shard_blocks)),
        )
        slot = permute_index(F.col("ticket"), F.col("all_tickets"), F.lit(self.seed))
        draws = batches.withColumn("ticket", draw_idx).withColumn(
            "shard", _int_div(slot, self.shard_blocks)
        )
        return draws.groupBy("shard", *source_columns).agg(
            F.count("*").alias("n_slots")
        )

    def slots(self) -> DataFrame:
        """Return the ``source``, ``epoch``, ``block`` and ``block_size`` at each ``position`` of each ``shard``.

        A source's trailing partial block comes last in each epoch, and its final draw is truncated to meet its target.
        """
        first_draw = _exclusive_cumsum(
            F.col("n_slots"), Window.partitionBy("origin").orderBy("shard")
        )
        counts = self.shard_counts().withColumn("first_draw", first_draw)
        counts = counts.repartition(
            get_shuffle_partitions(counts.sparkSession), "shard"
        )
        draws = counts.withColumn(
            "draw", _explode_range(F.col("first_draw"), F.col("n_slots"))
        )

        size = F.col("source_size")
        width = self.block_words
        n_blocks = _ceil_div(size, width)
        n_full_blocks = _int_div(size, width)
        epoch = _int_div(F.col("draw"), n_blocks)
        step = F.col("draw") % n_blocks
        key = F.xxhash64(F.lit(self.seed), "origin", epoch)
        shard_window = Window.partitionBy("shard").orderBy(
            F.xxhash64(key, step), "origin", "draw"
        )
        return draws.select(
            "shard",
            (F.row_number().over(shard_window) - 1).alias("position"),
            "origin",
            "source",
            epoch.alias("epoch"),
            F.when(step < n_full_blocks, permute_index(step, n_full_blocks, key))
            .otherwise(step)
            .alias("block"),
            F.least(
                F.lit(width),
                F.least(size, F.col("quota") - epoch * size) - step * width,
            ).alias("block_size"),
        )

    def pieces(self) -> DataFrame:
        """Return the document spans that fill the :meth:`slots`: ``n_words`` from zero-based offset ``first_word``."""
        start = F.col("start")
        end = F.col("start") + F.col("size")
        width = self.block_words
        block_idx = F.explode(
            F.sequence(_int_div(start, width), _int_div(end - 1, width))
        )
        blocks = self.packed.filter(F.col("size") > 0).withColumn("block", block_idx)
        block_start = F.col("block") * width
        span_start = F.greatest(start, block_start)
        span_end = F.least(end, block_start + F.col("block_size"))
        # Force a sort-merge join: the slots are exploded from a few rows, so the optimizer would
        # underestimate their size and broadcast them.
        sampled = blocks.join(self.slots().hint("merge"), ["origin", "block"]).filter(
            span_start < span_end
        )
        return sampled.withColumns(
            {"first_word": span_start - start, "n_words": span_end - span_start}
        )

    def taken_words(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``.

        ``taken`` is the number of words sampled from the row, including repeats.
        """
        word_counts = (
            self.pieces()
            .groupBy("row_key", "start")
            .agg(F.sum("n_words").alias("taken"))
        )
        joined = self.packed.join(word_counts, ["row_key", "start"], "left").fillna(
            0, "taken"
        )
        return joined.select(
            F.col("row_key.id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            "taken",
        )

    def _with_texts(self, *keys: str) -> tuple[DataFrame, Column]:
        """Return documents with their ``spans`` grouped by ``keys``, and an expression adding each span's ``text``."""
        span = F.struct("first_word", "n_words", "start", "shard", "position", "source")
        spans = F.array_sort(F.collect_list(span)).alias("spans")
        sampled = (
            self.pieces()
            .groupBy("row_key", "start", "size", *keys)
            .agg(spans, F.sum("n_words").alias("taken"))
        )

        def add_span_text(words: Column) -> Column:
            def extract_text(span: Column) -> Column:
                return F.array_join(
                    F.slice(
                        words,
                        (span.first_word + 1).cast("int"),
                        span.n_words.cast("int"),
                    ),
                    "",
                )

            return F.transform(
                "spans", lambda span: span.withField("text", extract_text(span))
            )

        # Wrap the words in a single-element array so that the text is split once rather than once per span.
        words = F.regexp_extract_all(
            F.col("row")[self.text_column].cast("string"), F.lit(_WORD_WITH_SPACE), 0
        )
        return (
            join_source_rows(sampled, self.documents, self.id_column),
            F.transform(F.array(words), add_span_text)[0],
        )

    def blocks(self) -> DataFrame:
        """Return the mix as training blocks: the ``source`` and ``text`` at each ``position`` of each ``shard``."""
        documents, spans = self._with_texts()
        span_rows = documents.select(F.inline(spans))
        texts = F.array_sort(F.collect_list(F.struct("start", "text")))["text"]
        return span_rows.groupBy("shard", "position", "source").agg(
            F.array_join(texts, "\n\n").alias("text")
        )

    def mixed_documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row for each epoch in which a document is sampled.

        If an epoch samples only some of a document's blocks, the text contains only those words.
        """
        documents, spans = self._with_texts("epoch")
        full_text = F.col("row")[self.text_column]
        partial_text = F.array_join(spans["text"], "")
        text = F.when(F.col("taken") == F.col("size"), full_text).otherwise(
            partial_text
        )
        return documents.select(
            F.col("row").withField(self.text_column, text).alias("row")
        ).select("row.*")


def mix_sources(
    documents: DataFrame,
    weight: Column,
    fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mix:
    """Plan a mix of ``fraction`` times the corpus word count, sampling each source in proportion to its weight.

    ``weight`` is evaluated on a table of ``source`` and ``source_size``, for example :func:`weights_by_name`
    or ``F.sqrt("source_size")``. Null or negative weights are treated as 0. No source is read more than
    ``max_epochs`` times; any shortfall is redistributed to the others by weight. Each source contributes
    its target, rounded to a whole word.

    A null source is treated as a separate source. Null or blank texts have no words and are never sampled,
    and long texts span multiple blocks. Duplicate rows and rows with a null id are treated like any other.
    Empty input produces an empty mix, and the same rows and seed give the same mix regardless of partitioning.
    """
    source = F.col(source_column).cast("string")
    size = F.regexp_count(F.col(text_column).cast("string"), F.lit(WORD))
    sizes, n_rows = materialize_with_count(
        documents.select(
            row_key(documents, id_column).alias("row_key"),
            source.alias("source"),
            F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("origin"),
            F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        )
    )
    # Buckets are contiguous ranges of the pseudorandom sort key, so offsets do not depend on the bucket count.
    n_buckets = max(
        2, get_shuffle_partitions(documents.sparkSession), n_rows / BUCKET_ROWS
    )
    sort_key = F.xxhash64(F.lit(seed), "row_key")
    sizes = sizes.withColumn(
        "bucket", F.shiftright(sort_key, 64 - math.ceil(math.log2(n_buckets)))
    )
    buckets = sizes.groupBy("origin", "source", "bucket").agg(
        F.sum("size").alias("size")
    )

    sources, n_sources = materialize_with_count(
        sizes.groupBy("origin", "source").agg(F.sum("size").alias("source_size"))
    )
    if n_sources > MAX_SOURCES:
        raise UnusableInputError(f"expected at most {MAX_SOURCES:,} sources")
    sources = _allocate_word_targets(sources, weight, fraction, max_epochs)

    bucket_start = _exclusive_cumsum(
        F.col("size"), Window.partitionBy("origin").orderBy("bucket")
    )
    buckets = buckets.select(
        "origin", "bucket", bucket_start.alias("bucket_start")
    ).join(sources, "origin")
    bucket_window = Window.partitionBy("origin", "bucket").orderBy(sort_key, "row_key")
    start = F.col("bucket_start") + _exclusive_cumsum(F.col("size"), bucket_window)
    packed = sizes.join(buckets, ["origin", "bucket"])
    packed = materialize(
        packed.select(
            "row_key", "origin", "size", "source_size", "target", start.alias("start")
        )
    )
    return Mix(
        documents,
        id_column,
        text_column,
        sources,
        packed,
        block_words,
        shard_blocks,
        seed,
    )
