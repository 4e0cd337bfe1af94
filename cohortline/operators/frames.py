"""DataFrame reshaping helpers: unions, unpivoting and summing counters by key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortline.functions.arithmetic import total
from cohortline.functions.cells import quoted
from cohortline.runtime import is_derived

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class BatchStep:
    """A ``mapInArrow`` transformation whose input is extended with the ``added`` columns.

    An operator that generates rows in Python can run this step in the same pass, avoiding a JVM round trip.
    """

    added: Mapping[str, Column]
    function: BatchFunction
    schema: str

    def apply(self, df: DataFrame, preprocess: BatchFunction = iter) -> DataFrame:
        """Add the ``added`` columns, pass the batches through ``preprocess``, then run the step."""
        use_large_types = (
            df.sparkSession.conf.get(
                "spark.sql.execution.arrow.useLargeVarTypes"
            ).lower()
            == "true"
        )
        function = self.function
        arrow_schema = to_arrow_schema(
            StructType.fromDDL(self.schema), prefers_large_types=use_large_types
        )
        df = df.withColumns(dict(self.added))
        return df.mapInArrow(
            lambda batches: (
                batch.cast(arrow_schema) for batch in function(preprocess(batches))
            ),
            self.schema,
        )


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow lets the optimizer estimate its size."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_schema_string(types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in types.items())


def empty_frame(spark: SparkSession, types: Mapping[str, str]) -> DataFrame:
    return create_local_frame(spark, [], to_schema_string(types))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, ordering columns by first appearance and filling missing ones with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on the given derived columns so that later filters reuse their computed values.

    Otherwise the optimizer inlines a column's expression into every predicate that references it,
    parsing the same string each time. Predicates on a generator's output are not pushed down, so a
    single-element explode acts as a barrier. Stored columns are left unchanged so that their
    predicates are still pushed down to the scan.
    """
    for name in [name for name in columns if is_derived(df, name)]:
        df = df.withColumn(name, F.expr(f"explode(array({quoted(name)}))"))
    return df


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Alias each column or literal with its key in the mapping."""
    return [F.lit(value).alias(name) for name, value in columns.items()]


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that explodes each input row into one row per record of named expressions."""
    return F.inline(F.array(*[F.struct(*alias_columns(record)) for record in records]))


def sum_counters_by_key(
    keys: Sequence[str], *sources: tuple[DataFrame, Mapping[str, Column | int]]
) -> DataFrame:
    """Sum named counters from several DataFrames by key, using 0 where a DataFrame lacks the key.

    Each source is a DataFrame and its counters: numeric values, or predicates that count as 1 when
    true. Use this instead of a join when only counts are needed. It takes one pre-aggregated shuffle,
    and a key with a million rows on each side costs one multiplication instead of a trillion joined rows.
    """
    unioned = union_by_name(
        df.select(
            *keys,
            *[
                F.lit(value).cast("bigint").alias(name)
                for name, value in counters.items()
            ],
        )
        for df, counters in sources
    )
    return unioned.groupBy(*keys).agg(
        *[total(name).alias(name) for name in unioned.columns[len(keys) :]]
    )
