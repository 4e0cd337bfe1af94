"""Parse raw lines into typed records, using the same expressions for files, line tables and streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.catalog import RECORD_SCHEMAS
from cohortline.functions.cells import is_blank, parse_double
from cohortline.functions.fields import field_text, split_fields
from cohortline.operators.columns import cast_records
from cohortline.operators.frames import with_pushdown_barrier
from cohortline.sources.layouts import (
    DeliveredFile,
    filter_files_by_module,
    build_layout_table,
)

_DECLARED_FIELDS = tuple(
    f"field_{i}" for i in range(max(map(len, RECORD_SCHEMAS.values())))
)


def split_lines(
    lines_df: DataFrame, files: Sequence[DeliveredFile], keep_unknown: bool = False
) -> DataFrame:
    """Join each line to its file's layout and add the ``fields``, ``status`` and ``wrong_year`` columns.

    The status is ``blank``, ``rejected`` if the line has more fields than the header, or otherwise ``loaded``.
    Lines from unlisted files are dropped, unless ``keep_unknown`` retains them with the status ``unknown_file``.
    ``wrong_year`` flags loaded lines whose first field does not match their file's year.
    The fields in the module's schema are also extracted into columns, in schema order, starting at ``field_0``.
    """
    layouts_df = F.broadcast(
        build_layout_table(lines_df.sparkSession, files).drop("has_bom", "column_names")
    )
    if not keep_unknown:
        lines_df = lines_df.filter(
            F.col("file_id").isin([file.file_id for file in files])
        )
    fields = split_fields(F.col("line_text"), F.col("separator"))
    status = (
        F.when(is_blank("line_text"), "blank")
        .when(F.col("n_columns").isNull(), "unknown_file")
        .when(F.size("fields") > F.col("n_columns"), "rejected")
        .otherwise("loaded")
    )
    return (
        with_pushdown_barrier(
            lines_df.join(layouts_df, "file_id", "left").withColumn("fields", fields),
            "fields",
        )
        .withColumns({"status": status, "stated_year": field_text(F.get("fields", 0))})
        .withColumn(
            "wrong_year",
            has_status("loaded")
            & ~parse_double("stated_year").eqNullSafe(F.col("anio")),
        )
        .drop("stated_year")
        .withColumns(
            {
                name: F.expr(f"get(fields, get(positions, {i}))")
                for i, name in enumerate(_DECLARED_FIELDS)
            }
        )
    )


def has_status(status: str) -> Column:
    return F.col("status") == status


def extract_typed_records(split_df: DataFrame, *modules: str) -> DataFrame:
    """Extract typed records from split lines for one module, or for several modules that share a schema.

    Empty fields, fields missing from short lines and absent columns become nulls.
    """
    loaded_df = split_df.filter(
        has_status("loaded") & F.col("module_name").isin(*modules)
    )
    schema = RECORD_SCHEMAS[modules[0]]
    cells_df = loaded_df.withColumn(
        "cells", F.transform(F.array(*_DECLARED_FIELDS[: len(schema)]), field_text)
    )
    cell_exprs = [f"get(cells, {i}) AS {name}" for i, name in enumerate(schema)]
    return cast_records(
        cells_df.selectExpr("file_id", "anio", "module_name", *cell_exprs), modules[0]
    )


def parse_records(
    lines_df: DataFrame, files: Sequence[DeliveredFile], *modules: str
) -> DataFrame:
    """Split a delivery's raw lines for the given modules and apply :func:`extract_typed_records`."""
    return extract_typed_records(
        split_lines(lines_df, filter_files_by_module(files, *modules)), *modules
    )
