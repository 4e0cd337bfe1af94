"""Data quality checks for delivered CSV files: layouts, column types and malformed lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.arithmetic import total
from cohortline.functions.cells import is_blank, is_integer_text, parse_double
from cohortline.functions.fields import field_text
from cohortline.sources.layouts import DeliveredFile, build_layout_table
from cohortline.sources.records import has_status, split_lines


def layout_inventory(files: Sequence[DeliveredFile], lines: DataFrame) -> DataFrame:
    """Report each file's delimiter, columns, line counts and missing columns relative to its module's other files."""
    is_blank_line = is_blank("line_text")
    line_counts = lines.groupBy("file_id").agg(
        F.count_if(~is_blank_line).alias("n_records"),
        F.count_if(is_blank_line).alias("n_blank"),
    )
    module_columns = F.flatten(
        F.collect_set("column_names").over(Window.partitionBy("module_name"))
    )
    return (
        build_layout_table(lines.sparkSession, files)
        .drop("positions")
        .withColumn(
            "missing_columns",
            F.sort_array(F.array_except(module_columns, "column_names")),
        )
        .join(line_counts, "file_id", "left")
        .fillna({"n_records": 0, "n_blank": 0})
    )


def column_types(files: Sequence[DeliveredFile], lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (empty, integer, decimal or text) that fits all values, per file and column."""
    # Answers have low cardinality, so aggregate first and parse each distinct raw value only once.
    value_counts = (
        split_lines(lines, files)
        .filter(has_status("loaded"))
        .select("file_id", F.posexplode("fields").alias("position", "field"))
        .groupBy("file_id", "position", "field")
        .count()
        .withColumn("cell", field_text(F.col("field")))
    )
    has_value = ~is_blank("cell")
    n_cells = F.col("count")
    type_counts = value_counts.groupBy("file_id", "position").agg(
        total(F.when(has_value, n_cells)).alias("n_filled"),
        total(F.when(has_value & parse_double("cell").isNull(), n_cells)).alias(
            "n_text"
        ),
        total(F.when(is_integer_text("cell"), n_cells)).alias("n_integer"),
    )
    columns = build_layout_table(lines.sparkSession, files).select(
        "file_id", F.posexplode("column_names").alias("position", "column_name")
    )
    inferred_type = (
        F.when(F.col("n_filled") == 0, "empty")
        .when(F.col("n_text") > 0, "text")
        .when(F.col("n_integer") == F.col("n_filled"), "integer")
        .otherwise("decimal")
    )
    return (
        columns.join(type_counts, ["file_id", "position"], "left")
        .fillna({"n_filled": 0, "n_text": 0})
        .withColumns(
            {"column_no": F.col("position") + 1, "inferred_type": inferred_type}
        )
        .select(
            "file_id", "column_no", "column_name", "inferred_type", "n_filled", "n_text"
        )
    )


def malformed_lines(files: Sequence[DeliveredFile], lines: DataFrame) -> DataFrame:
    """Return lines that have too few or too many fields, or that belong to an unknown file."""
    n_expected = F.col("n_columns")
    n_actual = F.size("fields")
    error_type = (
        F.when(has_status("unknown_file"), "unknown_file")
        .when(has_status("rejected"), "too_many")
        .when(has_status("loaded") & (n_actual < n_expected), "too_few")
    )
    classified = split_lines(lines, files, keep_unknown=True).select(
        "line_id",
        "file_id",
        error_type.alias("problem"),
        n_expected.alias("expected_fields"),
        F.when(n_expected.isNotNull(), n_actual).alias("found_fields"),
        "line_text",
    )
    return classified.filter(F.col("problem").isNotNull())
