"""Infer the layout of a delivered CSV file from its header line."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortline.catalog import RECORD_SCHEMAS, get_header_mapping
from cohortline.operators.frames import create_local_frame
from cohortline.runtime import collect_summary

MAX_DELIVERED_FILES = 10_000

# The three bytes of a UTF-8 byte order mark, decoded as Latin-1.
BYTE_ORDER_MARK = "ï»¿"

_LAYOUT_SCHEMA = (
    "file_id bigint, anio int, module_name string, separator string, has_bom boolean, "
    "n_columns int, column_names array<string>, positions array<int>"
)


@dataclass(frozen=True)
class DeliveredFile:
    """Metadata for a CSV file of one module or social programme in a given year."""

    file_id: int
    year: int
    module: str
    path: str
    header: str

    @property
    def separator(self) -> str:
        """The delimiter: comma or semicolon, whichever is more frequent in the header (comma on a tie)."""
        return max(",;", key=self.header.count)

    @property
    def has_bom(self) -> bool:
        return self.header.startswith(BYTE_ORDER_MARK)

    @property
    def columns(self) -> list[str]:
        """The header's column names. The first is the year column and is always normalised to ``ID1``."""
        return ["ID1", *next(csv.reader([self.header], delimiter=self.separator))[1:]]

    @property
    def declared_columns(self) -> list[str]:
        """The column names expected by this module's schema."""
        return (
            list(get_header_mapping(self.module).values())
            if self.module in RECORD_SCHEMAS
            else []
        )

    @property
    def missing_columns(self) -> list[str]:
        actual_cols = self.columns
        return [name for name in self.declared_columns if name not in actual_cols]

    @property
    def positions(self) -> list[int | None]:
        """The zero-based index of each declared column, or ``None`` if it is missing from the file."""
        actual_cols = self.columns
        return [
            actual_cols.index(name) if name in actual_cols else None
            for name in self.declared_columns
        ]


def collect_delivered_files(files_df: DataFrame) -> list[DeliveredFile]:
    """Collect the file metadata in ``survey_files``. There are only a few files per year, regardless of data volume."""
    metadata_df = files_df.select(
        "file_id", "anio", "module_name", "file_path", "header_line"
    )
    return [
        DeliveredFile(*row)
        for row in sorted(
            collect_summary(metadata_df, "delivered files", MAX_DELIVERED_FILES)
        )
    ]


def filter_files_by_module(
    files: Iterable[DeliveredFile], *modules: str
) -> list[DeliveredFile]:
    """Return the files that belong to any of the given modules."""
    return [file for file in files if file.module in modules]


def build_layout_table(
    spark: SparkSession, files: Sequence[DeliveredFile]
) -> DataFrame:
    """Build a DataFrame with one row per file, holding the metadata needed to parse its lines."""
    layouts = [
        (file.file_id, file.year, file.module, file.separator, file.has_bom)
        + (len(file.columns), file.columns, file.positions)
        for file in files
    ]
    return create_local_frame(spark, layouts, _LAYOUT_SCHEMA)
