"""Deliveries of CSV files, stored either in a directory or as a file table and a line table.

In a directory, a module's file is ``<year>/<prefix>*.csv`` or ``<year>/<any directory>/<prefix>*.csv``,
where the prefix defaults to the module name. A large file may be a directory of part files
that each start with the header.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.errors import MissingInputError
from cohortline.operators.frames import create_local_frame
from cohortline.sources import filesystem
from cohortline.sources.layouts import DeliveredFile, collect_delivered_files
from cohortline.sources.tables import read_table

ENCODING = "ISO-8859-1"

# This character cannot occur in Latin-1 text, so using it as the delimiter reads each line as a single field.
_UNUSED_DELIMITER = "\N{SYMBOL FOR RECORD SEPARATOR}"
_UNSAFE_CHARS_PATTERN = re.compile("[^0-9A-Za-z]+")


def read_delivery_tables(
    spark: SparkSession, data_dir: str
) -> tuple[list[DeliveredFile], DataFrame]:
    """Return the files listed in ``survey_files`` and their lines from ``survey_lines``."""
    return collect_delivered_files(
        read_table(spark, data_dir, "survey_files")
    ), read_table(spark, data_dir, "survey_lines")


def list_delivery_years(spark: SparkSession, delivery_dir: str) -> list[int]:
    """List the years that have a subdirectory in a delivery."""
    if not filesystem.exists(spark, delivery_dir):
        raise MissingInputError(f"no delivery at {delivery_dir}")
    return [
        int(posixpath.basename(path))
        for path in filesystem.glob(spark, f"{delivery_dir}/[0-9][0-9][0-9][0-9]")
    ]


def find_files(
    spark: SparkSession,
    delivery_dir: str,
    years: Iterable[int],
    modules: Iterable[str],
    prefix_overrides: Mapping[str, str] | None = None,
    others: bool = False,
) -> list[DeliveredFile]:
    """Locate the files of the given modules and years, and read their headers.

    ``prefix_overrides`` maps a module to its file name prefix, which defaults to the module name.
    With ``others``, unmatched CSV files are also included, using the file stem as the module name.
    """
    prefixes = {
        module: (prefix_overrides or {}).get(module, module).lower()
        for module in modules
    }
    files = []
    for year in years:
        for path in filesystem.glob(
            spark, f"{delivery_dir}/{year}/{{*,*/*}}.[cC][sS][vV]"
        ):
            name = posixpath.basename(path).lower()
            module = next(
                (
                    module
                    for module, prefix in prefixes.items()
                    if name.startswith(prefix)
                ),
                None,
            )
            if (module or others) and (
                first_part := filesystem.find_first_data_file(spark, path)
            ):
                header = filesystem.read_first_line(spark, first_part, ENCODING)
                files.append(
                    DeliveredFile(
                        len(files) + 1,
                        year,
                        module or name.removesuffix(".csv"),
                        path,
                        header,
                    )
                )
    return files


def read_lines(spark: SparkSession, files: Sequence[DeliveredFile]) -> DataFrame:
    """Read the non-header lines of every file as ``file_id`` and ``line_text`` in one splittable scan."""
    if not files:
        return create_local_frame(spark, [], "file_id bigint, line_text string")
    source_path = F.col("_metadata.file_path")
    file_id_exprs = []
    for file in files:
        uri = filesystem.get_qualified_uri(spark, file.path)
        file_id_exprs.append(
            F.when(
                (source_path == uri) | source_path.startswith(f"{uri}/"), file.file_id
            )
        )
    unknown_file_error = F.raise_error(
        F.concat(F.lit("read a file outside the delivery: "), source_path)
    )
    reader = spark.read.options(
        header=True,
        encoding=ENCODING,
        sep=_UNUSED_DELIMITER,
        quote="",
        recursiveFileLookup=True,
    )
    lines_df = reader.csv([file.path for file in files], "line_text string")
    return lines_df.select(
        F.coalesce(*file_id_exprs, unknown_file_error).cast("bigint").alias("file_id"),
        "line_text",
    )


def prepend_split_headers(
    files: Sequence[DeliveredFile], lines_df: DataFrame
) -> DataFrame:
    """Prepend each file's header to its lines within every input split, and encode the lines as Latin-1."""
    headers = {file.file_id: file.header for file in files}

    def prepend_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_ids = set()
        for batch in batches:
            new_ids = set(batch["file_id"].unique().to_pylist()) - seen_ids
            seen_ids |= new_ids
            yield pa.RecordBatch.from_pylist(
                [
                    {"file_id": file_id, "line_text": headers[file_id]}
                    for file_id in new_ids
                ],
                batch.schema,
            )
            yield batch

    # Add a placeholder row with null text per file so that empty files still get a header.
    placeholders_df = create_local_frame(
        lines_df.sparkSession, zip(headers), "file_id bigint"
    ).coalesce(1)
    content_df = lines_df.filter(F.col("file_id").isin(list(headers))).select(
        "file_id", "line_id", "line_text"
    )
    content_df = content_df.unionByName(placeholders_df, allowMissingColumns=True)
    content_df = content_df.mapInArrow(prepend_headers, content_df.schema).dropna(
        subset="line_text"
    )
    encoded_line = F.encode("line_text", ENCODING).cast("string").alias("value")
    return content_df.sortWithinPartitions("file_id", "line_id").select(
        "file_id", encoded_line
    )


def write_delivery_files(
    files: Sequence[DeliveredFile], lines_df: DataFrame, delivery_dir: str
) -> list[DeliveredFile]:
    """Write the files to a new delivery directory as Latin-1 CSV, and return them with their new paths.

    Each file is written as one part file per input split containing its lines, which avoids a shuffle.
    """
    staging_dir = f"{delivery_dir}/_staging-{uuid.uuid4().hex}"
    prepend_split_headers(files, lines_df).write.partitionBy("file_id").text(
        staging_dir
    )
    output_files = [
        replace(
            f,
            path=f"{delivery_dir}/{f.year:04d}/{_UNSAFE_CHARS_PATTERN.sub('-', f.module)}_{f.file_id}.csv",
        )
        for f in files
    ]
    for file in output_files:
        filesystem.move(
            lines_df.sparkSession, f"{staging_dir}/file_id={file.file_id}", file.path
        )
    return output_files
