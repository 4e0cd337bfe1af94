"""Overwrite protection: a job may only overwrite previous job output, and never its own input."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cohortline.errors import OutputConflictError
from cohortline.runtime import get_input_paths
from cohortline.sources import filesystem

OWNER_MARKER = "_cohortline_output"
WITHDRAWN_MARKER = "_withdrawn.json"

# Name prefixes expected in an output directory: part files, year partitions, markers, reports and checksums.
_OUTPUT_PREFIXES = ("part-", "anio=", "_", ".part-", "._", ".spark-staging-")
# Staging directories left behind if the application is killed mid-write.
_UNFINISHED_PREFIXES = ("_temporary", ".spark-staging-")


def require_replaceable(
    spark: SparkSession, path: str, *inputs: DataFrame | str
) -> None:
    """Raise ``OutputConflictError`` if ``path`` overlaps an input or contains anything but previous job output."""
    for source in inputs:
        for input_path in (
            [source] if isinstance(source, str) else get_input_paths(source)
        ):
            if filesystem.paths_overlap(spark, path, input_path):
                raise OutputConflictError(
                    f"the output {path} overlaps the input {input_path}; choose another place"
                )
    names = filesystem.list_dir(spark, path)
    allowed_prefixes = (
        _OUTPUT_PREFIXES if OWNER_MARKER in names else _UNFINISHED_PREFIXES
    )
    if unexpected := [name for name in names if not name.startswith(allowed_prefixes)]:
        raise OutputConflictError(
            f"{path} holds {max(unexpected)}, which is not earlier output; choose another place"
        )


def claim_output_dir(spark: SparkSession, path: str, *inputs: DataFrame | str) -> None:
    """Check that a directory is safe to overwrite and mark it as job output. Call this before writing to it."""
    require_replaceable(spark, path, *inputs)
    _write_owner_marker(spark, path)


def _write_owner_marker(spark: SparkSession, path: str) -> None:
    if not filesystem.exists(spark, f"{path}/{OWNER_MARKER}"):
        filesystem.write_bytes(spark, f"{path}/{OWNER_MARKER}", b"")


@contextmanager
def replacing(
    frame: DataFrame, path: str, only_its_years: bool = False
) -> Iterator[DataFrameWriter]:
    """Yield a writer that overwrites all previous output at ``path``, or only the year partitions in ``frame``."""
    require_replaceable(frame.sparkSession, path, frame)
    writer = frame.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if only_its_years else "static"
    )
    try:
        yield writer.partitionBy("anio") if only_its_years else writer
    finally:
        _write_owner_marker(frame.sparkSession, path)


def mark_withdrawn(spark: SparkSession, path: str, reason: str) -> None:
    """Mark a stale CSV directory so that dataset readers skip it until it is rewritten. No files are deleted."""
    if filesystem.exists(spark, path):
        filesystem.write_json(spark, f"{path}/{WITHDRAWN_MARKER}", {"reason": reason})
