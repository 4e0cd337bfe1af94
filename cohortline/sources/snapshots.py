"""A Parquet table updated through versioned snapshots, so that readers never see a partial write."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortline.operators.frames import create_local_frame
from cohortline.sources import filesystem

MAX_RETAINED_SNAPSHOTS = 10


@dataclass(frozen=True)
class SnapshotTable:
    """A table stored as ``snapshot=<n>`` directories, each visible only once its commit marker is written.

    With ``by_year``, a snapshot contains only the year partitions that changed, and each year is read from
    the latest snapshot that contains it. The last ``keep`` table versions are retained for active
    readers. Beyond that, a writer deletes only the superseded snapshots that it published itself;
    snapshots from earlier runs are never deleted.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    by_year: bool = False
    keep: int = MAX_RETAINED_SNAPSHOTS
    _published: dict[str, set[str]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def publish(self, df: DataFrame) -> None:
        """Commit ``df`` as a snapshot that replaces the table or, with ``by_year``, only the years it contains."""
        snapshot_paths = filesystem.glob(self.spark, f"{self.folder}/snapshot=*")
        version = (
            int(snapshot_paths[-1].rpartition("=")[2]) + 1 if snapshot_paths else 1
        )
        path = f"{self.folder}/snapshot={version:09d}"
        filesystem.create_dir(self.spark, path)
        writer = df.select(self.schema.names).write.mode("append")
        (writer.partitionBy("anio") if self.by_year else writer).parquet(path)
        filesystem.write_json(
            self.spark, f"{path}/_finished.json", {"snapshot": version}
        )
        self._published[path] = {
            name
            for name in filesystem.list_dir(self.spark, path)
            if name.startswith("anio=")
        }
        self._remove_superseded()

    def _remove_superseded(self) -> None:
        """Delete snapshots older than the oldest retained version, unless it still reads a partition from them."""
        covered_years: set[str] = set()
        for age, (path, years) in enumerate(
            list(reversed(self._published.items()))[max(self.keep, 1) - 1 :]
        ):
            if age and years <= covered_years:
                filesystem.remove_created_dir(self.spark, path)
                del self._published[path]
            covered_years |= years

    def read(self) -> DataFrame:
        """Read the latest committed version of the table, or return an empty DataFrame if there is none."""
        markers = filesystem.glob(
            self.spark, f"{self.folder}/snapshot=*/_finished.json"
        )
        committed_paths = [posixpath.dirname(marker) for marker in markers]
        current_paths = committed_paths[-1:]
        if self.by_year:
            partitions = [
                posixpath.split(path)
                for path in filesystem.glob(
                    self.spark, f"{self.folder}/snapshot=*/anio=*"
                )
            ]
            latest_by_year = {
                year: snapshot
                for snapshot, year in partitions
                if snapshot in committed_paths
            }
            current_paths = [
                f"{snapshot}/{year}" for year, snapshot in latest_by_year.items()
            ]
        if not current_paths:
            return create_local_frame(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder)
        return reader.parquet(*current_paths).select(self.schema.names)
