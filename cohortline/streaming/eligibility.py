"""Stream-stream join that emits labelled eligible women once both their interview and history have arrived."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cohortline.catalog import WOMAN_KEY
from cohortline.operators.columns import cast_records
from cohortline.operators.eligibility import eligible_women, labelled_histories
from cohortline.operators.frames import to_schema_string
from cohortline.operators.linkage import HotKeys, find_hot_keys, salted_join
from cohortline.sources import filesystem

PAIR_TYPES = {
    "anio": "int",
    "caseid": "string",
    "hhid": "string",
    "v003": "bigint",
    "v012": "double",
    "v201": "double",
    "v025": "int",
    "v190": "int",
    "target": "int",
}


def _prepare_join_inputs(histories: DataFrame, women: DataFrame) -> list[DataFrame]:
    """Filter and project both inputs so that only candidates for an eligible pair enter the join state."""
    return [
        labelled_histories(cast_records(histories, "histories")).select(
            *WOMAN_KEY, "v201", "target"
        ),
        eligible_women(cast_records(women, "women")).select(
            *WOMAN_KEY, "hhid", "v003", "v012", "v025", "v190"
        ),
    ]


@dataclass(frozen=True)
class EligiblePairs:
    """Appends each eligible history-interview pair to ``<folder>/pairs`` exactly once.

    A matching record may arrive arbitrarily late, so there is no watermark and join state is never evicted.
    """

    spark: SparkSession
    folder: str

    def spread_hot_keys(self, histories: DataFrame, women: DataFrame) -> None:
        """Detect hot keys in historical data, to be salted across state partitions. Call before the first run.

        A key that becomes skewed later is still joined in full, but by a single task. To salt it too,
        restart the job from scratch in a new directory.
        """
        self._hot_keys(lambda: find_hot_keys([histories, women], WOMAN_KEY))

    def job(self, histories: DataFrame, women: DataFrame) -> DataStreamWriter:
        pairs_df = salted_join(
            *_prepare_join_inputs(histories, women),
            WOMAN_KEY,
            "inner",
            *self._hot_keys(lambda: [{}, {}]),
        )
        writer = pairs_df.select(*PAIR_TYPES).writeStream.format("parquet")
        return writer.options(
            path=f"{self.folder}/pairs", checkpointLocation=f"{self.folder}/_progress"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(to_schema_string(PAIR_TYPES)).parquet(
            f"{self.folder}/pairs"
        )

    def _hot_keys(self, compute_hot_keys: Callable[[], list[HotKeys]]) -> list[HotKeys]:
        """Load or initialize both sides' hot keys. Checkpointed state depends on them, so they are never updated."""
        path = f"{self.folder}/_hot_keys.json"
        if stored := filesystem.read_json(self.spark, path):
            return [dict(side) for side in stored["sides"]]
        hot_keys = compute_hot_keys()
        filesystem.write_json(
            self.spark, path, {"sides": [list(side.items()) for side in hot_keys]}
        )
        return hot_keys
