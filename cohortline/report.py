"""Job reports: metrics and warnings, logged as they are recorded and saved with the output."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.runtime import collect_summary
from cohortline.sources import filesystem

log = logging.getLogger("cohortline")


@dataclass
class Report:
    """The metrics and warnings of one job run. ``report[name]`` returns a recorded metric."""

    job: str
    figures: dict[str, Any] = field(default_factory=dict)
    warnings: list[str] = field(default_factory=list)

    def __getitem__(self, name: str) -> Any:
        return self.figures[name]

    def add(self, name: str, value: Any) -> None:
        """Record and log a metric. A summary DataFrame is collected into a list of dictionaries."""
        if isinstance(value, DataFrame):
            value = [
                row.asDict(recursive=True)
                for row in collect_summary(value, f"rows of {name}")
            ]
        self.figures[name] = value
        is_table = isinstance(value, list) and value and isinstance(value[0], dict)
        for entry in value if is_table else [value]:
            log.info("%s: %s: %s", self.job, name, entry)

    def warn(self, message: str) -> None:
        """Record and log a warning without failing the job."""
        self.warnings.append(message)
        log.warning("%s: %s", self.job, message)

    def save(self, spark: SparkSession, output_dir: str) -> Report:
        """Write the report to ``output_dir`` as JSON. The leading underscore makes Spark's readers skip the file."""
        filesystem.write_json(
            spark, f"{output_dir}/_{self.job}_report.json", asdict(self)
        )
        return self


def class_count_array(target: Column, condition: Column | bool = True) -> Column:
    """Aggregate the rows matching ``condition`` into an array of total, no-loss and loss counts."""
    condition = F.lit(condition)
    return F.array(
        F.count_if(condition),
        F.count_if(condition & (target == 0)),
        F.count_if(condition & (target == 1)),
    )


def add_class_percentages(class_counts: list[int]) -> dict[str, int | float | None]:
    """Convert a :func:`class_count_array` result to a report entry with each class's count and percentage."""
    n_rows, n_no_loss, n_loss = class_counts
    distribution = {"n_rows": n_rows, "n_no_loss": n_no_loss, "n_loss": n_loss}
    for name, count in (("pct_no_loss", n_no_loss), ("pct_loss", n_loss)):
        distribution[name] = round(100 * count / n_rows, 2) if n_rows else None
    return distribution
