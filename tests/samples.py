"""Small synthetic inputs shared across test modules."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortline.catalog import COHORT_MODULES, MODULE_SCHEMAS, Features
from cohortline.operators.columns import cast_records
from cohortline.operators.frames import to_schema_string, create_local_frame

TOY_FEATURES = Features(
    ("signal", "ring", "noise", "group"), categorical=("group",), nominal=("group",)
)

_ELIGIBLE_ANSWERS = {
    "v003": 1,
    "qsnumero": 1,
    "v012": 30.0,
    "v201": 1.0,
    "v213": 0.0,
    "v228": 0.0,
    "midx": 1,
}


def make_df(spark: SparkSession, data: dict | pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(pa.table(data))


def make_toy_rows(n_rows: int, seed: int = 0) -> pd.DataFrame:
    """Generate rows whose minority class has high ``signal`` or high absolute ``ring``; other features are noise."""
    rng = np.random.default_rng(seed)
    signal, ring, noise = rng.normal(size=(3, n_rows))
    target = (signal + ring**2 + rng.normal(0, 0.3, n_rows) > 2).astype("int32")
    features = {
        "signal": signal,
        "ring": ring,
        "noise": noise,
        "group": rng.integers(0, 3, n_rows) * 1.0,
    }
    years = (2022 + np.arange(n_rows) % 2).astype("int32")
    return pd.DataFrame(
        {
            "row_id": np.arange(n_rows) + seed * 10**6,
            "anio": years,
            **features,
            "target": target,
        }
    )


def make_eligible_woman(woman_id: int, anio: int = 2024, **answers: object) -> dict:
    """Build a record, usable in every module, for an eligible woman with no loss; ``answers`` override the defaults."""
    keys = {
        "anio": anio,
        "id1": anio,
        "caseid": f" {woman_id} 1",
        "hhid": str(woman_id),
    }
    return {**keys, "received_at": datetime(anio, 6, 1), **_ELIGIBLE_ANSWERS, **answers}


def make_module_dfs(
    spark: SparkSession, records: list[dict], **extra_rows: list[dict]
) -> dict[str, DataFrame]:
    """Build a typed DataFrame per module with one row per record, plus ``extra_rows`` for the named modules."""
    modules = {}
    for name, module_schema in MODULE_SCHEMAS.items():
        types = {"anio": "int", **module_schema, "received_at": "timestamp_ntz"}
        rows = [
            [record.get(column) for column in types]
            for record in records + extra_rows.get(name, [])
        ]
        modules[name] = cast_records(
            create_local_frame(spark, rows, to_schema_string(types)), name
        )
    return modules


def write_delivery(
    delivery_dir: Path, records: list[dict], modules: tuple[str, ...] = COHORT_MODULES
) -> None:
    """Write one CSV file per module under the first record's year, with a BOM and CRLF line endings."""
    for module in modules:
        path = (
            delivery_dir
            / str(records[0]["anio"])
            / f"folder of {module}"
            / f"{module.upper()}_final.csv"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        lines = [[name.upper() for name in MODULE_SCHEMAS[module]]]
        lines += [
            [str(record.get(name, "")) for name in MODULE_SCHEMAS[module]]
            for record in records
        ]
        path.write_bytes(
            b"\xef\xbb\xbf"
            + "".join(";".join(line) + "\r\n" for line in lines).encode("latin-1")
        )


def pairwise_auc(predictions: pd.DataFrame) -> float:
    """Compute ROC AUC by comparing every positive with every negative."""
    positives, negatives = (
        predictions.proba[predictions.target == label].to_numpy() for label in (1, 0)
    )
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
