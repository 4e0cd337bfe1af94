"""Export results as spreadsheet-compatible CSV, with a byte order mark, a header row and decimal points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.catalog import BODY_MEASURES, MODULE_SCHEMAS
from cohortline.functions.cells import parse_double
from cohortline.runtime import materialize
from cohortline.sources.datasets import BYTE_ORDER_MARK, store, write_csv
from cohortline.sources.outputs import require_replaceable

_QUESTIONNAIRE_COLUMNS = {name for schema in MODULE_SCHEMAS.values() for name in schema}
_WHITE_SPACE = " \t\n\v\f\r"
_CSV_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'


def write_spreadsheet(
    frame: DataFrame, path: str, only_its_years: bool = False
) -> None:
    """Write CSV with the questionnaire column names uppercased to match the source files.

    String weight and height values are trimmed and normalized to decimal points, or set to null if
    they are not numeric. Array, map and struct columns are serialized as JSON.
    """
    for name, dtype in frame.dtypes:
        if name in BODY_MEASURES and dtype == "string":
            normalized = F.translate(F.btrim(name, F.lit(_WHITE_SPACE)), ",", ".")
            frame = frame.withColumn(
                name,
                F.when(parse_double(name, decimal_comma=True).isNotNull(), normalized),
            )
        elif dtype.startswith(("array", "map", "struct")):
            frame = frame.withColumn(name, F.to_json(name))
    output_columns = [
        name.upper() if name in _QUESTIONNAIRE_COLUMNS else name
        for name in frame.columns
    ]
    write_csv(
        frame.toDF(*output_columns),
        path,
        byte_order_mark=True,
        only_its_years=only_its_years,
    )


def write_result(frame: DataFrame, path: str, as_spreadsheet: bool) -> DataFrame:
    """Write a job's result as Parquet or spreadsheet CSV, and return it materialized with its types preserved."""
    if not as_spreadsheet:
        return store(frame, path)
    require_replaceable(frame.sparkSession, path, frame)
    frame = materialize(frame)
    write_spreadsheet(frame, path)
    return frame


def read_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's CSV records verbatim as ``record_text``, with each file's ``has_bom`` and ``header_line``."""
    text = F.col("content").cast("string")
    has_bom = text.startswith(BYTE_ORDER_MARK)
    lines = F.regexp_extract_all(
        F.when(has_bom, F.substr(text, F.lit(2))).otherwise(text),
        F.lit(_CSV_RECORD_PATTERN),
    )
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select(has_bom.alias("has_bom"), lines.alias("lines"))
    )
    records = F.slice("lines", 2, F.size("lines"))
    files_df = files_df.select(
        "has_bom", F.get("lines", 0).alias("header_line"), records.alias("records")
    )
    return files_df.select(
        "has_bom", "header_line", F.explode_outer("records").alias("record_text")
    ).dropna()
