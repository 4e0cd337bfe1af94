"""Build each year's full research file: all eligible women with the columns of every joinable file.

No schema is declared up front. Each file's columns and join keys are inferred from its header, and its
fields are packed into a single string array. All years therefore share one query plan regardless of
schema differences, and the plan does not grow with the column count, which can reach a thousand.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.catalog import PERSON_KEY, WOMAN_KEY
from cohortline.functions.arithmetic import total
from cohortline.functions.cells import parse_household_id, parse_integer, parse_double
from cohortline.functions.fields import field_text
from cohortline.operators.eligibility import (
    HISTORY_ANSWERS,
    eligible_women,
    labelled_histories,
)
from cohortline.operators.frames import create_local_frame, sum_counters_by_key
from cohortline.operators.linkage import join_tables, look_up
from cohortline.report import Report, add_class_percentages, class_count_array
from cohortline.runtime import (
    map_concurrently,
    materialize,
    releases_intermediates,
    run_concurrently,
    create_scoped_temp_dir,
)
from cohortline.sources.datasets import store, write_csv
from cohortline.sources.deliveries import read_lines
from cohortline.sources.layouts import DeliveredFile, filter_files_by_module
from cohortline.sources.outputs import claim_output_dir, mark_withdrawn
from cohortline.sources.records import has_status, split_lines

BASE_MODULES = ("histories", "women")
# Header fields that can hold a person's household line number, in order of preference.
LINE_FIELDS = ("QSNUMERO", "HVIDX")

_ANSWER_COLUMNS = ("v012", *HISTORY_ANSWERS)
_ROW_SCHEMA = "anio int, caseid string, target int, column_names array<string>, cell_values array<string>"


@dataclass(frozen=True)
class _JoinStep:
    """One file in a year's join plan, with its join ``keys`` and the columns it contributes (``kept``).

    Files from different years that share a ``slot`` are processed in a single join.
    """

    file: DeliveredFile
    slot: str
    keys: tuple[str, ...]
    line_field: str | None
    kept: list[str]


def _plan_year_joins(
    year: int, files: Sequence[DeliveredFile], report: Report
) -> list[_JoinStep]:
    base_files = [
        matches[0]
        for module in BASE_MODULES
        if (matches := filter_files_by_module(files, module))
    ]
    if len(base_files) < len(BASE_MODULES):
        report.warn(
            f"{year} is skipped: it needs files of both {' and '.join(BASE_MODULES)}"
        )
        return []
    steps, seen_columns = [], set()
    for file in base_files + [file for file in files if file not in base_files]:
        columns = file.columns
        line_field = (
            "V003"
            if file in base_files
            else next((name for name in LINE_FIELDS if name in columns), None)
        )
        join_keys = (
            WOMAN_KEY if file in base_files or "CASEID" in columns else PERSON_KEY
        )
        if join_keys == PERSON_KEY and not (line_field and "HHID" in columns):
            report.warn(
                f"{file.path} is skipped: it names neither a woman nor a person"
            )
            continue
        slot = (
            file.module
            if file in base_files
            else f"by_{join_keys[-1]}_{sum(step.keys == join_keys for step in steps)}"
        )
        new_columns = [
            name for name in dict.fromkeys(columns) if name not in seen_columns
        ]
        steps.append(_JoinStep(file, slot, join_keys, line_field, new_columns))
        seen_columns.update(columns)
    return steps


def _read_slots(
    spark: SparkSession, steps: Sequence[_JoinStep]
) -> dict[str, DataFrame]:
    """Parse all files in one pass into a DataFrame per slot, with join keys and a field array named after the slot."""

    def get_indices(step: _JoinStep, names: Sequence[str | None]) -> list[int | None]:
        columns = step.file.columns
        return [columns.index(name) if name in columns else None for name in names]

    def extract_fields(indices_column: str) -> Column:
        return F.transform(
            indices_column, lambda index: field_text(F.get("fields", index))
        )

    files = [step.file for step in steps]
    key_fields = ["CASEID", "HHID", *map(str.upper, _ANSWER_COLUMNS)]
    layouts = [
        (
            s.file.file_id,
            s.slot,
            get_indices(s, [s.line_field, *key_fields]),
            get_indices(s, s.kept),
        )
        for s in steps
    ]
    layouts = create_local_frame(
        spark,
        layouts,
        "file_id bigint, slot string, keys_at array<int>, kept_at array<int>",
    )
    lines_df = split_lines(read_lines(spark, files), files).filter(has_status("loaded"))
    lines_df = lines_df.join(F.broadcast(layouts), "file_id").withColumn(
        "keys", extract_fields("keys_at")
    )
    lines_df = lines_df.withColumns(
        {
            name.lower(): F.col("keys")[i]
            for i, name in enumerate(["line_no", *key_fields])
        }
    )
    records_df = lines_df.select(
        *WOMAN_KEY,
        parse_household_id("hhid").alias("household"),
        parse_integer("line_no", "bigint").alias("line_no"),
        *[parse_double(name).alias(name) for name in _ANSWER_COLUMNS],
        extract_fields("kept_at").alias("cells"),
        "slot",
    )
    records_df.write.partitionBy("slot").parquet(
        staging_path := f"{create_scoped_temp_dir(spark)}/records"
    )
    records_df = spark.read.schema(records_df.schema).parquet(staging_path)
    return {
        s.slot: records_df.filter(F.col("slot") == s.slot).withColumnRenamed(
            "cells", s.slot
        )
        for s in steps
    }


def _group_slots_by_join_key(
    slots: dict[str, DataFrame], steps: Sequence[_JoinStep]
) -> dict[tuple[str, ...], dict[str, DataFrame]]:
    """Group non-base slots by join key to shuffle once per key. Left join order does not affect the result."""
    slots_by_key: dict[tuple[str, ...], dict[str, DataFrame]] = {}
    for step in steps:
        if step.slot not in BASE_MODULES:
            slots_by_key.setdefault(step.keys, {})[step.slot] = (
                slots[step.slot].select(*step.keys, step.slot).dropna()
            )
    return slots_by_key


def _join_slots(
    eligible_df: DataFrame,
    slots: dict[str, DataFrame],
    plans: dict[int, list[_JoinStep]],
) -> DataFrame:
    """Left-join the slots to the eligible rows, returning each year's column names and values as aligned arrays."""
    df = eligible_df
    for join_keys, tables in _group_slots_by_join_key(
        slots, [step for plan in plans.values() for step in plan]
    ).items():
        df = join_tables(
            df if df is eligible_df else materialize(df),
            list(tables.values()),
            join_keys,
            "left",
        )
    layouts = []
    for year, plan in plans.items():
        positions = {
            name: [list(slots).index(step.slot), i]
            for step in plan
            for i, name in enumerate(step.kept)
        }
        layouts.append(
            (year, sorted(positions), [positions[name] for name in sorted(positions)])
        )
    layouts = create_local_frame(
        df.sparkSession,
        layouts,
        "anio int, column_names array<string>, places array<array<int>>",
    )

    def get_cell_value(position: Column) -> Column:
        return F.coalesce(
            *[
                F.when(position[0] == i, F.get(slot, position[1]))
                for i, slot in enumerate(slots)
            ]
        )

    cell_values = F.transform("places", get_cell_value).alias("cell_values")
    return df.join(F.broadcast(layouts), "anio").select(
        *WOMAN_KEY, "target", "column_names", cell_values
    )


def _report_join_fanout(
    report: Report,
    eligible_df: DataFrame,
    slots: dict[str, DataFrame],
    steps: Sequence[_JoinStep],
) -> None:
    """Report each file's matched records and post-join shape, multiplying per-key counts instead of joining records."""
    fanout_df = eligible_df.select("caseid", *PERSON_KEY)
    matched_counts = {}
    for join_keys, tables in _group_slots_by_join_key(slots, steps).items():
        counts_df = sum_counters_by_key(
            join_keys,
            (eligible_df, {"wanted": 1}),
            *[(df, {slot: 1}) for slot, df in tables.items()],
        )
        counts_df = materialize(counts_df.filter(F.col("wanted") > 0).drop("wanted"))
        for year, *sums in counts_df.groupBy("anio").sum(*tables).collect():
            matched_counts |= {
                (year, slot): n_matched for slot, n_matched in zip(tables, sums)
            }
        fanout_df = look_up(fanout_df, counts_df, join_keys, "left")

    row_count_exprs, fanout_by_year = [], {}
    for step in steps:
        year, multiplier = step.file.year, (
            F.lit(1) if step.slot in BASE_MODULES else F.greatest(step.slot, F.lit(1))
        )
        fanout_by_year[year] = (
            fanout_by_year.get(year, (F.col("anio") == year).cast("bigint"))
            * multiplier
        )
        row_count_exprs.append(total(fanout_by_year[year]))
    file_stats, n_rows, n_columns = [], {}, Counter()
    for step, row_count in zip(
        steps, fanout_df.agg(F.array(*row_count_exprs)).first()[0], strict=True
    ):
        file, year = step.file, step.file.year
        if row_count > n_rows.get(year, row_count):
            report.warn(
                f"{file.path} multiplies rows: {n_rows[year]} become {row_count}"
            )
        n_rows[year], n_columns[year] = row_count, n_columns[year] + len(step.kept)
        entry = {
            "anio": year,
            "path": file.path,
            "dropped_columns": sorted(Counter(file.columns) - Counter(step.kept)),
        }
        n_matched = (
            None
            if step.slot in BASE_MODULES
            else matched_counts.get((year, step.slot), 0)
        )
        file_stats.append(
            entry
            | {
                "found_rows": n_matched,
                "n_rows": row_count,
                "n_columns": n_columns[year],
            }
        )
    report.add("files", file_stats)


def _disambiguate_column_names(names: Sequence[str]) -> list[str]:
    """Append underscores to later duplicates, since Spark cannot write column names that differ only in case."""
    header, seen_names = [], {"target"}
    for name in names:
        while name.lower() in seen_names:
            name += "_"
        header.append(name)
        seen_names.add(name.lower())
    return [*header, "target"]


@releases_intermediates
def build_full_files(
    spark: SparkSession, files: Sequence[DeliveredFile], output: str
) -> tuple[DataFrame, Report]:
    """Write each year's full file to ``<output>/anio=<year>`` as CSV with a byte order mark.

    Each year starts by joining the eligible rows of its first histories and women files. The remaining files
    are left-joined in file ID order: on ``CASEID`` if present, otherwise on ``HHID`` and the person's line number.
    For duplicate column names, the first occurrence is kept. All years are also stored and returned as one table,
    with each year's sorted ``column_names`` and the matching ``cell_values``.
    """
    report, files = Report("full_file"), sorted(files, key=lambda file: file.file_id)
    claim_output_dir(spark, output, *[file.path for file in files])
    years = sorted({file.year for file in files})
    plans = {
        year: _plan_year_joins(
            year, [file for file in files if file.year == year], report
        )
        for year in years
    }
    for year in [year for year in years if not plans[year]]:
        mark_withdrawn(spark, f"{output}/anio={year}", "a base module is missing")
        del plans[year]
    if not (steps := [step for plan in plans.values() for step in plan]):
        return create_local_frame(spark, [], _ROW_SCHEMA), report.save(spark, output)

    slots = _read_slots(spark, steps)
    histories_df = labelled_histories(slots["histories"]).select(
        *WOMAN_KEY, "target", "histories"
    )
    women_df = eligible_women(slots["women"]).select("caseid", *PERSON_KEY, "women")
    eligible_df = materialize(join_tables(histories_df, [women_df], WOMAN_KEY))
    joined_df, _ = run_concurrently(
        spark,
        lambda: store(
            _join_slots(eligible_df, slots, plans),
            f"{output}/_all_years/rows",
            by_year=True,
        ),
        lambda: _report_join_fanout(report, eligible_df, slots, steps),
    )

    def write_year(year: int) -> None:
        names = [name for step in plans[year] for name in step.kept]
        indices = {name: i for i, name in enumerate(sorted(names))}
        year_df = joined_df.filter(F.col("anio") == year).selectExpr(
            *[f"cell_values[{indices[n]}]" for n in names], "target"
        )
        write_csv(
            year_df.toDF(*_disambiguate_column_names(names)),
            f"{output}/anio={year}",
            byte_order_mark=True,
        )

    map_concurrently(spark, write_year, plans)
    class_counts = sorted(
        joined_df.groupBy("anio").agg(class_count_array(F.col("target"))).collect()
    )
    report.add(
        "classes",
        [
            {"anio": year, **add_class_percentages(counts)}
            for year, counts in class_counts
        ],
    )
    return joined_df, report.save(spark, output)
