"""Build the wide research file by enriching eligible women with columns from other modules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.catalog import WOMAN_KEY
from cohortline.functions.cells import quoted
from cohortline.operators.attrition import left_join_fanout
from cohortline.operators.cohort import Modules
from cohortline.operators.columns import conform_schema, require_columns
from cohortline.operators.eligibility import HISTORY_ANSWERS, eligible_rows
from cohortline.operators.linkage import join_tables, require_unique
from cohortline.report import Report, add_class_percentages, class_count_array
from cohortline.runtime import materialize, materialize_result, observe_metrics
from cohortline.sources.datasets import write_csv
from cohortline.sources.outputs import require_replaceable
from cohortline.sources.spreadsheets import write_spreadsheet

ENRICHMENT_MODULES = ("pregnancies", "marital", "siblings")

# Identifiers and eligibility columns come first in the output.
_LEADING_COLUMNS = ("caseid", "anio", "id1", "hhid", "v003", "v012", *HISTORY_ANSWERS)


def _report_join_fanout(
    report: Report, eligible_df: DataFrame, attached_modules: Modules
) -> None:
    by_module = left_join_fanout(eligible_df, attached_modules).groupBy("module_name")
    row_counts = {
        name: counts
        for name, *counts in by_module.sum(
            "found_rows", "rows_before", "rows_after"
        ).collect()
    }
    seen_columns = set(eligible_df.columns)
    join_stats = []
    for name, module_df in attached_modules.items():
        matched_rows, rows_before, rows_after = row_counts.get(name, (0, 0, 0))
        dropped = sorted(
            seen_columns.intersection(module_df.columns).difference(WOMAN_KEY)
        )
        seen_columns.update(module_df.columns)
        shape = {"n_rows": rows_after, "n_columns": len(seen_columns)}
        join_stats.append(
            {
                "module_name": name,
                "found_rows": matched_rows,
                "dropped_columns": dropped,
                **shape,
            }
        )
        if rows_after > rows_before:
            report.warn(f"{name} multiplies rows: {rows_before} become {rows_after}")
    report.add("modules", join_stats)


def build_wide_file(
    modules: Modules,
    output: str,
    attach: Sequence[str] = ENRICHMENT_MODULES,
    strict: bool = False,
    spreadsheet: bool = False,
) -> tuple[DataFrame, Report]:
    """Left-join the tables named in ``attach`` to the eligible rows, write the result as CSV, and return it.

    Any table with ``anio`` and ``caseid`` can be joined. All columns are included; on a name collision, the
    earlier table takes precedence. Every eligible row is preserved, and duplicate join keys in an attached
    table cause fan-out. With ``strict``, duplicate keys raise an error instead.
    """
    report = Report("enrichment")
    spark = modules["women"].sparkSession
    require_replaceable(spark, output, *modules.values())
    for name in attach:
        require_columns(modules[name], WOMAN_KEY, f"the module {name}")
    attached_modules = {
        name: conform_schema(modules[name], {"anio": "int", "caseid": "string"})
        for name in attach
    }
    for name in attach if strict else ():
        require_unique(
            attached_modules[name].dropna(subset="caseid"),
            WOMAN_KEY,
            f"the module {name}",
        )

    def join_modules() -> DataFrame:
        eligible_df = materialize(
            eligible_rows(modules["histories"], modules["women"]).drop("household")
        )
        _report_join_fanout(report, eligible_df, attached_modules)
        df = join_tables(
            eligible_df, list(attached_modules.values()), WOMAN_KEY, "left"
        )
        return df.select(
            *_LEADING_COLUMNS,
            *map(quoted, df.drop(*_LEADING_COLUMNS, "target").columns),
            "target",
        )

    wide_df = materialize_result(spark, join_modules)
    observed_df, observation = observe_metrics(
        wide_df, {"classes": class_count_array(F.col("target"))}
    )
    (write_spreadsheet if spreadsheet else write_csv)(observed_df, output)
    report.add("classes", add_class_percentages(observation.get["classes"]))
    return wide_df, report.save(spark, output)
