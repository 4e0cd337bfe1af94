"""Small versions of all input tables, dense with nulls, duplicates, malformed data and boundary values.

All respondents, answers and corrupted lines are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortline.catalog import (
    ANSWER_SCHEMA,
    COHORT_MODULES,
    MODULE_SCHEMAS,
    PROGRAMMES,
    RECORD_SCHEMAS,
    get_header_mapping,
)

YEARS = (2022, 2024, 2025)
TEXT_ANSWERS = ("v012", "v201", "v213", "v228", "v233", "qs900", "qs901")
INVALID_NUMBERS = (
    None,
    "",
    " ",
    "x",
    "nan",
    "-inf",
    "Infinity",
    "3d",
    "1f",
    "0x1p3",
    "1,0",
    "1e999",
    ".",
    "1 1",
    "\xa01",
    "1_0",
)
EDGE_CASE_IDS = ("", None, 'é,"q"', "two\nlines", "a\rb", "\\", "#1")
TIMESTAMPS = (
    datetime(2024, 3, 31, 23, 59, 59),
    datetime(2024, 4, 1),
    datetime(2022, 1, 1),
)
ANSWERS = {
    "v012": ("15", "49", " 23 ", "3.1e1", "+40.", "027\t", "33.5", "28", "14", "50"),
    "v201": ("1", "2", ".5", "3", "0"),
    "v213": ("0", "0", "0", "2", "0", "1.0"),
    "v228": ("0", "00", "1", "\v1\f", "-0", "1", "2"),
    "v233": ("1", "5", "3.0", "2", "4", "0", "6", "2.5", "97", "98"),
    "qs900": ("61,5", " 61.5 ", "40", "72", "280", "0", "999.9", "1.2,5"),
    "qs901": ("155", "160,25", "200", "200", "0", "999.9"),
    "midx": (1, 1, 1, 1, 2, 3, None),
    "m14": (0, 4, 9, 98, None),
    "v040": (3, 150, 2800, 4100),
    "qs110u": (None,),
    "n_years": (0, 1, 6, 98, None),
    "n_months": (0, 5, 11, 98),
    "remark": (
        None,
        None,
        "",
        " ",
        'dijo "sí"; ñandú, etc.',
        "ends in a backslash \\",
        "# note",
        "a" * 9000 + '"',
    ),
}
ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
}
ARROW_TYPES["timestamp"] = pa.timestamp("us")


def _generate_answer(rng: random.Random, name: str):
    if name in TEXT_ANSWERS and rng.random() < 0.12:
        return rng.choice(INVALID_NUMBERS)
    return rng.choice(ANSWERS.get(name, (1, 1, 2, 2, 3, 8, None)))


def _generate_record(rng: random.Random, module: str, year: int, woman_id: int) -> dict:
    household = 199901 if woman_id < 8 else 700 + woman_id // 2
    hhid_variants = [f"  {household:013d}"] * 12 + [str(household), f"{household}\t"]
    hhid_variants += [f"+{household}", "s/n", "9" * 20, None]
    member_number = rng.choice([1 + woman_id % 2] * 15 + [None])
    keys = {
        "id1": rng.choice([year] * 12 + [year - 1, None]),
        "caseid": rng.choice(
            [f"  a{woman_id:05d}  2"] * 20
            + [f"a{woman_id:05d}  2", f"  A{woman_id:05d}  2", None]
        ),
        "hhid": rng.choice(hhid_variants),
        **dict.fromkeys(("v003", "qsnumero", "hvidx"), member_number),
    }
    answers = {
        name: keys[name] if name in keys else _generate_answer(rng, name)
        for name in RECORD_SCHEMAS[module]
    }
    received_at = rng.choice(
        [
            datetime(year, 1, 1),
            datetime(year, 12, 31, 23, 59, 59),
            datetime(year + 1, 3, 1),
        ]
    )
    return {"anio": year, **answers, "received_at": received_at}


def _generate_records(rng: random.Random, module: str, year: int) -> list[dict]:
    record_counts = [0, *[1] * 8, 2]
    records = [
        _generate_record(rng, module, year, woman_id)
        for woman_id in range(60)
        for _ in range(rng.choice(record_counts))
    ]
    return records + rng.sample(records, 5)


def _format_csv_field(value: object, separator: str) -> str:
    text = "" if value is None else str(value)
    return (
        '"' + text.replace('"', '""') + '"'
        if separator in text or '"' in text or value == ""
        else text
    )


def _generate_delivery(rng: random.Random) -> tuple[list[dict], list[dict]]:
    manifest = [
        (year, module) for year in YEARS for module in (*COHORT_MODULES, *PROGRAMMES)
    ]
    manifest = [*manifest[:-1], (2024, "marital"), (2026, "women"), (2026, "marital")]
    files, lines = [], [(999, "2022,from no listed file"), (999, " ")]
    for file_id, (year, module) in enumerate(manifest, start=1):
        separator, header = rng.choice(",;"), get_header_mapping(module)
        columns = [
            name
            for name in list(header)[1:]
            if (year, name) not in ((2022, "qs205c"), (2024, "status_code"))
        ]
        rng.shuffle(columns)
        first_column = rng.choice(["ï»¿ID1", "ID1", "año"])
        header_line = separator.join(
            [
                first_column,
                *[header[name] for name in columns],
                *["extra "] * (year == 2025),
            ]
        )
        path = f"{year}/{file_id}.csv"
        files.append(
            dict(
                file_id=file_id,
                anio=year,
                module_name=module,
                file_path=path,
                header_line=header_line,
            )
        )
        if file_id == len(manifest):
            continue
        records = _generate_records(rng, module, year)
        csv_lines = [
            separator.join(
                _format_csv_field(record[name], separator) for name in ["id1", *columns]
            )
            for record in records
        ]
        csv_lines += ["", " \t", separator, header_line, f"#{csv_lines[0]}"]
        csv_lines += [
            csv_lines[1] + separator * 2,
            csv_lines[2].rsplit(separator, 1)[0],
        ]
        csv_lines += [
            f'{year}{separator}"never{separator}closed',
            f'"{year}"{separator}a"b{separator}"c"d',
            f"{year}.5",
        ]
        lines += [(file_id, text) for text in csv_lines]
    return files, [
        dict(line_id=3 * i, file_id=file_id, line_text=text)
        for i, (file_id, text) in enumerate(lines)
    ]


def _generate_cohort_rows(rng: random.Random) -> list[dict]:
    rows = []
    measure_columns = ("qs900", "qs901", "m14", "v040")
    for row_id in range(-20, 180):
        row = {
            name: _generate_answer(rng, name if name in measure_columns else "")
            for name in ANSWER_SCHEMA
        }
        row |= {
            "anio": rng.choice((2021, 2022, 2023, 2025)),
            "target": rng.choice((0, 0, 0, 1, None)),
        }
        row["caseid"] = rng.choice([*[f"  {row_id}  2 "] * 9, *EDGE_CASE_IDS])
        row |= {"qs205c": None, "v234": 1 if row["target"] == 1 else None}
        rows.append(
            {
                "row_id": row_id * 7,
                **row,
                **({"qs209": None} if row["anio"] < 2025 else {}),
            }
        )
    return rows


def _generate_feature_rows(rng: random.Random) -> list[dict]:
    rows = []
    scales = dict(v040=30, v222=9, imc=4, v012=7, m14=2)
    for row_id in rng.sample(range(-500, 500), 400):
        year = rng.choice((2022, 2023, 2025, 2026))
        features = {name: rng.gauss(0, scale) for name, scale in scales.items()}
        features |= {
            name: float(rng.randint(1, 3)) for name in ("v190", "v025", "v106")
        }
        features |= {
            "v201": 0.1,
            "v501": float(rng.randint(0, 3 if year < 2025 else 4)),
        }
        base_row = rows[0] if rows and rng.random() < 0.33 else features
        rows.append(
            {
                **base_row,
                "row_id": row_id,
                "anio": year,
                "target": int(rng.random() < 0.7),
            }
        )
    return rows


def _generate_predictions(rng: random.Random) -> list[dict]:
    score_fns = {
        "fine": rng.random,
        "Fine": lambda: rng.choice((-0.0, 0.0, 0.5, 1.0)),
        "constant": lambda: 0.09,
        "margins": lambda: rng.gauss(1e6, 1e3),
        "one class": rng.random,
        "unscored": lambda: rng.choice(
            (None, float("nan"), float("inf"), float("-inf"))
        ),
        "undecided": rng.random,
    }
    return [
        {
            "case_id": case_id // 2,
            "model_name": name,
            "anio": rng.choice(YEARS),
            "target": (
                0 if name == "one class" else rng.choice((0, 0, 0, 1, 1, 2, None))
            ),
            "pred": (
                None
                if name == "undecided"
                else rng.choice((0, 0, int(name != "constant"), -1, None))
            ),
            "proba": score_fn() if rng.random() < 0.95 else float("nan"),
            "scored_at": rng.choice(TIMESTAMPS),
        }
        for name, score_fn in score_fns.items()
        for case_id in range(120)
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)

    def write_table(name: str, rows: list[dict], **types: str) -> None:
        rng.shuffle(rows)
        schema = pa.schema(
            [(column, ARROW_TYPES[dtype]) for column, dtype in types.items()]
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )

    for module, types in MODULE_SCHEMAS.items():
        raw_types = {
            name: "string" if name in TEXT_ANSWERS else dtype
            for name, dtype in types.items()
        }
        rows = [
            record for year in YEARS for record in _generate_records(rng, module, year)
        ]
        rows += (
            [_generate_record(rng, module, 2019, 0) | {"caseid": None}]
            if module in ("histories", "health")
            else []
        )
        write_table(module, rows, anio="int", **raw_types, received_at="timestamp")

    files, lines = _generate_delivery(rng)
    metadata_types = dict.fromkeys(
        ("module_name", "file_path", "header_line"), "string"
    )
    write_table("survey_files", files, file_id="bigint", anio="int", **metadata_types)
    write_table(
        "survey_lines", lines, line_id="bigint", file_id="bigint", line_text="string"
    )

    answer_types = dict.fromkeys(ANSWER_SCHEMA, "int") | {
        "qs900": "string",
        "qs901": "string",
    }
    write_table(
        "cohort_rows",
        _generate_cohort_rows(rng),
        row_id="bigint",
        caseid="string",
        anio="int",
        **answer_types,
        target="int",
    )
    feature_types = dict.fromkeys(
        ("v040", "v222", "imc", "v012", "v190", "m14", "v025", "v106", "v501", "v201"),
        "double",
    )
    write_table(
        "feature_rows",
        _generate_feature_rows(rng),
        row_id="bigint",
        anio="int",
        **feature_types,
        target="int",
    )
    prediction_types = {
        "target": "int",
        "pred": "int",
        "proba": "double",
        "scored_at": "timestamp",
    }
    write_table(
        "holdout_scores",
        _generate_predictions(rng),
        case_id="bigint",
        model_name="string",
        anio="int",
        **prediction_types,
    )
