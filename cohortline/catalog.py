"""What the questionnaire holds and how the study uses it: columns, keys, features and defaults."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

SEED = 2023
STUDY_YEARS = (2022, 2023, 2024, 2025)
HOLDOUT_YEAR = 2025

WOMAN_KEY = ("anio", "caseid")
HOUSEHOLD_KEY = ("anio", "household")
PERSON_KEY = ("anio", "household", "line_no")

# The columns of each questionnaire module and the types that they are loaded as.
MODULE_SCHEMAS = {
    "women": {
        "id1": "int",  # the year that the row itself states
        "caseid": "string",  # household and line number, compared exactly
        "hhid": "string",  # household, padded differently from year to year
        "v003": "bigint",  # her line in the household
        "v012": "double",  # age
        "v106": "int",  # education
        "v025": "int",  # 1 urban, 2 rural
        "v190": "int",  # wealth quintile
        "v040": "int",  # altitude in metres
    },
    "histories": {
        "id1": "int",
        "caseid": "string",
        "v201": "double",  # children born
        "v213": "double",  # pregnant now
        "v222": "int",  # months since the last birth
        "v228": "double",  # ever lost a pregnancy
        "v233": "double",  # months pregnant at the loss
        "v234": "int",  # other losses
        "v302": "int",  # contraception, ever
        "v313": "int",  # contraception, now
    },
    "marital": {
        "id1": "int",
        "caseid": "string",
        "v501": "int",  # marital status
    },
    "pregnancies": {
        "id1": "int",
        "caseid": "string",
        "midx": "int",  # 1 is the latest pregnancy
        "m14": "int",  # antenatal visits
    },
    "health": {
        "id1": "int",
        "hhid": "string",
        "qsnumero": "bigint",  # the person's line in the household
        "qs26": "int",  # insured
        "qs102": "int",  # hypertension
        "qs109": "int",  # diabetes
        "qs110u": "int",  # time since that diagnosis: unit
        "qs110c": "int",  # time since that diagnosis: amount
        "qs200": "int",  # smoked last year
        "qs202": "int",  # smokes daily
        "qs205c": "int",  # cigarettes a day
        "qs206": "int",  # ever drank
        "qs208": "int",  # drank last year
        "qs209": "int",  # drank on twelve days or more
        "qs210": "int",  # drank in the last thirty days
        "qs900": "double",  # weight in kg
        "qs901": "double",  # height in cm
        "remark": "string",
    },
    "siblings": {
        "id1": "int",
        "caseid": "string",
        "mmidx": "int",  # running number
        "mm1": "int",  # sex
        "mm2": "int",  # alive
    },
}
COHORT_MODULES = ("women", "histories", "marital", "pregnancies", "health")

# What should identify a row of each module within one year.
MODULE_KEYS = {
    "women": ("caseid",),
    "histories": ("caseid",),
    "marital": ("caseid",),
    "pregnancies": ("caseid", "midx"),
    "health": ("household", "qsnumero"),
    "siblings": ("caseid", "mmidx"),
}

# Weight and height: the only answers that may be written with a decimal comma.
BODY_MEASURES = ("qs900", "qs901")

# Each follow-up question of the health module and the question whose "yes" makes it due.
FOLLOW_UP_DEPENDENCIES = {
    "qs202": "qs200",
    "qs205c": "qs202",
    "qs208": "qs206",
    "qs209": "qs208",
    "qs210": "qs208",
}

# Per social programme: the stem of its years, months and status columns, and its code column.
PROGRAMMES = {
    "scholarship": ("PS92_1", "PS1"),
    "work": ("PS94_1", "PS2"),
    "childcare": ("PS107_1", "PS6"),
}
MEMBER_SCHEMA = {
    "id1": "int",
    "hhid": "string",
    "hvidx": "int",
    "cluster_no": "bigint",
    "dwelling_no": "int",
    "home_no": "int",
    "n_years": "int",
    "n_months": "int",
    "status_code": "int",
    "member_code": "int",
}
RECORD_SCHEMAS = MODULE_SCHEMAS | dict.fromkeys(PROGRAMMES, MEMBER_SCHEMA)

# The answers that each module contributes to the cohort, in the cohort's column order.
COHORT_ANSWER_COLUMNS = {
    "women": ("v012", "v106", "v025", "v190", "v040"),
    "marital": ("v501",),
    "histories": ("v302", "v313", "v234", "v222", "v201"),
    "health": (
        "qs200",
        "qs202",
        "qs205c",
        "qs206",
        "qs208",
        "qs209",
        "qs210",
        "qs900",
        "qs901",
        "qs109",
    ),
    "pregnancies": ("m14",),
}
ANSWER_SCHEMA = {
    name: MODULE_SCHEMAS[module][name]
    for module, names in COHORT_ANSWER_COLUMNS.items()
    for name in names
}
COHORT_SCHEMA = {"caseid": "string", "anio": "int", **ANSWER_SCHEMA, "target": "int"}

# Asked only after a loss, so being answered gives the label away: kept in the cohort, never a feature.
LEAKAGE_COLUMNS = ("v234",)

RAW_CANDIDATE_FEATURES = tuple(
    name for name in ANSWER_SCHEMA if name not in LEAKAGE_COLUMNS + BODY_MEASURES
)
CANDIDATE_FEATURES = (*RAW_CANDIDATE_FEATURES, "imc")

# Candidates that are amounts; all the others are codes.
NUMERIC_FEATURES = ("v012", "v040", "v222", "v201", "qs205c", "m14", "imc")
CODED_FEATURES = tuple(
    name for name in CANDIDATE_FEATURES if name not in NUMERIC_FEATURES
)

# Codes that oversampling must not interpolate, and the one among them that has no order.
CATEGORICAL_FEATURES = ("v190", "v025", "v106", "v501")
NOMINAL_FEATURES = ("v501",)


def get_header_mapping(module: str) -> dict[str, str]:
    """Map each column of a module or programme to its name in the header of a delivered file."""
    if module not in PROGRAMMES:
        return {name: name.upper() for name in MODULE_SCHEMAS[module]}
    stem, code = PROGRAMMES[module]
    names = (
        "ID1",
        "HHID",
        "HVIDX",
        "QHCLUSTER",
        "QHNUMBER",
        "QHHOME",
        f"{stem}A",
        f"{stem}M",
        f"{stem}S",
        code,
    )
    return dict(zip(MEMBER_SCHEMA, names, strict=True))


@dataclass(frozen=True)
class Features:
    """The input columns of a model.

    ``categorical`` ones are voted on rather than interpolated when oversampling; ``nominal`` ones
    are one-hot encoded rather than standardised for models that work on distances.
    """

    names: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    nominal: tuple[str, ...] = ()

    @classmethod
    def of(cls, names: Iterable[str]) -> Features:
        """Give questionnaire columns the roles that they have in the study."""
        names = tuple(names)
        return cls(
            names,
            categorical=tuple(name for name in CATEGORICAL_FEATURES if name in names),
            nominal=tuple(name for name in NOMINAL_FEATURES if name in names),
        )

    @property
    def continuous(self) -> tuple[str, ...]:
        return tuple(name for name in self.names if name not in self.categorical)

    @property
    def ordered(self) -> tuple[str, ...]:
        return tuple(name for name in self.names if name not in self.nominal)


MODEL_FEATURES = Features.of(
    ("v040", "v222", "imc", "v012", "v190", "m14", "v025", "v106", "v501", "v201")
)
