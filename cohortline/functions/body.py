"""Body mass index (BMI) expressions. The column is named ``imc`` in every table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values outside this inclusive range come from data entry errors or sentinel values such as 999.9.
PLAUSIBLE_BMI_RANGE = (10, 70)


def body_mass_index(weight_kg: Column, height_cm: Column) -> Column:
    """Return BMI in kg/m^2, or null if it is undefined or implausible."""
    height_m = height_cm / 100
    bmi = F.try_divide(weight_kg, height_m * height_m)
    return F.when(bmi.between(*PLAUSIBLE_BMI_RANGE), bmi)


def bmi_status(weight_kg: Column, height_cm: Column) -> Column:
    """Classify BMI as ``valid``, ``out_of_range`` or ``missing`` (either input is null or both are zero)."""
    is_missing = (
        weight_kg.isNull() | height_cm.isNull() | ((weight_kg == 0) & (height_cm == 0))
    )
    is_valid = body_mass_index(weight_kg, height_cm).isNotNull()
    return (
        F.when(is_missing, "missing").when(is_valid, "valid").otherwise("out_of_range")
    )
