"""Output labels and small value rules shared by the plans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YES, NO = "Yes", "No"

ADMINISTRATION = "Administration"
CONTRAINDICATED = "Contraindicated"
DECLINED = "Declined"

# Status labels of the report, in the order the ladder tests them.
STATUS_CONTRAINDICATED = "Contraindicated"
STATUS_DECLINED = "Declined"
STATUS_INCOMPLETE = "Incomplete Course"
STATUS_MISSED = "Missed"
STATUS_COMPLETED = "Completed"
STATUS_DUE = "Eligible and Due"


def yes_no(condition: Column) -> Column:
    """``Yes`` when the condition holds; ``No`` when it is false or null."""
    return F.when(condition, F.lit(YES)).otherwise(F.lit(NO))


def doses_required(dose_number: Column | str) -> Column:
    """Doses a label stands for: the label as an integer, else 1 (Booster, Annual)."""
    c = F.col(dose_number) if isinstance(dose_number, str) else dose_number
    return F.coalesce(c.try_cast("int"), F.lit(1))


def is_integer_label(dose_number: Column | str) -> Column:
    c = F.col(dose_number) if isinstance(dose_number, str) else dose_number
    return c.try_cast("int").isNotNull()
