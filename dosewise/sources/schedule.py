"""Loading and checking the schedule rule table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dosewise.plans.codes import incompatible_tokens
from dosewise.sources.schemas import SCHEDULE
from dosewise.sources.tables import check_schedule

def load_schedule(schedule: DataFrame) -> DataFrame:
    """All 21 schedule columns plus ``IncompatibleCodes``, the wrong-product list as an
    array of untrimmed tokens (empty for a null or empty list).

    The rows are checked before anything is returned, so a schedule with a null or
    repeated ``VaccineID`` or a missing age limit fails whatever is read from it.
    """
    check_schedule(schedule)
    return schedule.select(*SCHEDULE.fieldNames(), incompatible_tokens().alias("IncompatibleCodes"))
