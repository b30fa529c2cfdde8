"""Expose the three published results as named temporary views."""

from __future__ import annotations

from dosewise.plans.eligibility import eligible_vaccinations
from dosewise.plans.events import vaccine_events
from dosewise.plans.status import vaccination_status_report
from dosewise.sources.tables import Sources

VIEW_NAMES = {
    "events": "VaccineEvents",
    "eligibility": "EligibleVaccinations",
    "report": "VaccinationStatusReport",
}


def register_views(sources: Sources, as_of, names: dict | None = None) -> dict:
    """Registers the event log, eligibility grid and status report for one
    evaluation date, so later SQL can query them by name. Returns the names."""
    names = {**VIEW_NAMES, **(names or {})}
    vaccine_events(sources, as_of).createOrReplaceTempView(names["events"])
    eligible_vaccinations(sources, as_of).createOrReplaceTempView(names["eligibility"])
    vaccination_status_report(sources, as_of).createOrReplaceTempView(names["report"])
    return names
