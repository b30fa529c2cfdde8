"""Physical plan checks: built-in operators only, filters at the scan, no pairings."""

import pytest

from builders import AS_OF, D, sources
from compare import data_dir
from dosewise import jobs
from dosewise.plans import timing

HEADLINE = ["vaccine_events", "eligible_vaccinations", "vaccination_status_report", "course_events",
            "course_status_report", "due_now_list", "coverage_by_course"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HEADLINE)
def test_no_python_and_no_cartesian(spark, name):
    p = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p
    assert "CartesianProduct" not in p


def test_event_log_pushes_filters_and_prunes_columns(spark):
    df = jobs.vaccine_events(spark, data_dir("sf0.001"))
    p = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")
    assert "PushedFilters: [IsNotNull(IsDeleted), EqualTo(IsDeleted,0)" in p
    schemas = [line for line in p.splitlines() if line.startswith("ReadSchema:")]
    obs_schemas = [line for line in schemas if "CoreConceptId" in line]
    assert obs_schemas and all("RecordedAt" not in line and "ObservationId" not in line for line in obs_schemas)
    # Role codes are matched by an equi-join, never by a nested loop over observations.
    assert "BroadcastNestedLoopJoin" not in p


def test_short_intervals_sort_slim_rows_once(spark):
    doses = sources(spark, [("A", D("2023-11-01"), 0)], [("A", "IC_ADM", D("2024-01-15"), 0)], codes=["IC_ADM"])
    p = plan(timing.short_interval_doses(doses, AS_OF))
    sorts = [line for line in p.splitlines() if "Window [" in line]
    assert len(sorts) == 1
    rows = next(line for line in p[p.index(sorts[0]):].splitlines() if "Project [" in line)
    assert "Doses#" not in rows.replace("CourseDoses#", "")
