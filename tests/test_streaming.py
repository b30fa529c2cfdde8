"""Streams that stop and resume end with the results of one batch run. All rows are made up."""

import os
import uuid

import pytest

from builders import AS_OF, D, born_days_before, sources
from compare import bag
from dosewise.plans.course import course_status_report
from dosewise.plans.eligibility import lockout_history
from dosewise.plans.events import event_counts, vaccine_events
from dosewise.streaming import jobs as streaming


@pytest.fixture()
def arrivals(spark):
    """Sources whose observations arrive in three parts; one patient holds most of them."""
    patients = [("A", born_days_before(300), 0), ("B", born_days_before(400), 0), ("HOT", born_days_before(900), 0)]
    parts = [
        [("A", "IC_ADM", D("2024-06-01"), 0), ("B", "IC_DRUG", D("2024-02-01"), 0)],
        [("HOT", "FL_ADM", D("2024-10-01"), 0)] * 500 + [("B", "IC_DRUG", D("2024-05-01"), 0)],
        [("A", "IC_ADM", D("2024-07-01"), 0), ("HOT", "FL_ADM", D("2024-10-02"), 0), ("B", "IC_DRUG", D("2024-03-01"), 0)],
    ]
    root = os.path.join(spark.sparkContext.getCheckpointDir(), f"stream-{uuid.uuid4().hex}")

    def deliver(run):
        for part in parts:
            sources(spark, patients, part).observations.write.mode("append").parquet(f"{root}/arrivals")
            run(streaming.observation_stream(spark, f"{root}/arrivals"), whole, AS_OF, f"{root}/out", f"{root}/checkpoint")
        return f"{root}/out"

    whole = sources(spark, patients, [row for part in parts for row in part])
    return deliver, whole


def test_events(spark, arrivals):
    deliver, whole = arrivals
    out = deliver(streaming.run_vaccine_event_stream)
    assert bag(streaming.read_event_table(spark, out).collect()) == bag(vaccine_events(whole, AS_OF).collect())


def test_dose_counts(spark, arrivals):
    deliver, whole = arrivals
    out = deliver(streaming.run_dose_count_stream)
    got = {tuple(r) for r in streaming.read_dose_counts(spark, out).collect()}
    # The lookup lists FL_ADM twice, so each of the 501 flu records gives two events.
    # IC_DRUG is a wrong product for the first infant dose and a right one for the second.
    assert got == {(1, D("2024-06-01"), 1), (2, D("2024-06-01"), 1), (1, D("2024-07-01"), 1), (2, D("2024-07-01"), 1),
                   (2, D("2024-02-01"), 1), (2, D("2024-03-01"), 1), (2, D("2024-05-01"), 1),
                   (3, D("2024-10-01"), 1002)}


def test_lockout_alerts(spark, arrivals):
    deliver, whole = arrivals
    out = deliver(streaming.run_lockout_alert_stream)
    state = streaming.read_lockouts(spark, out)
    expected = lockout_history(event_counts(whole, AS_OF)).select(*streaming.LOCKOUT_KEYS, "EligibleAgainDate")
    assert bag(state.select(*expected.columns).collect()) == bag(expected.collect())
    # The third part brings an older wrong product, which extends no lockout.
    alerts = streaming.read_alerts(spark, out)
    assert {r["Batch"] for r in alerts.collect()} == {0, 1}


def test_status_refresh(spark, arrivals):
    deliver, whole = arrivals
    out = deliver(streaming.run_status_refresh_stream)
    got = streaming.read_status_report(spark, out)
    assert bag(got.collect()) == bag(course_status_report(whole, AS_OF).collect())
    first = spark.read.parquet(f"{out}/report").where("Batch = 0")
    assert {r[0] for r in first.select("LDSBusinessId").distinct().collect()} == {"A", "B"}  # only changed patients


def test_repeated_batch_replaces_itself(spark):
    path = os.path.join(spark.sparkContext.getCheckpointDir(), f"batches-{uuid.uuid4().hex}")
    counts = lambda n: spark.createDataFrame([(1, D("2024-01-01"), n)], "VaccineID int, EventMonth date, Doses long")
    assert streaming.read_dose_counts(spark, path).count() == 0
    for batch, n in ((0, 3), (1, 5), (1, 7)):
        streaming._write_batch(counts(n), path, batch)
    assert [r.Doses for r in streaming.read_dose_counts(spark, path).collect()] == [10]
