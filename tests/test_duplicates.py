"""Links between ids against a comparison of all pairs. All patients and events are made up."""

import datetime as dt
import random
import re

import pytest

from builders import D
from dosewise.plans import duplicates
from dosewise.sources import schemas


def all_pairs(events, least):
    """Links, groups and best overlaps by comparing every id with every other."""
    best, group = {}, {p: p for p in events}
    for a in events:
        for b in events:
            shared = len(events[a] & events[b])
            if a < b and shared >= 2 and shared / len(events[a] | events[b]) >= least:
                for x in (a, b):
                    best[x] = max(best.get(x, 0), shared / len(events[a] | events[b]))
                old, new = sorted((group[a], group[b]))[::-1]
                group = {p: new if g == old else g for p, g in group.items()}
    return sorted((p, group[p], sum(group[q] == group[p] for q in best), o) for p, o in best.items())


@pytest.mark.parametrize("least,paired", [(0.3, 48), (0.3, 6), (0.6, 48), (0.05, 10)])
def test_links_are_those_of_all_pairs(spark, monkeypatch, least, paired):
    monkeypatch.setattr(duplicates, "MOST_PAIRED", paired)
    rng = random.Random(9)
    event = lambda: (f"C{min(rng.randrange(20), rng.randrange(20))}", D("2024-01-01") + dt.timedelta(days=rng.randrange(25)))
    events = {f"P{i:03}": {event() for _ in range(rng.choice([1, 2, 3, 5, 8, 12, 30]))} for i in range(140)}
    for i in range(0, 60, 2):  # second registrations with part of the history, some of them with all of it
        events[f"P{i:03}X"] = {e for e in sorted(events[f"P{i:03}"]) if i % 3 == 0 or rng.random() < 0.6}
    rows = [(n, p, *e, 0, None) for p, own in events.items() for n, e in enumerate(sorted(own))]
    rows += rows[:50] + [(1, "P001", "C1", None, 0, None), (1, "GONE", *event(), 0, None), (2, "P001", "C99", D("2024-01-01"), 1, None)]
    patients = spark.createDataFrame([(p, None, 0) for p in events] + [("P001", None, 1)], schemas.PATIENTS)
    got = duplicates.duplicate_patient_links(patients, spark.createDataFrame(rows, schemas.OBSERVATIONS), least)
    assert sorted(map(tuple, got.collect())) == all_pairs(events, least)


def test_no_links(spark):
    none = duplicates.duplicate_patient_links(spark.createDataFrame([], schemas.PATIENTS), spark.createDataFrame([], schemas.OBSERVATIONS))
    assert none.collect() == []


def test_events_are_shuffled_once(spark):
    empty = lambda schema: spark.createDataFrame([], schema)
    plan = duplicates.patient_events(empty(schemas.PATIENTS), empty(schemas.OBSERVATIONS))._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert all(k.startswith("LDSBusinessId") and "," not in k for k in keys)


def test_sketches_tell_strangers_apart(spark):
    """Made-up histories: 1 and 2 share two of ten events, 1 and 3 eight."""
    own = lambda n, shared: [f"e{i}" for i in range(shared)] + [f"{n}-{i}" for i in range(10 - shared)]
    rows = spark.createDataFrame([(1, own(0, 10)), (2, own(2, 2)), (3, own(3, 8))], "Number long, Events array<string>")
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "a long, b long")
    found = duplicates._can_be_linked(pairs, rows.withColumn("Sketch", duplicates._sketch("Events")), 0.3)
    assert [tuple(r) for r in found.collect()] == [(1, 3)]
