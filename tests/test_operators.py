"""Reusable operators against brute-force expectations."""

from collections import Counter

from pyspark.sql import functions as F

from dosewise.operators.broadcast import bounded_broadcast
from dosewise.operators.chains import chain_starts
from dosewise.operators.expand import expand_counts
from dosewise.operators.sampling import stratified_sample


def test_expand_counts_exact_with_hot_rows(spark):
    counts = [("a", 1), ("b", 3), ("hot", 2503), ("zero", 0), ("none", None)]
    df = spark.createDataFrame(counts, "k string, n long")
    out = expand_counts(df, "n", copy_col="i", chunk_rows=100)
    got = Counter(r["k"] for r in out.collect())
    assert got == Counter({"a": 1, "b": 3, "hot": 2503})
    hot = sorted(r["i"] for r in out.where("k = 'hot'").collect())
    assert hot == list(range(2503))


def test_bounded_broadcast_respects_limit(spark):
    small = spark.range(10)
    big = spark.range(1000)
    assert bounded_broadcast(small, 100) is not small  # wrapped in a broadcast hint
    assert bounded_broadcast(big, 100) is big


def test_chain_starts_handles_forks_cycles_and_unknown_links(spark):
    # 1->2->3, 4->5, 6->5 (5 has two parents), 7->8->7 (cycle), 9->99 (unknown), 10 alone
    links = [(1, 2), (2, 3), (3, None), (4, 5), (6, 5), (5, None), (7, 8), (8, 7), (9, 99), (10, None)]
    df = spark.createDataFrame(links, "VaccineID int, NextDoseVaccineID int")
    got = {r["VaccineID"]: (r["ChainStart"], r["Position"]) for r in
           chain_starts(df, "VaccineID", "NextDoseVaccineID").collect()}
    assert got[1] == (1, 1) and got[2] == (1, 2) and got[3] == (1, 3)
    assert got[4] == (4, 1) and got[6] == (6, 1) and got[5] == (None, None)
    assert got[7] == (None, None) and got[8] == (None, None)
    assert got[9] == (9, 1) and got[10] == (10, 1)


def test_stratified_sample_exact_sizes_subset_and_repeatable(spark):
    rows = [("big", i) for i in range(5000)] + [("small", i) for i in range(7)]
    df = spark.createDataFrame(rows, "s string, i int")
    a = stratified_sample(df, "s", 50, 11, ["s", "i"])
    b = stratified_sample(df, "s", 50, 11, ["s", "i"])
    ca = Counter(r["s"] for r in a.collect())
    assert ca == Counter({"big": 50, "small": 7})
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.join(df, ["s", "i"], "left_anti").count() == 0
    c = stratified_sample(df, "s", 50, 12, ["s", "i"])
    assert sorted(a.collect()) != sorted(c.collect())


def test_stratified_sample_is_roughly_uniform(spark):
    df = spark.range(200).select(F.lit("x").alias("s"), F.col("id").alias("i"))
    hits = Counter()
    for seed in range(40):
        hits.update(r["i"] for r in stratified_sample(df, "s", 20, seed, ["s", "i"]).collect())
    # Each row is expected 4 times in 40 draws of 20 out of 200.
    assert max(hits.values()) <= 14 and len(hits) > 150


def test_ordered_report_keeps_a_hot_patient_whole_and_sorted(spark):
    from dosewise.plans.status import REPORT_COLUMNS, ordered_report

    # One made-up patient with far more repeats than a chunk, between two others.
    counted = spark.createDataFrame(
        [("A", "Flu", "Completed", None, "No", None, None, "X", 1, 2),
         ("HOT", "Flu", "Completed", None, "No", None, None, "X", 1, 5000),
         ("HOT", "Alpha", "Missed", None, "Yes", None, None, "Y", 2, 700),
         ("Z", "Flu", "Eligible and Due", None, "No", None, None, None, 1, 1)],
        "LDSBusinessId string, VaccineName string, VaccinationStatus string, DateVaccinated date, "
        "OutOfSchedule string, NextEligibleDate date, IncompleteReason string, CodeUsed string, "
        "VaccineID int, Rows long",
    )
    out = ordered_report(counted, ["VaccineID", "OutOfSchedule"], chunk_rows=64)
    got = out.collect()
    assert out.columns == REPORT_COLUMNS
    assert Counter((r["LDSBusinessId"], r["VaccineName"]) for r in got) == Counter(
        {("A", "Flu"): 2, ("HOT", "Flu"): 5000, ("HOT", "Alpha"): 700, ("Z", "Flu"): 1})
    keys = [(r["LDSBusinessId"], r["VaccineName"]) for r in got]
    assert keys == sorted(keys)
