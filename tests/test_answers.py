"""What the target's answers tell, against plain versions on rows made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from migrawave import jobs
from migrawave.plans import arrivals, customers, patterns, staging
from migrawave.sources.schemas import SOURCE_SCHEMAS

START = datetime(2025, 3, 30, 0, 0, 0)


def rows(df):
    return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def acks(spark):
    rng = random.Random(4)
    made = []
    for entity in ("service", "customer"):
        at = START
        for _ in range(300):
            at += timedelta(seconds=rng.choice([0, 1, 299.5, 599, 600, 600.000001, 601, 5_000]))
            made += [(entity, f"S{rng.randint(1, 40)}", rng.randint(1, 2), rng.choice(["S", "E", "e", None]), at)] * rng.choice([1, 1, 2])
    rng.shuffle(made)
    return made, spark.createDataFrame(made, SOURCE_SCHEMAS["target_ack"])


def test_bursts_equal_a_plain_walk(acks):
    made, df = acks
    want = Counter()
    for entity in ("service", "customer"):
        last, bursts = None, []
        for row in sorted((r for r in made if r[0] == entity), key=lambda r: r[4]):
            if last is None or row[4] - last > timedelta(minutes=10):
                bursts.append([])
            bursts[-1].append(row)
            last = row[4]
        for before, burst in zip([None, *bursts], bursts):
            quiet = (burst[0][4] - before[-1][4]).total_seconds() if before else None
            want[entity, burst[0][4], burst[-1][4], len(burst), sum(r[3] == "E" for r in burst), quiet] += 1
    assert rows(arrivals.delivery_bursts(df)) == want and len(want) > 20


def test_curve_of_a_worked_example(spark):
    at = lambda hours: START + timedelta(hours=hours)
    answers = [("service", "A", 1, "S", at(0)), ("service", "B", 1, "E", at(2.9)), ("service", "B", 1, "S", at(9)), ("service", "C", 2, "S", at(100)), ("service", "D", 2, None, at(105))]
    staged = [("service", x, 1) for x in "ABXA"] + [("service", x, 2) for x in "CDY"] + [("service", "Z", 3)]
    times = arrivals.answer_times(
        spark.createDataFrame(staged, "entity string, instance_id string, mig_load_num int"), spark.createDataFrame(answers, SOURCE_SCHEMAS["target_ack"])
    )
    # Wave 1 begins at hour 0, wave 2 at hour 100, and watching ends at hour 105; wave 3 was never answered.
    assert rows(times) == Counter([("service", h, a) for h, a in ((0, True), (2, True), (105, False), (0, True), (5, True), (5, False))])
    found = {r["hour"]: tuple(r)[2:] for r in arrivals.answer_time_curve(times).collect()}
    assert found == {0: (6, 2, pytest.approx(4 / 6)), 2: (4, 1, pytest.approx(4 / 6 * 3 / 4)), 5: (3, 1, pytest.approx(4 / 6 * 3 / 4 * 2 / 3))}


def test_cuts_are_the_cheapest_of_all():
    rng = np.random.default_rng(2)
    cost = lambda x: -2 * x.sum() * math.log(x.sum() / len(x)) if x.sum() else 0
    for _ in range(30):
        counts = rng.poisson(rng.choice([0.2, 3, 20], 9))
        penalty = 3 * math.log(9)
        every = [c for n in range(9) for c in combinations(range(1, 9), n)]
        total = lambda cuts: sum(cost(counts[a:b]) for a, b in zip([0, *cuts], [*cuts, 9])) + penalty * len(cuts)
        best = min(every, key=lambda c: (round(total(c), 7), len(c), c))
        assert arrivals.best_cuts(counts, penalty) == list(best)


def test_planted_shifts_are_found(spark):
    made = [("service", "S", 1, "E" if 30 <= h < 40 and i % 2 else "S", START + timedelta(hours=h, minutes=i)) for h in range(80) for i in range(40 if h < 60 else 5)]
    found = arrivals.arrival_change_points(spark.createDataFrame(made, SOURCE_SCHEMAS["target_ack"]))
    hours = lambda h: START + timedelta(hours=h)
    assert rows(found) == Counter(
        [("service", "arrived", hours(60), 40.0, 5.0), ("service", "rejected", hours(30), 0.0, 20.0), ("service", "rejected", hours(40), 20.0, 0.0)]
    )
    assert arrivals.arrival_change_points(spark.createDataFrame([], SOURCE_SCHEMAS["target_ack"])).count() == 0


def edits(a, b):
    if a == b:
        return 0
    swapped = any(a[:i] + a[i + 1] + a[i] + a[i + 2 :] == b for i in range(len(a) - 1))
    forms = lambda x: {x[:i] + x[i + 1 :] for i in range(len(x))}
    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return 1 if swapped or replaced or a in forms(b) or b in forms(a) else 2


def test_near_names_meet_once_without_another_shuffle(spark):
    names = spark.createDataFrame([("aab",), ("ab",), ("aba",), ("aaab",), ("xb",)], "name string")
    pairs = customers.one_edit_apart(names)
    near = {("aab", "ab"), ("aab", "aba"), ("aab", "aaab"), ("ab", "aba"), ("ab", "xb")}
    assert rows(pairs) == Counter([*near, *((b, a) for a, b in near)])
    assert "Aggregate" not in pairs._jdf.queryExecution().optimizedPlan().toString()


def test_similar_customers_equal_all_pairs(spark):
    rng = random.Random(5)
    names = [(f"C{rng.randint(1, 150)}", "".join(rng.choices("abÁ", k=rng.randint(1, 3))), "".join(rng.choices("abc", k=rng.randint(1, 4)))) for _ in range(170)]
    names += [(f"D{i:02}", "Eva", "Nováková") for i in range(30)] + [("D05", "Eva", "Novákova"), ("E1", " EVA ", "Nová  ková"), ("E2", "Eva", "Nováková "), ("E3", "Ev a", "Nováková")]
    names += [("F1", None, "Novák"), ("F2", "  ", "Novák"), (None, "Eva", "Nováková"), ("  ", "Eva", "Nováková"), ("E2", "Eva", "Nováková ")]
    df = spark.createDataFrame(names, "customer_id string, first_name string, family_name string")
    held = {}
    for customer, first, family in names:
        if all(x and x.strip(" ") for x in (customer, first, family)):
            held.setdefault(customer, set()).add(" ".join(x for x in f"{first} {family}".lower().split(" ") if x))
    want = Counter()
    for a, own in held.items():
        alike = [(min(edits(x, y) for x in own for y in other), b) for b, other in held.items() if b != a]
        alike = [x for x in alike if x[0] < 2]
        if alike:
            want[a, len(alike), min(alike)[1], min(alike)[0]] += 1
    assert rows(customers.similar_customers(df)) == want and len(want) > 100


def test_rejection_patterns_equal_counting_all_sets(spark):
    rng = random.Random(6)
    outcomes = [(f"S{i}", i % 10 == 0 or i % 20 == 3) for i in range(200)]
    values = [(s, f, v) for s, _ in outcomes for f in "xyz" for v in rng.sample(["1", "2", "3", None], rng.randint(0, 2))] * 2
    values += [(s, "x", "planted") for s, rejected in outcomes if rejected] + [("unknown", "x", "1")]
    found = patterns.rejection_patterns(
        spark.createDataFrame(outcomes, "subscriber_id string, rejected boolean"), spark.createDataFrame(values, "subscriber_id string, field string, value string"), ("x", "y", "z")
    )
    all_rejected, counts = sum(r for _, r in outcomes), {}
    for s, rejected in outcomes:
        have = {(f, v) for name, f, v in values if name == s and v is not None}
        items = sorted({f"{f}={v}" for f, v in have} | {f for f in "xyz" if f not in {x for x, _ in have}})
        for size in (1, 2, 3):
            for chosen in combinations(items, size):
                n = counts.setdefault(chosen, [0, 0])
                n[0] += 1
                n[1] += rejected
    want = {k: (n, r, pytest.approx(r / n / (all_rejected / 200))) for k, (n, r) in counts.items() if r * 100 >= 5 * all_rejected}
    got = {tuple(r["items"]): tuple(r)[1:] for r in found.collect()}
    assert got == want and got[("x=planted",)][:2] == (all_rejected, all_rejected)
    none = spark.createDataFrame([("S1", False)], "subscriber_id string, rejected boolean")
    assert patterns.rejection_patterns(none, spark.createDataFrame([], "subscriber_id string, field string, value string")).count() == 0


def test_attributes_are_written_in_order(spark):
    made = [(x, name, None, 1) for x in ("S2", None, "S1") for name in ("b", None, "a")]
    ordered = staging.sorted_attributes(spark.createDataFrame(made, "service_instance_id string, name string, value string, mig_load_num int"))
    assert [tuple(r)[:2] for r in ordered.collect()] == [(x, name) for x in ("S1", "S2", None) for name in ("a", "b", None)]


def test_jobs_run_on_the_extracts(spark, small_dir):
    bursts = jobs.ack_delivery_bursts(spark, small_dir).agg(F.sum("ack_rows")).first()[0]
    assert bursts == jobs.sources(spark, small_dir).table("target_ack").count()
    for job in (jobs.similar_customers, jobs.rejection_patterns):
        assert job(spark, small_dir).count() > 0
    assert set(jobs.arrival_change_points(spark, small_dir).columns) == {"entity", "series", "changed_at", "rate_before", "rate_after"}
    curve = jobs.answer_time_curve(spark, small_dir, waves=1).collect()
    assert {r["entity"] for r in curve} == {"service", "service_attr", "service_point", "customer"}
    assert all(0 <= r["unanswered_share"] <= 1 for r in curve)
