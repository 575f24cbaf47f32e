"""Reports across waves and the risk drivers, checked against brute-force Python on rows built here.

The rows include NULL subscribers, repeated rows, a wave validated twice and a
wave whose error report is empty.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from migrawave.plans import risk
from migrawave.plans.reports import customer_wave_split, wave_error_trend
from migrawave.sources.store import StateStore, checkpoint_root

ERRORS = "subscriber_id string, table_name string, failed_columns string, mig_wave int"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def brute_trend(history, publications):
    latest = {}
    for wave, seq in publications:
        latest[wave] = max(seq, latest.get(wave, seq))
    per = defaultdict(lambda: [set(), 0])
    for sub, table, cols, _, wave, seq in history:
        if latest.get(wave) == seq:
            entry = per[(wave, table, cols)]
            if sub is not None:
                entry[0].add(sub)
            entry[1] += 1
    waves = sorted(latest)
    following = dict(zip(waves, waves[1:]))
    previous = {}
    for (wave, table, cols), (subs, _) in per.items():
        if wave in following:
            previous[(following[wave], table, cols)] = len(subs)
    out = Counter()
    for key in set(per) | set(previous):
        subs, n = per.get(key, (set(), 0))
        prev = previous.get(key, 0)
        out[(key[0], key[1], key[2], len(subs), n, prev, len(subs) - prev)] += 1
    return out


def test_wave_error_trend_matches_brute_force(spark):
    history = [
        # wave 1, validated twice: only the second report (seq 6) counts
        ("s1", "service", "status, ", 1, 1, 3),
        ("s9", "service", "status, ", 1, 1, 3),
        ("s1", "service", "status, ", 1, 1, 6),
        ("s1", "service", "status, ", 1, 1, 6),
        ("s2", "service", "status, ", 1, 1, 6),
        (None, "service", "customer_id, ", 1, 1, 6),
        ("s3", "customer_names", None, 1, 1, 6),
        # wave 2: the status rule drops to one subscriber, the NULL-column rule is fixed
        ("s2", "service", "status, ", 2, 2, 10),
        (None, "service", "customer_id, ", 2, 2, 10),
        (None, "service", "customer_id, ", 2, 2, 10),
        # wave 3 reported nothing (publication 14 has no rows); wave 4 a new rule
        ("s7", "service_point", "service_point_id, ", 4, 4, 18),
    ]
    publications = [(1, 3), (1, 6), (2, 10), (3, 14), (4, 18)]
    hist_df = spark.createDataFrame(history, ERRORS + ", published_wave int, published_seq int")
    pubs_df = spark.createDataFrame(publications, "published_wave int, published_seq int")
    got = rows(wave_error_trend(hist_df, pubs_df))
    assert got == brute_trend(history, publications)
    # the fixed rule shows up as a drop to zero in wave 3
    assert (3, "service", "status, ", 0, 0, 1, -1) in got


def brute_split(surrogate, whitelist):
    waves = defaultdict(set)
    listed = set()
    for sub, _, flag, wave in whitelist:
        if sub is None:
            continue
        listed.add(sub)
        if flag == "Y":
            waves[sub].add(wave)
    customers = defaultdict(set)
    for sub, cust in surrogate:
        if sub is not None and cust is not None and sub in listed:
            customers[cust].add(sub)
    out = Counter()
    for cust, subs in customers.items():
        sets = {tuple(sorted(waves[s])) for s in subs}
        if len(sets) > 1:
            union = tuple(sorted({w for s in sets for w in s}))
            out[(cust, len(subs), len(sets), union)] += 1
    return out


def test_customer_wave_split_matches_brute_force(spark):
    whitelist = [
        ("a1", "SUBI000", "Y", 1),
        ("a1", "SUBI000", "Y", 2),
        ("a2", "SUBI000", "Y", 1),
        ("a2", "SUBI000", "N", 2),
        ("a2", "SUBI000", "N", 2),
        ("b1", "SUBI000", "Y", 1),
        ("b2", "SUBI000", "Y", 1),
        ("b2", "SUBI000", "Y", 1),
        ("c1", "SUBI000", "N", 1),
        ("c2", "SUBI000", "Y", 3),
        (None, "SUBI000", "Y", 1),
        ("d1", "SUBI000", "Y", 1),
    ]
    surrogate = [
        ("a1", "A"),
        ("a2", "A"),
        ("a2", "A"),
        ("b1", "B"),
        ("b2", "B"),
        ("c1", "C"),
        ("c2", "C"),
        (None, "C"),
        ("d1", None),
        ("d1", "D"),
        ("x9", "D"),
    ]
    wl = spark.createDataFrame(whitelist, "subscriber_id string, sub_type string, mig_status_flg string, mig_load_num int")
    sg = spark.createDataFrame(surrogate, "subscriber_id string, customer_id string")
    got = Counter((r[0], r[1], r[2], tuple(r[3])) for r in customer_wave_split(sg, wl).collect())
    assert got == brute_split(surrogate, whitelist)
    assert {k[0] for k in got} == {"A", "C"}


def test_read_versions_keeps_every_publication(spark):
    store = StateStore(spark, f"{checkpoint_root(spark)}/versions-{uuid.uuid4().hex[:8]}")
    first = spark.createDataFrame([("s1", "service", "status, ", 1)], ERRORS)
    second = spark.createDataFrame([("s2", "service", "status, ", 2), ("s3", "service", "status, ", 2)], ERRORS)
    for wave, df in ((1, first), (2, second)):
        w = store.begin(wave, "validate")
        w.replace("errors", df)
        w.commit()
    assert rows(store.read("errors")) == rows(second)
    got = rows(store.read_versions("errors").select("subscriber_id", "published_wave"))
    assert got == Counter({("s1", 1): 1, ("s2", 2): 1, ("s3", 2): 1})


def test_risk_drivers_match_numpy(spark):
    rng = np.random.default_rng(3)
    n = 400
    values = rng.integers(0, 2, size=(n, len(risk.FEATURES))).astype(float)
    values[:, 0] = rng.integers(1, 4, size=n)
    # labels follow two features so the model has real coefficients to rank
    logit = 2.0 * values[:, 1] - 1.5 * values[:, 2] + 0.8 * values[:, 5] - 1.0
    labels = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(float)
    data = [(f"s{i}", *map(float, values[i]), float(labels[i])) for i in range(n)]
    schema = "subscriber_id string, " + ", ".join(f"{c} double" for c in risk.FEATURES) + ", label double"
    df = spark.createDataFrame(data, schema)
    model = risk.train_rejection_model(df)
    means = {c: float(values[:, i].mean()) for i, c in enumerate(risk.FEATURES)}
    got = {r[0]: list(r[1]) for r in df.select("subscriber_id", risk.risk_drivers(model, means, 3)).collect()}
    coef = model.stages[-1].coefficients.toArray()
    mean_vec = np.array([means[c] for c in risk.FEATURES])
    for i in range(n):
        shares = (values[i] - mean_vec) * coef
        order = sorted(((s, c) for s, c in zip(shares, risk.FEATURES) if s > 0), reverse=True)
        assert got[f"s{i}"] == [c for _, c in order[:3]]


def test_held_back_subscribers_are_the_model_hold_backs(spark, small_dir):
    from migrawave.sources.tables import Sources

    src = Sources(spark, small_dir)
    held = risk.held_back_subscribers(src)
    scored = risk.score_rejection_risk(src).where(F.col("hold_back"))
    assert rows(held.select("subscriber_id")) == rows(scored.select("subscriber_id"))
    for r in held.select("risk_drivers").collect():
        assert len(r[0]) <= 3
        assert set(r[0]) <= set(risk.FEATURES)
