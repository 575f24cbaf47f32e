"""Planning of waves and follow-up on deliveries, with literal rows and against whole runs."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from migrawave import jobs
from migrawave.plans import followup


def rows(df):
    return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


def test_related_subscribers_share_a_wave(spark):
    names = [f"S{i:03}" for i in range(100)]
    subscribers = spark.createDataFrame([(x,) for x in names], "subscriber_id string")
    # S000 and S001 share a party, S001 and S002 have parties of one group; the row without a party links nothing.
    base = spark.createDataFrame(
        [("S000", "A"), ("S001", "A"), ("S001", "B"), ("S001", "B"), ("S002", "C"), ("S003", None), ("S004", None)],
        "subscriber_id string, ref_party_ident string",
    )
    parties = spark.createDataFrame([("A", "A"), ("B", "B"), ("C", "B")], "party_id string, group_id string")
    found = {r["subscriber_id"]: r for r in followup.plan_waves(subscribers, base, parties).collect()}
    assert sorted(found) == names
    assert {(found[x]["unit_id"], found[x]["unit_size"]) for x in names[:3]} == {("S000", 3)}
    assert all((found[x]["unit_id"], found[x]["unit_size"]) == (x, 1) for x in names[3:])
    assert len({found[x]["planned_wave"] for x in names[:3]}) == 1
    sizes = Counter(r["planned_wave"] for r in found.values())
    assert set(sizes) == {1, 2, 3, 4, 5} and max(sizes.values()) <= 100 / 5 + 3
    again = followup.plan_waves(subscribers.orderBy(F.desc("subscriber_id")), base.repartition(3), parties)
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in found.values()}


def test_no_subscribers_give_no_plan(spark):
    none = spark.createDataFrame([], "subscriber_id string, ref_party_ident string")
    parties = spark.createDataFrame([], "party_id string, group_id string")
    assert followup.plan_waves(none.select("subscriber_id"), none, parties).count() == 0


def test_customer_audit_lists_differing_fields(spark):
    schema = "customer_id string, customer_code string, account_type string"
    staged = [("C1", "B1", "Business"), ("C1", "B1", "Business"), ("C2", None, "Business"), ("C3", "B3", "Residential"), ("C4", "B4", None), (None, "B5", "Business")]
    target = [("C1", "B1", "Business"), ("C2", "B2", "business"), ("C3", "B0", "Residential"), ("C3", "B3", "Residential"), ("C9", "B9", "Business")]
    found = followup.customer_master_audit(spark.createDataFrame(staged, schema), spark.createDataFrame(target, schema))
    assert rows(found) == Counter(
        [
            ("C2", "customer_code", (), ("B2",)),
            ("C2", "account_type", ("Business",), ("business",)),
            ("C3", "customer_code", ("B3",), ("B0", "B3")),
            ("C4", "missing", (), ()),
        ]
    )


def test_missing_parts_of_partly_accepted_subscribers(spark):
    status = spark.createDataFrame(
        [("S1", "Y", "N", "Y", "N", "C1"), ("S2", "Y", "Y", "Y", "Y", "C2"), ("S3", "N", "N", "N", "N", "C3"), ("S4", "Y", "Y", "Y", "N", None)],
        "subscriber_id string, service_flg string, service_attr_flg string, service_point_flg string, customer_flg string, customer_id string",
    )
    missing = followup.missing_parts(status)
    assert rows(missing) == Counter([("S1", "C1", "service_attr"), ("S1", "C1", "customer"), ("S4", None, "customer")])
    staged = {
        "service_attr": spark.createDataFrame([("S1",), ("S1",), ("S4",)], "service_instance_id string"),
        "customer": spark.createDataFrame([("C1",), ("C2",)], "customer_id string"),
    }
    kept = followup.rows_of_missing_parts(staged, missing)
    assert rows(followup.repaired_parts(kept, missing)) == Counter([("S1", "service_attr", 2), ("S1", "customer", 1), ("S4", "customer", 0)])


def test_retried_wave_stages_only_untouched_subscribers_again(spark, small_dir):
    once = rows(jobs.stage_service(spark, small_dir))
    flags = ("service_flg", "service_attr_flg", "service_point_flg", "customer_flg")
    accepted = {r["subscriber_id"] for r in jobs.run_wave(spark, small_dir).collect() if "Y" in [r[f] for f in flags]}
    expected = Counter({row: n * (1 if row[1] in accepted else 2) for row, n in once.items()})
    assert expected != once
    assert rows(jobs.retry_wave(spark, small_dir)) == expected


def test_late_acceptances_complete_the_ledger(spark, small_dir):
    found = jobs.apply_late_acceptances(spark, small_dir).collect()
    first, begins = {}, defaultdict(list)
    for a in jobs.sources(spark, small_dir).table("target_ack").collect():
        begins[a["mig_load_num"]].append(a["received"])
        if a["mig_status_flg"] == "S":
            key = (a["entity"], a["instance_id"])
            first[key] = min(first.get(key, a["received"]), a["received"])
    assert found and len({(r["subscriber_id"], r["entity"]) for r in found}) == len(found)
    for r in found:
        if r["entity"] != "customer":
            assert r["first_received"] == first[r["entity"], r["subscriber_id"]]
            assert r["first_received"] > min(begins[2])


def test_repair_stages_the_missing_parts(spark, small_dir):
    status = jobs.subscriber_migration_status(spark, small_dir, waves=1)
    found = jobs.repair_partial_subscribers(spark, small_dir, waves=1)
    expected = rows(followup.missing_parts(status).select("subscriber_id", "entity"))
    assert expected and rows(found.select("subscriber_id", "entity")) == expected
    assert found.where("staged_rows > 0").count() > 0
