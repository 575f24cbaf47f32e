"""One subscriber for each case that a wave treats differently, with the rows worked out by hand.

All customers, names and orders are made up for the test.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from migrawave.plans import validation as val
from migrawave.plans.pipeline import WavePipeline
from migrawave.sources.schemas import SOURCE_SCHEMAS
from migrawave.sources.store import StateStore
from migrawave.sources.tables import Sources

DAY = datetime(2025, 1, 1)
BOTH_POINTS = "service_point_id, access_number, "


def baseline(i: int) -> dict[str, list[tuple]]:
    """Source rows of subscriber S<i>, whom a wave moves without any complaint."""
    root, line, profile = 10 * i, 10 * i + 1, 10 * i + 2
    return {
        "product": [(root, None, "SUBI000", "active"), (line, root, "ACCL010", "active"), (profile, line, "MMOP020", "active")],
        "product_attr": [(root, "subscriber_id", f"S{i}"), (root, "installation_address", "100"), (profile, "mmo_profile", "DSLA20")],
        "party_role": [(root, "customer", f"C{i}", f"B{i}")],
        "account": [(f"C{i}", "B2C", None)],
        "order_header": [(i, DAY)],
        "order_item": [(i, i, root, "add")],
        "remote_names": [(f"C{i}", "Jan", "Novak", "Residential", f"B{i}", "Y", 1, DAY, None)],
    }


def changed(i: int, **tables) -> dict[str, list[tuple]]:
    """The baseline with some tables' rows replaced by those that a function makes of them."""
    found = baseline(i)
    return found | {name: change(found.get(name, [])) for name, change in tables.items()}


def named(i: int, **values):
    """Replace fields of the subscriber's names row."""
    fields = SOURCE_SCHEMAS["remote_names"].names
    return lambda rows: [tuple(values.get(f, x) for f, x in zip(fields, row)) for row in rows]


def ordered(i: int, header: str, item: str) -> dict:
    """An order in the order-capture system for the subscriber."""
    return {
        "open_order": lambda _: [(i, header)],
        "open_order_item": lambda _: [(i, 900 + i, item)],
        "open_product_attr": lambda _: [(900 + i, "subscriber_id", f"S{i}")],
    }


def status(value: str):
    return lambda rows: [(*rows[0][:3], value), *rows[1:]]


def without(name: str):
    return lambda rows: [r for r in rows if r[1] != name]


# Case: source rows, whitelist flag, staged rows (service, characteristics, points), failed (table, columns), check flag, customer.
CASES = {
    1: (baseline(1), "Y", (1, 6, 1), None, "Y", "C1"),
    2: (changed(2, product=status("inactive")), None, (0, 0, 0), None, None, None),
    3: (changed(3, product_attr=lambda r: [*r, (30, "oss_provisioning", None)]), None, (0, 0, 0), None, None, None),
    4: (changed(4, **ordered(4, "completed", "pending")), None, (0, 0, 0), None, None, None),
    5: (changed(5, **ordered(5, "in_progress", "completed")), "N", (0, 0, 0), None, "N", "C5"),
    6: (
        changed(6, product=lambda r: [*r, (63, 61, "MMOP020", "active")], product_attr=lambda r: [*r, (63, "mmo_profile", "DSLV50")]),
        "N", (0, 0, 0), None, "N", "C6",
    ),
    7: (changed(7, product_attr=lambda r: [(70, "subscriber_id", None), *r[1:]]), None, (0, 0, 0), None, None, None),
    8: (changed(8, product=status("suspended")), "Y", (1, 6, 1), None, "Y", None),
    9: (changed(9, product_attr=lambda r: [*r[:2], (92, "mmo_profile", "FTTH100")]), "Y", (1, 0, 1), None, "Y", "C9"),
    10: (changed(10, product_attr=lambda r: [r[0], (100, "installation_address", None), r[2]]), "Y", (1, 6, 1), ("service_point", BOTH_POINTS), "Y", "C10"),
    11: (changed(11, product_attr=without("installation_address")), "Y", (1, 6, 1), ("service_point", BOTH_POINTS), "Y", "C11"),
    12: (changed(12, order_item=lambda r: [*r, (1200, 12, 120, "add")]), "Y", (1, 6, 2), None, "X", "C12"),
    13: (changed(13, party_role=lambda r: [(130, "customer", None, "B13")]), "Y", (1, 6, 1), ("service", "customer_id, "), "Y", None),
    14: (changed(14, remote_names=named(14, account_type="Business", first_name=None, name="Firma")), "Y", (1, 6, 1), ("customer_names", None), "Y", "C14"),
    15: (changed(15, remote_names=named(15, family_name=None)), "Y", (1, 6, 1), ("customer_names", "FAMILY_NAME, "), "Y", "C15"),
    16: (changed(16, remote_names=lambda r: r * 2), "Y", (1, 6, 1), None, "X", "C16"),
    17: (changed(17, remote_names=named(17, account_type="Business", name=None)), "Y", (1, 6, 1), ("customer_names", "NAME, "), "Y", "C17"),
    18: (changed(18, remote_names=named(18, first_name=None, family_name=None)), "Y", (1, 6, 1), ("customer_names", "FIRST_NAME, FAMILY_NAME, "), "Y", "C18"),
}


def pipeline(spark, cases, **more) -> WavePipeline:
    """A pipeline on the source rows of some cases and on further rows by table."""
    rows = {name: [*(r for case in cases for r in case.get(name, [])), *more.get(name, [])] for name in SOURCE_SCHEMAS}
    rows["product_spec"] = [("SUBI000", "Internet")]
    frames = {name: spark.createDataFrame(rows[name], schema) for name, schema in SOURCE_SCHEMAS.items()}
    return WavePipeline(Sources(spark, frames=frames), StateStore.new_under_checkpoint_dir(spark, "cases"))


def counted(df, key):
    return Counter(r[key] for r in df.collect())


def test_cases_of_one_wave(spark):
    p = pipeline(spark, [case[0] for case in CASES.values()])
    p.run_wave(1, until="validate")
    whitelist = {r["subscriber_id"]: r["mig_status_flg"] for r in p.state("whitelist").collect()}
    check = {r["subscriber_id"]: (r["mig_status_flg"], r["customer_id"]) for r in p.state("whitelist_check").collect()}
    staged = [counted(p.state(t), "service_instance_id") for t in ("service", "service_attr", "service_point")]
    errors = {r["subscriber_id"]: (r["table_name"], r["failed_columns"]) for r in p.state("errors").collect()}
    assert p.state("errors").count() == len(errors)
    for i, (_, flag, rows, error, check_flag, customer) in CASES.items():
        name = f"S{i}"
        assert (i, whitelist.get(name)) == (i, flag)
        assert (i, tuple(table[name] for table in staged)) == (i, rows)
        assert (i, errors.get(name)) == (i, error)
        assert (i, check.get(name)) == (i, (check_flag, customer) if check_flag else None)
    assert set(whitelist) == set(check) == {f"S{i}" for i, case in CASES.items() if case[1]}
    assert {r["status"] for r in p.state("service").collect()} == {"active"}


@pytest.mark.parametrize(
    "case",
    [changed(1, product_attr=lambda r: [*r, (10, "installation_address", "200")]), changed(1, party_role=lambda r: [*r, (10, "customer", "C0", "B0")])],
    ids=["two addresses", "two customers"],
)
def test_ambiguous_sources_fail_the_wave(spark, case):
    with pytest.raises(Exception, match="more than one|different|ambiguous|USER_RAISED"):
        pipeline(spark, [case]).run_wave(1, until="validate")


def test_a_wave_selected_and_staged_twice(spark):
    p = pipeline(spark, [baseline(1)], remote_names=[("C7", "Jan", "Novak", "Residential", "B7", "Y", 2, DAY, None)])
    for _ in range(2):
        p.select(1)
        p.run_wave(1, until="validate")
    assert counted(p.state("whitelist"), "mig_status_flg") == {"N": 1, "Y": 1}
    assert [p.state(t).count() for t in ("service", "service_attr", "service_point")] == [2, 12, 2]
    assert counted(p.state("whitelist_check"), "mig_status_flg") == {"X": 2}
    # The merge looks for names rows of the wave at hand, so one of a customer with only a row of wave 2 comes again with each validation of wave 1.
    assert counted(p.state("customer_names"), "mig_load_num") == {1: 1, 2: 2}


def test_acceptance_of_a_shared_customer_ends_later_waves(spark):
    shared = changed(5, **ordered(5, "in_progress", "completed"), party_role=lambda r: [(50, "customer", "C1", "B1")])
    acks = [("customer", "C1", 1, "S", DAY), ("service", "S1", 1, "E", DAY), ("service_attr", "S1", 2, "S", DAY), ("service_point", "S1", 1, None, DAY)]
    p = pipeline(spark, [baseline(1), shared], target_ack=acks)
    p.run_wave(1)
    ledger = {tuple(r) for r in p.state("progress").collect()}
    assert ledger == {(s, "N", "N", "N", "Y", "C1") for s in ("S1", "S5")}
    later = pipeline(spark, [baseline(1), shared | {"open_order": [(5, "completed")]}], target_ack=acks)
    later = WavePipeline(later.src, p.store)
    later.select(2)
    assert counted(later.state("whitelist").where("mig_load_num = 2"), "mig_status_flg") == {"N": 2}


def test_customer_map_takes_active_subscriptions_with_a_customer_role(spark):
    sources = {
        "product": [(1, None, "SUBI000", "active")] * 2
        + [(2, None, "SUBV100", "active"), (3, None, "SUBI000", "suspended"), (4, None, "BNDL001", "active"), (5, None, "SUBT200", "active"), (6, None, None, "active")],
        "product_attr": [(i, "subscriber_id", f"S{i}") for i in range(1, 7)] + [(2, "subscriber_id", "S1"), (5, "subscriber_id", None), (5, "line_id", "S9")],
        "party_role": [(1, "customer", "C1", "B1"), (1, "payer", "C9", "B9"), (2, "customer", "C1", "B2"), (3, "customer", "C3", None)]
        + [(4, "customer", "C4", None), (5, "customer", None, "B5"), (6, "customer", "C6", None)],
    }
    src = pipeline(spark, [sources]).src
    whitelist = spark.createDataFrame([(f"S{i}",) for i in (1, 1, 3, 4, 5, 6)], "subscriber_id string")
    # S2 isn't whitelisted; S3 is suspended; S4 and S6 aren't subscriptions; S5 has a customer role without a party.
    assert Counter(map(tuple, val.subscriber_customer_map(src, whitelist).collect())) == Counter([("S1", "C1"), ("S5", None)])
